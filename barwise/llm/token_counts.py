"""Word-piece token counts in linear time, without building the pieces.

The vocabulary is a trie. Every node has a failure link to the node that remains once the greedy longest
pieces are taken off its string, and the number of tokens taken off on the way. Reading a word then follows one
link per character and adds numbers.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from barwise.llm.words import Memo, encoded, word_count

WORD_START = "▁"


class PieceCounter:
    """Counts greedy longest-match pieces of a word; a character the vocabulary lacks counts as its UTF-8 bytes."""

    def __init__(self, pieces: Iterable[str]):
        pieces = {piece for piece in pieces if piece}
        costs = {char: len(char.encode("utf-8", "surrogatepass")) for piece in pieces for char in piece}
        costs |= dict.fromkeys(pieces, 1)
        self.step: dict[tuple[int, str], int] = {}
        self.link, self.popped = [0], [0]
        strings = [""]
        for piece in costs:
            node = 0
            for i, char in enumerate(piece):
                if (node, char) not in self.step:
                    self.step[node, char] = len(strings)
                    strings.append(piece[: i + 1])
                node = self.step[node, char]
        self.link, self.popped = [0] * len(strings), [0] * len(strings)
        above = {child: (node, char) for (node, char), child in self.step.items()}
        for node in sorted(range(1, len(strings)), key=lambda node: len(strings[node])):
            if strings[node] in costs:
                self.popped[node] = costs[strings[node]]
                continue
            parent, char = above[node]
            rest, tokens = self.link[parent], self.popped[parent]
            while (rest, char) not in self.step:
                tokens += self.popped[rest]
                rest = self.link[rest]
            self.link[node], self.popped[node] = self.step[rest, char], tokens

    def count(self, word: str) -> int:
        step, link, popped, node, tokens = self.step, self.link, self.popped, 0, 0
        for char in word:
            while (following := step.get((node, char))) is None and node:
                tokens += popped[node]
                node = link[node]
            if following is None:
                tokens += len(char.encode("utf-8", "surrogatepass"))
            node = following or 0
        while node:
            tokens += popped[node]
            node = link[node]
        return tokens


def sentencepiece_pieces(path: str) -> list[str]:
    """The text pieces of a SentencePiece model file, without control, unknown and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def piece_count(spark: SparkSession, text: Column | str, pieces: Iterable[str]) -> Column:
    """Tokens of a whole text: the sum over its words, each with the word-start mark before it.

    The automaton is broadcast; its size is that of the vocabulary. A null or empty text has 0 tokens.
    """
    automaton = spark.sparkContext.broadcast(PieceCounter(pieces))

    @pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = automaton.value
        memo = Memo(lambda word: counter.count(WORD_START + word.decode("utf-8", "surrogatepass")))
        for texts in batches:
            yield pd.Series([sum(map(memo.__getitem__, data.split())) for data in encoded(texts)], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row; rows repeat as they do in ``docs``."""
    return docs.select("doc_id", word_count("text").alias("n_words"),
                       piece_count(docs.sparkSession, F.col("text"), pieces).alias("n_tokens"))


def document_tokens(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts of all documents under the SentencePiece vocabulary at ``model_path``."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), sentencepiece_pieces(path))
