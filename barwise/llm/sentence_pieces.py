"""SentencePiece ids of whole texts through a table of distinct chunks, and texts from ids.

A SentencePiece model writes every space as a mark before the word behind it. If none of its pieces goes on past a
mark that follows another character, a text can be cut before each run of marks, and the chunks don't influence each
other. Every distinct chunk is then segmented once, and its ids are put wherever the chunk stands.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

MARK = "▁"
TABLE_CHUNKS = 400_000
LONGEST_KEPT = 64
GROUP_CHARS = 1 << 20
GROUP_IDS = 1 << 18

_MARKED_CHUNK = re.compile(r" ( *[^ ]*)")
_PAST_A_MARK = re.compile(f"[^{MARK}]{MARK}")


def marked_chunks(text: str) -> list[str]:
    """The words of a text, each with the spaces before it but for one, since every word has at least one mark."""
    if not text:
        return []
    text = text.replace(MARK, " ")
    simple = "  " not in text and text[0] != " "
    return text.split(" ") if simple else _MARKED_CHUNK.findall(" " + text)


class ChunkTable:
    """Encodes and decodes exactly like the model itself.

    The table starts anew beyond ``TABLE_CHUNKS`` chunks and keeps none of unusual length, so its memory is bounded. A
    model with pieces that cross marks, or one that changes spaces or characters before it looks for pieces, is refused.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(map(_PAST_A_MARK.search, pieces)) or self.model.normalize("ﬁ  Å ") != f"{MARK}ﬁ{MARK * 2}Å{MARK}":
            raise ValueError("this model's pieces depend on more than one marked word")
        self.table: dict[str, bytes] = {}

    def _add(self, chunks: list[str]) -> None:
        """Segment new chunks. The model puts the first mark before a chunk itself, unless nothing follows it."""
        for chunk, ids in zip(chunks, self.model.encode(chunks, num_threads=1)):
            self.table[chunk] = array("i", ids if chunk else [self.model.piece_to_id(MARK)]).tobytes()

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of whole texts without begin and end ids; a null or empty text has none."""
        group, size = [], 0
        for text in texts:
            group.append(marked_chunks(text) if isinstance(text, str) else [])
            size += len(text or "")
            if size >= GROUP_CHARS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[list[str]]) -> Iterator[np.ndarray]:
        if len(self.table) > TABLE_CHUNKS:
            self.table.clear()
        new = [chunk for chunk in set(chain.from_iterable(group)) if chunk not in self.table]
        self._add(new)
        for chunks in group:
            yield np.frombuffer(b"".join(map(self.table.__getitem__, chunks)), np.int32)
        for chunk in new:
            if len(chunk) > LONGEST_KEPT:
                del self.table[chunk]

    def decode(self, ids) -> str:
        return "" if ids is None else self.model.decode(np.asarray(ids).tolist())


@lru_cache(maxsize=1)
def chunk_table(model: bytes) -> ChunkTable:
    """The table of this Python process, so that the tasks it runs share what it has met."""
    return ChunkTable(model)


def _model_file(spark: SparkSession, path: str):
    """The model's bytes, read here and sent along with the job."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def decoded_text(spark: SparkSession, ids: Column | str, path: str) -> Column:
    """The text that the model at ``path`` makes of a column of ids; empty for null."""
    model = _model_file(spark, path)

    @pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = chunk_table(model.value)
        for rows in batches:
            yield pd.Series([table.decode(ids) for ids in rows], dtype=object)

    return decode(ids)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the text those ids stand for, of every row; rows repeat as in ``docs``.

    Results leave in small groups, so that a batch of long texts isn't held in every form at once.
    """
    model = _model_file(docs.sparkSession, path)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = chunk_table(model.value)
        for batch in batches:
            rows, size = [], 0
            for doc_id, ids in zip(batch["doc_id"], table.encode(batch["text"])):
                rows.append((doc_id, ids, table.decode(ids)))
                size += len(ids)
                if size >= GROUP_IDS:
                    yield pd.DataFrame(rows, columns=["doc_id", "ids", "decoded"])
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=["doc_id", "ids", "decoded"])

    as_text = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(encode, "doc_id string, ids array<int>, decoded string")
    return as_text.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def document_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of the ids of all documents and of the texts decoded from them."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    done = encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
