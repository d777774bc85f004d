"""Test items that leaked into training text, found by shared word sequences and confirmed by local alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from barwise.llm.words import encoded, window_hashes, word_hashes

SEED_WORDS = 4
PIECE_WORDS = 64
MIN_SCORE = 0.6
SLOTS = 1 << 23

_MARGIN = PIECE_WORDS + PIECE_WORDS // 4
_PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def plain_words(data: bytes) -> bytes:
    """Lower case without ASCII punctuation, so that those edits don't matter."""
    return data.decode("utf-8", "surrogatepass").lower().encode("utf-8", "surrogatepass").translate(None, _PUNCTUATION)


def alignment_score(item: list, passage: list) -> float:
    """Smith-Waterman score of the best local alignment, as a share of a full match of ``item``.

    A matching word adds 1, a replaced, added or missing word takes half a point.
    """
    if not item or not passage:
        return 0.0
    codes = {word: i for i, word in enumerate(item)}
    item_codes = np.array([codes[word] for word in item])
    codes_there = np.array([codes.get(word, -1) for word in passage])
    slope = 0.5 * np.arange(len(passage))
    row, best = np.zeros(len(passage) + 1), 0.0
    for code in item_codes:
        reached = np.maximum(row[:-1] + np.where(codes_there == code, 1.0, -0.5), row[1:] - 0.5)
        row[1:] = np.maximum.accumulate(np.maximum(reached, 0.0) + slope) - slope
        best = max(best, float(row.max()))
    return best / len(item)


def item_pieces(items: DataFrame) -> DataFrame:
    """Items in pieces of at most ``PIECE_WORDS`` words: ``item_id``, ``piece``, ``piece_text`` and seed hashes."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item_id, data in zip(batch["item_id"], encoded(batch["text"])):
                words = plain_words(data).split()
                count = max(1, -(-len(words) // PIECE_WORDS))
                for k in range(count):
                    part = b" ".join(words[k * len(words) // count:(k + 1) * len(words) // count])
                    seeds = np.unique(window_hashes(word_hashes(part), SEED_WORDS)).view(np.int64)
                    rows.append((item_id, k, part.decode("utf-8", "surrogatepass"), seeds.tolist()))
            yield pd.DataFrame(rows, columns=["item_id", "piece", "piece_text", "seeds"])

    return items.where("item_id is not null").select(F.col("item_id").cast("long"), "text").mapInPandas(
        cut, "item_id long, piece int, piece_text string, seeds array<long>")


def _slots(seeds: DataFrame) -> np.ndarray:
    """Which of a fixed number of slots the hashes in column ``seed`` fall into: 8 MB however many there are."""
    slots = np.zeros(SLOTS, bool)
    used = seeds.select(F.pmod("seed", F.lit(SLOTS)).cast("int").alias("slot")).distinct().toPandas()["slot"]
    slots[used.to_numpy(dtype=np.int64)] = True
    return slots


def _document_seeds(data: bytes, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a text's word sequences that fall into used slots."""
    hashes = window_hashes(word_hashes(data), SEED_WORDS)
    places = np.flatnonzero(slots[(hashes & np.uint64(SLOTS - 1)).astype(np.int64)])
    return places, hashes[places].view(np.int64)


def _leaks(texts: DataFrame, items: DataFrame, min_score: float) -> DataFrame:
    """Scores from ``min_score`` up of the items that texts hold: ``key``, ``item_id``, ``score``.

    ``texts`` has string columns ``key``, null or not, and ``text``. Around each word sequence that an item has too,
    however common it is, only the passage is passed on, in blocks of ``PIECE_WORDS`` words with a margin, and aligned
    with the item pieces that share the sequence.
    """
    pieces = item_pieces(items)
    seeds = pieces.select("item_id", "piece", F.explode("seeds").alias("seed"))
    slots = texts.sparkSession.sparkContext.broadcast(_slots(seeds))

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, data in zip(batch["key"], encoded(batch["text"])):
                data = plain_words(data)
                places, hashes = _document_seeds(data, slots.value)
                if not len(places):
                    continue
                words = data.split()
                for block in np.unique(places // PIECE_WORDS).tolist():
                    at = block * PIECE_WORDS
                    passage = b" ".join(words[max(0, at - _MARGIN):at + PIECE_WORDS + _MARGIN])
                    there = np.unique(hashes[places // PIECE_WORDS == block]).tolist()
                    rows.append((key, block, passage.decode("utf-8", "surrogatepass"), there))
            yield pd.DataFrame(rows, columns=["key", "block", "passage", "hits"])

    @pandas_udf("double")
    def score(pieces: pd.Series, passages: pd.Series) -> pd.Series:
        scores = []
        for piece, passage in zip(map(str.split, pieces), map(str.split, passages)):
            there = set(passage)  # a score is at most the share of the piece's words that the passage has
            possible = sum(word in there for word in piece) >= min_score * len(piece)
            scores.append(alignment_score(piece, passage) if possible else 0.0)
        return pd.Series(scores, dtype="float64")

    found = texts.mapInPandas(passages, "key string, block long, passage string, hits array<long>").withColumn(
        "hit", F.explode("hits"))
    pairs = found.join(seeds, F.col("hit") == F.col("seed")).select(
        "key", "block", "passage", "item_id", "piece").distinct()
    return pairs.join(pieces.select("item_id", "piece", "piece_text"), ["item_id", "piece"]).select(
        "key", "item_id", score("piece_text", "passage").alias("score")).where(
        F.col("score") >= min_score).groupBy("key", "item_id").agg(F.max("score").alias("score"))


def find_leaks(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Documents that hold a test item, whole, edited or paraphrased: ``doc_id``, ``item_id`` and ``score``.

    The score is that of the item's best piece. Items of fewer than four words and null or empty texts never match;
    documents without an id are reported under null.
    """
    texts = docs.select(F.col("doc_id").cast("long").cast("string").alias("key"), "text")
    return _leaks(texts, items, min_score).select(F.col("key").cast("long").alias("doc_id"), "item_id", "score")


def drop_leaks(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Rows of ``docs`` that hold no test item, in their own columns.

    A document is known by its doc_id, and one without an id by its text.
    """
    key = F.coalesce(docs["doc_id"].cast("string"), F.sha2(docs["text"].cast("binary"), 256))
    leaks = _leaks(docs.select(key.alias("key"), "text"), items, min_score).select(F.col("key").alias("_leaked")).distinct()
    return docs.join(leaks, key == F.col("_leaked"), "left_anti")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                      spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
