"""Passages that repeat across documents, removed everywhere but where they first stand.

A passage counts as repeated if a run of ``WINDOW`` words also starts in a document with a smaller id. Sampled short
phrases first tell which parts of a text can repeat at all; only the windows there are hashed, shuffled and
compared. All occurrences of a window meet by its hash, with the smallest document id combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from barwise.llm.words import encoded, window_hashes, word_hashes

WINDOW = 50
MAX_FILTER_BITS = 1 << 30
_SLICE = 1 << 20


def window_samples(hashes: np.ndarray, window: int) -> np.ndarray:
    """For every window the smallest hash among its phrases of a third of its length.

    Equal windows have equal samples, and neighbouring windows mostly share theirs.
    """
    phrase = max(1, window // 3)
    lowest, span, width = window_hashes(hashes, phrase), 1, window - phrase + 1
    if len(lowest) < width:
        return np.zeros(0, np.uint64)
    while span * 2 <= width:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    return np.minimum(lowest[:len(lowest) - (width - span)], lowest[width - span:]) if width > span else lowest


def _repeated(pairs: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that occur in several documents, with the first of these."""
    return pairs.groupBy(key).agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where(
        "first_doc < last_doc").select(F.col(key).alias("repeated"), "first_doc")


def _filter(samples: DataFrame) -> np.ndarray:
    """One bit per slot that a repeated sample falls into.

    There are about 16 slots a sample and at most ``MAX_FILTER_BITS`` (128 MB packed). Beyond that more windows pass
    than need to; results don't change. The bits are set in Spark, slice by slice.
    """
    slots = 1 << min(MAX_FILTER_BITS.bit_length() - 1, max(16, (samples.count() * 16).bit_length()))
    slot = F.pmod("repeated", F.lit(slots))

    def set_bits(group: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(min(_SLICE, slots), bool)
        bits[group["slot"].to_numpy() % _SLICE] = True
        return pd.DataFrame({"slice": group["slice"].iloc[:1], "bits": [np.packbits(bits).tobytes()]})

    slices = samples.select(slot.alias("slot")).distinct().withColumn("slice", F.floor(F.col("slot") / _SLICE)).groupBy(
        "slice").applyInPandas(set_bits, "slice long, bits binary")
    packed = np.zeros(slots // 8, np.uint8)
    for row in slices.toLocalIterator():
        part = np.frombuffer(row["bits"], np.uint8)
        packed[row["slice"] * (_SLICE // 8):][:len(part)] = part
    return packed


def _pairs(docs: DataFrame, name: str, values) -> DataFrame:
    """Distinct hashes of each document as rows; ``values`` takes the word hashes of a text."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(values(word_hashes(data))).view(np.int64) for data in encoded(batch["text"])]
            yield pd.DataFrame({name: np.concatenate(found or [np.zeros(0, np.int64)]),
                                "doc_id": np.repeat(batch["doc_id"].to_numpy(dtype=np.int64), list(map(len, found)))})

    return docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text").mapInPandas(
        rows, f"{name} long, doc_id long")


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id`` and ``hashes`` of its windows that also start in a document with a smaller id."""
    samples = _repeated(_pairs(docs, "sample", lambda hashes: window_samples(hashes, window)), "sample")
    bits = docs.sparkSession.sparkContext.broadcast(_filter(samples))

    def may_repeat(hashes: np.ndarray) -> np.ndarray:
        slots = window_samples(hashes, window) & np.uint64(len(bits.value) * 8 - 1)
        passing = bits.value[(slots >> np.uint64(3)).astype(np.int64)] >> (7 - (slots & np.uint64(7))).astype(np.uint8) & 1
        return window_hashes(hashes, window)[passing.astype(bool)]

    windows = _pairs(docs, "window", may_repeat)
    return windows.join(_repeated(windows, "window"), F.col("window") == F.col("repeated")).where(
        "doc_id > first_doc").groupBy("doc_id").agg(F.collect_list("window").alias("hashes"))


def cut_words(data: bytes, hashes: np.ndarray, window: int) -> list[bytes]:
    """Words of a text that no window with one of the hashes covers."""
    words = data.split()
    found = np.flatnonzero(np.isin(window_hashes(word_hashes(data), window), hashes))
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, found, 1)
    np.add.at(cover, found + window, -1)
    return [word for word, covered in zip(words, np.cumsum(cover).tolist()) if not covered]


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the words left in every row, joined by one space.

    Null texts have no words. Rows without doc_id have no place in the order and stay as they are; rows that share
    one do not count as repeats of each other. Windows are judged on the input, not on what is left of it.
    """
    repeated = repeated_windows(docs, window).withColumnRenamed("doc_id", "_repeating")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for data, hashes in zip(encoded(batch["text"]), batch["hashes"]):
                kept = data.split() if hashes is None else cut_words(data, np.asarray(hashes, np.int64).view(np.uint64), window)
                rows.append((len(data.split()) if hashes is not None else len(kept), b" ".join(kept), len(kept)))
            out = pd.DataFrame(rows, columns=["n_words", "kept_text", "n_kept"])
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64").to_numpy(), "n_words": out["n_words"],
                                "n_removed": out["n_words"] - out["n_kept"],
                                "kept_text": [kept.decode("utf-8", "surrogatepass") for kept in out["kept_text"]]})

    return docs.select(F.col("doc_id").cast("long"), "text").join(
        repeated, F.col("doc_id") == F.col("_repeating"), "left").select("doc_id", "text", "hashes").mapInPandas(
        cut, "doc_id long, n_words long, n_removed long, kept_text string")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents once repeated passages are removed, as word counts and a digest."""
    left = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
