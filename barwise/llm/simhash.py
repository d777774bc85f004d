"""Near-duplicate texts by SimHash fingerprints within a few bits of each other."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.functions import pandas_udf

from barwise.llm.components import connected_components
from barwise.llm.words import encoded
from barwise.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
_BLOCK = 1 << 16


def text_fingerprint(data: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text: a bit is set if more than half of the shingle hashes have it set."""
    words = data.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle, len(words))
    starts, ends = starts[: len(words) - span + 1].tolist(), ends[span - 1:].tolist()
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for k in range(0, len(starts), _BLOCK):
        hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts[k:k + _BLOCK], ends[k:k + _BLOCK])])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(counts * 2 > len(starts)).tobytes(), "big", signed=True)


def fingerprint(text: Column | str, shingle: int = SHINGLE_WORDS) -> Column:
    """SimHash of whole texts; a null text, or one without words, has fingerprint 0."""

    @pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(data, shingle) for data in encoded(texts)], dtype="int64")

    return of_texts(text)


def _ball(value: Column, radius: int) -> Column:
    """All 64-bit values within ``radius`` bits of a value, itself included."""
    masks = [sum(1 << bit for bit in bits) for size in range(radius + 1) for bits in combinations(range(64), size)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    return F.transform(F.array(*[F.lit(mask).cast("long") for mask in signed]), lambda mask: value.bitwiseXOR(mask))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest doc_id of the
    group. Two fingerprints that close share a value within half the distance of both, so each distinct
    fingerprint is sent to all values of that half ball and only those that meet are compared. Equal
    fingerprints are one entry from the start, a meeting place holds at most a ball of them, and they are chained
    in order, so no group is expanded into pairs. Rows without doc_id get a null component.
    """
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")))
    distinct = prints.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("first"))
    half = (max_bits + 1) // 2
    met = distinct.select("print", "first", F.explode(_ball(F.col("print"), half)).alias("meeting"))
    bucket = Window.partitionBy("meeting")
    if max_bits % 2 == 0:  # all members lie within half the distance of the meeting value: a chain links them
        links = met.select("first", "print", *[F.lag(c).over(bucket.orderBy("print")).alias(f"last_{c}")
                                               for c in ("first", "print")])
    else:
        links = met.withColumn("others", F.collect_list(F.struct("first", "print")).over(bucket)).select(
            "first", "print", F.explode("others").alias("other")).select(
            "first", "print", F.col("other.first").alias("last_first"), F.col("other.print").alias("last_print"))
    links = links.where(F.bit_count(F.col("print").bitwiseXOR(F.col("last_print"))) <= max_bits)
    groups = connected_components(links.select(F.col("first").alias("a"), F.col("last_first").alias("b")))
    labelled = distinct.join(groups, F.col("first") == F.col("node"), "left").select(
        F.col("print").alias("same"), F.coalesce("component", "first").alias("component"))
    return prints.join(labelled, F.col("print") == F.col("same"), "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id"))


def keep_first(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest doc_id.

    Rows that repeat the kept doc_id all stay, and so do rows without one.
    """
    others = near_duplicates(docs, shingle, max_bits).where("doc_id <> component_id").select(
        F.col("doc_id").alias("_repeated_id"))
    return docs.join(others, docs["doc_id"] == F.col("_repeated_id"), "left_anti")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
