"""Bounded samples of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for the third of all documents that no model may learn from: crc32 of the id as text, modulo 3, is 1."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of up to ``limit`` labelled documents of each value, none of them held out.

    The sample is that with the smallest hashes of doc_id, so reruns agree. Only its ids are broadcast.
    """
    known = labels.where(~held_out() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    order = F.xxhash64("doc_id")
    chosen = known.where("label = 1").orderBy(order).limit(limit).unionByName(
        known.where("label = 0").orderBy(order).limit(limit)).withColumnRenamed("doc_id", "_labelled_id")
    return docs.join(F.broadcast(chosen), docs["doc_id"] == F.col("_labelled_id")).select("text", chosen["label"])
