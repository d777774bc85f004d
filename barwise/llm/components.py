"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from barwise.session import materialize


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node reaches.

    ``links`` has long columns ``a`` and ``b``. Returns ``node`` and ``component`` for every node that
    reaches a smaller one. Each pass hangs neighbours below their smallest node, first the larger ones, then
    the smaller ones, until every component is one star. Links stay in Spark; the minimum per node is combined
    before the shuffle, and only a count and a checksum reach the driver.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links)
    before = _signature(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("node"), F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, F.col("a") == F.col("node")).select(
            F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), "low")
        small = large.join(lowest, F.col("a") == F.col("node")).where("b <> low").select(
            F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialize(small.unionByName(lowest.select(F.col("node").alias("a"), F.col("low").alias("b"))).distinct())
        after = _signature(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
