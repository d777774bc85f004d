"""Trades that a single position can take one after another.

Each trade points at the next one that may start once it has ended, so the trades taken are a path from the first. The
path is followed in blocks of bounded size: every trade learns where its path leaves its block, these longer links are
doubled until all blocks on the path are known, and the path is then marked within each. No task holds a whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from barwise.session import materialize

BLOCK_TRADES = 4096


def _links(trades: DataFrame, keys: Sequence[str], start: Column, free: Column, order: Sequence[Column]) -> DataFrame:
    """Trades with their number ``_no`` by start and that of the next one they leave free, ``_next``."""
    numbered = materialize(trades.withColumn("_no", F.row_number().over(Window.partitionBy(*keys).orderBy(start, *order))))
    starts = numbered.select(*keys, start.alias("_at"), F.lit(1).alias("_starts"), F.lit(None).cast("int").alias("_no"))
    ends = numbered.where(free.isNotNull()).select(*keys, free.alias("_at"), F.lit(0).alias("_starts"), "_no")
    so_far = Window.partitionBy(*keys).orderBy("_at", "_starts").rowsBetween(Window.unboundedPreceding, 0)
    following = starts.unionByName(ends).withColumn("_next", F.sum("_starts").over(so_far).cast("int") + 1).where("_no is not null")
    following = following.select(*keys, "_no", F.greatest("_next", F.col("_no") + 1).alias("_next"))
    return numbered.join(following, [*keys, "_no"], "left")


def take_when_free(trades: DataFrame, keys: Sequence[str], start: Column, free: Column, order: Sequence[Column] = ()) -> DataFrame:
    """Rows that start when no earlier row taken with the same ``keys`` still runs, the first row included.

    ``free`` is when a trade ends for good; null means never. Rows with equal ``start`` are tried by ``order``.
    """
    keys = list(keys)
    linked = _links(trades, keys, start, free, order)
    types = {field.name: field.dataType.simpleString() for field in linked.schema}
    schema = ", ".join(f"`{key}` {types[key]}" for key in keys)
    block = F.floor((F.col("_no") - 1) / BLOCK_TRADES).cast("int")

    def find_exits(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_no")
        first, following = int(group["_no"].iloc[0]), group["_next"].fillna(0).to_numpy(np.int64)
        leaves = following.copy()
        for i in range(len(leaves) - 1, -1, -1):
            if 0 < following[i] < first + len(leaves):
                leaves[i] = leaves[following[i] - first]
        return group[[*keys, "_block", "_no"]].assign(_next=following, _leaves=leaves)

    def mark(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_no", ignore_index=True)
        first, at, taken = int(group["_no"].iloc[0]), int(group["_entry"].iloc[0]), []
        while 0 < at < first + len(group):
            taken.append(at - first)
            at = int(group["_next"].iloc[at - first])
        return group.loc[taken, [*keys, "_no"]]

    links = materialize(linked.select(*keys, "_no", "_next", block.alias("_block")).groupBy(*keys, "_block").applyInPandas(
        find_exits, f"{schema}, _block int, _no int, _next int, _leaves int"))
    entries = links.where("_no = 1").select(*keys, F.col("_no").alias("_entry"))
    jumps = links.where("_leaves > 0").select(*keys, F.col("_no").alias("_entry"), "_leaves")
    longest = links.agg(F.max("_block")).first()[0] or 0
    for _ in range(longest.bit_length()):
        further = entries.join(jumps, [*keys, "_entry"]).select(*keys, F.col("_leaves").alias("_entry"))
        entries = materialize(entries.unionByName(further).distinct())
        onward = jumps.select(*keys, F.col("_entry").alias("_leaves"), F.col("_leaves").alias("_far"))
        jumps = materialize(jumps.join(onward, [*keys, "_leaves"]).select(*keys, "_entry", F.col("_far").alias("_leaves")))
    # The last trade's link points behind all others, so entries count only where there is a trade.
    entries = entries.join(links.select(*keys, F.col("_no").alias("_entry"), "_block"), [*keys, "_entry"])
    taken = links.join(entries, [*keys, "_block"]).groupBy(*keys, "_block").applyInPandas(mark, f"{schema}, _no int")
    return linked.join(taken, [*keys, "_no"], "left_semi").select(*trades.columns)
