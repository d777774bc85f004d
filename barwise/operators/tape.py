"""Searches on the tape of trade ticks through one hierarchy of price extremes.

Finding the first tick that crosses a level is a range join between orders and a very large, skewed tape. Instead, the
tape is summarised once per minute, and the minutes roll up to hours and days. A search begins with the days of its
window, keeps the first two that could hold a hit (the start of the window may cut the first), goes on with their hours
and then their minutes, and tests single ticks of at most two minutes. All searches on a tape share the minutes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.time import bucket_start
from barwise.operators.joins import asof_join
from barwise.session import materialize

DAY, HOUR, MINUTE = 86_400, 3_600, 60


@dataclass(frozen=True)
class Tape:
    """Ticks (``symbol``, ``ts``, ``tick_id``, ``price``) and their lowest, highest and last price by minute."""

    ticks: DataFrame
    minutes: DataFrame

    def extremes(self, seconds: int) -> DataFrame:
        """Lowest and highest price per symbol and ``bucket`` of whole minutes."""
        rolled = self.minutes.withColumn("bucket", bucket_start("bucket", seconds))
        return rolled.groupBy("symbol", "bucket").agg(F.min("min_p").alias("min_p"), F.max("max_p").alias("max_p"))


def read_tape(ticks: DataFrame) -> Tape:
    """Summarise ticks by minute, stored once for all searches. Partial sums keep a busy symbol from one task."""
    ticks = ticks.select("symbol", "ts", "tick_id", "price", bucket_start("ts", MINUTE).alias("bucket"))
    return Tape(ticks, materialize(ticks.groupBy("symbol", "bucket").agg(
        F.min("price").alias("min_p"), F.max("price").alias("max_p"),
        F.min("ts").alias("first_ts"), F.max(F.struct("ts", "tick_id", "price")).alias("last"))))


def _seconds(n: int) -> Column:
    return F.expr(f"INTERVAL {n} SECONDS")


def _reached(hi: str | Column, lo: str | Column) -> tuple[Column, Column]:
    """Whether the prices from ``lo`` to ``hi`` reach the upper and the lower level of a search; NULL levels never."""
    return (F.coalesce(F.col(hi) >= F.col("_hi"), F.lit(False)), F.coalesce(F.col(lo) <= F.col("_lo"), F.lit(False)))


def first_cross(orders: DataFrame, tape: Tape, id_col: str = "order_id", start: str = "start_ts", end: str = "end_ts",
                hi: str = "hi_level", lo: str = "lo_level", hi_label: str = "hi", lo_label: str = "lo",
                both_label: str | None = None) -> DataFrame:
    """First tick (by ts, tick_id) with ``start < ts < end`` whose price is ``>= hi`` or ``<= lo``.

    Returns ``id_col, hit_ts, hit_tick_id, hit_price, hit`` (the label), one row per order with a hit.
    A NULL level never hits; a NULL ``end`` means the end of the tape.
    """
    length = tape.minutes.groupBy("symbol").agg(F.min("first_ts").alias("_first"), F.max("last.ts").alias("_last"))
    search = orders.select(id_col, "symbol", F.col(start).alias("_s"), F.col(end).alias("_e"), F.col(hi).alias("_hi"),
                           F.col(lo).alias("_lo")).where("_s is not null").join(length, "symbol")
    search = search.withColumns({"_s": F.greatest("_s", F.col("_first") - _seconds(1)),
                                 "_e": F.least("_e", F.col("_last") + _seconds(1))}).where("_s < _e").drop("_first", "_last")
    earliest = Window.partitionBy(id_col).orderBy("bucket")
    asked = [id_col, "symbol", "_s", "_e", "_hi", "_lo"]
    begin, stop = bucket_start("_s", DAY), bucket_start("_e", DAY)
    for span, finer in ((DAY, HOUR), (HOUR, MINUTE), (MINUTE, None)):
        search = search.select(*asked, F.explode(F.sequence(begin, stop, _seconds(span))).alias("bucket"))
        search = search.where((F.col("bucket") >= bucket_start("_s", span)) & (F.col("bucket") <= F.col("_e")))
        up, down = _reached("max_p", "min_p")
        search = search.join(tape.extremes(span), ["symbol", "bucket"]).where(up | down).withColumn(
            "_place", F.row_number().over(earliest)).where("_place <= 2").select(*asked, "bucket")
        if finer:
            begin, stop = F.col("bucket"), F.col("bucket") + _seconds(span - finer)
    up, down = _reached("price", "price")
    hits = search.join(tape.ticks, ["symbol", "bucket"]).where(
        (F.col("ts") > F.col("_s")) & (F.col("ts") < F.col("_e")) & (up | down))
    label = F.when(up & down, F.lit(both_label or lo_label)).when(up, F.lit(hi_label)).otherwise(F.lit(lo_label))
    first = hits.groupBy(id_col).agg(F.min(F.struct("ts", "tick_id", "price", label.alias("hit"))).alias("m"))
    return first.select(id_col, F.col("m.ts").alias("hit_ts"), F.col("m.tick_id").alias("hit_tick_id"),
                        F.col("m.price").alias("hit_price"), F.col("m.hit").alias("hit"))


def last_price_at(points: DataFrame, tape: Tape, id_col: str, at: str) -> DataFrame:
    """Price of the last tick (by ts, tick_id) at or before ``at`` per point: ``id_col, price``.

    Ticks of the point's own minute are tested one by one; earlier ones come from the last tick of each minute.
    """
    asked = points.select(id_col, "symbol", F.col(at).alias("_at"), bucket_start(at, MINUTE).alias("bucket")).where("_at is not null")
    same = asked.join(tape.ticks, ["symbol", "bucket"]).where("ts <= _at").groupBy(id_col).agg(
        F.max(F.struct("ts", "tick_id", "price")).alias("m"))
    minutes = tape.minutes.select("symbol", F.col("bucket").alias("minute"), F.col("last.price").alias("earlier"))
    before = asof_join(asked, minutes, left_on="bucket", right_on="minute", by=("symbol",), values=["earlier"],
                       strict=True, bucket_seconds=7 * DAY)
    return before.join(same, id_col, "left").select(id_col, F.coalesce("m.price", "earlier").alias("price"))
