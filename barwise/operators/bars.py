"""Bars from ticks, roll-ups to coarser timeframes, trailing bars and volume surges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.time import bucket_start, timeframe_seconds
from barwise.operators import windows as W
from barwise.schema import SERIES


def dedup_ticks(ticks: DataFrame, bucket: str | None = None) -> DataFrame:
    """Ticks repeated under one tick_id count once.

    Copies are identical rows, so they share symbol and bucket; keying the
    de-duplication on them too keeps a hot symbol spread over its buckets.
    """
    keys = ["symbol", bucket, "tick_id"] if bucket else ["tick_id"]
    return ticks.dropDuplicates(keys)


def ticks_to_bars(ticks: DataFrame, timeframe: str = "1h") -> DataFrame:
    """OHLCV bars per symbol and epoch-aligned bucket; open/close by (ts, tick_id); exact decimal volume."""
    secs = timeframe_seconds(timeframe)
    x = ticks.select("symbol", "tick_id", "ts", "price", "qty", bucket_start("ts", secs).alias("bucket"))
    x = dedup_ticks(x, "bucket")
    order = F.struct(F.col("ts"), F.col("tick_id"), F.col("price"))
    g = x.groupBy("symbol", "bucket").agg(
        F.min(order).alias("first"), F.max(order).alias("last"),
        F.max("price").alias("high"), F.min("price").alias("low"),
        F.sum("qty").alias("vol_dec"), F.count("*").alias("trades"))
    return g.select(
        "symbol", F.lit(timeframe).alias("timeframe"), F.col("bucket").alias("ts"),
        F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"),
        F.col("vol_dec").cast("double").alias("volume"), "trades")


def resample(bars: DataFrame, targets: Sequence[str] = ("15m", "1h", "2h", "4h", "6h", "8h", "1d"),
             source_tf: str = "5m") -> DataFrame:
    """Roll fine bars up to several coarser timeframes in one pass (explode targets, then aggregate).

    Buckets are aligned to the UNIX epoch, but weeks (``1w``) start on Monday and months (``1M``) on their first day.
    """
    src = timeframe_seconds(source_tf)
    tgt = F.array(*[F.struct(F.lit(t).alias("tf"), F.lit(None if t == "1M" else timeframe_seconds(t)).cast("int").alias("secs"))
                    for t in targets])
    x = bars.select("symbol", "ts", "open", "high", "low", "close", "volume", F.explode(tgt).alias("t"))
    x = x.withColumn("bucket", F.when(F.col("t.tf") == "1w", F.date_trunc("week", "ts"))
                     .when(F.col("t.tf") == "1M", F.date_trunc("month", "ts")).otherwise(bucket_start("ts", F.col("t.secs"))))
    g = x.groupBy("symbol", F.col("t.tf").alias("timeframe"), "bucket").agg(
        F.min(F.struct("ts", "open")).alias("first"), F.max(F.struct("ts", "close")).alias("last"),
        F.max("high").alias("high"), F.min("low").alias("low"), F.sum("volume").alias("volume"),
        F.count("*").alias("bars_in"), F.first("t.secs").alias("secs"))
    g = g.withColumn("secs", F.coalesce("secs", F.day(F.last_day("bucket")) * 86400))
    return g.select(
        "symbol", "timeframe", F.col("bucket").alias("ts"), F.col("first.open").alias("open"), "high", "low",
        F.col("last.close").alias("close"), "volume", F.col("bars_in").cast("int").alias("bars_in"),
        (F.col("bars_in") == (F.col("secs") / src)).alias("complete"))


def latest_bars(bars: DataFrame, n: int = 100, as_of=None, keys: Sequence[str] = SERIES) -> DataFrame:
    """The trailing n bars of every series (``rn = 1`` newest), optionally strictly before ``as_of``."""
    x = bars if as_of is None else bars.filter(F.col("ts") < F.lit(as_of).cast("timestamp"))
    w = Window.partitionBy(*keys).orderBy(F.col("ts").desc())
    return x.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= n)


def volume_surge(bars: DataFrame, n: int = 6, ratio: float = 1.5, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """``max(V) / mean(V)`` over each series' last n bars; kept when ``mean > 0`` and ``max >= ratio * mean``."""
    last = latest_bars(bars, n, keys=keys)
    g = last.groupBy(*keys).agg(F.max("volume").alias("max_v"), F.avg("volume").alias("mean_v"))
    g = g.filter((F.col("mean_v") > 0) & (F.col("max_v") >= ratio * F.col("mean_v")))
    return g.withColumn("surge", F.col("max_v") / F.col("mean_v"))


def top_surges(surges: DataFrame, top: int = 3) -> DataFrame:
    """Highest surge ratios, ties by symbol; top-k runs as one ordered take, then ranks the few rows."""
    best = surges.orderBy(F.col("surge").desc(), F.col("symbol").asc()).limit(top)
    w = Window.orderBy(F.col("surge").desc(), F.col("symbol").asc())
    return best.withColumn("rank", F.row_number().over(w).cast("int"))


def with_bar_rank(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Row number from the oldest bar (1) per series."""
    return bars.withColumn("bar_no", F.row_number().over(W.series_window(keys)))
