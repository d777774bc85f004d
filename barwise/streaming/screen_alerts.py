"""Live screens on closed bars: EMA momentum on 6h bars and volume surges on 4h bars, one alert per symbol and session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from barwise.functions.time import bar_end, session_start
from barwise.operators import signals as G
from barwise.operators import windows as W
from barwise.streaming.alert_table import keep_alerts, read_alerts

SCREENED = ("4h", "6h")
ALERT = "symbol string, session_start timestamp, alert_ts timestamp, momentum_side string, surge double"


def screen_alerts(bars: DataFrame, recent: int = 6, ratio: float = 1.5) -> DataFrame:
    """The earliest firing of either screen per symbol and 6-hour session, each bar judged as the newest of its series."""
    bars = bars.dropna(subset=["open", "high", "low", "close", "volume"])
    momentum = G.ema_momentum(bars.where("timeframe = '6h'")).select(
        "symbol", F.col("signal_ts").alias("alert_ts"), F.col("side").alias("momentum_side"), F.lit(None).cast("double").alias("surge"))
    window = W.trailing(recent)
    surges = bars.where("timeframe = '4h'").select(
        "symbol", bar_end().alias("alert_ts"), F.max("volume").over(window).alias("most"), F.avg("volume").over(window).alias("mean"))
    surges = surges.where((F.col("mean") > 0) & (F.col("most") >= ratio * F.col("mean"))).select(
        "symbol", "alert_ts", F.lit(None).cast("string").alias("momentum_side"), (F.col("most") / F.col("mean")).alias("surge"))
    fired = momentum.unionByName(surges).groupBy("symbol", "alert_ts").agg(
        F.max("momentum_side").alias("momentum_side"), F.max("surge").alias("surge"))
    first = fired.groupBy("symbol", session_start("alert_ts").alias("session_start")).agg(
        F.min(F.struct("alert_ts", "momentum_side", "surge")).alias("first"))
    return first.select("symbol", "session_start", "first.*")


def screen_after_batch(alerts_path: str, notices_path: str):
    """Callback for the closed-bar stream that keeps the alert table and logs each symbol and session once."""
    return keep_alerts(screen_alerts, ALERT, ["symbol", "session_start"], SCREENED, alerts_path, notices_path)


def read_screen_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return read_alerts(spark, alerts_path, ALERT)
