"""Live rule alerts on closed bars: breakout (6h), EMA momentum (5m, 15m) and scalp (15m).

The earliest signal of each symbol, rule, side and 6-hour UTC session is its alert. A later poll can revise a bar or bring an
older one; the alerts then follow, while the log keeps what was sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.time import session_start
from barwise.operators import signals as G
from barwise.streaming.alert_table import keep_alerts, read_alerts

ALERT_KEY = ["symbol", "rule", "side", "session_start"]
ALERT = "symbol string, rule string, side string, session_start timestamp, timeframe string, signal_ts timestamp, price double"
ALERT_TIMEFRAMES = ("5m", "15m", "6h")


def alert_rules(bars: DataFrame) -> DataFrame:
    """The three live rules with their defaults, each on its own timeframes."""
    cols = ["symbol", "timeframe", "signal_ts", "rule", "side", "price"]

    def tf(*names: str) -> DataFrame:
        return bars.filter(F.col("timeframe").isin(*names))

    return (G.breakout(tf("6h")).select(*cols)
            .unionByName(G.ema_momentum(tf("5m", "15m")).select(*cols))
            .unionByName(G.scalp(tf("15m")).select(*cols)))


def earliest_per_session(signals: DataFrame, hours: int = 6) -> DataFrame:
    """One row per (symbol, rule, side, session): the earliest signal, ties to the smaller timeframe name."""
    x = signals.withColumn("session_start", session_start("signal_ts", hours))
    g = x.groupBy(*ALERT_KEY).agg(F.min(F.struct("signal_ts", "timeframe", "price")).alias("m"))
    return g.select(*ALERT_KEY, F.col("m.timeframe").alias("timeframe"), F.col("m.signal_ts").alias("signal_ts"),
                    F.col("m.price").alias("price"))


def judge_rules(bars: DataFrame) -> DataFrame:
    return earliest_per_session(alert_rules(bars))


def alert_after_batch(alerts_path: str, log_path: str):
    """Callback for the closed-bar stream that keeps the alert table and logs each alert once."""
    return keep_alerts(judge_rules, ALERT, ALERT_KEY, ALERT_TIMEFRAMES, alerts_path, log_path)


def read_signal_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts as they stand, or as they were sent if ``path`` is the log."""
    return read_alerts(spark, path, ALERT)
