"""Timeframes, bar ends and UTC-aligned buckets as Spark Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed bar lengths in seconds, by exchange timeframe name.
TIMEFRAME_SECONDS = {
    "1m": 60, "3m": 180, "5m": 300, "15m": 900, "30m": 1800,
    "1h": 3600, "2h": 7200, "4h": 14400, "6h": 21600, "8h": 28800, "12h": 43200,
    "1d": 86400, "3d": 259200, "1w": 604800,
}


def timeframe_seconds(tf: str) -> int:
    """Length of a fixed timeframe such as ``5m`` or ``4h``, in seconds."""
    if tf in TIMEFRAME_SECONDS:
        return TIMEFRAME_SECONDS[tf]
    unit = tf[-1]
    mult = {"s": 1, "m": 60, "h": 3600, "d": 86400, "w": 604800}.get(unit)
    if mult is None or not tf[:-1].isdigit():
        raise ValueError(f"not a fixed-length timeframe: {tf!r}")
    return int(tf[:-1]) * mult


def tf_seconds_col(timeframe: Column | str = "timeframe") -> Column:
    """Bar length in seconds for a timeframe column (NULL for unknown names)."""
    col = F.col(timeframe) if isinstance(timeframe, str) else timeframe
    pairs = []
    for name, secs in TIMEFRAME_SECONDS.items():
        pairs += [F.lit(name), F.lit(secs)]
    return F.create_map(*pairs)[col]


def epoch_seconds(ts: Column | str) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(col) / F.lit(1_000_000)


def bar_end(ts: Column | str = "ts", timeframe: Column | str = "timeframe") -> Column:
    """End of a bar: its start plus the timeframe length."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.unix_seconds(col) + tf_seconds_col(timeframe))


def bucket_start(ts: Column | str, seconds: int | Column) -> Column:
    """Start of the UNIX-epoch-aligned bucket of the given length holding ``ts``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    secs = F.lit(seconds) if isinstance(seconds, int) else seconds
    micros = F.unix_micros(col)
    step = secs.cast("long") * F.lit(1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def session_end(ts: Column | str, hours: int = 6) -> Column:
    """End of the enclosing UTC session of ``hours``: hour floor plus ``hours - hour % hours``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(
        F.unix_seconds(F.date_trunc("hour", col)) + (F.lit(hours) - F.hour(col) % hours) * 3600
    )


def session_start(ts: Column | str, hours: int = 6) -> Column:
    """Start of the UTC session of ``hours`` (00, 06, 12, 18 for six hours)."""
    return bucket_start(ts, hours * 3600)
