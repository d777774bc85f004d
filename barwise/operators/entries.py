"""Entries anchored on forecasts: a forecast per signal, pullback entries inside the session, and exit ladders.

Every per-signal search is bounded: a signal is expanded into the fixed list
of finer bar starts it may look at (its forecast history, or the rest of its
session), and those are equi-joined with the bar table on (symbol,
timeframe, ts). Work grows with signals times a constant, never with pairs
of bars, and a hot symbol only adds rows to a hash join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions.time import tf_seconds_col
from barwise.operators.forecasts import Z95, auto_ar
from barwise.operators.forming import FIRING
from barwise.operators.joins import asof_join
from barwise.operators.windows import series_window
from barwise.schema import SERIES

SIGNAL_ID = ["symbol", "signal_ts", "side"]

FORECAST_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("signal_ts", T.TimestampType()),
    T.StructField("side", T.StringType()), T.StructField("f_point", T.DoubleType()),
    T.StructField("f_lower", T.DoubleType()), T.StructField("f_upper", T.DoubleType()),
    T.StructField("f_bars", T.IntegerType()),
])


def expand_steps(start: Column, stop: Column, secs: Column, name: str = "ts") -> Column:
    """Bar starts from ``start`` to ``stop`` inclusive, every ``secs`` seconds (empty when stop < start)."""
    a, b = F.unix_seconds(start), F.unix_seconds(stop)
    seq = F.when(b >= a, F.sequence(a, b, secs.cast("long"))).otherwise(F.array().cast("array<long>"))
    return F.explode(seq).alias(name)


def _fit_fn(min_bars: int, z: float):
    cols = [f.name for f in FORECAST_SCHEMA.fields]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bar_ts")
        y = pdf["close"].to_numpy(dtype="float64")
        res = auto_ar(y) if len(y) >= min_bars else None
        if res is None:
            return pd.DataFrame(columns=cols)
        _p, _d, point, sigma2 = res
        half = z * float(np.sqrt(sigma2))
        first = pdf.iloc[0]
        return pd.DataFrame({"symbol": [first["symbol"]], "signal_ts": [first["signal_ts"]], "side": [first["side"]],
                             "f_point": [point], "f_lower": [point - half], "f_upper": [point + half],
                             "f_bars": [len(y)]})
    return fit


def forecasts_at(signals: DataFrame, bars: DataFrame, tf_col: str = "forecast_tf", lookback: int = 200,
                 min_bars: int = 10, z: float = Z95) -> DataFrame:
    """Next-close forecast with interval per signal, from the last ``lookback`` bars of ``tf_col`` closed at ``signal_ts``.

    Bars are counted, not hours: a gap in the series reaches further back and does not shorten the history.
    """
    numbered = bars.select("symbol", "timeframe", F.col("ts").alias("bar_ts"), "close",
                           F.row_number().over(series_window()).alias("__rn"))
    last = F.timestamp_seconds(F.unix_seconds("signal_ts") - tf_seconds_col(F.col(tf_col)))
    s = signals.select(*SIGNAL_ID, F.col(tf_col).alias("timeframe"), last.alias("__last"))
    s = asof_join(s, numbered, left_on="__last", right_on="bar_ts", by=SERIES, values=["__rn"]).filter("__rn IS NOT NULL")
    s = s.select(*SIGNAL_ID, "timeframe", F.explode(F.sequence(F.greatest(F.col("__rn") - lookback + 1, F.lit(1)), "__rn")).alias("__rn"))
    hist = s.join(numbered, [*SERIES, "__rn"])
    return hist.groupBy(*SIGNAL_ID).applyInPandas(_fit_fn(min_bars, z), FORECAST_SCHEMA)


def pullback_entries(signals: DataFrame, fired: DataFrame, hours: int = 6) -> DataFrame:
    """First later moment of the signal's session at which the rule still fires, the price is beyond the bound and the stop valid.

    ``signals`` has a row per symbol, session, rule and side with ``signal_ts`` and the fixed ``bound`` (forecast lower bound
    for a long, upper for a short); ``fired`` are the moments at which the rules fire on the forming bar. The stop is
    valid while the price has not passed it. Stop and band are those of the entry moment.
    """
    long = F.col("side") == "long"
    tried = fired.select(*FIRING, "moment", "price", "stop", "band").join(signals.select(*FIRING, "signal_ts", "bound"), FIRING)
    tried = tried.where((F.col("moment") > F.col("signal_ts")) & F.when(
        long, (F.col("price") < F.col("bound")) & (F.col("stop") <= F.col("price"))).otherwise(
        (F.col("price") > F.col("bound")) & (F.col("stop") >= F.col("price"))))
    end = F.col("session_start") + F.expr(f"INTERVAL {hours} HOURS")
    first = tried.where(F.col("moment") < end).groupBy(*FIRING).agg(
        F.min(F.struct("moment", "price", "stop", "band")).alias("entry"))
    return signals.join(first, FIRING, "left").select(
        *signals.columns, end.alias("session_end"), F.col("entry.moment").alias("entry_ts"),
        F.col("entry.price").alias("entry_price"), F.col("entry.stop").alias("stop"), F.col("entry.band").alias("band_exit"))


def session_exits(entries: DataFrame, bars: DataFrame, fine_tf: str, conditions: list[tuple[str, Column]]) -> DataFrame:
    """Exit ladder on fine-bar closes after entry, within the session; the last bar closes at session end.

    ``conditions`` are (label, predicate on ``close`` and entry columns) in
    priority order; the session end outranks them on the session's last bar.
    Exit price is that bar's close and exit time its end.
    """
    from barwise.functions.time import timeframe_seconds
    step = timeframe_seconds(fine_tf)
    e = entries.filter(F.col("entry_ts").isNotNull())
    last_start = F.col("session_end") - F.expr(f"INTERVAL {step} SECONDS")
    scan = e.select(*SIGNAL_ID, "session_end", *[c for c in e.columns if c not in (*SIGNAL_ID, "session_end")],
                    expand_steps(F.least(F.col("entry_ts"), last_start), last_start, F.lit(step), "__t"))
    scan = scan.withColumn("ts", F.timestamp_seconds("__t")).drop("__t")
    fine = bars.filter(F.col("timeframe") == fine_tf).select("symbol", "ts", "close")
    cand = scan.join(fine, ["symbol", "ts"])
    is_last = F.col("ts") == last_start
    label = F.when(is_last, F.lit("session_end"))
    for name, cond in conditions:
        label = label.when(F.coalesce(cond, F.lit(False)), F.lit(name))
    cand = cand.withColumn("__label", label).filter(F.col("__label").isNotNull())
    g = cand.groupBy(*SIGNAL_ID).agg(F.min(F.struct("ts", "close", "__label")).alias("m"))
    out = entries.join(g, SIGNAL_ID, "left")
    return out.withColumns({
        "outcome": F.when(F.col("entry_ts").isNull(), F.lit("no_entry"))
                    .otherwise(F.coalesce(F.col("m.__label"), F.lit("session_end"))),
        "exit_ts": F.when(F.col("entry_ts").isNotNull(),
                          F.coalesce(F.timestamp_seconds(F.unix_seconds("m.ts") + step), F.col("session_end"))),
        "exit_price": F.col("m.close"),
    }).drop("m")


def corridor(levels: DataFrame, hours_held: Column | None = None, steps: int = 5, cash_floor: float = 35.0) -> DataFrame:
    """Buy and easing sell levels from a forecast high/low, the bull gate, price and cash.

    ``ease = round(0.1 * (high - low), 1)``; buy at ``low + ease`` when the gate
    is on, the corridor is wide enough and cash exceeds ``cash_floor``; the
    sell level is ``high - m * ease`` with m = 1 + whole hours held, capped at
    ``steps`` (all ``steps`` levels are listed).
    """
    hi, lo = F.col("forecast_high"), F.col("forecast_low")
    ease = F.round((hi - lo) * 0.1, 1)
    x = levels.withColumn("ease", ease)
    buy_level = lo + F.col("ease")
    allowed = F.coalesce(F.col("gate"), F.lit(False)) & (buy_level < hi - 5 * F.col("ease")) & \
        F.coalesce(F.col("cash") > cash_floor, F.lit(False))
    x = x.withColumns({"buy_level": buy_level, "buy_allowed": allowed})
    x = x.withColumn("buy_now", F.col("buy_allowed") & F.coalesce(F.col("price") <= F.col("buy_level"), F.lit(False)))
    x = x.withColumn("sell_levels", F.array(*[hi - m * F.col("ease") for m in range(1, steps + 1)]))
    if hours_held is not None:
        m = F.least(F.floor(hours_held) + 1, F.lit(steps))
        x = x.withColumn("sell_level", hi - m * F.col("ease"))
    return x
