"""Rules judged while the coarse bar is still forming, which is how a live bot sees them.

At the end of every fine bar, the session's bar is rolled up from what has traded so far. Rules read everything older from
the last closed coarse bar, so one row per session carries it: levels, oscillator lines, averages and band moments, which
the forming bar moves on by one step. No history is rebuilt per moment, and a session is a small group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from barwise.functions import candles as C
from barwise.functions.time import bar_end, session_start
from barwise.operators import indicators as I
from barwise.operators import signals as G
from barwise.operators import windows as W
from barwise.operators.joins import asof_join
from barwise.operators.recurrence import span_alpha
from barwise.operators.returns import breakout_levels

SESSION = ["symbol", "session_start"]
FIRING = [*SESSION, "rule", "side"]
MOMENTUM_SPANS = (9, 21, 54)


def forming_bars(fine: DataFrame, hours: int = 6) -> DataFrame:
    """The bar of each session as it stands at the end (``moment``) of every fine bar; ``fine`` has one bar length."""
    session = Window.partitionBy(*SESSION)
    so_far = session.orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    x = fine.withColumn("session_start", session_start("ts", hours)).withColumn("moment", bar_end())
    return x.select(*SESSION, "moment", F.first("open").over(so_far).alias("open"), F.max("high").over(so_far).alias("high"),
                    F.min("low").over(so_far).alias("low"), "close", (F.col("moment") == F.max("moment").over(session)).alias("is_last"))


def carried_values(coarse: DataFrame, band_bars: int = 20) -> DataFrame:
    """Per closed bar, what the rules need of it and of older bars when the next one forms."""
    x = I.smoothed(coarse, emas=MOMENTUM_SPANS, rsis=[(15, "span")])
    x = I.stoch_rsi(x, rsi_col="rsi_span15")
    recent = W.trailing(band_bars - 1)
    fast, mid, _ = (F.col(f"ema{span}") for span in MOMENTUM_SPANS)
    return x.select(
        "symbol", "ts", F.col("open").alias("prev_open"), F.col("close").alias("prev_close"),
        (F.col("high") - F.col("low")).alias("prev_range"), C.is_doji(0.2, True).alias("prev_doji"), "k_line", "d_line",
        *[f"ema{span}" for span in MOMENTUM_SPANS], (fast - mid).alias("gap_before"),
        F.when(F.count("close").over(recent) == band_bars - 1, F.avg("close").over(recent)).alias("mean"),
        F.var_pop("close").over(recent).alias("variance"))


def firing_moments(fine: DataFrame, coarse: DataFrame, hours: int = 6, band_bars: int = 20, band_k: float = 2.5,
                   k: float = 0.55, strong_offset: float | None = None) -> DataFrame:
    """Moments at which the breakout or momentum rule fires on the forming bar, per symbol, session, rule and side.

    ``coarse`` are closed bars as long as a session. Each row has the price of the moment, whether the breakout is strong,
    whether it is the session's last moment, and the exits as they stand then: ``stop``, midway between the forming bar's
    far end and the open before it, and ``band``.
    """
    moments = forming_bars(fine, hours)
    carried = carried_values(coarse, band_bars)
    before = asof_join(moments.select(*SESSION).distinct(), carried, left_on="session_start", right_on="ts", by=("symbol",),
                       values=[name for name in carried.columns if name not in ("symbol", "ts")], strict=True)
    x = breakout_levels(moments.join(before, SESSION), k, "prev_close", prepared=True, strong_offset=strong_offset)
    close = F.col("close")
    averages = [F.lit(span_alpha(span)) * close + F.lit(1 - span_alpha(span)) * F.col(f"ema{span}") for span in MOMENTUM_SPANS]
    # The mean and squared deviations of the closed bars, with the forming close as one more value.
    off = close - F.col("mean")
    squares = F.col("variance") * (band_bars - 1) + off * off * (band_bars - 1) / band_bars
    reach = band_k * F.sqrt(squares / (band_bars - 1))
    x = x.withColumns({"gap": averages[0] - averages[1], "slow_gap": averages[1] - averages[2],
                       "upper": F.col("mean") + off / band_bars + reach, "lower": F.col("mean") + off / band_bars - reach})
    rules = {"breakout": G.breakout_sides(F.col("prev_doji"), F.col("k_line"), F.col("d_line")),
             "ema_momentum": G.momentum_sides(F.col("gap"), F.col("slow_gap"), F.col("gap_before"))}
    judged = F.array(*[F.struct(
        F.lit(rule).alias("rule"), F.lit(side).alias("side"), F.coalesce(fires, F.lit(False)).alias("fires"),
        extras.get("is_strong", F.lit(False)).alias("is_strong"),
        ((F.col("low" if side == "long" else "high") + F.col("prev_open")) / 2).alias("stop"),
        F.col("upper" if side == "long" else "lower").alias("band"))
        for rule, sides in rules.items() for side, (fires, _, extras) in sides.items()])
    fired = x.select(*SESSION, "moment", "is_last", F.col("close").alias("price"),
                     F.inline(F.filter(judged, lambda one: one["fires"])))
    return fired.drop("fires")


def first_firings(fired: DataFrame) -> DataFrame:
    """One row per symbol, session, rule and side that fires: when first, how often, and whether it still does at the end."""
    return fired.groupBy(*FIRING).agg(
        F.min("moment").alias("first_ts"), F.count("*").alias("fired_moments"), F.bool_or("is_last").alias("confirmed"),
        F.min_by("is_strong", "moment").alias("is_strong"))
