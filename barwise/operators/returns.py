"""Volatility-breakout levels, per-bar returns, equity, drawdown, sweeps over k and best parameters.

The breakout rule enters at ``anchor ± k * (high[1] - low[1])``. Sweeps over
many k compute the previous bar's range once and evaluate every (k, side) as
separate aggregate columns of one pass, so the bar table is never multiplied
by the size of the grid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.operators import windows as W
from barwise.schema import SERIES

SIDES = ("long", "short")


def k_grid(start: int = 1, stop: int = 9, scale: int = 10) -> list[float]:
    """k values ``i / scale`` for integer i in [start, stop], computed from integers (no float drift)."""
    return [i / scale for i in range(start, stop + 1)]


def with_prev_range(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Adds ``prev_range = high[1] - low[1]``, ``prev_close``, ``prev_open`` and a first-bar flag."""
    return bars.withColumns({
        "prev_range": W.lag("high", 1, keys) - W.lag("low", 1, keys),
        "prev_close": W.lag("close", 1, keys),
        "prev_open": W.lag("open", 1, keys),
    })


def breakout_levels(bars: DataFrame, k: float = 0.55, anchor: str = "open", strong_mult: float = 2.0,
                    keys: Sequence[str] = SERIES, prepared: bool = False, strong_offset: float | None = None) -> DataFrame:
    """Long and short breakout levels and the strong levels ``close[1] ± strong_mult * r``.

    A ``strong_offset`` is instead added to both ``close[1] ± r`` with its sign, so that above 0 every short breakout is strong.
    """
    x = bars if prepared else with_prev_range(bars, keys)
    anchor_col = F.col("open") if anchor == "open" else F.col("prev_close")
    r = F.lit(k) * F.col("prev_range")
    reach, offset = (F.lit(strong_mult) * r, 0.0) if strong_offset is None else (r, strong_offset)
    return x.withColumns({
        "anchor": F.lit(anchor), "k": F.lit(float(k)), "r": r,
        "long_level": anchor_col + r, "short_level": anchor_col - r,
        "strong_long": F.col("prev_close") + reach + offset,
        "strong_short": F.col("prev_close") - reach + offset,
    })


def level_expr(k: float | Column, side: str) -> Column:
    kc = k if isinstance(k, Column) else F.lit(k)
    r = kc * F.col("prev_range")
    return F.col("open") + r if side == "long" else F.col("open") - r


def hit_expr(k: float | Column, side: str, mode: str = "standard") -> Column:
    level = level_expr(k, side)
    if mode == "standard":
        test = F.col("high") > level if side == "long" else F.col("low") < level
    elif mode == "legacy":
        test = F.col("low") < level if side == "long" else F.col("high") > level
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return F.coalesce(test, F.lit(False))


def ratio_expr(k: float | Column, side: str, mode: str = "standard") -> Column:
    """Per-bar return ratio; 1 when the level is not broken and on the first bar of a series."""
    level = level_expr(k, side)
    if mode == "standard" and side == "short":
        gain = level / F.col("close")
    else:
        gain = F.col("close") / level
    return F.when(hit_expr(k, side, mode), gain).otherwise(F.lit(1.0))


def breakout_returns(bars: DataFrame, k: float = 0.5, sides: Sequence[str] = SIDES,
                     modes: Sequence[str] = ("standard", "legacy"), keys: Sequence[str] = SERIES) -> DataFrame:
    """One row per bar, side and mode with the level, whether it hit and the ratio."""
    x = with_prev_range(bars, keys)
    combos = [(s, m) for s in sides for m in modes]
    arr = F.array(*[F.struct(F.lit(s).alias("side"), F.lit(m).alias("mode"),
                             level_expr(k, s).alias("level"), hit_expr(k, s, m).alias("hit"),
                             ratio_expr(k, s, m).alias("ratio")) for s, m in combos])
    return x.select(*keys, "ts", F.inline(arr))


def equity_curve(bars: DataFrame, k: float | str = 0.5, side: str = "long", mode: str = "standard",
                 keys: Sequence[str] = SERIES) -> DataFrame:
    """Running product of ratios (equity), running peak and drawdown ``equity / peak - 1``.

    ``k`` may name a per-row column, so one pass serves per-series parameters.
    """
    x = with_prev_range(bars, keys)
    kc = F.col(k) if isinstance(k, str) else F.lit(k)
    x = x.withColumn("ratio", ratio_expr(kc, side, mode))
    x = x.withColumn("equity", F.product("ratio").over(W.running(keys)))
    x = x.withColumn("peak", F.max("equity").over(W.running(keys)))
    return x.withColumn("drawdown", F.col("equity") / F.col("peak") - 1)


def max_drawdown(curve: DataFrame, modes: Sequence[str] = ("absolute", "relative"),
                 keys: Sequence[str] = SERIES) -> DataFrame:
    """Largest fall of an equity curve per series.

    ``relative``: trough is the first bar with the lowest ``equity / peak - 1``.
    ``absolute``: trough is the first bar with the largest ``peak - equity``.
    ``peak_ts`` is the first bar holding the peak in force at the trough. No fall gives 0
    and NULL timestamps.
    """
    new_high = F.coalesce(F.col("equity") > W.lag("peak", 1, keys), F.lit(True))
    x = curve.withColumn("__peak_ts", F.last(F.when(new_high, F.col("ts")), ignorenulls=True)
                         .over(W.running(keys)))
    aggs = []
    for mode in modes:
        score = F.col("drawdown") if mode == "relative" else F.col("equity") - F.col("peak")
        aggs.append(F.min(F.struct(score.alias("s"), F.col("ts").alias("ts"),
                                   F.col("__peak_ts").alias("peak_ts"),
                                   F.col("drawdown").alias("dd"))).alias(mode))
    g = x.groupBy(*keys).agg(*aggs)
    arr = F.array(*[F.struct(F.lit(m).alias("mode"), F.col(m).alias("t")) for m in modes])
    g = g.select(*keys, F.inline(arr))
    fell = F.col("t.s") < 0
    return g.select(
        *keys, "mode",
        F.when(fell, F.col("t.peak_ts")).alias("peak_ts"),
        F.when(fell, F.col("t.ts")).alias("trough_ts"),
        F.when(fell, F.round(F.col("t.dd") * 100, 3)).otherwise(F.lit(0.0)).alias("mdd_pct"),
    )


def k_sweep(bars: DataFrame, ks: Sequence[float] | None = None, sides: Sequence[str] = SIDES,
            closed_only: bool = False, by: Sequence[str] = ("symbol",), keys: Sequence[str] = SERIES) -> DataFrame:
    """Compounded return for every (series, k, side): one aggregate column per grid point, then unpivot."""
    ks = list(ks) if ks is not None else k_grid()
    x = with_prev_range(bars, keys)
    if closed_only:
        x = x.withColumn("__rn", F.row_number().over(W.series_window(keys, F.col("ts").desc())))
        x = x.filter(F.col("__rn") > 1)
    aggs = []
    names = []
    for i, k in enumerate(ks):
        for s in sides:
            name = f"__g{i}_{s}"
            names.append((k, s, name))
            aggs.append(F.product(ratio_expr(k, s)).alias(name))
            aggs.append(F.count_if(hit_expr(k, s)).alias(name + "_t"))
    g = x.groupBy(*by).agg(*aggs)
    arr = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(s).alias("side"), F.col(n).alias("growth"),
                             F.col(n + "_t").alias("trades")) for k, s, n in names])
    out = g.select(*by, F.inline(arr))
    return out.withColumn("return_pct", F.col("growth") * 100 - 100)


def best_params(sweep: DataFrame, by: str = "symbol", rank_col: str | None = None) -> DataFrame:
    """Best (k, side) by growth; ties go to lower k, then long, then symbol (for ``by='all'``).

    ``rank_col`` (lower is better) is tested right after growth, as the surge rank is in screen-and-tune.
    """
    cols = ["symbol", "k", "side", "growth", "trades"] + ([rank_col] if rank_col else [])
    if by == "all":
        order = [F.col("growth").desc()]
        if rank_col:
            order.append(F.col(rank_col).asc())
        order += [F.col("k").asc(), (F.col("side") == "long").desc(), F.col("symbol").asc()]
        return sweep.orderBy(*order).limit(1).select(*cols)
    parts = [F.col("growth").alias("g")]
    if rank_col:
        parts.append((-F.col(rank_col)).alias("rank"))
    parts += [(-F.col("k")).alias("nk"), (F.col("side") == "long").alias("is_long")]
    parts += [F.col(c) for c in cols]
    g = sweep.groupBy("symbol").agg(F.max(F.struct(*parts)).alias("b"))
    return g.select(*[F.col(f"b.{c}").alias(c) for c in cols])


def growth_summary(bars: DataFrame, k: float = 0.5, side: str = "long", closed_only: bool = False,
                   keys: Sequence[str] = SERIES) -> DataFrame:
    """Total and annualised breakout return per series."""
    x = with_prev_range(bars, keys).withColumn("ratio", ratio_expr(k, side))
    if closed_only:
        x = x.withColumn("__rn", F.row_number().over(W.series_window(keys, F.col("ts").desc())))
        x = x.filter(F.col("__rn") > 1)
    g = x.groupBy(*keys).agg(
        F.count("*").alias("bars"), F.product("ratio").alias("growth"),
        F.min("ts").alias("__first"), F.max("ts").alias("__last"))
    years = (F.unix_micros("__last") - F.unix_micros("__first")) / F.lit(365 * 86400 * 1e6)
    return g.select(
        *keys, "bars", "growth", (F.col("growth") * 100 - 100).alias("total_pct"),
        F.when(years > 0, F.pow(F.col("growth"), 1 / years) - 1).alias("annualised"))
