"""Rule signals evaluated on every bar of every series.

Each rule returns rows ``(symbol, timeframe, signal_ts, rule, side, price, ...)``
for the (bar, side) pairs where it fires; ``signal_ts`` is the bar's end, the
moment the bar is known. ``x[n]`` in the docstrings is the value n bars earlier.
Both sides are built in one projection and filtered with ``inline``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions import candles as C
from barwise.functions.time import bar_end
from barwise.operators import indicators as I
from barwise.operators import windows as W
from barwise.operators.returns import breakout_levels, with_prev_range
from barwise.schema import SERIES

SIGNAL_COLUMNS = ["symbol", "timeframe", "signal_ts", "rule", "side", "price"]


def emit(df: DataFrame, rule: str, sides: Mapping[str, tuple[Column, Column, Mapping[str, Column]]]) -> DataFrame:
    """Rows for every (bar, side) whose condition holds; a NULL condition never fires."""
    structs = []
    extra_names: list[str] = []
    for _side, (_cond, _price, extras) in sides.items():
        for n in extras:
            if n not in extra_names:
                extra_names.append(n)
    for side, (cond, price, extras) in sides.items():
        fields = [F.coalesce(cond, F.lit(False)).alias("__fire"), F.lit(side).alias("side"),
                  price.cast("double").alias("price")]
        fields += [extras[n].alias(n) if n in extras else F.lit(None).alias(n) for n in extra_names]
        structs.append(F.struct(*fields))
    x = df.select(*SERIES, bar_end("ts").alias("signal_ts"), F.array(*structs).alias("__sides"))
    x = x.select(*SERIES, "signal_ts", F.inline(F.filter(F.col("__sides"), lambda s: s["__fire"])))
    return x.select(*SERIES, "signal_ts", F.lit(rule).alias("rule"), "side", "price", *extra_names)


def band_reversal(bars: DataFrame, k: float = 3.0, min_width: float = 0.35, skip_doji: bool = True,
                  price: str = "mid", rule: str = "band_5m", n: int = 20) -> DataFrame:
    """A band pierce two bars back, then a reversal candle at ``[1]``.

    Short: ``high[2] >= upper[2]`` and ``close[1] <= open[1]``; long mirrors it on the lower band.
    Needs ``width_price >= min_width`` at x and, with ``skip_doji``, a non-doji bar ``[1]``.
    ``price='mid'`` prices at the body midpoint of ``[1]`` with stop ``close[2]``;
    ``price='extreme'`` at the pierced ``high[2]`` or ``low[2]``.
    """
    x = I.bollinger(bars, n, k)
    lag = W.lag
    ok = F.col("width_price") >= min_width
    if skip_doji:
        ok = ok & ~C.is_doji(0.2, True, lag("open", 1), lag("high", 1), lag("low", 1), lag("close", 1))
    short = ok & (lag("high", 2) >= lag("upper", 2)) & (lag("close", 1) <= lag("open", 1))
    long = ok & (lag("low", 2) <= lag("lower", 2)) & (lag("close", 1) >= lag("open", 1))
    if price == "mid":
        mid = (lag("open", 1) + lag("close", 1)) / 2
        extras = {"stop": lag("close", 2)}
        return emit(x, rule, {"long": (long, mid, extras), "short": (short, mid, extras)})
    return emit(x, rule, {"long": (long, lag("low", 2), {}), "short": (short, lag("high", 2), {})})


def band_touch(bars: DataFrame, k: float = 3.2, min_range: float = 5.0, level: float = 40.0,
               leverage: float = 4.0, rule: str = "band_1h", n: int = 20) -> DataFrame:
    """Close priced when a bar touches the band (``>=`` / ``<=``) and both width filters pass."""
    x = I.volume_oscillator(I.bollinger(bars, n, k))
    ok = (F.col("width_price") >= 1) & (F.col("width_sum") >= min_range)
    osc1 = W.lag("osc_pct", 1)
    spike = F.coalesce((F.col("osc_pct") >= level) & (osc1 <= level), F.lit(False))
    extras = {"spike": spike,
              "multiple": F.when(spike, F.lit(leverage - 5.2)).otherwise(F.lit(leverage - 0.2))}
    return emit(x, rule, {"long": (ok & (F.col("low") <= F.col("lower")), F.col("close"), extras),
                          "short": (ok & (F.col("high") >= F.col("upper")), F.col("close"), extras)})


def volume_regime(bars: DataFrame, level: float = 40.0) -> DataFrame:
    """Spike, sustained and opposite flags from the percent volume oscillator."""
    x = I.volume_oscillator(bars).withColumn("osc", F.col("osc_pct"))
    o1, o2, o3 = W.lag("osc", 1), W.lag("osc", 2), W.lag("osc", 3)
    f = F.lit(False)
    return x.withColumns({
        "spike": F.coalesce((F.col("osc") >= level) & (o1 <= level), f),
        "sustained": F.coalesce((F.col("osc") >= level) & (o1 >= level), f),
        "opposite": F.coalesce((o2 >= level) & (o3 >= level), f),
    })


def breakout_sides(doji_before: Column, k_line: Column, d_line: Column) -> dict[str, tuple[Column, Column, dict[str, Column]]]:
    """Conditions of the breakout rule on the columns of ``breakout_levels``; the arguments are read at the bar before."""
    strong_l = F.col("high") > F.col("strong_long")
    strong_s = F.col("low") < F.col("strong_short")
    unblocked = ~doji_before | F.coalesce(strong_l, F.lit(False)) | F.coalesce(strong_s, F.lit(False))
    long = ((F.col("high") > F.col("long_level")) & ((F.col("prev_close") > F.col("prev_open")) | strong_l)
            & (k_line < 100) & (d_line < 95) & unblocked)
    short = ((F.col("low") < F.col("short_level")) & ((F.col("prev_close") < F.col("prev_open")) | strong_s)
             & (k_line > 0) & (d_line > 5) & unblocked)
    return {"long": (long, F.col("long_level"), {"is_strong": F.coalesce(strong_l, F.lit(False))}),
            "short": (short, F.col("short_level"), {"is_strong": F.coalesce(strong_s, F.lit(False))})}


def breakout(bars: DataFrame, k: float = 0.55, strong_mult: float = 2.0, rule: str = "breakout",
             method: str = "span", oscillator_lag: int = 1, strong_offset: float | None = None) -> DataFrame:
    """Volatility breakout with candle direction, doji blocking and StochRSI filters read ``oscillator_lag`` bars back.

    With ``strong_offset`` the strong levels lie that far above the plain ones, on both sides.
    """
    x = I.stoch_rsi(bars, method=method)
    x = breakout_levels(with_prev_range(x), k, "prev_close", strong_mult, prepared=True, strong_offset=strong_offset)
    doji1 = C.is_doji(0.2, True, "prev_open", W.lag("high", 1), W.lag("low", 1), "prev_close")
    return emit(x, rule, breakout_sides(doji1, W.lag("k_line", oscillator_lag), W.lag("d_line", oscillator_lag)))


def momentum_sides(gap: Column, slow_gap: Column, gap_before: Column) -> dict[str, tuple[Column, Column, dict[str, Column]]]:
    """Conditions of the momentum rule on the gaps between the fast and middle, and middle and slow averages."""
    return {"long": ((gap > 0) & (gap > slow_gap) & (gap > gap_before), F.col("close"), {}),
            "short": ((gap < 0) & (gap < slow_gap) & (gap < gap_before), F.col("close"), {})}


def ema_momentum(bars: DataFrame, fast: int = 9, mid: int = 21, slow: int = 54,
                 rule: str = "ema_momentum") -> DataFrame:
    """Long when ``g = EMAfast - EMAmid`` is positive, above ``EMAmid - EMAslow`` and rising; short mirrors."""
    x = I.emas(bars, (fast, mid, slow))
    x = x.withColumns({"__g": F.col(f"ema{fast}") - F.col(f"ema{mid}"),
                       "__h": F.col(f"ema{mid}") - F.col(f"ema{slow}")})
    return emit(x, rule, momentum_sides(F.col("__g"), F.col("__h"), W.lag("__g", 1)))


def scalp(bars: DataFrame, veto: float | None = 30.0, rule: str = "scalp") -> DataFrame:
    """Price against EMA21 with StochRSI at ``[1]`` beyond 10 / 90; vetoed after a recent volume burst."""
    x = I.smoothed(bars, emas=(9, 21), rsis=[(15, "span")], oscillator=(5, 10))
    x = I.stoch_rsi(x, rsi_col="rsi_span15")
    kk, dd = W.lag("k_line", 1), W.lag("d_line", 1)
    e = F.col("ema21")
    long = (F.col("close") < e) & (kk > 10) & (dd < 10)
    short = (F.col("close") > e) & (kk < 90) & (dd > 90)
    if veto is not None:
        vetoed = W.any_recent(F.col("osc_pct") > veto, 4)
        long, short = long & ~vetoed, short & ~vetoed
    p = F.col("close")
    return emit(x, rule, {
        "long": (long, p, {"target": p * 1.003, "stop": p / 1.002, "ema9": F.col("ema9")}),
        "short": (short, p, {"target": p / 1.003, "stop": p * 1.002, "ema9": F.col("ema9")}),
    })


def ha_frame(bars: DataFrame) -> DataFrame:
    """Bars with Heikin-Ashi candles, EMA9, EMA18 and the absolute volume oscillator."""
    return I.smoothed(bars, emas=(9, 18), oscillator=(5, 10), heikin=True)


def ha_trend(bars: DataFrame, rule: str = "ha_trend") -> DataFrame:
    x = ha_frame(bars)
    e9, e18, hc, ho, osc = (F.col(c) for c in ("ema9", "ema18", "ha_close", "ha_open", "osc_abs"))
    return emit(x, rule, {"long": ((e9 > e18) & (hc > e9) & (hc > ho) & (osc >= -5), F.col("close"), {}),
                          "short": ((e9 < e18) & (hc < e9) & (hc < ho) & (osc <= 5), F.col("close"), {})})


def ha_pullback(bars: DataFrame, max_pullback: int = 2, rule: str = "ha_pullback",
                keys: Sequence[str] = SERIES) -> DataFrame:
    """Pullback sequence inside each EMA9/EMA18 regime, as gaps-and-islands over windows.

    A regime starts at a cross and ends at the next one. After the first
    confirmation bar of the regime, a run of 1..``max_pullback`` consecutive
    pullback bars followed by a resume bar signals; the first such bar of the
    regime is the signal. Regimes, not whole series, are the window partitions.
    """
    x = I.crossovers(ha_frame(bars), "ema9", "ema18", keys)
    cross = F.col("cross_up") | F.col("cross_down")
    x = x.withColumns({"__rn": F.row_number().over(W.series_window(keys)),
                       "__regime": F.sum(cross.cast("int")).over(W.running(keys))})
    x = x.filter(F.col("__regime") > 0)
    reg = [*keys, "__regime"]
    rw = W.running(reg)
    x = x.withColumn("__up", F.first("cross_up").over(W.series_window(reg)))
    up = F.col("__up")
    hc, ho, close, e9, e18 = (F.col(c) for c in ("ha_close", "ha_open", "close", "ema9", "ema18"))
    confirm = F.when(up, (hc > ho) & (close > e9)).otherwise((hc < ho) & (close < e9))
    pull = ~F.col("ha_doji") & F.when(up, (close < e9) & (e9 > e18)).otherwise((close > e9) & (e9 < e18))
    resume = F.when(up, F.col("ha_bullish") | F.col("ha_doji")).otherwise((hc < ho) | F.col("ha_doji")) \
        & (F.col("osc_abs") >= -5)
    x = x.withColumns({"__confirm": F.coalesce(confirm, F.lit(False)), "__pull": F.coalesce(pull, F.lit(False)),
                       "__resume": F.coalesce(resume, F.lit(False))})
    before = W.series_window(reg).rowsBetween(Window.unboundedPreceding, -1)
    x = x.withColumns({
        "__confirm_rn": F.min(F.when(F.col("__confirm"), F.col("__rn"))).over(W.series_window(reg).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)),
        "__last_break": F.last(F.when(~F.col("__pull"), F.col("__rn")), ignorenulls=True).over(before),
        "__first_rn": F.min("__rn").over(rw),
    })
    pre = F.col("__rn") - 1 - F.coalesce(F.col("__last_break"), F.col("__first_rn") - 1)
    cand = (F.col("__resume") & (pre >= 1) & (pre <= max_pullback)
            & (F.col("__rn") - pre > F.col("__confirm_rn")))
    x = x.withColumn("__cand", F.coalesce(cand, F.lit(False)))
    x = x.withColumn("__first_cand", F.min(F.when(F.col("__cand"), F.col("__rn"))).over(
        W.series_window(reg).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    fire = F.col("__cand") & (F.col("__rn") == F.col("__first_cand"))
    extras = {"stop": F.col("ema18")}
    return emit(x, rule, {"long": (fire & up, close, extras), "short": (fire & ~up, close, extras)})


def combine(*signals: DataFrame) -> DataFrame:
    """One table of several rules' signals on their common columns."""
    out = None
    for s in signals:
        s = s.select(*SIGNAL_COLUMNS)
        out = s if out is None else out.unionByName(s)
    return out
