"""Technical indicators per bar series: averages, bands, RSI, StochRSI, MACD, oscillators, Heikin-Ashi.

Every function takes a bar DataFrame keyed by (symbol, timeframe, ts) and
returns it with indicator columns added. Windows share one spec so Spark
evaluates them in one sort per series.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.candles import width_price, width_sum
from barwise.operators import windows as W
from barwise.operators.recurrence import ema_columns, lookback_adjust, span_alpha
from barwise.schema import SERIES

EMA_SPANS = (5, 9, 10, 12, 18, 20, 21, 26, 54)


def moving_averages(bars: DataFrame, spans: Iterable[int] = (5, 10, 20, 60, 120), std_n: int = 20,
                    extreme_n: int = 20, keys: Sequence[str] = SERIES) -> DataFrame:
    cols = {f"sma{n}": W.sma("close", n, keys) for n in spans}
    cols[f"std{std_n}"] = W.rolling_std("close", std_n, keys)
    cols[f"max_high{extreme_n}"] = W.rolling_max("high", extreme_n, keys)
    cols[f"min_low{extreme_n}"] = W.rolling_min("low", extreme_n, keys)
    return bars.withColumns(cols)


def bollinger(bars: DataFrame, n: int = 20, k: float = 2.5, price: str = "close", prefix: str = "",
              keys: Sequence[str] = SERIES) -> DataFrame:
    """``mid ± k * sample std`` of ``price`` over n bars, with the two band-width measures."""
    mid, sd = f"{prefix}mid", f"{prefix}sd"
    up, lo = f"{prefix}upper", f"{prefix}lower"
    out = bars.withColumns({mid: W.sma(price, n, keys), sd: W.rolling_std(price, n, keys)})
    out = out.withColumns({up: F.col(mid) + k * F.col(sd), lo: F.col(mid) - k * F.col(sd)})
    return out.withColumns({
        f"{prefix}width_price": width_price(up, lo, price),
        f"{prefix}width_sum": width_sum(up, lo),
    }).drop(sd)


def emas(bars: DataFrame, spans: Iterable[int] = EMA_SPANS, col: str = "close", prefix: str = "ema",
         keys: Sequence[str] = SERIES, **kw) -> DataFrame:
    """Full-history EMAs seeded with the first value, all spans in one blocked scan.

    Spans whose column is already present are kept as they are.
    """
    specs = {f"{prefix}{s}": (col, span_alpha(s)) for s in spans if f"{prefix}{s}" not in bars.columns}
    return ema_columns(bars, specs, keys=keys, **kw) if specs else bars


def ema_lookback(bars: DataFrame, spans: Iterable[int] = (9, 21, 54), lookback: int = 100,
                 keys: Sequence[str] = SERIES, **kw) -> DataFrame:
    """EMA as a fetch of the last ``lookback`` bars sees it, re-seeded at that window's oldest bar."""
    spans = list(spans)
    out = emas(bars, spans, prefix="__full_ema", keys=keys, **kw)
    cols = {f"ema{s}_lb": lookback_adjust(f"__full_ema{s}", "close", span_alpha(s), lookback, keys)
            for s in spans}
    return out.withColumns(cols).drop(*[f"__full_ema{s}" for s in spans])


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9,
         keys: Sequence[str] = SERIES, **kw) -> DataFrame:
    """``macd = EMAfast - EMAslow``; ``signal`` = EMA of macd; ``hist = macd - signal``."""
    out = ema_columns(bars, {"__fast": ("close", span_alpha(fast)), "__slow": ("close", span_alpha(slow))},
                      keys=keys, **kw)
    out = out.withColumn("macd", F.col("__fast") - F.col("__slow")).drop("__fast", "__slow")
    out = ema_columns(out, {"signal": ("macd", span_alpha(signal))}, keys=keys, **kw)
    return out.withColumn("hist", F.col("macd") - F.col("signal"))


def _gain_loss(bars: DataFrame, first_zero: bool, keys: Sequence[str]) -> DataFrame:
    d = F.col("close") - W.lag("close", 1, keys)
    if first_zero:
        d = F.coalesce(d, F.lit(0.0))
    out = bars.withColumn("__d", d)
    return out.withColumns({
        "__gain": F.when(F.col("__d").isNotNull(), F.greatest(F.col("__d"), F.lit(0.0))),
        "__loss": F.when(F.col("__d").isNotNull(), F.greatest(-F.col("__d"), F.lit(0.0))),
    })


def _rsi_from(g: str, l: str):
    return F.try_divide(F.col(g) * 100.0, F.col(g) + F.col(l))


def rsi(bars: DataFrame, n: int = 14, method: str = "wilder", out: str = "rsi",
        keys: Sequence[str] = SERIES, **kw) -> DataFrame:
    """RSI ``100 * G / (G + L)``, NULL when G + L = 0.

    ``wilder``: alpha 1/n, first delta NULL so smoothing seeds at bar 2.
    ``span``: alpha 2/(n + 1), first delta 0 so smoothing seeds at 0 on bar 1.
    ``sma``: n-bar means, first delta 0, first value on bar n.
    """
    if method == "wilder":
        x = _gain_loss(bars, False, keys)
        x = ema_columns(x, {"__G": ("__gain", 1.0 / n), "__L": ("__loss", 1.0 / n)}, keys=keys, **kw)
    elif method == "span":
        x = _gain_loss(bars, True, keys)
        x = ema_columns(x, {"__G": ("__gain", span_alpha(n)), "__L": ("__loss", span_alpha(n))},
                        keys=keys, **kw)
    elif method == "sma":
        x = _gain_loss(bars, True, keys)
        x = x.withColumns({"__G": W.sma("__gain", n, keys), "__L": W.sma("__loss", n, keys)})
    else:
        raise ValueError(f"unknown RSI method {method!r}")
    return x.withColumn(out, _rsi_from("__G", "__L")).drop("__d", "__gain", "__loss", "__G", "__L")


def stoch_rsi(bars: DataFrame, n: int = 14, k: int = 3, d: int = 3, method: str = "span",
              prefix: str = "", keys: Sequence[str] = SERIES, rsi_col: str | None = None, **kw) -> DataFrame:
    """Stochastic RSI: ``s = 100 * (rsi - min_n) / (max_n - min_n)``, K = sma(s, k), D = sma(K, d).

    ``span`` uses the span RSI with period n + 1; ``sma`` the mean RSI with period n.
    ``rsi_col`` names an RSI column already computed (for example by :func:`smoothed`).
    """
    period = n + 1 if method == "span" else n
    rsi_method = "span" if method == "span" else "sma"
    r = f"__rsi_{prefix}"
    if rsi_col is None and method == "span" and f"rsi_span{period}" in bars.columns:
        rsi_col = f"rsi_span{period}"
    if rsi_col is not None:
        x = bars.withColumn(r, F.col(rsi_col))
    else:
        x = rsi(bars, period, rsi_method, out=r, keys=keys, **kw)
    lo, hi = W.rolling_min(r, n, keys), W.rolling_max(r, n, keys)
    x = x.withColumn(f"{prefix}stoch", F.try_divide((F.col(r) - lo) * 100.0, hi - lo))
    x = x.withColumn(f"{prefix}k_line", W.sma(f"{prefix}stoch", k, keys))
    x = x.withColumn(f"{prefix}d_line", W.sma(f"{prefix}k_line", d, keys))
    return x.drop(r)


def volume_oscillator(bars: DataFrame, short: int = 5, long: int = 10, keys: Sequence[str] = SERIES,
                      **kw) -> DataFrame:
    """``osc_pct = (e_short - e_long) / e_short * 100`` (NULL when e_short = 0) and ``osc_abs``."""
    if "osc_pct" in bars.columns and "osc_abs" in bars.columns and (short, long) == (5, 10):
        return bars
    x = ema_columns(bars, {"__es": ("volume", span_alpha(short)), "__el": ("volume", span_alpha(long))},
                    keys=keys, **kw)
    x = x.withColumns({
        "osc_pct": F.try_divide((F.col("__es") - F.col("__el")) * 100.0, F.col("__es")),
        "osc_abs": F.col("__es") - F.col("__el"),
    })
    return x.drop("__es", "__el")


def heikin_ashi(bars: DataFrame, doji_threshold: float = 0.3, keys: Sequence[str] = SERIES,
                **kw) -> DataFrame:
    """Heikin-Ashi candles; ``ha_open`` is the recurrence with alpha 0.5 on the previous ``ha_close``."""
    if "ha_open" in bars.columns and "ha_doji" in bars.columns and doji_threshold == 0.3:
        return bars
    x = bars.withColumn("ha_close", (F.col("open") + F.col("high") + F.col("low") + F.col("close")) / 4)
    x = x.withColumn("__ha_in", F.coalesce(W.lag("ha_close", 1, keys), F.col("open")))
    x = ema_columns(x, {"ha_open": ("__ha_in", 0.5)}, keys=keys, **kw).drop("__ha_in")
    x = x.withColumns({
        "ha_high": F.greatest("high", "ha_open", "ha_close"),
        "ha_low": F.least("low", "ha_open", "ha_close"),
    })
    return x.withColumns({
        "ha_bullish": F.coalesce(F.col("ha_close") > F.col("ha_open"), F.lit(False)),
        "ha_doji": F.coalesce(F.abs(F.col("ha_close") - F.col("ha_open"))
                              <= doji_threshold * (F.col("ha_high") - F.col("ha_low")), F.lit(False)),
    })


def crossovers(df: DataFrame, a: str = "ema9", b: str = "ema18", keys: Sequence[str] = SERIES) -> DataFrame:
    """Crossings of ``a`` over ``b``, the direction of the latest one and bars since it."""
    a1, b1 = W.lag(a, 1, keys), W.lag(b, 1, keys)
    x = df.withColumns({
        "cross_up": F.coalesce((F.col(a) > F.col(b)) & (a1 <= b1), F.lit(False)),
        "cross_down": F.coalesce((F.col(a) < F.col(b)) & (a1 >= b1), F.lit(False)),
        "__rn": F.row_number().over(W.series_window(keys)),
    })
    cross = F.col("cross_up") | F.col("cross_down")
    x = x.withColumns({
        "__last_rn": F.last(F.when(cross, F.col("__rn")), ignorenulls=True).over(W.running(keys)),
        "last_cross": F.last(F.when(F.col("cross_up"), F.lit("up")).when(F.col("cross_down"), F.lit("down")),
                             ignorenulls=True).over(W.running(keys)),
    })
    return x.withColumn("bars_since_cross", (F.col("__rn") - F.col("__last_rn")).cast("int")).drop(
        "__rn", "__last_rn")


def smoothed(bars: DataFrame, emas: Iterable[int] = (), rsis: Iterable[tuple[int, str]] = (),
             oscillator: tuple[int, int] | None = None, heikin: bool = False, doji_threshold: float = 0.3,
             keys: Sequence[str] = SERIES, **kw) -> DataFrame:
    """Several recurrence-based indicators in one smoothing pass.

    ``emas``: spans of close, as ``ema<span>``. ``rsis``: ``(n, method)`` pairs,
    method ``wilder`` or ``span``, as ``rsi_<method><n>``. ``oscillator``:
    ``(short, long)`` EMAs of volume, as ``osc_pct`` and ``osc_abs``. ``heikin``:
    the Heikin-Ashi columns. Each value equals the one-indicator function's;
    computing them together keeps a rule's plan to a single smoothing stage.
    """
    have = set(bars.columns)
    rsis = [(n, m) for n, m in rsis if f"rsi_{m}{n}" not in have]
    if oscillator == (5, 10) and {"osc_pct", "osc_abs"} <= have:
        oscillator = None
    heikin = heikin and not ("ha_open" in have and doji_threshold == 0.3)
    x = bars
    specs: dict[str, tuple[str, float]] = {f"ema{s}": ("close", span_alpha(s)) for s in emas if f"ema{s}" not in have}
    if not specs and not rsis and oscillator is None and not heikin:
        return bars
    if rsis:
        d = F.col("close") - W.lag("close", 1, keys)
        x = x.withColumns({
            "__gain_w": F.when(d.isNotNull(), F.greatest(d, F.lit(0.0))),
            "__loss_w": F.when(d.isNotNull(), F.greatest(-d, F.lit(0.0))),
            "__gain_s": F.greatest(F.coalesce(d, F.lit(0.0)), F.lit(0.0)),
            "__loss_s": F.greatest(F.coalesce(-d, F.lit(0.0)), F.lit(0.0)),
        })
    for n, method in rsis:
        if method not in ("wilder", "span"):
            raise ValueError(f"smoothed RSI method must be wilder or span, not {method!r}")
        tag, a = ("w", 1.0 / n) if method == "wilder" else ("s", span_alpha(n))
        specs[f"__G_{method}{n}"] = (f"__gain_{tag}", a)
        specs[f"__L_{method}{n}"] = (f"__loss_{tag}", a)
    if oscillator is not None:
        specs["__es"] = ("volume", span_alpha(oscillator[0]))
        specs["__el"] = ("volume", span_alpha(oscillator[1]))
    if heikin:
        x = x.withColumn("ha_close", (F.col("open") + F.col("high") + F.col("low") + F.col("close")) / 4)
        x = x.withColumn("__ha_in", F.coalesce(W.lag("ha_close", 1, keys), F.col("open")))
        specs["ha_open"] = ("__ha_in", 0.5)
    x = ema_columns(x, specs, keys=keys, **kw)
    out, drop = {}, ["__gain_w", "__loss_w", "__gain_s", "__loss_s", "__ha_in"]
    for n, method in rsis:
        out[f"rsi_{method}{n}"] = _rsi_from(f"__G_{method}{n}", f"__L_{method}{n}")
        drop += [f"__G_{method}{n}", f"__L_{method}{n}"]
    if oscillator is not None:
        out["osc_pct"] = F.try_divide((F.col("__es") - F.col("__el")) * 100.0, F.col("__es"))
        out["osc_abs"] = F.col("__es") - F.col("__el")
        drop += ["__es", "__el"]
    if heikin:
        out["ha_high"] = F.greatest("high", "ha_open", "ha_close")
        out["ha_low"] = F.least("low", "ha_open", "ha_close")
    x = x.withColumns(out) if out else x
    if heikin:
        x = x.withColumns({
            "ha_bullish": F.coalesce(F.col("ha_close") > F.col("ha_open"), F.lit(False)),
            "ha_doji": F.coalesce(F.abs(F.col("ha_close") - F.col("ha_open"))
                                  <= doji_threshold * (F.col("ha_high") - F.col("ha_low")), F.lit(False)),
        })
    return x.drop(*[c for c in drop if c in x.columns])
