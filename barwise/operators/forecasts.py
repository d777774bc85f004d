"""Per-series close forecasts: AIC-ordered autoregression, ARIMA(1,1,1) and a linear trend on a time grid.

Each series is first cut to its trailing ``lookback`` bars with a top-n window
(``WindowGroupLimit``), so every pandas group that follows holds at most
``lookback`` rows no matter how long the history or how hot the symbol. The
solves are a few small least-squares problems per group. The linear trend
needs no Python at all: it is two regression aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions.time import bucket_start, timeframe_seconds
from barwise.operators.bars import latest_bars
from barwise.operators.joins import bars_around
from barwise.schema import SERIES

Z95 = 1.959964


def _lstsq(X: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(X, y, rcond=None)[0]


def _lag_matrix(w: np.ndarray, p: int) -> np.ndarray:
    """Rows t = p..n-1 of ``[1, w[t-1], ..., w[t-p]]``."""
    n = len(w)
    cols = [np.ones(n - p)] + [w[p - i:n - i] for i in range(1, p + 1)]
    return np.column_stack(cols)


def ar_candidate(y: np.ndarray, d: int, p: int) -> tuple[float, float, float] | None:
    """Fit ``w_t = c + sum a_i w_(t-i)`` on y differenced d times; (aic, one-step close forecast, sigma2)."""
    w = np.diff(y, n=d) if d else y.astype("float64")
    m = len(w) - p
    if m < p + 1:
        return None
    X = _lag_matrix(w, p)
    coef = _lstsq(X, w[p:])
    resid = w[p:] - X @ coef
    sigma2 = float(resid @ resid / m)
    with np.errstate(divide="ignore"):
        aic = m * np.log(sigma2) + 2 * (p + 1)
    nxt = np.concatenate([[1.0], w[::-1][:p]]) @ coef
    point = float(nxt + (y[-1] if d == 1 else 0.0))
    return float(aic), point, sigma2


def auto_ar(y: np.ndarray, max_p: int = 3, max_d: int = 1) -> tuple[int, int, float, float] | None:
    """Smallest-AIC candidate over d in 0..max_d and p in 0..max_p (ties to smaller d, then p)."""
    best = None
    for d in range(max_d + 1):
        for p in range(max_p + 1):
            fit = ar_candidate(y, d, p)
            if fit is None:
                continue
            if best is None or fit[0] < best[0]:
                best = (fit[0], p, d, fit[1], fit[2])
    if best is None:
        return None
    return best[1], best[2], best[3], best[4]


AUTO_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("timeframe", T.StringType()),
    T.StructField("as_of", T.TimestampType()), T.StructField("p", T.IntegerType()),
    T.StructField("d", T.IntegerType()), T.StructField("point", T.DoubleType()),
    T.StructField("lower", T.DoubleType()), T.StructField("upper", T.DoubleType()),
])


def _auto_fn(min_bars: int, z: float):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts")
        y = pdf["close"].to_numpy(dtype="float64")
        if len(y) < min_bars:
            return pd.DataFrame(columns=[f.name for f in AUTO_SCHEMA.fields])
        res = auto_ar(y)
        if res is None:
            return pd.DataFrame(columns=[f.name for f in AUTO_SCHEMA.fields])
        p, d, point, sigma2 = res
        half = z * float(np.sqrt(sigma2))
        return pd.DataFrame({
            "symbol": [pdf["symbol"].iloc[0]], "timeframe": [pdf["timeframe"].iloc[0]],
            "as_of": [pdf["bar_end"].iloc[-1]], "p": [p], "d": [d],
            "point": [point], "lower": [point - half], "upper": [point + half],
        })
    return fit


def auto_forecast(bars: DataFrame, lookback: int = 200, level_z: float = Z95, min_bars: int = 10,
                  keys: Sequence[str] = SERIES) -> DataFrame:
    """Next close per series with a normal interval, from the AIC-best AR(p) on closes differenced d times."""
    from barwise.functions.time import bar_end
    last = latest_bars(bars, lookback, keys=keys).select(*keys, "ts", "close", bar_end().alias("bar_end"))
    return last.groupBy(*keys).applyInPandas(_auto_fn(min_bars, level_z), AUTO_SCHEMA)


def hannan_rissanen_111(y: np.ndarray, ar_order: int = 4) -> tuple[float, float, float, np.ndarray, float]:
    """ARIMA(1,1,1) by two-stage least squares on first differences.

    Stage one takes residuals of an AR(``ar_order``) with intercept; stage two
    regresses ``w_t`` on ``1, w_(t-1), e_(t-1)``. Returns (c, phi, theta, w, last
    stage-two residual).
    """
    w = np.diff(y.astype("float64"))
    n = len(w)
    X1 = _lag_matrix(w, ar_order)
    e = np.full(n, np.nan)
    e[ar_order:] = w[ar_order:] - X1 @ _lstsq(X1, w[ar_order:])
    start = ar_order + 1
    X2 = np.column_stack([np.ones(n - start), w[start - 1:n - 1], e[start - 1:n - 1]])
    c, phi, theta = _lstsq(X2, w[start:])
    last_resid = float(w[-1] - (c + phi * w[-2] + theta * e[-2]))
    return float(c), float(phi), float(theta), w, last_resid


def arima_path(y: np.ndarray, h: int) -> tuple[float, float, float]:
    """(phi, theta, point): the close h steps ahead, future errors 0."""
    c, phi, theta, w, e_last = hannan_rissanen_111(y)
    w_prev, e_prev, total = w[-1], e_last, 0.0
    for _ in range(h):
        w_next = c + phi * w_prev + theta * e_prev
        total += w_next
        w_prev, e_prev = w_next, 0.0
    return phi, theta, float(y[-1] + total)


ARIMA_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("target_ts", T.TimestampType()),
    T.StructField("phi", T.DoubleType()), T.StructField("theta", T.DoubleType()),
    T.StructField("point", T.DoubleType()),
])


def _arima_fn(min_bars: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts")
        if len(pdf) < min_bars:
            return pd.DataFrame(columns=[f.name for f in ARIMA_SCHEMA.fields])
        y = pdf["close"].to_numpy(dtype="float64")
        h = int(pdf["h"].iloc[-1])
        phi, theta, point = arima_path(y, h)
        return pd.DataFrame({"symbol": [pdf["symbol"].iloc[0]], "target_ts": [pdf["target_ts"].iloc[-1]],
                             "phi": [phi], "theta": [theta], "point": [point]})
    return fit


def arima_forecast(bars: DataFrame, timeframe: str = "15m", lookback: int = 96, target_step: str = "4h",
                   min_bars: int = 30) -> DataFrame:
    """ARIMA(1,1,1) close at the next ``target_step`` UTC boundary strictly after the last bar's end."""
    bar = timeframe_seconds(timeframe)
    step = timeframe_seconds(target_step)
    x = bars.filter(F.col("timeframe") == timeframe)
    last = latest_bars(x, lookback, keys=("symbol",))
    end = F.timestamp_seconds(F.unix_seconds("ts") + bar)
    target = F.timestamp_seconds(F.unix_seconds(bucket_start(end, step)) + step)
    last = last.select("symbol", "ts", "close", target.alias("target_ts"),
                       ((F.unix_seconds(target) - F.unix_seconds(end)) / bar).cast("int").alias("h"))
    return last.groupBy("symbol").applyInPandas(_arima_fn(min_bars), ARIMA_SCHEMA)


def trend_forecast(bars: DataFrame, timeframe: str = "15m", lookback: int = 96, step: str = "4h",
                   periods: int = 4) -> DataFrame:
    """Least-squares line of close against hours, read at the first ``step`` grid point after the last bar.

    ``periods`` grid points are laid out (``grid``); the nearest future one is
    reported. Two regression aggregates per symbol, no Python.
    """
    step_s = timeframe_seconds(step)
    x = latest_bars(bars.filter(F.col("timeframe") == timeframe), lookback, keys=("symbol",))
    t0 = F.min("ts").over(Window.partitionBy("symbol"))
    x = x.withColumn("t", (F.unix_micros("ts") - F.unix_micros(t0)) / F.lit(3_600_000_000.0))
    x = x.withColumn("t0", t0)
    g = x.groupBy("symbol").agg(
        F.count("*").alias("n"), F.max("ts").alias("last_ts"), F.first("t0").alias("t0"),
        F.regr_slope("close", "t").alias("slope"), F.regr_intercept("close", "t").alias("intercept"))
    g = g.filter((F.col("n") >= 2) & F.col("slope").isNotNull())
    first = F.unix_seconds(bucket_start("last_ts", step_s)) + step_s
    g = g.withColumn("grid", F.sequence(first, first + (periods - 1) * step_s, F.lit(step_s)))
    target = F.timestamp_seconds(F.col("grid")[0])
    t_target = (F.col("grid")[0] - F.unix_seconds("t0")) / F.lit(3600.0)
    return g.select("symbol", target.alias("target_ts"), "slope",
                    (F.col("intercept") + F.col("slope") * t_target).alias("point"))


FORECASTS = "symbol string, method string, point double, lower double, upper double, last double, actual double"


def trend_point(hours: np.ndarray, y: np.ndarray, at: float) -> float | None:
    """Value ``at`` a time of the least-squares line through closes ``y``; None for fewer than two times."""
    away = hours - hours.mean() if len(hours) else hours
    spread = away @ away
    return float(y.mean() + (away @ y) / spread * (at - hours.mean())) if spread else None


def past_forecasts(bars: DataFrame) -> DataFrame:
    """What each method would have said of the close 4 hours later, at every 4h boundary where 15m and 4h bars end.

    Each forecast sees only the bars that ended by then: 96 of 15m for ``arima`` and ``trend``, 200 of 4h for ``auto``. So the
    rows of one group are few at any length of history. ``last`` repeats the last close.
    """
    fine, step = bars.where("timeframe = '15m'"), 4 * 3600
    ends = fine.select("symbol", F.unix_seconds("ts").alias("end"), "close").withColumn("end", F.col("end") + 900).where(
        F.col("end") % step == 0)
    coarse = bars.where("timeframe = '4h'").select("symbol", (F.unix_seconds("ts") + step).alias("end"))
    actual = ends.select("symbol", (F.col("end") - step).alias("end"), F.col("close").alias("actual"))
    origins = ends.withColumnRenamed("close", "last").join(coarse, ["symbol", "end"], "left_semi").join(actual, ["symbol", "end"])
    origins = origins.withColumn("at", F.timestamp_seconds("end")).drop("end")
    history = bars_around(origins.withColumn("timeframe", F.lit("15m")), fine, 96).unionByName(
        bars_around(origins.withColumn("timeframe", F.lit("4h")), bars.where("timeframe = '4h'"), 200))

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("end_ts")
        symbol, at, last, actual = rows.iloc[0][["symbol", "at", "last", "actual"]]
        near, far = (rows[rows["timeframe"] == tf] for tf in ("15m", "4h"))
        y = near["close"].to_numpy(float)
        hours = (near["end_ts"] - at).dt.total_seconds().to_numpy() / 3600
        found = [("last", last, None, None), ("trend", trend_point(hours, y, 4.0), None, None)]
        if len(y) >= 30:
            found.append(("arima", arima_path(y, 16)[2], None, None))
        fit = auto_ar(far["close"].to_numpy(float)) if len(far) >= 10 else None
        if fit:
            half = Z95 * float(np.sqrt(fit[3]))
            found.append(("auto", fit[2], fit[2] - half, fit[2] + half))
        out = pd.DataFrame(found, columns=["method", "point", "lower", "upper"]).astype(
            {"point": float, "lower": float, "upper": float}).dropna(subset="point")
        return out.assign(symbol=symbol, last=last, actual=actual)[["symbol", "method", "point", "lower", "upper", "last", "actual"]]

    return history.groupBy("symbol", "at").applyInPandas(forecast, FORECASTS)


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Per symbol and method: median error in percent, share with the right direction, share inside the interval."""
    error = (F.col("point") - F.col("actual")) / F.col("actual") * 100
    right = F.signum(F.col("point") - F.col("last")) * F.signum(F.col("actual") - F.col("last")) > 0
    inside = F.col("actual").between(F.col("lower"), F.col("upper"))
    return forecasts.groupBy("symbol", "method").agg(
        F.count("*").alias("forecasts"), F.median(F.abs(error)).alias("median_abs_pct"), F.median(error).alias("median_pct"),
        F.avg(F.when(F.col("method") != "last", right.cast("double"))).alias("direction_rate"),
        F.avg(F.when(F.col("method") == "auto", inside.cast("double"))).alias("coverage"))
