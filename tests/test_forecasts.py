"""Forecast solvers recover planted parameters; the Spark jobs equal the solvers run directly."""

from __future__ import annotations

import numpy as np
import pandas as pd

from barwise.operators import forecasts as FC
from tests.bars_fixture import random_walk_bars, to_spark


def test_auto_ar_picks_planted_ar1():
    rng = np.random.default_rng(3)
    y = np.zeros(2000)
    for t in range(1, 2000):
        y[t] = 5.0 + 0.7 * (y[t - 1] - 5.0) + rng.normal()
    p, d, point, sigma2 = FC.auto_ar(y + 100)
    assert d == 0 and p >= 1
    assert abs(sigma2 - 1.0) < 0.1


def test_auto_ar_random_walk_prefers_difference():
    rng = np.random.default_rng(4)
    y = 100 + np.cumsum(rng.normal(size=500))
    p, d, point, sigma2 = FC.auto_ar(y)
    assert d == 1


def test_hannan_rissanen_recovers_arima111():
    rng = np.random.default_rng(5)
    n, phi, theta = 20000, 0.6, -0.3
    e = rng.normal(size=n)
    w = np.zeros(n)
    for t in range(1, n):
        w[t] = phi * w[t - 1] + e[t] + theta * e[t - 1]
    y = 1000 + np.cumsum(w)
    c, phi_hat, theta_hat, _, _ = FC.hannan_rissanen_111(y)
    assert abs(phi_hat - phi) < 0.05 and abs(theta_hat - theta) < 0.05


def test_arima_forecast_job_equals_direct_solve(spark):
    pdf = random_walk_bars({("AAAUSDT", "15m"): 130, ("BBBUSDT", "15m"): 40, ("CCCUSDT", "15m"): 20})
    got = FC.arima_forecast(to_spark(spark, pdf)).toPandas().set_index("symbol")
    assert set(got.index) == {"AAAUSDT", "BBBUSDT"}
    for sym in got.index:
        g = pdf[pdf.symbol == sym].sort_values("ts").tail(96)
        end = g["ts"].iloc[-1] + pd.Timedelta(minutes=15)
        target = end.floor("4h") + pd.Timedelta(hours=4)
        h = int((target - end) / pd.Timedelta(minutes=15))
        assert 1 <= h <= 16
        phi, theta, point = FC.arima_path(g["close"].to_numpy(), h)
        assert pd.Timestamp(got.loc[sym, "target_ts"]) == target
        assert np.isclose(got.loc[sym, "point"], point) and np.isclose(got.loc[sym, "phi"], phi)


def test_auto_forecast_job_interval_and_min_bars(spark):
    pdf = random_walk_bars({("AAAUSDT", "1h"): 250, ("BBBUSDT", "1h"): 9})
    got = FC.auto_forecast(to_spark(spark, pdf)).toPandas()
    assert list(got["symbol"]) == ["AAAUSDT"]
    row = got.iloc[0]
    y = pdf[pdf.symbol == "AAAUSDT"].sort_values("ts")["close"].to_numpy()[-200:]
    p, d, point, sigma2 = FC.auto_ar(y)
    assert (row["p"], row["d"]) == (p, d)
    assert np.isclose(row["upper"] - row["point"], FC.Z95 * np.sqrt(sigma2))
    assert pd.Timestamp(row["as_of"]) == pdf[pdf.symbol == "AAAUSDT"]["ts"].max() + pd.Timedelta(hours=1)


def test_trend_forecast_exact_line(spark):
    pdf = random_walk_bars({("AAAUSDT", "15m"): 100})
    hours = np.arange(100) * 0.25
    pdf["close"] = 10.0 + 0.5 * hours
    got = FC.trend_forecast(to_spark(spark, pdf)).toPandas().iloc[0]
    last = pdf["ts"].max()
    target = last.floor("4h") + pd.Timedelta(hours=4)
    first = pdf["ts"].sort_values().iloc[-96]
    assert np.isclose(got["slope"], 0.5)
    assert np.isclose(got["point"], 10.0 + 0.5 * ((target - pdf["ts"].min()) / pd.Timedelta(hours=1)))
    assert pd.Timestamp(got["target_ts"]) == target and first < target
