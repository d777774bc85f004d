"""The blocked exponential smoothing equals a direct loop, for any block length and with NULL inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from barwise.operators.recurrence import ema_columns, safe_block_bars
from tests.bars_fixture import random_walk_bars, to_spark


def _loop(x: np.ndarray, alpha: float) -> np.ndarray:
    out, y = np.full(len(x), np.nan), None
    for i, v in enumerate(x):
        if np.isnan(v):
            continue
        y = v if y is None else alpha * v + (1 - alpha) * y
        out[i] = y
    return out


def _frame(seed: int = 2) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    parts = []
    for sym, n in (("AAAUSDT", 230), ("BBBUSDT", 57), ("CCCUSDT", 1)):
        x = 100 + np.cumsum(rng.normal(size=n))
        x[rng.random(n) < 0.1] = np.nan
        if n > 5:
            x[:3] = np.nan
        ts = pd.Timestamp("2024-05-01") + pd.to_timedelta(np.arange(n) * 5, unit="m")
        parts.append(pd.DataFrame({"symbol": sym, "timeframe": "5m", "ts": ts, "x": x}))
    return pd.concat(parts, ignore_index=True)


@pytest.mark.parametrize("block_bars", [1, 7, 64, 4096])
def test_blocked_scan_equals_loop(spark, block_bars):
    pdf = _frame()
    df = spark.createDataFrame(pdf, "symbol string, timeframe string, ts timestamp, x double")
    specs = {"e_half": ("x", 0.5), "e_wilder": ("x", 1 / 14), "e_54": ("x", 2 / 55), "e_one": ("x", 1.0)}
    got = ema_columns(df, specs, block_bars=block_bars).toPandas().sort_values(["symbol", "ts"])
    for sym, g in got.groupby("symbol"):
        x = g["x"].to_numpy(dtype="float64")
        for out, (_src, a) in specs.items():
            np.testing.assert_allclose(g[out].to_numpy(dtype="float64"), _loop(x, a), rtol=1e-10, atol=1e-10,
                                       equal_nan=True)


def test_block_length_keeps_powers_finite():
    assert safe_block_bars([0.5]) < 1000
    assert safe_block_bars([2 / 55]) == 4096
    assert (1 - 0.5) ** -safe_block_bars([0.5]) < 1e300


def test_input_order_does_not_matter(spark):
    pdf = _frame(5)
    a = spark.createDataFrame(pdf, "symbol string, timeframe string, ts timestamp, x double")
    b = spark.createDataFrame(pdf.sample(frac=1.0, random_state=1), a.schema).repartition(3)
    ga = ema_columns(a, {"e": ("x", 0.2)}, block_bars=9).toPandas().sort_values(["symbol", "ts"])
    gb = ema_columns(b, {"e": ("x", 0.2)}, block_bars=9).toPandas().sort_values(["symbol", "ts"])
    np.testing.assert_allclose(ga["e"].to_numpy(dtype=float), gb["e"].to_numpy(dtype=float), equal_nan=True)


def test_level_prices_keep_all_averages_equal(spark):
    pdf = random_walk_bars({("AAAUSDT", "5m"): 300})
    pdf["close"] = 0.1
    got = ema_columns(to_spark(spark, pdf), {f"y{span}": ("close", 2 / (span + 1)) for span in (3, 9, 54)}, block_bars=40)
    assert set(got.select("y3", "y9", "y54").distinct().collect()) == {(0.1, 0.1, 0.1)}


def test_averages_that_fade_out_keep_their_ratio(spark):
    pdf = random_walk_bars({("AAAUSDT", "5m"): 900})
    pdf["volume"] = np.where(pdf.index < 5, 6.0, 0.0)
    bars = to_spark(spark, pdf).selectExpr("*", "volume / 2 as gain")
    last = ema_columns(bars, {"a": ("volume", 0.1), "b": ("gain", 0.1)}, block_bars=50).orderBy("ts").select("a", "b").tail(1)[0]
    assert 0 < last.a < 1e-30 and last.a / last.b == pytest.approx(2.0)
