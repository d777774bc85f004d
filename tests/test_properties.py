"""Properties of the per-series operators on random bar tables built by the tests.

Appending bars never changes earlier values (no look-ahead); a series does not
depend on other series; RSI and stochastic lines stay in [0, 100]; drawdown is
never positive.
"""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barwise.operators import indicators as I
from barwise.operators import returns as R
from barwise.operators import signals as G
from tests.bars_fixture import random_walk_bars, to_spark

KEY = ["symbol", "timeframe", "ts"]
SETTINGS = settings(max_examples=2, deadline=None, suppress_health_check=list(HealthCheck))


def _indicators(df):
    x = I.smoothed(df, emas=(9, 21), rsis=[(14, "wilder"), (15, "span")], oscillator=(5, 10), heikin=True)
    x = I.stoch_rsi(x)
    return I.macd(x)


COLS = ["ema9", "ema21", "rsi_wilder14", "rsi_span15", "osc_pct", "ha_open", "k_line", "d_line", "macd", "signal"]


@SETTINGS
@given(n=st.integers(min_value=30, max_value=120), cut=st.integers(min_value=5, max_value=29),
       seed=st.integers(min_value=0, max_value=10_000))
def test_appending_bars_changes_nothing_earlier(spark, n, cut, seed):
    pdf = random_walk_bars({("AAAUSDT", "5m"): n}, seed=seed)
    full = _indicators(to_spark(spark, pdf)).toPandas().sort_values("ts").reset_index(drop=True)
    head = _indicators(to_spark(spark, pdf.iloc[: n - cut])).toPandas().sort_values("ts").reset_index(drop=True)
    for c in COLS:
        np.testing.assert_allclose(full[c].to_numpy(float)[: n - cut], head[c].to_numpy(float), rtol=1e-9,
                                   equal_nan=True)


@SETTINGS
@given(seed=st.integers(min_value=0, max_value=10_000))
def test_series_do_not_affect_each_other(spark, seed):
    both = random_walk_bars({("AAAUSDT", "15m"): 80, ("BBBUSDT", "15m"): 60}, seed=seed)
    alone = both[both.symbol == "AAAUSDT"]
    a = _indicators(to_spark(spark, both)).filter("symbol = 'AAAUSDT'").toPandas().sort_values("ts")
    b = _indicators(to_spark(spark, alone)).toPandas().sort_values("ts")
    for c in COLS:
        np.testing.assert_allclose(a[c].to_numpy(float), b[c].to_numpy(float), rtol=1e-9, equal_nan=True)


@SETTINGS
@given(seed=st.integers(min_value=0, max_value=10_000))
def test_bounds(spark, seed):
    pdf = random_walk_bars({("AAAUSDT", "1h"): 90, ("BBBUSDT", "4h"): 40}, seed=seed)
    x = _indicators(to_spark(spark, pdf)).toPandas()
    for c in ("rsi_wilder14", "rsi_span15", "k_line", "d_line"):
        v = x[c].dropna()
        assert ((v >= -1e-9) & (v <= 100 + 1e-9)).all()
    curve = R.equity_curve(to_spark(spark, pdf), 0.5, "long").toPandas()
    assert (curve["drawdown"].dropna() <= 1e-12).all()


@SETTINGS
@given(n=st.integers(min_value=60, max_value=150), seed=st.integers(min_value=0, max_value=10_000))
def test_signals_do_not_look_ahead(spark, n, seed):
    pdf = random_walk_bars({("AAAUSDT", "15m"): n}, seed=seed)
    last = pdf["ts"].iloc[-10]
    full = G.scalp(to_spark(spark, pdf)).toPandas()
    head = G.scalp(to_spark(spark, pdf[pdf.ts < last])).toPandas()
    full = full[full.signal_ts <= last].sort_values(["signal_ts", "side"]).reset_index(drop=True)
    head = head.sort_values(["signal_ts", "side"]).reset_index(drop=True)
    assert full[["signal_ts", "side"]].equals(head[["signal_ts", "side"]])
