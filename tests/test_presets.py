"""The preset summary equals a direct pandas summary of the same trades."""

from __future__ import annotations

import numpy as np
import pandas as pd

from barwise.plans import preset_jobs as PJ


def test_trade_summary_matches_pandas(spark):
    # Trades made up for the test, with a loss, a flat trade and a missing profit.
    trades = pd.DataFrame({
        "preset": ["a", "a", "a", "b", "b"], "symbol": ["X", "X", "X", "X", "Y"],
        "pnl_pct": [2.0, -1.0, 0.0, 5.0, None]})
    got = PJ.trade_summary(spark.createDataFrame(trades, "preset string, symbol string, pnl_pct double"))
    got = got.toPandas().set_index(["preset", "symbol"]).sort_index()
    assert list(got.index) == [("a", "X"), ("b", "X")]
    a = got.loc[("a", "X")]
    assert a["trades"] == 3 and np.isclose(a["win_rate"], 1 / 3)
    assert np.isclose(a["avg_pnl_pct"], 1 / 3) and a["worst_pnl_pct"] == -1.0
    assert np.isclose(a["growth"], 1.02 * 0.99)


def test_scalp_trades_wait_for_their_exit(spark):
    # Bars made up for the test: a stable pair that stays within 0.02% for 300 bars and then jumps by 1%.
    close = 1 + 2e-4 * np.sin(np.arange(300) / 5)
    close = np.append(close, [1.01] * 3)
    bars = pd.DataFrame({"symbol": "X", "timeframe": "15m", "ts": pd.date_range("2024-01-01", periods=303, freq="15min"),
                         "open": close, "high": close, "low": close, "close": close, "volume": 100.0})
    got = PJ.scalp_preset_trades(spark.createDataFrame(bars)).toPandas()
    first = got[got["entry_ts"] < "2024-01-03"]
    assert set(first["side"]) == {"long", "short"}
    assert set(zip(first["side"], first["outcome"])) == {("long", "target"), ("short", "stop")}


def test_preset_performance_runs_on_tables(spark, small):
    out = PJ.preset_performance(spark, small).toPandas()
    assert set(out["preset"]) <= {"band_5m", "band_15m", "band_1h", "ha_5m", "scalp_5m", "scalp_15m", "breakout_6h"}
    assert {"scalp_5m", "scalp_15m"} <= set(out["preset"])
    assert (out["win_rate"].between(0, 1)).all() and (out["trades"] > 0).all()
