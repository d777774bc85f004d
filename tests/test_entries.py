"""Forecast-anchored entries and session exits against direct pandas searches on bars built in the test."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from barwise.operators import entries as EN
from barwise.operators.forecasts import Z95, auto_ar
from tests.bars_fixture import random_walk_bars, to_spark


def _signals(spark, rows):
    return spark.createDataFrame(pd.DataFrame(rows), "symbol string, signal_ts timestamp, side string, "
                                                     "forecast_tf string, stop double")


def test_forecast_per_signal_uses_only_earlier_bars(spark):
    pdf = random_walk_bars({("AAAUSDT", "5m"): 600})
    bars = to_spark(spark, pdf)
    t1 = pd.Timestamp("2024-05-01 12:00")
    sig = _signals(spark, [{"symbol": "AAAUSDT", "signal_ts": t1, "side": "long", "forecast_tf": "5m",
                            "stop": 1.0}])
    got = EN.forecasts_at(sig, bars).toPandas().iloc[0]
    hist = pdf[pdf.ts < t1].sort_values("ts").tail(200)["close"].to_numpy()
    _p, _d, point, sigma2 = auto_ar(hist)
    assert got["f_bars"] == 144
    assert np.isclose(got["f_point"], point)
    assert np.isclose(got["f_lower"], point - Z95 * np.sqrt(sigma2))


def test_forecast_history_reaches_over_gaps(spark):
    pdf = random_walk_bars({("AAAUSDT", "5m"): 600})
    pdf = pdf.drop(index=range(300, 400))
    t1 = pdf["ts"].iloc[-1]
    sig = _signals(spark, [{"symbol": "AAAUSDT", "signal_ts": t1, "side": "long", "forecast_tf": "5m", "stop": 1.0}])
    got = EN.forecasts_at(sig, to_spark(spark, pdf)).toPandas().iloc[0]
    assert got["f_bars"] == 200
    assert np.isclose(got["f_point"], auto_ar(pdf["close"].to_numpy()[-201:-1])[2])


def test_session_exit_ladder(spark):
    pdf = random_walk_bars({("AAAUSDT", "5m"): 300})
    bars = to_spark(spark, pdf)
    t1 = pd.Timestamp("2024-05-01 06:00")
    entry = t1 + pd.Timedelta(minutes=30)
    after = pdf[(pdf.ts >= entry) & (pdf.ts < t1 + pd.Timedelta(hours=6))].sort_values("ts")
    level = float(after["close"].quantile(0.8))
    rows = [{"symbol": "AAAUSDT", "signal_ts": t1, "side": "long", "entry_ts": entry, "session_end":
             t1 + pd.Timedelta(hours=6), "level": level},
            {"symbol": "AAAUSDT", "signal_ts": t1, "side": "short", "entry_ts": entry, "session_end":
             t1 + pd.Timedelta(hours=6), "level": 1e9}]
    ent = spark.createDataFrame(pd.DataFrame(rows), "symbol string, signal_ts timestamp, side string, "
                                                    "entry_ts timestamp, session_end timestamp, level double")
    got = EN.session_exits(ent, bars, "5m", [("up", F.col("close") >= F.col("level"))]).toPandas()
    got = got.set_index("side")
    hit = after[after["close"] >= level].iloc[0]
    assert got.loc["long", "outcome"] == "up"
    assert pd.Timestamp(got.loc["long", "exit_ts"]) == hit["ts"] + pd.Timedelta(minutes=5)
    assert got.loc["long", "exit_price"] == hit["close"]
    last = after.iloc[-1]
    assert got.loc["short", "outcome"] == "session_end"
    assert got.loc["short", "exit_price"] == last["close"]


def test_corridor_levels(spark):
    rows = [{"symbol": "AAAUSDT", "forecast_high": 110.0, "forecast_low": 100.0, "gate": True, "price": 100.5,
             "cash": 50.0},
            {"symbol": "BBBUSDT", "forecast_high": 110.0, "forecast_low": 100.0, "gate": None, "price": 99.0,
             "cash": 50.0}]
    df = spark.createDataFrame(pd.DataFrame(rows), "symbol string, forecast_high double, forecast_low double, "
                                                   "gate boolean, price double, cash double")
    got = EN.corridor(df).toPandas().set_index("symbol")
    assert got.loc["AAAUSDT", "ease"] == 1.0 and got.loc["AAAUSDT", "buy_level"] == 101.0
    assert got.loc["AAAUSDT", "buy_allowed"] and got.loc["AAAUSDT", "buy_now"]
    assert list(got.loc["AAAUSDT", "sell_levels"]) == [109.0, 108.0, 107.0, 106.0, 105.0]
    assert not got.loc["BBBUSDT", "buy_allowed"]


def test_limit_cancelled_at_ema_touch_only_under_sustained_volume(spark):
    from barwise.plans.preset_jobs import _limit_fills
    # Bars made up for the test: the close reaches the EMA at 03:00, the low reaches the limit at 05:00.
    ts = pd.date_range("2024-05-01", periods=8, freq="h")
    bars = pd.DataFrame({"symbol": "AAAUSDT", "timeframe": "1h", "ts": ts,
                         "open": 100.0, "high": 101.0, "low": [99.0] * 5 + [94.0, 99.0, 99.0],
                         "close": 100.0, "volume": 1.0, "ema9": [105.0] * 3 + [99.5] + [105.0] * 4})
    b = spark.createDataFrame(bars, "symbol string, timeframe string, ts timestamp, open double, high double, "
                                    "low double, close double, volume double, ema9 double")
    ddl = "symbol string, timeframe string, signal_ts timestamp, side string, price double, sustained boolean"

    def fills(sustained: bool):
        sig = pd.DataFrame({"symbol": ["AAAUSDT"], "timeframe": ["1h"], "signal_ts": [ts[1]], "side": ["long"],
                            "price": [95.0], "sustained": [sustained]})
        return _limit_fills(spark.createDataFrame(sig, ddl), b, 6, "ema9").toPandas()

    assert len(fills(True)) == 0
    got = fills(False)
    assert len(got) == 1 and pd.Timestamp(got["fill_ts"].iloc[0]) == ts[5] + pd.Timedelta(hours=1)
