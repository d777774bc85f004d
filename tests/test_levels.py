"""Exit levels per signal and higher-timeframe context per bar, against pandas over the small tables."""

from __future__ import annotations

import numpy as np
import pandas as pd

from barwise.plans import signal_jobs, trade_jobs
from barwise.plans.common import bars
from tests.frames import assert_same


def test_context_uses_only_closed_higher_bars(spark, small):
    pdf = bars(spark, small, ["5m", "1h", "4h"]).toPandas().sort_values("ts")
    pdf["end"] = pdf["ts"] + pd.to_timedelta(pdf["timeframe"].str.replace("m", "min"))
    want = pdf[pdf["timeframe"] == "5m"][["symbol", "ts", "close", "end"]].sort_values("end")
    for timeframe, name in (("1h", "h1"), ("4h", "h4")):
        parts = []
        for _, x in pdf[pdf["timeframe"] == timeframe].groupby("symbol"):
            change = x["close"].diff().fillna(0.0)
            gain, loss = (part.clip(lower=0).ewm(span=14, adjust=False).mean() for part in (change, -change))
            parts.append(pd.DataFrame({
                "symbol": x["symbol"], "end": x["end"], f"{name}_ts": x["ts"],
                f"{name}_ema9": x["close"].ewm(span=9, adjust=False).mean(),
                f"{name}_ema21": x["close"].ewm(span=21, adjust=False).mean(), f"{name}_rsi": 100 * gain / (gain + loss)}))
        want = pd.merge_asof(want, pd.concat(parts).sort_values("end"), on="end", by="symbol")
    assert len(want) > 500
    assert_same(trade_jobs.multi_timeframe_context(spark, small).toPandas(), want.drop(columns="end"))


def test_exit_levels_of_breakout_signals(spark, small):
    signals = signal_jobs.breakout_signals(spark, small).toPandas()
    x = bars(spark, small, ["6h"]).toPandas().sort_values(["symbol", "ts"])
    by = x.groupby("symbol")
    middle, spread = (by["close"].transform(lambda c, how=how: getattr(c.rolling(20), how)()) for how in ("mean", "std"))
    x = x.assign(signal_ts=x["ts"] + pd.Timedelta("6h"), open1=by["open"].shift(), stop_prior=by["close"].shift(2),
                 upper=middle + 2.5 * spread, lower=middle - 2.5 * spread)
    want = signals.merge(x[["symbol", "signal_ts", "low", "high", "open1", "stop_prior", "upper", "lower"]])
    assert len(want) == len(signals) > 5
    long, price = want["side"] == "long", want["price"]
    want["stop_mid"] = (np.where(long, want["low"], want["high"]) + want["open1"]) / 2
    want["stop_valid"] = np.where(long, price > want["stop_mid"], price < want["stop_mid"])
    want["band_exit"] = np.where(long, want["upper"], want["lower"])
    want["target_pct"] = price * np.where(long, 1 + 1 / 150, 1 - 1 / 150)
    want["target_ratio"] = np.where(long, price * 1.003, price / 1.003)
    want["stop_ratio"] = np.where(long, price / 1.002, price * 1.002)
    got = trade_jobs.entry_exit_levels(spark, small).toPandas()
    assert_same(got, want[list(got.columns)])
