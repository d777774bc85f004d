"""Bars rolled up to weeks and months, and the study of bar lengths, against plain loops."""

from __future__ import annotations

import numpy as np
import pandas as pd

from barwise.operators.bars import resample
from barwise.plans.return_jobs import study_timeframes
from tests.bars_fixture import random_walk_bars, to_spark

STARTS = {"4h": lambda ts: ts.floor("4h"), "1w": lambda ts: (ts - pd.Timedelta(days=ts.weekday())).normalize(),
          "1M": lambda ts: ts.normalize().replace(day=1)}


def rolled(pdf, timeframe):
    return pdf.groupby(pdf["ts"].map(STARTS[timeframe])).agg(
        {"open": "first", "high": "max", "low": "min", "close": "last", "volume": "sum"})


def test_weeks_start_on_monday_and_months_on_their_first_day(spark):
    pdf = random_walk_bars({("AAAUSDT", "5m"): 31 * 288 + 100})
    got = resample(to_spark(spark, pdf), list(STARTS)).toPandas()
    for timeframe in STARTS:
        part, want = got[got["timeframe"] == timeframe].sort_values("ts"), rolled(pdf, timeframe)
        assert list(part["ts"]) == list(want.index)
        np.testing.assert_allclose(part[list(want.columns)].to_numpy(float), want.to_numpy(float))
    assert list(got[got["timeframe"] == "1M"].sort_values("ts")["complete"]) == [True, False]


def test_study_finds_the_best_k_of_every_bar_length(spark):
    pdf = random_walk_bars({("AAAUSDT", "5m"): 9000, ("ONEUSDT", "5m"): 1})
    got = study_timeframes(to_spark(spark, pdf), tuple(STARTS)).toPandas().set_index(["symbol", "timeframe"])
    growths = {}
    for timeframe in STARTS:
        x = rolled(pdf[pdf["symbol"] == "AAAUSDT"], timeframe)
        size = (x["high"] - x["low"]).shift()
        best = (-np.inf,)
        for i in range(20, 101):
            level = x["open"] + i / 100 * size
            hit = x["high"] > level
            ratio = np.where(hit, x["close"] / level, 1.0)
            if ratio.prod() > best[0] + 1e-12:
                best = (ratio.prod(), i / 100, hit.sum(), ratio)
        row = got.loc["AAAUSDT", timeframe]
        assert (row["bars"], row["k"], row["trades"]) == (len(x), best[1], best[2])
        equity = best[3].cumprod()
        fall = (equity / np.maximum.accumulate(equity) - 1).min() * 100
        assert abs(row["growth"] - best[0]) < 1e-9 and abs(row["max_drawdown_pct"] - fall) < 1e-3
        growths[timeframe] = best[0]
    assert list(got.loc["AAAUSDT"].sort_values("place").index) == sorted(growths, key=lambda t: -growths[t])
    single = got.loc["ONEUSDT"].sort_values("place")
    assert list(single.index) == ["4h", "1w", "1M"] and set(single["k"]) == {0.2} and set(single["trades"]) == {0}
