"""Planted trends and cycles are continued exactly."""

from __future__ import annotations

import numpy as np
import pandas as pd

from barwise.operators.cycles import continue_cycles
from tests.bars_fixture import to_spark

START = pd.Timestamp("2024-05-01 00:15")


def wave(seconds, days):
    """Line, daily and weekly part of a made-up price."""
    day, week = 2 * np.pi * seconds / 86_400, 2 * np.pi * seconds / 604_800
    return (0.5 * seconds / 86_400, (3 * np.sin(day) - np.cos(3 * day)) * (days >= 2), (2 * np.cos(week) + np.sin(2 * week + 1)) * (days >= 14))


def test_planted_cycles_are_continued(spark):
    rows, lengths = [], {"LONGUSDT": 20, "WEEKUSDT": 6, "DAYUSDT": 1, "HOLEUSDT": 16}
    for symbol, days in lengths.items():
        for i in range(days * 96 + 1):
            if symbol != "HOLEUSDT" or i % 7 or i in (0, days * 96):
                rows.append((symbol, START + pd.Timedelta(minutes=15 * i), 100 + float(sum(wave(900.0 * i, days)))))
    rows += [("ONEUSDT", START, 5.0), *[("FEWUSDT", START + pd.Timedelta(days=i), 5.0 + i) for i in range(4)]]
    frame = pd.DataFrame(rows, columns=["symbol", "ts", "close"])
    found = {}
    for shift in (0.0, 1000.0):
        bars = to_spark(spark, frame.assign(close=frame["close"] + shift), "symbol string, ts timestamp, close double").repartition(5)
        found[shift] = continue_cycles(bars).toPandas().sort_values(["symbol", "target_ts"], ignore_index=True)
    got = found[0.0]
    assert got["symbol"].value_counts().to_dict() == dict.fromkeys(lengths, 4)
    for row in got.itertuples():
        last = 86_400.0 * lengths[row.symbol]
        then = (row.target_ts - START).total_seconds()
        assert then > last and row.target_ts == row.target_ts.floor("4h")
        parts = [b - a for a, b in zip(wave(last, lengths[row.symbol]), wave(then, lengths[row.symbol]))]
        np.testing.assert_allclose([row.trend, row.daily, row.weekly], parts, atol=1e-6)
        np.testing.assert_allclose(row.point, 100 + sum(wave(then, lengths[row.symbol])), atol=1e-6)
    np.testing.assert_allclose(found[1000.0]["point"], got["point"] + 1000, atol=1e-6)
