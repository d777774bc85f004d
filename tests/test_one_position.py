"""Trades that exclude each other and corridor trades against plain loops."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwise.operators import free_trades
from barwise.operators.corridor import corridor_trades
from tests.bars_fixture import to_spark


@pytest.mark.parametrize("block", [4096, 7, 1])
def test_trades_are_taken_one_after_another(spark, monkeypatch, block):
    monkeypatch.setattr(free_trades, "BLOCK_TRADES", block)
    random = np.random.default_rng(block)
    rows = []
    for key, size in (("a", 120), ("b", 1), ("c", 60)):
        for i in range(size):
            start = int(random.integers(0, 300))
            never = key == "c" and random.random() < 0.05
            rows.append((key, start, i, None if never else start + int(random.choice([0, 1, 5, 40]))))
    trades = to_spark(spark, pd.DataFrame(rows, columns=["key", "start", "tie", "free"]).astype({"free": "Int64"}),
                      "key string, start long, tie long, free long")
    want = []
    for key in "abc":
        free = -1
        for row in sorted(row for row in rows if row[0] == key):
            if free is not None and row[1] >= free:
                want.append(row)
                free = row[3]
    got = free_trades.take_when_free(trades, ["key"], F.col("start"), F.col("free"), [F.col("tie")])
    assert sorted(map(tuple, got.collect())) == want
    assert free_trades.take_when_free(trades.limit(0), ["key"], F.col("start"), F.col("free")).count() == 0


def trades_by_loop(prices, corridors, forced):
    trades, entry = [], None
    for at, price in prices:
        c = corridors.get(at.floor("4h"))
        if c is None:
            continue
        high, low, gate, target = c
        ease = float(f"{(high - low) * 0.1 + 1e-9:.1f}")
        in_zone = price <= low + ease or (target is not None and price < target)
        if entry is None:
            if in_zone and (gate or forced) and low + ease < high - 5 * ease:
                entry = (at, price, high, low, gate)
        elif not in_zone:
            level = high - min(5, 1 + (at - entry[0]) // pd.Timedelta("1h")) * ease
            if price >= level:
                trades.append((*entry, at, price, level))
                entry = None
    return trades + ([(*entry, None, None, None)] if entry else [])


def test_corridor_trades_ease_their_exit_by_the_hour(spark):
    random = np.random.default_rng(2)
    start = pd.Timestamp("2024-05-01")
    # Prices and corridors made up for the test, with a gap in both.
    times = [start + pd.Timedelta(minutes=5 * i) for i in range(900) if not 200 < i < 230]
    prices = list(zip(times, np.round(100 + 4 * np.sin(np.arange(len(times)) / 35) + random.normal(0, 0.7, len(times)), 2).tolist()))
    corridors = {start + pd.Timedelta(hours=4 * i): (103.2 + i % 3, 96.0 - i % 2, bool(i % 3), [None, 90.0, 99.0][i % 3]) for i in range(19) if i != 9}
    corridors[start + pd.Timedelta(hours=16)] = (100.0, 99.9, True, None)
    table = pd.DataFrame([("AAAUSDT", since, *values) for since, values in corridors.items()],
                         columns=["symbol", "since", "forecast_high", "forecast_low", "gate", "long_target"])
    got = corridor_trades(
        to_spark(spark, pd.DataFrame([("AAAUSDT", *row) for row in prices], columns=["symbol", "at", "price"]), "symbol string, at timestamp, price double"),
        to_spark(spark, table, "symbol string, since timestamp, forecast_high double, forecast_low double, gate boolean, long_target double")).toPandas()
    columns = ["entry_ts", "entry_price", "forecast_high", "forecast_low", "gate", "exit_ts", "exit_price", "exit_level"]
    for forced in (False, True):
        found = got[got["forced"] == forced].sort_values("entry_ts")[columns]
        want = pd.DataFrame(trades_by_loop(prices, corridors, forced), columns=columns)
        assert len(want) > 4 and len(found) == len(want)
        for column in columns:
            if column in ("entry_ts", "exit_ts", "gate"):
                assert found[column].astype(str).tolist() == want[column].astype(str).tolist()
            else:
                np.testing.assert_allclose(found[column].astype(float), want[column].astype(float))
    assert set(got[got["forced"]]["entry_ts"]) != set(got[~got["forced"]]["entry_ts"])
