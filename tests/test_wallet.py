"""A shared wallet against its definition, on random trades made up for the test."""

from __future__ import annotations

import numpy as np
import pandas as pd

from barwise.operators.wallet import RESULT, TRADE, shared_wallet
from tests.frames import assert_same


def test_wallet_shared_by_overlapping_trades(spark):
    random, start = np.random.default_rng(4), pd.Timestamp("2024-05-01")
    trades = []
    for i in range(120):
        entry = start + pd.Timedelta(minutes=5 * int(random.integers(0, 400)))
        leaves = entry + pd.Timedelta(minutes=5 * int(random.integers(1, 40))) if i % 9 else pd.NaT
        price = float(random.uniform(50, 150))
        trades.append(("AAAUSDT" if i % 4 else "BBBUSDT", str(random.choice(["breakout", "scalp"])), start + pd.Timedelta(seconds=i),
                       str(random.choice(["long", "short"])), entry, leaves, price, price * float(random.normal(1, 0.06)), 3.8))
    trades.append(("CCCUSDT", "scalp", start, "short", start, start + pd.Timedelta(hours=1), 100.0, 200.0, 2.0))  # loses more than all
    trades.append(("CCCUSDT", "scalp", start, "long", start + pd.Timedelta(hours=1), start + pd.Timedelta(hours=2), 100.0, 200.0, 2.0))
    trades.append(("CCCUSDT", "scalp", start, "none", pd.NaT, pd.NaT, None, None, 2.0))
    table = pd.DataFrame(trades, columns=[*TRADE, "entry_price", "exit_price", "multiple"])

    want = []
    for _, part in table[table["entry_ts"].notna()].groupby("symbol"):
        cash = {}

        def wallet(time):
            return 1 + sum(profit for i, profit in cash.items() if part["exit_ts"][i] <= time)

        # In order of entry, all trades that end by then have their profit already.
        for i, row in part.sort_values("entry_ts").iterrows():
            if pd.notna(row["exit_ts"]):
                gain = (row["exit_price"] / row["entry_price"] - 1) * (1 if row["side"] == "long" else -1)
                cash[i] = row["multiple"] * max(0, wallet(row["entry_ts"])) * gain
        for i, row in part.iterrows():
            before, after, fall = wallet(row["entry_ts"]), None, None
            if i in cash:
                after = wallet(row["exit_ts"])
                highest = max([1.0] + [wallet(time) for time in part["exit_ts"] if time <= row["exit_ts"]])
                fall = 100 * (1 - after / highest)
            want.append((*row[TRADE], before, row["multiple"] * max(0, before), cash.get(i), after, fall))
    ddl = ("symbol string, rule string, signal_ts timestamp, side string, entry_ts timestamp, exit_ts timestamp, "
           "entry_price double, exit_price double, multiple double")
    got = shared_wallet(spark.createDataFrame(table, ddl)).toPandas()
    assert_same(got, pd.DataFrame(want, columns=TRADE + RESULT))
    assert shared_wallet(spark.createDataFrame([], ddl)).count() == 0
