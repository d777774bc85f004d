"""Rules on the forming bar against the plain rules over history rebuilt for every moment."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwise.operators import indicators as I
from barwise.operators import signals as G
from barwise.operators.entries import pullback_entries
from barwise.operators.forming import FIRING, firing_moments, first_firings
from barwise.operators.pullback import follow_signal
from tests.bars_fixture import random_walk_bars, to_spark

SIX, FIVE = pd.Timedelta(hours=6), pd.Timedelta(minutes=5)


@pytest.fixture(scope="module")
def history():
    """6h bars of two symbols, one with a hole, and 5m bars of some of their sessions, one without its last bars."""
    coarse = random_walk_bars({("AAAUSDT", "6h"): 130, ("BBBUSDT", "6h"): 75}, seed=4)
    coarse = coarse.drop(coarse[(coarse["symbol"] == "AAAUSDT") & coarse["ts"].between("2024-05-28", "2024-05-28 12:00")].index)
    fine = random_walk_bars({(symbol, "5m"): 10 * 72 for symbol in ("AAAUSDT", "BBBUSDT", "NEWUSDT")}, seed=6, start="2024-05-27")
    for symbol, part in fine.groupby("symbol"):
        near = coarse[(coarse["symbol"] == symbol) & (coarse["ts"] < "2024-05-27")]["close"]
        fine.loc[part.index, ["open", "high", "low", "close"]] *= (near.iloc[-1] if len(near) else 100.0) / part["open"].iloc[0]
    return coarse, fine.drop(fine[fine["ts"].between("2024-05-27 10:00", "2024-05-27 11:55")].index)


def test_rules_see_the_forming_bar_as_their_newest(spark, history):
    coarse, fine = history
    rebuilt, moments = [], []
    for (symbol, start), session in fine.groupby(["symbol", fine["ts"].dt.floor("6h")]):
        before = coarse[(coarse["symbol"] == symbol) & (coarse["ts"] < start)]
        for n in range(1, len(session) + 1, 4):
            known = session.iloc[:n]
            x = {"symbol": symbol, "timeframe": "6h", "ts": start, "open": known["open"].iloc[0], "high": known["high"].max(),
                 "low": known["low"].min(), "close": known["close"].iloc[-1], "volume": known["volume"].sum()}
            moment = known["ts"].iloc[-1] + FIVE
            rebuilt.append(pd.concat([before, pd.DataFrame([x])]).assign(symbol=f"{symbol} {moment}"))
            moments.append((symbol, start, moment))
    series = to_spark(spark, pd.concat(rebuilt))
    newest = {f"{s} {moment}": start + SIX for s, start, moment in moments}
    exits = I.bollinger(series, 20, 2.5).toPandas().groupby("symbol")[["upper", "lower"]].last()
    want = {}
    for rule, found in (("breakout", G.breakout(series)), ("ema_momentum", G.ema_momentum(series).withColumn("is_strong", F.lit(False)))):
        for row in found.collect():
            if row["signal_ts"] == newest[row["symbol"]]:
                want[row["symbol"], rule, row["side"]] = row["is_strong"], exits.loc[row["symbol"]]["upper" if row["side"] == "long" else "lower"]
    tested = {(s, moment) for s, _, moment in moments}
    got = {(f"{row['symbol']} {row['moment']}", row["rule"], row["side"]): (row["is_strong"], row["band"])
           for row in firing_moments(to_spark(spark, fine), to_spark(spark, coarse)).collect() if (row["symbol"], row["moment"]) in tested}
    assert got.keys() == want.keys() and {rule for _, rule, _ in got} == {"breakout", "ema_momentum"}
    for key, (strong, band) in want.items():
        assert got[key][0] == strong
        assert got[key][1] == pytest.approx(band) or (got[key][1] is None and np.isnan(band))


def test_first_firings_count_the_moments_of_a_session(spark, history):
    coarse, fine = history
    fired = firing_moments(to_spark(spark, fine), to_spark(spark, coarse)).toPandas()
    last = (fine["ts"] + FIVE).groupby([fine["symbol"], fine["ts"].dt.floor("6h")]).max()
    firsts = first_firings(to_spark(spark, fired, "symbol string, session_start timestamp, moment timestamp, is_last boolean, price double, "
                                                  "rule string, side string, is_strong boolean, stop double, band double")).toPandas()
    assert len(firsts) == len(fired.drop_duplicates(FIRING))
    for row in firsts.itertuples():
        mine = fired[(fired[FIRING] == [getattr(row, name) for name in FIRING]).all(axis=1)]
        assert row.first_ts == mine["moment"].min() and row.fired_moments == len(mine)
        assert row.confirmed == (last[row.symbol, row.session_start] in set(mine["moment"]))


def test_entries_need_the_signal_to_hold_and_a_valid_stop(spark):
    start = pd.Timestamp("2024-05-01 06:00")
    # Moments made up for the test: time in minutes, price and stop of a long with its bound at 100.
    cases = {"enters": ([(10, 101, 90), (20, 99, 95), (25, 98, 90)], 20), "stop passed": ([(10, 99, 99.5), (15, 99, 98)], 15),
             "never beyond": ([(10, 100, 90), (300, 101, 90)], None), "too late": ([(360, 99, 90)], None),
             "at the signal": ([(5, 99, 90)], None)}
    fired = [(symbol, start, start + pd.Timedelta(minutes=at), "breakout", side, sign * price + shift, sign * stop + shift, 120.0)
             for symbol, (moments, _) in cases.items() for at, price, stop in moments
             for side, sign, shift in (("long", 1.0, 0.0), ("short", -1.0, 200.0))]
    signals = [(symbol, start, "breakout", side, start + pd.Timedelta(minutes=5), 100.0) for symbol in cases for side in ("long", "short")]
    signal = "symbol string, session_start timestamp, rule string, side string, signal_ts timestamp, bound double"
    moment = "symbol string, session_start timestamp, moment timestamp, rule string, side string, price double, stop double, band double"
    got = pullback_entries(*[to_spark(spark, pd.DataFrame(rows, columns=[field.split()[0] for field in ddl.split(", ")]), ddl)
                             for rows, ddl in ((signals, signal), (fired, moment))])
    assert {(row["symbol"], row["side"]): row["entry_ts"] for row in got.collect()} == {
        (symbol, side): None if at is None else start + pd.Timedelta(minutes=at)
        for symbol, (_, at) in cases.items() for side in ("long", "short")}


def test_a_signal_that_comes_and_goes_is_followed_while_it_holds():
    start = pd.Timestamp("2024-05-01 06:00")
    known = pd.DataFrame({"end_ts": [start - FIVE * i for i in range(40, 0, -1)], "close": 100 + np.sin(np.arange(40.0))})
    prices = pd.DataFrame({"end_ts": [start + FIVE * i for i in range(1, 8)], "close": [80.0, 81.0, 82.0, 83.0, 82.0, 70.0, 60.0]})
    history = pd.concat([known, prices], ignore_index=True)
    exits = {start + FIVE * 2: (85.0, 200.0), start + FIVE * 3: (75.0, 200.0), start + FIVE * 5: (10.0, 10.0)}
    found = follow_signal("long", start, start + SIX, np.nan, np.nan, 10.0, history, None, history, exits=exits)
    assert found[1:3] == (start + FIVE * 2, 81.0) and found[3:] == ("stop", start + FIVE * 3, 82.0)
    found = follow_signal("long", start, start + SIX, np.nan, np.nan, 10.0, history, history, history, exits=exits)
    assert found[1:3] != (start + FIVE * 2, 81.0)
