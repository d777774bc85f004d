"""Moves after signals against plain loops over small made-up bars."""

from __future__ import annotations

import numpy as np
import pandas as pd

from barwise.operators.edges import signal_edge
from tests.bars_fixture import random_walk_bars, to_spark
from tests.frames import assert_same

HOURS = (1, 2, 6)


def test_edge_of_signals_over_the_usual_move(spark):
    bars = random_walk_bars({("AAAUSDT", "5m"): 700, ("BBBUSDT", "5m"): 300}, seed=8)
    bars = bars.drop(bars.index[[40, 41, 200, 450, 451, 452]])  # holes in the history
    close = {(row.symbol, row.ts + pd.Timedelta(minutes=5)): row.close for row in bars.itertuples()}
    random = np.random.default_rng(8)
    places = sorted(close)
    signals = [(*places[i], str(rule), "15m", str(side)) for i, rule, side in zip(
        random.integers(0, len(places), 200), random.choice(["a", "b"], 200), random.choice(["long", "short"], 200))]
    signals += [("AAAUSDT", pd.Timestamp("2001-01-01"), "a", "15m", "long"), ("CCCUSDT", places[0][1], "a", "15m", "long")]

    usual, measured = {}, []
    for hours in HOURS:
        length = pd.Timedelta(hours=hours)
        for symbol in ("AAAUSDT", "BBBUSDT"):
            usual[symbol, hours] = np.mean([(close[s, t + length] / price - 1) * 100 for (s, t), price in close.items()
                                            if s == symbol and (s, t + length) in close])
        for symbol, time, rule, timeframe, side in signals:
            if (symbol, time) in close and (symbol, time + length) in close:
                sign, first = (1 if side == "long" else -1), close[symbol, time]
                way = [close.get((symbol, time + pd.Timedelta(minutes=5 * i))) for i in range(1, 12 * hours + 1)]
                way = [sign * (price / first - 1) * 100 for price in way if price is not None]
                measured.append((rule, timeframe, side, hours, symbol, way[-1], sign * usual[symbol, hours], max(way), min(way)))
    want = pd.DataFrame(measured, columns=["rule", "timeframe", "side", "horizon_hours", "symbol", "move", "usual", "best", "worst"])
    want["won"] = (want["move"] > 0).astype(float)
    want = want.groupby(["rule", "timeframe", "side", "horizon_hours"]).agg(
        signals=("move", "size"), symbols=("symbol", "nunique"), mean_pct=("move", "mean"), usual_pct=("usual", "mean"),
        best_pct=("best", "mean"), worst_pct=("worst", "mean"), win_rate=("won", "mean")).reset_index()
    want.insert(8, "edge_pct", want["mean_pct"] - want["usual_pct"])

    table = spark.createDataFrame(pd.DataFrame(signals, columns=["symbol", "signal_ts", "rule", "timeframe", "side"]))
    assert_same(signal_edge(table, to_spark(spark, bars), HOURS).toPandas(), want)
