"""Replayed bots and the gapless bar history against plain loops over small made-up bars."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from barwise.operators.forecasts import auto_ar
from barwise.operators.pullback import pullback_trades
from barwise.plans.bot_jobs import replay_screen
from barwise.sources.candles import complete_history
from tests.bars_fixture import random_walk_bars, to_spark

SIGNAL = ("bot string, symbol string, signal_ts timestamp, side string, stop double, band double, gain double, "
          "first_tf string, renew_tf string")


def forecast(bars, time):
    known = bars[bars["end"] <= time]["close"].to_numpy()[-200:]
    if len(known) < 10:
        return None, None
    _, _, point, variance = auto_ar(known)
    return point - 1.959964 * variance ** 0.5, point + 1.959964 * variance ** 0.5


def trade_by_loop(signal, series):
    """The rules read off in price terms, over the whole history."""
    start, long = signal["signal_ts"], signal["side"] == "long"
    deadline = start + pd.Timedelta(hours=6)
    bound, entry = forecast(series[signal["first_tf"]], start)[0 if long else 1], None
    for _, bar in series["5m"].iterrows():
        time, price = bar["end"], bar["close"]
        if time <= start:
            continue
        if entry is None:
            if time >= deadline:
                return bound, None, None, "none", None, None
            if bound is None or (price >= bound if long else price <= bound):
                continue
            if signal["renew_tf"] and (signal["stop"] > price if long else signal["stop"] < price):
                bound = forecast(series[signal["renew_tf"]], time)[0 if long else 1]
                continue
            entry = time, price
        elif time >= deadline:
            return bound, *entry, "session", time, price
        elif price > signal["band"] if long else price < signal["band"]:
            return bound, *entry, "band", time, price
        elif price < signal["stop"] if long else price > signal["stop"]:
            return bound, *entry, "stop", time, price
        elif price > bound * (1 + signal["gain"]) if long else price < bound * (1 - signal["gain"]):
            return bound, *entry, "target", time, price
    return (bound, *(entry or (None, None)), "open" if entry else "none", None, None)


def test_pullback_trades_follow_the_rules(spark):
    pdf = random_walk_bars({("AAAUSDT", "5m"): 1500, ("AAAUSDT", "15m"): 500}, seed=5)
    pdf = pdf.drop(pdf[(pdf["timeframe"] == "5m") & pdf["ts"].between("2024-05-03 05:00", "2024-05-03 07:30")].index)
    pdf["end"] = pdf["ts"] + pd.to_timedelta(pdf["timeframe"].str.replace("m", "min"))
    series = {tf: part.sort_values("end") for tf, part in pdf.groupby("timeframe")}
    random, rows = np.random.default_rng(3), []
    for time in pd.date_range("2024-05-01", "2024-05-06 06:00", freq="6h"):
        near = series["5m"][series["5m"]["end"] <= max(time, series["5m"]["end"].iloc[0])]["close"].iloc[-1]
        for side, up in (("long", 1), ("short", -1)):
            for bot, first, renew in (("a", "5m", None), ("b", "15m", "5m"), ("c", "15m", "15m")):
                stop = near * (1 - up * random.choice([-0.01, 0.01, 0.04, 0.4]))
                rows.append((bot, "AAAUSDT", time, side, stop, near * (1 + up * random.choice([0.01, 0.06, 0.6])), random.choice([0.01, 0.5]), first, renew))
    rows.append(("a", "GONEUSDT", pd.Timestamp("2024-05-02"), "long", None, None, 0.01, "5m", None))
    names = [name.split()[0] for name in SIGNAL.split(", ")]
    signals = to_spark(spark, pd.DataFrame(rows, columns=names), SIGNAL)
    got = pullback_trades(signals, to_spark(spark, pdf.drop(columns="end"))).toPandas()
    got = got.set_index(["bot", "symbol", "signal_ts", "side"]).sort_index()
    assert len(got) == len(rows) and got.loc[("a", "GONEUSDT")]["outcome"].item() == "none"
    seen = set()
    for row in rows[:-1]:
        signal = dict(zip(names, row))
        found = got.loc[row[:4]]
        want = trade_by_loop(signal, series)
        values = found[["bound", "entry_ts", "entry_price", "outcome", "exit_ts", "exit_price"]]
        for value, expected in zip(values, want):
            if expected is None:
                assert pd.isna(value), (signal, want, list(values))
            elif isinstance(expected, float):
                assert value == pytest.approx(expected)
            else:
                assert value == expected, (signal, want, list(values))
        if want[5] is not None:
            profit = (want[5] - want[2]) / want[2] * 100
            assert found["pnl_pct"] == pytest.approx(profit if row[3] == "long" else -profit)
        seen.add(want[3])
    assert seen >= {"none", "session", "band", "stop", "target"}


def test_many_signals_share_one_reading_of_the_bars(spark, tmp_path, capsys):
    to_spark(spark, random_walk_bars({("AAAUSDT", "5m"): 600, ("AAAUSDT", "15m"): 200}, seed=6)).write.parquet(str(tmp_path / "bars"))
    rows = [(bot, "AAAUSDT", pd.Timestamp("2024-05-02"), side, 90.0, 110.0, 0.01, first, "5m")
            for bot, first in (("a", "5m"), ("b", "15m")) for side in ("long", "short")]
    signals = to_spark(spark, pd.DataFrame(rows, columns=[name.split()[0] for name in SIGNAL.split(", ")]), SIGNAL)
    trades = pullback_trades(signals, spark.read.parquet(str(tmp_path / "bars")))
    trades.explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 1
    assert trades.count() == 4


def test_screen_picks_the_best_of_the_surging_symbols(spark):
    symbols = ["AAAUSDT", "BBBUSDT", "CCCUSDT", "DDDUSDT", "NEWUSDT"]
    pdf = random_walk_bars({(symbol, "4h"): 40 + i for i, symbol in enumerate(symbols)}, seed=8)
    pdf.loc[pdf.index % 7 == 0, "volume"] *= 5
    seen = {symbol: pd.Timestamp("2024-05-04" if symbol == "NEWUSDT" else "2024-04-01") for symbol in symbols}
    quoted = to_spark(spark, pd.DataFrame(seen.items(), columns=["symbol", "seen_at"]), "symbol string, seen_at timestamp")
    got = replay_screen(to_spark(spark, pdf), quoted).toPandas().sort_values("as_of")
    want, equity = [], 1.0
    for time in sorted(pdf["ts"].unique()):
        ranked = []
        for symbol in symbols:
            known = pdf[(pdf["symbol"] == symbol) & (pdf["ts"] <= time)]
            volume = known["volume"].tail(6)
            if known["ts"].max() == time and seen[symbol] <= time + pd.Timedelta("4h") and volume.max() >= 1.5 * volume.mean():
                ranked.append((-volume.max() / volume.mean(), symbol))
        options = []
        for place, (_, symbol) in enumerate(sorted(ranked)[:3]):
            x = pdf[pdf["symbol"] == symbol]
            size = (x["high"] - x["low"]).shift()
            for k in range(1, 10):
                for sign, side in ((1, "long"), (-1, "short")):
                    level = x["open"] + sign * k / 10 * size
                    hit = x["high"] > level if sign == 1 else x["low"] < level
                    ratio = np.where(hit, (x["close"] / level) ** sign, 1.0)
                    now = int((x["ts"] <= time).sum())
                    following = (bool(hit.iloc[now]), ratio[now]) if now < len(x) else (None, None)
                    options.append((-ratio[:now].prod(), place, k, sign == -1, symbol, side, *following))
        if options:
            best = min(options, key=lambda option: (round(option[0], 12), *option[1:4]))
            equity *= best[7] or 1.0
            want.append((time + pd.Timedelta("4h"), best[4], best[5], best[2] / 10, best[6], best[7], equity))
    assert len(want) > 10 and len(got) == len(want)
    for row, expected in zip(got[["as_of", "symbol", "side", "k", "hit"]].to_numpy(), want):
        assert tuple(row) == expected[:5]
    np.testing.assert_allclose(got["equity"], [row[6] for row in want])


def test_history_takes_each_bar_from_the_best_source(spark):
    start = pd.Timestamp("2024-05-01")

    def bars(symbol, timeframe, places, price):
        step = pd.Timedelta(timeframe.replace("m", "min"))
        return [(symbol, timeframe, start + place * step, price, price + 1, price - 1, price, 1.0) for place in places]

    columns = ["symbol", "timeframe", "ts", "open", "high", "low", "close", "volume"]
    downloaded = bars("A", "5m", [0, 1, 3, 4, 5, 9], 10.0) + bars("A", "15m", [0], 20.0)
    polled = bars("A", "5m", [1, 2], 30.0) + bars("A", "15m", [4], 40.0) + bars("B", "5m", [0], 50.0)
    polled += [("A", "5m", start + pd.Timedelta("30min"), 5.0, 4.0, 3.0, 5.0, 1.0), ("A", "5m", start + pd.Timedelta("35min"), 5.0, 6.0, 3.0, None, 1.0)]
    got = complete_history(*[to_spark(spark, pd.DataFrame(rows, columns=columns)) for rows in (downloaded, polled)], ("5m", "15m"))
    got = {(row.symbol, row.timeframe, row.ts): (row.source, row.open) for row in got.collect()}
    want = {("A", "5m", place): ("download", 10.0) for place in (0, 1, 3, 4, 5, 9)}
    want |= {("A", "5m", 2): ("poll", 30.0), ("B", "5m", 0): ("poll", 50.0), ("A", "15m", 0): ("download", 20.0),
             ("A", "15m", 1): ("rolled", 10.0), ("A", "15m", 4): ("poll", 40.0)}
    want |= {("A", "5m", place): ("missing", None) for place in (6, 7, 8)}
    want |= {("A", "15m", place): ("missing", None) for place in (2, 3)}
    assert got == {(symbol, tf, start + place * pd.Timedelta(tf.replace("m", "min"))): found
                   for (symbol, tf, place), found in want.items()}
