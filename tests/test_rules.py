"""Indicators and rule signals against plain pandas calculations, bar by bar, on random bars built in the test."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from barwise.functions.time import timeframe_seconds
from barwise.operators import indicators as I
from barwise.operators import returns as R
from barwise.operators import signals as G
from barwise.operators import trades as X
from tests.bars_fixture import random_walk_bars, to_spark

SERIES = {("AAAUSDT", "5m"): 700, ("BBBUSDT", "6h"): 500, ("CCCUSDT", "1h"): 1}


@pytest.fixture(scope="module")
def pdf():
    bars = random_walk_bars(SERIES, seed=5)
    bars.loc[bars.index % 7 == 3, "close"] = bars["open"]  # flat bodies, so that some bars are dojis
    return bars


@pytest.fixture(scope="module")
def bars(spark, pdf):
    return to_spark(spark, pdf)


def smooth(values: pd.Series, alpha: float) -> pd.Series:
    return values.ewm(alpha=alpha, adjust=False).mean()


def span(values: pd.Series, n: int) -> pd.Series:
    return smooth(values, 2 / (n + 1))


def reference(series: pd.DataFrame) -> pd.DataFrame:
    """All indicators of one series, in time order."""
    x = series.sort_values("ts", ignore_index=True)
    c = x["close"]
    for n in (9, 18, 21, 54):
        x[f"ema{n}"] = span(c, n)
    x["macd"] = span(c, 12) - span(c, 26)
    x["signal"] = span(x["macd"], 9)
    move = c.diff()
    up, down = move.clip(lower=0), -move.clip(upper=0)
    x["wilder"] = 100 * smooth(up, 1 / 14) / (smooth(up, 1 / 14) + smooth(down, 1 / 14))
    up, down = up.fillna(0), down.fillna(0)
    for name, gain, loss in (("span", span(up, 15), span(down, 15)), ("sma", up.rolling(14).mean(), down.rolling(14).mean())):
        rsi = 100 * gain / (gain + loss)
        low, high = rsi.rolling(14).min(), rsi.rolling(14).max()
        x[f"k_{name}"] = (100 * (rsi - low) / (high - low)).rolling(3).mean()
        x[f"d_{name}"] = x[f"k_{name}"].rolling(3).mean()
    e5, e10 = span(x["volume"], 5), span(x["volume"], 10)
    x["osc_pct"], x["osc_abs"] = 100 * (e5 - e10) / e5, e5 - e10
    x["ha_close"] = x[["open", "high", "low", "close"]].mean(axis=1)
    ha_open = [x["open"][0]]
    for previous in x["ha_close"][:-1]:
        ha_open.append((ha_open[-1] + previous) / 2)
    x["ha_open"] = ha_open
    size = x[["high", "ha_open", "ha_close"]].max(axis=1) - x[["low", "ha_open", "ha_close"]].min(axis=1)
    x["ha_doji"] = (x["ha_close"] - x["ha_open"]).abs() <= 0.3 * size
    x["doji"] = (c - x["open"]).abs() <= 0.2 * (x["high"] - x["low"])
    above, below = x["ema9"] > x["ema18"], x["ema9"] < x["ema18"]
    x["cross_up"] = above & (x["ema9"].shift() <= x["ema18"].shift())
    x["cross_down"] = below & (x["ema9"].shift() >= x["ema18"].shift())
    return x


@pytest.fixture(scope="module")
def expected(pdf):
    return {key: reference(part) for key, part in pdf.groupby(["symbol", "timeframe"])}


def assert_columns(got, expected, pairs):
    got = got.toPandas()
    assert len(got) == sum(map(len, expected.values()))
    for key, want in expected.items():
        have = got[(got["symbol"] == key[0]) & (got["timeframe"] == key[1])].sort_values("ts")
        for column, reference_column in pairs.items():
            np.testing.assert_allclose(have[column].to_numpy(float), want[reference_column].to_numpy(float), rtol=1e-6, atol=1e-7)


def assert_signals(got, expected, rule, at_least=1):
    """``rule`` maps an indicator frame to {side: (fires, price)}."""
    want = {}
    for (symbol, timeframe), x in expected.items():
        end = x["ts"] + pd.Timedelta(seconds=timeframe_seconds(timeframe))
        for side, (fires, price) in rule(x).items():
            want |= {(symbol, end[i], side): price[i] for i in np.flatnonzero(fires)}
    rows = got.toPandas()
    have = {(r.symbol, r.signal_ts, r.side): r.price for r in rows.itertuples()}
    assert len(have) == len(rows) and have.keys() == want.keys() and len(want) >= at_least
    np.testing.assert_allclose([have[key] for key in want], list(want.values()), rtol=1e-9)


def test_macd_and_rsi(bars, expected):
    assert_columns(I.macd(bars), expected, {"macd": "macd", "signal": "signal"})
    assert_columns(I.rsi(bars, 14, "wilder"), expected, {"rsi": "wilder"})


@pytest.mark.parametrize("method", ["span", "sma"])
def test_stochastic_rsi(bars, expected, method):
    assert_columns(I.stoch_rsi(bars, method=method), expected, {"k_line": f"k_{method}", "d_line": f"d_{method}"})


def test_oscillator_and_heikin_ashi(bars, expected):
    assert_columns(I.volume_oscillator(bars), expected, {"osc_pct": "osc_pct", "osc_abs": "osc_abs"})
    assert_columns(I.heikin_ashi(bars), expected, {"ha_open": "ha_open", "ha_close": "ha_close", "ha_doji": "ha_doji"})


def test_crossovers(bars, expected):
    got = I.crossovers(I.emas(bars, (9, 18)))
    assert_columns(got, expected, {"cross_up": "cross_up", "cross_down": "cross_down"})
    since = {}
    for key, x in expected.items():
        last, since[key] = None, []
        for i, crossed in enumerate(x["cross_up"] | x["cross_down"]):
            last = i if crossed else last
            since[key].append(np.nan if last is None else i - last)
    assert_columns(got, {key: pd.DataFrame({"since": rows}) for key, rows in since.items()}, {"bars_since_cross": "since"})


def test_ema_momentum(bars, expected):
    def rule(x):
        g, h = x["ema9"] - x["ema21"], x["ema21"] - x["ema54"]
        return {"long": ((g > 0) & (g > h) & (g > g.shift()), x["close"]),
                "short": ((g < 0) & (g < h) & (g < g.shift()), x["close"])}
    assert_signals(G.ema_momentum(bars), expected, rule, 50)


@pytest.mark.parametrize("veto", [30.0, None])
def test_scalp(bars, expected, veto):
    def rule(x):
        k, d = x["k_span"].shift(), x["d_span"].shift()
        burst = (x["osc_pct"] > (np.inf if veto is None else veto)).astype(int)
        free = burst.shift().rolling(4, min_periods=1).max().fillna(0) == 0
        return {"long": (free & (x["close"] < x["ema21"]) & (k > 10) & (d < 10), x["close"]),
                "short": (free & (x["close"] > x["ema21"]) & (k < 90) & (d > 90), x["close"])}
    assert_signals(G.scalp(bars, veto), expected, rule, 5)


def test_breakout(bars, expected):
    def rule(x):
        p = x.shift()
        r = 0.55 * (p["high"] - p["low"])
        strong_long, strong_short = x["high"] > p["close"] + 2 * r, x["low"] < p["close"] - 2 * r
        free = p["doji"].eq(False) | strong_long | strong_short
        return {"long": (free & (x["high"] > p["close"] + r) & ((p["close"] > p["open"]) | strong_long)
                         & (p["k_span"] < 100) & (p["d_span"] < 95), p["close"] + r),
                "short": (free & (x["low"] < p["close"] - r) & ((p["close"] < p["open"]) | strong_short)
                          & (p["k_span"] > 0) & (p["d_span"] > 5), p["close"] - r)}
    assert_signals(G.breakout(bars), expected, rule, 50)


@pytest.mark.parametrize("k,min_width,skip_doji,price", [(1.5, 0.35, True, "mid"), (1.2, 1.0, False, "extreme")])
def test_band_reversal(bars, expected, k, min_width, skip_doji, price):
    def rule(x):
        middle, spread = x["close"].rolling(20).mean(), k * x["close"].rolling(20).std()
        wide = 100 * 2 * spread / x["close"] >= min_width
        one, two = x.shift(), x.shift(2)
        if skip_doji:
            wide &= one["doji"].eq(False)
        body = (one["open"] + one["close"]) / 2
        return {"long": (wide & (two["low"] <= (middle - spread).shift(2)) & (one["close"] >= one["open"]),
                         body if price == "mid" else two["low"]),
                "short": (wide & (two["high"] >= (middle + spread).shift(2)) & (one["close"] <= one["open"]),
                          body if price == "mid" else two["high"])}
    assert_signals(G.band_reversal(bars, k, min_width, skip_doji, price), expected, rule, 20)


def test_heikin_ashi_trend_and_pullback(bars, expected):
    def trend(x):
        close, first, osc = x["ha_close"], x["ha_open"], x["osc_abs"]
        return {"long": ((x["ema9"] > x["ema18"]) & (close > x["ema9"]) & (close > first) & (osc >= -5), x["close"]),
                "short": ((x["ema9"] < x["ema18"]) & (close < x["ema9"]) & (close < first) & (osc <= 5), x["close"])}

    def pullback(x):
        fires = {"long": np.zeros(len(x), bool), "short": np.zeros(len(x), bool)}
        side, confirmed, run = None, False, 0
        for i, bar in enumerate(x.itertuples()):
            if bar.cross_up or bar.cross_down:
                side, confirmed, run = "long" if bar.cross_up else "short", False, 0
            if side is None:
                continue
            sign = 1 if side == "long" else -1
            with_trend = sign * (bar.ha_close - bar.ha_open) > 0
            if confirmed and 1 <= run <= 2 and (with_trend or bar.ha_doji) and bar.osc_abs >= -5:
                fires[side][i], side = True, None
                continue
            pulled = not bar.ha_doji and sign * (bar.close - bar.ema9) < 0 and sign * (bar.ema9 - bar.ema18) > 0
            run = run + 1 if pulled else 0
            confirmed |= with_trend and sign * (bar.close - bar.ema9) > 0
        return {side: (rows, x["close"]) for side, rows in fires.items()}

    assert_signals(G.ha_trend(bars), expected, trend, 50)
    assert_signals(G.ha_pullback(bars), expected, pullback, 5)


def test_largest_drawdowns_of_a_known_curve(spark):
    start = pd.Timestamp("2024-01-01")
    curve = pd.DataFrame({"symbol": "A", "timeframe": "1h", "ts": start + pd.Timedelta(hours=1) * np.arange(4),
                          "equity": [1, 0.5, 10, 8]})
    curve["peak"] = curve["equity"].cummax()
    curve["drawdown"] = curve["equity"] / curve["peak"] - 1
    got = R.max_drawdown(spark.createDataFrame(curve)).toPandas().set_index("mode")
    assert (got["mdd_pct"]["absolute"], got["mdd_pct"]["relative"]) == (-20, -50)
    assert list(got.loc["absolute", ["peak_ts", "trough_ts"]]) == [curve["ts"][2], curve["ts"][3]]
    assert list(got.loc["relative", ["peak_ts", "trough_ts"]]) == [curve["ts"][0], curve["ts"][1]]


def test_trades_that_start_too_early_are_dropped(spark):
    def hour(n):
        return None if n is None else datetime(2024, 1, 1, n)

    spans = [("long", 0, 5), ("short", 1, 2), ("long", 4, 6), ("long", 5, 7), ("short", 2, None), ("short", 9, 10), ("long", 8, 9)]
    rows = [("A", "1h", hour(a), side, 1.0, "stop" if b else "open", hour(b), 1.0) for side, a, b in spans]
    trades = spark.createDataFrame(rows, X.NON_OVERLAP_SCHEMA)

    def kept(**kw):
        return sorted((r.side, r.signal_ts.hour) for r in X.non_overlapping(trades, **kw).collect())

    assert kept() == [("long", 0), ("long", 5), ("long", 8), ("short", 1), ("short", 2)]
    assert kept(cooldown_seconds=3600) == [("long", 0), ("long", 8), ("short", 1), ("short", 9)]
    assert kept(scope="symbol") == [("long", 0), ("long", 5), ("long", 8), ("short", 9)]


def test_a_signed_offset_makes_every_short_breakout_strong(spark):
    pdf = random_walk_bars({("AAAUSDT", "6h"): 300}, seed=12)
    series = to_spark(spark, pdf)
    levels = R.breakout_levels(series, 0.5, "prev_close", strong_offset=0.3).toPandas().sort_values("ts", ignore_index=True)
    before, reach = pdf["close"].shift(), 0.5 * (pdf["high"] - pdf["low"]).shift()
    np.testing.assert_allclose(levels["strong_long"], before + reach + 0.3)
    np.testing.assert_allclose(levels["strong_short"], before - reach + 0.3)
    found = G.breakout(series, strong_offset=0.3).toPandas()
    assert found[found["side"] == "short"]["is_strong"].all() and not found[found["side"] == "long"]["is_strong"].all()


def test_trades_of_different_rules_do_not_exclude_each_other(spark):
    at = datetime(2024, 1, 1)
    rows = [(rule, "A", "1h", at.replace(hour=start), "long", 1.0, "stop", at.replace(hour=end), 1.0)
            for rule, start, end in [("a", 0, 5), ("b", 1, 3), ("a", 2, 4), ("b", 2, 6), ("b", 3, 4)]]
    trades = spark.createDataFrame(rows, f"rule string, {X.NON_OVERLAP_SCHEMA}")
    got = X.non_overlapping(trades, by=["rule"]).collect()
    assert sorted((r.rule, r.signal_ts.hour) for r in got) == [("a", 0), ("b", 1), ("b", 3)]
