"""Rule, screen, sweep and model jobs against plain pandas and NumPy calculations over the same tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from barwise.functions.time import timeframe_seconds
from barwise.plans import indicator_jobs, model_jobs, return_jobs, signal_jobs
from barwise.plans.common import bars
from tests.bars_fixture import to_spark
from tests.frames import assert_same
from tests.test_rules import reference, span


@pytest.fixture(scope="module")
def series(spark, small):
    """All bars with their indicators by (symbol, timeframe), in time order."""
    return {key: reference(part) for key, part in bars(spark, small).toPandas().groupby(["symbol", "timeframe"])}


def end_of(x: pd.DataFrame, timeframe: str) -> pd.Series:
    return x["ts"] + pd.Timedelta(seconds=timeframe_seconds(timeframe))


def spread(x: pd.DataFrame, k: float) -> pd.Series:
    return k * x["close"].rolling(20).std()


def test_volume_regime(spark, small, series):
    want = []
    for x in series.values():
        high, low = x["osc_pct"] >= 10, x["osc_pct"] <= 10
        before = high.shift(fill_value=False)
        want.append(x[["symbol", "timeframe", "ts"]].assign(
            osc=x["osc_pct"], spike=high & low.shift(fill_value=False), sustained=high & before,
            opposite=before.shift(fill_value=False) & before.shift(2, fill_value=False)))
    want = pd.concat(want)
    assert want["spike"].any() and want["opposite"].any()
    assert_same(signal_jobs.volume_regime_flags(spark, small, 10.0).toPandas(), want)


@pytest.mark.parametrize("k,min_range", [(3.2, 5.0), (1.5, 0.5)])
def test_band_touch(spark, small, series, k, min_range):
    want = []
    for (symbol, timeframe), x in series.items():
        if timeframe == "1h":
            middle, half = x["close"].rolling(20).mean(), spread(x, k)
            wide = (200 * half / x["close"] >= 1) & (50 * half / middle >= min_range)
            spike = (x["osc_pct"] >= 40) & (x["osc_pct"].shift() <= 40)
            rows = pd.DataFrame({"symbol": symbol, "timeframe": timeframe, "signal_ts": end_of(x, timeframe), "rule": "band_1h",
                                 "side": "long", "price": x["close"], "spike": spike, "multiple": np.where(spike, -1.2, 3.8)})
            want += [rows[wide & (x["low"] <= middle - half)], rows[wide & (x["high"] >= middle + half)].assign(side="short")]
    want = pd.concat(want)
    got = signal_jobs.band_touch_signals(spark, small, "1h", k, min_range).toPandas()
    assert len(want) or k > 2
    if len(want):
        assert_same(got, want)
    else:
        assert got.empty


def test_band_overrides(spark, small, series):
    signals = signal_jobs.band_reversal_signals(spark, small).toPandas()
    want = []
    for row in signals.itertuples():
        x = series[row.symbol, "5m"]
        at = int(np.flatnonzero(end_of(x, "5m") == row.signal_ts)[0])
        wide = 200 * spread(x, 3)[at] / x["close"][at] >= 4
        flipped = bool((x["osc_pct"][at - 3:at - 1] >= 40).all())
        side = row.side if not flipped else "short" if row.side == "long" else "long"
        want.append((row.symbol, "5m", row.signal_ts, row.side, side, flipped, "ema9" if wide else "ema20",
                     (x["ema9"] if wide else span(x["close"], 20))[at]))
    got = signal_jobs.band_rule_overrides(spark, small).toPandas()
    assert len(want)
    assert_same(got, pd.DataFrame(want, columns=got.columns))


def test_snapshot_and_momentum_screen(spark, small, series):
    values, screened = [], []
    for (symbol, timeframe), x in series.items():
        if timeframe == "6h":
            last, before = x.iloc[-1], x.iloc[-2]
            middle, half, r = x["close"].rolling(20).mean().iloc[-1], spread(x, 2.5).iloc[-1], 0.55 * (before["high"] - before["low"])
            move = x["close"].diff().fillna(0)
            up, down = span(move.clip(lower=0), 14).iloc[-1], span(-move.clip(upper=0), 14).iloc[-1]
            values.append((symbol, last["ts"], last["close"], r, before["close"] + r, before["close"] - r, last["ema9"], last["ema21"],
                           last["ema54"], middle + half, middle - half, before["k_span"], before["d_span"], 100 * up / (up + down)))
            gap, slow = x["ema9"] - x["ema21"], last["ema21"] - last["ema54"]
            now, then = gap.iloc[-1], gap.iloc[-2]
            if now > max(0, slow, then) or now < min(0, slow, then):
                screened.append((symbol, last["ts"], "long" if now > 0 else "short", now))
    got = signal_jobs.indicator_snapshot(spark, small).toPandas()
    assert_same(got, pd.DataFrame(values, columns=got.columns))
    found = signal_jobs.momentum_screen(spark, small).toPandas()
    assert sorted(zip(found["symbol"], found["ts"], found["side"])) == sorted(row[:3] for row in screened)
    np.testing.assert_allclose(found.sort_values("symbol")["gap"], [row[3] for row in sorted(screened)], rtol=1e-6)


def test_average_as_a_short_fetch_sees_it(spark, small, series):
    want = []
    for x in series.values():
        close = x["close"]
        seen = {f"ema{n}_lb": [span(close[max(0, i - 29):i + 1], n).iloc[-1] for i in range(len(x))] for n in (9, 21, 54)}
        want.append(x[["symbol", "timeframe", "ts"]].assign(**seen))
    assert_same(indicator_jobs.ema_lookback(spark, small, 30).toPandas(), pd.concat(want))


def breakout_ratio(x: pd.DataFrame, k: float, side: str = "long", mode: str = "standard"):
    """Level, whether it was hit and the ratio of each bar."""
    reach = k * (x["high"] - x["low"]).shift()
    level = x["open"] + reach if side == "long" else x["open"] - reach
    above = (side == "long") == (mode == "standard")
    hit = x["high"] > level if above else x["low"] < level
    gain = level / x["close"] if side == "short" and mode == "standard" else x["close"] / level
    return level, hit, gain.where(hit, 1.0)


def test_breakout_returns_in_both_modes(spark, small, series):
    want = []
    for x in series.values():
        for side in ("long", "short"):
            for mode in ("standard", "legacy"):
                level, hit, ratio = breakout_ratio(x, 0.5, side, mode)
                want.append(x[["symbol", "timeframe", "ts"]].assign(side=side, mode=mode, level=level, hit=hit, ratio=ratio))
    assert_same(return_jobs.breakout_returns(spark, small).toPandas(), pd.concat(want))


def test_refined_k_is_the_best_of_the_grid(spark, small, series):
    found = return_jobs.refine_k_search(spark, small).toPandas().set_index("symbol")
    assert set(found.index) == {symbol for symbol, timeframe in series if timeframe == "5m"}
    for symbol, row in found.iterrows():
        x = series[symbol, "5m"]
        best = max(breakout_ratio(x, k / 100)[2].prod() for k in range(20, 101))
        equity = breakout_ratio(x, row["k"])[2].cumprod()
        years = (x["ts"].iloc[-1] - x["ts"].iloc[0]) / pd.Timedelta(days=365)
        fall = min(0.0, (equity / equity.cummax() - 1).min())
        np.testing.assert_allclose(row[["growth", "total_return_pct", "annualised"]].astype(float), [
            best, best * 100 - 100, best ** (1 / years) - 1], rtol=1e-6)
        assert equity.iloc[-1] == pytest.approx(best) and row["max_drawdown_pct"] == pytest.approx(100 * fall, abs=6e-4)


def test_combined_signals_are_those_of_each_rule(spark, small):
    momentum, scalp = signal_jobs.ema_momentum_signals(spark, small), signal_jobs.scalp_signals(spark, small)
    parts = [signal_jobs.breakout_signals(spark, small), momentum.where("timeframe in ('5m', '15m')"), scalp.where("timeframe = '15m'"),
             signal_jobs.band_reversal_signals(spark, small), signal_jobs.band_reversal_extreme_signals(spark, small),
             signal_jobs.band_touch_signals(spark, small), signal_jobs.ha_trend_signals(spark, small), signal_jobs.ha_pullback_signals(spark, small)]
    got = signal_jobs.combined_signals(spark, small).toPandas()
    assert_same(got, pd.concat([part.select(*got.columns).toPandas() for part in parts]))


def test_gate_needs_all_three_chances(spark):
    rows = [(0.5, 0.45, 0.45, True), (0.49, 0.9, 0.9, False), (0.9, 0.44, 0.9, False), (0.9, 0.9, 0.44, False), (None, 0.9, 0.9, False),
            (0.9, None, 0.9, False), (0.9, 0.9, None, False)]
    table = spark.createDataFrame(rows, "p_1d double, p_4h double, p_8h double, expected boolean")
    assert table.where(model_jobs.bull_gate() != table["expected"]).count() == 0


def test_range_model_continues_a_regular_swing(spark, tmp_path):
    step = np.arange(401)
    close = 100 + 5 * np.sin(2 * np.pi * step / 16)
    x = pd.DataFrame({"symbol": "AAAUSDT", "timeframe": "4h", "ts": pd.Timestamp("2024-01-01") + pd.Timedelta(hours=4) * step,
                      "open": np.roll(close, 1), "high": close + 3, "low": close - 3, "close": close, "volume": 10.0 + step % 5})
    [row] = model_jobs.range_forecasts(spark, to_spark(spark, x[:-1]), str(tmp_path)).collect()
    assert pd.Timestamp(row.known_at) == x["ts"].iloc[-1]
    assert abs(row.forecast_high - x["high"].iloc[-1]) < 0.5 and abs(row.forecast_low - x["low"].iloc[-1]) < 0.5


def test_indicator_model_follows_the_indicators(spark, small, series):
    got = model_jobs.indicator_model(spark, small, trees=20).toPandas()
    features = indicator_jobs.macd_table(spark, small).toPandas()[["symbol", "timeframe", "ts", "macd"]]
    both = got.merge(features, on=["symbol", "timeframe", "ts"], suffixes=("", "_known"))
    assert len(both) == len(got) > 0
    np.testing.assert_allclose(both["macd"], both["macd_known"], rtol=1e-6, atol=1e-9)
    assert (got["macd_positive"] == (got["macd_pred"] > 0)).all()
    assert np.corrcoef(got["rsi"], got["rsi_pred"])[0, 1] > 0.5
    assert ((got["macd"] > 0) == got["macd_positive"]).mean() > 0.6
