"""Feature table, labels, split, z-scores and history windows against direct pandas versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from barwise.operators import features as FT
from tests.bars_fixture import random_walk_bars, to_spark

SERIES = {("AAAUSDT", "1h"): 300, ("BBBUSDT", "1h"): 180, ("AAAUSDT", "4h"): 130}


def _pandas_features(g: pd.DataFrame) -> pd.DataFrame:
    g = g.sort_values("ts").copy()
    for n in (5, 10, 20, 60, 120):
        g[f"ma{n}"] = g["close"].rolling(n).mean()
    d = g["close"].diff()
    gain, loss = d.clip(lower=0), (-d).clip(lower=0)
    G = gain.ewm(alpha=1 / 14, adjust=False).mean()
    L = loss.ewm(alpha=1 / 14, adjust=False).mean()
    g["rsi"] = 100 * G / (G + L)
    fast = g["close"].ewm(span=12, adjust=False).mean()
    slow = g["close"].ewm(span=26, adjust=False).mean()
    g["macd"] = fast - slow
    g["macdsignal"] = g["macd"].ewm(span=9, adjust=False).mean()
    g["macdhist"] = g["macd"] - g["macdsignal"]
    return g.dropna(subset=FT.FULL_FEATURES)


def test_feature_table_matches_pandas(spark):
    pdf = random_walk_bars(SERIES)
    got = FT.feature_table(to_spark(spark, pdf)).toPandas()
    want = pd.concat([_pandas_features(g) for _, g in pdf.groupby(["symbol", "timeframe"])])
    key = ["symbol", "timeframe", "ts"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)[got.columns]
    assert len(got) == len(want) == (300 - 119) + (180 - 119) + (130 - 119)
    for c in FT.FULL_FEATURES:
        np.testing.assert_allclose(got[c], want[c], rtol=1e-9, atol=1e-9)


def test_small_feature_set_drops_only_by_ten_columns(spark):
    pdf = random_walk_bars({("AAAUSDT", "1h"): 150})
    got = FT.feature_table(to_spark(spark, pdf), small=True).toPandas()
    assert list(got.columns)[3:] == FT.SMALL_FEATURES
    assert len(got) == 150 - 119


def test_labels_and_split(spark):
    pdf = random_walk_bars(SERIES)
    feats = FT.feature_table(to_spark(spark, pdf), keep_all=True)
    got = FT.direction_labels(feats).toPandas()
    for (sym, tf), g in got.groupby(["symbol", "timeframe"]):
        g = g.sort_values("ts")
        full = pdf[(pdf.symbol == sym) & (pdf.timeframe == tf)].sort_values("ts").reset_index(drop=True)
        nxt = full["close"].shift(-1)
        want_down = (nxt < full["close"]).astype(float).where(nxt.notna())
        merged = g.merge(full.assign(want=want_down)[["ts", "want"]], on="ts")
        assert np.array_equal(merged["label_down"].to_numpy(dtype=float), merged["want"].to_numpy(), equal_nan=True)
        assert g["label_down"].isna().sum() == 1 and pd.isna(g["label_down"].iloc[-1])
        n = g["label_down"].notna().sum()
        tests = g[g["is_test"] == True]
        assert len(tests) == math.ceil(0.2 * n)
        assert tests["ts"].min() > g[g["is_test"] == False]["ts"].max()
        assert pd.isna(g["is_test"].iloc[-1])


def test_standardise_uses_train_rows_and_inverts_exactly(spark):
    pdf = random_walk_bars({("AAAUSDT", "1h"): 50})
    z = FT.standardise(to_spark(spark, pdf)).toPandas().sort_values("ts").reset_index(drop=True)
    n_test = math.ceil(0.2 * 50)
    train = pdf.sort_values("ts").iloc[: 50 - n_test]
    assert z["is_test"].sum() == n_test
    for c in FT.OHLCV:
        assert np.isclose(z[f"mean_{c}"].iloc[0], train[c].mean())
        assert np.isclose(z[f"sd_{c}"].iloc[0], train[c].std(ddof=0))
        back = z[f"z_{c}"] * z[f"sd_{c}"] + z[f"mean_{c}"]
        np.testing.assert_allclose(back, z[c], rtol=1e-12)
    # A test row changing leaves the fitted statistics alone.
    pdf2 = pdf.copy()
    pdf2.loc[pdf2.index[-1], "close"] *= 10
    z2 = FT.standardise(to_spark(spark, pdf2)).toPandas()
    assert np.isclose(z2["mean_close"].iloc[0], z["mean_close"].iloc[0])


def test_flat_series_has_null_z(spark):
    pdf = random_walk_bars({("FLATUSDT", "1h"): 20})
    pdf["volume"] = 0.0
    z = FT.standardise(to_spark(spark, pdf)).toPandas()
    assert z["z_volume"].isna().all()


def test_sequence_windows_match_numpy(spark):
    pdf = random_walk_bars({("AAAUSDT", "1h"): 40})
    z = FT.standardise(to_spark(spark, pdf))
    got = FT.sequence_windows(z, 5).toPandas().sort_values("ts").reset_index(drop=True)
    mat = got[[f"z_{c}" for c in FT.OHLCV]].to_numpy()
    assert got["window"].iloc[:5].isna().all()
    for i in range(5, 40):
        np.testing.assert_allclose(np.array(list(got["window"].iloc[i])), mat[i - 5:i])
