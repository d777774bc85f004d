"""Direction forests learn a planted signal, fit on train rows only, and save what they fit."""

from __future__ import annotations

import os
from threading import Barrier

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from barwise.operators import features as FT
from barwise.operators import models as MD
from tests.bars_fixture import to_spark


def _planted(spark):
    """Rows whose label follows the sign of one feature; made up for the test."""
    rng = np.random.default_rng(11)
    n = 600
    x = rng.normal(size=n)
    rows = pd.DataFrame({c: rng.normal(size=n) for c in FT.FULL_FEATURES})
    rows["rsi"] = x
    rows["label_down"] = (x > 0).astype(int)
    rows["symbol"] = np.where(np.arange(n) % 2 == 0, "AAAUSDT", "BBBUSDT")
    rows["timeframe"] = "1h"
    rows["ts"] = pd.Timestamp("2024-05-01") + pd.to_timedelta(np.arange(n) // 2, unit="h")
    df = spark.createDataFrame(rows)
    df = FT.with_split(df, F.lit(True))
    return MD.standardised_features(df, FT.FULL_FEATURES, F.col("is_test") == F.lit(False))


def test_direction_forest_learns_planted_signal(spark, tmp_path):
    z = _planted(spark)
    path = str(tmp_path / "prepared")
    z.write.mode("overwrite").partitionBy("timeframe").parquet(path)
    table = spark.read.parquet(path)
    models = MD.train_direction_models(table, ["1h", "4h"], str(tmp_path / "m"), trees=20, depth=4)
    assert list(models) == ["1h"]
    assert os.path.isdir(tmp_path / "m" / "1h")
    test = spark.read.parquet(path).filter(F.col("is_test"))
    scored = MD.score_direction(MD.load_direction_model(str(tmp_path / "m"), "1h"), test)
    acc = scored.agg(MD.accuracy()).first()[0]
    assert acc > 0.9


def test_fit_ignores_test_rows(spark, tmp_path):
    z = _planted(spark)
    flipped = z.withColumn("label_down", F.when(F.col("is_test"), 1 - F.col("label_down"))
                           .otherwise(F.col("label_down")))
    a = MD.fit_direction(z.filter(~F.col("is_test")), trees=5, depth=3)
    b = MD.fit_direction(flipped.filter(~F.col("is_test")), trees=5, depth=3)
    rows = z.filter(F.col("is_test"))
    pa = MD.score_direction(a, rows).select("p_down").toPandas()
    pb = MD.score_direction(b, rows).select("p_down").toPandas()
    assert pa.equals(pb)


def test_forests_of_two_timeframes_grow_side_by_side(spark, tmp_path, monkeypatch):
    both, grow = Barrier(2, timeout=60), MD.fit_direction

    def fit(*args):
        both.wait()  # fails unless the other fit is under way too
        return grow(*args)

    monkeypatch.setattr(MD, "fit_direction", fit)
    rows = [(tf, False, i % 2, float(i)) for tf in ("1h", "4h") for i in range(20)]
    table = spark.createDataFrame(rows, "timeframe string, is_test boolean, label_down int, z_close double")
    models = MD.train_direction_models(table, ["1h", "1d", "4h"], str(tmp_path), ["close"], trees=2, depth=2)
    assert list(models) == ["1h", "4h"]
