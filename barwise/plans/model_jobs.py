"""Model jobs: feature table, labels and split, z-scores, history windows, forests, ridge range model and bull gate."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.functions.time import bar_end
from barwise.operators import features as FT
from barwise.operators import models as MD
from barwise.operators import windows as W
from barwise.operators.bars import resample
from barwise.plans.common import bars
from barwise.schema import BAR_KEY, SERIES
from barwise.session import materialize, scratch_path

GATE_TIMEFRAMES = ("1h", "2h", "4h", "6h", "8h", "1d")
GATE_RULE = ("4h", "8h", "1d")


def feature_table(spark: SparkSession, base: str, features: str = "full") -> DataFrame:
    """The 14-feature model table per bar (``features="small"``: the ten basic columns), warm-up rows dropped."""
    small = features == "small"
    return FT.feature_table(bars(spark, base), small=small)


def direction_labels(spark: SparkSession, base: str, test_fraction: float = 0.2) -> DataFrame:
    """Next-bar down/up labels on feature rows and the unshuffled per-series train/test split."""
    feats = FT.feature_table(bars(spark, base), keep_all=True)
    out = FT.direction_labels(feats, FT.FULL_FEATURES, test_fraction)
    return out.select(*BAR_KEY, "label_down", "label_up", "is_test")


def standardised_series(spark: SparkSession, base: str, test_fraction: float = 0.2) -> DataFrame:
    """Per-series OHLCV z-scores fitted on train bars, with the statistics needed to invert them."""
    z = FT.standardise(bars(spark, base), FT.OHLCV, test_fraction)
    return z.select(*BAR_KEY, *[f"z_{c}" for c in FT.OHLCV],
                    "mean_high", "sd_high", "mean_low", "sd_low", "mean_close", "sd_close")


def sequence_windows(spark: SparkSession, base: str, length: int = 20) -> DataFrame:
    """The previous ``length`` standardised bars of every bar, paired with its own z high and low."""
    z = FT.standardise(bars(spark, base), FT.OHLCV)
    w = FT.sequence_windows(z, length).filter(F.col("window").isNotNull())
    return w.select(*BAR_KEY, "window", F.col("z_high").alias("target_high"), F.col("z_low").alias("target_low"))


def prepared_direction_table(spark: SparkSession, b: DataFrame, path: str,
                             cols: Sequence[str] = FT.FULL_FEATURES, test_fraction: float = 0.2) -> DataFrame:
    """Features, labels, split and train-fitted z-scores for every series, written once by timeframe."""
    feats = FT.feature_table(b, keep_all=True)
    lab = FT.direction_labels(feats, cols, test_fraction)
    z = MD.standardised_features(lab, cols, F.col("is_test") == F.lit(False))
    newest = F.row_number().over(Window.partitionBy(*SERIES).orderBy(F.col("ts").desc())) == 1
    z = z.withColumn("is_newest", newest)
    z.write.mode("overwrite").partitionBy("timeframe").parquet(path)
    return spark.read.schema(z.schema).parquet(path)


def _accuracy_table(spark: SparkSession, scored: DataFrame, path: str) -> DataFrame:
    acc = scored.groupBy("timeframe").agg(MD.accuracy().alias("accuracy"), F.count("*").alias("test_rows"))
    acc.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def direction_model(spark: SparkSession, base: str, timeframes: Sequence[str] | None = None,
                    model_dir: str | None = None, trees: int = MD.DEFAULT_TREES, depth: int = MD.DEFAULT_DEPTH,
                    seed: int = MD.DEFAULT_SEED) -> DataFrame:
    """Pooled per-timeframe forests for the next-bar down move, for all timeframes by default; scores every test row.

    Models are saved under ``model_dir/<timeframe>``; test accuracy per
    timeframe is written to ``model_dir/accuracy``.
    """
    model_dir = model_dir or scratch_path(spark, "direction_models")
    table = prepared_direction_table(spark, bars(spark, base, timeframes), os.path.join(model_dir, "prepared"))
    if timeframes is None:
        timeframes = sorted(row["timeframe"] for row in table.select("timeframe").distinct().collect())
    models = MD.train_direction_models(table, timeframes, model_dir, FT.FULL_FEATURES, trees, depth, seed)
    parts = []
    for tf, model in models.items():
        test = table.filter((F.col("timeframe") == tf) & F.col("is_test"))
        parts.append(MD.score_direction(model, test).select(*BAR_KEY, "label_down", "p_down"))
    if not parts:
        return spark.createDataFrame([], "symbol string, timeframe string, ts timestamp, label_down int, p_down double")
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    scored_path = os.path.join(model_dir, "test_scores")
    scored.write.mode("overwrite").parquet(scored_path)
    scored = spark.read.parquet(scored_path)
    _accuracy_table(spark, scored, os.path.join(model_dir, "accuracy"))
    return scored


def indicator_model(spark: SparkSession, base: str, trees: int = MD.DEFAULT_TREES, depth: int = MD.DEFAULT_DEPTH,
                    seed: int = MD.DEFAULT_SEED, model_dir: str | None = None) -> DataFrame:
    """Forests estimating the same bar's RSI and MACD from the ten basic features; scores test rows.

    Features are z-scored per series on train rows; MACD is learned in units of
    the series' train standard deviation of close and scaled back, so one pooled
    model serves all price levels.
    """
    model_dir = model_dir or scratch_path(spark, "indicator_models")
    feats = FT.feature_table(bars(spark, base), keep_all=True)
    lab = FT.direction_labels(feats, FT.FULL_FEATURES)
    z = MD.standardised_features(lab, FT.SMALL_FEATURES, F.col("is_test") == F.lit(False))
    z = z.withColumn("macd_scaled", F.try_divide(F.col("macd"), F.nullif(F.col("sd_close"), F.lit(0.0))))
    path = os.path.join(model_dir, "prepared")
    z.write.mode("overwrite").parquet(path)
    z = spark.read.parquet(path)
    train = z.filter((F.col("is_test") == F.lit(False)) & F.col("macd_scaled").isNotNull())
    if train.isEmpty():
        return spark.createDataFrame([], "symbol string, timeframe string, ts timestamp, rsi double, "
                                         "rsi_pred double, macd double, macd_pred double, macd_positive boolean")
    model = MD.fit_indicator_models(train, FT.SMALL_FEATURES, trees, depth, seed)
    model.write().overwrite().save(os.path.join(model_dir, "model"))
    scored = model.transform(z.filter(F.col("is_test")))
    return scored.select(
        *BAR_KEY, "rsi", "rsi_pred", "macd",
        (F.col("macd_scaled_pred") * F.col("sd_close")).alias("macd_pred"),
    ).withColumn("macd_positive", F.col("macd_pred") > 0)


def range_forecasts(spark: SparkSession, b: DataFrame, model_dir: str, fitted_by: Column | None = None, length: int = 20,
                    reg: float = 0.1) -> DataFrame:
    """Ridge forecasts of the high and low that follow a bar: ``known_at`` (its end), ``forecast_high`` and ``forecast_low``.

    By default the models are fitted on all bars and forecast only what follows each series' newest. With ``fitted_by``,
    they are fitted on bars ended by then, and forecast after every bar that is the newest at that time or later.
    """
    following = W.lead(bar_end(), 1)
    eligible, wanted = None, following.isNull()
    if fitted_by is not None:
        eligible, wanted = bar_end() <= fitted_by, following.isNull() | (following > fitted_by)
    z = FT.standardise(b, FT.OHLCV, eligible=eligible)
    hist = FT.sequence_windows(z, length).withColumnRenamed("window", "hist")
    cur = FT.sequence_windows(hist, length, include_current=True).withColumnRenamed("window", "cur")
    cur = cur.withColumn("is_wanted", wanted)
    path = os.path.join(model_dir, "windows")
    cur.select(*BAR_KEY, "hist", "cur", "is_test", "is_wanted", "z_high", "z_low",
               "mean_high", "sd_high", "mean_low", "sd_low").write.mode("overwrite").parquet(path)
    t = spark.read.parquet(path)
    train = t.filter(F.col("hist").isNotNull() & ~F.col("is_test") & F.col("z_high").isNotNull()
                     & F.col("z_low").isNotNull()).select(
        MD.flat_window("hist"), F.col("z_high").alias("target_high"), F.col("z_low").alias("target_low"))
    if train.isEmpty():
        return spark.createDataFrame([], "symbol string, timeframe string, known_at timestamp, "
                                         "forecast_high double, forecast_low double")
    hi, lo = MD.fit_range_models(train, reg)
    hi.write().overwrite().save(os.path.join(model_dir, "high"))
    lo.write().overwrite().save(os.path.join(model_dir, "low"))
    last = t.filter(F.col("is_wanted") & F.col("cur").isNotNull()).select(
        *BAR_KEY, MD.flat_window("cur"), "mean_high", "sd_high", "mean_low", "sd_low")
    pred = lo.transform(hi.transform(last))
    return pred.select(
        *SERIES, bar_end().alias("known_at"),
        FT.unstandardise(F.col("z_high_pred"), F.col("mean_high"), F.col("sd_high")).alias("forecast_high"),
        FT.unstandardise(F.col("z_low_pred"), F.col("mean_low"), F.col("sd_low")).alias("forecast_low"))


def next_range_model(spark: SparkSession, base: str, timeframe: str = "4h", length: int = 20, reg: float = 0.1,
                     model_dir: str | None = None) -> DataFrame:
    """Ridge forecasts of the next bar's high and low per series from standardised history windows."""
    found = range_forecasts(spark, bars(spark, base, [timeframe]), model_dir or scratch_path(spark, "range_models"),
                            length=length, reg=reg)
    return found.withColumnRenamed("known_at", "forecast_ts")


def gate_bars(spark: SparkSession, base: str) -> DataFrame:
    """1h, 4h, 6h and 1d bars as loaded, plus 2h rolled up from 1h and 8h rolled up from 4h."""
    b = bars(spark, base, ["1h", "4h", "6h", "1d"])
    cols = ["symbol", "timeframe", "ts", "open", "high", "low", "close", "volume"]
    two = resample(b.filter(F.col("timeframe") == "1h"), ["2h"], "1h").select(*cols)
    eight = resample(b.filter(F.col("timeframe") == "4h"), ["8h"], "4h").select(*cols)
    return b.select(*cols).unionByName(two).unionByName(eight)


def train_and_gate(spark: SparkSession, base: str, model_dir: str | None = None, trees: int = MD.DEFAULT_TREES,
                   depth: int = MD.DEFAULT_DEPTH, seed: int = MD.DEFAULT_SEED, force: bool = False) -> DataFrame:
    """Per-timeframe direction forests, each symbol's newest bar scored, combined into the bull gate.

    ``gate = p_1d >= 0.5 and p_4h >= 0.45 and p_8h >= 0.45`` on ``p = 1 - P(down)``;
    false when any of the three is missing. ``force`` opens the gate whatever they say. Models and test accuracy are
    written under ``model_dir``.
    """
    model_dir = model_dir or scratch_path(spark, "gate_models")
    loaded = gate_bars(spark, base)
    table = prepared_direction_table(spark, loaded, os.path.join(model_dir, "prepared"))
    models = MD.train_direction_models(table, GATE_TIMEFRAMES, model_dir, FT.FULL_FEATURES, trees, depth, seed)
    prepared = table
    newest, tests = [], []
    for tf, model in models.items():
        rows = prepared.filter((F.col("timeframe") == tf) & (F.col("is_newest") | F.col("is_test")))
        scored = MD.score_direction(model, rows)
        newest.append(scored.filter(F.col("is_newest")).select("symbol", "timeframe", "p_down"))
        tests.append(scored.filter(F.col("is_test")).select("timeframe", "label_down", "p_down"))
    if tests:
        acc = tests[0]
        for t in tests[1:]:
            acc = acc.unionByName(t)
        _accuracy_table(spark, acc, os.path.join(model_dir, "accuracy"))
    symbols = loaded.select("symbol").distinct()
    if newest:
        p = newest[0]
        for n in newest[1:]:
            p = p.unionByName(n)
        p = p.withColumn("p", F.round(1.0 - F.col("p_down"), 4))
        wide = p.groupBy("symbol").pivot("timeframe", list(GATE_TIMEFRAMES)).agg(F.first("p"))
        wide = symbols.join(wide, "symbol", "left")
    else:
        wide = symbols.select("symbol", *[F.lit(None).cast("double").alias(tf) for tf in GATE_TIMEFRAMES])
    out = wide.select("symbol", *[F.col(f"`{tf}`").cast("double").alias(f"p_{tf}") for tf in GATE_TIMEFRAMES])
    return out.withColumn("gate", F.lit(True) if force else bull_gate())


def bull_gate() -> Column:
    """Whether the chances ``p_<timeframe>`` that the next close isn't lower allow buying; false if one is missing."""
    gate = (F.col("p_1d") >= 0.5) & (F.col("p_4h") >= 0.45) & (F.col("p_8h") >= 0.45)
    return F.coalesce(gate, F.lit(False))


def gate_history(spark: SparkSession, b: DataFrame, fitted_by: Column, model_dir: str, trees: int = MD.DEFAULT_TREES,
                 depth: int = MD.DEFAULT_DEPTH, seed: int = MD.DEFAULT_SEED) -> DataFrame:
    """Chances behind the gate from ``fitted_by`` on: symbol, timeframe, ``known_at`` and ``p``.

    The forests see only bars ended by then, and score every bar that is the newest of its series at that time or later.
    """
    b = b.where(F.col("timeframe").isin(*GATE_RULE))
    table = prepared_direction_table(spark, b.where(bar_end() <= fitted_by), os.path.join(model_dir, "prepared"))
    models = MD.train_direction_models(table, GATE_RULE, model_dir, FT.FULL_FEATURES, trees, depth, seed)
    following = W.lead(bar_end(), 1)
    features = FT.feature_table(b).withColumn("is_wanted", following.isNull() | (following > fitted_by))
    rows = materialize(MD.apply_stats(features.where("is_wanted"), MD.series_stats(table)))
    found = spark.createDataFrame([], "symbol string, timeframe string, known_at timestamp, p double")
    for timeframe, model in models.items():
        scored = MD.score_direction(model, rows.where(F.col("timeframe") == timeframe))
        found = found.unionByName(scored.select(*SERIES, bar_end().alias("known_at"), F.round(1.0 - F.col("p_down"), 4).alias("p")))
    return found
