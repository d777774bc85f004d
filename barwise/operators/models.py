"""MLlib models on the per-bar feature table: direction forests, indicator regressors, next-range regression.

Models are pooled over symbols and fitted one per timeframe. Inputs are
standardised per series with statistics of that series' train rows only, so
price levels of different symbols share one model and no test row reaches a
fit. The prepared table is written once, partitioned by timeframe, and each
fit reads only its own partition.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.operators.features import FULL_FEATURES, OHLCV, train_stats, zscore
from barwise.schema import SERIES

DEFAULT_TREES = 100
DEFAULT_DEPTH = 6
DEFAULT_SEED = 7
FITS_AT_ONCE = 4


def standardised_features(df: DataFrame, cols: Sequence[str], train: Column,
                          keys: Sequence[str] = SERIES) -> DataFrame:
    """Add ``z_<c>`` per feature with train-row statistics of the series.

    A flat feature becomes 0, and so do all features of a series without train rows, which keeps its test rows.
    """
    x = train_stats(df, cols, train, keys)
    x = x.withColumns({f"z_{c}": F.when(F.col(c).isNotNull(), F.coalesce(zscore(c, zero_when_flat=True), F.lit(0.0)))
                       for c in cols})
    return x.drop(*[f"mean_{c}" for c in cols if c != "close"], *[f"sd_{c}" for c in cols if c != "close"])


def series_stats(prepared: DataFrame, cols: Sequence[str] = FULL_FEATURES) -> DataFrame:
    """Per-series mean and population sd of each feature over train rows (a partial aggregate, skew-safe)."""
    train = prepared.filter(F.col("is_test") == F.lit(False))
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.stddev_pop(c).alias(f"sd_{c}")]
    return train.groupBy(*SERIES).agg(*aggs)


def apply_stats(features: DataFrame, stats: DataFrame, cols: Sequence[str] = FULL_FEATURES) -> DataFrame:
    """``z_<c>`` from saved train statistics; like in ``standardised_features``, series without any get 0 throughout."""
    x = features.join(stats, list(SERIES), "left")
    return x.withColumns({f"z_{c}": F.when(F.col(c).isNotNull(), F.coalesce(zscore(c, zero_when_flat=True), F.lit(0.0)))
                          for c in cols})


def assembler(cols: Sequence[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=[f"z_{c}" for c in cols], outputCol=out, handleInvalid="error")


def forest_classifier(label: str, trees: int = DEFAULT_TREES, depth: int = DEFAULT_DEPTH,
                      seed: int = DEFAULT_SEED) -> RandomForestClassifier:
    return RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=trees, maxDepth=depth,
                                  seed=seed, probabilityCol="probability")


def forest_regressor(label: str, out: str, trees: int = DEFAULT_TREES, depth: int = DEFAULT_DEPTH,
                     seed: int = DEFAULT_SEED) -> RandomForestRegressor:
    return RandomForestRegressor(labelCol=label, featuresCol="features", predictionCol=out, numTrees=trees,
                                 maxDepth=depth, seed=seed)


def class1_probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def fit_direction(train: DataFrame, cols: Sequence[str] = FULL_FEATURES, label: str = "label_down",
                  trees: int = DEFAULT_TREES, depth: int = DEFAULT_DEPTH, seed: int = DEFAULT_SEED) -> PipelineModel:
    """Random forest on standardised features predicting ``label`` (1 = next close lower)."""
    rows = train.filter(F.col(label).isNotNull()).withColumn(label, F.col(label).cast("double"))
    pipe = Pipeline(stages=[assembler(cols), forest_classifier(label, trees, depth, seed)])
    return pipe.fit(rows)


def score_direction(model: PipelineModel, rows: DataFrame, out: str = "p_down", places: int = 4) -> DataFrame:
    """Class-1 probability of each row, rounded to ``places``."""
    scored = model.transform(rows)
    return scored.withColumn(out, F.round(class1_probability(), places)).drop(
        "features", "rawPrediction", "probability", "prediction")


def accuracy(label: str = "label_down", p: str = "p_down") -> Column:
    """Share of rows whose thresholded probability equals the label."""
    return F.avg(((F.col(p) >= 0.5).cast("int") == F.col(label)).cast("double"))


def train_direction_models(table: DataFrame, timeframes: Sequence[str], model_dir: str,
                           cols: Sequence[str] = FULL_FEATURES, trees: int = DEFAULT_TREES,
                           depth: int = DEFAULT_DEPTH, seed: int = DEFAULT_SEED) -> dict[str, PipelineModel]:
    """Fit and save one direction forest per timeframe from a prepared table partitioned by timeframe.

    The table holds ``z_<c>`` features, ``label_down`` and ``is_test``. Only
    rows with ``is_test = false`` are used. Models go to ``model_dir/<timeframe>``.
    """
    def fit(tf: str) -> PipelineModel | None:
        rows = table.filter((F.col("timeframe") == tf) & ~F.col("is_test"))
        if rows.limit(1).count() == 0:
            return None
        model = fit_direction(rows, cols, "label_down", trees, depth, seed)
        model.write().overwrite().save(os.path.join(model_dir, tf))
        return model

    # A forest is many short jobs, so several are grown at a time; the one of the finest bars would else run alone.
    with ThreadPool(FITS_AT_ONCE) as pool:
        models = pool.map(inheritable_thread_target(table.sparkSession)(fit), timeframes, chunksize=1)
    return {tf: model for tf, model in zip(timeframes, models) if model is not None}


def load_direction_model(model_dir: str, timeframe: str) -> PipelineModel:
    return PipelineModel.load(os.path.join(model_dir, timeframe))


def fit_indicator_models(train: DataFrame, cols: Sequence[str], trees: int = DEFAULT_TREES,
                         depth: int = DEFAULT_DEPTH, seed: int = DEFAULT_SEED) -> PipelineModel:
    """Two forests on the same bar's basic features: one for RSI, one for MACD in units of the close's sd."""
    pipe = Pipeline(stages=[
        assembler(cols),
        forest_regressor("rsi", "rsi_pred", trees, depth, seed),
        forest_regressor("macd_scaled", "macd_scaled_pred", trees, depth, seed + 1),
    ])
    return pipe.fit(train)


def flat_window(col: str = "window", out: str = "features") -> Column:
    """Flatten ``array<array<double>>`` into an MLlib vector, oldest bar first."""
    return array_to_vector(F.flatten(F.col(col))).alias(out)


def fit_range_models(train: DataFrame, reg: float = 0.1) -> tuple:
    """Two ridge regressions from a flattened history window to the bar's standardised high and low."""
    hi = LinearRegression(featuresCol="features", labelCol="target_high", predictionCol="z_high_pred",
                          regParam=reg, elasticNetParam=0.0).fit(train)
    lo = LinearRegression(featuresCol="features", labelCol="target_low", predictionCol="z_low_pred",
                          regParam=reg, elasticNetParam=0.0).fit(train)
    return hi, lo


RANGE_COLUMNS = [f"z_{c}" for c in OHLCV]
