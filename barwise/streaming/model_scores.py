"""Score each newly closed bar with a saved direction model; the score table is keyed by bar.

The model and the per-series feature statistics it was fitted with are
loaded once when the stream starts, never refitted per batch. After each
micro-batch of the closed-bar stream, the touched series are rebuilt from
history (downloaded bars, overridden by closed bars from polls), their
features computed, and only the bars closed in this batch are scored. Scores
are merged into a versioned table by (symbol, timeframe, ts), so replaying a
batch leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.operators import features as FT
from barwise.operators import models as MD
from barwise.schema import SERIES
from barwise.sources.sinks import upsert

SCORE_KEY = ["symbol", "timeframe", "ts"]
SCORE_COLUMNS = [*SCORE_KEY, "p_down"]


def merge_scores(existing: DataFrame | None, new: DataFrame) -> DataFrame:
    if existing is None:
        return new
    return existing.join(new.select(*SCORE_KEY), SCORE_KEY, "left_anti").unionByName(new)


def score_after_batch(model: PipelineModel, stats: DataFrame, history: DataFrame, scores_path: str,
                      timeframe: str = "4h"):
    """Callback for the closed-bar stream: features for touched series, scores for bars closed in the batch."""
    bar_cols = ["symbol", "timeframe", "ts", *FT.OHLCV]
    hist = history.filter(F.col("timeframe") == timeframe).select(*bar_cols)

    def after(parsed: DataFrame, table: DataFrame, batch_id: int) -> None:
        spark = table.sparkSession
        new_keys = parsed.filter(F.col("is_closed") & (F.col("timeframe") == timeframe)).select(
            *SCORE_KEY).distinct().persist()
        if new_keys.isEmpty():
            new_keys.unpersist()
            return
        touched = new_keys.select(*SERIES).distinct()
        closed = table.filter(F.col("timeframe") == timeframe).select(*bar_cols).join(
            touched, list(SERIES), "left_semi")
        older = hist.join(touched, list(SERIES), "left_semi").join(closed.select(*SCORE_KEY), SCORE_KEY,
                                                                     "left_anti")
        feats = FT.feature_table(older.unionByName(closed)).join(new_keys, SCORE_KEY, "left_semi")
        scored = MD.score_direction(model, MD.apply_stats(feats, stats)).select(*SCORE_COLUMNS).persist()
        upsert(spark, scores_path, scored, merge_scores)  # reads the scores twice
        scored.unpersist()
        new_keys.unpersist()
    return after


def fit_and_save(spark, bars: DataFrame, model_dir: str, timeframe: str = "4h", trees: int = MD.DEFAULT_TREES,
                 depth: int = MD.DEFAULT_DEPTH, seed: int = MD.DEFAULT_SEED) -> bool:
    """Train the direction forest of one timeframe once and save it with its per-series feature statistics.

    Returns False when no series has enough history to train on.
    """
    from barwise.plans.model_jobs import prepared_direction_table
    table = prepared_direction_table(spark, bars.filter(F.col("timeframe") == timeframe), f"{model_dir}/prepared")
    models = MD.train_direction_models(table, [timeframe], model_dir, FT.FULL_FEATURES, trees, depth, seed)
    MD.series_stats(table).write.mode("overwrite").parquet(f"{model_dir}/stats")
    return bool(models)


def load_saved(spark, model_dir: str, timeframe: str = "4h") -> tuple[PipelineModel, DataFrame]:
    """The saved model and statistics, loaded once before the stream starts."""
    return MD.load_direction_model(model_dir, timeframe), spark.read.parquet(f"{model_dir}/stats")
