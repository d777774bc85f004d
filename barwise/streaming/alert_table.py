"""A table of alerts that follows corrected bars, and a log of what was sent.

After each micro-batch of the closed-bar stream, the symbols whose bars it changed are judged anew and their alerts
replaced: rows are added, changed or withdrawn, so that the table equals the same judgement over all bars. Each alert key is
sent once, when it is first seen, and stays in the log as it was sent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from barwise.sources.sinks import table_exists, upsert_partitions

BUCKETS = 64


def _replace_symbols(existing: DataFrame | None, judged: DataFrame) -> DataFrame:
    if existing is None:
        return judged
    return existing.join(judged.select("symbol").distinct(), "symbol", "left_anti").unionByName(judged)


def keep_alerts(judge: Callable[[DataFrame], DataFrame], schema: str, key: Sequence[str], timeframes: Sequence[str],
                alerts_path: str, log_path: str):
    """Callback for the closed-bar stream; ``judge`` turns all bars of some symbols into their alerts.

    ``schema`` and ``key`` include ``symbol`` and ``session_start``. A judged symbol also has a row without session, so that
    its old alerts go even if it has none now. A batch that runs again gives the same table and log.
    """
    def after(parsed: DataFrame, table: DataFrame, batch_id: int) -> None:
        spark = table.sparkSession
        touched = parsed.where(F.col("is_closed") & F.col("timeframe").isin(*timeframes)).select("symbol").distinct().persist()
        if touched.isEmpty():
            touched.unpersist()
            return
        bars = table.where(F.col("timeframe").isin(*timeframes)).join(touched, "symbol", "left_semi")
        judged = judge(bars).unionByName(touched, allowMissingColumns=True).withColumn(
            "bucket", F.pmod(F.hash("symbol"), F.lit(BUCKETS))).persist()  # the update reads it several times
        upsert_partitions(spark, alerts_path, judged, _replace_symbols, ["bucket"])
        judged.unpersist()
        current = read_alerts(spark, alerts_path, schema).join(touched, "symbol", "left_semi")
        if table_exists(spark, log_path):
            sent = spark.read.schema(schema + ", batch long").parquet(log_path).where(F.col("batch") < batch_id)
            current = current.join(sent, list(key), "left_anti")
        current.write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}")
        touched.unpersist()
    return after


def read_alerts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The alerts as they stand, or those of the log; none before the first batch."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where("session_start is not null").select(
        *spark.createDataFrame([], schema).columns)
