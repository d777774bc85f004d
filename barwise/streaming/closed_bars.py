"""Closed bars from a stream of candle polls, upserted into the bar table per micro-batch.

Each micro-batch parses its polls, sets unparseable payloads aside in a
quarantine folder named by the batch id, and merges the closed bar elements
into the closed-bar table, partitioned by timeframe and date: only the
partitions a batch touches are read and rewritten. A bar is replaced when a
later poll (by ``polled_at``, then ``poll_id``) carries it closed. The merge
only counts polls later than the stored winner, so a micro-batch replayed
after a failure leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.sources import klines as K
from barwise.sources.sinks import upsert_partitions
from barwise.streaming.common import is_heartbeat, start

PARTITIONS = ["timeframe", "date"]
PARSED_COLUMNS = ["poll_id", "symbol", "timeframe", "polled_at", "ts", *K.BAR_FIELDS, "is_closed"]
TABLE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("ts", T.TimestampType()),
    *[T.StructField(c, T.DoubleType()) for c in K.BAR_FIELDS],
    T.StructField("last_polled_at", T.TimestampType()), T.StructField("last_poll_id", T.LongType()),
    T.StructField("polls", T.LongType()), T.StructField("timeframe", T.StringType()),
    T.StructField("date", T.DateType()),
])


def merge_by_partition(existing: DataFrame | None, parsed: DataFrame) -> DataFrame:
    """``merge_closed_bars`` on the touched partitions, with the ``date`` partition column kept."""
    merged = K.merge_closed_bars(None if existing is None else existing.drop("date"), parsed.drop("date"))
    return merged.withColumn("date", F.to_date("ts"))


def closed_bar_batch(table_path: str, quarantine_path: str,
                     after: Callable[[DataFrame, DataFrame, int], None] | None = None):
    """The ``foreachBatch`` body: quarantine, parse, upsert; then ``after(parsed, table, batch_id)`` if given."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Payloads pack well, so a file that looks small can hold more than one task should parse.
        polls = batch.filter(~is_heartbeat()).repartition("poll_id")
        read = K.read_kline_polls(polls).select(*PARSED_COLUMNS, F.to_date("ts").alias("date"), "reason").persist()
        if read.isEmpty():
            read.unpersist()
            return
        read.filter(F.col("reason").isNotNull()).select(*K.QUARANTINE_COLUMNS).write.mode("overwrite").parquet(
            f"{quarantine_path}/batch={batch_id}")
        parsed = read.filter(F.col("is_closed").isNotNull()).drop("reason")
        upsert_partitions(spark, table_path, parsed.filter(F.col("is_closed")), merge_by_partition, PARTITIONS)
        if after is not None:
            after(parsed, read_table(spark, table_path), batch_id)
        read.unpersist()
    return handle


def start_closed_bars(polls: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                      available_now: bool = True, after=None) -> StreamingQuery:
    return start(polls, checkpoint, available_now,
                 foreach_batch=closed_bar_batch(table_path, quarantine_path, after))


def read_table(spark, table_path: str) -> DataFrame:
    """The stored closed-bar table (empty before the first closed bar)."""
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(fs_path):
        return spark.createDataFrame([], TABLE_SCHEMA)
    return spark.read.schema(TABLE_SCHEMA).parquet(table_path)


def closed_bar_table(spark, table_path: str) -> DataFrame:
    """The current closed-bar table with the public columns."""
    return read_table(spark, table_path).select(*K.CLOSED_BAR_COLUMNS)
