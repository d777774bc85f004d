"""Live OHLCV bars from the trade tape: each bar is emitted once, when it is final, and never revised.

A tick is accepted when it reached the recorder within ``lateness`` of its
trade time; later ticks go to a side sink of dropped ticks instead. A bar is
final when the newest trade time lies beyond its end by ``lateness`` plus a
clock-skew margin, so every accepted tick still finds its bar open (the feed is
read in arrival order). Each micro-batch rolls up its own ticks and those still
waiting, and hands on only the ticks of bars that are open at its end. What is
kept between batches is therefore a few minutes of ticks, however large a batch is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwise.functions.time import bucket_start, timeframe_seconds
from barwise.operators.bars import ticks_to_bars
from barwise.schema import TICK_SCHEMA
from barwise.sources.sinks import append_once
from barwise.streaming.common import is_heartbeat, start

SKEW_SECONDS = 60


def _late(lateness_s: int):
    return (F.unix_micros("received_at") - F.unix_micros("ts")) > F.lit(lateness_s * 1_000_000)


def tick_bar_batch(bars_path: str, work_path: str, timeframe: str = "1m", lateness: str = "10 minutes"):
    """The ``foreachBatch`` body: bars ``symbol, timeframe, ts, open, high, low, close, volume, trades`` that became final.

    Waiting ticks lie in two folders below ``work_path`` that are written in turn, with the newest trade time so far as a
    heartbeat among them. A batch that is replayed after a failure finds the ticks as they were and adds no bar twice.
    """
    lat, secs = _interval_seconds(lateness), timeframe_seconds(timeframe)

    def is_final(newest: int | None) -> Column:
        if newest is None:
            return F.lit(False)
        return F.unix_micros(bucket_start("ts", secs)) + secs * 1_000_000 <= newest - (lat + SKEW_SECONDS) * 1_000_000

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, newest_ts = batch.sparkSession, F.max(F.unix_micros("ts"))
        ticks = batch.select(*TICK_SCHEMA.names)
        waiting, before = spark.createDataFrame([], TICK_SCHEMA), None
        if batch_id > 0:
            waiting = spark.read.schema(TICK_SCHEMA).parquet(f"{work_path}/waiting/{(batch_id - 1) % 2}")
            before = waiting.agg(newest_ts).first()[0]
        newest = max((t for t in (before, ticks.agg(newest_ts).first()[0]) if t is not None), default=None)
        accepted = ticks.where(~is_heartbeat() & ~_late(lat) & ~is_final(before)).unionByName(waiting.where(~is_heartbeat()))
        clock = spark.range(1 if newest is not None else 0).select(
            *[(F.timestamp_micros(F.lit(newest)) if f.name == "ts" else F.lit(None)).cast(f.dataType).alias(f.name) for f in TICK_SCHEMA])
        accepted.where(~is_final(newest)).unionByName(clock).coalesce(8).write.mode("overwrite").parquet(
            f"{work_path}/waiting/{batch_id % 2}")
        # The ticks of a bar are brought together once, which serves both the removal of copies and the bars.
        final = accepted.where(is_final(newest)).repartition("symbol", bucket_start("ts", secs))
        append_once(ticks_to_bars(final, timeframe), bars_path, f"{work_path}/final", batch_id)
    return handle


def late_tick_stream(ticks: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Ticks that arrived more than ``lateness`` after their trade time (dropped from the bars)."""
    return ticks.filter(~is_heartbeat() & _late(_interval_seconds(lateness)))


def start_tick_bars(ticks: DataFrame, bars_path: str, late_path: str, checkpoint: str, timeframe: str = "1m",
                    lateness: str = "10 minutes", available_now: bool = True) -> list[StreamingQuery]:
    """Start the bar query (append-only Parquet folder) and the dropped-tick query; both checkpointed."""
    bars = start(ticks, f"{checkpoint}/bars", available_now,
                 foreach_batch=tick_bar_batch(bars_path, f"{checkpoint}/ticks", timeframe, lateness))
    late = start(late_tick_stream(ticks, lateness), f"{checkpoint}/late", available_now, path=late_path)
    return [bars, late]


def _interval_seconds(text: str) -> int:
    n, unit = text.split()
    mult = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(n) * mult
