"""Bars from micro-batches of ticks, on ticks made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

from barwise.schema import TICK_SCHEMA
from barwise.streaming.tick_bars import tick_bar_batch

START = datetime(2024, 5, 1)


def ticks(spark, *minutes):
    rows = []
    for minute in minutes:
        at = START + timedelta(minutes=minute, seconds=5)
        rows += 2 * [(minute, "AAAUSDT", at, 100.0 + minute, None, False, at)]  # delivered twice
    return spark.createDataFrame(rows, TICK_SCHEMA)


def test_only_ticks_of_open_bars_wait_for_the_next_batch(spark, tmp_path):
    bars, work = str(tmp_path / "bars"), str(tmp_path / "work")
    handle = tick_bar_batch(bars, work)

    def found():
        got = spark.read.parquet(bars).orderBy("ts").collect()
        assert all(row.trades == 1 for row in got)
        return [int((row.ts - START).total_seconds() // 60) for row in got]

    handle(ticks(spark, *range(300)), 0)
    assert found() == list(range(288))
    assert spark.read.parquet(f"{work}/waiting/0").where("symbol is not null").select("tick_id").distinct().count() == 12
    # A repeated tick of an open bar counts once, one of a final bar does not open it again.
    for _ in range(2):  # the second time as after a failure
        handle(ticks(spark, 5, 295, 310), 1)
        assert found() == list(range(299))
    handle(spark.createDataFrame([(None, None, START + timedelta(days=9), None, None, None, None)], TICK_SCHEMA), 2)
    assert found() == [*range(300), 310]
