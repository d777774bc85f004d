"""Shared loaders for the jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from barwise.schema import TICK_SCHEMA
from barwise.session import ensure_utc, table_path
from barwise.sources.candles import load_bars


def bars(spark: SparkSession, base: str, timeframes: Iterable[str] | None = None) -> DataFrame:
    """Validated bars of the ``candles`` table in ``base``, optionally for some timeframes only."""
    ensure_utc(spark)
    return load_bars(spark, table_path(base, "candles"), timeframes)


def ticks(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.schema(TICK_SCHEMA).parquet(table_path(base, "trade_ticks"))


def table(spark: SparkSession, base: str, name: str, schema=None) -> DataFrame:
    ensure_utc(spark)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base, name))


# Reference SQL (DuckDB) for the validated bar table; other reference queries build on it.
BARS_CTE_SQL = """
bars AS (
  SELECT symbol, timeframe, ts, open, high, low, close, volume, quote_volume, trade_count FROM (
    SELECT symbol, timeframe, make_timestamp(open_time * 1000) AS ts, open, high, low, close, volume,
           quote_volume, trade_count,
           row_number() OVER (PARTITION BY symbol, timeframe, open_time
                              ORDER BY volume DESC, high DESC, low DESC, open DESC, close DESC,
                                       quote_volume DESC, trade_count DESC) AS rn
    FROM candles
    WHERE symbol IS NOT NULL AND timeframe IS NOT NULL AND open_time IS NOT NULL
      AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
      AND open > 0 AND high > 0 AND low > 0 AND close > 0
      AND low <= least(open, close) AND high >= greatest(open, close)
      AND isfinite(volume) AND volume >= 0
  ) WHERE rn = 1
)"""
