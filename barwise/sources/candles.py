"""Downloaded candles: typed read, validation, quarantine and de-duplication."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.time import tf_seconds_col
from barwise.operators.bars import resample
from barwise.operators.windows import series_window
from barwise.schema import BAR_COLUMNS, CANDLE_SCHEMA, SERIES
from barwise.sources.sinks import read_partitioned


def finite(col: str) -> Column:
    x = F.col(col)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def read_candles(spark: SparkSession, path: str, fmt: str = "parquet",
                 timeframes: Iterable[str] | None = None) -> DataFrame:
    """Raw candle rows with the explicit exchange schema; optional timeframe filter reaches the scan."""
    df = spark.read.schema(CANDLE_SCHEMA).format(fmt).load(path)
    if timeframes is not None:
        df = df.filter(F.col("timeframe").isin(list(timeframes)))
    return df


def invalid_reason() -> Column:
    """First failed validity test of a candle row, NULL for a valid row."""
    prices = ["open", "high", "low", "close"]
    not_finite = None
    for p in prices:
        cond = ~finite(p)
        not_finite = cond if not_finite is None else (not_finite | cond)
    return (
        F.when(F.col("symbol").isNull() | F.col("timeframe").isNull() | F.col("open_time").isNull(),
               F.lit("missing key"))
        .when(not_finite, F.lit("price not finite"))
        .when((F.col("open") <= 0) | (F.col("high") <= 0) | (F.col("low") <= 0) | (F.col("close") <= 0),
              F.lit("price not positive"))
        .when(F.col("low") > F.least("open", "close"), F.lit("low above body"))
        .when(F.col("high") < F.greatest("open", "close"), F.lit("high below body"))
        .when(~finite("volume"), F.lit("volume not finite"))
        .when(F.col("volume") < 0, F.lit("volume negative"))
    )


def with_reason(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", invalid_reason())


def quarantined(raw: DataFrame) -> DataFrame:
    """Invalid candle rows with the reason they were set aside."""
    return with_reason(raw).filter(F.col("reason").isNotNull())


def clean_bars(raw: DataFrame, colocate: bool = True) -> DataFrame:
    """One valid row per (symbol, timeframe, ts); among valid rows of a key the largest volume wins.

    ``colocate`` hash-partitions by series before de-duplicating so that the
    bar windows that follow reuse the same partitioning instead of a second shuffle.
    """
    valid = with_reason(raw).filter(F.col("reason").isNull())
    if colocate:
        valid = valid.repartition(*SERIES)
    winner = F.max(F.struct(
        F.col("volume"), F.col("high"), F.col("low"), F.col("open"), F.col("close"),
        F.col("quote_volume"), F.col("trade_count"),
    )).alias("w")
    bars = valid.groupBy("symbol", "timeframe", "open_time").agg(winner)
    return bars.select(
        "symbol", "timeframe",
        F.timestamp_millis(F.col("open_time")).alias("ts"),
        F.col("w.open").alias("open"), F.col("w.high").alias("high"),
        F.col("w.low").alias("low"), F.col("w.close").alias("close"),
        F.col("w.volume").alias("volume"), F.col("w.quote_volume").alias("quote_volume"),
        F.col("w.trade_count").alias("trade_count"),
    )


def complete_history(downloaded: DataFrame, polled: DataFrame, timeframes: Sequence[str]) -> DataFrame:
    """One gapless history per series, each bar taken whole from the best source that has it.

    Downloaded bars come first, then valid ``polled`` ones, then those rolled up from a full set of 5m bars. What is still
    missing between the first and last bar of a series gives a row without prices and the source ``missing``.
    """
    values = ["open", "high", "low", "close", "volume"]

    def ranked(bars: DataFrame, rank: int, source: str) -> DataFrame:
        return bars.where(F.col("timeframe").isin(list(timeframes))).select(
            *SERIES, "ts", F.struct(F.lit(rank).alias("rank"), F.lit(source).alias("source"), *values).alias("bar"))

    def best(bars: DataFrame) -> DataFrame:
        return bars.groupBy(*SERIES, "ts").agg(F.min("bar").alias("bar"))

    valid = polled.withColumn("open_time", F.unix_millis("ts")).where(invalid_reason().isNull())
    known = best(ranked(downloaded, 1, "download").unionByName(ranked(valid, 2, "poll")))
    fine = known.where("timeframe = '5m'").select(*SERIES, "ts", *[f"bar.{name}" for name in values])
    rolled = resample(fine, [tf for tf in timeframes if tf != "5m"]).where("complete")
    bars = best(known.unionByName(ranked(rolled, 3, "rolled")))

    step = tf_seconds_col()
    following = F.unix_seconds(F.lead("ts").over(series_window()))
    first = (F.floor(F.unix_seconds("ts") / step) + 1) * step
    holes = bars.select(*SERIES, first.alias("first"), (following - 1).alias("last"), step.cast("long").alias("step")).where(
        "first <= last").select(*SERIES, F.explode(F.sequence("first", "last", "step")).alias("at"))
    holes = holes.select(*SERIES, F.timestamp_seconds("at").alias("ts"), F.lit(None).cast(bars.schema["bar"].dataType).alias("bar"))
    return bars.unionByName(holes).select(*SERIES, "ts", *[f"bar.{name}" for name in values],
                                          F.coalesce("bar.source", F.lit("missing")).alias("source"))


def load_bars(spark: SparkSession, path: str, timeframes: Iterable[str] | None = None,
              fmt: str = "parquet") -> DataFrame:
    """Validated, de-duplicated bars read from a candle table (the ``bars`` shape)."""
    return clean_bars(read_candles(spark, path, fmt, timeframes)).select(*BAR_COLUMNS)


def write_bar_table(bars: DataFrame, path: str) -> None:
    """Persist bars partitioned by timeframe and UTC date; a rerun replaces the table."""
    (bars.withColumn("date", F.to_date("ts")).repartition("timeframe", "date")
         .write.mode("overwrite").partitionBy("timeframe", "date").parquet(path))


def run_load_candles(spark: SparkSession, candles_path: str, bars_path: str,
                     quarantine_path: str) -> DataFrame:
    """Batch job: validate, quarantine, de-duplicate and write the bar table; returns the written bars."""
    raw = read_candles(spark, candles_path)
    quarantined(raw).write.mode("overwrite").parquet(quarantine_path)
    bars = clean_bars(raw, colocate=False)
    write_bar_table(bars, bars_path)
    return read_partitioned(spark, bars_path, bars.select("timeframe").schema).select(*BAR_COLUMNS)
