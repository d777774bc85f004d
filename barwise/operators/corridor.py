"""Trades inside a price corridor: bought near its forecast low, sold at a level that eases with every hour held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from barwise.functions.time import bucket_start
from barwise.operators.free_trades import take_when_free

STEP_SECONDS = 3600


def corridor_trades(prices: DataFrame, corridors: DataFrame, hours: int = 4, steps: int = 5) -> DataFrame:
    """One row per trade and replay: ``forced`` false needs the gate to buy, true ignores it.

    ``prices`` has symbol, ``at`` and ``price``. ``corridors`` has a row per symbol and start ``since`` of a stretch of
    ``hours``, with ``forecast_high``, ``forecast_low``, ``gate`` and ``long_target``, below which a price is in the buying zone
    too. The exit of every possible entry comes from windows over the hours it would be held, so only the
    choice among entries depends on earlier trades. The exit fields of an unsold trade are null.
    """
    high, low, ease, price = F.col("forecast_high"), F.col("forecast_low"), F.col("ease"), F.col("price")
    x = prices.withColumn("since", bucket_start("at", hours * 3600)).join(corridors, ["symbol", "since"])
    x = x.withColumn("ease", F.round((high - low) * 0.1, 1)).withColumns({
        "in_zone": F.coalesce(price <= low + ease, F.lit(False)) | F.coalesce(price < F.col("long_target"), F.lit(False)),
        "second": F.unix_seconds("at")})

    def sold(step: int):
        level = high - step * ease
        return F.min(F.when(~F.col("in_zone") & (price >= level), F.struct("at", "price", level.alias("level"))))

    later = Window.partitionBy("symbol").orderBy("second")
    # Backwards, so that the open end of the last step is a running minimum.
    latest = Window.partitionBy("symbol").orderBy(-F.col("second")).rangeBetween(
        Window.unboundedPreceding, -(steps - 1) * STEP_SECONDS - (steps == 1))
    exits = [sold(step).over(later.rangeBetween(max(1, (step - 1) * STEP_SECONDS), step * STEP_SECONDS - 1)) for step in range(1, steps)]
    x = x.withColumn("exit", F.coalesce(*exits, sold(steps).over(latest)))
    forced = F.explode(F.array(F.lit(False), F.lit(True)))
    entries = x.where(F.col("in_zone") & (low + ease < high - steps * ease)).withColumn("forced", forced).where(
        F.col("forced") | F.coalesce("gate", F.lit(False)))
    entries = entries.select(
        "symbol", "forced", F.col("at").alias("entry_ts"), F.col("price").alias("entry_price"), "forecast_high", "forecast_low",
        F.coalesce("gate", F.lit(False)).alias("gate"), F.col("exit.at").alias("exit_ts"), F.col("exit.price").alias("exit_price"),
        F.col("exit.level").alias("exit_level"))
    taken = take_when_free(entries, ["symbol", "forced"], F.col("entry_ts"), F.col("exit_ts"))
    return taken.withColumn("pnl_pct", (F.col("exit_price") - F.col("entry_price")) / F.col("entry_price") * 100)
