"""Trade-outcome operators: exit levels, sizing, first exit on bars, non-overlapping trades and profit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.time import bar_end
from barwise.operators import windows as W
from barwise.operators.free_trades import take_when_free
from barwise.schema import SERIES
from barwise.session import materialize


def exit_levels(signals: DataFrame, ctx: DataFrame, profit_divisor: float = 150.0) -> DataFrame:
    """Exit levels per breakout signal; ``ctx`` holds the signal bar's low, high, open[1], close[2] and bands."""
    x = signals.join(ctx, ["symbol", "timeframe", "signal_ts"], "left")
    long = F.col("side") == "long"
    p = F.col("price")
    stop_mid = F.when(long, (F.col("low") + F.col("prev_open")) / 2).otherwise((F.col("high") + F.col("prev_open")) / 2)
    return x.select(
        "symbol", "timeframe", "signal_ts", "side", "price", stop_mid.alias("stop_mid"),
        F.coalesce(F.when(long, p > stop_mid).otherwise(p < stop_mid), F.lit(False)).alias("stop_valid"),
        F.when(long, F.col("upper")).otherwise(F.col("lower")).alias("band_exit"),
        F.when(long, p * (1 + 1 / profit_divisor)).otherwise(p * (1 - 1 / profit_divisor)).alias("target_pct"),
        F.when(long, p * 1.003).otherwise(p / 1.003).alias("target_ratio"),
        F.when(long, p / 1.002).otherwise(p * 1.002).alias("stop_ratio"),
        F.col("close2").alias("stop_prior"))


def _floor_to(x: Column, places: Column, max_places: int = 12) -> Column:
    """Truncate a positive decimal toward zero to a per-row number of decimal places."""
    expr = None
    for p in range(max_places + 1):
        branch = F.floor(x, p) if p else F.floor(x)
        expr = F.when(places == p, branch) if expr is None else expr.when(places == p, branch)
    return expr


def size_positions(signals: DataFrame, leverage: float = 4.0, multiple: float | None = None) -> DataFrame:
    """Quantities in three sizing modes from ``available`` and ``quantity_precision`` columns."""
    multiple = leverage - 0.2 if multiple is None else multiple
    dec = "decimal(18,8)"  # leaves the quotient 15 decimal places
    avail, price = F.col("available").cast(dec), F.col("price").cast(dec)
    per_unit = F.try_divide(avail, price)
    rounded = F.bround(per_unit, 3)
    lev = F.try_divide(avail * F.lit(leverage).cast("decimal(6,2)"), price)
    return signals.withColumns({
        "qty_round": rounded.cast("double") * multiple,
        "qty_floor": _floor_to(lev, F.col("quantity_precision")).cast("double"),
        "qty_shave": rounded.cast("double") - 0.001,
    })


FIRST_SEARCH_BARS = 96


def bar_exits(signals: DataFrame, bars: DataFrame, max_hold: int | None, exit_long: Column, exit_short: Column,
              label_long: Column, label_short: Column, extra_bar_cols: Sequence[str] = ()) -> DataFrame:
    """First of the next ``max_hold`` bars of the same series that meets an exit condition.

    Candidate bars are those starting at or after ``signal_ts``; the signal is
    expanded into row numbers and equi-joined on them. With ``max_hold`` None
    the search goes on to the end of the series, in stretches that double in
    length and hold only trades still open. Trades are told apart by all their
    columns, so several may share a signal.
    """
    numbered = bars.withColumn("__rn", F.row_number().over(W.series_window())).withColumn("__end", bar_end("ts"))
    numbered = numbered.select(*SERIES, "__rn", "__end", F.col("close").alias("bar_close"), *extra_bar_cols)
    signals = materialize(signals)  # read for the search and again for its results
    if max_hold is None:
        numbered = materialize(numbered)  # every stretch reads the bars again
    first = numbered.select(*SERIES, F.col("__end").alias("signal_ts"), (F.col("__rn") + 1).alias("__r0"))
    long = F.col("side") == "long"
    hit = F.when(long, exit_long).otherwise(exit_short)
    label = F.when(long, label_long).otherwise(label_short)
    signals = signals.withColumn("__trade", F.xxhash64(*signals.columns))
    key = [*SERIES, "signal_ts", "side", "__trade"]

    def exits(trades: DataFrame, start: int, stop: int) -> DataFrame:
        cand = trades.withColumn("__off", F.explode(F.sequence(F.lit(start), F.lit(stop - 1)))).withColumn(
            "__rn", F.col("__r0") + F.col("__off")).join(numbered, [*SERIES, "__rn"])
        return cand.filter(F.coalesce(hit, F.lit(False))).groupBy(*key).agg(
            F.min(F.struct("__off", "__end", "bar_close", label.alias("outcome"))).alias("m"))

    pending = signals.join(first, [*SERIES, "signal_ts"], "left").distinct()
    if max_hold is not None:
        found = exits(pending, 0, max_hold)
    else:
        longest = numbered.agg(F.coalesce(F.max("__rn"), F.lit(0))).first()[0]
        start, stop = 0, FIRST_SEARCH_BARS
        pending = materialize(pending)
        found = materialize(exits(pending, start, stop))
        while stop < longest:
            pending = materialize(pending.join(found, key, "left_anti").filter(F.col("__r0") + stop <= longest))
            if pending.isEmpty():
                break
            start, stop = stop, 2 * stop
            found = found.unionByName(materialize(exits(pending, start, stop)))
    out = signals.join(found, key, "left")
    return out.withColumns({
        "outcome": F.coalesce(F.col("m.outcome"), F.lit("open")),
        "exit_ts": F.col("m.__end"), "exit_price": F.col("m.bar_close"),
        "bars_held": (F.col("m.__off") + 1).cast("int"),
    }).drop("m", "__trade")


def largest_fall(trades: DataFrame, keys: Sequence[str], value: str = "pnl_cash", ts: str = "exit_ts",
                 tie: str = "order_id") -> DataFrame:
    """Largest drop of the running total of ``value``, from 0, below its highest earlier level: ``keys, max_fall``.

    Totals run within days first; a day is then known by its sum, peak, low and own fall, and only those
    run over the whole history, so a key with very many trades is not one task's work. NULL values count as 0.
    """
    day = [*keys, "__day"]
    running = Window.partitionBy(*day).orderBy(ts, tie).rowsBetween(Window.unboundedPreceding, 0)
    x = trades.select(*keys, ts, tie, F.coalesce(F.col(value), F.lit(0.0)).alias("__v"), F.to_date(ts).alias("__day"))
    x = x.withColumn("__run", F.sum("__v").over(running))
    x = x.withColumn("__peak", F.greatest(F.max("__run").over(running), F.lit(0.0)))
    days = x.groupBy(*day).agg(F.sum("__v").alias("__sum"), F.max("__peak").alias("__peak"), F.min("__run").alias("__low"),
                               F.max(F.col("__peak") - F.col("__run")).alias("__fall"))
    before = Window.partitionBy(*keys).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("__base", F.coalesce(F.sum("__sum").over(before), F.lit(0.0)))
    peak = F.coalesce(F.max(F.col("__base") + F.col("__peak")).over(before), F.lit(0.0))
    days = days.withColumn("__fall", F.greatest("__fall", peak - F.col("__base") - F.col("__low"), F.lit(0.0)))
    return days.groupBy(*keys).agg(F.max("__fall").alias("max_fall"))


NON_OVERLAP_SCHEMA = ("symbol string, timeframe string, signal_ts timestamp, side string, entry_price double, outcome string, "
                      "exit_ts timestamp, exit_price double")
TRADE_COLUMNS = [field.split()[0] for field in NON_OVERLAP_SCHEMA.split(", ")]


def non_overlapping(trades: DataFrame, cooldown_seconds: int = 0, scope: str = "side", by: Sequence[str] = ()) -> DataFrame:
    """Keep a trade only when it starts at or after the last kept trade's exit plus the cool-down.

    Trades of one symbol and timeframe exclude each other, with ``scope='side'`` only those of one side. Of trades with
    the same start, longs come first. Trades that differ in a column of ``by``, such as their rule, do not exclude each other.
    """
    keys = [*by, "symbol", "timeframe"] + (["side"] if scope == "side" else [])
    free = F.col("exit_ts") + F.expr(f"INTERVAL {cooldown_seconds} SECONDS")
    ties = [F.col("side") != "long", *[F.col(c) for c in ("entry_price", "outcome", "exit_ts", "exit_price")]]
    return take_when_free(trades.select(*by, *TRADE_COLUMNS), keys, F.col("signal_ts"), free, ties)
