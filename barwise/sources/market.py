"""Instrument list, market tickers, trade ticks, order log and parameter commands."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.candles import try_cast


def instrument_lots(instruments: DataFrame) -> DataFrame:
    """One row per instrument with its price tick, lot step and minimum quantity parsed from the filters."""
    def filt(kind: str, field: str):
        hit = F.try_element_at(F.filter(F.col("filters"), lambda f: f["filter_type"] == F.lit(kind)), F.lit(1))
        return try_cast(hit[field], "double")

    return instruments.select(
        "symbol", "base_asset", "quote_asset", "quantity_precision", "price_precision",
        filt("PRICE_FILTER", "tick_size").alias("tick_size"), filt("LOT_SIZE", "step_size").alias("step_size"),
        filt("LOT_SIZE", "min_qty").alias("min_qty"),
        F.coalesce((F.col("status") == "TRADING") & (F.col("contract_type") == "PERPETUAL"),
                   F.lit(False)).alias("is_tradable"))


def latest_tickers(tickers: DataFrame) -> DataFrame:
    """Each symbol's ticker from its latest snapshot (ties to larger snap_id)."""
    m = F.max(F.struct("taken_at", "snap_id", "last_price", "quote_volume", "volume", "price_change_pct"))
    g = tickers.groupBy("symbol").agg(m.alias("m"))
    return g.select("symbol", *[F.col(f"m.{c}").alias(c) for c in
                                ("taken_at", "snap_id", "last_price", "quote_volume", "volume", "price_change_pct")])


def tradable_universe(tickers: DataFrame, instruments: DataFrame, quote: str = "USDT") -> DataFrame:
    """Latest tickers whose symbol contains ``quote`` (case-sensitive) and is listed as a future.

    The instrument side is a semi join; Spark broadcasts it when its measured
    size is under the broadcast threshold and sort-merges otherwise.
    """
    t = latest_tickers(tickers).filter(F.col("symbol").contains(quote))
    return t.join(instruments.select("symbol"), "symbol", "left_semi").select(
        "symbol", "taken_at", "last_price", "quote_volume")


def snapshot_universe(tickers: DataFrame, instruments: DataFrame, quote: str = "USDT") -> DataFrame:
    """Symbols of the single latest ticker snapshot (max taken_at) that contain ``quote`` and are listed."""
    newest = tickers.agg(F.max("taken_at").alias("taken_at"))
    t = tickers.join(newest, "taken_at", "left_semi").filter(F.col("symbol").contains(quote))
    return t.join(instruments.select("symbol"), "symbol", "left_semi").select("symbol").distinct()


def current_prices(ticks: DataFrame, as_of=None) -> DataFrame:
    """Latest trade per symbol by (ts, tick_id); a max aggregate, so copies and skew cost nothing extra."""
    x = ticks if as_of is None else ticks.filter(F.col("ts") <= F.lit(as_of).cast("timestamp"))
    g = x.groupBy("symbol").agg(F.max(F.struct("ts", "tick_id", "price")).alias("m"))
    return g.select("symbol", F.col("m.ts").alias("ts"), F.col("m.tick_id").alias("tick_id"),
                    F.col("m.price").alias("price"))


ORDER_FIELDS = ["account", "symbol", "rule", "side", "order_type", "limit_price", "qty", "stop_price",
                "target_price", "deadline"]
ORDER_STATE_COLUMNS = ["order_id", *ORDER_FIELDS, "placed_at", "status", "filled_qty", "updated_at", "events"]


def order_state_parts(events: DataFrame) -> DataFrame:
    """Mergeable per-order state: current event, NEW event and the set of event ids seen."""
    cur = F.max(F.struct(F.col("event_ts"), F.col("event_id"), F.col("status"), F.col("filled_qty"),
                         *[F.col(c) for c in ORDER_FIELDS])).alias("cur")
    new = F.max(F.when(F.col("status") == "NEW", F.struct(F.col("event_ts"), F.col("event_id"),
                                                         *[F.col(c) for c in ORDER_FIELDS]))).alias("new")
    return events.groupBy("order_id").agg(cur, new, F.collect_set("event_id").alias("event_ids"))


def merge_order_parts(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two partial states of the same orders; associative, commutative and idempotent."""
    u = a.unionByName(b)
    return u.groupBy("order_id").agg(F.max("cur").alias("cur"), F.max("new").alias("new"),
                                     F.array_distinct(F.flatten(F.collect_list("event_ids"))).alias("event_ids"))


def order_state_from_parts(parts: DataFrame) -> DataFrame:
    fields = [F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(f"cur.{c}")).alias(c)
              for c in ORDER_FIELDS]
    return parts.select(
        "order_id", *fields, F.col("new.event_ts").alias("placed_at"), F.col("cur.status").alias("status"),
        F.col("cur.filled_qty").alias("filled_qty"), F.col("cur.event_ts").alias("updated_at"),
        F.size("event_ids").cast("long").alias("events"))


def order_state(events: DataFrame) -> DataFrame:
    """Current state per order; repeats and arrival order do not matter."""
    return order_state_from_parts(order_state_parts(events))


def param_history(params: DataFrame) -> DataFrame:
    """Full effective parameter rows from one-field chat changes.

    The command table does not grow with the data (tens of rows), so one
    ordered window over all of it is fine.
    """
    x = params.dropDuplicates(["param_id"])
    w = Window.orderBy("effective_ts", "param_id")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    return x.select(
        "param_id", "effective_ts", F.lead("effective_ts").over(w).alias("valid_to"),
        F.last("k", ignorenulls=True).over(run).alias("k"),
        F.last("leverage", ignorenulls=True).over(run).alias("leverage"),
        F.last("profit_divisor", ignorenulls=True).over(run).alias("profit_divisor"),
        F.lower(F.trim("command")).alias("command"))
