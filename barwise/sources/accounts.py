"""Nested account snapshots flattened to balances and positions, and the orders that flatten positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.candles import try_cast

ASSETS = ("USDT", "BNB", "USDC")


def balances(snapshots: DataFrame, assets: Sequence[str] = ASSETS) -> DataFrame:
    """One row per snapshot and asset; an asset absent from the list has 0 total and available."""
    def pick(asset: str):
        hit = F.try_element_at(F.filter(F.col("assets"), lambda a: a["asset"] == F.lit(asset)), F.lit(1))
        return F.struct(F.lit(asset).alias("asset"),
                        F.coalesce(try_cast(hit["wallet_balance"], "double"), F.lit(0.0)).alias("total"),
                        F.coalesce(try_cast(hit["available_balance"], "double"), F.lit(0.0)).alias("available"))

    return snapshots.select("snapshot_id", "account", "taken_at", F.inline(F.array(*[pick(a) for a in assets])))


def positions(snapshots: DataFrame) -> DataFrame:
    """One row per non-zero position; NULL or empty lists give no rows."""
    x = snapshots.select("snapshot_id", "account", "taken_at", F.inline_outer("positions"))
    x = x.filter(F.col("symbol").isNotNull())
    x = x.withColumns({
        "amount": try_cast("position_amt", "double"),
        "entry_price": try_cast("entry_price", "double"),
        "mark_price": try_cast("mark_price", "double"),
    }).filter(F.col("amount") != 0)
    return x.select(
        "snapshot_id", "account", "taken_at", "symbol",
        F.when(F.col("amount") > 0, "long").otherwise("short").alias("side"),
        "amount", "entry_price", "mark_price",
        (F.col("amount") * (F.col("mark_price") - F.col("entry_price"))).alias("unrealised_pnl"))


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Each account's snapshot with the latest taken_at (ties to larger snapshot_id)."""
    latest = snapshots.groupBy("account").agg(F.max(F.struct("taken_at", "snapshot_id")).alias("m"))
    return snapshots.join(latest.select("account", F.col("m.snapshot_id").alias("snapshot_id")),
                          ["account", "snapshot_id"], "left_semi")


def closing_orders(snapshots: DataFrame) -> DataFrame:
    """One offsetting order per open position of each account's latest snapshot."""
    pos = positions(latest_snapshots(snapshots))
    return pos.select(
        "account", "symbol", "snapshot_id",
        F.when(F.col("amount") > 0, "SELL").otherwise("BUY").alias("order_side"),
        F.abs("amount").alias("qty"))


def cash_as_of(events: DataFrame, bal: DataFrame, account: str, ts_col: str, asset: str = "USDT") -> DataFrame:
    """Attach ``available`` of ``asset`` from the account's latest snapshot at or before each event time."""
    from barwise.operators.joins import asof_join
    right = bal.filter((F.col("account") == account) & (F.col("asset") == asset)).select(
        F.col("taken_at"), F.col("snapshot_id"), F.col("available"))
    return asof_join(events, right, left_on=ts_col, right_on="taken_at", by=(), tie="snapshot_id",
                     values=["available"])
