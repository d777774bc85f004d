"""The wallet of a bot whose trades share it and compound."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

TRADE = ["symbol", "rule", "signal_ts", "side", "entry_ts", "exit_ts"]
RESULT = ["wallet_before", "stake", "cash", "wallet_after", "fall_pct"]
SCHEMA = ("symbol string, rule string, signal_ts timestamp, side string, entry_ts timestamp, exit_ts timestamp, "
          "wallet_before double, stake double, cash double, wallet_after double, fall_pct double")


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trades with their results from starts and ends in time order, one symbol after another.

    Only trades that still run, and those that end at the present moment, are kept in memory.
    """
    moment, wallet, peak, running, ended = (None, None), 1.0, 1.0, {}, []

    def settle() -> list[tuple]:
        return [(*trade, wallet, max(0.0, 100 * (1 - wallet / peak))) for trade in ended]

    for batch in batches:
        done = []
        for row in batch.itertuples(index=False):
            if (row.symbol, row.at) != moment:
                peak = max(peak, wallet)
                done += settle()
                ended = []
                if row.symbol != moment[0]:
                    wallet, peak, running = 1.0, 1.0, {}
                moment = row.symbol, row.at
            trade = tuple(getattr(row, column) for column in TRADE)
            if row.starts:
                stake = row.multiple * max(wallet, 0.0)
                if pd.isna(row.exit_ts):
                    done.append((*trade, wallet, stake, None, None, None))
                else:
                    running[trade] = wallet, stake
            else:
                before, stake = running.pop(trade)
                wallet += stake * row.gain
                ended.append((*trade, before, stake, stake * row.gain))
        yield pd.DataFrame(done, columns=TRADE + RESULT)
    peak = max(peak, wallet)
    yield pd.DataFrame(settle(), columns=TRADE + RESULT)


def shared_wallet(trades: DataFrame) -> DataFrame:
    """Stake, profit and wallet of each trade when all trades of a symbol share one wallet, which starts at 1.

    ``trades`` has one row per symbol, rule, signal_ts and side with entry and exit (null while open), and ``multiple``, the
    stake as a multiple of the wallet at entry. A trade that ends at a moment is settled before others start. ``fall_pct``
    is how far the wallet then lies below its highest. Each profit depends on those before it, so a symbol's trades are
    read in order, as a stream through one task that holds only those still running.
    """
    sign = F.when(F.col("side") == "long", 1.0).otherwise(-1.0)
    x = trades.where("entry_ts is not null").select(
        *TRADE, "multiple", (sign * (F.col("exit_price") - F.col("entry_price")) / F.col("entry_price")).alias("gain"))
    at_once = F.when(F.col("exit_ts") <= F.col("entry_ts"), 2).otherwise(0)
    x = x.select("*", F.inline(F.array(
        F.struct(F.col("entry_ts").alias("at"), F.lit(1).alias("place"), F.lit(True).alias("starts")),
        F.struct(F.greatest("exit_ts", F.when(F.col("exit_ts").isNotNull(), F.col("entry_ts"))).alias("at"),
                 at_once.alias("place"), F.lit(False).alias("starts"))))).where("at is not null")
    ordered = x.repartition("symbol").sortWithinPartitions("symbol", "at", "place", "rule", "signal_ts", "side")
    return ordered.mapInPandas(_follow, SCHEMA)
