"""How prices move after signals, against how they usually move."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.time import bar_end
from barwise.session import materialize

HORIZONS = (1, 2, 4, 6, 8, 24)


def moves_after(bars: DataFrame, hours: Sequence[int] = HORIZONS) -> DataFrame:
    """Moves in percent from each bar's close: ``symbol``, ``at`` (the bar's end) and per horizon ``later``, ``high``, ``low``.

    ``later_4`` leads to the close exactly 4 hours on and is null where there is none; ``high_4`` and ``low_4`` lead to the
    extreme closes up to then. Each task holds days of one symbol, with the bars that the longest horizon adds.
    """
    hours = sorted(hours)
    length = hours[-1] * 3600
    x = bars.select("symbol", F.unix_seconds(bar_end()).alias("_at"), "close").withColumn("_own", F.floor(F.col("_at") / length))
    x = x.withColumn("_block", F.explode(F.array(F.col("_own"), F.col("_own") - 1)))
    ahead = Window.partitionBy("symbol", "_block").orderBy("_at")
    known, seen = {}, 0
    for n in hours:  # extremes of the stretches between horizons, so that no close is looked at twice
        stretch = ahead.rangeBetween(seen + 1, n * 3600)
        known |= {f"later_{n}": F.max("close").over(ahead.rangeBetween(n * 3600, n * 3600)),
                  f"high_{n}": F.max("close").over(stretch), f"low_{n}": F.min("close").over(stretch)}
        seen = n * 3600
    x = x.withColumns(known).where("_block = _own")

    def percent(price):
        return (price / F.col("close") - 1) * 100

    moves = []
    for i, n in enumerate(hours):
        so_far = hours[:i + 1]
        high, low = ([F.col(f"{side}_{m}") for m in so_far] for side in ("high", "low"))
        moves += [percent(F.col(f"later_{n}")).alias(f"later_{n}"),
                  percent(F.greatest(*high) if i else high[0]).alias(f"high_{n}"),
                  percent(F.least(*low) if i else low[0]).alias(f"low_{n}")]
    return x.select("symbol", F.timestamp_seconds("_at").alias("at"), *moves)


def signal_edge(signals: DataFrame, bars: DataFrame, hours: Sequence[int] = HORIZONS) -> DataFrame:
    """Mean move after signals per rule, timeframe, side and horizon, and its ``edge_pct`` over the symbol's usual move.

    Moves count as gains in the direction of the signal. A signal is measured at the horizons for which both closes exist.
    ``best_pct`` and ``worst_pct`` are the mean of the largest and smallest move on the way.
    """
    moves = materialize(moves_after(bars, hours))
    usual = moves.groupBy("symbol").agg(*[F.avg(f"later_{n}").alias(f"usual_{n}") for n in hours])
    x = signals.select("symbol", "rule", "timeframe", "side", F.col("signal_ts").alias("at")).join(moves, ["symbol", "at"])
    x = x.join(usual, "symbol").select("symbol", "rule", "timeframe", "side", F.inline(F.array(*[
        F.struct(F.lit(n).alias("horizon_hours"), *[F.col(f"{c}_{n}").alias(c) for c in ("later", "usual", "high", "low")])
        for n in hours]))).where("later is not null")
    long = F.col("side") == "long"
    sign = F.when(long, 1.0).otherwise(-1.0)
    g = x.groupBy("rule", "timeframe", "side", "horizon_hours").agg(
        F.count("*").alias("signals"), F.count_distinct("symbol").alias("symbols"),
        F.avg(sign * F.col("later")).alias("mean_pct"), F.avg(sign * F.col("usual")).alias("usual_pct"),
        F.avg(F.when(long, F.col("high")).otherwise(-F.col("low"))).alias("best_pct"),
        F.avg(F.when(long, F.col("low")).otherwise(-F.col("high"))).alias("worst_pct"),
        F.avg((sign * F.col("later") > 0).cast("int")).alias("win_rate"))
    return g.select("rule", "timeframe", "side", "horizon_hours", "signals", "symbols", "mean_pct", "usual_pct",
                    (F.col("mean_pct") - F.col("usual_pct")).alias("edge_pct"), "best_pct", "worst_pct", "win_rate")
