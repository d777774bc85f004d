"""Trades that enter on a pullback to a forecast bound and leave within a session.

A signal is followed over the fine bars of its session only, with the bars that its forecasts need. They are a fixed
number and stand in the signal's row, so a long history or a busy symbol adds rows and never makes one larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from barwise.functions.time import timeframe_seconds
from barwise.operators.forecasts import Z95, auto_ar
from barwise.operators.joins import closes_around
from barwise.session import materialize

TRADE_ID = ["bot", "symbol", "signal_ts", "side"]
RULES = ["stop", "band", "gain", "first_tf", "renew_tf"]
FOUND = ["bound", "entry_at", "entry_price", "outcome", "exit_at", "exit_price"]
SCHEMA = ("bot string, symbol string, signal_ts timestamp, side string, bound double, entry_at long, entry_price double, "
          "outcome string, exit_at long, exit_price double")


def follow_signal(side: str, start: pd.Timestamp | int, deadline: pd.Timestamp | int, stop: float, band: float, gain: float,
                  first: pd.DataFrame, renew: pd.DataFrame | None, prices: pd.DataFrame, lookback: int = 200,
                  min_bars: int = 10, exits: dict[pd.Timestamp | int, tuple[float, float]] | None = None) -> tuple:
    """Bound, entry time and price, outcome, exit time and price of one signal; times are all timestamps or all numbers.

    All prices are multiplied by -1 for a short, which turns its rules into those of a long. ``renew`` is None for a bot
    that enters without looking at the stop. A level that is not known (NaN) is never reached. With ``exits``, which gives
    stop and band by time, only prices at those times are tried, and an entry keeps what it finds there.
    """
    sign = 1.0 if side == "long" else -1.0
    stop, band = sign * stop, sign * band

    def bound_at(bars: pd.DataFrame, time: pd.Timestamp | int) -> float:
        closes = bars["close"].to_numpy(float)[:bars["end_ts"].searchsorted(time, "right")][-lookback:]
        fit = auto_ar(closes) if len(closes) >= min_bars else None
        return sign * fit[2] - Z95 * float(np.sqrt(fit[3])) if fit else np.nan

    bound, entry = bound_at(first, start), None
    for time, close in zip(prices["end_ts"], sign * prices["close"].to_numpy(float)):
        if time <= start:
            continue
        if entry is None:
            if time >= deadline:
                break
            if exits is not None:
                if time not in exits:
                    continue
                stop, band = sign * exits[time][0], sign * exits[time][1]
            if close < bound:
                if renew is not None and stop > close:
                    bound = bound_at(renew, time)
                else:
                    entry = (time, sign * close)
            continue
        target = bound * (1 + sign * gain)
        outcome = ("session" if time >= deadline else "band" if close > band else "stop" if close < stop
                   else "target" if close > target else None)
        if outcome:
            return sign * bound, *entry, outcome, time, sign * close
    return (sign * bound, *(entry or (None, None)), "open" if entry else "none", None, None)


def pullback_trades(signals: DataFrame, bars: DataFrame, price_tf: str = "5m", hours: int = 6,
                    tries: DataFrame | None = None) -> DataFrame:
    """One row per signal with its bound, entry, exit, outcome and percent profit.

    ``signals`` has the columns of ``TRADE_ID`` and ``RULES``: the stop and band prices, the share above the bound at which
    the profit is taken, the bar length of the first forecast and that of renewed ones (null: the stop is not looked at
    on entry). It may have a ``deadline``, by default ``hours`` after the signal. ``bars`` holds all these bar lengths. A
    signal without earlier bars has the outcome ``none``.

    ``tries`` is for signals that come and go: per signal, the times (``moment``) at which it holds, with the stop and band of
    each. A signal is then only entered at those times, and has the stop of its entry.
    """
    signals = materialize(signals)  # read for the search and again for its results
    given = signals if "deadline" in signals.columns else signals.withColumn(
        "deadline", F.col("signal_ts") + F.expr(f"INTERVAL {hours} HOURS"))
    lengths = F.array_distinct(F.array_compact(F.array(F.lit(price_tf), "first_tf", "renew_tf")))
    points = given.select(*TRADE_ID, *RULES, F.unix_micros("signal_ts").alias("start"), F.unix_micros("deadline").alias("deadline"),
                          F.col("signal_ts").alias("at"), F.explode(lengths).alias("timeframe"))
    session_bars = hours * 3600 // timeframe_seconds(price_tf) + 1
    comes_and_goes = tries is not None

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = pd.DataFrame({"end_ts": np.array([], np.int64), "close": np.array([], float)})
        for batch in batches:
            found = []
            for signal in batch.itertuples(index=False):
                series = {part["timeframe"]: pd.DataFrame({"end_ts": part["ends"], "close": part["closes"]}) for part in signal.series}
                exits = {held["at"]: (held["stop"], held["band"]) for held in signal.tries} if comes_and_goes else None
                found.append(follow_signal(
                    signal.side, signal.start, signal.deadline, signal.stop, signal.band, signal.gain,
                    series.get(signal.first_tf, none),
                    series.get(signal.renew_tf, none) if isinstance(signal.renew_tf, str) else None,
                    series.get(price_tf, none), exits=exits))
            found = pd.DataFrame(found, columns=FOUND, index=batch.index).astype(
                {"entry_at": "Int64", "exit_at": "Int64", "entry_price": float, "exit_price": float})
            yield batch[TRADE_ID].join(found)

    around = closes_around(points, bars, 200, session_bars).groupBy(*TRADE_ID).agg(
        *[F.first(name).alias(name) for name in (*RULES, "start", "deadline")],
        F.collect_list(F.struct("timeframe", "ends", "closes")).alias("series"))
    if comes_and_goes:
        tries = tries.toDF(*tries.columns)  # columns of its own, as it may derive from the signals
        unknown = F.lit(float("nan"))
        held = F.struct(F.unix_micros("moment").alias("at"), F.coalesce("stop", unknown).alias("stop"),
                        F.coalesce("band", unknown).alias("band"))
        around = around.join(tries.groupBy(*TRADE_ID).agg(F.collect_list(held).alias("tries")), TRADE_ID, "left").withColumn(
            "tries", F.coalesce("tries", F.array()))
    found = around.mapInPandas(follow, SCHEMA).withColumns(
        {"entry_ts": F.timestamp_micros("entry_at"), "exit_ts": F.timestamp_micros("exit_at")}).drop("entry_at", "exit_at")
    if comes_and_goes:
        entered = tries.select(*TRADE_ID, F.col("moment").alias("entry_ts"), F.col("stop").alias("_stop"))
        found = found.join(entered, [*TRADE_ID, "entry_ts"], "left")
        signals = signals.drop("stop")
        found = found.withColumnRenamed("_stop", "stop")
    move = (F.col("exit_price") - F.col("entry_price")) / F.col("entry_price") * 100
    return signals.join(found, TRADE_ID, "left").withColumns({
        "bound": F.nanvl("bound", F.lit(None).cast("double")),
        "entry_price": F.nanvl("entry_price", F.lit(None).cast("double")),
        "exit_price": F.nanvl("exit_price", F.lit(None).cast("double")),
        "outcome": F.coalesce("outcome", F.lit("none"))}).withColumn(
        "pnl_pct", F.when(F.col("side") == "long", move).otherwise(-move))
