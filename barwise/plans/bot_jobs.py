"""Bots replayed over the bar history: pullback traders side by side, and the screen that picks a symbol every 4 hours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from barwise.functions.time import bar_end, bucket_start
from barwise.operators import indicators as I
from barwise.operators import signals as G
from barwise.operators import windows as W
from barwise.operators.bars import resample
from barwise.operators.corridor import corridor_trades
from barwise.operators.forming import FIRING, firing_moments, first_firings
from barwise.operators.joins import asof_join
from barwise.operators.pullback import pullback_trades
from barwise.operators.returns import SIDES, hit_expr, ratio_expr, with_prev_range
from barwise.operators.wallet import TRADE, shared_wallet
from barwise.plans.common import bars, table
from barwise.plans.model_jobs import GATE_RULE, bull_gate, gate_bars, gate_history, range_forecasts
from barwise.plans.trade_jobs import non_overlapping_trades
from barwise.session import materialize, scratch_path

OUTCOME = ["bound", "stop", "entry_ts", "entry_price", "outcome", "exit_ts", "exit_price", "pnl_pct"]
SIGNAL_TF = "6h"


def _with_exits(signals: DataFrame, coarse: DataFrame) -> DataFrame:
    """Signals with their stop, midway between the signal bar's far end and the open before it, and their band."""
    levels = I.bollinger(coarse, 20, 2.5).select(
        "symbol", bar_end().alias("signal_ts"), "low", "high", W.lag("open").alias("open_before"), "upper", "lower")
    long = F.col("side") == "long"
    return signals.join(levels, ["symbol", "signal_ts"]).withColumns({
        "stop": (F.when(long, F.col("low")).otherwise(F.col("high")) + F.col("open_before")) / 2,
        "band": F.when(long, F.col("upper")).otherwise(F.col("lower"))}).drop("low", "high", "open_before", "upper", "lower")


def _momentum_bot(coarse: DataFrame) -> DataFrame:
    return G.ema_momentum(coarse).select(
        F.lit("momentum").alias("bot"), "symbol", "signal_ts", "side", F.lit(1 / 150).alias("gain"),
        F.lit("5m").alias("first_tf"), F.lit("5m").alias("renew_tf"))


def _breakout_bots(coarse: DataFrame, names: Sequence[str]) -> DataFrame:
    strong = F.col("is_strong")
    basic = G.breakout(coarse, method="sma", oscillator_lag=0)
    later = G.breakout(coarse)
    bots = [("basic", basic, F.lit("5m"), F.lit(None).cast("string"), 1 / 100),
            ("ema", later, F.when(strong, "30m").otherwise("15m"), F.when(strong, "30m").otherwise("15m"), 1 / 150),
            ("full", later, F.when(strong, "15m").otherwise("5m"), F.lit("5m"), 1 / 150)]
    parts = [found.select(F.lit(bot).alias("bot"), "symbol", "signal_ts", "side", "is_strong", F.lit(gain).alias("gain"),
                          first.alias("first_tf"), renew.alias("renew_tf")) for bot, found, first, renew, gain in bots]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("bot").isin(*names))


def momentum_trade_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """The EMA momentum bot: entry on a pullback below the forecast range, renewed while the stop is already passed."""
    coarse = materialize(bars(spark, base, [SIGNAL_TF]))  # few rows, read by the rule and for its exits
    return pullback_trades(_with_exits(_momentum_bot(coarse), coarse), bars(spark, base, ["5m"])).select(
        "symbol", "signal_ts", "side", *OUTCOME)


def breakout_bot_trades(spark: SparkSession, base: str, names: tuple[str, ...] = ("basic", "ema", "full")) -> DataFrame:
    """Three breakout bots over the same bars; they differ in oscillator, forecast bars, stop test and profit target."""
    coarse = materialize(bars(spark, base, [SIGNAL_TF]))
    columns = ["symbol", "timeframe", "ts", "close"]
    fine = bars(spark, base, ["5m", "15m"])
    half_hours = resample(fine.where("timeframe = '5m'"), ["30m"])
    return pullback_trades(_with_exits(_breakout_bots(coarse, names), coarse),
                           fine.select(columns).unionByName(half_hours.select(columns))).select(
        "bot", "symbol", "signal_ts", "side", "is_strong", *OUTCOME)


def wallet_replay(spark: SparkSession, base: str, multiple: float = 3.8, scalp_multiple: float = 2.0) -> DataFrame:
    """What becomes of a wallet that a symbol's breakout, momentum and scalp trades share, trade by trade.

    The full breakout bot and the momentum bot are followed together, so the fine bars are read once for both.
    """
    def part(trades: DataFrame, rule: Column, times: float) -> DataFrame:
        trades = trades.withColumns({"rule": rule, "multiple": F.lit(times)})
        return trades.select(*TRADE, "entry_price", "exit_price", "multiple")

    coarse = materialize(bars(spark, base, [SIGNAL_TF]))
    signals = _breakout_bots(coarse, ["full"]).drop("is_strong").unionByName(_momentum_bot(coarse))
    pullbacks = pullback_trades(_with_exits(signals, coarse), bars(spark, base, ["5m", "15m"]))
    scalps = non_overlapping_trades(spark, base).withColumn("entry_ts", F.col("signal_ts"))
    return shared_wallet(part(pullbacks, F.when(F.col("bot") == "full", "breakout").otherwise("ema_momentum"), multiple).unionByName(
        part(scalps, F.lit("scalp"), scalp_multiple)))


def live_session_trades(spark: SparkSession, base: str) -> DataFrame:
    """Breakout and momentum as a live bot trades them, on the 6h bar that is still forming.

    Each rule is judged at the end of every 5m bar. A signal is entered only while it holds; ``confirmed`` tells whether it
    lasted until the bar closed.
    """
    fine = bars(spark, base, ["5m", "15m"])
    fired = materialize(firing_moments(fine.where("timeframe = '5m'"), bars(spark, base, [SIGNAL_TF])))
    unknown = F.lit(None).cast("double")
    firsts = first_firings(fired).select(
        *FIRING, "first_ts", "fired_moments", "confirmed", F.col("rule").alias("bot"), F.col("first_ts").alias("signal_ts"),
        (F.col("session_start") + F.expr("INTERVAL 6 HOURS")).alias("deadline"), unknown.alias("stop"), unknown.alias("band"),
        F.lit(1 / 150).alias("gain"), F.when(F.col("is_strong"), "15m").otherwise("5m").alias("first_tf"), F.lit("5m").alias("renew_tf"))
    tries = fired.join(firsts.select(*FIRING, "bot", "signal_ts"), FIRING)
    return pullback_trades(firsts, fine, tries=tries).select(
        "symbol", "session_start", "rule", "side", "first_ts", "fired_moments", "confirmed", *OUTCOME)


def corridors(spark: SparkSession, base: str, prices: DataFrame, start: Column, hours: int = 4) -> DataFrame:
    """Forecast range, gate and anchored target per symbol and ``hours`` boundary ``since`` from ``start`` on.

    Each comes from bars ended by the boundary, and the models behind them only from bars ended by ``start``.
    """
    loaded = gate_bars(spark, base)
    coarse = loaded.where("timeframe = '4h'")
    ranges = range_forecasts(spark, coarse, scratch_path(spark, "range_models"), fitted_by=start)
    chances = gate_history(spark, loaded, start, scratch_path(spark, "gate_models"))
    targets = coarse.select("symbol", bar_end().alias("known_at"),
                            (W.lag("close", 6) + 0.6 * W.lag(F.col("high") - F.col("low"), 6)).alias("long_target"))
    x = prices.select("symbol", bucket_start("at", hours * 3600).alias("since")).distinct()

    def newest(x: DataFrame, known: DataFrame, values: list[str]) -> DataFrame:
        return asof_join(x, known, left_on="since", right_on="known_at", by=("symbol",), values=values)

    x = newest(newest(x, ranges, ["forecast_high", "forecast_low"]), targets, ["long_target"])
    for timeframe in GATE_RULE:
        x = newest(x, chances.where(F.col("timeframe") == timeframe).withColumnRenamed("p", f"p_{timeframe}"), [f"p_{timeframe}"])
    return x.withColumn("gate", bull_gate())


def corridor_trade_outcomes(spark: SparkSession, base: str, fitted_share: float = 0.8) -> DataFrame:
    """The corridor bot over the last part of the history, with models fitted on the first ``fitted_share`` of its span."""
    first, last = bars(spark, base, ["4h"]).agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros(bar_end()))).first()
    start = F.timestamp_micros(F.lit(int(first + fitted_share * (last - first)) if first is not None else None).cast("long"))
    prices = bars(spark, base, ["5m"]).select("symbol", bar_end().alias("at"), F.col("close").alias("price"))
    prices = prices.where(bucket_start("at", 4 * 3600) >= start)
    path = scratch_path(spark, "corridors")
    corridors(spark, base, prices, start).write.parquet(path)
    return corridor_trades(prices, spark.read.parquet(path)).select(
        "symbol", "forced", "entry_ts", "entry_price", "forecast_high", "forecast_low", "gate", "exit_ts", "exit_price", "exit_level",
        "pnl_pct")


def replay_screen(four_hours: DataFrame, first_seen: DataFrame, steps: int = 9, recent: int = 6, surge: float = 1.5,
                  top: int = 3) -> DataFrame:
    """The screen's choice at every bar end, and what it earned on the next bar.

    Of the ``top`` symbols by volume surge over the ``recent`` bars, the breakout side and k that grew most up to then
    are chosen; ``first_seen`` has each tradable symbol and when it was first quoted (``seen_at``). ``equity`` runs over one row
    per bar end, a number set by the calendar and not by the symbols.
    """
    options = [(i, side) for i in range(1, steps + 1) for side in SIDES]
    x = with_prev_range(four_hours.join(first_seen, "symbol"), ("symbol",))
    x = x.withColumns({f"ratio_{i}_{side}": ratio_expr(i / 10, side) for i, side in options})
    x = x.withColumn("scores", F.array(*[F.struct(hit_expr(i / 10, side).alias("hit"), F.col(f"ratio_{i}_{side}").alias("ratio"))
                                         for i, side in options]))
    window, running = W.trailing(recent, ("symbol",)), W.running(("symbol",))
    x = x.withColumns({"max_v": F.max("volume").over(window), "mean_v": F.avg("volume").over(window),
                       "next": W.lead("scores", 1, ("symbol",)),
                       **{f"growth_{i}_{side}": F.product(f"ratio_{i}_{side}").over(running) for i, side in options}})
    x = x.withColumns({"as_of": bar_end(), "surge": F.try_divide("max_v", "mean_v")})
    x = x.where((F.col("mean_v") > 0) & (F.col("max_v") >= surge * F.col("mean_v")) & (F.col("seen_at") <= F.col("as_of")))
    order = Window.partitionBy("as_of").orderBy(F.desc("surge"), "symbol")
    x = x.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top)
    best = F.array_max(F.array(*[F.struct(
        F.col(f"growth_{i}_{side}").alias("growth"), (-F.col("place")).alias("place"), F.lit(-n).alias("option"))
        for n, (i, side) in enumerate(options)]))
    chosen = x.select("as_of", F.struct(best.alias("best"), "symbol", "surge", "next").alias("pick")).groupBy("as_of").agg(
        F.max_by("pick", "pick.best").alias("pick"))
    option = -F.col("pick.best.option")
    score = F.get("pick.next", option)
    names = F.array(*[F.struct(F.lit(side).alias("side"), F.lit(i / 10).alias("k")) for i, side in options])
    return chosen.select(
        "as_of", "pick.symbol", "pick.surge", F.get(names, option)["side"].alias("side"), F.get(names, option)["k"].alias("k"),
        "pick.best.growth", score["hit"].alias("hit"), score["ratio"].alias("ratio")).withColumn(
        "equity", F.product(F.coalesce("ratio", F.lit(1.0))).over(Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)))


def screen_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Every 4 hours: the surging symbol, side and k that the screen would have picked, and its next bar."""
    quoted = table(spark, base, "ticker_snapshots").where(F.col("symbol").contains("USDT")).groupBy("symbol").agg(
        F.min("taken_at").alias("seen_at"))
    listed = table(spark, base, "instruments").select("symbol")
    return replay_screen(bars(spark, base, ["4h"]), quoted.join(listed, "symbol", "left_semi"))
