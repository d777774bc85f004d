"""End-to-end presets: breakout pullback entries and trade table, band and Heikin-Ashi trade outcomes, price corridor.

Each preset is a parameter set over the operators: signals on closed bars,
entries on finer bars, exits found per trade with bounded scans, then the
sequential non-overlap step on the small trade table and signed profit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.time import bar_end, timeframe_seconds
from barwise.operators import entries as EN
from barwise.operators import indicators as I
from barwise.operators import signals as G
from barwise.operators import trades as X
from barwise.operators.forming import firing_moments, first_firings
from barwise.operators.joins import asof_join, interval_lookup
from barwise.plans.common import bars, table
from barwise.plans.model_jobs import next_range_model, train_and_gate
from barwise.plans.trade_jobs import default_account, ema_exits, scalp_exits
from barwise.schema import ACCOUNT_SNAPSHOT_SCHEMA, KLINE_POLL_SCHEMA, STRATEGY_PARAM_SCHEMA
from barwise.session import materialize, scratch_path
from barwise.sources import accounts as A
from barwise.sources import klines as K
from barwise.sources import market as M

FINE_TF = "5m"


def _sign() -> Column:
    return F.when(F.col("side") == "long", F.lit(1.0)).otherwise(F.lit(-1.0))


def price_bars(spark: SparkSession, base: str, timeframes=("5m", "15m")) -> DataFrame:
    """Fine bars for entries and forecasts: downloaded bars, plus closed bars from polls where the download has none."""
    b = bars(spark, base, list(timeframes)).select("symbol", "timeframe", "ts", "open", "high", "low", "close",
                                                    "volume")
    polled = K.closed_bar_winner(K.parse_kline_polls(table(spark, base, "kline_polls", KLINE_POLL_SCHEMA)))
    polled = polled.filter(F.col("timeframe").isin(*timeframes)).select(
        "symbol", "timeframe", "ts", "open", "high", "low", "close", "volume")
    extra = polled.join(b.select("symbol", "timeframe", "ts"), ["symbol", "timeframe", "ts"], "left_anti")
    return b.unionByName(extra)


def breakout_entries(spark: SparkSession, base: str, timeframe: str = "6h") -> tuple[DataFrame, DataFrame]:
    """Breakouts of the forming bar with their forecast bounds and entries, and the fine bars used."""
    fine = materialize(price_bars(spark, base))
    fired = materialize(firing_moments(fine.filter(F.col("timeframe") == FINE_TF), bars(spark, base, [timeframe])).filter(
        F.col("rule") == "breakout"))
    sig = materialize(first_firings(fired).withColumnRenamed("first_ts", "signal_ts").withColumn(
        "forecast_tf", F.when(F.col("is_strong"), F.lit("15m")).otherwise(F.lit(FINE_TF))))
    sig = sig.join(EN.forecasts_at(sig, fine), EN.SIGNAL_ID, "left")
    sig = sig.withColumn("bound", F.when(F.col("side") == "long", F.col("f_lower")).otherwise(F.col("f_upper")))
    return materialize(EN.pullback_entries(sig, fired)), fine


def pullback_entries(spark: SparkSession, base: str) -> DataFrame:
    """Per 6h session: when the breakout first fires on the forming bar, the bound fixed then, and the entry beyond it.

    An entry needs the breakout to fire still and a stop that the price has not passed; ``confirmed`` tells whether the
    closed bar has the signal too.
    """
    ent, _ = breakout_entries(spark, base)
    return ent.select("symbol", "session_start", "signal_ts", "side", "is_strong", "confirmed", "forecast_tf", "f_point", "bound",
                      "session_end", "entry_ts", "entry_price", "stop")


def breakout_trade_table(spark: SparkSession, base: str, account: str | None = None,
                         out_path: str | None = None) -> DataFrame:
    """Breakout bot replay: entries, exit ladder (session end, band, midpoint stop, 1/profit_divisor target),
    size from the account's cash and the parameters in force, and signed profit; written as a trade table."""
    ent, fine = breakout_entries(spark, base)
    hist = M.param_history(table(spark, base, "strategy_params", STRATEGY_PARAM_SCHEMA))
    ent = interval_lookup(ent, hist, "signal_ts", "effective_ts", "valid_to", ["k", "leverage", "profit_divisor"], tie="param_id")
    ent = ent.withColumn("profit_divisor", F.coalesce(F.col("profit_divisor").cast("double"), F.lit(150.0)))
    long = F.col("side") == "long"
    ent = ent.withColumn("target", F.when(long, F.col("bound") * (1 + 1 / F.col("profit_divisor")))
                         .otherwise(F.col("bound") * (1 - 1 / F.col("profit_divisor"))))
    c = F.col("close")
    conditions = [
        ("band", F.when(long, c >= F.col("band_exit")).otherwise(c <= F.col("band_exit"))),
        ("stop", F.when(long, c <= F.col("stop")).otherwise(c >= F.col("stop"))),
        ("target", F.when(long, c >= F.col("target")).otherwise(c <= F.col("target"))),
    ]
    trades = EN.session_exits(ent, fine, FINE_TF, conditions)
    account = account or default_account(spark, base)
    bal = A.balances(table(spark, base, "account_snapshots", ACCOUNT_SNAPSHOT_SCHEMA), ("USDT",))
    bal = bal.filter(F.col("account") == account).select("taken_at", "snapshot_id", "available")
    filled = trades.filter(F.col("entry_ts").isNotNull())
    sized = asof_join(filled, bal, left_on="entry_ts", right_on="taken_at", tie="snapshot_id", values=["available"])
    lev = F.coalesce(F.col("leverage").cast("double"), F.lit(1.0))
    qty = F.bround(F.try_divide(F.col("available"), F.col("entry_price")), 3) * (lev - 0.2)
    move = F.col("exit_price") - F.col("entry_price")
    out = sized.select(
        "symbol", "signal_ts", "side", "is_strong", "forecast_tf", "bound", "stop", "band_exit", "target",
        "entry_ts", "entry_price", "outcome", "exit_ts", "exit_price", lev.alias("leverage"),
        F.lit(account).alias("account"), "available", qty.alias("qty"),
        (_sign() * move / F.col("entry_price") * 100 * lev).alias("pnl_pct"),
        (_sign() * move * qty).alias("pnl_cash"))
    path = out_path or scratch_path(spark, "breakout_trades")
    out.withColumn("date", F.to_date("signal_ts")).write.mode("overwrite").partitionBy("date").parquet(path)
    return spark.read.schema(out.schema).parquet(path)


def _limit_fills(sig: DataFrame, b: DataFrame, expiry_bars: int, cancel_ema: str | None = None) -> DataFrame:
    """First bar after the signal that trades through the limit price within ``expiry_bars`` bars.

    With ``cancel_ema``, a signal flagged ``sustained`` is also cancelled at the
    first close that touches that EMA before a fill (a fill in the same bar wins).
    """
    touch_l = F.col("__low") <= F.col("price")
    touch_s = F.col("__high") >= F.col("price")
    extra = ["__low", "__high"]
    lab_l = lab_s = F.lit("filled")
    if cancel_ema is not None:
        sus = F.coalesce(F.col("sustained"), F.lit(False))
        cancel_l = sus & (F.col("bar_close") >= F.col(cancel_ema))
        cancel_s = sus & (F.col("bar_close") <= F.col(cancel_ema))
        lab_l = F.when(touch_l, "filled").otherwise("cancelled")
        lab_s = F.when(touch_s, "filled").otherwise("cancelled")
        touch_l, touch_s = touch_l | cancel_l, touch_s | cancel_s
        extra.append(cancel_ema)
    fb = b.withColumns({"__low": F.col("low"), "__high": F.col("high")})
    f = X.bar_exits(sig, fb, expiry_bars, touch_l, touch_s, lab_l, lab_s, extra_bar_cols=extra)
    return f.filter(F.col("outcome") == "filled").select(
        *[c for c in sig.columns], F.col("exit_ts").alias("fill_ts"))


def band_trade_outcomes(spark: SparkSession, base: str, max_hold: int | None = None, loaded: DataFrame | None = None) -> DataFrame:
    """The three band presets: signals, limit fills with expiry, EMA-touch or stop exits, non-overlap, profit.

    The 5m preset's limit has no expiry of its own and gets 6 hours, like the
    15m one; the 1h preset's limit expires after 4 hours, or at the first EMA9
    touch when volume was sustained at the signal. ``loaded`` are the bars, if they are stored already.
    """
    b = materialize(bars(spark, base, ["5m", "15m", "1h"])) if loaded is None else loaded
    parts = []
    presets = [
        ("band_5m", "5m", lambda x: G.band_reversal(x), 9, "6h", True),
        ("band_15m", "15m", lambda x: G.band_reversal(x, k=3.3, min_width=1.0, skip_doji=False, price="extreme",
                                                      rule="band_15m"), 20, "6h", False),
        ("band_1h", "1h", lambda x: G.band_touch(x), 9, "4h", False),
    ]
    for rule, tf, rule_fn, span, expiry, with_stop in presets:
        bt = b.filter(F.col("timeframe") == tf)
        sig = rule_fn(bt)
        sig = sig.select("symbol", "timeframe", "signal_ts", "side", "price",
                         (F.col("stop") if with_stop else F.lit(None).cast("double")).alias("stop"))
        exp_bars = max(1, timeframe_seconds(expiry) // timeframe_seconds(tf))
        eb = I.emas(bt, (span,))
        cancel = None
        if rule == "band_1h":
            flags = G.volume_regime(bt).select("symbol", "timeframe", bar_end("ts").alias("signal_ts"), "sustained")
            sig = sig.join(flags, ["symbol", "timeframe", "signal_ts"], "left")
            cancel = f"ema{span}"
        fills = _limit_fills(sig, eb, exp_bars, cancel)
        e, bc = F.col(f"ema{span}"), F.col("bar_close")
        ema_l, ema_s = bc >= e, bc <= e
        stop_l, stop_s = bc <= F.col("stop"), bc >= F.col("stop")
        trades = fills.withColumnRenamed("signal_ts", "orig_signal_ts").withColumnRenamed("fill_ts", "signal_ts")
        out = X.bar_exits(trades, eb, max_hold, ema_l | stop_l, ema_s | stop_s,
                          F.when(ema_l, "ema_touch").otherwise("stop"), F.when(ema_s, "ema_touch").otherwise("stop"),
                          extra_bar_cols=[f"ema{span}"])
        parts.append(out.select(F.lit(rule).alias("rule"), "symbol", "timeframe", "signal_ts", "side",
                                F.col("price").alias("entry_price"), "outcome", "exit_ts", "exit_price"))
    res = X.non_overlapping(parts[0].unionByName(parts[1]).unionByName(parts[2]), by=["rule"])
    move = F.col("exit_price") - F.col("entry_price")
    return res.select("rule", "symbol", "timeframe", F.col("signal_ts").alias("entry_ts"), "side", "entry_price",
                      "outcome", "exit_ts", "exit_price", (_sign() * move / F.col("entry_price") * 100).alias("pnl_pct"))


def ha_trade_outcomes(spark: SparkSession, base: str, timeframe: str = "5m", max_hold: int | None = None,
                      loaded: DataFrame | None = None) -> DataFrame:
    """Heikin-Ashi pullback entries at the close, moving EMA18 stop, twice-risk target; one position per symbol.

    ``loaded`` are the bars, if they are stored already.
    """
    b = materialize(bars(spark, base, [timeframe])) if loaded is None else loaded.filter(F.col("timeframe") == timeframe)
    sig = G.ha_pullback(b).select("symbol", "timeframe", "signal_ts", "side", "price", "stop")
    long = F.col("side") == "long"
    sig = sig.withColumn("target", F.when(long, F.col("price") + 2 * (F.col("price") - F.col("stop")))
                         .otherwise(F.col("price") - 2 * (F.col("stop") - F.col("price"))))
    eb = I.emas(b, (18,))
    bc, e = F.col("bar_close"), F.col("ema18")
    stop_l, stop_s = bc <= e, bc >= e
    tgt_l, tgt_s = bc >= F.col("target"), bc <= F.col("target")
    out = X.bar_exits(sig, eb, max_hold, stop_l | tgt_l, stop_s | tgt_s,
                      F.when(stop_l, "stop").otherwise("target"), F.when(stop_s, "stop").otherwise("target"),
                      extra_bar_cols=["ema18"])
    out = out.select("symbol", "timeframe", "signal_ts", "side", F.col("price").alias("entry_price"), "outcome",
                     "exit_ts", "exit_price")
    kept = X.non_overlapping(out, scope="symbol")
    move = F.col("exit_price") - F.col("entry_price")
    return kept.select("symbol", "timeframe", F.col("signal_ts").alias("entry_ts"), "side", "entry_price", "outcome",
                       "exit_ts", "exit_price", (_sign() * move / F.col("entry_price") * 100).alias("pnl_pct"))


def corridor_signals(spark: SparkSession, base: str, account: str | None = None) -> DataFrame:
    """Corridor levels per symbol from the next-range forecast, the bull gate, the latest price and the cash."""
    fc = next_range_model(spark, base).select("symbol", "forecast_high", "forecast_low")
    gate = train_and_gate(spark, base).select("symbol", "gate")
    ticks = table(spark, base, "trade_ticks")
    price = M.current_prices(ticks).select("symbol", "price")
    account = account or default_account(spark, base)
    snaps = table(spark, base, "account_snapshots", ACCOUNT_SNAPSHOT_SCHEMA).filter(F.col("account") == account)
    cash = A.balances(A.latest_snapshots(snaps), ("USDT",)).agg(F.max("available")).first()[0]
    x = fc.join(gate, "symbol", "left").join(price, "symbol", "left").withColumn(
        "cash", F.lit(cash).cast("double"))
    x = EN.corridor(x)
    return x.select("symbol", "price", "ease", "buy_level", "buy_allowed", "buy_now", "sell_levels")


def trade_summary(trades: DataFrame, keys=("preset", "symbol")) -> DataFrame:
    """Per key: trades, win rate, mean, total and worst percent profit, and the compounded growth of 1."""
    closed = trades.filter(F.col("pnl_pct").isNotNull())
    return closed.groupBy(*keys).agg(
        F.count("*").alias("trades"),
        F.avg((F.col("pnl_pct") > 0).cast("double")).alias("win_rate"),
        F.avg("pnl_pct").alias("avg_pnl_pct"),
        F.sum("pnl_pct").alias("total_pnl_pct"),
        F.min("pnl_pct").alias("worst_pnl_pct"),
        F.exp(F.sum(F.log1p(F.col("pnl_pct") / 100.0))).alias("growth"),
    )


def scalp_preset_trades(b: DataFrame) -> DataFrame:
    """Trades of the 15m scalp preset, one at a time per symbol and side, with exits searched to the end of the bars."""
    return _tagged({"scalp_15m": scalp_exits(b, max_hold=None)})


def ema_scalp_preset_trades(b: DataFrame) -> DataFrame:
    """Trades of the 5m scalp preset, which ends a trade when the close crosses EMA21, likewise."""
    return _tagged({"scalp_5m": ema_exits(b, max_hold=None)})


def _tagged(presets: dict[str, DataFrame]) -> DataFrame:
    """Trades that don't overlap within their preset, with its name and their percent profit."""
    parts = [trades.select(F.lit(preset).alias("preset"), *X.TRADE_COLUMNS) for preset, trades in presets.items()]
    pnl = _sign() * (F.col("exit_price") - F.col("entry_price")) / F.col("entry_price") * 100
    return X.non_overlapping(reduce(DataFrame.unionByName, parts), by=["preset"]).select(
        "preset", "symbol", F.col("signal_ts").alias("entry_ts"), "side", "entry_price", "outcome", "exit_ts", "exit_price",
        pnl.alias("pnl_pct"))


def preset_trades(spark: SparkSession, base: str) -> DataFrame:
    """Closed trades of the band, Heikin-Ashi, scalp and breakout presets in one table tagged by preset."""
    cols = ["preset", "symbol", "entry_ts", "side", "entry_price", "outcome", "exit_ts", "exit_price", "pnl_pct"]
    b = materialize(bars(spark, base, ["5m", "15m", "1h"]))
    band = band_trade_outcomes(spark, base, loaded=b).withColumnRenamed("rule", "preset")
    ha = ha_trade_outcomes(spark, base, loaded=b).withColumn("preset", F.lit("ha_5m"))
    sc = _tagged({"scalp_15m": scalp_exits(b.filter(F.col("timeframe") == "15m"), max_hold=None),
                  "scalp_5m": ema_exits(b.filter(F.col("timeframe") == "5m"), max_hold=None)})
    bo = breakout_trade_table(spark, base).withColumn("preset", F.lit("breakout_6h"))
    bo = bo.withColumn("pnl_pct", F.col("pnl_pct") / F.col("leverage"))
    closed = ("target", "stop", "ema_touch", "ema_cross", "band", "session_end", "expired")
    out = band.select(*cols).unionByName(ha.select(*cols)).unionByName(sc.select(*cols)).unionByName(bo.select(*cols))
    return out.filter(F.col("outcome").isin(*closed))


def preset_performance(spark: SparkSession, base: str) -> DataFrame:
    """Win rate, mean, total and worst profit and compounded growth per preset and symbol, unlevered, no fees."""
    return trade_summary(preset_trades(spark, base))
