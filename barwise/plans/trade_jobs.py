"""Trade tables: exit levels, sizing, parameters in force, context, touches, exits and profit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.time import bar_end
from barwise.operators import indicators as I
from barwise.operators import signals as G
from barwise.operators import trades as X
from barwise.operators import windows as W
from barwise.operators.edges import signal_edge
from barwise.operators.joins import asof_join, interval_lookup
from barwise.operators.tape import Tape, first_cross, last_price_at, read_tape
from barwise.plans.common import bars, table, ticks
from barwise.plans.signal_jobs import all_rule_signals
from barwise.plans.source_jobs import ORDER_STATE_SQL, order_log
from barwise.schema import ACCOUNT_SNAPSHOT_SCHEMA, INSTRUMENT_SCHEMA, STRATEGY_PARAM_SCHEMA
from barwise.session import materialize
from barwise.sources import accounts as A
from barwise.sources import market as M

SIGNAL_KEY = ["symbol", "timeframe", "signal_ts", "rule", "side"]


def entry_exit_levels(spark: SparkSession, base: str, timeframe: str = "6h") -> DataFrame:
    b = bars(spark, base, [timeframe])
    sig = G.breakout(b).select("symbol", "timeframe", "signal_ts", "side", "price")
    ctx = I.bollinger(b, 20, 2.5).select(
        "symbol", "timeframe", bar_end("ts").alias("signal_ts"), "low", "high",
        W.lag("open", 1).alias("prev_open"), W.lag("close", 2).alias("close2"), "upper", "lower")
    return X.exit_levels(sig, ctx)


def signals_with_params(spark: SparkSession, base: str) -> DataFrame:
    """Each signal with the parameter row in force at its time (the history is tens of rows)."""
    sig = all_rule_signals(bars(spark, base, ["5m", "15m", "1h", "6h"]))
    hist = M.param_history(table(spark, base, "strategy_params", STRATEGY_PARAM_SCHEMA))
    out = interval_lookup(sig, hist, "signal_ts", "effective_ts", "valid_to",
                          ["param_id", "k", "leverage", "profit_divisor"], tie="param_id")
    return out.select(*SIGNAL_KEY, "price", "param_id", "k", "leverage", "profit_divisor")


def rule_edge(spark: SparkSession, base: str) -> DataFrame:
    """Which rules foresee anything: the price 1 to 24 hours after every signal, against the symbol's usual move."""
    return signal_edge(all_rule_signals(bars(spark, base, ["5m", "15m", "1h", "6h"])), bars(spark, base, ["5m"]))


def default_account(spark: SparkSession, base: str) -> str:
    """The account with the most snapshots (ties to the smallest name): a data-derived default."""
    snaps = table(spark, base, "account_snapshots", ACCOUNT_SNAPSHOT_SCHEMA)
    row = snaps.groupBy("account").count().orderBy(F.desc("count"), "account").first()
    return row["account"] if row else ""


def position_sizes(spark: SparkSession, base: str, account: str | None = None, leverage: float = 4.0,
                   multiple: float | None = None) -> DataFrame:
    """Size every signal from the account's USDT available at signal time, in three modes."""
    account = account or default_account(spark, base)
    sig = all_rule_signals(bars(spark, base, ["5m", "15m", "1h", "6h"]))
    bal = A.balances(table(spark, base, "account_snapshots", ACCOUNT_SNAPSHOT_SCHEMA), ("USDT",))
    bal = bal.filter(F.col("account") == account).select("taken_at", "snapshot_id", "available")
    sized = asof_join(sig, bal, left_on="signal_ts", right_on="taken_at", tie="snapshot_id",
                      values=["available"])
    lots = M.instrument_lots(table(spark, base, "instruments", INSTRUMENT_SCHEMA)).select(
        "symbol", "quantity_precision")
    sized = sized.join(lots, "symbol", "left")
    out = X.size_positions(sized, leverage, multiple)
    return out.select(*SIGNAL_KEY, "price", "available", "qty_round", "qty_floor", "qty_shave")


def multi_timeframe_context(spark: SparkSession, base: str, higher=("1h", "4h")) -> DataFrame:
    """Each 5m bar with the EMAs and RSI of the latest closed higher-timeframe bars at its end."""
    b = bars(spark, base, ["5m", *higher])
    out = b.filter(F.col("timeframe") == "5m").select("symbol", "ts", "close", bar_end("ts").alias("__end"))
    hh = I.smoothed(b.filter(F.col("timeframe").isin(*higher)), emas=(9, 21), rsis=[(14, "span")])
    hh = hh.withColumnRenamed("rsi_span14", "rsi")
    for tf in higher:
        h = hh.filter(F.col("timeframe") == tf)
        p = "h" + tf.replace("h", "") + "_" if tf.endswith("h") else tf + "_"
        h = h.select("symbol", bar_end("ts").alias("__hend"), F.col("ts").alias("ts"), "ema9", "ema21", "rsi")
        out = asof_join(out, h, left_on="__end", right_on="__hend", by=("symbol",), values=["ts", "ema9", "ema21", "rsi"],
                        prefix=p, bucket_seconds=86400 * 7)
    return out.select("symbol", "ts", "close", "h1_ts", "h1_ema9", "h1_ema21", "h1_rsi", "h4_ts", "h4_ema9",
                      "h4_ema21", "h4_rsi")


def orders_state(spark: SparkSession, base: str) -> DataFrame:
    return M.order_state(order_log(spark, base))


def order_first_touch(spark: SparkSession, base: str, default_hours: int = 6) -> DataFrame:
    """First later tick reaching each LIMIT order's price before expiry, else ``expired``."""
    o = orders_state(spark, base).filter((F.col("order_type") == "LIMIT") & F.col("placed_at").isNotNull())
    o = o.withColumn("expiry", F.coalesce(F.col("deadline"),
                                          F.col("placed_at") + F.expr(f"INTERVAL {default_hours} HOURS")))
    long = F.col("side") == "long"
    o = o.withColumns({"hi_level": F.when(~long, F.col("limit_price")),
                       "lo_level": F.when(long, F.col("limit_price"))})
    hits = first_cross(o, read_tape(ticks(spark, base)), start="placed_at", end="expiry", hi_label="touched",
                       lo_label="touched")
    out = o.join(hits, "order_id", "left")
    return out.select("order_id", "symbol", "side", "limit_price", "expiry",
                      F.when(F.col("hit_ts").isNotNull(), "touched").otherwise("expired").alias("outcome"),
                      F.col("hit_ts").alias("touch_ts"), F.col("hit_price").alias("touch_price"))


ORDER_FIRST_TOUCH_SQL = f"""
WITH o AS (SELECT *, coalesce(deadline, placed_at + INTERVAL 6 HOURS) AS expiry FROM ({ORDER_STATE_SQL})
           WHERE order_type = 'LIMIT' AND placed_at IS NOT NULL),
h AS (SELECT order_id, min((t.ts::TIMESTAMP, tick_id, price)) AS hit FROM o JOIN trade_ticks t ON t.symbol = o.symbol
        AND t.ts::TIMESTAMP > placed_at AND t.ts::TIMESTAMP < expiry
        AND CASE WHEN side = 'long' THEN price <= limit_price ELSE price >= limit_price END GROUP BY order_id)
SELECT order_id, symbol, side, limit_price, expiry, CASE WHEN hit IS NULL THEN 'expired' ELSE 'touched' END AS outcome,
       hit[1] AS touch_ts, hit[3] AS touch_price
FROM o LEFT JOIN h USING (order_id)"""


def exits_on_tape(orders: DataFrame, tape: Tape, id_col: str = "order_id") -> DataFrame:
    """Adds entry price, ``outcome`` (target, stop, expired, open or unfilled), exit time and exit price to filled orders.

    Needs ``symbol``, ``side``, ``order_type``, ``entry_ts`` (null if never filled), ``deadline`` and the limit, target and
    stop price. A market order enters at the last price by then. A tick beyond both levels counts as stop.
    """
    long = F.col("side") == "long"
    market = F.col("order_type") == "MARKET"
    paid = last_price_at(orders.filter(market), tape, id_col, "entry_ts").withColumnRenamed("price", "_paid")
    last = last_price_at(orders.filter(F.col("deadline").isNotNull()), tape, id_col, "deadline").withColumnRenamed("price", "_last")
    levels = orders.withColumns({"hi_level": F.when(long, F.col("target_price")).otherwise(F.col("stop_price")),
                                 "lo_level": F.when(long, F.col("stop_price")).otherwise(F.col("target_price"))})
    hits = first_cross(levels, tape, id_col, start="entry_ts", end="deadline", both_label="both")
    filled, hit = F.col("entry_ts").isNotNull(), F.col("hit").isNotNull()
    gained = F.col("hit") == F.when(long, "hi").otherwise("lo")
    return orders.join(paid, id_col, "left").join(hits, id_col, "left").join(last, id_col, "left").withColumns({
        "entry_price": F.when(market, F.col("_paid")).otherwise(F.col("limit_price")),
        "outcome": F.when(~filled, "unfilled").when(hit, F.when(gained, "target").otherwise("stop"))
                    .when(F.col("deadline").isNotNull(), "expired").otherwise("open"),
        "exit_ts": F.when(filled, F.coalesce("hit_ts", "deadline")),
        "exit_price": F.when(filled, F.coalesce("hit_price", "_last")),
    }).drop("_paid", "_last", "hit", "hit_ts", "hit_tick_id", "hit_price")


def orders_with_fills(spark: SparkSession, base: str) -> DataFrame:
    """Orders in their current state with ``entry_ts``, the time of the first fill."""
    fills = order_log(spark, base).filter(F.col("status").isin("FILLED", "PARTIALLY_FILLED")).groupBy("order_id").agg(
        F.min("event_ts").alias("entry_ts"))
    return orders_state(spark, base).join(fills, "order_id", "left")


def order_exit_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Per order, the first exit on the tick tape after its fill: target, stop, expiry or still open."""
    out = exits_on_tape(orders_with_fills(spark, base), read_tape(ticks(spark, base)))
    return out.select("order_id", "symbol", "side", "entry_ts", "entry_price", "outcome", "exit_ts", "exit_price")


ORDER_EXIT_OUTCOMES_SQL = f"""
WITH fills AS (SELECT order_id, min(event_ts)::TIMESTAMP AS entry_ts FROM order_log WHERE status IN ('FILLED', 'PARTIALLY_FILLED')
               GROUP BY order_id),
o AS (FROM ({ORDER_STATE_SQL}) LEFT JOIN fills USING (order_id)),
t AS (SELECT symbol, ts::TIMESTAMP AS ts, tick_id, price FROM trade_ticks),
tested AS (SELECT order_id, t.ts, tick_id, price,
                  coalesce(CASE WHEN side = 'long' THEN price >= target_price ELSE price <= target_price END, false) AS gained,
                  coalesce(CASE WHEN side = 'long' THEN price <= stop_price ELSE price >= stop_price END, false) AS stopped
           FROM o JOIN t ON t.symbol = o.symbol AND t.ts > entry_ts AND (deadline IS NULL OR t.ts < deadline)),
hits AS (SELECT order_id, min((ts, tick_id, price, CASE WHEN stopped THEN 'stop' ELSE 'target' END)) AS hit
         FROM tested WHERE gained OR stopped GROUP BY order_id),
entries AS (SELECT order_id, max((t.ts, tick_id, price))[3] AS price_in FROM o JOIN t ON t.symbol = o.symbol AND t.ts <= entry_ts
            WHERE order_type = 'MARKET' GROUP BY order_id),
expiries AS (SELECT order_id, max((t.ts, tick_id, price))[3] AS price_out FROM o JOIN t ON t.symbol = o.symbol AND t.ts <= deadline
             GROUP BY order_id)
SELECT order_id, symbol, side, entry_ts, CASE WHEN order_type = 'MARKET' THEN price_in ELSE limit_price END AS entry_price,
       CASE WHEN entry_ts IS NULL THEN 'unfilled' WHEN hit IS NOT NULL THEN hit[4] WHEN deadline IS NULL THEN 'open' ELSE 'expired' END AS outcome,
       CASE WHEN entry_ts IS NOT NULL THEN coalesce(hit[1], deadline) END AS exit_ts,
       CASE WHEN entry_ts IS NOT NULL THEN coalesce(hit[3], price_out) END AS exit_price
FROM o LEFT JOIN hits USING (order_id) LEFT JOIN entries USING (order_id) LEFT JOIN expiries USING (order_id)"""


def trade_pnl(spark: SparkSession, base: str, leverage: float = 1.0) -> DataFrame:
    """Signed percent and cash profit of closed orders, without fees."""
    st = orders_state(spark, base).select("order_id", "account", F.col("filled_qty").alias("qty"))
    x = with_profit(order_exit_outcomes(spark, base).join(st, "order_id"), leverage)
    return x.filter("closed").select("order_id", "account", "symbol", "side", "outcome", "qty", "pnl_pct", "pnl_cash")


TRADE_PNL_SQL = f"""
SELECT order_id, account, symbol, side, outcome, filled_qty AS qty,
       CASE WHEN side = 'long' THEN 1 ELSE -1 END * (exit_price - entry_price) / entry_price * 100 AS pnl_pct,
       CASE WHEN side = 'long' THEN 1 ELSE -1 END * (exit_price - entry_price) * filled_qty AS pnl_cash
FROM ({ORDER_EXIT_OUTCOMES_SQL}) JOIN (SELECT order_id, account, filled_qty FROM ({ORDER_STATE_SQL})) USING (order_id)
WHERE outcome IN ('target', 'stop', 'expired') AND entry_price IS NOT NULL AND exit_price IS NOT NULL"""


def with_profit(x: DataFrame, leverage: float = 1.0) -> DataFrame:
    """Whether an order is ``closed`` at a known profit, and if so ``pnl_pct`` and ``pnl_cash``."""
    closed = (F.col("outcome").isin("target", "stop", "expired") & F.col("entry_price").isNotNull()
              & F.col("exit_price").isNotNull())
    sign = F.when(F.col("side") == "long", F.lit(1.0)).otherwise(F.lit(-1.0))
    move = F.col("exit_price") - F.col("entry_price")
    return x.withColumns({
        "closed": closed,
        "pnl_pct": F.when(closed, sign * move / F.col("entry_price") * 100 * leverage),
        "pnl_cash": F.when(closed, sign * move * F.col("qty"))})


def rule_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """How each rule does in live trading, per account: orders, fills and minutes to fill, win rate, profit, worst stretch.

    ``max_fall_cash`` is the largest drop of the rule's running cash profit below its highest earlier level.
    """
    keys = ["account", "rule"]
    st = orders_state(spark, base).select("order_id", *keys, "placed_at", F.col("filled_qty").alias("qty"))
    x = materialize(with_profit(order_exit_outcomes(spark, base).join(st, "order_id")))
    wait = (F.unix_micros("entry_ts") - F.unix_micros("placed_at")) / 60e6
    closed = F.count_if("closed")
    g = x.groupBy(*keys).agg(
        F.count("*").alias("orders"), F.count("entry_ts").alias("filled"),
        (F.count("entry_ts") / F.count("*")).alias("fill_rate"), F.avg(wait).alias("mean_fill_minutes"),
        closed.alias("closed"), F.count_if(F.col("pnl_pct") > 0).alias("wins"),
        F.try_divide(F.count_if(F.col("pnl_pct") > 0), closed).alias("win_rate"), F.avg("pnl_pct").alias("mean_pnl_pct"),
        F.coalesce(F.sum("pnl_cash"), F.lit(0.0)).alias("total_cash"))
    fall = X.largest_fall(x.filter("closed"), keys).select(*[F.col(k).alias(f"__{k}") for k in keys], "max_fall")
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    return g.join(fall, same, "left").select(*g.columns, F.coalesce("max_fall", F.lit(0.0)).alias("max_fall_cash"))


def limit_or_market(spark: SparkSession, base: str) -> DataFrame:
    """What limit entries gain over market entries, per account and rule.

    Every limit order is replayed twice, as it was and as a market order filled when it was placed. Limit orders save on
    the entry price (``mean_saving_pct``) and miss the trades whose price ran away (``missed_wins``, ``missed_losses``).
    """
    placed = orders_with_fills(spark, base).filter((F.col("order_type") == "LIMIT") & F.col("placed_at").isNotNull())
    both = placed.unionByName(placed.withColumns({"order_type": F.lit("MARKET"), "entry_ts": F.col("placed_at")}))
    both = materialize(both.withColumn("replay", F.struct("order_id", "order_type")))
    x = with_profit(exits_on_tape(both, read_tape(ticks(spark, base)), "replay").withColumn("qty", F.lit(1.0)))
    result = F.struct("entry_price", "outcome", "closed", "pnl_pct")
    x = x.groupBy("account", "rule", "side", "order_id").agg(
        F.max(F.when(F.col("order_type") == "LIMIT", result)).alias("limit"),
        F.max(F.when(F.col("order_type") == "MARKET", result)).alias("market"))
    filled = F.col("limit.outcome") != "unfilled"
    sign = F.when(F.col("side") == "long", 1.0).otherwise(-1.0)
    saving = sign * (F.col("market.entry_price") - F.col("limit.entry_price")) / F.col("market.entry_price") * 100
    return x.groupBy("account", "rule").agg(
        F.count("*").alias("orders"), F.count_if(filled).alias("limit_filled"),
        F.count_if("limit.closed").alias("limit_closed"), F.count_if("market.closed").alias("market_closed"),
        F.coalesce(F.sum("limit.pnl_pct"), F.lit(0.0)).alias("limit_total_pct"),
        F.coalesce(F.sum("market.pnl_pct"), F.lit(0.0)).alias("market_total_pct"),
        F.count_if(~filled & (F.col("market.pnl_pct") > 0)).alias("missed_wins"),
        F.count_if(~filled & (F.col("market.pnl_pct") < 0)).alias("missed_losses"),
        F.avg(F.when(filled, saving)).alias("mean_saving_pct"))


LIMIT_OR_MARKET_SQL = f"""
WITH o AS (FROM ({ORDER_STATE_SQL}) WHERE order_type = 'LIMIT' AND placed_at IS NOT NULL),
t AS (SELECT symbol, ts::TIMESTAMP AS ts, tick_id, price FROM trade_ticks),
seen AS (SELECT order_id, (t.ts, tick_id, price) AS tick, t.ts <= placed_at AS early, deadline IS NULL OR t.ts < deadline AS running,
                t.ts <= deadline AS by_deadline, CASE WHEN side = 'long' THEN 1 ELSE -1 END AS sign,
                coalesce(sign * price <= sign * stop_price, false) AS stopped, coalesce(sign * price >= sign * target_price, false) AS gained
         FROM o JOIN t ON t.symbol = o.symbol),
m AS (SELECT order_id, max(tick) FILTER (WHERE early) AS paid, max(tick) FILTER (WHERE by_deadline) AS last,
             min(tick) FILTER (WHERE NOT early AND running AND (stopped OR gained)) AS hit FROM seen GROUP BY order_id),
x AS (SELECT o.account, o.rule, l.outcome <> 'unfilled' AS filled, l.entry_price AS limit_in, paid[3] AS market_in,
             CASE WHEN o.side = 'long' THEN 100 ELSE -100 END AS sign,
             CASE WHEN l.outcome IN ('target', 'stop', 'expired') THEN sign * (l.exit_price / l.entry_price - 1) END AS limit_pct,
             CASE WHEN hit IS NOT NULL OR deadline IS NOT NULL THEN sign * (coalesce(hit[3], last[3]) / paid[3] - 1) END AS market_pct
      FROM o JOIN ({ORDER_EXIT_OUTCOMES_SQL}) l USING (order_id) LEFT JOIN m USING (order_id))
SELECT account, rule, count(*) AS orders, count(*) FILTER (WHERE filled) AS limit_filled, count(limit_pct) AS limit_closed,
       count(market_pct) AS market_closed, coalesce(sum(limit_pct), 0) AS limit_total_pct,
       coalesce(sum(market_pct), 0) AS market_total_pct, count(*) FILTER (WHERE NOT filled AND market_pct > 0) AS missed_wins,
       count(*) FILTER (WHERE NOT filled AND market_pct < 0) AS missed_losses,
       avg(sign * (1 - limit_in / market_in)) FILTER (WHERE filled) AS mean_saving_pct
FROM x GROUP BY account, rule"""


def scalp_exits(b: DataFrame, max_hold: int | None = 96) -> DataFrame:
    sig = G.scalp(b).select("symbol", "timeframe", "signal_ts", "side", F.col("price").alias("entry_price"),
                            "target", "stop")
    long_t = F.col("bar_close") >= F.col("target")
    long_s = F.col("bar_close") <= F.col("stop")
    short_t = F.col("bar_close") <= F.col("target")
    short_s = F.col("bar_close") >= F.col("stop")
    out = X.bar_exits(sig, b, max_hold, long_t | long_s, short_t | short_s,
                      F.when(long_t, "target").otherwise("stop"), F.when(short_t, "target").otherwise("stop"))
    return out.select("symbol", "timeframe", "signal_ts", "side", "entry_price", "outcome", "exit_ts",
                      "exit_price", "bars_held")


def scalp_trade_exits(spark: SparkSession, base: str, timeframe: str = "15m", max_hold: int = 96) -> DataFrame:
    return scalp_exits(bars(spark, base, [timeframe]), max_hold)


def ema_exits(b: DataFrame, max_hold: int | None = 96) -> DataFrame:
    """Unvetoed scalp signals on the right side of EMA9, exited when the close crosses back over EMA21."""
    sig = G.scalp(b, veto=None)
    sig = sig.filter(F.when(F.col("side") == "long", F.col("price") > F.col("ema9"))
                     .otherwise(F.col("price") < F.col("ema9")))
    sig = sig.select("symbol", "timeframe", "signal_ts", "side", F.col("price").alias("entry_price"))
    eb = I.emas(b, (21,))
    return X.bar_exits(sig, eb, max_hold, F.col("bar_close") >= F.col("ema21"), F.col("bar_close") <= F.col("ema21"),
                       F.lit("ema_cross"), F.lit("ema_cross"), extra_bar_cols=["ema21"])


def scalp_ema_exits(spark: SparkSession, base: str, timeframe: str = "5m", max_hold: int = 96) -> DataFrame:
    """Exits of ``ema_exits`` within ``max_hold`` bars, with percent profit."""
    out = ema_exits(bars(spark, base, [timeframe]), max_hold).withColumnRenamed("entry_price", "price")
    sign = F.when(F.col("side") == "long", F.lit(1.0)).otherwise(F.lit(-1.0))
    return out.select("symbol", "signal_ts", "side", "price", "outcome", "exit_ts", "exit_price",
                      (sign * (F.col("exit_price") - F.col("price")) / F.col("price") * 100).alias("pnl_pct"))


def non_overlapping_trades(spark: SparkSession, base: str, cooldown_seconds: int = 0,
                           scope: str = "side") -> DataFrame:
    return X.non_overlapping(scalp_trade_exits(spark, base), cooldown_seconds, scope)
