"""Rule-signal jobs, screens and snapshots over the bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import bars as B
from barwise.operators import indicators as I
from barwise.operators import signals as G
from barwise.operators import windows as W
from barwise.operators.returns import breakout_levels, with_prev_range
from barwise.plans.common import BARS_CTE_SQL, bars, table
from barwise.session import materialize
from barwise.schema import ACCOUNT_SNAPSHOT_SCHEMA, BAR_KEY, INSTRUMENT_SCHEMA, TICKER_SCHEMA
from barwise.sources import market as M

BAND_REVERSAL_COLUMNS = ["symbol", "timeframe", "signal_ts", "rule", "side", "price", "stop"]


def band_reversal_signals(spark: SparkSession, base: str, timeframe: str = "5m") -> DataFrame:
    return G.band_reversal(bars(spark, base, [timeframe])).select(*BAND_REVERSAL_COLUMNS)


def band_reversal_extreme_signals(spark: SparkSession, base: str, timeframe: str = "15m") -> DataFrame:
    b = bars(spark, base, [timeframe])
    return G.band_reversal(b, k=3.3, min_width=1.0, skip_doji=False, price="extreme", rule="band_15m")


def band_touch_signals(spark: SparkSession, base: str, timeframe: str = "1h", k: float = 3.2,
                       min_range: float = 5.0) -> DataFrame:
    return G.band_touch(bars(spark, base, [timeframe]), k, min_range)


def volume_regime_flags(spark: SparkSession, base: str, level: float = 40.0) -> DataFrame:
    return G.volume_regime(bars(spark, base), level).select(*BAR_KEY, "osc", "spike", "sustained", "opposite")


def band_rule_overrides(spark: SparkSession, base: str, timeframe: str = "5m", level: float = 40.0) -> DataFrame:
    """Exit average chosen by band width (EMA9 at width >= 4, else EMA20) and side flip under sustained volume."""
    b = bars(spark, base, [timeframe])
    sig = G.band_reversal(b).select("symbol", "timeframe", "signal_ts", F.col("side").alias("original_side"))
    x = I.smoothed(I.bollinger(b, 20, 3.0), emas=(9, 20), oscillator=(5, 10))
    x = x.withColumns({"__o2": W.lag("osc_pct", 2), "__o3": W.lag("osc_pct", 3)})
    from barwise.functions.time import bar_end
    ctx = x.select("symbol", "timeframe", bar_end("ts").alias("signal_ts"), "width_price", "ema9", "ema20",
                   "__o2", "__o3")
    j = sig.join(ctx, ["symbol", "timeframe", "signal_ts"], "left")
    flip = F.coalesce((F.col("__o2") >= level) & (F.col("__o3") >= level), F.lit(False))
    wide = F.coalesce(F.col("width_price") >= 4, F.lit(False))
    return j.select(
        "symbol", "timeframe", "signal_ts", "original_side",
        F.when(flip, F.when(F.col("original_side") == "long", "short").otherwise("long"))
         .otherwise(F.col("original_side")).alias("side"),
        flip.alias("flipped"),
        F.when(wide, F.lit("ema9")).otherwise(F.lit("ema20")).alias("exit_ema"),
        F.when(wide, F.col("ema9")).otherwise(F.col("ema20")).alias("exit_level"))


def breakout_signals(spark: SparkSession, base: str, timeframe: str = "6h", k: float = 0.55) -> DataFrame:
    return G.breakout(bars(spark, base, [timeframe]), k)


def ema_momentum_signals(spark: SparkSession, base: str) -> DataFrame:
    return G.ema_momentum(bars(spark, base))


def scalp_signals(spark: SparkSession, base: str, veto: float | None = 30.0) -> DataFrame:
    s = G.scalp(bars(spark, base), veto)
    return s.select("symbol", "timeframe", "signal_ts", "rule", "side", "price", "target", "stop")


def ha_trend_signals(spark: SparkSession, base: str, timeframe: str = "5m") -> DataFrame:
    return G.ha_trend(bars(spark, base, [timeframe]))


def ha_pullback_signals(spark: SparkSession, base: str, timeframe: str = "5m") -> DataFrame:
    return G.ha_pullback(bars(spark, base, [timeframe]))


def all_rule_signals(b: DataFrame) -> DataFrame:
    """Every rule with its defaults on its own timeframe, as one table.

    The recurrences all rules need are computed in one smoothing pass and the
    result is checkpointed once, so the eight rules read it instead of each
    re-deriving the bars.
    """
    b = materialize(I.smoothed(b, emas=(9, 18, 20, 21, 54), rsis=[(15, "span")], oscillator=(5, 10), heikin=True))
    def tf(t: str) -> DataFrame:
        return b.filter(F.col("timeframe") == t)

    return G.combine(
        G.breakout(tf("6h")),
        G.ema_momentum(b.filter(F.col("timeframe").isin("5m", "15m"))),
        G.scalp(tf("15m")),
        G.band_reversal(tf("5m")),
        G.band_reversal(tf("15m"), k=3.3, min_width=1.0, skip_doji=False, price="extreme", rule="band_15m"),
        G.band_touch(tf("1h")),
        G.ha_trend(tf("5m")),
        G.ha_pullback(tf("5m")),
    )


def combined_signals(spark: SparkSession, base: str) -> DataFrame:
    return all_rule_signals(bars(spark, base, ["5m", "15m", "1h", "6h"]))


def indicator_snapshot(spark: SparkSession, base: str, timeframe: str = "6h", k: float = 0.55) -> DataFrame:
    """The newest bar of each symbol with the values the breakout bot reports at start-up."""
    b = bars(spark, base, [timeframe])
    x = I.smoothed(I.bollinger(b, 20, 2.5), emas=(9, 21, 54), rsis=[(15, "span"), (14, "span")])
    x = I.stoch_rsi(x, rsi_col="rsi_span15").withColumn("rsi", F.col("rsi_span14"))
    x = breakout_levels(with_prev_range(x), k, "prev_close", prepared=True)
    x = x.withColumns({"k_prev": W.lag("k_line", 1), "d_prev": W.lag("d_line", 1)})
    cols = ["close", "r", "long_level", "short_level", "ema9", "ema21", "ema54", "upper", "lower",
            "k_prev", "d_prev", "rsi"]
    g = x.groupBy("symbol").agg(F.max_by(F.struct("ts", *cols), "ts").alias("s"))
    return g.select("symbol", F.col("s.ts").alias("ts"), *[F.col(f"s.{c}").alias(c) for c in cols])


def momentum_screen(spark: SparkSession, base: str, timeframe: str = "6h", symbols=None) -> DataFrame:
    """Symbols whose newest bar fires the EMA momentum rule, with the EMA9 - EMA21 gap."""
    b = bars(spark, base, [timeframe])
    if symbols:
        b = b.filter(F.col("symbol").isin(list(symbols)))
    x = I.emas(b, (9, 21, 54))
    sig = G.ema_momentum(b)
    from barwise.functions.time import bar_end
    newest = x.groupBy("symbol").agg(F.max(F.struct(F.col("ts"), (F.col("ema9") - F.col("ema21")).alias("gap"))).alias("n"))
    newest = newest.select("symbol", F.col("n.ts").alias("ts"), F.col("n.gap").alias("gap"),
                           bar_end(F.col("n.ts"), F.lit(timeframe)).alias("signal_ts"))
    return newest.join(sig.select("symbol", "signal_ts", "side"), ["symbol", "signal_ts"]).select(
        "symbol", "ts", "side", "gap")


def latest_bars(spark: SparkSession, base: str, n: int = 100, as_of=None) -> DataFrame:
    return B.latest_bars(bars(spark, base), n, as_of).select(
        *BAR_KEY, F.col("rn").cast("int").alias("rn"), "open", "high", "low", "close", "volume")


LATEST_BARS_SQL = f"""WITH {BARS_CTE_SQL}
SELECT symbol, timeframe, ts, CAST(rn AS INTEGER) AS rn, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY ts DESC) AS rn FROM bars)
WHERE rn <= 100"""


def resample_bars(spark: SparkSession, base: str) -> DataFrame:
    return B.resample(bars(spark, base, ["5m"]))


RESAMPLE_BARS_SQL = f"""WITH {BARS_CTE_SQL},
t AS (SELECT * FROM (VALUES ('15m', 900), ('1h', 3600), ('2h', 7200), ('4h', 14400), ('6h', 21600),
                            ('8h', 28800), ('1d', 86400)) v(tf, secs)),
x AS (SELECT symbol, tf, secs, ts, open, high, low, close, volume,
             make_timestamp((epoch_us(ts) // (secs::BIGINT * 1000000)) * secs::BIGINT * 1000000) AS bucket
      FROM bars, t WHERE timeframe = '5m')
SELECT symbol, tf AS timeframe, bucket AS ts, arg_min(open, ts) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, ts) AS close, sum(volume) AS volume, CAST(count(*) AS INTEGER) AS bars_in,
       count(*) = any_value(secs) / 300 AS complete
FROM x GROUP BY symbol, tf, bucket"""


def volume_surge_screen(spark: SparkSession, base: str, timeframe: str = "4h", n: int = 6, ratio: float = 1.5,
                        top: int = 3) -> DataFrame:
    s = B.volume_surge(bars(spark, base, [timeframe]), n, ratio)
    return B.top_surges(s, top).select("symbol", "max_v", "mean_v", "surge", "rank")


VOLUME_SURGE_SCREEN_SQL = f"""WITH {BARS_CTE_SQL},
recent AS (SELECT * FROM bars WHERE timeframe = '4h' QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) <= 6),
g AS (SELECT symbol, max(volume) AS max_v, avg(volume) AS mean_v, max(volume) / avg(volume) AS surge FROM recent GROUP BY symbol
      HAVING avg(volume) > 0 AND max(volume) >= 1.5 * avg(volume))
SELECT symbol, max_v, mean_v, surge, CAST(row_number() OVER (ORDER BY surge DESC, symbol) AS INTEGER) AS rank
FROM g QUALIFY row_number() OVER (ORDER BY surge DESC, symbol) <= 3"""


def tradable_universe(spark: SparkSession, base: str, quote: str = "USDT") -> DataFrame:
    return M.tradable_universe(table(spark, base, "ticker_snapshots", TICKER_SCHEMA),
                               table(spark, base, "instruments", INSTRUMENT_SCHEMA), quote)


TRADABLE_UNIVERSE_SQL = """
SELECT symbol, taken_at::TIMESTAMP AS taken_at, last_price, quote_volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY taken_at DESC, snap_id DESC) AS rn
  FROM ticker_snapshots) t
WHERE rn = 1 AND contains(symbol, 'USDT') AND symbol IN (SELECT symbol FROM instruments)"""


def screen_and_tune(spark: SparkSession, base: str, quote: str = "USDT", n: int = 6, ratio: float = 1.5,
                    top: int = 3, timeframe: str = "4h") -> DataFrame:
    """Screen the latest snapshot's futures for volume surges, then sweep k on both sides for the top few."""
    from barwise.operators import returns as R
    universe = M.snapshot_universe(table(spark, base, "ticker_snapshots", TICKER_SCHEMA),
                                   table(spark, base, "instruments", INSTRUMENT_SCHEMA), quote)
    b = bars(spark, base, [timeframe]).join(universe, "symbol", "left_semi")
    tops = B.top_surges(B.volume_surge(b, n, ratio), top).select(
        "symbol", F.col("surge").alias("surge_ratio"), F.col("rank").alias("surge_rank"))
    sweep = R.k_sweep(b.join(tops.select("symbol"), "symbol", "left_semi"), R.k_grid(1, 9), closed_only=True)
    best = R.best_params(sweep.join(tops, "symbol"), "all", rank_col="surge_rank")
    return best.join(tops.select("symbol", "surge_ratio"), "symbol").select(
        "symbol", "surge_ratio", "surge_rank", "side", "k", "growth")


def account_balances(spark: SparkSession, base: str) -> DataFrame:
    from barwise.sources.accounts import balances
    return balances(table(spark, base, "account_snapshots", ACCOUNT_SNAPSHOT_SCHEMA))


ACCOUNT_BALANCES_SQL = """
WITH a AS (SELECT 'USDT' AS asset UNION ALL SELECT 'BNB' UNION ALL SELECT 'USDC'),
e AS (SELECT snapshot_id, unnest(assets, recursive := true) FROM account_snapshots)
SELECT s.snapshot_id, s.account, s.taken_at::TIMESTAMP AS taken_at, a.asset,
       coalesce((SELECT TRY_CAST(first(e.wallet_balance) AS DOUBLE) FROM e
                 WHERE e.snapshot_id = s.snapshot_id AND e.asset = a.asset), 0) AS total,
       coalesce((SELECT TRY_CAST(first(e.available_balance) AS DOUBLE) FROM e
                 WHERE e.snapshot_id = s.snapshot_id AND e.asset = a.asset), 0) AS available
FROM account_snapshots s, a"""
