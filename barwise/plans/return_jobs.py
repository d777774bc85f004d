"""Breakout return studies: per-bar ratios, equity and drawdown, sweeps over k and the best parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.operators import returns as R
from barwise.operators.bars import resample
from barwise.plans.common import BARS_CTE_SQL, bars
from barwise.session import materialize
from barwise.schema import SERIES


def breakout_returns(spark: SparkSession, base: str, k: float = 0.5) -> DataFrame:
    return R.breakout_returns(bars(spark, base), k)


def equity_drawdown(spark: SparkSession, base: str, k: float = 0.5, side: str = "long") -> DataFrame:
    curve = R.equity_curve(bars(spark, base), k, side)
    return curve.select("symbol", "timeframe", "ts", "equity", "peak", "drawdown")


def max_drawdown(spark: SparkSession, base: str, k: float = 0.5, side: str = "long") -> DataFrame:
    return R.max_drawdown(R.equity_curve(bars(spark, base), k, side))


def growth_summary(spark: SparkSession, base: str, k: float = 0.5, side: str = "long",
                   closed_only: bool = False) -> DataFrame:
    return R.growth_summary(bars(spark, base), k, side, closed_only)


def k_sweep(spark: SparkSession, base: str, timeframe: str = "4h", grid: str = "fine",
            closed_only: bool = False) -> DataFrame:
    """``grid='fine'`` is k = 0.1..0.9; ``grid='wide'`` is k = 1.0..4.9, both in steps of 0.1."""
    ks = R.k_grid(1, 9) if grid == "fine" else R.k_grid(10, 49)
    return R.k_sweep(bars(spark, base, [timeframe]), ks, closed_only=closed_only)


def best_params(spark: SparkSession, base: str, by: str = "symbol") -> DataFrame:
    return R.best_params(k_sweep(spark, base), by)


def best_breakout_k(spark: SparkSession, base: str, timeframe: str = "4h") -> DataFrame:
    """Per symbol, the (side, k) of the largest compounded breakout return on ``timeframe`` bars."""
    sweep = R.k_sweep(bars(spark, base, [timeframe]), R.k_grid(1, 9))
    return R.best_params(sweep, "symbol").select("symbol", "side", "k", "trades", "growth")


_SWEEP_CTE_SQL = f"""{BARS_CTE_SQL},
p AS (SELECT symbol, timeframe, ts, open, high, low, close,
             lag(high) OVER w - lag(low) OVER w AS pr FROM bars WHERE timeframe = '4h'
      WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY ts)),
g AS (SELECT CAST(i AS DOUBLE) / 10 AS k FROM range(1, 10) t(i)),
s AS (SELECT 'long' AS side UNION ALL SELECT 'short'),
r AS (SELECT symbol, k, side,
             CASE WHEN side = 'long' THEN coalesce(high > open + k * pr, false)
                  ELSE coalesce(low < open - k * pr, false) END AS hit,
             open + k * pr AS ll, open - k * pr AS sl, close
      FROM p, g, s),
sweep AS (SELECT symbol, k, side,
                 product(CASE WHEN hit THEN CASE WHEN side = 'long' THEN close / ll ELSE sl / close END
                              ELSE 1.0 END) AS growth,
                 count(*) FILTER (WHERE hit) AS trades
          FROM r GROUP BY symbol, k, side)"""

K_SWEEP_SQL = f"""WITH {_SWEEP_CTE_SQL}
SELECT symbol, k, side, growth, trades, growth * 100 - 100 AS return_pct FROM sweep"""

BEST_BREAKOUT_K_SQL = f"""WITH {_SWEEP_CTE_SQL}
SELECT symbol, side, k, trades, growth FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY growth DESC, k ASC, side = 'long' DESC) AS rn
  FROM sweep) WHERE rn = 1"""

BEST_PARAMS_SQL = f"""WITH {_SWEEP_CTE_SQL}
SELECT symbol, k, side, growth, trades FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY growth DESC, k ASC, side = 'long' DESC) AS rn
  FROM sweep) WHERE rn = 1"""


def refine_k_search(spark: SparkSession, base: str, timeframe: str = "5m", lo: int = 20, hi: int = 100,
                    scale: int = 100) -> DataFrame:
    """Per symbol, the long k in [lo/scale, hi/scale] with the best growth, and its return and drawdown.

    Every grid point is one aggregate column of a single pass over the bars,
    so the search costs one scan whatever the number of candidates. The
    chosen k is joined back to the bars for the equity curve at that k.
    """
    b = bars(spark, base, [timeframe])
    sweep = R.k_sweep(b, R.k_grid(lo, hi, scale), sides=("long",))
    best = R.best_params(sweep, "symbol").select("symbol", F.col("k").alias("best_k"), "growth")
    curve = R.equity_curve(b.join(best.select("symbol", "best_k"), "symbol"), "best_k", "long")
    dd = R.max_drawdown(curve, ("relative",)).select("symbol", "mdd_pct")
    span = b.groupBy("symbol").agg(
        ((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / F.lit(365 * 86400 * 1e6)).alias("years"))
    out = best.join(span, "symbol").join(dd, "symbol")
    return out.select(
        "symbol", F.col("best_k").alias("k"), "growth", (F.col("growth") * 100 - 100).alias("total_return_pct"),
        F.when(F.col("years") > 0, F.pow(F.col("growth"), 1 / F.col("years")) - 1).alias("annualised"),
        F.col("mdd_pct").alias("max_drawdown_pct"))


GROWTH_SUMMARY_SQL = f"""WITH {BARS_CTE_SQL},
p AS (SELECT symbol, timeframe, ts, open, high, low, close,
             open + 0.5 * (lag(high) OVER w - lag(low) OVER w) AS lvl FROM bars
      WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY ts)),
g AS (SELECT symbol, timeframe, count(*) AS bars,
             product(CASE WHEN high > lvl THEN close / lvl ELSE 1.0 END) AS growth,
             (epoch_us(max(ts)) - epoch_us(min(ts))) / (365 * 86400 * 1e6) AS years
      FROM p GROUP BY symbol, timeframe)
SELECT symbol, timeframe, bars, growth, growth * 100 - 100 AS total_pct,
       CASE WHEN years > 0 THEN pow(growth, 1 / years) - 1 END AS annualised FROM g"""




def walk_forward(b: DataFrame, ks=None, test_fraction: float = 0.3) -> DataFrame:
    """Choose the best (k, side) per symbol on the earlier bars of each series and score it on the later ones.

    The last ``ceil(test_fraction * n)`` bars of a series are held out; ratios on
    them use the previous bar's range even across the split, as a live rule would.
    """
    from barwise.operators.features import with_split
    ks = ks if ks is not None else R.k_grid(1, 9)
    x = with_split(b, F.lit(True), test_fraction)
    best = R.best_params(R.k_sweep(x.filter(~F.col("is_test")), ks), "symbol").select(
        "symbol", F.col("k").alias("best_k"), F.col("side").alias("best_side"),
        F.col("growth").alias("train_growth"))
    y = R.with_prev_range(x).join(best, "symbol")
    kc = F.col("best_k")
    ratio = F.when(F.col("best_side") == "long", R.ratio_expr(kc, "long")).otherwise(R.ratio_expr(kc, "short"))
    held = y.filter(F.col("is_test")).withColumn("ratio", ratio)
    return held.groupBy("symbol", "timeframe", "best_k", "best_side", "train_growth").agg(
        F.count("*").alias("test_bars"), F.product("ratio").alias("test_growth"))


def k_walk_forward(spark: SparkSession, base: str, timeframe: str = "4h", test_fraction: float = 0.3) -> DataFrame:
    """Out-of-sample check of the breakout coefficient: chosen on the first 70% of each series, scored on the rest."""
    out = walk_forward(bars(spark, base, [timeframe]), R.k_grid(1, 9), test_fraction)
    return out.select("symbol", "timeframe", F.col("best_k").alias("k"), F.col("best_side").alias("side"),
                      "train_growth", "test_growth", "test_bars")


STUDY_TIMEFRAMES = ("5m", "15m", "30m", "1h", "2h", "4h", "6h", "8h", "12h", "1d", "3d", "1w", "1M")


def study_timeframes(b: DataFrame, targets=STUDY_TIMEFRAMES) -> DataFrame:
    """Best long breakout k of every symbol on every bar length rolled up from 5m bars, ranked by growth per symbol."""
    rolled = materialize(resample(b, targets).select(*SERIES, "ts", "open", "high", "low", "close"))
    sweep = R.k_sweep(rolled, R.k_grid(20, 100, 100), sides=("long",), by=SERIES)
    best = sweep.groupBy(*SERIES).agg(F.max(F.struct("growth", (-F.col("k")).alias("low_k"), "k", "trades")).alias("b"))
    best = materialize(best.select(*SERIES, "b.k", "b.trades", "b.growth"))
    curve = R.equity_curve(rolled.join(best.select(*SERIES, F.col("k").alias("best_k")), [*SERIES]), "best_k", "long")
    fall = R.max_drawdown(curve, ("relative",)).select(*SERIES, F.col("mdd_pct").alias("max_drawdown_pct"))
    count = rolled.groupBy(*SERIES).agg(F.count("*").alias("bars"))
    length = F.array_position(F.array(*map(F.lit, targets)), F.col("timeframe"))
    place = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("growth"), length))
    return best.join(count, [*SERIES]).join(fall, [*SERIES]).select(
        *SERIES, "bars", "k", "trades", "growth", (F.col("growth") * 100 - 100).alias("return_pct"), "max_drawdown_pct",
        place.alias("place"))


def timeframe_study(spark: SparkSession, base: str) -> DataFrame:
    """The bar length that suits the breakout rule, per symbol, from 5 minutes to the calendar month."""
    return study_timeframes(bars(spark, base, ["5m"]))
