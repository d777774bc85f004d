"""Jobs that add per-bar measures and indicators to every series of the bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions import candles as C
from barwise.operators import indicators as I
from barwise.operators import returns as R
from barwise.operators import windows as W
from barwise.plans.common import BARS_CTE_SQL, bars
from barwise.schema import BAR_COLUMNS, BAR_KEY
from barwise.session import scratch_path
from barwise.sources.candles import run_load_candles
from barwise.session import table_path


def load_candles(spark: SparkSession, base: str, out_path: str | None = None,
                 quarantine_path: str | None = None) -> DataFrame:
    """Validate candles, quarantine bad rows with a reason, de-duplicate and write the bar table.

    The table is written partitioned by timeframe and date under ``out_path``
    (a fresh folder under the checkpoint root by default) and read back.
    """
    out_path = out_path or scratch_path(spark, "bars")
    quarantine_path = quarantine_path or out_path + "_quarantine"
    return run_load_candles(spark, table_path(base, "candles"), out_path, quarantine_path).select(*BAR_COLUMNS)


LOAD_CANDLES_SQL = f"WITH {BARS_CTE_SQL} SELECT * FROM bars"


def candle_shape_flags(spark: SparkSession, base: str) -> DataFrame:
    b = bars(spark, base)
    return b.select(
        *BAR_KEY, C.candle_range().alias("range"), C.candle_body().alias("body"), C.body_mid().alias("body_mid"),
        C.is_bullish().alias("bullish"), C.is_bearish().alias("bearish"),
        C.is_doji(0.2, False).alias("doji"), C.is_doji(0.2, True).alias("doji_inclusive"))


CANDLE_SHAPE_FLAGS_SQL = f"""WITH {BARS_CTE_SQL}
SELECT symbol, timeframe, ts, high - low AS range, abs(open - close) AS body, (open + close) / 2 AS body_mid,
       close > open AS bullish, close < open AS bearish,
       abs(open - close) < 0.2 * (high - low) AS doji, abs(open - close) <= 0.2 * (high - low) AS doji_inclusive
FROM bars"""


def breakout_levels(spark: SparkSession, base: str, k: float = 0.55) -> DataFrame:
    b = R.with_prev_range(bars(spark, base))
    cols = ["symbol", "timeframe", "ts", "anchor", "k", "r", "long_level", "short_level", "strong_long",
            "strong_short"]
    opens = R.breakout_levels(b, k, "open", prepared=True).select(*cols)
    prevs = R.breakout_levels(b, k, "prev_close", prepared=True).select(*cols)
    return opens.unionByName(prevs)


BREAKOUT_LEVELS_SQL = f"""WITH {BARS_CTE_SQL},
p AS (SELECT *, lag(high) OVER w - lag(low) OVER w AS pr, lag(close) OVER w AS pc FROM bars
      WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY ts)),
a AS (SELECT 'open' AS anchor UNION ALL SELECT 'prev_close')
SELECT symbol, timeframe, ts, anchor, 0.55::DOUBLE AS k, 0.55 * pr AS r,
       CASE WHEN anchor = 'open' THEN open ELSE pc END + 0.55 * pr AS long_level,
       CASE WHEN anchor = 'open' THEN open ELSE pc END - 0.55 * pr AS short_level,
       pc + 2 * 0.55 * pr AS strong_long, pc - 2 * 0.55 * pr AS strong_short
FROM p, a"""


def anchored_targets(spark: SparkSession, base: str, n: int = 6, k: float = 0.5) -> DataFrame:
    """Targets from the oldest of the last n bars: ``close_b ± k * (high_b - low_b)``."""
    b = bars(spark, base)
    rng = W.lag(F.col("high") - F.col("low"), n - 1)
    cb = W.lag("close", n - 1)
    return b.select(*BAR_KEY, (cb + k * rng).alias("long_target"), (cb - k * rng).alias("short_target"))


ANCHORED_TARGETS_SQL = f"""WITH {BARS_CTE_SQL}
SELECT symbol, timeframe, ts,
       lag(close, 5) OVER w + 0.5 * lag(high - low, 5) OVER w AS long_target,
       lag(close, 5) OVER w - 0.5 * lag(high - low, 5) OVER w AS short_target
FROM bars WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY ts)"""


def moving_averages(spark: SparkSession, base: str) -> DataFrame:
    out = I.moving_averages(bars(spark, base))
    return out.select(*BAR_KEY, "sma5", "sma10", "sma20", "sma60", "sma120", "std20", "max_high20", "min_low20")


def _guarded(expr: str, n: int) -> str:
    return (f"CASE WHEN count(close) OVER (w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) = {n} "
            f"THEN {expr} OVER (w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) END")


MOVING_AVERAGES_SQL = f"""WITH {BARS_CTE_SQL}
SELECT symbol, timeframe, ts, {_guarded('avg(close)', 5)} AS sma5, {_guarded('avg(close)', 10)} AS sma10,
       {_guarded('avg(close)', 20)} AS sma20, {_guarded('avg(close)', 60)} AS sma60,
       {_guarded('avg(close)', 120)} AS sma120, {_guarded('stddev_samp(close)', 20)} AS std20,
       {_guarded('max(high)', 20)} AS max_high20, {_guarded('min(low)', 20)} AS min_low20
FROM bars WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY ts)"""


def bollinger_bands(spark: SparkSession, base: str, n: int = 20, k: float = 2.5) -> DataFrame:
    out = I.bollinger(bars(spark, base), n, k)
    return out.select(*BAR_KEY, "mid", "upper", "lower", "width_price", "width_sum")


BOLLINGER_BANDS_SQL = f"""WITH {BARS_CTE_SQL},
m AS (SELECT symbol, timeframe, ts, close, {_guarded('avg(close)', 20)} AS mid,
             {_guarded('stddev_samp(close)', 20)} AS sd
      FROM bars WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY ts)),
b AS (SELECT *, mid + 2.5 * sd AS upper, mid - 2.5 * sd AS lower FROM m)
SELECT symbol, timeframe, ts, mid, upper, lower, (upper - lower) / close * 100 AS width_price,
       (upper - lower) / nullif(upper + lower, 0) * 50 AS width_sum
FROM b"""


def ema_full_history(spark: SparkSession, base: str) -> DataFrame:
    out = I.emas(bars(spark, base))
    return out.select(*BAR_KEY, *[f"ema{s}" for s in I.EMA_SPANS])


def ema_lookback(spark: SparkSession, base: str, lookback: int = 100) -> DataFrame:
    out = I.ema_lookback(bars(spark, base), (9, 21, 54), lookback)
    return out.select(*BAR_KEY, "ema9_lb", "ema21_lb", "ema54_lb")


def macd_table(spark: SparkSession, base: str) -> DataFrame:
    return I.macd(bars(spark, base)).select(*BAR_KEY, "macd", "signal", "hist")


def rsi_wilder(spark: SparkSession, base: str, n: int = 14) -> DataFrame:
    return I.rsi(bars(spark, base), n, "wilder").select(*BAR_KEY, "rsi")


def rsi_span(spark: SparkSession, base: str, n: int = 14) -> DataFrame:
    return I.rsi(bars(spark, base), n, "span").select(*BAR_KEY, "rsi")


def rsi_sma(spark: SparkSession, base: str, n: int = 14) -> DataFrame:
    return I.rsi(bars(spark, base), n, "sma").select(*BAR_KEY, "rsi")


RSI_SMA_SQL = f"""WITH {BARS_CTE_SQL},
d AS (SELECT *, coalesce(close - lag(close) OVER w, 0) AS d FROM bars
      WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY ts)),
g AS (SELECT *, greatest(d, 0) AS gain, greatest(-d, 0) AS loss FROM d),
m AS (SELECT symbol, timeframe, ts,
             CASE WHEN count(gain) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14
                  THEN avg(gain) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS G,
             CASE WHEN count(loss) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14
                  THEN avg(loss) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS L
      FROM g WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY ts))
SELECT symbol, timeframe, ts, 100 * G / nullif(G + L, 0) AS rsi FROM m"""


def stoch_rsi(spark: SparkSession, base: str, n: int = 14, k: int = 3, d: int = 3) -> DataFrame:
    b = bars(spark, base)
    cols = [*BAR_KEY, "method", "stoch", "k_line", "d_line"]
    span = I.stoch_rsi(b, n, k, d, "span").withColumn("method", F.lit("span")).select(*cols)
    sma = I.stoch_rsi(b, n, k, d, "sma").withColumn("method", F.lit("sma")).select(*cols)
    return span.unionByName(sma)


def volume_oscillator(spark: SparkSession, base: str) -> DataFrame:
    return I.volume_oscillator(bars(spark, base)).select(*BAR_KEY, "osc_pct", "osc_abs")


def heikin_ashi_bars(spark: SparkSession, base: str) -> DataFrame:
    out = I.heikin_ashi(bars(spark, base))
    return out.select(*BAR_KEY, "ha_open", "ha_high", "ha_low", "ha_close", "ha_bullish", "ha_doji")


def ema_crossovers(spark: SparkSession, base: str) -> DataFrame:
    out = I.crossovers(I.emas(bars(spark, base), (9, 18)), "ema9", "ema18")
    return out.select(*BAR_KEY, "cross_up", "cross_down", "last_cross", "bars_since_cross")
