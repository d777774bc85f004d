"""Forecast jobs over the bar table: auto-ordered AR with interval, ARIMA(1,1,1) and linear trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.operators import forecasts as FC
from barwise.operators.cycles import continue_cycles
from barwise.plans.common import BARS_CTE_SQL, bars


def auto_forecast(spark: SparkSession, base: str, lookback: int = 200, level_z: float = FC.Z95) -> DataFrame:
    """Next close with a 95% interval per series from the AIC-best AR(p) on 0 or 1 differences."""
    return FC.auto_forecast(bars(spark, base), lookback, level_z)


def arima_forecast(spark: SparkSession, base: str, lookback: int = 96) -> DataFrame:
    """ARIMA(1,1,1) close per symbol at the next 4h boundary from its last 96 bars of 15m."""
    return FC.arima_forecast(bars(spark, base, ["15m"]), "15m", lookback, "4h")


def trend_forecast(spark: SparkSession, base: str, lookback: int = 96, timeframe: str = "15m", step: str = "4h",
                   periods: int = 4) -> DataFrame:
    """Linear trend of close per symbol, read at the first 4h grid point after the last bar."""
    return FC.trend_forecast(bars(spark, base, [timeframe]), timeframe, lookback, step, periods)


def forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Error and direction of every forecaster over the whole history, per symbol."""
    return FC.forecast_errors(FC.past_forecasts(bars(spark, base, ["15m", "4h"])))


# Reference SQL (DuckDB): least-squares line over each symbol's last 96 bars of 15m, read at the next 4h point.
TREND_FORECAST_SQL = f"""WITH {BARS_CTE_SQL},
l AS (SELECT * FROM (SELECT symbol, ts, close,
                            row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS rn
                     FROM bars WHERE timeframe = '15m') WHERE rn <= 96),
t AS (SELECT symbol, ts, close, min(ts) OVER (PARTITION BY symbol) AS t0,
             (epoch_us(ts) - epoch_us(min(ts) OVER (PARTITION BY symbol))) / 3600000000.0 AS t FROM l),
g AS (SELECT symbol, count(*) AS n, max(ts) AS last_ts, min(t0) AS t0,
             regr_slope(close, t) AS slope, regr_intercept(close, t) AS icpt FROM t GROUP BY symbol),
q AS (SELECT *, (floor(epoch(last_ts) / 14400) * 14400 + 14400)::BIGINT AS grid0 FROM g
      WHERE n >= 2 AND slope IS NOT NULL)
SELECT symbol, make_timestamp(grid0 * 1000000) AS target_ts, slope,
       icpt + slope * (grid0 - epoch(t0)) / 3600.0 AS point
FROM q"""


def cycle_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Trend, daily and weekly cycle of each symbol's 15m closes, continued over the next four 4h points."""
    return continue_cycles(bars(spark, base, ["15m"]))
