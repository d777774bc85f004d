"""barwise: market time-series analytics on Spark.

Bars, indicators, rule signals, screeners, return and drawdown analytics,
parameter sweeps, trade-outcome tables, model features and forecasts, in
batch and Structured Streaming. Every operator is DataFrame in, DataFrame
out, keyed by series (symbol, timeframe) and ordered by bar start ``ts``.
"""

__version__ = "0.1.0"
