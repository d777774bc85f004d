"""Explicit schemas of the raw inputs and the normalised bar table."""

from __future__ import annotations

from pyspark.sql import types as T

SERIES = ("symbol", "timeframe")
BAR_KEY = ("symbol", "timeframe", "ts")

CANDLE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("timeframe", T.StringType()),
    T.StructField("open_time", T.LongType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("close_time", T.LongType()),
    T.StructField("quote_volume", T.DoubleType()),
    T.StructField("trade_count", T.LongType()),
    T.StructField("taker_buy_base", T.DoubleType()),
    T.StructField("taker_buy_quote", T.DoubleType()),
])

BAR_COLUMNS = ["symbol", "timeframe", "ts", "open", "high", "low", "close", "volume",
               "quote_volume", "trade_count"]

TICK_SCHEMA = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("qty", T.DecimalType(18, 3)),
    T.StructField("buyer_is_maker", T.BooleanType()),
    T.StructField("received_at", T.TimestampType()),
])

KLINE_POLL_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("timeframe", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("bar_limit", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

ASSET_STRUCT = T.StructType([
    T.StructField("asset", T.StringType()),
    T.StructField("wallet_balance", T.StringType()),
    T.StructField("available_balance", T.StringType()),
])
POSITION_STRUCT = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("position_side", T.StringType()),
    T.StructField("position_amt", T.StringType()),
    T.StructField("entry_price", T.StringType()),
    T.StructField("mark_price", T.StringType()),
])
ACCOUNT_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("account", T.StringType()),
    T.StructField("taken_at", T.TimestampType()),
    T.StructField("assets", T.ArrayType(ASSET_STRUCT)),
    T.StructField("positions", T.ArrayType(POSITION_STRUCT)),
])

FILTER_STRUCT = T.StructType([
    T.StructField("filter_type", T.StringType()),
    T.StructField("min_qty", T.StringType()),
    T.StructField("max_qty", T.StringType()),
    T.StructField("step_size", T.StringType()),
    T.StructField("tick_size", T.StringType()),
])
INSTRUMENT_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("pair", T.StringType()),
    T.StructField("contract_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("base_asset", T.StringType()),
    T.StructField("quote_asset", T.StringType()),
    T.StructField("price_precision", T.IntegerType()),
    T.StructField("quantity_precision", T.IntegerType()),
    T.StructField("onboard_date", T.TimestampType()),
    T.StructField("order_types", T.ArrayType(T.StringType())),
    T.StructField("filters", T.ArrayType(FILTER_STRUCT)),
])

TICKER_SCHEMA = T.StructType([
    T.StructField("snap_id", T.LongType()),
    T.StructField("taken_at", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("last_price", T.DoubleType()),
    T.StructField("price_change_pct", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("quote_volume", T.DoubleType()),
    T.StructField("trade_count", T.LongType()),
])

ORDER_LOG_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("account", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("order_type", T.StringType()),
    T.StructField("limit_price", T.DoubleType()),
    T.StructField("qty", T.DoubleType()),
    T.StructField("stop_price", T.DoubleType()),
    T.StructField("target_price", T.DoubleType()),
    T.StructField("deadline", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("filled_qty", T.DoubleType()),
])

STRATEGY_PARAM_SCHEMA = T.StructType([
    T.StructField("param_id", T.LongType()),
    T.StructField("effective_ts", T.TimestampType()),
    T.StructField("k", T.DoubleType()),
    T.StructField("leverage", T.IntegerType()),
    T.StructField("profit_divisor", T.IntegerType()),
    T.StructField("command", T.StringType()),
])
