"""Sizes, exits, order state and stored bars on rows built by hand."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import ROUND_DOWN, Decimal

import numpy as np
from pyspark.sql import functions as F

from barwise.operators import trades
from barwise.plans import trade_jobs
from barwise.sources import market

START = datetime(2024, 1, 1)


def test_quantities_just_below_a_step_are_not_rounded_up(spark):
    rows = [("799.99996", 400.0, 2), ("1999.99999", 1000.0, 3), ("100", 3.0, 0), ("0.5", 0.00001234, 1), ("10", None, 2)]
    table = spark.createDataFrame(rows, "available string, price double, quantity_precision int")
    for row in trades.size_positions(table, leverage=4.0).collect():
        if row.price is None:
            assert row.qty_floor is None
            continue
        exact = Decimal(row.available) * 4 / Decimal(repr(row.price))
        assert row.qty_floor == float(exact.quantize(Decimal(1).scaleb(-row.quantity_precision), ROUND_DOWN))


def hourly_bars(spark, closes):
    rows = [("AUSDT", "1h", START + timedelta(hours=i), float(close)) for i, close in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, timeframe string, ts timestamp, close double")


def exits(spark, bars, stops, max_hold):
    rows = [("AUSDT", "1h", START + timedelta(hours=1), "long", float(stop)) for stop in stops]
    signals = spark.createDataFrame(rows, "symbol string, timeframe string, signal_ts timestamp, side string, stop double")
    hit, label = F.col("bar_close") <= F.col("stop"), F.lit("stop")
    return sorted((row.stop, row.outcome, row.exit_price, row.bars_held) for row in
                  trades.bar_exits(signals, bars, max_hold, hit, hit, label, label).collect())


def test_trades_that_share_a_signal_keep_their_own_exits(spark):
    bars = hourly_bars(spark, [100, 99, 97, 95, 93])
    assert exits(spark, bars, [98, 94], 10) == [(94.0, "stop", 93.0, 4), (98.0, "stop", 97.0, 2)]


def test_exits_are_searched_to_the_end_of_the_series(spark):
    bars = hourly_bars(spark, [100] * 450 + [90] + [100] * 20)
    assert exits(spark, bars, [95, 80], 96) == [(80.0, "open", None, None), (95.0, "open", None, None)]
    assert exits(spark, bars, [95, 80], None) == [(80.0, "open", None, None), (95.0, "stop", 90.0, 450)]


def test_order_fields_come_from_the_new_event_alone(spark):
    schema = ("event_id long, order_id long, account string, symbol string, rule string, side string, order_type string, "
              "status string, limit_price double, qty double, stop_price double, target_price double, deadline timestamp, "
              "event_ts timestamp, filled_qty double")
    order = ("a", "AUSDT", "r", "long", "LIMIT")
    events = [(1, 7, *order, "NEW", 10.0, 1.0, None, 12.0, None, START, 0.0),
              (2, 7, *order, "FILLED", 10.0, 1.0, 9.0, 12.0, START + timedelta(days=1), START + timedelta(hours=1), 1.0),
              (3, 8, *order, "FILLED", 11.0, 2.0, 9.5, None, None, START, 2.0)]
    state = {row.order_id: row for row in market.order_state(spark.createDataFrame(events + events[:1], schema)).collect()}
    assert (state[7].stop_price, state[7].deadline, state[7].status, state[7].events) == (None, None, "FILLED", 2)
    assert state[8].stop_price == 9.5


def test_largest_fall_of_running_profit(spark):
    random = np.random.default_rng(3)
    rows = [(rule, int(i), START + timedelta(hours=int(random.integers(0, 200))), float(random.normal(0, 10)))
            for rule in ("a", "b", "c") for i in range(1, {"a": 300, "b": 40, "c": 2}[rule])]
    table = spark.createDataFrame(rows, "rule string, order_id long, exit_ts timestamp, pnl_cash double")
    got = {row.rule: row.max_fall for row in trades.largest_fall(table, ["rule"]).collect()}
    for rule in ("a", "b", "c"):
        total = peak = fall = 0.0
        for _, _, profit in sorted((ts, i, profit) for r, i, ts, profit in rows if r == rule):
            total += profit
            peak = max(peak, total)
            fall = max(fall, peak - total)
        assert abs(got[rule] - fall) < 1e-9


def test_scorecard_agrees_with_the_order_tables(spark, small):
    card = trade_jobs.rule_scorecard(spark, small).toPandas()
    state = trade_jobs.orders_state(spark, small).toPandas()
    profit = trade_jobs.trade_pnl(spark, small).toPandas().merge(state[["order_id", "rule"]], on="order_id")
    assert len(card) == state.groupby(["account", "rule"]).ngroups and card["orders"].sum() == len(state)
    for row in card.itertuples():
        part = profit[(profit["account"] == row.account) & (profit["rule"] == row.rule)]
        assert (row.closed, row.wins) == (len(part), (part["pnl_pct"] > 0).sum())
        assert abs(row.total_cash - part["pnl_cash"].sum()) < 1e-6 and row.max_fall_cash >= max(0.0, -row.total_cash) - 1e-6
