"""Kline poll payloads: positional parse, quarantine of bad payloads, closed bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.candles import try_cast

PAYLOAD_TYPE = "array<array<string>>"
BAR_FIELDS = ["open", "high", "low", "close", "volume"]
QUARANTINE_COLUMNS = ["poll_id", "symbol", "timeframe", "polled_at", "reason"]


def _parsed(polls: DataFrame) -> DataFrame:
    arr = F.from_json(F.col("payload"), PAYLOAD_TYPE)
    shortest = F.array_min(F.transform(F.col("__bars"), lambda b: F.coalesce(F.size(b), F.lit(-1))))
    x = polls.withColumn("__bars", arr)
    reason = (
        F.when(F.col("payload").isNull() | (F.trim(F.col("payload")) == ""), F.lit("empty payload"))
        .when(F.col("__bars").isNull() & F.trim(F.col("payload")).startswith("{"), F.lit("error object"))
        .when(F.col("__bars").isNull(), F.lit("not a JSON array of bars"))
        .when((F.size("__bars") > 0) & (shortest < 6), F.lit("bar with fewer than six fields"))
    )
    return x.withColumn("reason", reason)


def kline_quarantine(polls: DataFrame) -> DataFrame:
    """Payloads that are not bar arrays, with poll_id and the reason."""
    return _parsed(polls).filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def num(field) -> F.Column:
    return try_cast(field, "double")


def read_kline_polls(polls: DataFrame) -> DataFrame:
    """One typed row per bar element, keyed by (poll_id, ts), with every payload parsed only once.

    A payload without bars has one row, whose ``is_closed`` is NULL; ``reason`` tells why it was set aside, if it was.
    """
    # An outer explode keeps tests on its result from being repeated on the payload below it.
    x = _parsed(polls).select("poll_id", "symbol", "timeframe", "polled_at", "reason",
                              F.explode_outer(F.when(F.col("reason").isNull(), F.col("__bars"))).alias("b"))
    b = F.col("b")
    out = x.select(
        "poll_id", "symbol", "timeframe", "polled_at",
        F.timestamp_millis(try_cast(b[0], "bigint")).alias("ts"),
        *[num(b[i + 1]).alias(name) for i, name in enumerate(BAR_FIELDS)],
        F.timestamp_millis(try_cast(F.get(b, 6), "bigint")).alias("close_ts"),
        num(F.get(b, 7)).alias("quote_volume"),
        try_cast(F.get(b, 8), "bigint").alias("trade_count"),
        num(F.get(b, 9)).alias("taker_buy_base"),
        num(F.get(b, 10)).alias("taker_buy_quote"),
        "reason", b.isNotNull().alias("__has_bar"),
    )
    closed = F.coalesce(F.col("close_ts") < F.col("polled_at"), F.lit(False))
    return out.withColumn("is_closed", F.when(F.col("__has_bar"), closed)).drop("__has_bar")


def parse_kline_polls(polls: DataFrame) -> DataFrame:
    """One typed row per bar element of each parseable payload, keyed by (poll_id, ts)."""
    return read_kline_polls(polls).filter(F.col("is_closed").isNotNull()).drop("reason")


def closed_bar_winner(parsed: DataFrame) -> DataFrame:
    """One row per closed bar from the latest poll made after it closed (ties to larger poll_id)."""
    closed = parsed.filter(F.col("is_closed"))
    win = F.max(F.struct(F.col("polled_at"), F.col("poll_id"), *[F.col(c) for c in BAR_FIELDS])).alias("w")
    g = closed.groupBy("symbol", "timeframe", "ts").agg(win, F.count_distinct("poll_id").alias("polls"))
    return g.select("symbol", "timeframe", "ts", *[F.col(f"w.{c}").alias(c) for c in BAR_FIELDS],
                    F.col("w.polled_at").alias("last_polled_at"), F.col("w.poll_id").alias("last_poll_id"),
                    "polls")


CLOSED_BAR_COLUMNS = ["symbol", "timeframe", "ts", *BAR_FIELDS, "last_polled_at", "polls"]


def merge_closed_bars(existing: DataFrame | None, parsed: DataFrame) -> DataFrame:
    """Upsert newly parsed polls into a closed-bar table keyed by (symbol, timeframe, ts).

    A stored bar is replaced when a later poll (by polled_at, then poll_id)
    carries it closed. Only polls later than the stored winner add to
    ``polls``, so replaying a batch leaves the table unchanged.
    """
    key = ["symbol", "timeframe", "ts"]
    closed = parsed.filter(F.col("is_closed"))
    if existing is None:
        return closed_bar_winner(closed)
    prior = existing.select(*key, F.col("last_polled_at").alias("__pa"), F.col("last_poll_id").alias("__pid"))
    fresh = closed.join(prior, key, "left").filter(
        F.col("__pa").isNull() | (F.struct("polled_at", "poll_id") > F.struct("__pa", "__pid")))
    new = closed_bar_winner(fresh.drop("__pa", "__pid"))
    cols = [*BAR_FIELDS, "last_polled_at", "last_poll_id"]
    e, n = existing.alias("e"), new.alias("n")
    joined = e.join(n, key, "full_outer")
    take_new = F.col("n.last_polled_at").isNotNull()
    out = joined.select(
        *key,
        *[F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"e.{c}")).alias(c) for c in cols],
        (F.coalesce(F.col("e.polls"), F.lit(0)) + F.coalesce(F.col("n.polls"), F.lit(0))).alias("polls"))
    return out
