"""Candle shape, band width and breakout level expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def candle_range(high="high", low="low") -> Column:
    return c(high) - c(low)


def candle_body(open_="open", close="close") -> Column:
    return F.abs(c(open_) - c(close))


def body_mid(open_="open", close="close") -> Column:
    return (c(open_) + c(close)) / 2


def is_bullish(open_="open", close="close") -> Column:
    return F.coalesce(c(close) > c(open_), F.lit(False))


def is_bearish(open_="open", close="close") -> Column:
    return F.coalesce(c(close) < c(open_), F.lit(False))


def is_doji(threshold: float = 0.2, inclusive: bool = False,
            open_="open", high="high", low="low", close="close") -> Column:
    """``body < threshold * range``; with ``inclusive`` the test is ``<=``, so a flat bar is a doji."""
    body = candle_body(open_, close)
    rng = candle_range(high, low)
    test = body <= threshold * rng if inclusive else body < threshold * rng
    return F.coalesce(test, F.lit(False))


def width_price(upper="upper", lower="lower", close="close") -> Column:
    """Band width as a percent of price: ``(upper - lower) / close * 100``."""
    return F.try_divide(c(upper) - c(lower), c(close)) * 100


def width_sum(upper="upper", lower="lower") -> Column:
    """Band width relative to the band sum: ``(upper - lower) / (upper + lower) * 50``."""
    return F.try_divide(c(upper) - c(lower), c(upper) + c(lower)) * 50


def try_cast(x, to: str) -> Column:
    """Cast that yields NULL instead of failing on text that is not a number."""
    return c(x).try_cast(to)
