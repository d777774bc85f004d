"""Shared window specs over bar series and full-window guards.

All frames are trailing row counts, not time ranges: an n-bar window holds the
current bar and the n-1 before it, running across gaps in time. A rolling
value is NULL until its window holds n non-NULL inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from barwise.schema import SERIES


def series_window(keys: Sequence[str] = SERIES, order: Sequence[str] | str = "ts") -> WindowSpec:
    orders = [order] if isinstance(order, (str, Column)) else list(order)
    return Window.partitionBy(*keys).orderBy(*orders)


def trailing(n: int, keys: Sequence[str] = SERIES, order="ts") -> WindowSpec:
    return series_window(keys, order).rowsBetween(-(n - 1), 0)


def running(keys: Sequence[str] = SERIES, order="ts") -> WindowSpec:
    return series_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)


def full(agg: Column, x: Column | str, n: int, keys: Sequence[str] = SERIES, order="ts") -> Column:
    """``agg`` over the trailing n bars, NULL unless all n inputs are present."""
    xc = F.col(x) if isinstance(x, str) else x
    w = trailing(n, keys, order)
    return F.when(F.count(xc).over(w) == n, agg.over(w))


def sma(x: Column | str, n: int, keys: Sequence[str] = SERIES, order="ts") -> Column:
    xc = F.col(x) if isinstance(x, str) else x
    return full(F.avg(xc), xc, n, keys, order)


def rolling_std(x: Column | str, n: int, keys: Sequence[str] = SERIES, order="ts") -> Column:
    """Sample standard deviation (n - 1 divisor) over n bars."""
    xc = F.col(x) if isinstance(x, str) else x
    return full(F.stddev_samp(xc), xc, n, keys, order)


def rolling_max(x: Column | str, n: int, keys: Sequence[str] = SERIES, order="ts") -> Column:
    xc = F.col(x) if isinstance(x, str) else x
    return full(F.max(xc), xc, n, keys, order)


def rolling_min(x: Column | str, n: int, keys: Sequence[str] = SERIES, order="ts") -> Column:
    xc = F.col(x) if isinstance(x, str) else x
    return full(F.min(xc), xc, n, keys, order)


def lag(x: Column | str, n: int = 1, keys: Sequence[str] = SERIES, order="ts") -> Column:
    """``x[n]``: the value n bars earlier in the series."""
    return F.lag(x, n).over(series_window(keys, order))


def lead(x: Column | str, n: int = 1, keys: Sequence[str] = SERIES, order="ts") -> Column:
    return F.lead(x, n).over(series_window(keys, order))


def any_recent(cond: Column, n: int = 4, keys: Sequence[str] = SERIES, order="ts") -> Column:
    """True when ``cond`` held on any of the previous n bars (this one excluded)."""
    w = series_window(keys, order).rowsBetween(-n, -1)
    return F.coalesce(F.bool_or(F.coalesce(cond, F.lit(False))).over(w), F.lit(False))
