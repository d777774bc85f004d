"""Exponential smoothing ``y = a*x + (1 - a)*y[1]`` over long series, split into time blocks, in the JVM.

Spark SQL has no recursive window function. The recurrence is unrolled
inside bounded time blocks and folded across them, all with built-in
expressions (no Python worker):

1. Each series is cut into epoch-aligned time blocks of at most ``L`` bars.
   With ``r = 1 - a``, ``f`` the first price of the block (0 for other inputs) and
   ``m`` the number of non-NULL inputs so far, the rise over ``f`` is
   ``a * r^m * sum((x_j - f) * r^-m_j)``, a running window sum. ``L`` is capped per
   ``a`` so that ``r^-L`` stays far from overflow (about 1e250).
2. Per block, ``(steps, rise, first, f)`` are aggregated; one fold
   ``y = f + rise + r^steps * (carry_in - f)`` over the summaries of a series
   gives the carries into all its blocks, seeded with its first input.
3. ``y = f + rise + r^m * (carry - f)`` on the rows.

The result does not depend on block size or on how blocks are spread over
tasks. Leading NULL inputs stay NULL and the smoothing seeds at the first
non-NULL value; later NULL inputs give NULL and are skipped without a step.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.time import tf_seconds_col
from barwise.schema import SERIES

DEFAULT_BLOCK_BARS = 4096
MAX_EXPONENT10 = 250.0
PRICES = ("open", "high", "low", "close", "__ha_in")


def span_alpha(span: float) -> float:
    return 2.0 / (span + 1.0)


def com_alpha(com: float) -> float:
    return 1.0 / (1.0 + com)


def safe_block_bars(alphas, block_bars: int = DEFAULT_BLOCK_BARS) -> int:
    """Largest block length (at most ``block_bars``) for which ``(1 - a)^-L`` stays below 1e250 for every a."""
    n = block_bars
    for a in alphas:
        r = 1.0 - a
        if 0.0 < r < 1.0:
            n = min(n, int(MAX_EXPONENT10 / -math.log10(r)))
    return max(n, 1)


def block_id(ts: str = "ts", timeframe: str | None = "timeframe", block_bars: int = DEFAULT_BLOCK_BARS,
             bar_seconds: int | None = None):
    """Time block of a bar: blocks of ``block_bars`` bar lengths aligned to the epoch."""
    if bar_seconds is not None:
        length = F.lit(bar_seconds * block_bars)
    else:
        length = F.coalesce(tf_seconds_col(timeframe), F.lit(60)) * block_bars
    return F.floor(F.unix_seconds(F.col(ts)) / length).cast("long")


def _carries(blocks, name: str, r: float):
    """Carry entering each of a series' ``blocks`` in order, from one fold over them; the first is seeded with its own first input."""
    number, nothing = F.lit(None).cast("double"), F.array().cast("array<double>")

    def step(state, block):
        b = block[name]
        carry = F.coalesce(state["y"], b["first"])
        y = b["start"] + b["rise"] + F.pow(F.lit(r), b["n"].cast("double")) * (carry - b["start"])
        y = F.when(b["n"] > 0, y).otherwise(state["y"])
        return F.struct(y.alias("y"), F.concat(state["carries"], F.array(carry)).alias("carries"))

    return F.aggregate(blocks, F.struct(number.alias("y"), nothing.alias("carries")), step, lambda state: state["carries"])


def ema_columns(df: DataFrame, specs: Mapping[str, tuple[str, float]], keys: Sequence[str] = SERIES,
                order: str = "ts", block_bars: int = DEFAULT_BLOCK_BARS,
                bar_seconds: int | None = None, prices: Collection[str] = PRICES) -> DataFrame:
    """Add one exponentially smoothed column per ``specs`` entry: ``out -> (input column, alpha)``.

    Inputs named in ``prices`` are counted from their block's first value, so that level prices stay exactly level. All
    others, such as gains and volumes, are counted from 0, so that ratios of averages that fade out stay right.
    All specs share one blocking, one window pass and one carry join. Rows keep every input column.
    """
    specs = dict(specs)
    keys = list(keys)
    tf_col = "timeframe" if "timeframe" in df.columns and bar_seconds is None else None
    if tf_col is None and bar_seconds is None:
        raise ValueError("bar_seconds is required when the frame has no timeframe column")
    length = safe_block_bars([a for _, a in specs.values()], block_bars)
    x = df.withColumn("__block", block_id(order, tf_col, length, bar_seconds))
    running = Window.partitionBy(*keys, "__block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)

    x = x.withColumns({f"__m_{o}": F.count(F.col(src)).over(running) for o, (src, _a) in specs.items()}
                      | {f"__f_{o}": F.first(F.col(src).cast("double"), ignorenulls=True).over(running) if src in prices else F.lit(0.0)
                         for o, (src, _a) in specs.items()})
    sums = {}
    for o, (src, a) in specs.items():
        r = 1.0 - a
        above = F.col(src).cast("double") - F.col(f"__f_{o}")
        w = above * F.pow(F.lit(r), -F.col(f"__m_{o}").cast("double")) if r > 0 else above
        sums[f"__s_{o}"] = F.sum(w).over(running)
    x = x.withColumns(sums)

    summary = []
    for o, (src, a) in specs.items():
        r = 1.0 - a
        xv = F.col(src).cast("double")
        n = F.count(xv)
        first = F.min_by(xv, F.when(xv.isNotNull(), F.col(order)))
        start = first if src in prices else F.lit(0.0)
        if r > 0:
            rise = F.lit(a) * F.pow(F.lit(r), n.cast("double")) * F.sum(
                (xv - F.col(f"__f_{o}")) * F.pow(F.lit(r), -F.col(f"__m_{o}").cast("double")))
        else:
            rise = F.max_by(xv, F.when(xv.isNotNull(), F.col(order))) - start
        summary.append(F.struct(n.alias("n"), rise.alias("rise"), first.alias("first"), start.alias("start")).alias(f"__b_{o}"))
    blocks = x.groupBy(*keys, "__block").agg(*summary)
    ordered = F.array_sort(F.collect_list(F.struct("__block", *[f"__b_{o}" for o in specs])))
    series = blocks.groupBy(*keys).agg(ordered.alias("__all"))
    series = series.select(*keys, F.col("__all.__block").alias("__block"),
                           *[_carries(F.col("__all"), f"__b_{o}", 1.0 - a).alias(f"__c_{o}") for o, (_src, a) in specs.items()])
    names = ["__block", *[f"__c_{o}" for o in specs]]
    blocks = series.select(*keys, F.explode(F.arrays_zip(*names)).alias("__z")).select(
        *keys, *[F.col(f"__z.{name}").alias(name) for name in names])

    # Every row's block has a summary, so an inner join loses nothing; it lets both
    # branches carry the same inferred filters, so their common shuffle is reused.
    joined = x.join(blocks, [*keys, "__block"], "inner")
    outs = {}
    for o, (src, a) in specs.items():
        r = 1.0 - a
        m = F.col(f"__m_{o}").cast("double")
        if r > 0:
            start = F.col(f"__f_{o}")
            # The seed is its own average, to the last digit.
            val = start + F.lit(a) * F.pow(F.lit(r), m) * F.col(f"__s_{o}") + F.pow(F.lit(r), m) * (F.col(f"__c_{o}") - start)
            val = F.when((m == 1) & (F.col(src) == F.col(f"__c_{o}")), F.col(src).cast("double")).otherwise(val)
        else:
            val = F.col(src).cast("double")
        outs[o] = F.when(F.col(src).isNotNull() & (m > 0), val)
    joined = joined.withColumns(outs)
    drop = ["__block"] + [f"__{p}_{o}" for o in specs for p in ("m", "f", "s", "c")]
    return joined.drop(*drop)


def ema(df: DataFrame, col: str, span: float | None = None, com: float | None = None,
        alpha: float | None = None, out: str | None = None, **kw) -> DataFrame:
    """One smoothed column; give exactly one of ``span``, ``com`` or ``alpha``."""
    if alpha is None:
        alpha = span_alpha(span) if span is not None else com_alpha(com)
    name = out or (f"ema{int(span)}" if span is not None else f"ema_{col}")
    return ema_columns(df, {name: (col, alpha)}, **kw)


def lookback_adjust(y: str, x: str, alpha: float, lookback: int, keys: Sequence[str] = SERIES,
                    order: str = "ts"):
    """Turn a full-history EMA into the value a re-seeded fetch of ``lookback`` bars sees.

    With s the oldest bar of the trailing window, the re-seeded value is
    ``y + (1 - a)^(N - 1) * (x_s - y_s)``; near the series start the window
    begins at the first bar, where ``x_s = y_s``.
    """
    from barwise.operators.windows import lag
    r = 1.0 - alpha
    gap = lag(F.col(x) - F.col(y), lookback - 1, keys, order)
    return F.col(y) + F.coalesce(F.lit(r ** (lookback - 1)) * gap, F.lit(0.0))
