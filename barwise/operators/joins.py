"""As-of joins: attach to each left row the latest right row known at its time.

Spark has no as-of join strategy, so the join is a union of both sides
ordered in time, with ``last(..., ignorenulls)`` carrying the newest right
row forward. To keep a long history from landing in one task, rows are also
split into time buckets: within a bucket the carry is a window; the carry
into a bucket comes from a second, much smaller as-of over per-bucket
summaries of the right side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.time import bar_end
from barwise.operators.windows import series_window
from barwise.schema import SERIES


def _bucket(t, seconds: int):
    return F.floor(F.unix_seconds(t) / F.lit(seconds)).cast("long")


def _carry(union: DataFrame, part: Sequence[str]) -> DataFrame:
    w = (Window.partitionBy(*part).orderBy("__t", "__side", "__tie")
         .rowsBetween(Window.unboundedPreceding, 0))
    return union.withColumn("__m", F.last("__r", ignorenulls=True).over(w)).filter(F.col("__side") == 1)


def asof_join(left: DataFrame, right: DataFrame, left_on: str, right_on: str, by: Sequence[str] = (),
              tie: str | None = None, values: Sequence[str] | None = None, prefix: str = "",
              bucket_seconds: int = 86400, strict: bool = False, tolerance_seconds: float | None = None) -> DataFrame:
    """Left rows with ``values`` of the right row of the same ``by`` keys whose ``right_on`` is the
    latest at or before ``left_on`` (strictly before with ``strict``); ties go to the larger ``tie``.
    Unmatched rows get NULLs, and so do those whose match is more than ``tolerance_seconds`` older, if given.
    """
    by = list(by)
    values = list(values) if values is not None else [c for c in right.columns if c not in by]
    tie_col = F.col(tie).cast("double") if tie else F.lit(0.0)
    rstruct = F.struct(F.col(right_on).alias("__rt"), *[F.col(v) for v in values])
    r = right.select(*by, F.col(right_on).alias("__t"), F.lit(0 if not strict else 2).alias("__side"),
                     tie_col.alias("__tie"), rstruct.alias("__r"))
    rtype = r.schema["__r"].dataType
    lcols = left.columns
    l = left.select(*[F.col(c).alias(f"__by_{c}") for c in by], F.col(left_on).alias("__t"),
                    F.lit(1).alias("__side"), F.lit(None).cast("double").alias("__tie"),
                    F.lit(None).cast(rtype).alias("__r"), F.struct(*[F.col(c) for c in lcols]).alias("__l"))
    l = l.select(*[F.col(f"__by_{c}").alias(c) for c in by], "__t", "__side", "__tie", "__r", "__l")
    r = r.withColumn("__l", F.lit(None).cast(l.schema["__l"].dataType))
    r = r.withColumn("__b", _bucket(F.col("__t"), bucket_seconds))
    l = l.withColumn("__b", _bucket(F.col("__t"), bucket_seconds))

    inner = _carry(l.unionByName(r), [*by, "__b"])

    # Carry into each bucket: latest right row of any earlier bucket (small per-bucket table).
    summ = r.groupBy(*by, "__b").agg(F.max(F.struct("__t", "__tie", "__r")).alias("__s"))
    summ = summ.select(*by, "__b", F.col("__s.__r").alias("__r"))
    lb = l.select(*by, "__b").distinct()
    bl = lb.select(*by, "__b", F.lit(1).alias("__side"), F.lit(None).cast(rtype).alias("__r"))
    bs = summ.select(*by, (F.col("__b") + 1).alias("__b"), F.lit(0).alias("__side"), "__r")
    wb = Window.partitionBy(*by).orderBy("__b", "__side").rowsBetween(Window.unboundedPreceding, 0)
    carry = (bl.unionByName(bs).withColumn("__cin", F.last("__r", ignorenulls=True).over(wb))
             .filter(F.col("__side") == 1).select(*by, "__b", "__cin"))

    out = inner.join(carry, [*by, "__b"], "left")
    m = F.coalesce(F.col("__m"), F.col("__cin"))
    if tolerance_seconds is not None:
        age = F.unix_micros(F.col(f"__l.{left_on}")) - F.unix_micros(m["__rt"])
        m = F.when(age <= int(tolerance_seconds * 1_000_000), m)
    return out.select(*[F.col(f"__l.{c}").alias(c) for c in lcols],
                      *[m[v].alias(prefix + v) for v in values])


def interval_lookup(left: DataFrame, dim: DataFrame, ts: str, start: str, end: str,
                    values: Sequence[str], tie: str | None = None) -> DataFrame:
    """Attach the row of a dimension whose [start, end) holds ``ts``; of rows with equal ``start`` the larger ``tie``."""
    keys = [F.col(start).alias("__s"), F.col(end).alias("__e"), *([F.col(tie).alias("__id")] if tie else [])]
    joined = asof_join(left, dim.select(*keys, *values), left_on=ts, right_on="__s", tie="__id" if tie else None,
                       values=["__e", *values], prefix="__v_")
    inside = F.col("__v___e").isNull() | (F.col(ts) < F.col("__v___e"))
    return joined.select(*left.columns, *[F.when(inside, F.col(f"__v_{v}")).alias(v) for v in values])


def bars_around(points: DataFrame, bars: DataFrame, before: int, after: int = 0) -> DataFrame:
    """The last ``before`` bars that ended by ``at`` and the ``after`` bars that follow, for each row of ``points``.

    ``points`` has symbol, timeframe and ``at``; the result adds ``end_ts`` and ``close`` and has a row per bar. Bars are
    counted, so a gap reaches further back.
    """
    numbered = bars.select(*SERIES, bar_end().alias("end_ts"), "close", F.row_number().over(series_window()).alias("bar_no"))
    last = asof_join(points.select(*SERIES, "at").distinct(), numbered, left_on="at", right_on="end_ts", by=SERIES,
                     values=["bar_no"]).where("bar_no is not null")
    wanted = last.select(*SERIES, "at", F.explode(F.sequence(
        F.greatest(F.col("bar_no") - before + 1, F.lit(1)), F.col("bar_no") + after)).alias("bar_no"))
    return points.join(wanted.join(numbered, [*SERIES, "bar_no"]).drop("bar_no"), [*SERIES, "at"])


def closes_around(points: DataFrame, bars: DataFrame, before: int, after: int = 0) -> DataFrame:
    """``points`` with the same bars as in ``bars_around``, but all in the point's row: ``ends`` and ``closes``, in time order.

    ``ends`` counts microseconds. A point without earlier bars is left out. The bars are read once and kept in blocks so
    long that what a point needs lies in its own block and the two beside it.
    """
    length = max(before, after, 1)
    point = points.select(*SERIES, F.unix_micros("at").alias("_at"), F.lit(None).cast("double").alias("close"),
                          F.struct(*points.columns).alias("_point"))
    bar = bars.select(*SERIES, F.unix_micros(bar_end()).alias("_at"), "close",
                      F.lit(None).cast(point.schema["_point"].dataType).alias("_point"))
    is_bar = F.col("_point").isNull()
    so_far = Window.partitionBy(*SERIES).orderBy("_at", F.desc(is_bar)).rowsBetween(Window.unboundedPreceding, 0)
    rows = bar.unionByName(point).withColumn("_no", F.sum(is_bar.cast("int")).over(so_far).cast("int")).where("_no > 0")
    blocks = rows.groupBy(*SERIES, F.floor((F.col("_no") - 1) / length).cast("int").alias("_block")).agg(
        F.sort_array(F.collect_list(F.when(is_bar, F.struct("_at", "close")))).alias("_bars"),
        F.collect_list(F.when(~is_bar, F.struct("_no", "_point"))).alias("_points"))
    order, nothing = series_window(order="_block"), F.slice("_bars", 1, 0)
    blocks = blocks.withColumns({"_earlier": F.coalesce(F.lag("_bars").over(order), nothing),
                                 "_later": F.coalesce(F.lead("_bars").over(order), nothing)}).where(F.size("_points") > 0)
    found = blocks.select((F.col("_block") * length - F.size("_earlier")).alias("_skipped"),
                          F.concat("_earlier", "_bars", "_later").alias("_bars"), F.inline("_points"))
    left_out = F.greatest(F.col("_no") - before, F.lit(0))
    around = F.slice("_bars", left_out - F.col("_skipped") + 1, F.col("_no") + after - left_out)
    return found.select("_point.*", around["_at"].alias("ends"), around["close"].alias("closes"))
