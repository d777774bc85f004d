"""Model inputs per bar series: the feature table, direction labels, time split, z-scores and history windows.

All steps are window expressions over the series key, so one shuffle by
(symbol, timeframe) and one sort by ``ts`` serve the whole table. Bars per
series are bounded by the time span over the bar length, so a series always
fits a task even when one symbol carries a large share of the ticks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.operators import windows as W
from barwise.operators.recurrence import ema_columns, span_alpha
from barwise.schema import SERIES

OHLCV = ["open", "high", "low", "close", "volume"]
MA_SPANS = (5, 10, 20, 60, 120)
SMALL_FEATURES = [*OHLCV, *[f"ma{n}" for n in MA_SPANS]]
FULL_FEATURES = [*SMALL_FEATURES, "rsi", "macd", "macdsignal", "macdhist"]


def feature_table(bars: DataFrame, small: bool = False, rsi_n: int = 14, fast: int = 12, slow: int = 26,
                  signal: int = 9, keys: Sequence[str] = SERIES, keep_all: bool = False) -> DataFrame:
    """OHLCV, five trailing means of close, Wilder RSI and MACD per bar; warm-up rows dropped.

    The two RSI averages and both MACD EMAs run in one blocked scan, the MACD
    signal in a second. With ``small`` only the ten basic columns are computed
    and tested for NULL. ``keep_all`` keeps warm-up rows (for label look-ahead).
    """
    keys = list(keys)
    x = bars.select(*keys, "ts", *OHLCV)
    x = x.withColumns({f"ma{n}": W.sma("close", n, keys) for n in MA_SPANS})
    cols = SMALL_FEATURES
    if not small:
        d = F.col("close") - W.lag("close", 1, keys)
        x = x.withColumns({"__gain": F.when(d.isNotNull(), F.greatest(d, F.lit(0.0))),
                           "__loss": F.when(d.isNotNull(), F.greatest(-d, F.lit(0.0)))})
        x = ema_columns(x, {
            "__G": ("__gain", 1.0 / rsi_n), "__L": ("__loss", 1.0 / rsi_n),
            "__fast": ("close", span_alpha(fast)), "__slow": ("close", span_alpha(slow)),
        }, keys=keys)
        x = x.withColumns({
            "rsi": F.try_divide(F.col("__G") * 100.0, F.col("__G") + F.col("__L")),
            "macd": F.col("__fast") - F.col("__slow"),
        }).drop("__gain", "__loss", "__G", "__L", "__fast", "__slow")
        x = ema_columns(x, {"macdsignal": ("macd", span_alpha(signal))}, keys=keys)
        x = x.withColumn("macdhist", F.col("macd") - F.col("macdsignal"))
        cols = FULL_FEATURES
    x = x.select(*keys, "ts", *cols)
    return x if keep_all else x.dropna(subset=cols)


def direction_labels(features_all: DataFrame, cols: Sequence[str] = FULL_FEATURES, test_fraction: float = 0.2,
                     keys: Sequence[str] = SERIES) -> DataFrame:
    """Next-bar direction labels on the complete feature rows, and an unshuffled per-series split.

    ``features_all`` is the feature table with warm-up rows kept, so the label
    looks at the next bar of the full series in the same window pass.
    ``label_down``/``label_up`` are NULL on the series' last bar. Of the n
    labelled rows per series the last ``ceil(test_fraction * n)`` are test
    rows; unlabelled rows get ``is_test`` NULL.
    """
    keys = list(keys)
    nxt = W.lead("close", 1, keys)
    x = features_all.withColumns({
        "label_down": F.when(nxt.isNotNull(), (nxt < F.col("close")).cast("int")),
        "label_up": F.when(nxt.isNotNull(), (nxt > F.col("close")).cast("int")),
    }).dropna(subset=list(cols))
    return with_split(x, F.col("label_down").isNotNull(), test_fraction, keys)


def with_split(df: DataFrame, eligible: Column, test_fraction: float = 0.2,
               keys: Sequence[str] = SERIES, out: str = "is_test") -> DataFrame:
    """Mark the last ``ceil(test_fraction * n)`` eligible rows per series as test; others train, NULL if not eligible."""
    keys = list(keys)
    w_all = Window.partitionBy(*keys)
    w_desc = Window.partitionBy(*keys).orderBy(F.col("__elig").desc(), F.col("ts").desc())
    x = df.withColumn("__elig", eligible)
    x = x.withColumns({
        "__n": F.sum(F.col("__elig").cast("int")).over(w_all),
        "__from_end": F.row_number().over(w_desc),
    })
    n_test = F.ceil(F.col("__n") * F.lit(test_fraction))
    return x.withColumn(out, F.when(F.col("__elig"), F.col("__from_end") <= n_test)).drop(
        "__elig", "__n", "__from_end")


def train_stats(df: DataFrame, cols: Sequence[str], train: Column, keys: Sequence[str] = SERIES) -> DataFrame:
    """Add ``mean_<c>`` and ``sd_<c>`` (population) of each column over the series' train rows."""
    w_all = Window.partitionBy(*keys)
    out = {}
    for c in cols:
        v = F.when(train, F.col(c))
        out[f"mean_{c}"] = F.avg(v).over(w_all)
        out[f"sd_{c}"] = F.stddev_pop(v).over(w_all)
    return df.withColumns(out)


def zscore(c: str, zero_when_flat: bool = False) -> Column:
    """``(x - mean) / sd``; NULL when sd is 0 or missing, or 0 with ``zero_when_flat``."""
    z = F.try_divide(F.col(c) - F.col(f"mean_{c}"), F.nullif(F.col(f"sd_{c}"), F.lit(0.0)))
    if zero_when_flat:
        z = F.when(F.col(f"sd_{c}").isNotNull(), F.coalesce(z, F.lit(0.0)))
    return z


def standardise(bars: DataFrame, cols: Sequence[str] = OHLCV, test_fraction: float = 0.2,
                keys: Sequence[str] = SERIES, eligible: Column | None = None) -> DataFrame:
    """Per-series z-scores fitted on train rows (all but the last ``ceil(test_fraction * n)`` bars, ``eligible`` ones if given).

    Keeps ``mean_<c>``/``sd_<c>`` for every column so ``x = z * sd + mean`` is exact,
    and ``is_test`` for the split.
    """
    x = with_split(bars, F.lit(True) if eligible is None else eligible, test_fraction, keys)
    x = train_stats(x, cols, ~F.col("is_test"), keys)
    return x.withColumns({f"z_{c}": zscore(c) for c in cols})


def unstandardise(z: Column, mean: Column, sd: Column) -> Column:
    return z * sd + mean


def sequence_windows(z: DataFrame, length: int = 20, cols: Sequence[str] = OHLCV,
                     keys: Sequence[str] = SERIES, include_current: bool = False) -> DataFrame:
    """For every bar, the ``length`` previous standardised bars, oldest first, as ``array<array<double>>``.

    Rows with fewer than ``length`` earlier bars or a NULL inside the window get
    a NULL ``window``. With ``include_current`` the window ends at this bar
    (the input for forecasting the bar after it).
    """
    keys = list(keys)
    lo, hi = (-(length - 1), 0) if include_current else (-length, -1)
    frame = W.series_window(keys).rowsBetween(lo, hi)
    vec = F.array(*[F.col(f"z_{c}") for c in cols])
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(f"z_{c}").isNotNull()
    x = z.withColumns({
        "__win": F.collect_list(vec).over(frame),
        "__ok": F.sum(complete.cast("int")).over(frame),
    })
    return x.withColumn("window", F.when(F.col("__ok") == length, F.col("__win"))).drop("__win", "__ok")
