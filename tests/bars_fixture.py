"""Small bar frames built inside the tests: random walks per series, with odd rows added where a test needs them."""

from __future__ import annotations

import numpy as np
import pandas as pd

from barwise.functions.time import timeframe_seconds


def random_walk_bars(series: dict[tuple[str, str], int], seed: int = 1, start: str = "2024-05-01") -> pd.DataFrame:
    """``{(symbol, timeframe): n_bars}`` to an OHLCV frame with consistent high/low; made up for tests."""
    rng = np.random.default_rng(seed)
    rows = []
    for (sym, tf), n in series.items():
        step = pd.Timedelta(seconds=timeframe_seconds(tf))
        close = 100.0 * np.exp(np.cumsum(rng.normal(0, 0.01, n)))
        open_ = np.concatenate([[100.0], close[:-1]]) * (1 + rng.normal(0, 0.002, n))
        high = np.maximum(open_, close) * (1 + np.abs(rng.normal(0, 0.003, n)))
        low = np.minimum(open_, close) * (1 - np.abs(rng.normal(0, 0.003, n)))
        vol = rng.gamma(2.0, 50.0, n)
        ts = pd.Timestamp(start) + step * np.arange(n)
        rows.append(pd.DataFrame({"symbol": sym, "timeframe": tf, "ts": ts, "open": open_, "high": high,
                                  "low": low, "close": close, "volume": vol}))
    return pd.concat(rows, ignore_index=True)


BAR_DDL = ("symbol string, timeframe string, ts timestamp, open double, high double, low double, "
           "close double, volume double")


def to_spark(spark, pdf: pd.DataFrame, ddl: str = BAR_DDL):
    return spark.createDataFrame(pdf, ddl)
