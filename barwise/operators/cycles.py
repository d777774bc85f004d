"""Trend and cycles of a price history by harmonic regression.

The fit is least squares, whose sums of products can be added up over any parts of a history. Tasks sum what they read, and
one small system per symbol is solved from the totals, so neither a long history nor a busy symbol is held in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

DAY = 86_400
WAVES = {"daily": (DAY, 4, 2 * DAY), "weekly": (7 * DAY, 3, 14 * DAY)}  # period, turns in it at most, shortest history
FORECAST = "symbol string, target_ts timestamp, trend double, daily double, weekly double, point double"


def fitted_parts(span: float) -> list[str]:
    """Name of the part behind each column of ``basis``, for a history of ``span`` seconds."""
    return ["level", "trend", *[part for part, (_, turns, least) in WAVES.items() if span >= least for _ in range(2 * turns)]]


def basis(seconds: np.ndarray, span: float) -> np.ndarray:
    """A constant, a line and the waves at times counted from the end of the history."""
    columns = [np.ones(len(seconds)), seconds / max(span, 1.0)]
    for period, turns, least in WAVES.values():
        if span >= least:
            for turn in range(1, turns + 1):
                angle = 2 * np.pi * turn * seconds / period
                columns += [np.sin(angle), np.cos(angle)]
    return np.stack(columns, axis=1)


def continue_cycles(bars: DataFrame, points: int = 4, hours: int = 4) -> DataFrame:
    """The next ``points`` multiples of ``hours`` after each symbol's last bar, and what each fitted part adds until then.

    ``bars`` are of one length. Daily and weekly waves need a history of 2 and 14 days and are 0 without; a symbol whose
    bars don't determine the fit has no rows.
    """
    ends = bars.groupBy("symbol").agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.max_by("close", "ts").alias("last_close"))
    x = bars.select("symbol", "ts", "close").join(ends, "symbol").select(
        "symbol", (F.unix_seconds("ts") - F.unix_seconds("last")).alias("seconds"), (F.col("close") - F.col("last_close")).alias("rise"),
        (F.unix_seconds("last") - F.unix_seconds("first")).alias("span"))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for (symbol, span), part in batch.groupby(["symbol", "span"]):
                columns = np.column_stack([basis(part["seconds"].to_numpy(float), span), part["rise"]])
                rows.append((symbol, (columns.T @ columns).ravel()))
            yield pd.DataFrame(rows, columns=["symbol", "products"])

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        end = group.iloc[0]
        span = (end["last"] - end["first"]).total_seconds()
        parts = np.array(fitted_parts(span))
        products = np.sum(np.stack(group["products"].to_list()), axis=0).reshape(len(parts) + 1, -1)
        gram = products[:-1, :-1]
        sizes = np.linalg.eigvalsh(gram)
        if sizes[0] <= 1e-10 * sizes[-1]:
            return pd.DataFrame(columns=[field.split()[0] for field in FORECAST.split(", ")])
        weights = np.linalg.solve(gram, products[:-1, -1])
        step = pd.Timedelta(hours=hours)
        targets = [end["last"].floor(step) + step * i for i in range(1, points + 1)]
        ahead = np.array([0.0, *[(target - end["last"]).total_seconds() for target in targets]])
        values = basis(ahead, span) * weights
        moves = {part: (values[1:, parts == part] - values[0, parts == part]).sum(axis=1) for part in ("trend", *WAVES)}
        return pd.DataFrame({"symbol": end["symbol"], "target_ts": targets, **moves, "point": end["last_close"] + sum(moves.values())})

    sums = x.mapInPandas(add_up, "symbol string, products array<double>")
    return sums.join(ends, "symbol").groupBy("symbol").applyInPandas(solve, FORECAST)
