"""Walk-forward choice of the breakout coefficient against a direct pandas search."""

from __future__ import annotations

import math

import numpy as np

from barwise.plans.return_jobs import walk_forward
from tests.bars_fixture import random_walk_bars, to_spark


def _ratios(g, k: float, side: str) -> np.ndarray:
    r = (g["high"].shift(1) - g["low"].shift(1)) * k
    if side == "long":
        level = g["open"] + r
        out = np.where(g["high"] > level, g["close"] / level, 1.0)
    else:
        level = g["open"] - r
        out = np.where(g["low"] < level, level / g["close"], 1.0)
    return np.where(r.isna(), 1.0, out)


def test_walk_forward_matches_pandas(spark):
    pdf = random_walk_bars({("AAAUSDT", "4h"): 60, ("BBBUSDT", "4h"): 33}, seed=9)
    got = walk_forward(to_spark(spark, pdf), [0.3, 0.5, 0.7]).toPandas().set_index("symbol")
    for sym, g in pdf.groupby("symbol"):
        g = g.sort_values("ts").reset_index(drop=True)
        n_test = math.ceil(0.3 * len(g))
        train = g.iloc[: len(g) - n_test].reset_index(drop=True)
        best = None
        for k in (0.3, 0.5, 0.7):
            for side in ("long", "short"):
                growth = float(np.prod(_ratios(train, k, side)))
                if best is None or growth > best[0]:
                    best = (growth, k, side)
        full = _ratios(g, best[1], best[2])
        assert got.loc[sym, "best_k"] == best[1] and got.loc[sym, "best_side"] == best[2]
        assert np.isclose(got.loc[sym, "train_growth"], best[0])
        assert got.loc[sym, "test_bars"] == n_test
        assert np.isclose(got.loc[sym, "test_growth"], float(np.prod(full[-n_test:])))
