"""Models fitted up to a time don't see later bars."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from barwise.plans.model_jobs import gate_history, range_forecasts
from tests.bars_fixture import random_walk_bars, to_spark


def test_forecasts_at_the_cutoff_ignore_what_follows(spark, tmp_path):
    bars = random_walk_bars({("AAAUSDT", "4h"): 260, ("BBBUSDT", "4h"): 230}, seed=7)
    cutoff = bars["ts"].iloc[200]
    changed = bars.copy()
    changed.loc[changed["ts"] >= cutoff, ["open", "high", "low", "close"]] *= np.linspace(1.5, 3, int((changed["ts"] >= cutoff).sum()))[:, None]
    at = F.lit(str(cutoff)).cast("timestamp")
    found = []
    for name, table in (("a", bars), ("b", changed)):
        frame = to_spark(spark, table)
        ranges = range_forecasts(spark, frame, str(tmp_path / f"r{name}"), fitted_by=at).toPandas()
        chances = gate_history(spark, frame, at, str(tmp_path / f"g{name}"), trees=5, depth=3).toPandas()
        found.append([x.sort_values(["symbol", "known_at"], ignore_index=True) for x in (ranges, chances)])
    for before, after in zip(*found):
        assert before["known_at"].min() == cutoff and before["known_at"].nunique() == 61
        first = before["known_at"] == cutoff
        assert first.sum() == 2 and before[first].equals(after[first])
        assert not before[~first].equals(after[~first])
