"""Alerts follow revised and late bars, and the log keeps what was sent."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from barwise.streaming import signal_alerts
from tests.bars_fixture import random_walk_bars, to_spark
from tests.frames import assert_same


def test_alerts_equal_the_whole_table_after_every_batch(spark, tmp_path):
    """Bars come in two batches; between them some are revised, one late, and one batch runs twice (all made up for the test)."""
    bars = random_walk_bars({("AAAUSDT", "15m"): 300, ("AAAUSDT", "6h"): 80, ("BBBUSDT", "15m"): 260}, seed=3)
    late = bars.index.isin([120]) | (bars["ts"] > bars["ts"].quantile(0.9))
    first = bars[~late].copy()
    revised = bars.copy()
    moved = (bars["symbol"] == "AAAUSDT") & (bars.index % 17 == 0)
    revised.loc[moved, ["open", "high", "low", "close"]] *= 1.05
    only_a = revised[(revised["symbol"] == "AAAUSDT")]
    second = pd.concat([first[first["symbol"] != "AAAUSDT"], only_a])
    alerts, log = str(tmp_path / "alerts"), str(tmp_path / "sent")
    after = signal_alerts.alert_after_batch(alerts, log)
    sent = []
    for batch, (table, changed) in enumerate([(first, first), (second, only_a), (second, only_a)]):
        frame = to_spark(spark, table)
        polled = to_spark(spark, changed.assign(is_closed=True), frame_schema())
        after(polled, frame, min(batch, 1))
        assert_same(signal_alerts.read_signal_alerts(spark, alerts).toPandas(), signal_alerts.judge_rules(frame).toPandas())
        sent.append(signal_alerts.read_signal_alerts(spark, log).toPandas())
    key = signal_alerts.ALERT_KEY
    assert not sent[1].duplicated(key).any() and len(sent[1]) > len(sent[0])
    kept = sent[1].merge(sent[0][key], on=key)
    assert_same(kept, sent[0])
    assert_same(sent[2], sent[1])
    now = signal_alerts.read_signal_alerts(spark, alerts).toPandas()
    assert len(sent[1].merge(now, on=key)) < len(sent[1]), "some alerts were withdrawn"


def frame_schema() -> str:
    from tests.bars_fixture import BAR_DDL

    return BAR_DDL + ", is_closed boolean"


def test_changed_symbols_are_judged_once_per_batch(spark, tmp_path):
    from barwise.streaming.alert_table import keep_alerts

    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def noted(price):
        seen.add(1)
        return price

    bars = spark.range(0, 40, 1, 4).selectExpr("concat('S', id) as symbol", "'6h' as timeframe", "true as is_closed",
                                               "timestamp'2024-05-01' as session_start", "double(id) as price")
    after = keep_alerts(lambda x: x.select("symbol", "session_start", noted("price").alias("price")),
                        "symbol string, session_start timestamp, price double", ["symbol", "session_start"], ["6h"],
                        f"{tmp_path}/alerts", f"{tmp_path}/sent")
    for batch in range(2):
        after(bars, bars, batch)
        assert seen.value == 40 * (batch + 1)
