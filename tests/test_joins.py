"""The lookup of the parameter row in force at a time."""

from __future__ import annotations

import pandas as pd

from barwise.operators.joins import asof_join, closes_around, interval_lookup
from tests.bars_fixture import random_walk_bars, to_spark


def test_interval_lookup_takes_the_row_in_force(spark):
    times = ["2024-01-01 00:00:00", "2024-01-02 00:00:00", "2024-01-03 12:00:00", "2024-01-05 00:00:00",
             "2023-12-01 00:00:00", "2024-01-02 00:00:00"]
    left = spark.createDataFrame(pd.DataFrame({"id": range(6), "t": pd.to_datetime(times)}), "id long, t timestamp")
    dim = spark.createDataFrame(pd.DataFrame({
        "s": pd.to_datetime(["2024-01-01", "2024-01-02", "2024-01-02", "2024-01-04"]),
        "e": pd.to_datetime(["2024-01-02", "2024-01-02", "2024-01-03", None]), "i": [1, 2, 3, 4], "v": [1.0, 9.0, 2.0, 3.0]}),
        "s timestamp, e timestamp, i long, v double")
    got = interval_lookup(left, dim, "t", "s", "e", ["v"], tie="i").orderBy("id").toPandas()
    assert list(got["v"].fillna(-1.0)) == [1.0, 2.0, -1.0, 3.0, -1.0, 2.0]


def test_matches_older_than_the_tolerance_are_dropped(spark):
    times = pd.to_datetime(["2024-01-01 00:00:10", "2024-01-01 00:00:40.5", "2024-01-04", "2023-12-31"], format="ISO8601")
    left = spark.createDataFrame(pd.DataFrame({"id": range(4), "t": times}), "id long, t timestamp")
    right = spark.createDataFrame(pd.DataFrame({"r": pd.to_datetime(["2024-01-01 00:00:10", "2024-01-03 23:59:29"], format="ISO8601"), "v": [1, 2]}), "r timestamp, v long")
    for tolerance, want in ((None, [1, 1, 2, None]), (30, [1, None, None, None]), (30.5, [1, 1, None, None]), (31, [1, 1, 2, None])):
        got = asof_join(left, right, "t", "r", values=["v"], tolerance_seconds=tolerance).orderBy("id").collect()
        assert [row["v"] for row in got] == want


def test_bars_around_a_point_stand_in_its_row(spark):
    pdf = random_walk_bars({("AAAUSDT", "5m"): 90, ("AAAUSDT", "15m"): 25, ("BBBUSDT", "5m"): 3}, seed=2)
    pdf = pdf.drop(pdf[pdf["ts"].between("2024-05-01 01:00", "2024-05-01 02:10")].index)
    pdf["end"] = pdf["ts"] + pd.to_timedelta(pdf["timeframe"].str.replace("m", "min"))
    times = pd.date_range("2024-05-01", "2024-05-01 09:00", freq="7min").union(pd.date_range("2024-05-01", periods=9, freq="1h"))
    points = pd.DataFrame([(symbol, tf, at, i) for i, at in enumerate(times) for symbol, tf in (
        ("AAAUSDT", "5m"), ("AAAUSDT", "15m"), ("BBBUSDT", "5m"), ("CCCUSDT", "5m"))], columns=["symbol", "timeframe", "at", "id"])
    points = pd.concat([points, points.head(9)])  # two points may be alike
    ddl = "symbol string, timeframe string, at timestamp, id int"
    for before, after in ((10, 4), (3, 8), (5, 0), (500, 500)):
        want = []
        for point in points.itertuples(index=False):
            series = pdf[(pdf["symbol"] == point.symbol) & (pdf["timeframe"] == point.timeframe)].sort_values("end")
            known = int((series["end"] <= point.at).sum())
            if known:
                near = series.iloc[max(known - before, 0):known + after]
                want.append((*point, [int(end.value) // 1000 for end in near["end"].astype("datetime64[ns]")], list(near["close"])))
        got = closes_around(to_spark(spark, points, ddl), to_spark(spark, pdf.drop(columns="end")), before, after)
        assert sorted(map(tuple, got.collect())) == sorted(want)
