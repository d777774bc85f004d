"""Live screens over revised bars, and the forecasters' record, against plain loops over small made-up bars."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from barwise.operators.forecasts import arima_path, auto_ar, forecast_errors, past_forecasts
from barwise.streaming.screen_alerts import read_screen_alerts, screen_after_batch
from tests.bars_fixture import random_walk_bars, to_spark


def alerts_by_loop(pdf):
    fired = {}
    for (symbol, timeframe), x in pdf.groupby(["symbol", "timeframe"]):
        end = x["ts"] + pd.Timedelta(timeframe)
        if timeframe == "6h":
            fast, middle, slow = (x["close"].ewm(span=span, adjust=False).mean() for span in (9, 21, 54))
            gap, wide = fast - middle, middle - slow
            sides = np.where((gap > 0) & (gap > wide) & (gap > gap.shift()), "long",
                             np.where((gap < 0) & (gap < wide) & (gap < gap.shift()), "short", ""))
            for time, side in zip(end, sides):
                if side:
                    fired.setdefault((symbol, time), {})["side"] = side
        else:
            surge = x["volume"].rolling(6, min_periods=1).max() / x["volume"].rolling(6, min_periods=1).mean()
            for time, value in zip(end, surge):
                if value >= 1.5:
                    fired.setdefault((symbol, time), {})["surge"] = value
    out = {}
    for (symbol, time), found in sorted(fired.items()):
        out.setdefault((symbol, time.floor("6h")), (time, found.get("side"), found.get("surge")))
    return out


def test_alerts_follow_revised_bars_and_notices_go_out_once(spark, tmp_path):
    pdf = random_walk_bars({(symbol, tf): 40 for symbol in ("AAAUSDT", "BBBUSDT") for tf in ("4h", "6h")}, seed=4)
    pdf.loc[pdf.index % 9 == 0, "volume"] *= 4
    later = pdf.copy()
    later.loc[later["symbol"] == "AAAUSDT", "volume"] = 1.0
    later.loc[(later["symbol"] == "AAAUSDT") & (later["timeframe"] == "6h"), "close"] = 100.0
    after = screen_after_batch(str(tmp_path / "alerts"), str(tmp_path / "notices"))
    for batch, (table, changed) in enumerate([(pdf[pdf["ts"] < "2024-05-04"], pdf), (pdf, pdf), (pdf, pdf),
                                              (later, later[later["symbol"] == "AAAUSDT"])]):
        after(to_spark(spark, changed).withColumn("is_closed", F.lit(True)), to_spark(spark, table), batch)
        want = alerts_by_loop(table)
        got = {(row.symbol, row.session_start): row for row in read_screen_alerts(spark, str(tmp_path / "alerts")).collect()}
        assert got.keys() == want.keys()
        for key, (time, side, surge) in want.items():
            assert (got[key].alert_ts, got[key].momentum_side) == (time, side)
            assert got[key].surge is None if surge is None else abs(got[key].surge - surge) < 1e-9
    assert not any(symbol == "AAAUSDT" for symbol, _ in want)
    notices = spark.read.parquet(str(tmp_path / "notices")).toPandas()
    assert set(zip(notices["symbol"], notices["session_start"])) == set(alerts_by_loop(pdf)) | set(
        alerts_by_loop(pdf[pdf["ts"] < "2024-05-04"]))
    assert not notices.duplicated(["symbol", "session_start"]).any()


def test_forecast_record_uses_only_what_was_known(spark):
    pdf = random_walk_bars({("AAAUSDT", "15m"): 400, ("AAAUSDT", "4h"): 25, ("ONEUSDT", "15m"): 1}, seed=6)
    pdf = pdf.drop(pdf[(pdf["timeframe"] == "15m") & pdf["ts"].between("2024-05-02 03:00", "2024-05-02 04:30")].index)
    got = forecast_errors(past_forecasts(to_spark(spark, pdf))).toPandas().set_index(["symbol", "method"])
    pdf["end"] = pdf["ts"] + pd.to_timedelta(pdf["timeframe"].str.replace("m", "min"))
    near, far = (pdf[pdf["timeframe"] == tf].set_index("end")["close"] for tf in ("15m", "4h"))
    near = pdf[(pdf["timeframe"] == "15m") & (pdf["symbol"] == "AAAUSDT")].set_index("end")["close"]
    rows = []
    for time in far.index:
        until = time + pd.Timedelta("4h")
        if time not in near.index or until not in near.index:
            continue
        y, actual, last = near[:time].tail(96), near[until], near[time]
        slope, level = np.polyfit((y.index - time).total_seconds() / 3600, y, 1)
        rows += [("last", last, None, last, actual), ("trend", level + 4 * slope, None, last, actual)]
        if len(y) >= 30:
            rows.append(("arima", arima_path(y.to_numpy(), 16)[2], None, last, actual))
        if len(far[:time]) >= 10:
            _, _, point, variance = auto_ar(far[:time].to_numpy())
            rows.append(("auto", point, abs(actual - point) <= 1.959964 * variance ** 0.5, last, actual))
    want = pd.DataFrame(rows, columns=["method", "point", "inside", "last", "actual"])
    assert len(got) == 4
    for method, x in want.groupby("method"):
        error = (x["point"] - x["actual"]) / x["actual"] * 100
        right = ((x["point"] - x["last"]) * (x["actual"] - x["last"]) > 0).mean() if method != "last" else np.nan
        inside = x["inside"].astype(float).mean() if method == "auto" else np.nan
        np.testing.assert_allclose(got.loc[("AAAUSDT", method)].to_numpy(float),
                                   [len(x), error.abs().median(), error.median(), right, inside], atol=1e-6)
