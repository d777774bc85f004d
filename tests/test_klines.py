"""Poll payloads are read once, with their bars and with the reason why some are set aside."""

from __future__ import annotations

import contextlib
import io

from barwise.sources import klines

BAR = '[1714521600000,"1","2","0.5","1.5","10",1714521899999,"15",3,"5","7"]'


def polls(spark):
    """Payloads made up for the test, some of them damaged on purpose."""
    payloads = [f"[{BAR},{BAR}]", "[]", "", '{"code":-1}', f"[{BAR}", "[[1,2]]", "[null]", None]
    return spark.createDataFrame([(i, "AUSDT", "5m", text) for i, text in enumerate(payloads)],
                                 "poll_id long, symbol string, timeframe string, payload string").selectExpr(
        "*", "timestamp'2024-05-02' as polled_at")


def test_bars_and_payloads_set_aside(spark):
    read = klines.read_kline_polls(polls(spark)).collect()
    assert sorted((row["poll_id"], row["close"], row["is_closed"]) for row in read if row["is_closed"] is not None) == [(0, 1.5, True)] * 2
    aside = {row["poll_id"]: row["reason"] for row in klines.kline_quarantine(polls(spark)).collect()}
    assert {row["poll_id"]: row["reason"] for row in read if row["reason"]} == aside
    assert set(aside) == {2, 3, 4, 5, 6, 7}


def test_a_payload_is_parsed_once(spark):
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        klines.parse_kline_polls(polls(spark).repartition(2)).explain()
    assert shown.getvalue().count("from_json(") == 1
