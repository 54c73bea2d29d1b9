"""Each decoder on hand-written good and bad lines (made up for the test), with the expected outcome beside them."""

from __future__ import annotations

import json

import pytest

from shopflow.operators import clicks
from shopflow.operators.ads import decode_ads
from shopflow.operators.cdc import apply_operations, decode_changes
from shopflow.operators.metrics import channel_metrics_from_clicks
from shopflow.operators.orders import parse_amount
from shopflow.sources.sinks import read_csv, write_csv

CLICK = '{"channelID": 1, "userID": "2"}'


def _envelope(message=CLICK, timestamp=1_704_067_200_000, end=""):
    return json.dumps({"count": 1, "message": message, "timestamp": timestamp}) + end


@pytest.mark.parametrize(("line", "good"), [
    (_envelope(), True), (_envelope(end=" \n"), True), (_envelope(json.loads(CLICK)), False), (_envelope(timestamp="17"), False), (_envelope(timestamp=253_402_300_800_000), True),
    (_envelope(timestamp=1.5), False), (_envelope(timestamp=-2**63), False), (_envelope(end=" x"), False), (_envelope(end=" x}"), False), (_envelope(end=_envelope()), False),
    (_envelope(end="," + _envelope()), False), (_envelope(end="] x"), False), (_envelope(CLICK + " x}"), False),
    (_envelope().replace('"', "'"), False), (_envelope("{'channelID': 1, 'userID': 2}"), False), ("", False), (None, False),
])
def test_click_lines(spark, line, good):
    row = clicks.decode_clicks(spark.createDataFrame([(1, line)], "record_id long, value string")).select("error", "user_id").first()
    assert (row.error is None) == good and (row.user_id == 2) == good


def _kept(spark, decode, lines):
    return [decode(spark.createDataFrame([(1, 0, line)], "update_id long, received_ms long, value string")).count()
            for line in lines]


def test_a_row_without_a_key_is_deleted(spark):
    ops = spark.createDataFrame([("PUT", "t", None, "a", "1", "f", 1), ("DELETE", "t", None, "", None, "f", 2)],
                                "op string, table_name string, row_key string, column_name string, column_value string, "
                                "log_file_name string, log_file_offset long")
    assert apply_operations(ops).count() == 0


def test_amounts_are_trimmed_of_any_white_space(spark):
    df = spark.createDataFrame([("\t12.50 \n",)], "t string")
    assert str(df.select(parse_amount(df.t)).first()[0]) == "12.50"


def test_csv_keeps_every_text(spark, tmp_path):
    rows = [("a\nb", 'say "x"'), ("back\\slash\\", ""), (None, " \r\n "), ('"', "a,b")]
    df = spark.createDataFrame(rows, "a string, b string")
    write_csv(df, str(tmp_path / "out"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "out"), df.schema).collect()), key=str) == sorted(rows, key=str)


def test_ad_and_change_lines(spark):
    ad = {"user_id": 1, "timestamp": "2024-01-01T10:00:00.000+0800"}
    lines = [json.dumps({"message": json.dumps(ad)}), json.dumps({"message": ad}), "[]", None,
             json.dumps({"message": json.dumps(ad).replace('"', "'")}), json.dumps({"message": json.dumps(ad)}) + " x}",
             json.dumps({"message": json.dumps(ad) + "{}"})]
    decoded = decode_ads(spark.createDataFrame([(line,) for line in lines], "value string"))
    assert [r.error is None for r in decoded.collect()] == [True] + [False] * 6
    change = {"eventType": "INSERT", "columnValueList": [{"columnName": "a", "columnValue": 1, "isValid": True}]}
    lines = [change, change | {"columnValueList": json.dumps(change["columnValueList"])}, change | {"columnValueList": []}]
    decoded = decode_changes(spark.createDataFrame([(json.dumps(line),) for line in lines], "value string"))
    assert [(r.reason, r.row_key) for r in decoded.collect()] == [(None, "1"), ("malformed", None), ("empty_columns", None)]


def test_clicks_after_the_year_9999_count_in_their_own_periods(spark):
    far = 253_402_300_800_000  # 10000-01-01 UTC
    raw = spark.createDataFrame([(i, _envelope(timestamp=ms)) for i, ms in enumerate([far, far + 40 * 86_400_000])],
                                "record_id long, value string")
    rows = channel_metrics_from_clicks(clicks.valid_clicks(clicks.decode_clicks(raw))).where("grain = 'month'").collect()
    assert sorted((r.period, r.uv, r.new_count) for r in rows) == [("+1000001", 1, 1), ("+1000002", 1, 0)]
