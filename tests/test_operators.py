"""Operators on small hand-built rows, including odd ones (nulls, ties, bad text).

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from shopflow.operators import ads as A
from shopflow.operators import cdc as K
from shopflow.operators import clicks as C
from shopflow.operators import metrics as M
from shopflow.operators import orders as O
from shopflow.operators import rules as R
from shopflow.operators import telemetry as T
from shopflow.operators import visits as V

UTC = dt.timezone.utc


def utc(*parts) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=UTC)


def local(*parts) -> dt.datetime:
    """A UTC+8 wall-clock time as an aware instant."""
    return dt.datetime(*parts, tzinfo=dt.timezone(dt.timedelta(hours=8)))


def test_visit_flags_roll_over_hour_day_and_month(spark):
    rows = [  # (record, channel, UTC+8 wall clock, browser)
        (1, 1, local(2024, 1, 31, 22, 10), "a"), (2, 1, local(2024, 1, 31, 22, 40), "b"),
        (3, 1, local(2024, 1, 31, 23, 5), "b"), (4, 1, local(2024, 2, 1, 0, 1), "a"),
        (5, 1, local(2024, 2, 2, 9, 0), "a"), (6, 1, local(2024, 2, 2, 9, 30), "a"),
        (7, 2, local(2024, 2, 2, 9, 31), "a"),
    ]
    clicks = spark.createDataFrame(
        [(r, 42, ch, t, 1, b) for r, ch, t, b in rows],
        "record_id bigint, user_id bigint, channel_id bigint, event_time timestamp, count int, browser_type string")
    flags = {r.record_id: (r.is_new, r.is_hour_new, r.is_day_new, r.is_month_new)
             for r in V.visit_flags(clicks).collect()}
    assert flags == {1: (1, 1, 1, 1), 2: (0, 0, 0, 0), 3: (0, 1, 0, 0), 4: (0, 1, 1, 1),
                     5: (0, 1, 1, 0), 6: (0, 0, 0, 0), 7: (1, 1, 1, 1)}
    flagged = V.visit_flags(clicks)
    month = {(r.channel_id, r.period): r for r in M.channel_metric(flagged).where("grain = 'month'").collect()}
    assert (month[(1, "202402")].pv, month[(1, "202402")].uv) == (3, 1)
    assert (month[(1, "202402")].new_count, month[(1, "202402")].old_count) == (0, 1)
    by_visit = {(r.channel_id, r.period): r for r in
                M.channel_metric(flagged, measures=M.visit_measures).where("grain = 'month'").collect()}
    assert (by_visit[(1, "202402")].new_count, by_visit[(1, "202402")].old_count) == (1, 2)
    browsers = {(r.browser_type, r.period): r for r in
                M.channel_metric(flagged, ["browser_type"]).where("grain = 'month' AND channel_id = 1").collect()}
    assert (browsers[("b", "202401")].pv, browsers[("b", "202401")].uv) == (2, 0)


def test_visit_flags_seeded_by_history_and_equal_times(spark):
    clicks = spark.createDataFrame(
        [(10, 7, 1, utc(2024, 3, 1, 1)), (11, 7, 1, utc(2024, 3, 1, 1)), (12, 8, 1, utc(2024, 3, 1, 1))],
        "record_id bigint, user_id bigint, channel_id bigint, event_time timestamp")
    history = spark.createDataFrame([(7, 1, utc(2024, 3, 1, 0, 30))],
                                    "user_id bigint, channel_id bigint, last_visited_time timestamp")
    flags = {r.record_id: (r.is_new, r.is_hour_new, r.is_day_new) for r in V.visit_flags(clicks, history).collect()}
    # user 7 was seen half an hour earlier in the same UTC+8 day; the tie is broken by record id.
    assert flags == {10: (0, 1, 0), 11: (0, 0, 0), 12: (1, 1, 1)}


def test_late_click_from_before_the_stored_visit_is_new_nowhere(spark):
    clicks = spark.createDataFrame(
        [(1, 7, 1, utc(2024, 2, 1)), (2, 7, 1, utc(2024, 3, 1, 0, 10)), (3, 7, 1, utc(2024, 3, 1, 0, 50)),
         (4, 7, 1, utc(2024, 3, 1, 1))], "record_id bigint, user_id bigint, channel_id bigint, event_time timestamp")
    history = spark.createDataFrame([(7, 1, utc(2024, 3, 1, 0, 30))],
                                    "user_id bigint, channel_id bigint, last_visited_time timestamp")
    flagged = V.visit_flags(clicks, history)
    flags = {r.record_id: [r[f] for f in V.FLAG_COLUMNS] for r in flagged.collect()}
    assert flags == {1: [0] * 4, 2: [0] * 4, 3: [0] * 4, 4: [0, 1, 0, 0]}
    metrics = M.channel_metrics_from_clicks(clicks.selectExpr("*", "1 AS count"), history=history)
    columns = ["channel_id", "grain", "period", "pv", "uv", "new_count", "old_count"]
    assert sorted(metrics.select(columns).collect()) == sorted(M.channel_metric(
        flagged.selectExpr("*", "1 AS count")).select(columns).collect())


def test_compacted_operations_keep_deletes(spark):
    schema = "op string, table_name string, row_key string, column_name string, column_value string, " \
             "log_file_name string, log_file_offset bigint"
    ops = spark.createDataFrame(
        [("PUT", "t", "a", "x", "1", "f", 1), ("DELETE", "t", "a", "", None, "f", 2), ("PUT", "t", "b", "x", "1", "f", 3),
         ("PUT", "t", "b", "x", None, "f", 4), ("PUT", "t", None, "x", "1", "f", 5), ("DELETE", "t", None, "", None, "f", 6)],
        schema)
    compacted = K.compact_operations(ops)
    assert sorted((r.op, r.row_key or "", r.log_file_offset) for r in compacted.collect()) == [
        ("DELETE", "", 6), ("DELETE", "a", 2), ("PUT", "b", 4)]
    # Everything sent once more: neither the deleted rows nor the older value come back.
    assert [tuple(r) for r in K.apply_operations(compacted.unionByName(ops)).collect()] == [("t", "b", {"x": None})]


def test_click_decoder_marks_bad_records(spark):
    good = {"channelID": "5", "userID": 9, "city": None, "country": "中国", "browserType": "x"}
    rows = [  # made-up click records, several deliberately broken
        (1, json.dumps({"count": 2, "message": json.dumps(good), "timestamp": 1704067200000})),
        (2, '{"count":1,"message":"{\\"channelID\\":1,', ),
        (3, json.dumps({"count": 1, "timestamp": 1704067200000})),
        (4, json.dumps({"message": json.dumps({"channelID": 1.5, "userID": 1}), "timestamp": 1})),
        (5, json.dumps({"message": json.dumps({"channelID": 1, "userID": 1}), "timestamp": "x"})),
        (6, None),
        (7, json.dumps({"message": "[1, 2]", "timestamp": 5})),
    ]
    raw = spark.createDataFrame(rows, "record_id bigint, value string")
    out = {r.record_id: r for r in C.decode_clicks(raw).collect()}
    assert out[1].error is None and out[1].channel_id == 5 and out[1].user_id == 9 and out[1]["count"] == 2
    assert out[1].city is None and out[1].country == "中国"
    assert out[1].event_time == utc(2024, 1, 1).replace(tzinfo=None)
    assert all(out[i].error is not None and out[i].channel_id is None for i in (2, 3, 4, 5, 6, 7))
    rejects = C.click_rejects(raw).collect()
    assert sorted(r.record_id for r in rejects) == [2, 3, 4, 5, 6, 7]
    widened = C.widen_clicks(C.valid_clicks(C.decode_clicks(raw))).collect()[0]
    assert (widened.address, widened.hour, widened.day, widened.month) == ("中国", "2024010108", "20240101", "202401")


def test_cdc_delete_then_partial_update_and_bad_messages(spark):
    def msg(offset, event, cols):
        return json.dumps({"logFileName": "binlog.000001", "logFileOffset": offset, "dbName": "d",
                           "tableName": "t", "eventType": event, "timestamp": 1,
                           "columnValueList": [{"columnName": n, "columnValue": v, "isValid": ok}
                                               for n, v, ok in cols]})
    rows = [msg(1, "INSERT", [("id", "1", True), ("a", "x", True), ("b", "y", True)]),
            msg(2, "UPDATE", [("id", "1", False), ("a", "x2", True), ("b", "other", False)]),
            msg(3, "DELETE", [("id", "1", False), ("a", "x2", False), ("b", "y", False)]),
            msg(4, "UPDATE", [("id", "1", False), ("a", "x2", False), ("b", "z", True)]),
            msg(5, "INSERT", []), msg(6, "TRUNCATE", [("id", "1", True)]), "not json"]
    raw = spark.createDataFrame([(r,) for r in rows * 2], "value string")  # every message twice
    ops = K.cell_operations(K.accepted_changes(K.decode_changes(raw)))
    replica = K.apply_operations(ops).collect()
    assert [(r.table_name, r.row_key, r.cells) for r in replica] == [("mysql.d.t", "1", {"b": "z"})]
    reasons = sorted(r.reason for r in K.rejected_changes(raw).collect())
    assert reasons == ["empty_columns"] * 2 + ["malformed"] * 2 + ["unknown_event_type"] * 2


def test_overspeed_truncates_seconds_and_needs_a_limit(spark):
    readings = spark.createDataFrame(
        [("d", "A", 0.0, 0), ("d", "A", 200.0, 10_000), ("d", "B", 700.0, 20_000),
         ("d", "A", 1000.0, 30_900), ("d", "A", 1010.0, 31_000), ("e", None, 5.0, 0)],
        "driver_id string, city_code string, total_mileage double, ms bigint"
    ).select("driver_id", "city_code", "total_mileage", F.timestamp_millis("ms").alias("event_time"))
    limits = spark.createDataFrame([(1, 0, 0, "A", 20.0)],
                                   "update_id bigint, position int, ms bigint, city_code string, speed_limit double"
                                   ).select("update_id", "position", F.timestamp_millis("ms").alias("effective_at"),
                                            "city_code", "speed_limit")
    with_limits = T.speed_limit_asof(readings, limits)
    # A tiny bucket puts every reading in its own bucket, exercising the carry-over path.
    for bucket in (T.DEFAULT_BUCKET_MS, 1_000):
        alerts = T.overspeed_alerts(with_limits, bucket_ms=bucket).collect()
        assert [(a.speed, a.speed_limit) for a in alerts] == [(30.0, 20.0)]


def test_asof_prefers_later_update_at_same_instant(spark):
    visits = spark.createDataFrame([("u", "p", 100), ("u", "p", 99), ("v", "p", 100), ("w", "p", 100)],
                                   "uid string, page_id string, ms bigint").select(
        "uid", "page_id", F.timestamp_millis("ms").alias("event_time"))
    raw = spark.createDataFrame([(1, 100, "u=1"), (2, 100, "u = 0"), (3, 100, " v=1 "), (4, 50, "w=1=1"),
                                 (5, 50, "=1"), (6, 50, None)], "update_id bigint, received_ms bigint, value string")
    updates = R.decode_flag_updates(raw)
    assert sorted((r.key, r.flag) for r in updates.collect()) == [("u", "0"), ("u", "1"), ("v", "1")]
    passed = R.flag_filter_asof(visits, updates).collect()
    assert [(r.uid, r.result) for r in passed] == [("v", "v被处理了")]


def test_order_amounts_and_times(spark):
    cells = [("1", {"payAmount": " 12.50 ", "createTime": "2024-02-29 23:59:59.0", "payMethod": "card"}),
             ("2", {"payAmount": "1,024.00", "createTime": "2024/02/30 10:00:00"}),
             ("3", {"payAmount": "N/A", "createTime": "2024-02-30 10:00:00", "activityNum": " 3 "}),
             ("4", {"payAmount": "-0.00", "createTime": "2024-03-01 00:00:00"})]
    replica = spark.createDataFrame(cells, "row_key string, cells map<string,string>")
    wide = {r.row_key: r for r in O.widen_orders(O.decode_orders(replica)).collect()}
    assert str(wide["1"].pay_amount) == "12.50" and wide["1"].day == "2024-02-29"
    assert wide["2"].pay_amount is None and wide["2"].create_time is None
    assert wide["3"].create_time is None and wide["3"].activity_num == 3
    totals = {(r.grain, r.period): (r.pay_amount, r.order_count) for r in
              O.order_totals(O.widen_orders(O.decode_orders(replica))).collect()}
    assert totals[("year", "2024")][1] == 2 and str(totals[("year", "2024")][0]) == "12.50"


def test_ad_time_formats_and_aliases(spark):
    lines = [  # made-up ad lines in both producers' spellings
        json.dumps({"message": json.dumps({"user_id": 5, "timestamp": "2020-04-12T05:21:08.427+0800",
                                           "ad_compaign": "c", "click_user_id": " ", "t_id": "7"})}),
        json.dumps({"message": json.dumps({"userId": "u", "timeStamp": "2020-04-12T05:21:08:427CST",
                                           "ad_sources": "s", "click_user_id": "u"})}),
        json.dumps({"message": json.dumps({"userId": "u", "timeStamp": "yesterday"})}),
        "", "{broken",
    ]
    raw = spark.createDataFrame([(v,) for v in lines], "value string")
    ads = A.ad_click_flag(A.accepted_ads(A.decode_ads(raw))).collect()
    assert len(ads) == 2
    assert ads[0].event_time == ads[1].event_time == dt.datetime(2020, 4, 11, 21, 21, 8, 427000)
    assert (ads[0].user_id, ads[0].ad_campaign, ads[0].click_user_id, ads[0].click_cnt, ads[0].t_id) == \
        ("5", "c", None, 0, 7)
    assert (ads[1].ad_source, ads[1].click_cnt) == ("s", 1)
    assert A.ad_rejects(raw).count() == 3
    wide = A.widen_ad_log(A.normalize_ad_log(raw)).collect()
    assert [w.year_month_day for w in wide] == ["2020-04-12", "2020-04-12", None]


def test_asof_carries_updates_across_buckets_past_later_records(spark):
    from shopflow.operators.rules import asof_lookup

    # Bucket 1 ends with a record after its update; bucket 2 holds only a record.
    records = spark.createDataFrame([("k", 10), ("k", 90), ("k", 180), ("k", 250), ("j", 5)],
                                    "key string, ms bigint").select("key", F.timestamp_millis("ms").alias("t"))
    updates = spark.createDataFrame([("k", 1, 20, "a"), ("k", 2, 20, "b"), ("k", 3, 150, "c")],
                                    "key string, id bigint, ms bigint, v string").select(
        "key", "id", F.timestamp_millis("ms").alias("at"), "v")
    got = sorted((r.key, r.t, r.v) for r in asof_lookup(records, updates, "key", "t", "key", "at",
                                                        ["at", "id"], ["v"], bucket_ms=100).collect())
    assert [g[2] for g in got] == [None, None, "b", "c", "c"]
