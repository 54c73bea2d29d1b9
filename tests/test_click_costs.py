"""Click jobs sort the rows of a task once and decode each record once."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from shopflow.operators.metrics import channel_metrics_from_clicks
from shopflow.operators.visits import first_visit_keys, hour_minimums, user_visit_history, with_first_keys
from shopflow.plans import clicks as C
from shopflow.streaming import clicks as SK

# Made up for the test: user, channel, hours since 2024-02-29 20:00 UTC, address, source.
CLICKS = [(1, 7, 0, "a", "x"), (1, 7, 1, "b", "x"), (1, 7, 30, "a", "y"), (2, 7, 2, "a", "y"), (2, 8, 900, None, None)]


@pytest.fixture
def made_up_clicks(spark):
    rows = [(i, *c) for i, c in enumerate(CLICKS)]
    return spark.createDataFrame(rows, "record_id long, user_id long, channel_id long, h long, address string, source string").select(
        "*", F.lit(1).alias("count"), F.timestamp_seconds(F.lit(1709236800) + F.col("h") * 3600).alias("event_time"))


def sorts(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Sort [")


def test_visit_flags_sort_once(made_up_clicks):
    history = user_visit_history(made_up_clicks.where("h < 1"))
    for stored in (None, history):
        assert sorts(first_visit_keys(hour_minimums(made_up_clicks, stored))) == 1


def test_first_visits_are_not_merged_into_few_tasks(spark, made_up_clicks):
    found = with_first_keys(hour_minimums(made_up_clicks), ("day", "month"))
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1


@pytest.mark.parametrize("dim", ["address", "source"])
def test_split_metrics_sort_once(made_up_clicks, dim):
    out = channel_metrics_from_clicks(made_up_clicks, (dim,))
    assert sorts(out) == 1
    months = {(r.channel_id, r[dim], r.period): (r.pv, r.uv, r.new_count, r.old_count)
              for r in out.where("grain = 'month'").collect()}
    assert months == MONTHS[dim]


# PV, UV, new and returning users; the month begins at 16:00 UTC, before the first click.
MONTHS = {
    "address": {(7, "a", "202403"): (3, 2, 2, 0), (7, "b", "202403"): (1, 0, 0, 0), (8, None, "202404"): (1, 1, 1, 0)},
    "source": {(7, "x", "202403"): (2, 1, 1, 0), (7, "y", "202403"): (2, 1, 1, 0), (8, None, "202404"): (1, 1, 1, 0)},
}


LINES = [(i, json.dumps({"count": 1, "timestamp": (1709236800 + h * 3600) * 1000,
                         "message": json.dumps({"userID": user, "channelID": channel})}))
         for i, (user, channel, h, _, _) in enumerate(CLICKS)]


def counting(spark, table):
    """``table`` and a counter of how often one of its values is read."""
    read = spark.sparkContext.accumulator(0)

    def counted(value):
        read.add(1)
        return value

    return table.withColumn("value", F.udf(counted, "string").asNondeterministic()("value")), read


def test_counters_decode_each_record_once(spark, monkeypatch):
    table, decoded = counting(spark, spark.createDataFrame(LINES, "record_id long, value string"))
    monkeypatch.setattr(C, "read_table", lambda *_: table)
    totals = C.channel_counters_accumulate(spark, "")
    months = {(r.channel_id, r.period): (r.pv, r.uv) for r in totals.where("grain = 'month'").collect()}
    assert months == {(7, "202403"): (4, 2), (8, "202404"): (1, 1)}
    assert decoded.value == len(CLICKS)


def test_metrics_stream_decodes_each_record_once(spark, monkeypatch, tmp_path):
    # Undecodable records, made up for the test.
    broken = [(100, "no JSON"), (101, None), (102, '{"message": "{}"}')]
    spark.createDataFrame(LINES + broken, "record_id long, value string").write.parquet(f"{tmp_path}/click_log.parquet")
    table, decoded = counting(spark, SK.stream_table(spark, str(tmp_path), "click_log"))
    monkeypatch.setattr(SK, "stream_table", lambda *_: table)
    totals = SK.click_channel_metrics_job(spark, "", root=f"{tmp_path}/job")
    months = {(r.channel_id, r.period): (r.pv, r.uv) for r in totals.where("grain = 'month'").collect()}
    assert months == {(7, "202403"): (4, 2), (8, "202404"): (1, 1)}
    rejects = spark.read.parquet(f"{tmp_path}/job/tables/click_rejects")
    assert sorted((r.record_id, r.value, r.error) for r in rejects.collect()) == [
        (100, "no JSON", "envelope is not a JSON object"), (101, None, "envelope is not a JSON object"),
        (102, '{"message": "{}"}', "timestamp is missing or not an integer")]
    assert decoded.value == len(LINES + broken)
