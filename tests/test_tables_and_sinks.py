"""Keyed-table operators and the file forms of the message readers and writers.

All rows here are made up for the tests.
"""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from shopflow.operators import tables as TB
from shopflow.sources import sinks
from shopflow.sources.tables import read_message_stream
from shopflow.streaming.runner import run_available


def test_upsert_keeps_untouched_rows_and_columns(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, n int, s string")
    updates = spark.createDataFrame([("b", 20), ("c", 30)], "k string, n int")
    got = sorted(tuple(r) for r in TB.keyed_upsert(target, updates, ["k"]).collect())
    assert got == [("a", 1, "x"), ("b", 20, "y"), ("c", 30, None)]


def test_delete_by_key_ignores_absent_keys(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, n int")
    keys = spark.createDataFrame([("b",), ("zzz",), ("b",), (None,)], "k string")
    assert [tuple(r) for r in TB.keyed_delete(target, keys, ["k"]).collect()] == [("a", 1)]


def test_latest_value_and_counter_accumulation(spark):
    updates = spark.createDataFrame([("p", 3, 1), ("p", 5, 2), ("q", 1, 1), ("p", 4, 3)],
                                    "key string, uv int, batch int")
    latest = {r.key: r.uv for r in TB.latest_value_table(updates, ["key"], "uv", ["batch"]).collect()}
    assert latest == {"p": 4, "q": 1}
    totals = spark.createDataFrame([("p", 10)], "key string, pv bigint")
    deltas = spark.createDataFrame([("p", 1), ("q", 2)], "key string, pv bigint")
    summed = {r.key: r.pv for r in TB.accumulate_counters(totals, deltas, ["key"], ["pv"]).collect()}
    assert summed == {"p": 11, "q": 2}


def test_replayed_batch_overwrites_itself(spark):
    root = tempfile.mkdtemp(prefix="batches-", dir="/tmp")
    one = spark.createDataFrame([("p", 1)], "key string, pv bigint")
    TB.write_batch(one, root, 0)
    TB.write_batch(one, root, 1)
    TB.write_batch(one, root, 1)
    assert TB.read_batches(spark, root, one.schema).groupBy().sum("pv").first()[0] == 2
    assert TB.read_batches(spark, f"{root}/missing", one.schema).count() == 0


def test_key_range_scan_pushes_bounds_and_drops_null_cells(spark):
    table = spark.createDataFrame([("1", {"a": "x", "b": None}), ("2", {"a": "y"}), ("3", {"c": "中"})],
                                  "row_key string, cells map<string,string>")
    path = tempfile.mkdtemp(prefix="keyed-", dir="/tmp") + "/t"
    table.write.parquet(path)
    scanned = TB.scan_keyed_table(spark.read.parquet(path), start="1", stop="3")
    assert "PushedFilters: [IsNotNull(row_key), GreaterThanOrEqual(row_key,1), LessThan(row_key,3)]" in \
        scanned._jdf.queryExecution().executedPlan().toString()
    got = {r.row_key: json.loads(r.json) for r in scanned.collect()}
    assert got == {"1": {"a": "x"}, "2": {"a": "y"}}


def test_message_round_trip_through_files(spark):
    root = tempfile.mkdtemp(prefix="topic-", dir="/tmp")
    rows = spark.createDataFrame([(1, "a", None), (2, "中文", 2.5)], "id int, text string, x double")
    sinks.write_message_batch(rows, "text", {}, path=f"{root}/batch")
    back = spark.read.schema(rows.schema).json(f"{root}/batch")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in rows.collect())
    stream = read_message_stream(spark, "text", {}, path=f"{root}/batch")
    query = sinks.write_message_stream(stream.select(F.get_json_object("value", "$.text").alias("text")),
                                       "text", {}, f"{root}/checkpoint", path=f"{root}/stream",
                                       trigger={"availableNow": True})
    query.awaitTermination()
    texts = sorted(json.loads(r.value)["text"] for r in spark.read.text(f"{root}/stream").collect())
    assert texts == ["a", "中文"]


def test_csv_keeps_blank_text_apart_from_null(spark):
    root = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    rows = spark.createDataFrame([("", None, " padded "), ("x", "y", "z")], "a string, b string, c string")
    sinks.write_csv(rows, root)
    back = sinks.read_csv(spark, root, rows.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in rows.collect())


def test_run_available_stops_after_the_input(spark):
    root = tempfile.mkdtemp(prefix="avail-", dir="/tmp")
    spark.createDataFrame([(1,), (2,)], "n int").write.parquet(f"{root}/in")
    stream = spark.readStream.schema("n int").parquet(f"{root}/in")
    seen = []
    run_available(stream, f"{root}/ckpt", handler=lambda batch, batch_id: seen.append(batch.count()))
    assert sum(seen) == 2
