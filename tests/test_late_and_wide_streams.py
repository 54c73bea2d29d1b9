"""Micro-batches that a stream's usual data lacks: readings hours late, and a user with very many channels."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from shopflow.operators import telemetry as TM
from shopflow.streaming import clicks, telemetry


def test_readings_hours_late_decide_their_neighbours_again(spark, tmp_path):
    data, root = str(tmp_path / "data"), str(tmp_path / "job")
    limits = spark.createDataFrame([(1, 0, '[{"cityCode": "c", "speedLimit": 20}]')],
                                   "update_id long, received_ms long, value string")
    limits.write.parquet(f"{data}/speed_limit_log.parquet")
    start = dt.datetime(2024, 1, 1)
    reading = lambda hours, metres: ("d", "c", float(metres), start + dt.timedelta(hours=hours))
    batches = [[reading(0, 0), reading(1, 50_000)], [reading(3, 1_000_000)], [reading(0.5, 49_000)],
               [reading(2, 60_000), reading(2.9, 990_000)]]
    schema = "driver_id string, city_code string, total_mileage double, event_time timestamp"
    for folder in ("odometer", "again"):
        for i, rows in enumerate([*batches, *batches[-1:]] if folder == "again" else batches):
            telemetry.decide_batch(spark.createDataFrame(rows, schema), spark, data, f"{root}/{folder}", min(i, 3))
        stored = spark.read.parquet(f"{root}/{folder}/alerts")
        latest = spark.read.parquet(f"{root}/{folder}/decisions").groupBy("driver_id", "bucket").agg(
            F.max("batch_id").alias("batch_id"))
        found = stored.join(latest, ["driver_id", "bucket", "batch_id"]).select("driver_id", "event_time", "speed")
        whole = spark.createDataFrame([row for rows in batches for row in rows], schema)
        expected = TM.overspeed_alerts(TM.speed_limit_asof(whole, TM.decode_speed_limits(limits))).select(*found.columns)
        assert expected.count() == 3 and sorted(found.collect()) == sorted(expected.collect())


def test_flags_of_a_user_with_twelve_thousand_channels(spark, tmp_path):
    times = F.timestamp_seconds(F.lit(1_704_067_200) + F.col("id") % 2 * 40_000)
    visits = lambda first: spark.range(24_000).select(
        (F.col("id") + first).alias("record_id"), F.lit(1).cast("long").alias("user_id"),
        (F.col("id") / 2).cast("long").alias("channel_id"), times.alias("event_time"))
    sums = [F.sum(name) for name in clicks.FLAG_COLUMNS]
    counts = [tuple(clicks.flag_batch(visits(24_000 * i), str(tmp_path), i).agg(*sums).first()) for i in (0, 1)]
    # The second visit falls on the same UTC+8 day of the month, eleven hours later; the next batch brings nothing new.
    assert counts == [(12_000, 24_000, 12_000, 12_000), (0, 0, 0, 0)]


def test_only_clicks_of_closed_windows_are_dropped(spark, tmp_path):
    # Seconds of the clicks in three files that arrive one after another, made up for the test.
    start = 1_704_067_200
    for i, seconds in enumerate([[0, 10], [8.5], [1, 30]]):
        rows = [(10 * i + at, json.dumps({"message": '{"channelID": 1, "userID": 2}', "timestamp": int((start + s) * 1000)}))
                for at, s in enumerate(seconds)]
        spark.createDataFrame(rows, "record_id long, value string").coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/click_log.parquet")
    counts = clicks.late_window_counts(spark, str(tmp_path), max_files_per_trigger=1)
    # The second file closes the windows that end by second 8, two before the latest click. So the click of
    # second 8.5 still counts, but that of second 1 comes too late.
    windows = counts.select((F.unix_seconds("window_start") - start).alias("second"), "clicks").collect()
    assert sorted(map(tuple, windows)) == [(0, 1), (6, 1), (9, 1)]
