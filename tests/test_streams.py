"""Streaming jobs over several micro-batches, across a restart and a replayed batch.

The raw topic is replayed into a folder in arrival order, half before the
first run and half before the second run from the same checkpoint; the final
tables must equal the arrival-order statement over the whole table.
"""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopflow.plans import click_sql, order_sql, page_sql
from shopflow.sources.tables import read_table
from shopflow.streaming import cdc as SC
from shopflow.streaming import clicks as SK
from shopflow.streaming import pages as SP
from oracle import assert_same
from replay import replay_in_order


def _stage_half(spark, src_dir, dst_dir, name, order_col, first_half, batches=2):
    df = read_table(spark, src_dir, name, spread=False)
    cut = df.approxQuantile(order_col, [0.5], 0.0)[0]
    part = df.where(F.col(order_col) <= cut) if first_half else df.where(F.col(order_col) > cut)
    replay_in_order(part, order_col, f"{dst_dir}/{name}.parquet", batches)


def _with_row_order(spark, src_dir, dst_dir, name):
    """Copy a table that has no arrival id, adding one from its file order."""
    df = read_table(spark, src_dir, name, spread=False).withColumn("_seq", F.monotonically_increasing_id())
    df.write.parquet(f"{dst_dir}/with_seq/{name}.parquet")
    return f"{dst_dir}/with_seq"


def _forget_last_commit(checkpoint: str) -> None:
    """Make the next run replay its last micro-batch, as after a crash before the commit."""
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="streams-", dir="/tmp")


def test_click_metrics_survive_restart_and_replay(spark, sf_dir, scratch):
    data, root = f"{scratch}/data", f"{scratch}/job"
    _stage_half(spark, sf_dir, data, "click_log", "record_id", True)
    SK.click_channel_metrics_job(spark, data, max_files_per_trigger=1, root=root)
    _stage_half(spark, sf_dir, data, "click_log", "record_id", False)
    SK.click_channel_metrics_job(spark, data, max_files_per_trigger=1, root=root)
    _forget_last_commit(f"{root}/checkpoints/metrics")
    totals = SK.click_channel_metrics_job(spark, data, max_files_per_trigger=1, root=root)
    batches = spark.read.parquet(f"{root}/tables/channel_pv_uv").select("batch_id").distinct().count()
    assert batches == 4
    assert_same(totals, sf_dir, click_sql.CLICK_CHANNEL_METRICS_JOB_SQL)


def test_visit_flags_stream_across_restart(spark, sf_dir, scratch):
    data, root = f"{scratch}/data", f"{scratch}/job"
    _stage_half(spark, sf_dir, data, "click_log", "record_id", True, batches=3)
    SK.visit_flags_stream(spark, data, root=root)
    _stage_half(spark, sf_dir, data, "click_log", "record_id", False, batches=3)
    flags = SK.visit_flags_stream(spark, data, root=root)
    assert_same(flags, sf_dir, click_sql.VISIT_FLAGS_STREAM_SQL)


def test_replica_sync_restart_and_replay_change_nothing(spark, sf_dir, scratch):
    data = _with_row_order(spark, sf_dir, scratch, "change_log")
    staged, root = f"{scratch}/data", f"{scratch}/job"
    for first in (True, False):
        _stage_half(spark, data, staged, "change_log", "_seq", first)
        replica = SC.cdc_replica_sync_job(spark, staged, root=root)
    _forget_last_commit(f"{root}/checkpoint")
    replica = SC.cdc_replica_sync_job(spark, staged, root=root)
    assert_same(replica, sf_dir, order_sql.CDC_REPLICA_SYNC_JOB_SQL)


def test_page_uv_restart_does_not_double_count(spark, sf_dir, scratch):
    data = _with_row_order(spark, sf_dir, scratch, "page_visit_log")
    staged, root = f"{scratch}/data", f"{scratch}/job"
    for first in (True, False):
        _stage_half(spark, data, staged, "page_visit_log", "_seq", first)
        uv = SP.page_uv_running_job(spark, staged, root=root)
    _forget_last_commit(f"{root}/checkpoint")
    uv = SP.page_uv_running_job(spark, staged, root=root)
    assert_same(uv, sf_dir, page_sql.PAGE_UV_RUNNING_JOB_SQL)


def test_flag_filter_stream_over_batches(spark, sf_dir, scratch):
    data = _with_row_order(spark, sf_dir, scratch, "page_visit_log")
    staged, root = f"{scratch}/data", f"{scratch}/job"
    flag_log = read_table(spark, sf_dir, "flag_log", spread=False)
    flag_log.write.parquet(f"{staged}/flag_log.parquet")
    for first in (True, False):
        _stage_half(spark, data, staged, "page_visit_log", "_seq", first)
        passed = SP.flag_filter_job(spark, staged, root=root)
    assert_same(passed, sf_dir, page_sql.FLAG_FILTER_JOB_SQL)


def test_overspeed_alerts_with_readings_out_of_order_across_batches(spark, sf_dir, scratch):
    from shopflow.streaming import telemetry as ST

    data = _with_row_order(spark, sf_dir, scratch, "odometer_log")
    staged, root = f"{scratch}/data", f"{scratch}/job"
    read_table(spark, sf_dir, "speed_limit_log", spread=False).write.parquet(f"{staged}/speed_limit_log.parquet")
    # Arrival order is file order, with about 1% of readings late; four micro-batches per run.
    for first in (True, False):
        _stage_half(spark, data, staged, "odometer_log", "_seq", first, batches=4)
        alerts = ST.overspeed_alert_job(spark, staged, root=root, max_files_per_trigger=1)
    _forget_last_commit(f"{root}/checkpoint")
    alerts = ST.overspeed_alert_job(spark, staged, root=root, max_files_per_trigger=1)
    assert spark.read.parquet(f"{root}/decisions").select("batch_id").distinct().count() == 8
    assert_same(alerts, sf_dir, page_sql.OVERSPEED_ALERTS_SQL)


def test_a_table_streams_from_a_uri_as_from_a_path(spark, tiny_dir):
    by_path, by_uri = (SP.page_uv_running_job(spark, folder) for folder in (tiny_dir, f"file://{tiny_dir}"))
    assert sorted(by_path.collect()) == sorted(by_uri.collect()) != []
