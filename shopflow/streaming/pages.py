"""Page-visit streams: running distinct visitors, and the config-driven visit filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import pages as P
from shopflow.operators import rules as R
from shopflow.operators.tables import latest_value_table, read_batches, write_batch
from shopflow.session import work_path
from shopflow.sources.tables import read_table, stream_table
from shopflow.streaming.runner import run_available


def page_uv_stream(visits: DataFrame) -> DataFrame:
    """Running distinct visitors per (date, page) on a stream, for update mode.

    ``dropDuplicates`` keeps each (date, page, uid) once in state, so repeated
    and late lines add nothing for a visitor already counted.
    """
    return (visits.dropDuplicates(["date", "page_id", "uid"])
            .groupBy("date", "page_id").agg(F.count(F.lit(1)).alias("uv")))


def page_uv_running_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream page visits and keep the latest running UV per (date, page) in a latest-value store."""
    root = root or work_path(spark, "page_uv")
    visits = P.decode_page_visits(stream_table(spark, data_dir, "page_visit_log"))
    counts = page_uv_stream(visits)
    run_available(counts, f"{root}/checkpoint", output_mode="update",
                  handler=lambda batch, batch_id: write_batch(batch, f"{root}/uv_updates", batch_id))
    updates = read_batches(spark, f"{root}/uv_updates", counts.schema)
    return latest_value_table(updates, ["date", "page_id"], "uv", ["batch_id"]).select("date", "page_id", "uv")


def filter_visit_batch(batch: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """Check one micro-batch against the config as it stands now (re-read every batch)."""
    updates = R.decode_flag_updates(read_table(spark, data_dir, "flag_log"))
    return R.flag_filter_asof(batch, updates, "uid", "event_time").select(
        "uid", "page_id", "event_time", "result")


def flag_filter_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream page visits and pass those whose uid's flag in force at the visit time is 1.

    The config table is read again for each micro-batch, so new updates apply
    without a restart; the as-of rule makes the answer independent of when an
    update arrived relative to the visits.
    """
    root = root or work_path(spark, "flag_filter")
    visits = P.decode_page_visits(stream_table(spark, data_dir, "page_visit_log"))
    run_available(visits, f"{root}/checkpoint",
                  handler=lambda batch, batch_id: write_batch(
                      filter_visit_batch(batch, spark, data_dir), f"{root}/passed", batch_id))
    schema = visits.select("uid", "page_id", "event_time", F.lit("").alias("result")).schema
    return read_batches(spark, f"{root}/passed", schema).select("uid", "page_id", "event_time", "result")
