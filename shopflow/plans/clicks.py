"""Click jobs: decoding, visit flags, channel metrics and the visit history.

Flow: ``click_log`` -> :func:`decode_clicks` -> valid clicks -> ``widen``, then
either :func:`channel_metrics_from_clicks` (metrics at hour, day and month
grain from clicks combined per user, channel and hour) or :func:`visit_flags`
(per-click flags) for jobs that need every click.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.clicks import click_rejects, decode_clicks, valid_clicks, widen_clicks
from shopflow.operators.metrics import (
    channel_hot as _channel_hot, channel_metric, channel_metrics_from_clicks, expand_click_grains as _expand,
    orders_by_last_channel, retention_cohorts, top_channels, window_deltas_from_clicks,
)
from shopflow.operators.orders import decode_orders
from shopflow.operators.tables import accumulate_counters, read_batches, write_batch
from shopflow.operators.visits import (
    FLAG_COLUMNS, upsert_visit_history, user_visit_history as _history, visit_flags as _flags,
)
from shopflow.session import work_path
from shopflow.sources.tables import read_table

# Cut between a "stored" earlier run and a later incremental run.
RESUME_CUT = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _cut() -> F.Column:
    return F.lit(RESUME_CUT).cast("timestamp")


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid decoded clicks of ``click_log``."""
    return valid_clicks(decode_clicks(read_table(spark, data_dir, "click_log")))


def _kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a folder of this run and return the stored table, for steps that read it several times."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def flagged_clicks(valid: DataFrame, address_parts: tuple[str, ...] = ("country", "city")) -> DataFrame:
    """Valid clicks, widened, with their visit flags (event-time order)."""
    return _flags(widen_clicks(valid, address_parts))


def decode_click_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click record decoded, undecodable ones marked with ``error``."""
    return decode_clicks(read_table(spark, data_dir, "click_log"))


def click_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine undecodable click records into their own table and return it."""
    rejects = click_rejects(read_table(spark, data_dir, "click_log"))
    path = work_path(spark, "click_rejects")
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def widen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid clicks with a compact address and their hour, day and month periods."""
    return widen_clicks(clicks(spark, data_dir)).select(
        "record_id", "event_time", "count", "channel_id", "user_id", "address", "network",
        "browser_type", "source", "hour", "day", "month")


def visit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """First visit of a user to a channel, and first in each hour, day and month."""
    return _flags(clicks(spark, data_dir)).select(
        "record_id", "user_id", "channel_id", "event_time", *FLAG_COLUMNS)


def expand_click_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flagged click as three rows, one per grain, with that grain's flag."""
    return _expand(_flags(clicks(spark, data_dir))).select(
        "record_id", "grain", "period", "channel_id", "user_id", "count", "is_new",
        "is_period_new")


def channel_metrics(spark: SparkSession, data_dir: str, dims: tuple[str, ...] = (), kind: str = "users",
                    address_parts: tuple[str, ...] = ("country", "city")) -> DataFrame:
    """PV, UV, new and returning counts per channel, ``dims``, grain and period."""
    return channel_metrics_from_clicks(widen_clicks(clicks(spark, data_dir), address_parts), dims, kind)


def channel_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and unique visitors per channel by hour, day and month."""
    return channel_metrics(spark, data_dir).select("channel_id", "grain", "period", "pv", "uv")


def channel_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and returning users per channel by hour, day and month."""
    return channel_metrics(spark, data_dir).select("channel_id", "grain", "period", "new_count", "old_count")


def channel_freshness_by_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and repeat visits (not users) per channel by hour, day and month."""
    return channel_metrics(spark, data_dir, kind="visits").select(
        "channel_id", "grain", "period", "new_count", "old_count")


def _by_dim(spark: SparkSession, data_dir: str, dim: str) -> DataFrame:
    out = channel_metrics(spark, data_dir, (dim,))
    return out.select("channel_id", dim, "grain", "period", "pv", "uv", "new_count", "old_count")


def channel_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel traffic and new versus returning users by country+city address."""
    return _by_dim(spark, data_dir, "address")


def channel_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel traffic and new versus returning users by network carrier."""
    return _by_dim(spark, data_dir, "network")


def channel_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel traffic and new versus returning users by browser."""
    return _by_dim(spark, data_dir, "browser_type")


def channel_source_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """A channel metric defined through the extension point: split by referrer source."""
    return _by_dim(spark, data_dir, "source")


def channel_area_by_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits by three-part address (country, province, city), new versus repeat visits."""
    out = channel_metrics(spark, data_dir, ("address",), "visits", ("country", "province", "city"))
    return out.select("channel_id", "address", "grain", "period", "pv", "uv", "new_count",
                      "old_count")


def channel_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time visits per channel."""
    return _channel_hot(clicks(spark, data_dir))


def hot_channels_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten channels with the most all-time visits, ranked."""
    return top_channels(_channel_hot(clicks(spark, data_dir)), 10)


def channel_window_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-channel visit deltas over 3-second tumbling event-time windows."""
    return window_deltas_from_clicks(clicks(spark, data_dir), "3 seconds")


def channel_counters_accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored PV/UV totals plus a later run's deltas, written so a replay adds nothing.

    The earlier run's totals are batch 0 and the later run's deltas batch 1,
    each written to its own ``batch_id`` folder; the delta batch is written
    twice to show that a replay overwrites instead of adding. The decoded and
    the flagged clicks are stored, so that no batch repeats these steps.
    """
    keys, measures = ["channel_id", "grain", "period"], ["pv", "uv"]
    valid = _kept(clicks(spark, data_dir).select(
        "record_id", "user_id", "channel_id", "event_time", "count", "country", "city"), "valid_clicks")
    flagged = _kept(flagged_clicks(valid).select("channel_id", "event_time", "count", *FLAG_COLUMNS), "flagged_clicks")
    # Flags come from all clicks; each run's deltas are the metric over its own clicks.
    stored = channel_metric(flagged.where(F.col("event_time") < _cut())).select(*keys, *measures)
    deltas = channel_metric(flagged.where(F.col("event_time") >= _cut())).select(*keys, *measures)
    root = work_path(spark, "channel_pv_uv_batches")
    write_batch(stored, root, 0)
    write_batch(deltas, root, 1)
    write_batch(deltas, root, 1)  # a replayed batch replaces its own folder
    totals = accumulate_counters(None, read_batches(spark, root), keys, measures)
    return totals.select(*keys, *measures)


def channel_metrics_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """A later run's PV, UV, new and returning users added to an earlier run's stored totals.

    The later run reads no earlier click: it knows past visits only from the
    stored history. Each run's measures lie in a ``batch_id`` folder of their
    own, so repeating a run replaces its share instead of adding it again.
    """
    keys, measures = ["channel_id", "grain", "period"], ["pv", "uv", "new_count", "old_count"]
    root = work_path(spark, "channel_metric_runs")
    before, after = _split_history(spark, data_dir)
    write_batch(_history(before), f"{root}/history", 0)
    write_batch(channel_metrics_from_clicks(before).select(*keys, *measures), f"{root}/metrics", 0)

    stored = spark.read.parquet(f"{root}/history/batch_id=0")
    write_batch(channel_metrics_from_clicks(after, history=stored).select(*keys, *measures), f"{root}/metrics", 1)
    write_batch(upsert_visit_history(stored, _history(after)), f"{root}/history", 1)
    write_batch(accumulate_counters(None, read_batches(spark, f"{root}/metrics"), keys, measures), f"{root}/totals", 1)
    return spark.read.parquet(f"{root}/totals/batch_id=1")


def channel_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, how many of the users first seen in a month come back in each later month."""
    return retention_cohorts(clicks(spark, data_dir))


def channel_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and paid amount per day and channel that the buyer visited last before ordering."""
    orders = decode_orders(read_table(spark, data_dir, "order_replica")).where(F.col("create_time").isNotNull())
    return orders_by_last_channel(orders, clicks(spark, data_dir))


def user_visit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last visit time and visit count per user and channel."""
    return _history(clicks(spark, data_dir))


def _split_history(spark: SparkSession, data_dir: str):
    valid = clicks(spark, data_dir)
    before = valid.where(F.col("event_time") < _cut())
    after = valid.where(F.col("event_time") >= _cut())
    return before, after


def user_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the later run's history into the stored one and write it as the new stored table."""
    before, after = _split_history(spark, data_dir)
    stored_path = work_path(spark, "user_history")
    _history(before).write.parquet(stored_path)
    merged = upsert_visit_history(spark.read.parquet(stored_path), _history(after))
    new_path = work_path(spark, "user_history")
    merged.write.parquet(new_path)
    return spark.read.parquet(new_path)


def keyed_lookup_last_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each later click with the stored last-visit time of its user and channel."""
    from shopflow.operators.tables import keyed_lookup

    before, after = _split_history(spark, data_dir)
    looked = keyed_lookup(after, _history(before), ["user_id", "channel_id"], ["last_visited_time"])
    return looked.select("record_id", "user_id", "channel_id", "last_visited_time")


def visit_flags_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the later run's clicks seeded only by the earlier run's history."""
    before, after = _split_history(spark, data_dir)
    flagged = _flags(after, history=_history(before))
    return flagged.select("record_id", "user_id", "channel_id", "event_time", *FLAG_COLUMNS)
