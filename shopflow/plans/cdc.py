"""Change-capture jobs: binlog to messages, messages to cell operations and replicas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import cdc as K
from shopflow.operators import history as H
from shopflow.operators import orders as O
from shopflow.operators.tables import keyed_delete
from shopflow.session import work_path
from shopflow.sources.tables import read_table, write_partitioned

# Changes before this instant are an earlier run's; later ones arrive as a new batch.
RUN_CUT = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def binlog_change_capture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One change row per changed binlog row; also publishes each as a JSON message."""
    changes = K.binlog_to_changes(read_table(spark, data_dir, "binlog_entries"))
    root = work_path(spark, "change_messages")
    changes.write.parquet(f"{root}/changes")
    written = spark.read.parquet(f"{root}/changes")
    K.changes_to_messages(written).write.text(f"{root}/messages")
    return written


def cdc_decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable change messages: target table, row key and column list."""
    return K.accepted_changes(K.decode_changes(read_table(spark, data_dir, "change_log")))


def cdc_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unusable change messages with a fixed reason into their own table."""
    rejects = K.rejected_changes(read_table(spark, data_dir, "change_log"))
    path = work_path(spark, "cdc_rejects")
    rejects.write.parquet(path)
    return spark.read.parquet(path)


def cdc_cell_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """PUT and DELETE cell operations with their log positions."""
    return K.cell_operations(cdc_decode_messages(spark, data_dir))


def replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replica tables built from the whole change log (batch form of the sync job)."""
    return K.apply_operations(cdc_cell_operations(spark, data_dir))


def replica_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each replicated row with its time of validity, to read the replicas as of any time."""
    changes, root = cdc_decode_messages(spark, data_dir), work_path(spark, "row_history")
    changes.write.parquet(f"{root}/changes")
    changes = spark.read.schema(changes.schema).parquet(f"{root}/changes")
    names = H.column_names(changes)
    versions = H.versions_in_spans(changes, names)
    versions.write.parquet(f"{root}/versions")
    return H.row_history(spark.read.schema(versions.schema).parquet(f"{root}/versions"), names)


def changelog_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the orders table from the change log, then total it by payment method."""
    root = work_path(spark, "changelog_orders")
    stored = write_partitioned(replica(spark, data_dir), f"{root}/replica", ["table_name"])
    orders = (stored
              .where(F.col("table_name") == "mysql.shop.orders").select("row_key", "cells"))
    totals = O.order_totals(O.widen_orders(O.decode_orders(orders)), ["pay_method"])
    totals.write.parquet(f"{root}/analysis_payment")
    return spark.read.parquet(f"{root}/analysis_payment")


def binlog_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """From decoded binlog entries to payment-method totals, through the published messages.

    The binlog is turned into change messages exactly as they are published,
    the messages are decoded again as a consumer would, and the replicated
    orders table is totalled by payment method, day, month and year.
    """
    changes = K.binlog_to_changes(read_table(spark, data_dir, "binlog_entries"))
    root = work_path(spark, "binlog_orders")
    K.changes_to_messages(changes).write.text(f"{root}/messages")
    decoded = K.accepted_changes(K.decode_changes(spark.read.text(f"{root}/messages")))
    stored = write_partitioned(K.apply_operations(K.cell_operations(decoded)), f"{root}/replica", ["table_name"])
    orders = stored.where(F.col("table_name") == "mysql.shop.orders").select("row_key", "cells")
    return O.order_totals(O.widen_orders(O.decode_orders(orders)), ["pay_method"])


def _before_cut() -> Column:
    """Whether a change belongs to the earlier run; one without a time does not."""
    return F.coalesce(F.col("execute_time") < int(RUN_CUT.timestamp() * 1000), F.lit(False))


def cdc_replica_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replica tables from a compacted operation log plus one new batch.

    The earlier run leaves only its compacted log. The later run folds in the new
    changes and the earlier INSERTs once more, as a restarted publisher re-sends
    them, and stores the log that the next run starts from.
    """
    changes, root = cdc_decode_messages(spark, data_dir), work_path(spark, "compacted_ops")
    K.compact_operations(K.cell_operations(changes.where(_before_cut()))).write.parquet(f"{root}/earlier")
    batch = K.cell_operations(changes.where(~_before_cut() | (F.col("event_type") == "INSERT")))
    K.compact_operations(spark.read.parquet(f"{root}/earlier").unionByName(batch)).write.parquet(f"{root}/later")
    return K.apply_operations(spark.read.parquet(f"{root}/later"))


def replica_delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored replica tables without the rows that were deleted at the source since."""
    changes, root = cdc_decode_messages(spark, data_dir), work_path(spark, "replica_deletes")
    stored = write_partitioned(K.apply_operations(K.cell_operations(changes.where(_before_cut()))),
                               f"{root}/before", ["table_name"])
    deleted = changes.where((F.col("event_type") == "DELETE") & F.col("execute_time").isNotNull() & ~_before_cut())
    kept = keyed_delete(stored, deleted.select(F.col("target_table").alias("table_name"), "row_key"),
                        ["table_name", "row_key"])
    return write_partitioned(kept, f"{root}/after", ["table_name"]).select("table_name", "row_key", "cells")
