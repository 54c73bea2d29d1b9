"""Change stream -> replica tables.

Each micro-batch's cell operations (tombstones included) are appended to an
operation log under ``batch_id=N``; a replayed batch overwrites its own folder.
After each run the log is compacted (:func:`compact_operations`): a run reads the
last compacted log and the batches since. Replicas are its fold
(:func:`apply_operations`), which is idempotent, so neither a replay nor a
restart can revive a deleted row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators import cdc as K
from shopflow.operators.tables import read_batches, write_batch
from shopflow.session import work_path
from shopflow.sources.tables import stream_table, write_partitioned
from shopflow.streaming.runner import run_available


def write_change_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    """Write a decoded batch's rejects and cell operations (by table) for ``batch_id``."""
    batch.persist()
    try:
        write_batch(batch.where(F.col("reason").isNotNull()).select("value", "reason"),
                    f"{root}/cdc_rejects", batch_id)
        ops = K.cell_operations(K.accepted_changes(batch.drop("value")))
        write_batch(ops, f"{root}/cell_ops", batch_id, partition_by=["table_name"])
    finally:
        batch.unpersist()


def compact_replicas(spark: SparkSession, root: str) -> DataFrame:
    """Fold new batches into the compacted operation log and store its replica rows by table.

    The compacted log that covers all batches up to N lies under ``batch_id=N``.
    """
    schema = T.StructType([T.StructField(n, T.LongType() if n == "log_file_offset" else T.StringType())
                           for n in ["op", "table_name", "row_key", "column_name", "column_value",
                                     "log_file_name", "log_file_offset"]])
    batches = read_batches(spark, f"{root}/cell_ops", schema)
    compacted = read_batches(spark, f"{root}/compacted_ops", schema)
    newest, done = (df.agg(F.max("batch_id")).first()[0] for df in (batches, compacted))
    if newest is not None and (done is None or done < newest):
        since = batches if done is None else batches.where(F.col("batch_id") > done).unionByName(
            compacted.where(F.col("batch_id") == done))
        write_batch(K.compact_operations(since.drop("batch_id")), f"{root}/compacted_ops", newest)
        compacted, done = read_batches(spark, f"{root}/compacted_ops", schema), newest
    # Without any operation there is no compacted log, and the replica is empty.
    replica = K.apply_operations(compacted.where(F.col("batch_id") == done).drop("batch_id"))
    return write_partitioned(replica, work_path(spark, "replicas"), ["table_name"])


def cdc_replica_sync_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream change messages into replica tables with last-write-wins cells and deletes."""
    root = root or work_path(spark, "cdc_sync")
    decoded = K.decode_changes(stream_table(spark, data_dir, "change_log"), passthrough=("value",))
    run_available(decoded, f"{root}/checkpoint",
                  handler=lambda batch, batch_id: write_change_batch(batch, root, batch_id))
    return compact_replicas(spark, root).select("table_name", "row_key", "cells")
