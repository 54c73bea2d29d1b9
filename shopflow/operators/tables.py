"""Keyed-table operations: lookup, upsert, delete, counter accumulation, latest value, scan.

Stored tables are plain Parquet. Every write goes to a new folder or to a
folder named after a batch id that a replay overwrites, so re-running a batch
never double counts; readers fold the folders with the functions here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def keyed_lookup(df: DataFrame, table: DataFrame, keys: Sequence[str],
                 columns: Sequence[str]) -> DataFrame:
    """Left equi-lookup of ``columns`` from ``table`` (one row per key) for every row of ``df``.

    A miss gives null. Rows of ``df`` are never dropped or repeated as long as
    ``table`` has unique keys. Adaptive execution broadcasts a small table and
    splits skewed keys of ``df`` when the table is large.
    """
    right = table.select(*keys, *columns)
    return df.join(right, list(keys), "left")


def keyed_upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Set the columns present in ``updates`` on matching rows, inserting new keys.

    Columns the update leaves null keep their stored value; rows the update does
    not touch survive unchanged.
    """
    cols = [c for c in target.columns if c not in keys]
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in cols])
    u = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") if c in updates.columns
                                else F.lit(None).alias(f"_u_{c}") for c in cols])
    merged = t.join(u, list(keys), "full_outer")
    return merged.select(*keys, *[F.coalesce(F.col(f"_u_{c}"), F.col(f"_t_{c}")).alias(c)
                                  for c in cols])


def keyed_delete(target: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove whole rows by key; absent keys are a no-op and a null key matches a null key."""
    gone = keys_df.select(*[F.col(k).alias(f"_gone_{k}") for k in keys]).distinct()
    return target.join(gone, [F.col(k).eqNullSafe(F.col(f"_gone_{k}")) for k in keys], "left_anti")


def accumulate_counters(totals: DataFrame | None, deltas: DataFrame, keys: Sequence[str],
                        measures: Sequence[str]) -> DataFrame:
    """Stored totals plus new deltas per key; a missing side counts as zero."""
    both = deltas if totals is None else totals.select(*keys, *measures).unionByName(
        deltas.select(*keys, *measures))
    return both.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> str:
    """Write one batch to ``root/batch_id=N``, replacing an earlier attempt of the same batch."""
    path = f"{root.rstrip('/')}/batch_id={int(batch_id)}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All batches written under ``root``, with ``batch_id`` as a column.

    With ``schema`` (the written columns) the read needs no inference, so a
    folder whose batches were all empty -- or that no batch reached yet --
    reads as an empty table instead of failing.
    """
    from pyspark.sql import types as T

    if schema is None:
        return spark.read.parquet(root)
    full = T.StructType([f for f in schema.fields if f.name != "batch_id"]
                        + [T.StructField("batch_id", T.IntegerType())])
    try:
        return spark.read.schema(full).parquet(root)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


def latest_value_table(updates: DataFrame, keys: Sequence[str], value: str,
                       order: Sequence[str]) -> DataFrame:
    """The last value written per key, by ``order`` (a key-value store's SET)."""
    ordering: Column = F.struct(*[F.col(c) for c in order])
    return updates.groupBy(*keys).agg(F.max_by(F.col(value), ordering).alias(value))


def scan_keyed_table(table: DataFrame, start: str | None = None, stop: str | None = None,
                     key: str = "row_key", cells: str = "cells") -> DataFrame:
    """Emit each row as its key and a JSON object of its non-null cells, for keys in ``[start, stop)``.

    The key bounds are plain filters, so they reach the Parquet scan as pushed
    predicates and prune row groups.
    """
    df = table
    if start is not None:
        df = df.where(F.col(key) >= F.lit(start))
    if stop is not None:
        df = df.where(F.col(key) < F.lit(stop))
    non_null = F.map_filter(F.col(cells), lambda k, v: v.isNotNull())
    return df.select(F.col(key).alias("row_key"), F.to_json(non_null).alias("json"))
