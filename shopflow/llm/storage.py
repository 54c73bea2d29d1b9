"""Stored intermediate tables, size-checked broadcasts, and texts of a batch taken a few at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and return the stored table.

    Later steps read the files instead of repeating the work, also after an
    executor is lost.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark a stored table of a few short columns for broadcast if it has at most ``max_rows`` rows.

    A larger table is returned as it is, and Spark joins it by a shuffle.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, spread: Column, share: int = 1000) -> DataFrame:
    """``rows`` with the columns of the row of ``groups`` that has their ``key``; neither side holds null keys.

    ``groups`` is a stored table with one row per key; its column ``size`` says how
    many rows each has. A group that holds more than one in ``share`` of all rows is
    dealt by ``spread`` over several tasks. There are fewer than ``share`` of them, so
    the list of them can always be broadcast.
    """
    most = max((groups.agg(F.sum(size)).first()[0] or 0) // share, 1)
    parts = F.ceil(F.col(size) / most).cast("int")
    large = groups.where(F.col(size) > most).select(key, parts.alias("_parts"))
    dealt = rows.join(F.broadcast(large), key, "left").withColumn(
        "_part", F.pmod(F.xxhash64(spread), F.coalesce("_parts", F.lit(1))).cast("int")).drop("_parts")
    copies = groups.withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.join(copies, [key, "_part"]).drop("_part")


def few_at_a_time(column: pa.Array, rows: int = 500) -> Iterator:
    """The values of ``column`` in order, of which only ``rows`` are Python objects at once."""
    return (value for start in range(0, len(column), rows) for value in column.slice(start, rows).to_pylist())
