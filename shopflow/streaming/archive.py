"""Archive of a raw click topic by day, resumed where each partition stopped.

A run writes its records, and then the offset that each partition goes on from.
Writing the offsets completes the run: records without them are those of a run
that died, and the next one replaces them. So no record is lost or kept twice,
however unevenly the partitions progress.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators.clicks import decode_clicks
from shopflow.operators.tables import read_batches, write_batch
from shopflow.functions.periods import CLICK_GRAINS, period

_RECORDS = T.StructType([T.StructField("topic_partition", T.IntegerType()), T.StructField("topic_offset", T.LongType()),
                         T.StructField("value", T.StringType()), T.StructField("day", T.StringType())])
_OFFSETS = T.StructType([T.StructField("topic_partition", T.IntegerType()), T.StructField("next_offset", T.LongType())])


def _finished(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """The next offsets after every finished run, and the number of the last one (-1: none)."""
    offsets = read_batches(spark, f"{root}/next_offsets", _OFFSETS)
    last = offsets.agg(F.max("batch_id")).first()[0]
    return offsets, -1 if last is None else last


def next_offsets(spark: SparkSession, root: str) -> DataFrame:
    """``topic_partition`` and the ``next_offset`` to read, one row for each partition archived so far."""
    offsets, last = _finished(spark, root)
    return offsets.where(F.col("batch_id") == last).drop("batch_id")


def starting_offsets(spark: SparkSession, root: str, topic: str) -> str:
    """The stored offsets as the ``startingOffsets`` option of a Kafka reader; ``earliest`` before the first run.

    A partition that is new to the topic isn't named; it is read from its start.
    """
    offsets = {str(row.topic_partition): row.next_offset for row in next_offsets(spark, root).collect()}
    return json.dumps({topic: offsets}) if offsets else "earliest"


def archive_records(records: DataFrame, root: str) -> None:
    """Add to the archive in ``root`` what it lacks of ``records`` (``topic_partition``, ``topic_offset``, ``value``).

    A partition's records before its stored offset are archived already and left
    out; one that is new to the archive is taken whole. Every record is kept with
    its value unchanged, undecodable ones under a null ``day``. One run at a time.
    """
    spark = records.sparkSession
    _, last = _finished(spark, root)
    done = next_offsets(spark, root)
    # One row for each partition of the topic.
    new = records.join(F.broadcast(done), "topic_partition", "left").where(
        F.col("next_offset").isNull() | (F.col("topic_offset") >= F.col("next_offset")))
    decoded = decode_clicks(new, id_col="topic_offset", passthrough=("topic_partition", "value"))
    write_batch(decoded.select("topic_partition", F.col("record_id").alias("topic_offset"), "value",
                               period(F.col("event_time"), CLICK_GRAINS["day"]).alias("day")),
                f"{root}/records", last + 1, partition_by=["day"])
    written = read_batches(spark, f"{root}/records", _RECORDS).where(F.col("batch_id") == last + 1)
    reached = written.select("topic_partition", (F.col("topic_offset") + 1).alias("next_offset")).unionByName(done)
    write_batch(reached.groupBy("topic_partition").agg(F.max("next_offset").alias("next_offset")).coalesce(1),
                f"{root}/next_offsets", last + 1)


def archived_records(spark: SparkSession, root: str) -> DataFrame:
    """All records of finished runs, with their ``day`` (UTC+8) as a partition column."""
    _, last = _finished(spark, root)
    return read_batches(spark, f"{root}/records", _RECORDS).where(F.col("batch_id") <= last).select(*_RECORDS.names)


def archive_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number of archived records and their offsets per topic partition and day."""
    return archived_records(spark, root).groupBy("topic_partition", "day").agg(
        F.count(F.lit(1)).alias("records"), F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"))
