"""Writers: message topics (Kafka or files), CSV, JSON lines and relational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_messages(df: DataFrame) -> DataFrame:
    """Each row as one JSON object in a ``value`` column (null fields omitted)."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))


def write_message_batch(df: DataFrame, fmt: str, options: dict[str, str], path: str | None = None) -> None:
    """Publish a bounded frame as JSON messages: ``fmt="kafka"`` to a topic, ``"text"`` to a folder.

    Kafka writes use no message key and ask for acknowledgement from all replicas.
    """
    msgs = as_messages(df)
    if fmt == "kafka":
        msgs.write.format("kafka").option("kafka.acks", "all").options(**options).save()
    else:
        msgs.write.mode("append").format(fmt).options(**options).save(path)


def write_message_stream(df: DataFrame, fmt: str, options: dict[str, str], checkpoint: str,
                         path: str | None = None, trigger: dict | None = None):
    """Publish a streaming frame as JSON messages; returns the started query."""
    writer = as_messages(df).writeStream.format(fmt).options(**options).option(
        "checkpointLocation", checkpoint)
    if path is not None:
        writer = writer.option("path", path)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# Headerless CSV that keeps text exactly: white space, line breaks, backslashes and doubled quotes.
CSV_OPTIONS = {"header": "false", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "escape": '"', "multiLine": "true", "lineSep": "\n"}


def write_csv(df: DataFrame, path: str) -> None:
    """Headerless CSV, columns in frame order; empty text is quoted, nulls are left bare."""
    df.write.mode("append").options(**CSV_OPTIONS).csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Append one JSON object per line to a folder; earlier lines stay."""
    df.write.mode("append").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               num_partitions: int | None = None) -> None:
    """Append rows to a relational table over JDBC.

    Each Spark partition opens its own connection and inserts in batches, so
    ``num_partitions`` caps the number of concurrent connections to the database.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.mode("append").jdbc(url, table, properties=properties or {})


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless CSV written by :func:`write_csv`, keeping empty text apart from null.

    The writer quotes empty text (``""``) and leaves nulls bare; a null marker
    that never occurs makes the reader return ``""`` for the former and null
    for the latter.
    """
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("nullValue", "\u0001").csv(path)
