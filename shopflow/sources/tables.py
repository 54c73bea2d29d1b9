"""Batch and streaming readers of the raw input tables.

Each raw table is a Parquet file or folder named ``<name>.parquet`` inside a
data folder. Topics (click, ad and change streams) are stored as their text
``value``; the same readers serve a Kafka topic in production through
:func:`read_message_stream`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Schemas of the raw tables, so streaming readers never infer.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "click_log": T.StructType([T.StructField("record_id", T.LongType()),
                               T.StructField("value", T.StringType())]),
    "ad_log": T.StructType([T.StructField("value", T.StringType())]),
    "ad_user_history": T.StructType([T.StructField("user_id", T.StringType()),
                                     T.StructField("last_visited_ms", T.LongType())]),
    "change_log": T.StructType([T.StructField("value", T.StringType())]),
    "page_visit_log": T.StructType([T.StructField("value", T.StringType())]),
    "flag_log": T.StructType([T.StructField("update_id", T.LongType()),
                              T.StructField("received_ms", T.LongType()),
                              T.StructField("value", T.StringType())]),
    "speed_limit_log": T.StructType([T.StructField("update_id", T.LongType()),
                                     T.StructField("received_ms", T.LongType()),
                                     T.StructField("value", T.StringType())]),
    "odometer_log": T.StructType([T.StructField("value", T.StringType())]),
    "mileage_log": T.StructType([T.StructField("value", T.StringType())]),
    "product_rows": T.StructType([T.StructField("name", T.StringType()),
                                  T.StructField("brand", T.StringType()),
                                  T.StructField("price", T.IntegerType())]),
}


# Splits hold 128 MB by default, so fewer of them are a small table on any cluster.
SMALL_SPLITS = 8


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Batch scan of one raw table; Catalyst prunes columns and pushes filters into it.

    Raw topics are decoded row by row, which is CPU-bound. When a table
    arrives in fewer than ``SMALL_SPLITS`` splits (about 1 GB at most),
    ``spread`` deals its rows round-robin over the cores first. A larger table
    is never shuffled here.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < min(cores, SMALL_SPLITS):
            df = df.repartition(cores)
    return df


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on whatever file system it lies."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isFile()


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one raw table.

    A table may be a single file or a folder of files; new files dropped into a
    folder are picked up by later micro-batches.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(RAW_SCHEMAS[name]) if name in RAW_SCHEMAS else spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        # A file source needs a folder: stream the parent, restricted to this file.
        folder, _, file = path.rpartition("/")
        return reader.option("pathGlobFilter", file).parquet(folder or ".")
    if name not in RAW_SCHEMAS:
        reader = reader.schema(spark.read.parquet(path).schema)
    return reader.parquet(path)


def read_message_stream(spark: SparkSession, fmt: str, options: dict[str, str],
                        path: str | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Subscribe to a stream of text messages as a ``value STRING`` column.

    ``fmt="kafka"`` reads a topic (options ``kafka.bootstrap.servers``,
    ``subscribe``, ``startingOffsets``); any file format (``text``, ``parquet``,
    ``json``) reads a folder of message files with the same output schema.
    """
    from pyspark.sql import functions as F

    reader = spark.readStream.format(fmt).options(**options)
    if fmt == "kafka":
        df = reader.load()
        return df.select(F.col("value").cast("string").alias("value"),
                         # Offsets repeat across partitions; together they are unique and grow in each one.
                         (F.col("offset") * F.lit(1 << 16) + F.col("partition")).alias("record_id"), "topic", "partition")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan of a line-delimited log: one ``value`` row per line."""
    return spark.read.text(path)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` partitioned by ``partition_by`` and return the stored table.

    The stored table is read back with the written schema, so partition values
    keep their type (``day`` stays text) instead of being re-inferred.
    """
    df.write.mode(mode).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
