"""Telemetry streams: overspeed alerts, mileage windows, the product sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators import telemetry as TM
from shopflow.operators.tables import read_batches, write_batch
from shopflow.session import work_path
from shopflow.sources.tables import read_table, stream_table
from shopflow.streaming.runner import run_available
from shopflow.streaming.time import with_event_time

_READING = "driver_id string, city_code string, total_mileage double, event_time timestamp, bucket long"
_LAST = "driver_id string, bucket long, last struct<event_time: timestamp, total_mileage: double>"
_ALERT = "driver_id string, event_time timestamp, city_code string, speed double, speed_limit double, bucket long"
_BUCKET = ["driver_id", "bucket"]


def decide_batch(batch: DataFrame, spark: SparkSession, data_dir: str, root: str, batch_id: int) -> None:
    """Store one micro-batch of readings and decide again whatever it can have changed.

    Readings are kept by driver and hour, with the last reading of each hour as
    state. A new reading, however late, changes its own hour and the first
    reading of the driver's next hour that has any; only these hours are
    decided, against the limits known by now. All tables are written under the
    batch id, so a replayed batch replaces its own rows.
    """
    def stored(name: str, schema: str) -> DataFrame:
        return read_batches(spark, f"{root}/{name}", T.StructType.fromDDL(schema)).where(F.col("batch_id") <= batch_id)

    hour = F.floor(F.unix_millis("event_time") / F.lit(TM.DEFAULT_BUCKET_MS)).cast("long")
    reading = F.struct("event_time", "total_mileage")
    write_batch(batch.withColumn("bucket", hour), f"{root}/readings", batch_id)
    arrived = read_batches(spark, f"{root}/readings", T.StructType.fromDDL(_READING)).where(F.col("batch_id") == batch_id)
    write_batch(arrived.groupBy(*_BUCKET).agg(F.max(reading).alias("last")), f"{root}/last_readings", batch_id)
    by_hour = Window.partitionBy("driver_id").orderBy("bucket")
    changed = (stored("last_readings", _LAST).groupBy(*_BUCKET)
               .agg(F.max("last").alias("last"), F.max("batch_id").alias("newest"))
               .select(*_BUCKET, F.lag("last").over(by_hour).alias("carried"),
                       F.greatest("newest", F.lag("newest").over(by_hour)).alias("newest"))
               .where(F.col("newest") == batch_id).drop("newest"))
    write_batch(changed.select(*_BUCKET), f"{root}/decisions", batch_id)
    inside = Window.partitionBy(*_BUCKET).orderBy("event_time", "total_mileage")
    previous = F.coalesce(F.lag(reading).over(inside), F.col("carried"))
    readings = (stored("readings", _READING).drop("batch_id").join(changed, _BUCKET).withColumn("_previous", previous)
                .select("driver_id", "city_code", "total_mileage", "event_time", "bucket",
                        F.col("_previous.event_time").alias("prev_event_time"),
                        F.col("_previous.total_mileage").alias("prev_total_mileage")))
    limits = TM.decode_speed_limits(read_table(spark, data_dir, "speed_limit_log"))
    write_batch(TM.alerts_after_previous(TM.speed_limit_asof(readings, limits), "bucket"), f"{root}/alerts", batch_id)


def overspeed_alert_job(spark: SparkSession, data_dir: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream odometer uploads against changing city limits and write overspeed alerts.

    The result is the same in whatever order and batches the readings arrive.
    Every batch decides the hours it touches anew; the latest decision about a
    driver's hour holds, so a restart or replay neither loses nor repeats alerts.
    """
    root = root or work_path(spark, "overspeed")
    readings = TM.decode_odometer(stream_table(spark, data_dir, "odometer_log", max_files_per_trigger))
    run_available(readings, f"{root}/checkpoint",
                  handler=lambda batch, batch_id: decide_batch(batch, spark, data_dir, root, batch_id))
    latest = read_batches(spark, f"{root}/decisions", T.StructType.fromDDL("driver_id string, bucket long")).groupBy(
        *_BUCKET).agg(F.max("batch_id").alias("batch_id"))
    alerts = read_batches(spark, f"{root}/alerts", T.StructType.fromDDL(_ALERT))
    return alerts.join(latest, [*_BUCKET, "batch_id"]).select(
        "driver_id", "event_time", "city_code", "speed", "speed_limit")


def _mileage_window_job(spark: SparkSession, data_dir: str, name: str, time_col: str | None,
                        root: str | None, lateness: str | None = None) -> DataFrame:
    root = root or work_path(spark, name)
    lines = TM.decode_mileage(stream_table(spark, data_dir, "mileage_log"))
    if time_col is None:
        lines = lines.withColumn("arrival_time", F.current_timestamp())
        time_col = "arrival_time"
    if lateness is not None:
        # Bounds window state: lines later than this behind the newest are dropped.
        lines = with_event_time(lines, time_col, lateness)
    windows = TM.mileage_windows(lines, "5 seconds", time_col)
    run_available(windows, f"{root}/checkpoint", output_mode="update",
                  handler=lambda batch, batch_id: write_batch(batch, f"{root}/windows", batch_id))
    updates = read_batches(spark, f"{root}/windows", windows.schema)
    latest = updates.groupBy("driver_id", "window_start").agg(
        F.max_by(F.struct("window_end", "mileage", "readings"), F.col("batch_id")).alias("_v"))
    return latest.select("driver_id", "window_start", "_v.window_end", "_v.mileage", "_v.readings")


def mileage_window_job(spark: SparkSession, data_dir: str, root: str | None = None,
                       lateness: str | None = None) -> DataFrame:
    """Sum each driver's mileage over 5-second windows of the lines' own time, emitted in update mode.

    Without ``lateness`` every late line still counts in its own window, so the
    state keeps every window; a long-running deployment passes a lateness
    bound (for example ``"1 day"``) to let Spark drop windows that can no
    longer change.
    """
    return _mileage_window_job(spark, data_dir, "mileage_windows", "event_time", root, lateness)


def mileage_window_arrival_time(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Sum each driver's mileage over 5-second windows of arrival (processing) time."""
    return _mileage_window_job(spark, data_dir, "mileage_windows_arrival", None, root)


PRODUCT_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("brand", T.StringType()),
                               T.StructField("price", T.IntegerType())])


def product_table_sink_job(spark: SparkSession, data_dir: str, url: str | None = None,
                           table: str = "product", properties: dict[str, str] | None = None) -> DataFrame:
    """Append product rows to a relational table over JDBC; returns the rows handed to the writer.

    With ``url`` the rows are appended and the target table is read back;
    without one nothing is written and the prepared rows are returned.
    """
    from shopflow.sources.sinks import write_jdbc

    rows = read_table(spark, data_dir, "product_rows").select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in PRODUCT_SCHEMA.fields])
    if url is None:
        return rows
    write_jdbc(rows, url, table, properties)
    return spark.read.jdbc(url, table, properties=properties or {}).select("name", "brand", "price")

