"""Vehicle telemetry: odometer and mileage decoding, city speed limits, overspeed alerts, mileage windows.

Speed is the odometer difference to the driver's previous reading over the
whole seconds between them. The previous reading comes from a bucketed
``lag``: a window inside each (driver, time bucket), plus the last reading of
the driver's previous non-empty bucket for a bucket's first row. A driver
that sends a third of all readings is spread over its buckets instead of one
window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.json import evaluate_once, json_list, json_struct, number_value, string_value
from shopflow.operators.clicks import MAX_EPOCH_MS
from shopflow.operators.rules import asof_lookup, strip_space

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DEFAULT_BUCKET_MS = 3_600_000


def _finite_double(text: Column, pattern: str) -> Column:
    v = F.when(text.rlike(pattern), text.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def _epoch_time(ms: Column) -> Column:
    return F.when(ms.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(ms))


def decode_odometer(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """``driver_id, city_code, total_mileage, event_time`` from JSON odometer uploads."""
    fields = ["driverId", "cityCode", "totalMileage", "timestamp"]
    stage = raw.select(json_struct(value_col, fields, ("driverId",), ("timestamp",)).alias("_m"))
    m = F.col("_m")
    driver = string_value(m["driverId"])
    mileage = _finite_double(m["totalMileage"], _NUMBER)
    ts = _epoch_time(m["timestamp"])
    ok = (F.coalesce(driver, F.lit("")) != "") & mileage.isNotNull() & ts.isNotNull()
    decoded = evaluate_once(stage, ok.alias("_ok"), driver.alias("driver_id"),
                            m["cityCode"].alias("city_code"), mileage.alias("total_mileage"),
                            ts.alias("event_time"))
    return decoded.where(F.col("_ok")).drop("_ok")


def decode_mileage(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """``driver_id, current_mileage, event_time`` from ``driver,mileage,timestamp`` lines."""
    parts = F.split(F.col(value_col), ",", -1)
    driver, mileage_text, ts_text = (strip_space(F.get(parts, i)) for i in range(3))
    mileage = _finite_double(mileage_text, _DECIMAL)
    ts = _epoch_time(F.when(ts_text.rlike(r"^[+-]?[0-9]+$"), ts_text.try_cast("bigint")))
    ok = (F.size(parts) == 3) & (driver != "") & mileage.isNotNull() & ts.isNotNull()
    return raw.where(F.coalesce(ok, F.lit(False))).select(
        driver.alias("driver_id"), mileage.alias("current_mileage"), ts.alias("event_time"))


def decode_speed_limits(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per well-formed element of each update's JSON array of city limits."""
    elems = json_list(value_col)
    stage = raw.select("update_id", F.timestamp_millis("received_ms").alias("effective_at"),
                       F.posexplode(elems).alias("position", "_e"))
    fields = ("cityCode", "speedLimit")
    stage = stage.withColumn("_e", json_struct("_e", fields, fields))
    e = F.col("_e")
    city, limit = string_value(e["cityCode"]), number_value(e["speedLimit"])
    decoded = evaluate_once(stage, (city.isNotNull() & limit.isNotNull()).alias("_ok"),
                            F.col("update_id"), F.col("position").cast("int").alias("position"),
                            F.col("effective_at"), city.alias("city_code"), limit.alias("speed_limit"))
    return decoded.where(F.col("_ok")).drop("_ok")


def speed_limit_asof(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Each reading with its city's limit in force at its event time; null without one."""
    return asof_lookup(readings, limits, "city_code", "event_time", "city_code", "effective_at",
                       ["effective_at", "update_id", "position"], ["speed_limit"])


def previous_in_order(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str],
                      time_col: str = "event_time", bucket_ms: int = DEFAULT_BUCKET_MS,
                      prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for ``carry`` columns: the previous row of the same ``key`` in ``order``.

    ``order`` must start with ``time_col``. Rows are bucketed by time so that
    no window holds more than one (key, bucket); a bucket's first row takes the
    last row of the key's previous non-empty bucket.
    """
    fields = list(dict.fromkeys([*order, *carry]))
    b = df.withColumn("_b", F.floor(F.unix_millis(F.col(time_col)) / F.lit(bucket_ms)))
    w = Window.partitionBy(key, "_b").orderBy(*[F.col(c) for c in order])
    row = F.struct(*[F.col(c) for c in fields])
    inside = b.withColumn("_prev", F.lag(row).over(w))
    last = b.groupBy(key, "_b").agg(F.max(row).alias("_last"))
    w_b = Window.partitionBy(key).orderBy("_b")
    carried = last.select(key, "_b", F.lag("_last").over(w_b).alias("_carry"))
    joined = inside.join(carried, [key, "_b"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return joined.select(*df.columns, *[prev[c].alias(f"{prefix}{c}") for c in carry])


def overspeed_alerts(with_limits: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Readings whose speed since the driver's previous reading is strictly above their limit.

    Seconds are whole seconds of the time difference, truncated; zero seconds or
    no previous reading give no speed and no alert, yet the reading still serves
    as the next one's previous.
    """
    prev = previous_in_order(with_limits, "driver_id", ["event_time", "total_mileage"],
                             ["event_time", "total_mileage"], bucket_ms=bucket_ms)
    return alerts_after_previous(prev)


def alerts_after_previous(readings: DataFrame, *keep: str) -> DataFrame:
    """Alerts of readings that carry their limit and ``prev_event_time``, ``prev_total_mileage``."""
    diff_ms = F.unix_millis("event_time") - F.unix_millis("prev_event_time")
    seconds = F.floor(diff_ms / F.lit(1000)).cast("bigint")
    speed = F.try_divide(F.col("total_mileage") - F.col("prev_total_mileage"),
                         F.when(seconds != 0, seconds).cast("double"))
    alerts = readings.withColumn("speed", speed).where(
        F.col("speed").isNotNull() & F.col("speed_limit").isNotNull() & (F.col("speed") > F.col("speed_limit")))
    return alerts.select("driver_id", "event_time", "city_code", "speed", "speed_limit", *keep)


def mileage_windows(readings: DataFrame, size: str = "5 seconds", time_col: str = "event_time") -> DataFrame:
    """Mileage sum and reading count per driver over tumbling windows of ``time_col``."""
    out = readings.groupBy("driver_id", F.window(time_col, size).alias("w")).agg(
        F.sum("current_mileage").alias("mileage"), F.count(F.lit(1)).alias("readings"))
    return out.select("driver_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "mileage", "readings")
