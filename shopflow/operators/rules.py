"""Config-driven rules: key=flag updates, the latest flag per key, and as-of lookups.

Config changes over time. A record is decided by the update *in force at its
event time*: the greatest effective time not after it, ties broken by the
later update. :func:`asof_lookup` interleaves records and updates per key and
time bucket, so the lookup needs neither a window over a whole key nor a
comparison of every record with every update of its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The label appended to a record that passes the filter ("was processed").
PROCESSED_SUFFIX = "被处理了"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (any kind, not only blanks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def decode_flag_updates(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """``update_id, effective_at, key, flag`` from ``key=flag`` lines with exactly one ``=``."""
    parts = F.split(F.col(value_col), "=", -1)
    key, flag = strip_space(F.get(parts, 0)), strip_space(F.get(parts, 1))
    ok = (F.size(parts) == 2) & (key != "") & (flag != "")
    return raw.where(F.coalesce(ok, F.lit(False))).select(
        "update_id", F.timestamp_millis("received_ms").alias("effective_at"),
        key.alias("key"), flag.alias("flag"))


def latest_flags(updates: DataFrame) -> DataFrame:
    """The last update per key by ``(effective_at, update_id)``."""
    return updates.groupBy("key").agg(
        F.max_by("flag", F.struct("effective_at", "update_id")).alias("flag"))


def flag_filter(records: DataFrame, updates: DataFrame, record_key: str = "uid",
                enabled: str = "1") -> DataFrame:
    """Keep records whose key's latest flag is ``enabled``; unknown keys drop; label survivors."""
    on = latest_flags(updates).where(F.col("flag") == enabled).select(F.col("key").alias(record_key))
    kept = records.join(on, record_key, "left_semi")
    return kept.withColumn("result", F.concat(F.col(record_key), F.lit(PROCESSED_SUFFIX)))


DEFAULT_BUCKET_MS = 86_400_000


def asof_lookup(records: DataFrame, updates: DataFrame, record_key: str, record_time: str,
                update_key: str, update_time: str, order: Sequence[str], values: Sequence[str],
                bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Attach ``values`` of the update in force for each record's key at its time; null before any.

    ``order`` sorts one key's updates (first the effective time, then
    tie-breakers); an update at the record's very instant counts. Records are
    neither dropped nor repeated.

    Records and updates are interleaved per (key, time bucket), and a running
    "last update" inside the bucket answers most records; a record whose bucket
    holds no earlier update takes the last update of the key's earlier buckets,
    found by a window over one summary row per (key, bucket). No window ever
    holds more than one bucket of one key, so neither a hot key among records
    nor one among updates lands whole in a single task, and no record is ever
    compared with all updates of its key.
    """
    tiebreak = [c for c in order if c != update_time]
    value = F.struct(*[F.col(v) for v in values])
    bucket = F.floor(F.unix_millis(F.col("_t")) / F.lit(bucket_ms))
    rec_cols = records.columns
    recs = records.select(*[F.col(c) for c in rec_cols], F.col(record_key).alias("_key"),
                          F.col(record_time).alias("_t"), F.lit(1).alias("_kind"),
                          *[F.lit(None).cast(updates.schema[c].dataType).alias(f"_o_{c}") for c in tiebreak],
                          F.lit(None).cast(updates.select(value.alias("v")).schema["v"].dataType).alias("_v"))
    upds = updates.select(*[F.lit(None).cast(records.schema[c].dataType).alias(c) for c in rec_cols],
                          F.col(update_key).alias("_key"), F.col(update_time).alias("_t"), F.lit(0).alias("_kind"),
                          *[F.col(c).alias(f"_o_{c}") for c in tiebreak], value.alias("_v"))
    both = recs.unionByName(upds).where(F.col("_key").isNotNull() | (F.col("_kind") == 1)).withColumn("_b", bucket)
    ordering = [F.col("_t"), F.col("_kind"), *[F.col(f"_o_{c}") for c in tiebreak]]
    inside = Window.partitionBy("_key", "_b").orderBy(*ordering).rowsBetween(Window.unboundedPreceding, 0)
    running = both.withColumn("_in", F.last("_v", ignorenulls=True).over(inside))

    # One summary row per (key, bucket): the bucket's last update, if any; then
    # each bucket carries the last update of the key's earlier buckets.
    is_update = F.col("_kind") == 0
    last_in_bucket = F.max_by(F.when(is_update, F.col("_v")), F.when(is_update, F.struct(*ordering)))
    summary = both.groupBy("_key", "_b").agg(last_in_bucket.alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select("_key", "_b", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))

    looked = running.where(F.col("_kind") == 1).join(carried, ["_key", "_b"], "left")
    found = F.coalesce(F.col("_in"), F.col("_carry"))
    return looked.select(*[F.col(c) for c in rec_cols], *[found[v].alias(v) for v in values])


def flag_filter_asof(records: DataFrame, updates: DataFrame, record_key: str = "uid",
                     record_time: str = "event_time", enabled: str = "1") -> DataFrame:
    """Keep records whose key's flag in force at the record's time is ``enabled``."""
    looked = asof_lookup(records, updates, record_key, record_time, "key", "effective_at",
                         ["effective_at", "update_id"], ["flag"])
    kept = looked.where(F.col("flag") == enabled).drop("flag")
    return kept.withColumn("result", F.concat(F.col(record_key), F.lit(PROCESSED_SUFFIX)))
