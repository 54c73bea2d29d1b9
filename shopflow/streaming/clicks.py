"""Click streams: arrival-order visit flags and the channel metrics job.

On a stream, "is this visit new?" is answered per (user, channel) with one
timestamp: the greatest event time seen in earlier micro-batches. These times
are stored per batch id, so a replayed batch sees the same ones again, and they
never expire (a pair seen once is never new again).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.periods import CLICK_GRAINS, period
from shopflow.operators.clicks import decode_clicks, valid_clicks, widen_clicks
from shopflow.operators.metrics import channel_metric, tumbling_channel_metric
from shopflow.operators.tables import accumulate_counters, read_batches, write_batch
from shopflow.operators.visits import FLAG_COLUMNS, user_visit_history
from shopflow.session import work_path
from shopflow.sources.tables import stream_table
from shopflow.streaming.runner import run_available
from shopflow.streaming.time import CLICK_DELAY, with_event_time

_PAIR = ["user_id", "channel_id"]
_LAST_SEEN = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("channel_id", T.LongType()),
                           T.StructField("last_time", T.TimestampType())])
# So often the stored times of all earlier batches are folded into one.
_FOLD_EVERY = 20


def flag_batch(clicks: DataFrame, state: str, batch_id: int) -> DataFrame:
    """Add arrival-order visit flags to one micro-batch of valid clicks.

    A visit is new in its UTC+8 hour, day or month when no earlier arrival of
    its user and channel lies in the same or a later one. Only the first arrival
    of each hour can be, so clicks are reduced to one row per (user, channel,
    hour) before they are compared; a hot pair holds no more rows than hours.
    ``state`` is the folder of last visit times; the batch adds its own.
    """
    earlier = read_batches(clicks.sparkSession, state, _LAST_SEEN).where(
        F.col("batch_id").between((batch_id - 1) // _FOLD_EVERY * _FOLD_EVERY, batch_id - 1))
    seen = earlier.groupBy(*_PAIR).agg(F.max("last_time").alias("last_time"))
    in_hour = (clicks.groupBy(*_PAIR, period(F.col("event_time"), CLICK_GRAINS["hour"]).alias("hour"))
               .agg(F.min("record_id").alias("record_id")).join(seen, _PAIR, "left"))
    last_hour = period(F.col("last_time"), CLICK_GRAINS["hour"])
    flags = {"is_new": F.col("last_time").isNull()
             & (F.col("record_id") == F.min("record_id").over(Window.partitionBy(*_PAIR)))}
    for grain, flag in zip(("hour", "day", "month"), FLAG_COLUMNS[1:]):
        # Day and month periods are prefixes of the hour period text.
        cut = lambda text, size=len(CLICK_GRAINS[grain]): F.substring(text, 1, size)
        same_or_later = (Window.partitionBy(*_PAIR).orderBy(cut(F.col("hour")).desc())
                         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
        flags[flag] = ((F.col("record_id") == F.min("record_id").over(same_or_later))
                       & (F.col("last_time").isNull() | (cut(F.col("hour")) > cut(last_hour))))
    firsts = in_hour.select("record_id", *(flag.cast("int").alias(name) for name, flag in flags.items()))
    last = clicks.groupBy(*_PAIR).agg(F.max("event_time").alias("last_time"))
    if batch_id % _FOLD_EVERY == 0:
        last = last.unionByName(seen).groupBy(*_PAIR).agg(F.max("last_time").alias("last_time"))
    write_batch(last, state, batch_id)
    return clicks.join(firsts, "record_id", "left").fillna(0, FLAG_COLUMNS)


def _flagged_batches(clicks: DataFrame, root: str, checkpoint: str, handle, rejects: str | None = None) -> None:
    """Run a stream of clicks to its end and hand each flagged micro-batch to ``handle(batch, batch_id)``.

    Without ``rejects`` all clicks must be valid. With it, the stream also has ``value`` and
    ``error``, and each batch first writes its undecodable records to the table ``rejects``.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            valid = batch
            if rejects is not None:
                write_batch(batch.where(F.col("error").isNotNull()).select("record_id", "value", "error"),
                            rejects, batch_id)
                valid = valid_clicks(batch).drop("value", "error")
            handle(flag_batch(valid, f"{root}/last_seen", batch_id), batch_id)
        finally:
            batch.unpersist()

    run_available(clicks, checkpoint, handler=run)


def visit_flags_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream ``click_log`` and flag new visits in arrival order; returns every flagged click."""
    root = root or work_path(spark, "visit_flags_stream")
    clicks = valid_clicks(decode_clicks(stream_table(spark, data_dir, "click_log"))).select(
        "record_id", *_PAIR, "event_time")
    _flagged_batches(clicks, root, f"{root}/checkpoint",
                     lambda batch, batch_id: write_batch(batch, f"{root}/flags", batch_id))
    schema = T.StructType([*clicks.schema.fields, *(T.StructField(flag, T.IntegerType()) for flag in FLAG_COLUMNS)])
    return read_batches(spark, f"{root}/flags", schema).select("record_id", *_PAIR, "event_time", *FLAG_COLUMNS)


METRIC_KEYS = ["channel_id", "grain", "period"]
USER_MEASURES = ["pv", "uv", "new_count", "old_count"]
_DIM_TABLES = {"address": "channel_area", "network": "channel_network", "browser_type": "channel_browser"}


def click_metric_deltas(batch: DataFrame) -> DataFrame:
    """All channel metric deltas of one micro-batch in one aggregation.

    ``dimension`` is ``all`` (per channel only), ``address``, ``network`` or
    ``browser_type`` and ``dim_value`` the split value; each flagged click is
    expanded once per dimension and grain inside one stage.
    """
    entries = [F.struct(F.lit(d).alias("dimension"),
                        (F.lit(None).cast("string") if d == "all" else F.col(d)).alias("dim_value"))
               for d in ("all", *_DIM_TABLES)]
    by_dim = batch.withColumn("_d", F.explode(F.array(*entries))).select("*", "_d.dimension", "_d.dim_value")
    return channel_metric(by_dim.drop("_d"), ["dimension", "dim_value"])


def write_click_metric_deltas(batch: DataFrame, tables: str, batch_id: int) -> None:
    """Write one micro-batch's metric deltas, one folder per table and batch id."""
    batch.persist()
    try:
        deltas = click_metric_deltas(batch).persist()
        overall = deltas.where(F.col("dimension") == "all")
        write_batch(overall.select(*METRIC_KEYS, "pv", "uv"), f"{tables}/channel_pv_uv", batch_id)
        write_batch(overall.select(*METRIC_KEYS, "new_count", "old_count"), f"{tables}/channel_freshness",
                    batch_id)
        write_batch(overall.where(F.col("grain") == "month").groupBy("channel_id")
                    .agg(F.sum("pv").cast("bigint").alias("visited")), f"{tables}/channel_hot", batch_id)
        for dim, table in _DIM_TABLES.items():
            write_batch(deltas.where(F.col("dimension") == dim).select(
                "channel_id", F.col("dim_value").alias(dim), "grain", "period", *USER_MEASURES),
                f"{tables}/{table}", batch_id)
        deltas.unpersist()
        write_batch(user_visit_history(batch), f"{tables}/user_visit_history", batch_id)
    finally:
        batch.unpersist()


def _metric_schema(measures: list[str]) -> T.StructType:
    keys = [T.StructField("channel_id", T.LongType()), T.StructField("grain", T.StringType()),
            T.StructField("period", T.StringType())]
    return T.StructType(keys + [T.StructField(m, T.LongType()) for m in measures])


def click_metric_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Running totals of the channel metrics: the sum over all written batch deltas."""
    pv_uv = read_batches(spark, f"{tables}/channel_pv_uv", _metric_schema(["pv", "uv"]))
    fresh = read_batches(spark, f"{tables}/channel_freshness", _metric_schema(["new_count", "old_count"]))
    deltas = pv_uv.join(fresh, [*METRIC_KEYS, "batch_id"], "full_outer").fillna(0, USER_MEASURES)
    return accumulate_counters(None, deltas, METRIC_KEYS, USER_MEASURES)


def click_channel_metrics_job(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                              root: str | None = None) -> DataFrame:
    """Stream the click topic into running channel metrics plus the side tables.

    One query decodes each record once. Every micro-batch quarantines its
    undecodable records, flags the visits of the others and writes its deltas
    for the hot, PV/UV, freshness, area, network and browser tables and the
    visit history. Totals are the sums of the per-batch deltas.
    """
    root = root or work_path(spark, "click_metrics")
    source = stream_table(spark, data_dir, "click_log", max_files_per_trigger)
    decoded = decode_clicks(source, passthrough=("value",))
    # Only rejected records keep their raw text, so that a stored micro-batch stays small.
    clicks = widen_clicks(decoded).select(
        "record_id", *_PAIR, "event_time", "count", "address", "network", "browser_type", "source",
        F.when(F.col("error").isNotNull(), F.col("value")).alias("value"), "error")
    tables = f"{root}/tables"
    _flagged_batches(clicks, root, f"{root}/checkpoints/metrics",
                     lambda batch, batch_id: write_click_metric_deltas(batch, tables, batch_id),
                     rejects=f"{tables}/click_rejects")
    return click_metric_totals(spark, tables).select(*METRIC_KEYS, *USER_MEASURES)


def late_window_counts(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                       root: str | None = None) -> DataFrame:
    """Per-channel visit counts in 3-second event-time windows with a 2-second watermark.

    A window is written once, when the watermark passes its end (append mode). A
    click whose window closed in an earlier micro-batch is dropped; one that is
    late for a window still open counts.
    """
    root = root or work_path(spark, "late_window_counts")
    clicks = valid_clicks(decode_clicks(stream_table(spark, data_dir, "click_log", max_files_per_trigger)))
    counts = tumbling_channel_metric(with_event_time(clicks, "event_time", CLICK_DELAY), measures={
        "pv": F.sum("count").cast("bigint"), "clicks": F.count(F.lit(1))})
    run_available(counts, f"{root}/checkpoint",
                  handler=lambda batch, batch_id: write_batch(batch, f"{root}/counts", batch_id))
    return read_batches(spark, f"{root}/counts", counts.schema).select(*counts.columns)
