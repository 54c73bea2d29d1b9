"""Ad streams: enrichment and republishing, and the ad-log ETL (log -> topic -> widened CSV)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators import ads as A
from shopflow.session import work_path
from shopflow.sources.sinks import CSV_OPTIONS, as_messages, read_csv, write_message_batch
from shopflow.sources.tables import read_table, stream_table
from shopflow.streaming.runner import run_available

ENRICHED_COLUMNS = [*A.DECODED_AD_COLUMNS, "is_new", "click_cnt"]

FLAT_AD_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType() if c == "t_id" else T.StringType()) for c in A.FLAT_AD_COLUMNS])


def enrich_ad_stream(raw: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a raw ad stream into (enriched events, rejects).

    ``history`` is a static table joined stream-static; it is read again for
    every micro-batch, so new known users take effect without a restart.
    """
    decoded = A.decode_ads(raw, passthrough=("value",))
    rejects = decoded.where(F.col("error").isNotNull()).select("value", "error")
    accepted = A.accepted_ads(decoded.drop("value"))
    enriched = A.ad_click_flag(A.ad_new_user_flag(accepted, history)).select(*ENRICHED_COLUMNS)
    return enriched, rejects


def ad_event_enrichment_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream ad events, flag new users and clicks, and publish each flagged event as JSON.

    Output goes to a file topic through the exactly-once file sink; rejected
    lines go to their own sink. Returns the published events read back.
    """
    root = root or work_path(spark, "ad_enrichment")
    enriched, rejects = enrich_ad_stream(stream_table(spark, data_dir, "ad_log"),
                                         read_table(spark, data_dir, "ad_user_history"))
    run_available(rejects, f"{root}/checkpoints/rejects", fmt="parquet", path=f"{root}/ad_rejects")
    run_available(as_messages(enriched), f"{root}/checkpoints/events", fmt="text", path=f"{root}/ad_events")
    return spark.read.schema(enriched.schema).json(f"{root}/ad_events")


def ad_log_etl_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replay the ad log into flat JSON records on a topic, then stream them into headerless CSV.

    First half (batch): every line the normaliser accepts becomes one flat
    JSON record. Second half (stream): the records are read back, widened with
    their calendar columns, and written as CSV in record order, checkpointed.
    """
    root = root or work_path(spark, "ad_log_etl")
    flat = A.normalize_ad_log(read_table(spark, data_dir, "ad_log"))
    write_message_batch(flat, "text", {}, path=f"{root}/flat_topic")
    records = spark.readStream.schema(FLAT_AD_SCHEMA).json(f"{root}/flat_topic")
    wide = A.widen_ad_log(records)
    run_available(wide, f"{root}/checkpoints/csv", fmt="csv", path=f"{root}/ad_wide_csv",
                  options=CSV_OPTIONS)
    return read_csv(spark, f"{root}/ad_wide_csv", wide.schema)
