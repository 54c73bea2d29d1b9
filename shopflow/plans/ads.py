"""Ad jobs: decode, flag, daily metrics, reach sketches and the ad-log ETL records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import ads as A
from shopflow.session import work_path
from shopflow.sources.tables import read_table, write_partitioned

INGEST_DIMS = ["t_id", "corpurin", "ad_campaign", "ad_media", "ad_source", "city", "device_type", "host"]


def ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, decoded ad events."""
    return A.accepted_ads(A.decode_ads(read_table(spark, data_dir, "ad_log")))


def enriched_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded ad events with ``is_new`` (against the known-user history) and ``click_cnt``."""
    history = read_table(spark, data_dir, "ad_user_history")
    return A.ad_click_flag(A.ad_new_user_flag(ads(spark, data_dir), history))


def decode_ad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad lines decoded with every alias and both time formats; rejected lines absent."""
    return ads(spark, data_dir)


def ad_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine undecodable ad lines, with a reason, into their own table."""
    path = work_path(spark, "ad_rejects")
    A.ad_rejects(read_table(spark, data_dir, "ad_log")).write.parquet(path)
    return spark.read.parquet(path)


def ad_click_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded ad events marked as click or not."""
    return A.ad_click_flag(ads(spark, data_dir))


def ad_new_user_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded ad events marked new when the user is not in the known-user history."""
    return A.ad_new_user_flag(ads(spark, data_dir), read_table(spark, data_dir, "ad_user_history"))


def ad_new_user_first_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad user: first event, event count and new-user flag counted once."""
    return A.ad_first_events(ads(spark, data_dir), read_table(spark, data_dir, "ad_user_history"))


def ad_metrics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events, clicks and new-user events per campaign, media and source, stored by day."""
    metrics = A.ad_metrics(enriched_ads(spark, data_dir), ["ad_campaign", "ad_media", "ad_source"])
    stored = write_partitioned(metrics, work_path(spark, "ad_metrics_daily"), ["day"])
    return stored.select("day", "ad_campaign", "ad_media", "ad_source", "events", "click_cnt", "new_cnt")


def _store_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    sketches = A.ad_reach(ads(spark, data_dir), ["ad_campaign"])
    return write_partitioned(sketches, work_path(spark, "ad_reach_daily"), ["day"])


def ad_reach_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily viewer and clicker reach per campaign from stored theta sketches."""
    stored = _store_daily_reach(spark, data_dir)
    return A.reach_estimates(stored).select("day", "ad_campaign", "uv", "click_uv")


def ad_reach_monthly_from_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly reach per campaign by merging the stored daily sketches."""
    stored = _store_daily_reach(spark, data_dir)
    monthly = A.merge_reach(stored.withColumn("month", F.substring("day", 1, 7)), ["month", "ad_campaign"])
    return A.reach_estimates(monthly).select("month", "ad_campaign", "uv", "click_uv")


def _store_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = enriched_ads(spark, data_dir).withColumn("day", A.ad_day(F.col("event_time")))
    keys = ["day", *INGEST_DIMS]
    sketches = A.reach_sketches(enriched, keys)
    rolled = enriched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("events"), F.sum("click_cnt").cast("bigint").alias("click_cnt"),
        F.sum("is_new").cast("bigint").alias("new_cnt"), *[c.alias(n) for n, c in sketches.items()])
    return write_partitioned(rolled, work_path(spark, "ad_metrics_store"), ["day"])


def ad_metrics_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged ad events into a day-partitioned store with counts and reach sketches."""
    return A.reach_estimates(_store_metrics(spark, data_dir)).select(
        "day", *INGEST_DIMS, "events", "click_cnt", "new_cnt", "uv", "click_uv")


def ad_reach_by_source_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily reach per ad source and media, merged from the sketches of the metrics store.

    Someone seen in several campaigns or cities of a source counts once.
    """
    keys = ["day", "ad_source", "ad_media"]
    return A.reach_estimates(A.merge_reach(_store_metrics(spark, data_dir), keys)).select(*keys, "uv", "click_uv")


def normalize_ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested ad log lines as flat records with fixed names and defaults."""
    return A.normalize_ad_log(read_table(spark, data_dir, "ad_log"))


def widen_ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat ad records with day, month and year of their own time text."""
    return A.widen_ad_log(A.normalize_ad_log(read_table(spark, data_dir, "ad_log")))


def ad_wide_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append widened ad records to a folder as JSON lines, then read the folder back."""
    from shopflow.sources.sinks import read_json_lines, write_json_lines

    wide = widen_ad_log(spark, data_dir)
    path = work_path(spark, "ad_wide_json")
    write_json_lines(wide, path)
    return read_json_lines(spark, path, wide.schema)
