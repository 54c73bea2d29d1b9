"""Ad events: decoding with field-name aliases, click and new-user flags, metrics and reach.

Ad producers disagree on field names and time formats, so decoding accepts
every alias and both time spellings and always emits one ``snake_case`` name.
Event time comes from the payload, which may precede the envelope time by
hours. Reach (distinct viewers and clickers) is kept as mergeable theta
sketches, so daily sketches merge into monthly reach without rereading events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.json import (
    as_int, as_long, evaluate_once, first_present, json_field, json_map, json_struct, string_value)
from shopflow.functions.periods import local_date, local_hour, period
from shopflow.functions.text import blank_to_null, has_visible_char

# Field-name aliases seen from different producers (first spelling is canonical).
AD_ALIASES = {
    "ad_campaign": ("ad_campaign", "ad_compaign"),
    "ad_source": ("ad_source", "ad_sources"),
    "user_id": ("user_id", "userId"),
    "timestamp": ("timestamp", "timeStamp"),
}

# Payload time spellings: ISO with a numeric offset, or ':'-separated millis with CST (UTC+8).
_TIME_WITH_OFFSET = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})\.([0-9]{3})([+-][0-9]{2})([0-9]{2})$"
_TIME_WITH_CST = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2}):([0-9]{3})CST$"

# Lg of the theta sketch's nominal entries: 2^14 = 16,384.
SKETCH_LG_NOMINAL = 14

DECODED_AD_COLUMNS = ["event_time", "user_id", "click_user_id", "t_id", "corpurin", "ad_campaign",
                      "ad_media", "ad_source", "city", "device_type", "host"]
FLAT_AD_COLUMNS = ["ad_campaign", "ad_media", "ad_source", "city", "corpurin", "device_type", "host",
                   "t_id", "timestamp", "user_id", "click_user_id"]


def parse_ad_time(text: Column) -> Column:
    """Read either payload time spelling as an instant; null when neither matches."""
    iso_offset = F.regexp_replace(text, _TIME_WITH_OFFSET, "$1T$2.$3$4:$5")
    iso_cst = F.regexp_replace(text, _TIME_WITH_CST, "$1T$2.$3+08:00")
    return (F.when(text.rlike(_TIME_WITH_OFFSET), iso_offset.try_cast("timestamp"))
            .when(text.rlike(_TIME_WITH_CST), iso_cst.try_cast("timestamp")))


def _payload(raw: DataFrame, value_col: str, passthrough: Sequence[str]) -> DataFrame:
    stage = raw.select(*[F.col(c) for c in passthrough], F.col(value_col).alias("_value"),
                       json_struct(value_col, ["message"], ("message",)).alias("_env"))
    return stage.select("*", json_map(string_value(F.col("_env.message"))).alias("_msg"))


def decode_ads(raw: DataFrame, value_col: str = "value", passthrough: Sequence[str] = ()) -> DataFrame:
    """Decode ad lines; ``error`` is null for accepted lines, a reason otherwise.

    Accepted lines have a JSON-object envelope whose ``message`` holds a JSON
    object with a user id and a readable time. ``click_user_id`` that is null,
    empty or blank becomes null.
    """
    stage = _payload(raw, value_col, passthrough)
    env, msg = F.col("_env"), F.col("_msg")
    user = first_present(msg, *AD_ALIASES["user_id"])
    times = [parse_ad_time(json_field(msg, n)) for n in AD_ALIASES["timestamp"]]
    event_time = F.coalesce(*times)
    error = (F.when(env.isNull(), F.lit("line is not a JSON object"))
             .when(string_value(env["message"]).isNull(), F.lit("message is missing or not a text"))
             .when(msg.isNull(), F.lit("message is not a JSON object"))
             .when(user.isNull(), F.lit("user id is missing"))
             .when(first_present(msg, *AD_ALIASES["timestamp"]).isNull(), F.lit("time is missing"))
             .when(event_time.isNull(), F.lit("time is in neither known format")))
    return evaluate_once(
        stage,
        *[F.col(c) for c in passthrough],
        event_time.alias("event_time"),
        user.alias("user_id"),
        blank_to_null(json_field(msg, "click_user_id")).alias("click_user_id"),
        as_long(json_field(msg, "t_id")).alias("t_id"),
        as_long(json_field(msg, "corpurin")).alias("corpurin"),
        first_present(msg, *AD_ALIASES["ad_campaign"]).alias("ad_campaign"),
        json_field(msg, "ad_media").alias("ad_media"),
        first_present(msg, *AD_ALIASES["ad_source"]).alias("ad_source"),
        json_field(msg, "city").alias("city"),
        json_field(msg, "device_type").alias("device_type"),
        json_field(msg, "host").alias("host"),
        error.alias("error"),
    )


def accepted_ads(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("error").isNull()).drop("error")


def ad_rejects(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines that cannot be decoded: ``value`` unchanged and a reason."""
    decoded = decode_ads(raw, value_col, passthrough=(value_col,))
    return decoded.where(F.col("error").isNotNull()).select(F.col(value_col).alias("value"), "error")


def ad_click_flag(ads: DataFrame) -> DataFrame:
    """``click_cnt`` = 1 when a clicking user is present (non-blank ``click_user_id``)."""
    return ads.withColumn("click_cnt", has_visible_char(F.col("click_user_id")).cast("int"))


def known_users(history: DataFrame) -> DataFrame:
    """Distinct user ids of a known-user history, with a marker column."""
    return history.select("user_id").where(F.col("user_id").isNotNull()).distinct().withColumn(
        "_known", F.lit(True))


def ad_new_user_flag(ads: DataFrame, history: DataFrame) -> DataFrame:
    """``is_new`` = 1 when ``user_id`` (exact text) is absent from ``history``.

    A left join to the distinct history keys; adaptive execution broadcasts a
    small history and splits skewed user keys (a bot) when both sides are large.
    Works stream-static as well.
    """
    flagged = ads.join(known_users(history), "user_id", "left")
    cols = [c for c in ads.columns]
    return flagged.select(*cols, F.when(F.col("_known").isNull(), 1).otherwise(0).cast("int").alias("is_new"))


def ad_first_events(ads: DataFrame, history: DataFrame) -> DataFrame:
    """Per user: first event time, event count, and whether the user is new.

    Remembering a user after its first event means only that event carries the
    new-user flag, so the flag counts each new user once.
    """
    per_user = ads.groupBy("user_id").agg(F.min("event_time").alias("first_event_time"),
                                          F.count(F.lit(1)).alias("events"))
    flagged = per_user.join(known_users(history), "user_id", "left")
    return flagged.select("user_id", "first_event_time", "events",
                          F.when(F.col("_known").isNull(), 1).otherwise(0).cast("int").alias("is_new"))


def ad_day(ts: Column, offset_hours: int = 8) -> Column:
    return period(ts, "yyyy-MM-dd", offset_hours)


# Period text per grain for ad metrics and reach.
AD_GRAINS = {"hour": "yyyy-MM-dd HH", "day": "yyyy-MM-dd", "month": "yyyy-MM"}


def ad_period(ts: Column, grain: str, offset_hours: int = 8) -> Column:
    """The UTC+8 period text of ``ts`` at ``grain`` (hour, day or month)."""
    if grain == "hour":
        return F.concat(F.date_format(local_date(ts, offset_hours), "yyyy-MM-dd"), F.lit(" "),
                        F.lpad(local_hour(ts, offset_hours).cast("string"), 2, "0"))
    return period(ts, AD_GRAINS[grain], offset_hours)


def ad_metrics(flagged: DataFrame, dims: Sequence[str], offset_hours: int = 8, grain: str = "day") -> DataFrame:
    """Events, clicks and new-user events per period and ``dims`` (nulls group together).

    The period column is named after ``grain`` (``day`` by default).
    """
    keys = [grain, *dims]
    return (flagged.withColumn(grain, ad_period(F.col("event_time"), grain, offset_hours))
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("events"), F.sum("click_cnt").cast("bigint").alias("click_cnt"),
                 F.sum("is_new").cast("bigint").alias("new_cnt")))


def _sketch_input(col: str) -> Column:
    # Empty text carries no identity; sketches skip nulls.
    return F.when(F.col(col) != "", F.col(col))


def reach_sketches(ads: DataFrame, keys: Sequence[str]) -> dict[str, Column]:
    """Aggregate expressions building viewer and clicker theta sketches."""
    return {
        "uv_sketch": F.theta_sketch_agg(_sketch_input("user_id"), SKETCH_LG_NOMINAL),
        "click_uv_sketch": F.theta_sketch_agg(_sketch_input("click_user_id"), SKETCH_LG_NOMINAL),
    }


def ad_reach(ads: DataFrame, dims: Sequence[str], offset_hours: int = 8, grain: str = "day") -> DataFrame:
    """Per period and ``dims``: mergeable reach sketches of viewers and clickers.

    The period column is named after ``grain`` (``day`` by default); coarser
    periods can also be had later by merging stored sketches.
    """
    keys = [grain, *dims]
    sketches = reach_sketches(ads, keys)
    return (ads.withColumn(grain, ad_period(F.col("event_time"), grain, offset_hours))
            .groupBy(*keys).agg(*[c.alias(n) for n, c in sketches.items()]))


def merge_reach(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union stored sketches per ``keys`` (e.g. month) without rereading events."""
    return sketches.groupBy(*keys).agg(
        F.theta_union_agg("uv_sketch", SKETCH_LG_NOMINAL).alias("uv_sketch"),
        F.theta_union_agg("click_uv_sketch", SKETCH_LG_NOMINAL).alias("click_uv_sketch"))


def reach_estimates(sketches: DataFrame) -> DataFrame:
    """Replace sketch columns with their distinct-count estimates (``uv``, ``click_uv``)."""
    others = [c for c in sketches.columns if c not in ("uv_sketch", "click_uv_sketch")]
    return sketches.select(*others,
                           F.theta_sketch_estimate("uv_sketch").cast("double").alias("uv"),
                           F.theta_sketch_estimate("click_uv_sketch").cast("double").alias("click_uv"))


def normalize_ad_log(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Flatten nested ad log lines to fixed names; missing text becomes ``""``, missing ``t_id`` 0.

    Lines whose envelope is not a JSON object, or whose message is not a JSON
    object, are dropped. ``timestamp`` keeps the time text as written.
    """
    stage = _payload(raw, value_col, ())
    msg = F.col("_msg")

    def text(*names: str) -> Column:
        return F.coalesce(first_present(msg, *names), F.lit(""))

    flat = evaluate_once(
        stage,
        msg.isNotNull().alias("_ok"),
        text(*AD_ALIASES["ad_campaign"]).alias("ad_campaign"),
        text("ad_media").alias("ad_media"),
        text(*AD_ALIASES["ad_source"]).alias("ad_source"),
        text("city").alias("city"),
        text("corpurin").alias("corpurin"),
        text("device_type").alias("device_type"),
        text("host").alias("host"),
        F.coalesce(as_int(json_field(msg, "t_id")), F.lit(0)).alias("t_id"),
        text(*AD_ALIASES["timestamp"]).alias("timestamp"),
        text(*AD_ALIASES["user_id"]).alias("user_id"),
        text("click_user_id").alias("click_user_id"),
    )
    return flat.where(F.col("_ok")).drop("_ok")


def widen_ad_log(flat: DataFrame, offset_hours: int = 8) -> DataFrame:
    """Add ``year_month_day, year_month, year`` of the record's own time text at UTC+8."""
    ts = parse_ad_time(F.col("timestamp"))
    return flat.withColumns({
        "year_month_day": period(ts, "yyyy-MM-dd", offset_hours),
        "year_month": period(ts, "yyyy-MM", offset_hours),
        "year": period(ts, "yyyy", offset_hours),
    })
