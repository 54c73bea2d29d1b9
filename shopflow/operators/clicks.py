"""Click topic decoding and widening.

A click record is an envelope ``{"count", "message", "timestamp"}`` whose
``message`` is itself JSON text holding the click. Event time is the envelope
time (when the collector received the click), not the page ``entryTime``.
Undecodable records are kept with an ``error`` reason instead of failing the
job, so the same frame feeds both the metrics and the rejects table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.json import as_long, evaluate_once, json_struct, string_value
from shopflow.functions.periods import click_periods
from shopflow.functions.text import concat_skip_nulls

# Largest epoch-ms value accepted as a time: the year 160412. Beyond it a time and a
# record id no longer fit into one decimal (see ``visits.visit_key``).
MAX_EPOCH_MS = 5_000_000_000_000_000

DECODED_CLICK_COLUMNS = [
    "record_id", "event_time", "count", "channel_id", "user_id", "category_id", "product_id",
    "country", "province", "city", "network", "source", "browser_type", "entry_time",
    "leave_time", "error",
]

# Text fields of the click payload: wire name -> column name.
_TEXT_FIELDS = {
    "country": "country", "province": "province", "city": "city", "network": "network",
    "source": "source", "browserType": "browser_type",
}


def epoch_ms_to_time(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; null when outside the representable range."""
    return F.when(ms.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(ms))


ENVELOPE_FIELDS = ["count", "message", "timestamp"]
CLICK_FIELDS = ["channelID", "userID", "categoryID", "produceID", "country", "province", "city",
                "network", "source", "browserType", "entryTime", "leaveTime"]


def decode_clicks(raw: DataFrame, value_col: str = "value", id_col: str = "record_id",
                  passthrough: tuple[str, ...] = ()) -> DataFrame:
    """Decode click records; one output row per input row.

    Valid rows have ``error`` null. Invalid rows keep only ``record_id`` (and
    any ``passthrough`` columns) plus a reason: broken envelope, missing or
    non-object message, missing or non-integer timestamp, channelID or userID.
    Each record is parsed once; filters on the result never re-parse it.
    """
    stage = raw.select(F.col(id_col).alias("record_id"), *[F.col(c) for c in passthrough],
                       json_struct(value_col, ENVELOPE_FIELDS, ("message",), ("timestamp",)).alias("_env"))
    stage = stage.select("*", json_struct(string_value(F.col("_env.message")), CLICK_FIELDS).alias("_msg"))
    env, msg = F.col("_env"), F.col("_msg")
    # The ids stand in a step of their own, so that each is read once for all its uses.
    stage = stage.select("*", as_long(msg["channelID"]).alias("_channel"), as_long(msg["userID"]).alias("_user"))
    ts, channel, user = env["timestamp"], F.col("_channel"), F.col("_user")
    error = (F.when(env.isNull(), F.lit("envelope is not a JSON object"))
             .when(env["message"].isNull(), F.lit("message is missing"))
             .when(msg.isNull(), F.lit("message is not a JSON object"))
             .when(ts.isNull(), F.lit("timestamp is missing or not an integer"))
             .when(~ts.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), F.lit("timestamp is out of range"))
             .when(channel.isNull(), F.lit("channelID is missing or not an integer"))
             .when(user.isNull(), F.lit("userID is missing or not an integer")))
    stage = stage.withColumn("error", error)
    ok = F.col("error").isNull()

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    count = as_long(env["count"])
    cols = [
        F.col("record_id"), *[F.col(c) for c in passthrough],
        keep(F.timestamp_millis(ts)).alias("event_time"),
        keep(F.coalesce(count.try_cast("int"),
                        F.lit(1))).alias("count"),
        keep(channel).alias("channel_id"),
        keep(user).alias("user_id"),
        keep(as_long(msg["categoryID"])).alias("category_id"),
        keep(as_long(msg["produceID"])).alias("product_id"),
    ]
    cols += [keep(msg[wire]).alias(name) for wire, name in _TEXT_FIELDS.items()]
    cols += [keep(epoch_ms_to_time(as_long(msg["entryTime"]))).alias("entry_time"),
             keep(epoch_ms_to_time(as_long(msg["leaveTime"]))).alias("leave_time"),
             F.col("error")]
    return evaluate_once(stage, *cols)


def valid_clicks(decoded: DataFrame) -> DataFrame:
    """Decoded clicks that carry no error."""
    return decoded.where(F.col("error").isNull())


def click_rejects(raw: DataFrame, value_col: str = "value", id_col: str = "record_id") -> DataFrame:
    """Records that cannot be decoded: ``record_id, value, error``, raw text unchanged."""
    decoded = decode_clicks(raw, value_col, id_col, passthrough=(value_col,))
    return (decoded.where(F.col("error").isNotNull())
            .select("record_id", F.col(value_col).alias("value"), "error"))


def widen_clicks(clicks: DataFrame, address_parts: tuple[str, ...] = ("country", "city"),
                 offset_hours: int = 8) -> DataFrame:
    """Add ``address`` and the hour, day and month periods of ``event_time``.

    ``address`` joins the chosen parts with no separator, skipping null parts.
    """
    periods = click_periods(F.col("event_time"), offset_hours)
    return clicks.withColumns({
        "address": concat_skip_nulls(*[F.col(p) for p in address_parts]),
        **periods,
    })
