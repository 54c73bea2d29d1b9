"""The collector's envelope: raw payloads wrapped with a count and a receive time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wrap_envelope(df: DataFrame, payload: str = "value", received_at_ms: Column | int | None = None) -> DataFrame:
    """``value`` = ``{"count": 1, "message": <payload text>, "timestamp": <receive ms>}``.

    The payload is kept as opaque text (broken JSON included). Without
    ``received_at_ms`` the receive time is the moment the query runs.
    """
    if received_at_ms is None:
        received = F.unix_millis(F.current_timestamp())
    elif isinstance(received_at_ms, int):
        received = F.lit(received_at_ms).cast("bigint")
    else:
        received = received_at_ms
    env = F.struct(F.lit(1).alias("count"), F.col(payload).cast("string").alias("message"),
                   received.alias("timestamp"))
    return df.select(F.to_json(env, {"ignoreNullFields": "false"}).alias("value"))
