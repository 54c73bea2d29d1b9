"""Event time on streams: watermarks and tumbling windows."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Watermark delays used by the jobs: clicks and ads tolerate 2 s of disorder,
# change messages 2 ms.
CLICK_DELAY = "2 seconds"
CHANGE_DELAY = "2 milliseconds"


def with_event_time(df: DataFrame, column: str = "event_time", delay: str = CLICK_DELAY) -> DataFrame:
    """Declare ``column`` as event time with a watermark ``delay`` behind the greatest time seen.

    Windowed aggregations downstream drop rows for windows the watermark has
    already closed and, in append mode, emit each window once it closes.
    """
    return df.withWatermark(column, delay)
