"""Calendar periods of event times in a fixed UTC offset.

Click and ad producers run on UTC+8 wall clocks, so hour, day and month
buckets are taken in that offset. The arithmetic works on epoch
milliseconds and a DATE, so the result does not depend on the session time
zone and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
DEFAULT_OFFSET_HOURS = 8

# Period text formats: clicks use compact periods, orders and ads dashed ones.
CLICK_GRAINS = {"hour": "yyyyMMddHH", "day": "yyyyMMdd", "month": "yyyyMM"}
ORDER_GRAINS = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}


def _local_ms(ts: Column, offset_hours: int) -> Column:
    return F.unix_millis(ts) + F.lit(offset_hours * MS_PER_HOUR)


def local_date(ts: Column, offset_hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    """The calendar date of instant ``ts`` at UTC+``offset_hours``."""
    days = F.floor(_local_ms(ts, offset_hours) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_hour(ts: Column, offset_hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    return F.pmod(F.floor(_local_ms(ts, offset_hours) / F.lit(MS_PER_HOUR)), F.lit(24)).cast("int")


def period(ts: Column, fmt: str, offset_hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    """Format ``ts`` at UTC+``offset_hours`` with a date pattern; ``HH`` is supported as a suffix."""
    if fmt.endswith("HH"):
        return F.concat(F.date_format(local_date(ts, offset_hours), fmt[:-2]),
                        F.lpad(local_hour(ts, offset_hours).cast("string"), 2, "0"))
    return F.date_format(local_date(ts, offset_hours), fmt)


def click_periods(ts: Column, offset_hours: int = DEFAULT_OFFSET_HOURS) -> dict[str, Column]:
    """``{"hour": yyyyMMddHH, "day": yyyyMMdd, "month": yyyyMM}`` columns for ``ts``."""
    return {g: period(ts, f, offset_hours) for g, f in CLICK_GRAINS.items()}


def wider_period(hour: Column | str, grain: str) -> Column:
    """The day or month period of an ``hour`` period text; cut from its end, as years may have five digits."""
    hour = F.col(hour) if isinstance(hour, str) else hour
    return F.left(hour, F.length(hour) - (len(CLICK_GRAINS["hour"]) - len(CLICK_GRAINS[grain])))
