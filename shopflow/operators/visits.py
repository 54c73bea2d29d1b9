"""Visit flags and the per-user, per-channel visit history.

A visit is *new* when it is the user's first visit to the channel, and is the
first of its hour (day, month) when no earlier visit of the same user and
channel falls in that period. Ordered by ``(event_time, record_id)``, a grain
flag "this period is later than the previous visit's period" is exactly "this
visit is the earliest of its pair in that period".

That turns an order-dependent ``lag`` into minimums:

    earliest visit per (user, channel, hour)   <- map-side partial ``min``
    earliest of those per day, month and pair  <- windows over (user, channel)

The first step is a hash aggregate with map-side combining, so a bot user or a
hot channel holding a third of all rows collapses to at most one row per hour
of the time span before any window sees it. The flags are then attached to the
clicks with one join on the unique ``record_id``, which has no hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.periods import CLICK_GRAINS, period, wider_period

# Record id given to history seeds; orders before every real record.
SEED_RECORD_ID = -(2**63)

FLAG_COLUMNS = ["is_new", "is_hour_new", "is_day_new", "is_month_new"]
_PAIR = ["user_id", "channel_id"]


# A visit's position in (event_time, record_id) order packed into one exact
# DECIMAL(38,0): event micros * 2^64 + (record_id + 2^63). ``min`` over a
# fixed-width decimal runs as a hash aggregate with map-side combining.
_SHIFT = 2**64
_ID_OFFSET = 2**63


def _dec(n: int) -> Column:
    return F.lit(Decimal(n)).cast("decimal(38,0)")


def visit_key(event_time: Column, record_id: Column) -> Column:
    """Pack ``(event_time, record_id)`` into one order-preserving exact number."""
    micros = F.unix_micros(event_time).cast("decimal(38,0)")
    rid = record_id.cast("decimal(38,0)") + _dec(_ID_OFFSET)
    return (micros * _dec(_SHIFT) + rid).cast("decimal(38,0)")


def key_time(key_col: str) -> Column:
    """The event time packed in the :func:`visit_key` column ``key_col``."""
    return F.timestamp_micros(F.expr(f"CAST(`{key_col}` div CAST('{_SHIFT}' AS DECIMAL(38,0)) AS BIGINT)"))


def key_record_id(key_col: str) -> Column:
    """The record id packed in the :func:`visit_key` column ``key_col``."""
    return (F.pmod(F.col(key_col), _dec(_SHIFT)) - _dec(_ID_OFFSET)).cast("bigint")


def hour_minimums(clicks: DataFrame, history: DataFrame | None = None, offset_hours: int = 8) -> DataFrame:
    """Earliest visit key per (user, channel, UTC+8 hour), and one row per pair of ``history``."""
    base = clicks.select(*_PAIR, visit_key(F.col("event_time"), F.col("record_id")).alias("k"),
                         period(F.col("event_time"), CLICK_GRAINS["hour"], offset_hours).alias("hour"))
    firsts = base.groupBy(*_PAIR, "hour").agg(F.min("k").alias("k"))
    return firsts if history is None else firsts.unionByName(history_seeds(history, offset_hours))


def history_seeds(history: DataFrame, offset_hours: int = 8) -> DataFrame:
    """Stored last visits as rows ``user_id, channel_id, k, hour`` that order before any real record."""
    last = F.col("last_visited_time")
    return history.select(*_PAIR, visit_key(last, F.lit(SEED_RECORD_ID).cast("bigint")).alias("k"),
                          period(last, CLICK_GRAINS["hour"], offset_hours).alias("hour"))


def is_seed() -> Column:
    """Whether the row's key ``k`` comes from :func:`history_seeds`."""
    return key_record_id("k") == F.lit(SEED_RECORD_ID)


def after_history() -> Column:
    """Whether ``k`` lies after its pair's stored last visit; an older visit is first in no period."""
    stored = F.max(F.when(is_seed(), F.col("k"))).over(Window.partitionBy(*_PAIR))
    return stored.isNull() | (F.col("k") > stored)


def with_first_keys(rows: DataFrame, grains: Sequence[str], **of_pair: Column) -> DataFrame:
    """Add the smallest ``k`` of each row's period as ``first_<grain>``, and that of its pair as ``first_pair``.

    ``grains`` goes from the narrowest to the widest. Each minimum is taken over
    those of the narrower period, so that one sort by pair, month, day and hour
    serves all windows and a task holds its rows once. The pairs are dealt over all
    ``spark.sql.shuffle.partitions``: adaptive execution would merge them into as few
    tasks as there are cores, each of which then sorts its whole share at once.
    ``of_pair`` are further columns with windows over the pair alone.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(parts, *_PAIR).withColumns({f"_{g}": wider_period("hour", g) for g in grains})
    scope, smallest = [*_PAIR, *[f"_{g}" for g in reversed(grains)]], "k"
    for grain in grains:
        rows = rows.withColumn(f"first_{grain}", F.min(smallest).over(Window.partitionBy(*scope)))
        scope, smallest = scope[:-1], f"first_{grain}"
    return rows.withColumns({"first_pair": F.min(smallest).over(Window.partitionBy(*_PAIR)), **of_pair}).drop(
        *[f"_{g}" for g in grains])


def first_visit_keys(hour_first: DataFrame, offset_hours: int = 8) -> DataFrame:
    """Flags per visit key, from the earliest key per (user, channel, hour).

    A (user, channel) has at most one such row per hour of the time span, no
    matter how many clicks it sends, so the day, month and pair minimums come
    from windows partitioned by (user, channel) over one shuffle. Returns ``k``
    plus the four flags (and ``channel_id``) for every hour-first key; history
    seeds are left out.
    """
    # Only a stored visit in the same hour keeps an hour's earliest click from being its first.
    stored_hour = F.max(F.when(is_seed(), F.col("hour"))).over(Window.partitionBy(*_PAIR))
    rows = with_first_keys(hour_first, ("day", "month"), _late=after_history(), _stored_hour=stored_hour)

    def first_in(scope: str) -> Column:
        return ((F.col("k") == F.col(f"first_{scope}")) & F.col("_late")).cast("int")

    first_of_hour = F.col("_late") & (F.col("_stored_hour").isNull() | (F.col("hour") != F.col("_stored_hour")))
    flags = rows.select("k", first_in("pair").alias("is_new"), first_of_hour.cast("int").alias("is_hour_new"),
                        first_in("day").alias("is_day_new"), first_in("month").alias("is_month_new"),
                        "channel_id")
    return flags.where(~is_seed())


def first_visit_marks(clicks: DataFrame, history: DataFrame | None = None,
                      offset_hours: int = 8) -> DataFrame:
    """``record_id`` plus the four flags, for visits that have at least one flag set.

    ``history`` (``user_id, channel_id, last_visited_time``) seeds earlier runs:
    a pair found there is not new, its previous visit time starts at the stored
    time, and a late visit from before that time gets no flag.
    """
    keys = first_visit_keys(hour_minimums(clicks, history, offset_hours), offset_hours)
    return keys.select(key_record_id("k").alias("record_id"), *FLAG_COLUMNS)


def visit_flags(clicks: DataFrame, history: DataFrame | None = None,
                offset_hours: int = 8) -> DataFrame:
    """Add ``is_new, is_hour_new, is_day_new, is_month_new`` (0/1 ints) to every click.

    ``clicks`` needs unique ``record_id`` plus ``user_id, channel_id, event_time``.
    Pass ``history`` to continue from an earlier run (see :func:`user_visit_history`).
    """
    # One shuffle on record_id serves both the join and the cascade, so the
    # clicks upstream (a JSON decode) are computed once.
    clicks = clicks.repartition(F.col("record_id"))
    marks = first_visit_marks(clicks, history, offset_hours)
    flagged = clicks.join(marks, "record_id", "left")
    return flagged.withColumns({f: F.coalesce(F.col(f), F.lit(0)).cast("int") for f in FLAG_COLUMNS})


def user_visit_history(clicks: DataFrame) -> DataFrame:
    """Per (user, channel): latest visit time and number of visits."""
    return clicks.groupBy(*_PAIR).agg(F.max("event_time").alias("last_visited_time"),
                                      F.count(F.lit(1)).alias("visits"))


def upsert_visit_history(stored: DataFrame, update: DataFrame) -> DataFrame:
    """Merge a newer history into a stored one.

    The update's time wins where it has the key; visit counts add up, a
    missing side counting zero; stored rows the update does not touch are kept.
    """
    s = stored.select(*_PAIR, F.col("last_visited_time").alias("_s_time"),
                      F.col("visits").alias("_s_visits"))
    u = update.select(*_PAIR, F.col("last_visited_time").alias("_u_time"),
                      F.col("visits").alias("_u_visits"))
    merged = s.join(u, _PAIR, "full_outer")
    return merged.select(
        *_PAIR,
        F.when(F.col("_u_visits").isNotNull(), F.col("_u_time"))
         .otherwise(F.col("_s_time")).alias("last_visited_time"),
        (F.coalesce(F.col("_s_visits"), F.lit(0)) + F.coalesce(F.col("_u_visits"), F.lit(0)))
        .cast("bigint").alias("visits"))
