"""Channel metrics: grain expansion and the user-definable channel metric.

A channel metric is a set of grouping columns plus additive measures over
flagged clicks, at hour, day and month grain. Each click becomes one row per
grain inside the same stage (a ``Generate``), and the ``groupBy`` runs with
map-side partial aggregation, so hot channels are combined before the shuffle.
:func:`channel_metric` works on clicks that already carry flags (a stream's
micro-batch); :func:`channel_metrics_from_clicks` derives the flags itself from
clicks combined per user, channel and hour, which is the cheaper batch plan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.periods import CLICK_GRAINS, period, wider_period
from shopflow.operators.rules import asof_lookup
from shopflow.operators.visits import (
    after_history, first_visit_keys, history_seeds, hour_minimums, key_time, visit_key, with_first_keys,
)

GRAIN_FLAGS = {"hour": "is_hour_new", "day": "is_day_new", "month": "is_month_new"}


def expand_click_grains(flagged: DataFrame, offset_hours: int = 8) -> DataFrame:
    """One row per click and grain: ``grain, period, is_period_new`` replace the per-grain columns."""
    entries = [F.struct(F.lit(g).alias("grain"),
                        period(F.col("event_time"), fmt, offset_hours).alias("period"),
                        F.col(GRAIN_FLAGS[g]).alias("is_period_new"))
               for g, fmt in CLICK_GRAINS.items()]
    return flagged.withColumn("_g", F.explode(F.array(*entries))).select(
        "*", "_g.grain", "_g.period", "_g.is_period_new").drop("_g")


def user_measures() -> dict[str, Column]:
    """Traffic and new-versus-returning *users*: first-touch counting."""
    f = F.col("is_period_new")
    return {
        "pv": F.sum("count").cast("bigint"),
        "uv": F.sum(f).cast("bigint"),
        "new_count": F.sum("is_new").cast("bigint"),
        "old_count": F.sum(F.when((F.col("is_new") == 0) & (f == 1), 1).otherwise(0)).cast("bigint"),
    }


def visit_measures() -> dict[str, Column]:
    """New-versus-repeat *visits*: rows count, ``count`` is ignored."""
    f = F.col("is_period_new")
    return {
        "pv": F.count(F.lit(1)).cast("bigint"),
        "uv": F.sum(f).cast("bigint"),
        "new_count": F.sum(f).cast("bigint"),
        "old_count": F.sum(F.lit(1) - f).cast("bigint"),
    }


def channel_metric(flagged: DataFrame, dims: Sequence[str] = (),
                   measures: dict[str, Column] | Callable[[], dict[str, Column]] = user_measures,
                   offset_hours: int = 8) -> DataFrame:
    """Group flagged clicks by ``channel_id, *dims, grain, period`` and apply ``measures``.

    ``measures`` maps output names to aggregate expressions over the expanded
    rows (columns of the click plus ``grain, period, is_period_new``). This is
    the extension point for new channel metrics: pass new ``dims`` or measures.
    """
    m = measures() if callable(measures) else measures
    expanded = expand_click_grains(flagged, offset_hours)
    keys = ["channel_id", *dims, "grain", "period"]
    return expanded.groupBy(*keys).agg(*[c.alias(n) for n, c in m.items()])


def channel_hot(clicks: DataFrame) -> DataFrame:
    """All-time visits per channel: ``sum(count)``."""
    return clicks.groupBy("channel_id").agg(F.sum("count").cast("bigint").alias("visited"))


def top_channels(hot: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` channels with the most visits, ties by channel id; ``rank`` 1..k.

    ``orderBy().limit()`` runs as a distributed top-k (each partition keeps its
    best ``k``), so only ``k`` rows per partition reach the final merge.
    """
    from pyspark.sql import Window

    top = hot.orderBy(F.col("visited").desc(), F.col("channel_id").asc()).limit(k)
    w = Window.orderBy(F.col("visited").desc(), F.col("channel_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "channel_id", "visited")


def tumbling_channel_metric(flagged: DataFrame, size: str = "3 seconds",
                            measures: dict[str, Column] | None = None) -> DataFrame:
    """Per-channel sums over tumbling event-time windows aligned to the epoch."""
    m = measures or {
        "pv": F.sum("count").cast("bigint"),
        "new_users": F.sum("is_new").cast("bigint"),
        "day_uv": F.sum("is_day_new").cast("bigint"),
    }
    out = flagged.groupBy("channel_id", F.window("event_time", size).alias("w")).agg(
        *[c.alias(n) for n, c in m.items()])
    return out.select("channel_id", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), *m.keys())


def _rollup_measures(kind: str) -> dict[str, Column]:
    f = F.col("is_period_new")
    if kind == "visits":
        return {"pv": F.sum("rows").cast("bigint"), "uv": F.sum(f).cast("bigint"),
                "new_count": F.sum(f).cast("bigint"),
                "old_count": (F.sum("rows") - F.sum(f)).cast("bigint")}
    return {"pv": F.sum("pv").cast("bigint"), "uv": F.sum(f).cast("bigint"),
            "new_count": F.sum("is_new").cast("bigint"),
            "old_count": F.sum(F.when((F.col("is_new") == 0) & (f == 1), 1).otherwise(0)).cast("bigint")}


def channel_metrics_from_clicks(clicks: DataFrame, dims: Sequence[str] = (), kind: str = "users",
                                offset_hours: int = 8, history: DataFrame | None = None) -> DataFrame:
    """Channel metrics straight from valid clicks, decoding and shuffling them once.

    Clicks are first combined per (user, channel, UTC+8 hour, *dims) -- a
    map-side partial aggregation keeping the earliest visit key, the ``count``
    sum and the row count. However many clicks a user sends, a (user, channel)
    then holds at most one combined row per hour of the time span and split
    value, so the first-visit flags come from windows partitioned by (user,
    channel): a row is first in its hour, day, month or pair when its earliest
    key is the smallest there. All windows share the one shuffle by (user,
    channel) and one sort. ``kind`` is ``"users"`` (PV = sum of count, new/returning users)
    or ``"visits"`` (PV = clicks, new/repeat visits). ``history`` holds the last
    visits of earlier runs; the result then counts what ``clicks`` add to them.
    """
    hour = period(F.col("event_time"), CLICK_GRAINS["hour"], offset_hours)
    combined = (clicks.select("user_id", "channel_id", *dims, "count",
                              visit_key(F.col("event_time"), F.col("record_id")).alias("k"),
                              hour.alias("hour"))
                .groupBy("user_id", "channel_id", "hour", *dims)
                .agg(F.min("k").alias("k"), F.sum("count").alias("pv"), F.count(F.lit(1)).alias("rows")))
    if history is not None:
        combined = combined.unionByName(history_seeds(history, offset_hours), allowMissingColumns=True)
    counts = {} if history is None else {"_counts": after_history().cast("int")}
    flagged = with_first_keys(combined, tuple(CLICK_GRAINS), **counts)
    scopes = {"is_new": "pair", **{flag: grain for grain, flag in GRAIN_FLAGS.items()}}
    flagged = flagged.withColumns({
        flag: (F.col("k") == F.col(f"first_{scope}")).cast("int") for flag, scope in scopes.items()})
    if history is not None:
        flagged = (flagged.where(F.col("rows").isNotNull())
                   .withColumns({flag: F.col(flag) * F.col("_counts") for flag in scopes}))
    entries = [F.struct(F.lit(g).alias("grain"), wider_period("hour", g).alias("period"),
                        F.col(GRAIN_FLAGS[g]).alias("is_period_new"))
               for g in CLICK_GRAINS]
    expanded = flagged.withColumn("_g", F.explode(F.array(*entries))).select(
        "*", "_g.grain", "_g.period", "_g.is_period_new").drop("_g")
    m = _rollup_measures(kind)
    keys = ["channel_id", *dims, "grain", "period"]
    return expanded.groupBy(*keys).agg(*[c.alias(n) for n, c in m.items()])


def window_deltas_from_clicks(clicks: DataFrame, size: str = "3 seconds", offset_hours: int = 8) -> DataFrame:
    """Per-channel PV, new users and day-first visits over tumbling event-time windows.

    PV is a partial aggregation of the clicks per (channel, window). New users
    and day-first visits are the first-visit keys counted per (channel,
    window) of their own time. The two small aggregates join on (channel,
    window); no click is shuffled individually.
    """
    pv = clicks.groupBy("channel_id", F.window("event_time", size).alias("w")).agg(
        F.sum("count").cast("bigint").alias("pv"))
    firsts = (first_visit_keys(hour_minimums(clicks, None, offset_hours), offset_hours)
              .where((F.col("is_new") == 1) | (F.col("is_day_new") == 1))
              .groupBy("channel_id", F.window(key_time("k"), size).alias("w"))
              .agg(F.sum("is_new").cast("bigint").alias("new_users"),
                   F.sum("is_day_new").cast("bigint").alias("day_uv")))
    out = pv.join(firsts, ["channel_id", "w"], "left")
    return out.select("channel_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "pv", F.coalesce("new_users", F.lit(0)).alias("new_users"),
                      F.coalesce("day_uv", F.lit(0)).alias("day_uv"))


def retention_cohorts(clicks: DataFrame, offset_hours: int = 8) -> DataFrame:
    """Users of each channel by the month they were first seen and the months they came back in.

    A user belongs to the month of the earliest click on the channel. Clicks are
    first reduced to one row per (channel, user, month), so windows over one
    user's months stay small however many clicks the user sends.
    """
    active = clicks.select("channel_id", "user_id", period(
        F.col("event_time"), CLICK_GRAINS["month"], offset_hours).alias("active_month")).distinct()
    joined = F.min("active_month").over(Window.partitionBy("channel_id", "user_id"))
    users = (active.withColumn("cohort_month", joined).groupBy("channel_id", "cohort_month", "active_month")
             .agg(F.count(F.lit(1)).alias("users")))
    # Every user of a cohort is active in its first month.
    whole = F.max(F.when(F.col("active_month") == F.col("cohort_month"), F.col("users")))
    return users.withColumn("cohort_users", whole.over(Window.partitionBy("channel_id", "cohort_month"))).select(
        "channel_id", "cohort_month", "active_month", "users", "cohort_users")


def orders_by_last_channel(orders: DataFrame, clicks: DataFrame, offset_hours: int = 8) -> DataFrame:
    """Order count and paid amount per (channel, day of ordering); each order counts once.

    An order goes to the channel of its buyer's last click up to ``create_time``,
    a wall-clock time at ``offset_hours``; without one its channel is null.
    """
    bought = orders.select(
        "user_id", "pay_amount", F.date_format("create_time", "yyyy-MM-dd").alias("day"),
        F.concat(F.col("create_time").cast("string"), F.lit(f"{offset_hours:+03d}:00")).cast("timestamp").alias("ordered_at"))
    visits = clicks.select(F.col("user_id").cast("string").alias("visitor"), "event_time", "record_id", "channel_id")
    credited = asof_lookup(bought, visits, "user_id", "ordered_at", "visitor", "event_time",
                           ["event_time", "record_id"], ["channel_id"])
    return credited.groupBy("channel_id", "day").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("pay_amount").cast("decimal(28,2)").alias("pay_amount"))
