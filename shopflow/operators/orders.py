"""Order decoding, calendar widening and totals by payment method, merchant and period.

Orders come from a schemaless replica: a row key plus a text map of cells.
Money is parsed as ``DECIMAL(18,2)`` so sums are exact and independent of row
order; dirty amounts (``N/A``, thousands separators, empty text) become null
instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.periods import ORDER_GRAINS
from shopflow.operators.rules import strip_space

_AMOUNT = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"
_INT = r"^[+-]?[0-9]+$"
_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"

# Order cell names (camelCase on the wire) and their column names.
ORDER_FIELDS = {
    "orderId": "order_id", "userId": "user_id", "merchantId": "merchant_id",
    "commodityId": "commodity_id", "payMethod": "pay_method", "orderAmount": "order_amount",
    "benefitAmount": "benefit_amount", "voucherAmount": "voucher_amount",
    "payAmount": "pay_amount", "activityNum": "activity_num", "createTime": "create_time",
    "payTime": "pay_time",
}


def parse_amount(text: Column) -> Column:
    """Trimmed plain decimal with at most two decimals -> DECIMAL(18,2); anything else null."""
    t = strip_space(text)
    return F.when(t.rlike(_AMOUNT), t.try_cast("decimal(18,2)"))


def parse_int(text: Column) -> Column:
    t = strip_space(text)
    return F.when(t.rlike(_INT), t.try_cast("int"))


def parse_wall_clock(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.fraction]`` as a zone-less timestamp; impossible dates give null."""
    return F.when(text.rlike(_DATETIME), text.try_cast("timestamp_ntz"))


def decode_orders(replica: DataFrame, key: str = "row_key", cells: str = "cells") -> DataFrame:
    """Typed order columns from ``(row_key, cells)`` replica rows; one row per replica row."""
    cell = {wire: F.try_element_at(F.col(cells), F.lit(wire)) for wire in ORDER_FIELDS}
    return replica.select(
        F.col(key).alias("row_key"),
        cell["orderId"].alias("order_id"),
        cell["userId"].alias("user_id"),
        cell["merchantId"].alias("merchant_id"),
        cell["commodityId"].alias("commodity_id"),
        cell["payMethod"].alias("pay_method"),
        parse_amount(cell["orderAmount"]).alias("order_amount"),
        parse_amount(cell["benefitAmount"]).alias("benefit_amount"),
        parse_amount(cell["voucherAmount"]).alias("voucher_amount"),
        parse_amount(cell["payAmount"]).alias("pay_amount"),
        parse_int(cell["activityNum"]).alias("activity_num"),
        parse_wall_clock(cell["createTime"]).alias("create_time"),
        parse_wall_clock(cell["payTime"]).alias("pay_time"),
    )


def widen_orders(orders: DataFrame) -> DataFrame:
    """Add ``day, month, year`` text of ``create_time`` (creation, not payment), no zone applied."""
    return orders.withColumns({g: F.date_format(F.col("create_time"), fmt)
                               for g, fmt in ORDER_GRAINS.items()})


def expand_order_grains(wide: DataFrame) -> DataFrame:
    """One row per dated order and grain: ``grain, period`` from day, month and year."""
    dated = wide.where(F.col("create_time").isNotNull())
    entries = F.array(*[F.struct(F.lit(g).alias("grain"), F.col(g).alias("period"))
                        for g in ORDER_GRAINS])
    return dated.withColumn("_g", F.explode(entries)).select("*", "_g.grain", "_g.period").drop("_g")


def _totals() -> list[Column]:
    return [F.sum("pay_amount").alias("pay_amount"), F.count(F.lit(1)).alias("order_count")]


def order_totals(wide: DataFrame, dims: Sequence[str] = ()) -> DataFrame:
    """Exact paid amount and order count per ``dims``, grain and period (unpaid orders count too)."""
    keys = [*dims, "grain", "period"]
    return expand_order_grains(wide).groupBy(*keys).agg(*_totals()).select(
        *keys, F.col("pay_amount").cast("decimal(28,2)"), "order_count")


def order_totals_by_dimension(wide: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Totals for several dimensions in one pass: ``dimension, dim_value, grain, period``.

    Each order is expanded once per (dimension, grain) inside one stage, so the
    replica is scanned once and a single aggregation serves every dimension.
    """
    dated = wide.where(F.col("create_time").isNotNull())
    entries = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dim_value"),
                                 F.lit(g).alias("grain"), F.col(g).alias("period"))
                        for d in dims for g in ORDER_GRAINS])
    expanded = dated.select(F.explode(entries).alias("_e"), "pay_amount").select("_e.*", "pay_amount")
    keys = ["dimension", "dim_value", "grain", "period"]
    return expanded.groupBy(*keys).agg(*_totals()).select(
        *keys, F.col("pay_amount").cast("decimal(28,2)"), "order_count")
