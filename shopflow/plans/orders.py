"""Order jobs over the keyed order replica: scan, decode, widen and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import orders as O
from shopflow.operators.tables import scan_keyed_table
from shopflow.session import work_path
from shopflow.sources.tables import read_table, write_partitioned


def wide_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.widen_orders(O.decode_orders(read_table(spark, data_dir, "order_replica")))


def order_replica_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every replica row as its key and a JSON object of its non-null cells."""
    return scan_keyed_table(read_table(spark, data_dir, "order_replica"))


def decode_order_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order columns from the replica's text cells."""
    return O.decode_orders(read_table(spark, data_dir, "order_replica"))


def widen_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded orders with day, month and year of creation."""
    return wide_orders(spark, data_dir)


def expand_order_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dated order as one row per day, month and year grain."""
    return O.expand_order_grains(wide_orders(spark, data_dir)).select(
        "row_key", "grain", "period", "pay_method", "merchant_id", "pay_amount")


def payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid amount and order count per payment method by day, month and year."""
    return O.order_totals(wide_orders(spark, data_dir), ["pay_method"])


def merchant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid amount and order count per merchant by day, month and year."""
    return O.order_totals(wide_orders(spark, data_dir), ["merchant_id"])


def order_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid amount and order count per day, month and year over all orders."""
    return O.order_totals(wide_orders(spark, data_dir))


def write_order_analysis(totals: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write ``dimension`` rows to one table per dimension (``analysis_payment``, ``analysis_merchant``).

    The totals are written once, partitioned by dimension; each dimension's
    table is then copied out of its partition. Tables are read back with the
    written schema, so empty input gives empty tables.
    """
    from pyspark.sql import functions as F

    tables = {"pay_method": "analysis_payment", "merchant_id": "analysis_merchant"}
    stored = write_partitioned(totals, f"{root}/analysis", ["dimension"])
    spark = totals.sparkSession
    out = {}
    for dim, table in tables.items():
        part = stored.where(F.col("dimension") == dim).drop("dimension")
        part.write.parquet(f"{root}/{table}")
        out[dim] = spark.read.schema(part.schema).parquet(f"{root}/{table}")
    return out


def order_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the replica once and write payment-method and merchant totals tables."""
    from pyspark.sql import functions as F

    totals = O.order_totals_by_dimension(wide_orders(spark, data_dir), ["pay_method", "merchant_id"])
    tables = write_order_analysis(totals, work_path(spark, "order_totals"))
    parts = [df.select(F.lit(dim).alias("dimension"), "*") for dim, df in tables.items()]
    return parts[0].unionByName(parts[1]).select(
        "dimension", "dim_value", "grain", "period", "pay_amount", "order_count")
