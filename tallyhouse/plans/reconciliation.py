"""Reconcile mart totals with the feeds, accounting for dropped rows and join fan-out.

Fan-out is computed from the dimension row count per code, without generating the duplicate rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from tallyhouse.functions.measures import money_sum, coalesce_one, coalesce_zero
from tallyhouse.operators.joins import lookup_join
from tallyhouse.period import DEFAULT_PERIOD, ReportingPeriod
from tallyhouse.plans.star import count_rows_per_code, dim_product


def reconcile_sales(
    master: DataFrame,
    sales: DataFrame,
    stock: DataFrame,
    period: ReportingPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Reconcile raw sales with the fact table and marketing mart, by sender and status (``fate``).

    ``fact_rows`` sums to the sales fact's row count and ``mart_amount`` to the mart's total.
    """
    customer_counts = master.groupBy("cliente").agg(
        count("*").alias("customers"), count("distribuidor").alias("served")
    )
    lines = lookup_join(
        _with_join_fanout(sales, master, stock), customer_counts, "cliente", "left"
    )
    status = (
        when(~period.in_weeks("fecha_cierre").eqNullSafe(True), "outside_period")
        .when(isnull("customers"), "unknown_customer")
        .when(col("served") == 0, "no_distributor")
        .when(isnull("products"), "unknown_sku")
        .otherwise("reported")
    )
    fact_fanout = (
        coalesce_one("branches") * coalesce_one("customers") * coalesce_one("products")
    )
    mart_fanout = (
        coalesce_one("branches") * col("served") * col("products") * col("products")
    )
    mart_amount = when(col("fate") == "reported", col("amount") * col("in_mart"))
    return (
        lines.groupBy("sender", status.alias("fate"), mart_fanout.alias("in_mart"))
        .agg(
            count("*").alias("rows"),
            F.sum("venta_importe").alias("amount"),
            F.sum(fact_fanout).alias("in_fact"),
        )
        .groupBy("sender", "fate")
        .agg(
            F.sum("rows").alias("raw_rows"),
            coalesce_zero(money_sum("amount")).alias("raw_amount"),
            F.sum("in_fact").alias("fact_rows"),
            coalesce_zero(money_sum(mart_amount)).alias("mart_amount"),
        )
    )


def reconcile_stock(
    master: DataFrame, stock: DataFrame, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Reconcile raw, fact and logistics mart stock row counts, by sender and status (``fate``)."""
    distributors = master.select("distribuidor", lit(True).alias("is_known")).distinct()
    levels = lookup_join(
        _with_join_fanout(stock, master, stock), distributors, "distribuidor", "left"
    )
    status = (
        when(~period.in_days("fecha_cierre").eqNullSafe(True), "outside_period")
        .when(isnull("branches"), "unknown_branch")
        .when(isnull("is_known"), "unknown_distributor")
        .when(isnull("sku"), "no_sku")
        .otherwise("reported")
    )
    mart_fanout = when(col("fate") == "reported", col("branches") * col("products"))
    return (
        levels.withColumn("fate", status)
        .groupBy("sender", "fate")
        .agg(
            count("*").alias("raw_rows"),
            F.sum(coalesce_one("branches")).alias("fact_rows"),
            coalesce_zero(F.sum(mart_fanout)).alias("mart_rows"),
        )
    )


def _with_join_fanout(df: DataFrame, master: DataFrame, stock: DataFrame) -> DataFrame:
    df = lookup_join(
        df, count_rows_per_code(dim_product(stock), "sku", "products"), "sku", "left"
    )
    return lookup_join(
        df, count_rows_per_code(master, "sucursal", "branches"), "sucursal", "left"
    )
