"""Executive reports aggregated by distributor, without double counting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from tallyhouse.functions.measures import (
    MONEY_TOTAL,
    positive_or_null,
    money_sum,
    coalesce_zero,
    safe_ratio,
)
from tallyhouse.period import DEFAULT_PERIOD, ReportingPeriod
from tallyhouse.plans.marts import logistics_from_feeds, product_names, reported_sales
from tallyhouse.plans.master import get_customers_with_distributor
from tallyhouse.plans.star import Grain


def scorecard(
    master: DataFrame,
    sales: DataFrame,
    stock: DataFrame,
    period: ReportingPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Combine sales, overdue debt and stock availability from the three key-grain marts.

    Each input is aggregated to one row per distributor before the join to avoid fan-out.
    """
    sales_metrics = (
        reported_sales(
            sales, get_customers_with_distributor(master), product_names(stock), period
        )
        .groupBy("distribuidor")
        .agg(
            money_sum("venta_importe").alias("sales_amount"),
            F.sum("venta_unidades").alias("sales_units"),
        )
    )
    debt = positive_or_null("deuda_vencida")
    debt_metrics = (
        get_customers_with_distributor(master, "deuda_vencida")
        .groupBy("distribuidor")
        .agg(
            count("*").alias("customers"),
            count(debt).alias("debtors"),
            money_sum(debt).alias("overdue_debt"),
        )
    )
    stock_metrics = (
        logistics_from_feeds(master, stock, period, Grain.KEY)
        .groupBy("distribuidor")
        .agg(
            count_distinct("sku").alias("skus_stocked"),
            safe_ratio(count_if(col("stock") <= 0), count("stock")).alias(
                "stockout_share"
            ),
        )
    )
    total_cols = [
        "sales_amount",
        "sales_units",
        "customers",
        "debtors",
        "overdue_debt",
        "skus_stocked",
    ]
    return (
        sales_metrics.join(debt_metrics, "distribuidor", "full")
        .join(stock_metrics, "distribuidor", "full")
        .select(
            "distribuidor",
            *(coalesce_zero(name).alias(name) for name in total_cols),
            "stockout_share"
        )
        .withColumn(
            "debt_to_sales", safe_ratio(col("overdue_debt"), col("sales_amount"))
        )
    )


def weekly_trend(
    master: DataFrame,
    sales: DataFrame,
    stock: DataFrame,
    period: ReportingPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Compute sales, growth, running total and share per distributor and reporting week.

    The windows run over pre-aggregated totals, with one row per distributor and week.
    """
    week = col("semana_inicio")
    amount = col("amount")
    weekly_sales = (
        reported_sales(
            sales, get_customers_with_distributor(master), product_names(stock), period
        )
        .groupBy("distribuidor", week)
        .agg(money_sum("venta_importe").alias("amount"))
    )
    # The map holds at most one entry per reporting week.
    gap_filled = (
        weekly_sales.groupBy("distribuidor")
        .agg(map_from_entries(collect_list(struct(week, amount))).alias("amounts"))
        .withColumn("semana_inicio", explode(lit(period.mondays).cast("array<date>")))
        .select(
            "distribuidor",
            week,
            coalesce_zero(try_element_at("amounts", week)).alias("amount"),
        )
    )
    running_window = Window.partitionBy("distribuidor").orderBy(week)
    previous_amount = lag(amount).over(running_window)
    return gap_filled.withColumns(
        {
            "running_amount": F.sum(amount).over(running_window).cast(MONEY_TOTAL),
            "growth": safe_ratio(amount - previous_amount, previous_amount),
            "week_share": safe_ratio(
                amount, F.sum(amount).over(Window.partitionBy(week))
            ),
        }
    )
