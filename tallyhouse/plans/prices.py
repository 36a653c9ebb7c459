"""Price index for separating inflation from real sales growth."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, product, unix_date, when

from tallyhouse.functions.dates import week_start
from tallyhouse.functions.measures import (
    money_sum,
    coalesce_one,
    coalesce_zero,
    safe_ratio,
)
from tallyhouse.period import DEFAULT_PERIOD, ReportingPeriod
from tallyhouse.plans.quality import median_prices, filter_priced_lines


def weekly_price_index(
    sales: DataFrame, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compute a chained ``price_index`` (base 100) and deflated sales per sender and reporting week.

    Each week-over-week link uses the products with a median price in both weeks, weighted by units
    sold over the whole period. A price that changes by a factor of two or more in one week is
    excluded from the link as a data entry error.
    """
    week_key = ["sender", "semana_inicio"]
    product_week_key = ["sender", "sku", "semana_inicio"]
    lines = filter_priced_lines(sales.where(period.in_weeks("fecha_cierre")))
    lines = lines.withColumn("semana_inicio", week_start("fecha_cierre"))
    totals = lines.groupBy(product_week_key).agg(
        F.sum("venta_unidades").alias("units"),
        money_sum("venta_importe").alias("amount"),
    )
    product_window = Window.partitionBy("sender", "sku")
    previous_week_window = product_window.orderBy(
        unix_date("semana_inicio")
    ).rangeBetween(-7, -7)
    price = col("median")
    previous_price = col("previous")
    weight = when(
        (price < 2 * previous_price) & (previous_price < 2 * price), col("weight")
    )
    chain_links = (
        totals.join(median_prices(lines, product_week_key), product_week_key)
        .withColumn("weight", F.sum("units").over(product_window).cast("decimal(18,0)"))
        .withColumn("previous", F.max(price).over(previous_week_window))
        .groupBy(week_key)
        .agg(
            count(weight).alias("matched_skus"),
            safe_ratio(F.sum(weight * price), F.sum(weight * previous_price)).alias(
                "link"
            ),
            money_sum("amount").alias("amount"),
        )
    )
    week_starts = explode(lit(period.mondays).cast("array<date>"))
    calendar = (
        lines.select("sender").distinct().withColumn("semana_inicio", week_starts)
    )
    price_index = 100 * product(coalesce_one("link")).over(
        Window.partitionBy("sender").orderBy(week_key[1])
    )
    return calendar.join(chain_links, week_key, "left").select(
        *week_key,
        coalesce_zero("matched_skus").alias("matched_skus"),
        price_index.alias("price_index"),
        coalesce_zero("amount").alias("amount"),
        (100 * coalesce_zero("amount").cast("double") / price_index).alias(
            "real_amount"
        ),
    )
