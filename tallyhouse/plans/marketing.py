"""Sales reports by product, region and sale terms. Each sale is counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, grouping, isnull, lit, size, struct, when

from tallyhouse.functions.dates import week_start
from tallyhouse.functions.measures import money_sum, coalesce_zero, safe_ratio
from tallyhouse.functions.text import normalize_label
from tallyhouse.operators.itemsets import frequent_itemsets
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import add_running_totals, top_n_per_group
from tallyhouse.period import DEFAULT_PERIOD, ReportingPeriod
from tallyhouse.plans.customers import filter_purchases
from tallyhouse.plans.marts import product_names, reported_sales
from tallyhouse.plans.master import get_customers_with_distributor


def filter_totals(
    master: DataFrame,
    sales: DataFrame,
    stock: DataFrame,
    period: ReportingPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Compute sales and exact buyer counts for all distributor, province and week filter choices.

    Each customer has one distributor and one province. After pre-aggregating sales per customer,
    by week and across all weeks, buyers are a row count and the cube needs no distinct aggregate.
    """
    lines = reported_sales(
        sales,
        get_customers_with_distributor(master, "provincia"),
        product_names(stock),
        period,
    )
    buyer_cols = ["cliente", "distribuidor", "provincia"]
    buyer_totals = lines.groupingSets(
        [[*buyer_cols, "semana_inicio"], buyer_cols], *buyer_cols, "semana_inicio"
    ).agg(
        F.sum("venta_importe").alias("amount"), F.sum("venta_unidades").alias("units")
    )
    region_sets = [["distribuidor", "provincia"], ["distribuidor"], ["provincia"], []]
    return buyer_totals.groupingSets(
        [[*cols, "semana_inicio"] for cols in region_sets],
        *region_sets[0],
        "semana_inicio"
    ).agg(
        (grouping("distribuidor") == 1).alias("all_distributors"),
        (grouping("provincia") == 1).alias("all_provinces"),
        isnull("semana_inicio").alias("all_weeks"),
        money_sum("amount").alias("amount"),
        F.sum("units").alias("units"),
        F.count("*").alias("buyers"),
    )


def top_products(
    master: DataFrame,
    sales: DataFrame,
    stock: DataFrame,
    period: ReportingPeriod = DEFAULT_PERIOD,
    count: int = 5,
) -> DataFrame:
    """Return the top ``count`` named products by period revenue per distributor and province."""
    named_products = product_names(stock).where(col("producto").isNotNull())
    region_cols = ["distribuidor", "provincia"]
    totals = (
        reported_sales(
            sales,
            get_customers_with_distributor(master, "provincia"),
            named_products,
            period,
        )
        .groupBy(*region_cols, "producto")
        .agg(
            coalesce_zero(money_sum("venta_importe")).alias("amount"),
            coalesce_zero(F.sum("venta_unidades")).alias("units"),
        )
    )
    ranked = top_n_per_group(totals, region_cols, [desc("amount"), "producto"], count)
    return ranked.select(*region_cols, "rank_no", "producto", "amount", "units")


def abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by revenue and classify each by the cumulative share of higher-ranked ones."""
    amount = col("amount")
    revenues = (
        sales.where(col("sku").isNotNull())
        .groupBy("sku")
        .agg(money_sum("venta_importe").alias("amount"))
        .where(amount > 0)
    )
    ranked = add_running_totals(
        revenues, [amount.desc(), "sku"], {"amount": amount, "rows": lit(1)}
    )
    running_total = col("running_amount")
    total = col("total_amount")
    scaled_prior_total = (running_total - amount) * 100
    abc_class = when(scaled_prior_total < total * a_percent, "A").when(
        scaled_prior_total < total * b_percent, "B"
    )
    return ranked.select(
        "sku",
        amount,
        col("running_rows").alias("rank_no"),
        safe_ratio(running_total, total).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def terms_mix(sales: DataFrame) -> DataFrame:
    """Break down each sender's weekly sales by normalized sale terms.

    Sales are pre-aggregated so that normalization runs once per group instead of once per row.
    """
    week_key = ["sender", "semana_inicio"]
    sales_by_terms = (
        sales.where(col("fecha_cierre").isNotNull())
        .groupBy(
            "sender",
            week_start("fecha_cierre").alias("semana_inicio"),
            "condicion_venta",
        )
        .agg(F.count("*").alias("sales_rows"), F.sum("venta_importe").alias("amount"))
        .groupBy(*week_key, normalize_label("condicion_venta").alias("terms"))
        .agg(
            F.sum("sales_rows").alias("sales_rows"),
            coalesce_zero(money_sum("amount")).alias("amount"),
        )
    )
    totals = sales_by_terms.groupBy(week_key).agg(F.sum("amount").alias("total"))
    amount_share = safe_ratio(col("amount"), col("total")).alias("amount_share")
    return lookup_join(sales_by_terms, totals, week_key).select(
        *sales_by_terms.columns, amount_share
    )


def frequent_product_sets(
    sales: DataFrame, min_support_percent: int = 1, max_size: int = 4
) -> DataFrame:
    """Find frequent product itemsets and their lift, using one basket per customer and day."""
    basket_items = filter_purchases(sales).where(col("sku").isNotNull())
    basket_items = basket_items.select(struct("cliente", "fecha_cierre"), "sku").toDF(
        "basket", "item"
    )
    return frequent_itemsets(basket_items, min_support_percent, max_size).select(
        col("items").alias("skus"),
        size("items").cast("bigint").alias("set_size"),
        "baskets",
        "lift",
    )
