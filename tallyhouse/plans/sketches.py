"""Approximate aggregates from bounded-size sketches, where exact ones would shuffle every value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
)

from tallyhouse.functions.dates import month_start, week_start
from tallyhouse.functions.measures import from_cents
from tallyhouse.plans.customers import filter_purchases

# 2^13 HyperLogLog registers: at most 8 KiB per sketch, and a standard error of about 1.1%.
BUYER_SKETCH_BITS = 13

# A KLL sketch of this size takes about 200 KB and keeps the rank error within 0.04%.
QUANTILE_SKETCH_SIZE = 8_192


def weekly_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of distinct buyers per product and week."""
    return (
        filter_purchases(sales)
        .where(col("sku").isNotNull())
        .groupBy("sku", week_start("fecha_cierre").alias("semana_inicio"))
        .agg(hll_sketch_agg("cliente", BUYER_SKETCH_BITS).alias("sketch"))
    )


def estimated_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per product, both weekly and overall (null ``semana_inicio``)."""
    all_weeks = sketches.groupBy("sku").agg(hll_union_agg("sketch").alias("sketch"))
    return sketches.unionByName(all_weeks, allowMissingColumns=True).select(
        "sku", "semana_inicio", hll_sketch_estimate("sketch").alias("buyers")
    )


def amount_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of line amounts per sender and month.

    The sketches store integer cents, so every estimate is an amount that occurs in its group.
    """
    cents = (col("venta_importe") * 100).cast("bigint")
    sketch = kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE)
    estimates = kll_sketch_get_quantile_bigint(
        sketch, lit([p / 100 for p in percentiles])
    )
    return (
        sales.dropna(subset=["fecha_cierre", "venta_importe"])
        .groupBy("sender", month_start("fecha_cierre").alias("month_start"))
        .agg(
            count("*").alias("sales_rows"),
            *(
                from_cents(estimates[i]).alias(f"p{p}")
                for i, p in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitters(
    sales: DataFrame,
    columns: Sequence[str] = ("cliente", "sucursal", "sku"),
    min_percent: int = 1,
) -> DataFrame:
    """Find the codes that account for at least ``min_percent`` of the rows.

    A Misra-Gries sketch yields at most 100 / ``min_percent`` candidates per column, with no false
    negatives. A second pass counts only those candidates.
    """
    candidates = sales.freqItems(list(columns), min_percent / 100).first()
    candidate_cols = {
        name: when(col(name).isin(codes), col(name).cast("string"))
        for name, codes in zip(columns, candidates)
    }
    return (
        sales.withColumns(candidate_cols)
        .unpivot([], list(columns), "key_column", "code")
        .dropna()
        .groupBy("key_column", "code")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", sales.agg(count("*")).scalar())
        .where(col("estimated_rows") * 100 >= col("total_rows") * min_percent)
    )
