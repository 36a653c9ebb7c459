"""Price elasticity of demand, estimated from sales lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, ln, regr_intercept, regr_r2, regr_slope

from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.quality import median_prices, filter_priced_lines


def price_elasticity(
    sales: DataFrame, outlier_factor: int = 5, min_lines: int = 30
) -> DataFrame:
    """Fit a least-squares regression of ln(units) on ln(unit price) for each product.

    Lines priced more than ``outlier_factor`` times above or below the product's median are dropped
    as data entry errors. The regressions are aggregates, so all products are fitted in one pass
    without collecting any product's rows.
    """
    price = col("cents")
    units = col("venta_unidades")
    median = col("median")
    lines = filter_priced_lines(sales).where(price > 0)
    x, y = ln(price / 100), ln(units)
    return (
        lookup_join(lines, median_prices(lines, ["sku"]), "sku")
        .where((price <= median * outlier_factor) & (price * outlier_factor >= median))
        .groupBy("sku")
        .agg(
            count("*").alias("sales_rows"),
            regr_slope(y, x).alias("elasticity"),
            regr_intercept(y, x).alias("intercept"),
            regr_r2(y, x).alias("r_squared"),
            ((F.min(price) < F.max(price)) & (F.min(units) < F.max(units))).alias(
                "varies"
            ),
        )
        .where(col("varies") & (col("sales_rows") >= min_lines))
        .drop("varies")
    )
