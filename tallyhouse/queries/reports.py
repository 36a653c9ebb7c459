"""Reports for the executive, marketing, finance and logistics teams."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import (
    executive,
    finance,
    logistics,
    marketing,
    prices,
    returns,
    sketches,
    transfers,
)
from tallyhouse.sources.dataset import read_feeds, read_master, read_sales, read_stock
from tallyhouse.sources.warehouse import Warehouse

BUYER_SKETCHES_TABLE = "dm.compradores_semanales"


def executive_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, overdue debt and stock availability for each distributor."""
    return executive.scorecard(*read_feeds(spark, data_dir))


def executive_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distributor's weekly sales with growth, running total and weekly share."""
    return executive.weekly_trend(*read_feeds(spark, data_dir))


def marketing_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and distinct buyers over a cube of distributor, province and week."""
    return marketing.filter_totals(*read_feeds(spark, data_dir))


def marketing_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per distributor and province."""
    return marketing.top_products(*read_feeds(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of revenue."""
    return marketing.abc_classes(read_sales(spark, data_dir))


def sales_terms_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each distributor's weekly sales by normalized sale terms."""
    return marketing.terms_mix(read_sales(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products bought by a customer on the same day."""
    return marketing.frequent_product_sets(read_sales(spark, data_dir))


def approx_weekly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a buyer sketch per product and week, then estimate distinct buyers from them."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        BUYER_SKETCHES_TABLE,
        sketches.weekly_buyer_sketches(read_sales(spark, data_dir)),
    )
    return sketches.estimated_buyers(warehouse.read(BUYER_SKETCHES_TABLE))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of line amounts per distributor and month."""
    return sketches.amount_quantiles(read_sales(spark, data_dir))


def finance_debt_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up overdue debt by distributor, province and city, with subtotals and exact medians."""
    return finance.debt_by_region(read_master(spark, data_dir))


def finance_top_debtors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distributor's top 20 debtors, with contacts and their share of its debt."""
    return finance.top_debtors(read_master(spark, data_dir))


def finance_debt_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each debtor's debt with its purchases, flagging inactive and closed customers."""
    return finance.debt_to_sales(
        read_master(spark, data_dir), read_sales(spark, data_dir)
    )


def finance_debt_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each debtor has been continuously in debt as of the end of the period."""
    return finance.debt_aging(read_master(spark, data_dir))


def finance_weekly_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distributor's overdue debt as known at the end of each week."""
    return finance.weekly_debt(read_master(spark, data_dir))


def logistics_weekly_closing_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly closing stock per product, summed across branches but never across dates."""
    return logistics.weekly_closing_stock(read_stock(spark, data_dir))


def stock_daily_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill stock levels for every branch, product and day of the period."""
    return logistics.forward_fill_daily(read_stock(spark, data_dir))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stockout periods per branch and product, with their restock dates."""
    return logistics.stockout_periods(read_stock(spark, data_dir))


def stockout_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each branch's lost unit sales on days it opened with a product out of stock."""
    return logistics.lost_sales(
        read_sales(spark, data_dir), read_stock(spark, data_dir)
    )


def stock_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock levels corrected by a later delivery, with original and current values."""
    return logistics.corrections(read_stock(spark, data_dir))


def stock_days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of cover for each branch's stock, flagging empty, low and idle stock."""
    return logistics.days_of_cover(
        read_sales(spark, data_dir), read_stock(spark, data_dir)
    )


def stock_implied_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer goods receipts and shrinkage per branch and product from stock and sales."""
    return logistics.implied_movements(
        read_sales(spark, data_dir), read_stock(spark, data_dir)
    )


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers from each distributor's overstocked branches to its understocked ones."""
    return transfers.transfer_plan(*read_feeds(spark, data_dir))


def weekly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each distributor's chained weekly price index and sales at constant prices."""
    return prices.weekly_price_index(read_sales(spark, data_dir))


def returns_matched_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match returned units to their original purchases, keeping unmatched returns."""
    return returns.match_returns(read_sales(spark, data_dir))
