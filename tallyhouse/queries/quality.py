"""Data quality checks on the feeds, and feed-to-mart reconciliations."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import curation
from tallyhouse.plans import quality, reconciliation, sketches
from tallyhouse.sources.dataset import read_feeds, read_master, read_sales, read_stock
from tallyhouse.sources.warehouse import Warehouse


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and skew for every feed column."""
    master, sales, stock = read_feeds(spark, data_dir)
    return quality.column_profile(
        {"maestro": master, "ventas": sales, "stock_periodo": stock}
    )


def master_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate branch and customer codes in the master and the sales rows they fan out."""
    return quality.key_conflicts(
        read_master(spark, data_dir), read_sales(spark, data_dir)
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes in sales and stock with no matching dimension row."""
    return quality.orphan_keys(*read_feeds(spark, data_dir))


def product_code_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched product codes in sales that are misspellings of codes in the stock feed."""
    return quality.code_aliases(
        read_sales(spark, data_dir), read_stock(spark, data_dir)
    )


def product_description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product codes with multiple names or units, which fan out sales and stock joins."""
    return quality.description_conflicts(read_stock(spark, data_dir))


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the marketing mart with raw sales, reporting drop reasons and join fan-out."""
    return reconciliation.reconcile_sales(*read_feeds(spark, data_dir))


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the logistics mart with raw stock, reporting drop reasons and join fan-out."""
    return reconciliation.reconcile_stock(
        read_master(spark, data_dir), read_stock(spark, data_dir)
    )


def sales_drop_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales by dropping lines that a distributor resent in a later delivery."""
    return quality.drop_resent_rows(read_sales(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag from business date to arrival for each distributor's sales and stock rows."""
    sales = read_sales(spark, data_dir)
    stock = read_stock(spark, data_dir)
    return quality.late_arrivals({"ventas": sales, "stock_periodo": stock})


def sales_outside_customer_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales booked before a customer's signup date or after its closure date."""
    master = read_master(spark, data_dir)
    sales = read_sales(spark, data_dir)
    return quality.sales_outside_customer_lifetime(master, sales)


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales lines whose unit price is far from the product's weekly median."""
    return quality.unit_price_outliers(read_sales(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, branches and products that account for at least 1% of sales lines."""
    return sketches.find_heavy_hitters(read_sales(spark, data_dir))


def build_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid sales, quarantine the rest and return each line's outcome."""
    warehouse = Warehouse.scratch(spark)
    curation.build_clean_sales(warehouse, *read_feeds(spark, data_dir))
    return warehouse.read(curation.CLEAN_SALES).union(
        warehouse.read(curation.QUARANTINED_SALES)
    )
