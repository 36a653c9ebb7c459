"""Customer identity, history and purchasing behaviour queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import curation
from tallyhouse.plans import customers, matching, territory
from tallyhouse.sources.dataset import read_master, read_sales
from tallyhouse.sources.warehouse import Warehouse


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's branch, location, debt and closure."""
    return customers.build_history(read_master(spark, data_dir))


def sales_as_of_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to its customer's distributor, location and debt as of the sale date."""
    return customers.sales_as_of(
        read_master(spark, data_dir), read_sales(spark, data_dir)
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers by recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(read_sales(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of first-time buyers."""
    return customers.cohort_retention(read_sales(spark, data_dir))


def visit_day_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often customers buy on their planned visit day, per distributor and route day."""
    return customers.visit_day_adherence(
        read_master(spark, data_dir), read_sales(spark, data_dir)
    )


def customer_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate customer pairs by fuzzy matching names within each city."""
    return matching.find_similar_names(read_master(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer codes into businesses using shared tax ids and phone numbers."""
    return matching.resolve_identities(read_master(spark, data_dir))


def branch_territory_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find branches within a kilometre of a branch served by another distributor."""
    return territory.overlapping_sites(read_master(spark, data_dir))


def build_business_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one golden record per business, with its best contacts and total debt and sales."""
    master = read_master(spark, data_dir)
    sales = read_sales(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    curation.build_business_master(warehouse, master, sales)
    return warehouse.read(curation.BUSINESSES)
