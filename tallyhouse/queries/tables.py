"""Dimensions, facts and marts, each computed independently from the feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.ordering import sort_rows
from tallyhouse.plans import marts, star
from tallyhouse.plans.star import Grain
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import read_feeds, read_master, read_sales, read_stock


def dim_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the branch dimension: one row per master row, with deterministic, consecutive ids."""
    return star.dim_branch(read_master(spark, data_dir))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: contacts, debt and a deterministic id for each master row."""
    return star.dim_customer(read_master(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from each distinct name, code and unit in the stock feed."""
    return star.dim_product(read_stock(spark, data_dir))


def dim_distributor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the distributor dimension, with a representative location and dashboard filters."""
    return star.dim_distributor(read_master(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: each date in sales or stock, with its ISO week and week start."""
    return star.dim_date(read_sales(spark, data_dir), read_stock(spark, data_dir))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact with surrogate keys; duplicate dimension codes fan out sales lines."""
    return _fact_sales(spark, data_dir, Grain.ROW)


def fact_sales_key_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact with surrogate keys and exactly one row per sales line."""
    return _fact_sales(spark, data_dir, Grain.KEY)


def fact_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stock snapshot fact, with one row per stock row and master row of its branch."""
    return star.fact_stock(read_stock(spark, data_dir), dim_branch(spark, data_dir))


def mart_finance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the finance mart: debt, location and contacts of each master row with a distributor."""
    return marts.finance(dim_customer(spark, data_dir))


def mart_finance_key_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the finance mart with one row per customer to avoid double-counting debt."""
    return marts.finance(star.dim_customer(read_master(spark, data_dir), Grain.KEY))


def mart_logistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the logistics mart: the period's stock, sorted by date, distributor and product."""
    mart = marts.logistics_from_feeds(
        read_master(spark, data_dir), read_stock(spark, data_dir)
    )
    return sort_rows(mart, marts.LOGISTICS_ORDER)


def mart_logistics_key_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the logistics mart with one description per branch and product to avoid fan-out."""
    master = read_master(spark, data_dir)
    stock = read_stock(spark, data_dir)
    return marts.logistics_from_feeds(master, stock, grain=Grain.KEY)


def mart_marketing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marketing mart: weekly sales by product and location, in week/distributor order."""
    return sort_rows(
        marts.marketing_from_feeds(*read_feeds(spark, data_dir)), marts.MARKETING_ORDER
    )


def mart_marketing_key_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marketing mart counting each sale once, so amounts and units are not inflated."""
    return marts.marketing_from_feeds(*read_feeds(spark, data_dir), grain=Grain.KEY)


def _fact_sales(spark: SparkSession, data_dir: str, grain: Grain) -> DataFrame:
    master, sales, stock = read_feeds(spark, data_dir)
    builders = [
        partial(star.dim_branch, master, grain),
        partial(star.dim_customer, master, grain),
    ]
    branches, customers = run_concurrently(spark, builders)
    return star.fact_sales(
        sales, branches, customers, star.dim_product(stock, grain), grain
    )
