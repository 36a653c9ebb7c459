"""Queries that replay stored deliveries through the incremental jobs in arrival order."""

from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.dates import (
    timestamp_ntz_literal,
    timestamp_to_date,
    month_start,
)
from tallyhouse.functions.measures import MONEY_TOTAL
from tallyhouse.jobs import incremental
from tallyhouse.jobs.layers import MARKETING, MART_TABLES, control_totals
from tallyhouse.jobs.merging import monthly_batches, slices_of
from tallyhouse.operators.frames import create_literal_df, union_all
from tallyhouse.plans import marts
from tallyhouse.sources.dataset import read_feeds, read_landing, read_master, read_stock
from tallyhouse.sources.feeds import FEEDS, SALES
from tallyhouse.sources.warehouse import Warehouse


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert monthly master batches, keeping one current row and a stable id per customer."""
    master = read_master(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for batch in monthly_batches(master):
        incremental.merge_customers(warehouse, batch)
    return warehouse.read(incremental.CURRENT_CUSTOMERS)


def stock_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert monthly stock batches into daily snapshots; corrections overwrite earlier levels."""
    stock = read_stock(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for batch in monthly_batches(stock):
        incremental.merge_stock(warehouse, batch)
    return warehouse.read(incremental.STOCK_SNAPSHOTS)


def marketing_incremental_refresh(
    spark: SparkSession, data_dir: str, last_run: date = date(2025, 11, 10)
) -> DataFrame:
    """Refresh the marketing mart with sales landed since ``last_run`` and return the changes."""
    master, sales, stock = read_feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    is_old = _landed_before(last_run)
    old_sales = sales.where(is_old)
    incremental.refresh_marketing(warehouse, master, old_sales, stock, old_sales)
    previous_mart = warehouse.read(MARKETING)
    incremental.refresh_marketing(warehouse, master, sales, stock, sales.where(~is_old))
    return marts.marketing_changes(previous_mart, warehouse.read(MARKETING))


def raw_append_new_files(
    spark: SparkSession, data_dir: str, first_run: date = date(2025, 11, 1)
) -> DataFrame:
    """Append sales files in three runs, the last a no-op, and return the ingestion log."""
    zone = read_landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for visible_zone in (zone.where(_landed_before(first_run)), zone, zone):
        incremental.append_new_files(visible_zone, warehouse, SALES)
    return incremental.appended_files(warehouse, SALES, "venta_importe")


def warehouse_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each month's new files into the key-grain marts and return control totals per run."""
    zone = read_landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    deliveries = zone.files.where(reduce(or_, (feed.is_delivery() for feed in FEEDS)))
    schema = f"run_month date, table_name string, row_count bigint, total {MONEY_TOTAL}"
    runs = [create_literal_df(spark, [], schema)]
    for iso_month in sorted(
        slices_of(deliveries, month_start(timestamp_to_date("landed_at")))
    ):
        month = date.fromisoformat(iso_month)
        next_month = (month + timedelta(days=31)).replace(day=1)
        incremental.catch_up(zone.where(_landed_before(next_month)), warehouse)
        runs.append(
            control_totals(warehouse, MART_TABLES).withColumn("run_month", lit(month))
        )
    return union_all(runs)


def _landed_before(day: date) -> Column:
    return col("landed_at") < timestamp_ntz_literal(day)
