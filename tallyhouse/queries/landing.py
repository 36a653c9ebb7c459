"""Queries that load and audit CSV files in the landing zone."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, lit

from tallyhouse.jobs import raw, uploads
from tallyhouse.operators.frames import create_literal_df, union_all
from tallyhouse.plans import deliveries
from tallyhouse.session import run_concurrently
from tallyhouse.sources import csv_feed
from tallyhouse.sources.dataset import read_landing
from tallyhouse.sources.feeds import (
    FEEDS,
    MASTER,
    SALES,
    STOCK,
    Feed,
    FeedError,
    NoFilesError,
)
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def raw_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all customer master deliveries into one raw table, accepting short records."""
    return _load_raw_table(spark, data_dir, MASTER)


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sales deliveries into one raw table, accepting short records."""
    return _load_raw_table(spark, data_dir, SALES)


def raw_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all stock deliveries into one raw table, accepting short records."""
    return _load_raw_table(spark, data_dir, STOCK)


def load_master_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer master files of distributors 1 to 5, failing on any malformed record."""
    return _load_raw_table_strict(spark, data_dir, MASTER)


def load_sales_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales files of distributors 1 to 5, failing on any malformed record."""
    return _load_raw_table_strict(spark, data_dir, SALES)


def load_stock_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stock files of distributors 1 to 5, failing on any malformed record."""
    return _load_raw_table_strict(spark, data_dir, STOCK)


def csv_scan_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sales deliveries without storing them, adding file path, sender and arrival time."""
    zone = read_landing(spark, data_dir)
    return csv_feed.read_feed(zone, SALES, keep=["file_path", "sender", "landed_at"])


def csv_scan_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stock files of distributors 1 to 5 without storing them, failing on short records."""
    return csv_feed.read_feed_strict(read_landing(spark, data_dir), STOCK)


def csv_scan_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read master deliveries, whose quoted name fields contain commas, quotes and line breaks."""
    return csv_feed.read_feed(read_landing(spark, data_dir), MASTER, keep=["file_path"])


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each feed with an inferred schema and profile its columns.

    Feeds with no header in any file are skipped, as they have no columns to profile.
    """
    zone = read_landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    feeds = [
        feed for feed in FEEDS if not zone.where(feed.is_delivery()).headers().isEmpty()
    ]
    loads = [
        partial(raw.refresh_raw_inferred, zone, warehouse, [feed]) for feed in feeds
    ]
    run_concurrently(spark, loads)
    profile = create_literal_df(
        spark,
        [],
        "feed string, column_no bigint, column_name string, inferred_type string,"
        " value_count bigint",
    )
    for feed in feeds:
        column_stats = raw.describe_columns(
            warehouse.read(feed.table), value_count=count
        )
        profile = profile.union(column_stats.select(lit(feed.name), "*"))
    return profile


def refresh_raw_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload with inferred schemas, simulate missing sales files and return each run's tables."""
    zone = read_landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    table_states = []
    for run_no, visible_zone in enumerate(
        [zone, zone.where(~SALES.is_delivery())], start=1
    ):
        previous_versions = {
            table: warehouse.version(table) for table in raw.RAW_TABLES
        }
        failures = []
        try:
            raw.refresh_raw_inferred(visible_zone, warehouse)
        except FeedError as error:
            log.warning("run %d stopped: %s", run_no, error)
            failures.append(
                "no_files" if isinstance(error, NoFilesError) else "refused"
            )
        for table, version in previous_versions.items():
            is_loaded = warehouse.version(table) > version
            status = (
                "loaded" if is_loaded else failures.pop() if failures else "not_reached"
            )
            labels = (
                f"{run_no}L AS run_no",
                f"'{table}' AS table_name",
                f"'{status}' AS status",
            )
            table_states.append(
                raw.describe_table(warehouse, table).selectExpr(*labels, "*")
            )
    return union_all(table_states)


def load_strict_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each feed of distributors 1 to 5 with an inferred schema and profile its columns."""
    zone = read_landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def load_and_profile(feed: Feed) -> DataFrame:
        raw.load_strictly_inferred(zone, warehouse, feed)
        column_stats = raw.describe_columns(
            warehouse.read(feed.table),
            row_count=lambda _: count("*"),
            null_count=lambda column: count_if(column.isNull()),
            distinct_count=count_distinct,
        )
        return column_stats.select(lit(feed.table).alias("table_name"), "*")

    return union_all(
        run_concurrently(spark, [partial(load_and_profile, feed) for feed in FEEDS])
    )


def landing_skipped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files skipped by the full or strict loads, with the reason."""
    return deliveries.skipped_files(read_landing(spark, data_dir))


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files each feed would load, with their sender and business date."""
    return deliveries.manifest(read_landing(spark, data_dir))


def landing_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each feed file, reporting whether it would fail a load and why."""
    return deliveries.validate_files(read_landing(spark, data_dir))


def landing_delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily deliveries and time since the last delivery per distributor and feed."""
    return deliveries.delivery_calendar(read_landing(spark, data_dir))


def landing_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates of earlier files, which a full refresh loads twice."""
    return deliveries.find_duplicate_files(read_landing(spark, data_dir))


def sales_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid sales from all uploads, quarantine the rest and return each record's outcome."""
    warehouse = Warehouse.scratch(spark)
    uploads.load_with_quarantine(read_landing(spark, data_dir), warehouse, SALES)
    return uploads.load_outcomes(warehouse, SALES)


def sales_load_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales uploads with reordered or extra columns, matching the columns by name."""
    warehouse = Warehouse.scratch(spark)
    uploads.load_by_header(read_landing(spark, data_dir), warehouse, SALES)
    return warehouse.read(SALES.table).drop("record_no")


def _load_raw_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    raw.refresh_raw(read_landing(spark, data_dir), warehouse, [feed])
    return warehouse.read(feed.table)


def _load_raw_table_strict(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    raw.load_strict(read_landing(spark, data_dir), warehouse, feed)
    return warehouse.read(feed.table)
