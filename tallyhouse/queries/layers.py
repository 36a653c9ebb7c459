"""Warehouse rebuild jobs and failure recovery scenarios."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from tallyhouse.functions.measures import MONEY_TOTAL
from tallyhouse.jobs import layers, raw
from tallyhouse.jobs.layers import control_totals
from tallyhouse.operators.frames import create_literal_df, union_all
from tallyhouse.sources.dataset import read_feeds, read_landing
from tallyhouse.sources.feeds import (
    DELIVERY_FOLDER,
    FOUNDING_DISTRIBUTORS,
    SALES,
    FeedError,
)
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def rebuild_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all 13 tables from the landed files and return their row counts and totals."""
    warehouse = Warehouse.scratch(spark)
    layers.rebuild_all(read_landing(spark, data_dir), warehouse)
    return control_totals(warehouse, layers.ALL_TABLES)


def refresh_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the three raw tables from the landed files and return their row counts and totals."""
    warehouse = Warehouse.scratch(spark)
    raw.refresh_raw(read_landing(spark, data_dir), warehouse)
    return control_totals(warehouse, raw.RAW_TABLES)


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five dimensions and two fact tables and return their row counts and totals."""
    warehouse = Warehouse.scratch(spark)
    layers.build_star(warehouse, *read_feeds(spark, data_dir))
    return control_totals(warehouse, layers.STAR_TABLES)


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three marts from a stored star schema and return their row counts and totals."""
    warehouse = Warehouse.scratch(spark)
    layers.build_star(warehouse, *read_feeds(spark, data_dir))
    layers.build_marts(warehouse)
    return control_totals(warehouse, layers.MART_TABLES)


def rebuild_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a rebuild between dimensions and facts, restart it and return the final totals.

    The initial load includes only the founding distributors, so stale tables are detectable.
    """
    zone = read_landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    folders = [f"{DELIVERY_FOLDER}distribuidor_{n}" for n in FOUNDING_DISTRIBUTORS]
    layers.rebuild_all(
        zone.where(substring_index("file_path", "/", 2).isin(folders)), warehouse
    )
    baseline = control_totals(warehouse, layers.ALL_TABLES)
    baseline_versions = {table: warehouse.version(table) for table in layers.ALL_TABLES}
    layers.rebuild_all(zone, warehouse, stop_after="dimensions")
    unchanged = {}
    for table, row_count, _ in control_totals(warehouse, layers.ALL_TABLES).collect():
        log.info("after the stop, %s is readable with %d rows", table, row_count)
        if warehouse.version(table) == baseline_versions[table]:
            unchanged[table] = row_count
    layers.rebuild_all(zone, warehouse)
    # Reuse collected counts; only tables the interrupted run replaced still need a baseline count.
    counts = create_literal_df(
        spark, [*unchanged.items()], "table_name string, first_row_count bigint"
    )
    baseline = counts.union(
        baseline.where(~col("table_name").isin(*unchanged)).drop("total")
    )
    return baseline.join(control_totals(warehouse, layers.ALL_TABLES), "table_name")


def reload_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload sales three times, once with unvalidated uploads, and return totals after each."""
    zone = read_landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    null_totals = create_literal_df(
        spark, [(None, None)], f"row_count bigint, total {MONEY_TOTAL}"
    )
    attempts = []
    for attempt, folder in enumerate([DELIVERY_FOLDER, "", DELIVERY_FOLDER], start=1):
        try:
            raw.refresh_raw(zone, warehouse, [SALES], under=folder)
            status = "loaded"
        except FeedError as error:
            log.warning("attempt %d failed: %s", attempt, error)
            status = "failed"
        totals = (
            control_totals(warehouse, [SALES.table])
            if warehouse.exists(SALES.table)
            else null_totals
        )
        attempts.append(
            totals.select(
                lit(attempt).cast("bigint").alias("attempt"),
                lit(status).alias("status"),
                "row_count",
                col("total").alias("total_importe"),
            )
        )
    return union_all(attempts)
