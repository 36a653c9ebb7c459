"""Incremental jobs that apply new deliveries to existing tables without a full rebuild.

All jobs are idempotent: rerunning the same input, even after a partial run, gives the same table.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyhouse.functions.dates import week_start
from tallyhouse.functions.measures import money_sum, coalesce_zero
from tallyhouse.jobs.layers import (
    FINANCE,
    LOGISTICS,
    MARKETING,
    MART_TABLES,
    marketing_layout,
    mart_layouts,
    mart_metadata,
)
from tallyhouse.jobs.merging import merge_into, slices_of
from tallyhouse.jobs.raw import RAW_TABLES, read_raw_tables
from tallyhouse.operators.ordering import add_row_numbers
from tallyhouse.operators.picking import max_row_per_group
from tallyhouse.period import DEFAULT_PERIOD, ReportingPeriod
from tallyhouse.plans import marts
from tallyhouse.plans.master import current_row_agg
from tallyhouse.plans.star import Grain, dim_customer
from tallyhouse.session import run_concurrently, materialize
from tallyhouse.sources import csv_feed
from tallyhouse.sources.feeds import DELIVERY_COLUMNS, FEEDS, MASTER, Feed
from tallyhouse.sources.landing import LandingZone
from tallyhouse.sources.warehouse import TableLayout, TableError, Warehouse

log = logging.getLogger(__name__)

CURRENT_CUSTOMERS = "dwh.cliente_actual"
STOCK_SNAPSHOTS = "dwh.stock_diario"


def ledger_table(feed: Feed) -> str:
    """Return the name of the feed's ledger table.

    :func:`append_new_files` records each loaded ``file_path``, ``run_no`` and ``header`` in it.
    """
    return f"ledger.{feed.name}"


def append_new_files(
    zone: LandingZone, warehouse: Warehouse, feed: Feed, keep: Sequence[str] = ()
) -> int:
    """Append the files not yet recorded in the ledger and return the file count.

    Each run writes one partition of the raw table, then the ledger. A run that fails between the
    two writes reuses its run number on retry and overwrites its own partition. New files must
    match the header of earlier files. ``keep`` may add the ``sender`` and ``landed_at`` columns.
    """
    ledger = ledger_table(feed)
    new_paths_df = zone.files.where(feed.is_delivery()).select("file_path")
    previous_entry = None
    if warehouse.exists(ledger):
        new_paths_df = new_paths_df.join(
            warehouse.read(ledger), "file_path", "left_anti"
        )
        previous_entry = warehouse.read(ledger).select("header").dropna().first()
    new_paths_df = materialize(new_paths_df)
    file_count = new_paths_df.count()
    log.info("%d new files match %s", file_count, feed.pattern)
    if file_count == 0 and warehouse.exists(ledger):
        return 0
    run_no = len(warehouse.slices(ledger)) + 1
    run_layout = TableLayout(lit(f"run-{run_no}"))
    with csv_feed.translate_load_errors():
        new_files = zone.where(feed.is_delivery()).among(new_paths_df)
        header = (
            previous_entry.header
            if previous_entry
            else csv_feed.resolve_header(new_files, feed)
        )
        raw_df = csv_feed.read_files(new_files, feed, header)
        raw_df = raw_df.select("file_path", *feed.columns, *keep)
        warehouse.replace_slices(feed.table, raw_df, run_layout)
    ledger_df = new_paths_df.withColumns(
        {
            "run_no": lit(run_no).cast("bigint"),
            "header": lit(header).cast("array<string>"),
        }
    )
    warehouse.replace_slices(ledger, ledger_df, run_layout)
    return file_count


def catch_up(
    zone: LandingZone, warehouse: Warehouse, period: ReportingPeriod = DEFAULT_PERIOD
) -> None:
    """Append new files for all feeds and refresh the three marts at key grain.

    A new or reassigned customer, branch or product changes historical totals, so the marts are
    recomputed from the raw tables, unless no raw table has changed since the marts were built.
    """
    metadata_cols = list(DELIVERY_COLUMNS)
    append_jobs = [
        partial(append_new_files, zone, warehouse, feed, metadata_cols)
        for feed in FEEDS
    ]
    run_concurrently(zone.spark, append_jobs)
    metadata = mart_metadata(period, Grain.KEY)
    if all(
        warehouse.notes(t) == metadata and not warehouse.stale_sources(t)
        for t in MART_TABLES
    ):
        return
    master, sales, stock = read_raw_tables(warehouse)
    builders = {
        FINANCE: lambda: marts.finance(dim_customer(master, Grain.KEY)),
        LOGISTICS: lambda: marts.logistics_from_feeds(master, stock, period, Grain.KEY),
        MARKETING: lambda: marts.marketing_from_feeds(
            master, sales, stock, period, Grain.KEY
        ),
    }
    warehouse.replace_all(builders, mart_layouts(), built_from=RAW_TABLES, **metadata)


def appended_files(warehouse: Warehouse, feed: Feed, measure: str) -> DataFrame:
    """Return the ledger with each file's loaded ``row_count`` and ``measure`` total as ``amount``."""
    by_file = warehouse.read(feed.table).groupBy("file_path")
    totals_df = by_file.agg(
        count("*").alias("rows"), money_sum(measure).alias("amount")
    )
    files_df = warehouse.read(ledger_table(feed)).join(totals_df, "file_path", "left")
    return files_df.select(
        "file_path", "run_no", coalesce_zero("rows").alias("row_count"), "amount"
    )


def merge_customers(
    warehouse: Warehouse, batch_df: DataFrame, table: str = CURRENT_CUSTOMERS
) -> None:
    """Upsert master rows, keeping one current row and a stable surrogate key per customer.

    New customers get the next available ids, ordered by first landing time and then by code.
    Only customers in the batch are written, as change records that supersede their earlier rows.
    """
    incoming_df = batch_df.where(col("cliente").isNotNull()).select(
        lit(None).cast("bigint").alias("cliente_id"),
        *MASTER.columns,
        col("landed_at").alias("first_landed_at"),
        col("landed_at").alias("last_landed_at"),
    )
    existing_df = (
        warehouse.read(table) if warehouse.exists(table) else incoming_df.limit(0)
    )
    merged_df = (
        existing_df.join(
            incoming_df.select("cliente").distinct(), "cliente", "left_semi"
        )
        .unionByName(incoming_df)
        .groupBy("cliente")
        .agg(
            F.max("cliente_id").alias("cliente_id"),
            current_row_agg(list(MASTER.columns), "last_landed_at").alias("current"),
            F.min("first_landed_at").alias("first_landed_at"),
            F.max("last_landed_at").alias("last_landed_at"),
        )
        .select("cliente_id", "current.*", "first_landed_at", "last_landed_at")
        .select(incoming_df.columns)
    )
    # Null ids sort first, so new customers get the ids immediately after the existing ones.
    sort_cols = ["cliente_id", "first_landed_at", "cliente"]
    changes_df = add_row_numbers(
        merged_df, sort_cols, "next_id", start=existing_df.count() + 1
    )
    changes_df = changes_df.withColumn(
        "cliente_id", coalesce("cliente_id", "next_id")
    ).drop("next_id")
    warehouse.append(table, changes_df, key=["cliente"])


def merge_stock(
    warehouse: Warehouse, batch_df: DataFrame, table: str = STOCK_SNAPSHOTS
) -> None:
    """Upsert stock rows, keeping one stock level per date, branch and product.

    Keeps the latest delivery, even if it arrives late or has a null level, and breaks ties by
    highest level. Batches may arrive in any order. Only affected date partitions are rewritten.
    """
    key_cols = ["fecha_cierre", "sucursal", "sku"]
    merge_into(
        warehouse,
        table,
        batch_df.dropna(subset=key_cols).select(*key_cols, "stock", "landed_at"),
        col("fecha_cierre"),
        lambda existing_df, incoming_df: max_row_per_group(
            existing_df.union(incoming_df), key_cols, ["landed_at", "stock"]
        ),
    )


def refresh_marketing(
    warehouse: Warehouse,
    master: DataFrame,
    sales: DataFrame,
    stock: DataFrame,
    new_sales: DataFrame,
    period: ReportingPeriod = DEFAULT_PERIOD,
    grain: Grain = Grain.ROW,
) -> list[date]:
    """Recompute the marketing mart weeks affected by ``new_sales`` and return their start dates.

    ``sales`` must contain all sales, including the new ones. Weeks are re-aggregated rather than
    incremented, which makes the refresh idempotent. A missing mart is built in full. Raises
    ``TableError`` if the mart was built for a different grain or period.
    """
    expected_metadata = mart_metadata(period, grain)
    stored_metadata = warehouse.notes(MARKETING)
    if not warehouse.exists(MARKETING):
        mart_df = marts.marketing_from_feeds(master, sales, stock, period, grain)
        warehouse.replace(MARKETING, mart_df, marketing_layout(), **expected_metadata)
        return sorted(map(date.fromisoformat, warehouse.slices(MARKETING)))
    for name, value in expected_metadata.items():
        if stored_metadata.get(name) != value:
            raise TableError(
                f"{MARKETING} was built with {name} {stored_metadata.get(name)}, not {value}"
            )
    day = col("fecha_cierre")
    week = week_start("fecha_cierre")
    affected_partitions = slices_of(
        new_sales.where(period.in_weeks("fecha_cierre")), week
    )
    weeks = sorted(map(date.fromisoformat, affected_partitions))
    if weeks:
        affected_sales = sales.where((day >= weeks[0]) & week.isin(weeks))
        mart_df = marts.marketing_from_feeds(
            master, affected_sales, stock, period, grain
        )
        warehouse.replace_slices(MARKETING, mart_df, marketing_layout())
    return weeks
