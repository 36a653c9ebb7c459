"""Full reloads of the raw tables from the landing zone. Rows are stored as received."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, count, count_if, inline, lit, struct

from tallyhouse.operators.frames import create_literal_df
from tallyhouse.sources import csv_feed, inference
from tallyhouse.sources.feeds import (
    DELIVERY_FOLDER,
    FEEDS,
    FOUNDING_DISTRIBUTORS,
    Feed,
    FeedError,
)
from tallyhouse.sources.landing import LandingZone
from tallyhouse.sources.warehouse import TableError, Warehouse

log = logging.getLogger(__name__)

RAW_TABLES = tuple(feed.table for feed in FEEDS)


def files_table(feed: Feed) -> str:
    """Return the name of the table listing a feed's loaded files, which may be too many to log."""
    return f"loaded_files.{feed.name}"


def refresh_raw(
    zone: LandingZone,
    warehouse: Warehouse,
    feeds: Sequence[Feed] = FEEDS,
    keep: Sequence[str] = (),
    under: str = DELIVERY_FOLDER,
) -> dict[str, int]:
    """Overwrite each feed's raw table with all its deliveries and return the row counts.

    Any invalid record raises a :class:`FeedError` and leaves all tables unchanged. ``keep`` selects
    metadata columns to add: ``file_path``, ``sender`` or ``landed_at``. ``under`` is the path
    prefix of the delivery files.
    """
    loaders = {}
    observations = {feed.table: Observation() for feed in feeds}

    def load_feed(feed: Feed) -> DataFrame:
        return _observe_row_count(
            csv_feed.read_feed(zone, feed, keep, under), observations[feed.table]
        )

    for feed in feeds:
        loaders[feed.table] = partial(load_feed, feed)
        files_df = zone.files.where(feed.is_delivery(under))
        loaders[files_table(feed)] = partial(files_df.select, "file_path", "landed_at")
    with csv_feed.translate_load_errors():
        warehouse.replace_all(loaders)
    return {
        table: _log_row_count(table, observation)
        for table, observation in observations.items()
    }


def load_strict(
    zone: LandingZone,
    warehouse: Warehouse,
    feed: Feed,
    distributors: Sequence[int] = FOUNDING_DISTRIBUTORS,
) -> int:
    """Overwrite a raw table from the given distributors' files, also failing on missing fields."""
    observation = Observation()
    with csv_feed.translate_load_errors():
        df = csv_feed.read_feed_strict(zone, feed, distributors)
        warehouse.replace(feed.table, _observe_row_count(df, observation))
    return _log_row_count(feed.table, observation)


def refresh_raw_inferred(
    zone: LandingZone, warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS
) -> dict[str, int]:
    """Overwrite the raw tables sequentially using inferred schemas and return the row counts.

    The first feed that has no files, no header or a malformed file raises a :class:`FeedError`.
    Its table and all subsequent tables are left unchanged.
    """
    return {
        feed.table: _load_with_inferred_schema(
            csv_feed.find_deliveries(zone, feed), warehouse, feed
        )
        for feed in feeds
    }


def load_strictly_inferred(
    zone: LandingZone,
    warehouse: Warehouse,
    feed: Feed,
    distributors: Sequence[int] = FOUNDING_DISTRIBUTORS,
) -> int:
    """Like :func:`load_strict`, but infer the schema so that new columns are preserved."""
    deliveries = csv_feed.find_deliveries_strict(zone, feed, distributors)
    return _load_with_inferred_schema(deliveries, warehouse, feed, allow_short=False)


def describe_columns(
    df: DataFrame, **aggregations: Callable[[Column], Column]
) -> DataFrame:
    """Return each column's 1-based position, name, stored type and the given aggregations."""
    positional_df = df.toDF(*(f"_c{i}" for i in range(len(df.columns))))
    column_stats = (
        struct(
            lit(i + 1).cast("bigint").alias("column_no"),
            lit(name).alias("column_name"),
            lit(sql_type).alias("stored_type"),
            *(
                agg_func(positional_df[i]).alias(label)
                for label, agg_func in aggregations.items()
            ),
        )
        for i, (name, sql_type) in enumerate(df.dtypes)
    )
    return positional_df.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def describe_table(warehouse: Warehouse, table: str) -> DataFrame:
    """Return a table's row count, null count and ``name:type`` pairs, or nulls if it is missing."""
    if not warehouse.exists(table):
        schema = "row_count bigint, null_count bigint, column_types string"
        return create_literal_df(warehouse.spark, [(None, None, None)], schema)
    df = warehouse.read(table)
    null_count = sum(count_if(df[i].isNull()) for i in range(len(df.columns)))
    column_types = lit(",".join(map(":".join, df.dtypes))).alias("column_types")
    return df.agg(
        count("*").alias("row_count"), null_count.alias("null_count"), column_types
    )


def read_raw_tables(warehouse: Warehouse) -> list[DataFrame]:
    """Read the raw master, sales and stock tables, in that order."""
    return [warehouse.read(table) for table in RAW_TABLES]


def with_delivery(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged, or raise a :class:`TableError` if it has no ``landed_at`` column."""
    if "landed_at" not in df.columns:
        raise TableError(
            "the raw tables lack landed_at; reload them with raw --with-delivery"
        )
    return df


def _load_with_inferred_schema(
    deliveries: LandingZone, warehouse: Warehouse, feed: Feed, allow_short: bool = True
) -> int:
    observation = Observation()
    with csv_feed.translate_load_errors():
        columns = inference.detect_columns(deliveries, allow_short)
        if not columns:
            raise FeedError(f"no file that matches {feed.pattern} has a header")
        warehouse.replace_all(
            {
                feed.table: lambda: _observe_row_count(
                    inference.read_with_detected_schema(deliveries, columns),
                    observation,
                ),
                files_table(feed): partial(
                    deliveries.files.select, "file_path", "landed_at"
                ),
            }
        )
    return _log_row_count(feed.table, observation)


def _observe_row_count(df: DataFrame, observation: Observation) -> DataFrame:
    """Count rows during the write, to avoid reading the table back."""
    return df.observe(observation, count("*").alias("rows"))


def _log_row_count(table: str, observation: Observation) -> int:
    row_count = observation.get["rows"]
    log.info("%s holds %d rows", table, row_count)
    return row_count
