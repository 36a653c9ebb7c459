"""Load unvalidated uploads, writing valid records to the raw table and quarantining the rest."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans import deliveries
from tallyhouse.session import checkpoint
from tallyhouse.sources.feeds import Feed
from tallyhouse.sources.landing import LandingZone
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def quarantine_table(feed: Feed) -> str:
    """Return the name of a feed's table of rejected records (path, number, reason, original text).

    A fully rejected file is stored line by line, numbered from 0 and with line endings preserved,
    so that concatenating the lines in order restores it exactly.
    """
    return f"quarantine.{feed.name}"


def load_with_quarantine(zone: LandingZone, warehouse: Warehouse, feed: Feed) -> None:
    """Overwrite a raw table with the valid records of all uploads that have the feed's header."""
    _write_outcomes(
        zone,
        warehouse,
        feed,
        deliveries.validate_records(zone, feed),
        list(feed.columns),
    )


def load_by_header(zone: LandingZone, warehouse: Warehouse, feed: Feed) -> None:
    """Overwrite a raw table with the valid records of all uploads, matching columns by name."""
    outcomes_df = deliveries.validate_records_by_header(zone, feed)
    _write_outcomes(
        zone, warehouse, feed, outcomes_df, [*feed.columns, "extra_columns"]
    )


def load_outcomes(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return each record's outcome in the last load. A rejected file appears once, as record 0."""
    loaded_df = warehouse.read(feed.table).withColumn("outcome", lit(deliveries.LOADED))
    rejected_df = (
        warehouse.read(quarantine_table(feed))
        .where((col("record_no") == 0) | ~col("reason").isin(*deliveries.FILE_OUTCOMES))
        .select("file_path", "record_no", col("reason").alias("outcome"))
    )
    return rejected_df.unionByName(loaded_df, allowMissingColumns=True)


def _write_outcomes(
    zone: LandingZone,
    warehouse: Warehouse,
    feed: Feed,
    outcomes_df: DataFrame,
    columns: Sequence[str],
) -> None:
    is_loaded = col("outcome") == deliveries.LOADED
    is_header = col("record_no") == 0
    records_df = checkpoint(
        outcomes_df.where(
            is_header == col("outcome").isin(*deliveries.FILE_OUTCOMES)
        ).select(
            "file_path",
            col("record_no").cast("bigint"),
            "outcome",
            when(~is_loaded, col("record")).alias("original_text"),
            *columns,
        )
    )
    loaded_df = records_df.where(is_loaded).drop("outcome", "original_text")
    rejected_df = (
        records_df.where(~is_loaded)
        .drop(*columns)
        .withColumnRenamed("outcome", "reason")
    )
    is_file_rejection = col("reason").isin(*deliveries.FILE_OUTCOMES)
    rejected_files = rejected_df.where(is_file_rejection).select("file_path", "reason")
    lines_df = lookup_join(
        zone.among(rejected_files).lines(), rejected_files, "file_path"
    )
    rejected_df = rejected_df.where(~is_file_rejection).union(
        lines_df.select("file_path", "line_no", "reason", "line")
    )
    quarantine = quarantine_table(feed)
    warehouse.replace_all(
        {feed.table: lambda: loaded_df, quarantine: lambda: rejected_df}
    )
    by_reason = warehouse.read(quarantine).groupBy("reason")
    for reason, count, rejected_files in by_reason.agg(
        F.count("*"), count_distinct("file_path")
    ).collect():
        log.info(
            "%d records of %d files are in %s as %s",
            count,
            rejected_files,
            quarantine,
            reason,
        )
