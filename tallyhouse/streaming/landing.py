"""Streaming ingestion of feed files from the landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sources import csv_feed
from tallyhouse.sources.feeds import Feed
from tallyhouse.sources.landing import LandingZone
from tallyhouse.sources.warehouse import TableError, Warehouse
from tallyhouse.streaming.sinks import table_writer


def ingest_deliveries(
    files_df: DataFrame, warehouse: Warehouse, feed: Feed
) -> DataStreamWriter:
    """Append each delivery in a stream of files to the feed's raw table, exactly once.

    The table records its last batch ID, so a micro-batch replayed after a restart is skipped.
    A bad record or an unexpected header fails the stream before any row of its batch is visible.
    """
    if warehouse.exists(feed.table) and "batch" not in warehouse.notes(feed.table):
        raise TableError(
            f"{feed.table} was filled by another job, so files would count twice"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.notes(feed.table).get("batch") == str(batch_id):
            return
        records_df = csv_feed.read_files(
            LandingZone.from_rows(batch_df), feed, header=list(feed.columns)
        )
        records_df = records_df.select("file_path", *feed.columns)
        with csv_feed.translate_load_errors():
            warehouse.append(feed.table, records_df, batch=str(batch_id))

    return table_writer(
        files_df.where(feed.is_delivery()), warehouse, feed.table, write_batch
    )
