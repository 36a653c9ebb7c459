"""Read and write the data directory of Parquet tables used by the named queries.

``maestro``, ``ventas`` and ``stock_periodo`` hold the delivered rows of the three feeds, each with
its ``sender`` and ``landed_at``. ``landing_files`` is an archive of the landing zone.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.csv_feed import read_feed, translate_load_errors
from tallyhouse.sources.feeds import (
    DELIVERY_COLUMNS,
    MASTER,
    SALES,
    STOCK,
    Feed,
    to_ddl_schema,
)
from tallyhouse.sources.landing import LandingZone

FEED_FILES = {
    MASTER: "maestro.parquet",
    SALES: "ventas.parquet",
    STOCK: "stock_periodo.parquet",
}
LANDING_FILE = "landing_files.parquet"


def read_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, MASTER)


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, SALES)


def read_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, STOCK)


def read_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the master, sales and stock DataFrames, in that order."""
    return (
        read_master(spark, data_dir),
        read_sales(spark, data_dir),
        read_stock(spark, data_dir),
    )


def read_landing(spark: SparkSession, data_dir: str) -> LandingZone:
    return LandingZone.from_archive(spark, f"{data_dir}/{LANDING_FILE}")


def stream_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a feed's table directory."""
    return spark.readStream.schema(_feed_schema(feed)).parquet(
        f"{data_dir}/{FEED_FILES[feed]}"
    )


def write_dataset(zone: LandingZone, data_dir: str) -> None:
    """Create a data directory from a landing zone. Existing tables are not overwritten.

    The archive is written last. It stores each file as a single value, so files over 2 GB fail.
    """
    with translate_load_errors():
        for feed, file_name in FEED_FILES.items():
            read_feed(zone, feed, list(DELIVERY_COLUMNS)).write.parquet(
                f"{data_dir}/{file_name}"
            )
    zone.contents.drop("size_bytes").dropna().write.parquet(
        f"{data_dir}/{LANDING_FILE}"
    )


def _read(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return spark.read.schema(_feed_schema(feed)).parquet(
        f"{data_dir}/{FEED_FILES[feed]}"
    )


def _feed_schema(feed: Feed) -> str:
    return to_ddl_schema({**feed.columns, **DELIVERY_COLUMNS})
