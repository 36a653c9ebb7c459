"""Builders for small test inputs. All names, codes, tax IDs and phone numbers are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import create_literal_df
from tallyhouse.sources.feeds import DELIVERY_COLUMNS, Feed, to_ddl_schema
from tallyhouse.sources.landing import ARCHIVE_SCHEMA, LandingZone

DEFAULT_LANDED_AT = datetime(2025, 9, 1, 6)

PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(18,2)": Decimal,
}


def make_feed_df(
    spark: SparkSession, feed: Feed, names: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a feed DataFrame with the named columns set and the other feed columns null.

    Dates, timestamps and decimals may be given as strings.
    """
    columns = {**feed.columns, **DELIVERY_COLUMNS}

    def parse_value(value: object, sql_type: str) -> object:
        return (
            PARSERS[sql_type](value)
            if isinstance(value, str) and sql_type in PARSERS
            else value
        )

    partial_rows = (
        {"sender": 1, "landed_at": DEFAULT_LANDED_AT, **dict(zip(names.split(), row))}
        for row in rows
    )
    full_rows = [
        tuple(parse_value(row.get(name), columns[name]) for name in columns)
        for row in partial_rows
    ]
    return create_literal_df(spark, full_rows, to_ddl_schema(columns))


def make_feed_path(
    feed: Feed, name: object = 1, distributor: int = 1, top: str = "data"
) -> str:
    return f"{top}/distribuidor_{distributor}{feed.pattern}{name}.csv"


def make_feed_text(feed: Feed, *records: str) -> str:
    return "".join(f"{record}\n" for record in (",".join(feed.columns), *records))


def make_landing_zone(spark: SparkSession, files: Mapping[str, str]) -> LandingZone:
    rows = [(path, DEFAULT_LANDED_AT, text) for path, text in files.items()]
    return LandingZone.from_rows(create_literal_df(spark, rows, ARCHIVE_SCHEMA))


def write_files(root: Path, files: Mapping[str, str]) -> str:
    for path, text in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    return str(root)
