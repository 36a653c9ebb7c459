"""Schema inference for feeds without a declared schema."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, every, posexplode, when

from tallyhouse.functions import csv_text
from tallyhouse.operators.frames import with_columns_computed_once
from tallyhouse.sources.csv_feed import read_validated_records, with_typed_columns
from tallyhouse.sources.landing import LandingZone

# Each column gets the first of these types that parses all its values, falling back to string.
CANDIDATE_TYPES = ("bigint", "double", "date")


class DetectedColumn(NamedTuple):
    name: str
    sql_type: str


def detect_columns(zone: LandingZone, allow_short: bool = True) -> list[DetectedColumn]:
    """Infer column names from the files' shared header and column types from all records.

    Digit-only values are inferred as numeric, so phone numbers lose their leading zeros. Prefer
    the declared schema for feeds that have one.
    """
    most_common = (
        zone.headers()
        .groupBy("header")
        .count()
        .orderBy(desc("count"), "header")
        .first()
    )
    if most_common is None:
        return []
    header = most_common.header
    records_df = read_validated_records(zone, header, allow_short)
    fields_df = records_df.select(posexplode("fields").alias("place", "field"))
    values_df = with_columns_computed_once(
        fields_df, {"text": csv_text.parse_field("field")}
    ).dropna()
    matching_types = (
        when(every(csv_text.parse_value("text", sql_type).isNotNull()), sql_type)
        for sql_type in CANDIDATE_TYPES
    )
    # Collects at most one row per header column.
    types_by_position = dict(
        values_df.groupBy("place").agg(coalesce(*matching_types)).collect()
    )
    return [
        DetectedColumn(name, types_by_position.get(position) or "string")
        for position, name in enumerate(header)
    ]


def read_with_detected_schema(
    zone: LandingZone, columns: Sequence[DetectedColumn]
) -> DataFrame:
    """Read records with the inferred schema. Empty or duplicate names become ``_c<position>``."""
    header = [column.name for column in columns]
    lowercase_names = [name.lower() for name in header]
    column_types = {
        f"_c{position}": column.sql_type for position, column in enumerate(columns)
    }
    output_names = (
        (
            name
            if name and lowercase_names.index(name.lower()) == position
            else f"_c{position}"
        )
        for position, name in enumerate(header)
    )
    typed_df = with_typed_columns(
        read_validated_records(zone, header), column_types, range(len(column_types))
    )
    return typed_df.select(*column_types).toDF(*output_names)
