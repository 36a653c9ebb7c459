"""Read a feed's CSV files into typed rows, validating every record."""

import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    format_string,
    lit,
    raise_error,
    size,
    struct,
    when,
)

from tallyhouse.functions import csv_text
from tallyhouse.operators.frames import with_columns_computed_once
from tallyhouse.sources.feeds import (
    DELIVERY_FOLDER,
    FOUNDING_DISTRIBUTORS,
    LOAD_ERROR_PREFIX,
    Feed,
    FeedError,
    NoFilesError,
    sender_from_path,
)
from tallyhouse.sources.landing import LandingZone

log = logging.getLogger(__name__)

_LOAD_ERROR_PATTERN = re.compile(
    rf"\[USER_RAISED_EXCEPTION\] ({LOAD_ERROR_PREFIX}.*?) SQLSTATE", re.DOTALL
)


def read_feed(
    zone: LandingZone,
    feed: Feed,
    keep: Sequence[str] = (),
    path_prefix: str = DELIVERY_FOLDER,
) -> DataFrame:
    """Read all deliveries of a feed as received, regardless of distributor or file extension.

    Short records are padded with nulls. ``keep`` lists metadata columns to include alongside the
    feed's columns: any of ``file_path``, ``sender`` and ``landed_at``.
    """
    return read_files(find_deliveries(zone, feed, path_prefix), feed).select(
        *feed.columns, *keep
    )


def read_feed_strict(
    zone: LandingZone, feed: Feed, distributors: Sequence[int] = FOUNDING_DISTRIBUTORS
) -> DataFrame:
    """Read only the ``.csv`` files in each distributor's folder, also rejecting short records.

    Each distributor must have at least one file.
    """
    deliveries = find_deliveries_strict(zone, feed, distributors)
    return read_files(deliveries, feed, allow_short=False).select(*feed.columns)


def find_deliveries(
    zone: LandingZone, feed: Feed, path_prefix: str = DELIVERY_FOLDER
) -> LandingZone:
    """Return the files for a full load of the feed, raising if there are none."""
    return require_files(zone, {feed.pattern: feed.is_delivery(path_prefix)})


def find_deliveries_strict(
    zone: LandingZone, feed: Feed, distributors: Sequence[int]
) -> LandingZone:
    """Return the files for a strict load, raising if any distributor has none."""
    return require_files(
        zone, {feed.glob(n): feed.matches_glob(n) for n in distributors}
    )


def require_files(zone: LandingZone, patterns: Mapping[str, Column]) -> LandingZone:
    """Return the files matching any of the named patterns, raising if a pattern has no matches."""
    counts = zone.files.agg(*map(count_if, patterns.values())).first()
    for pattern, count in zip(patterns, counts):
        if count == 0:
            raise NoFilesError(f"no landed file matches {pattern}")
        log.info("%d files match %s", count, pattern)
    return zone.where(reduce(or_, patterns.values()))


def read_files(
    zone: LandingZone,
    feed: Feed,
    header: Sequence[str] | None = None,
    allow_short: bool = True,
) -> DataFrame:
    """Read all files in ``zone`` as feed rows, with ``file_path``, ``sender`` and ``landed_at``.

    All files must have the same header, which must equal ``header`` if given. Columns are resolved
    by name. Validation is part of the query plan, so it needs no extra pass and any action on the
    result fails at the first invalid record. See :func:`translate_load_errors`.
    """
    header = header or resolve_header(zone, feed) or list(feed.columns)
    positions = [header.index(name) for name in feed.columns]
    typed_df = with_typed_columns(
        read_validated_records(zone, header, allow_short), feed.columns, positions
    )
    parse_error = concat(lit("has an unreadable "), col("unreadable"))
    return _raise_on_invalid(typed_df, parse_error).select(
        "file_path", *feed.columns, "sender", "landed_at"
    )


def resolve_header(zone: LandingZone, feed: Feed) -> list[str] | None:
    """Return the header to validate all files against, or None if no file has one.

    Use the feed's declared header as soon as any file matches it, and otherwise the header of the
    first file by path. This ensures the same files fail validation regardless of scan order.
    """
    headers_df = zone.headers()
    if not headers_df.where(has_header(feed.columns)).isEmpty():
        return list(feed.columns)
    first_file = headers_df.agg(F.min(struct("file_path", "header"))).first()[0]
    if first_file and (
        missing := [name for name in feed.columns if name not in first_file.header]
    ):
        raise FeedError(
            f"{LOAD_ERROR_PREFIX}{first_file.file_path}: its header lacks {', '.join(missing)}"
        )
    return first_file and first_file.header


def read_validated_records(
    zone: LandingZone, header: Sequence[str], allow_short: bool = True
) -> DataFrame:
    """Return the non-header records with their ``fields`` and ``sender``.

    Evaluation fails on a header mismatch, an unclosed quote or an invalid field count.
    """
    is_header = col("record_no") == 0
    expected_header = ",".join(header)
    field_count = size("fields")
    error_reason = (
        when(
            is_header & ~has_header(header),
            lit(f"differs from the header {expected_header}"),
        )
        .when(col("open_quote"), lit("begins a file with an open quote"))
        .when(field_count > len(header), lit("is long"))
    )
    if not allow_short:
        error_reason = error_reason.when(field_count < len(header), lit("is short"))
    records_df = zone.records(sender=sender_from_path())
    return _raise_on_invalid(records_df, error_reason, ~is_header)


def has_header(names: Sequence[str]) -> Column:
    """Check whether a record's file has exactly these column names, in this order."""
    return col("header") == lit(list(names))


def with_typed_columns(
    records_df: DataFrame, columns: Mapping[str, str], positions: Sequence[int | str]
) -> DataFrame:
    """Add typed ``columns`` parsed from the fields at ``positions``.

    Each position is a zero-based index or a SQL expression that returns one. ``unreadable`` holds
    the name of the first column that fails to parse as its type, or null if none does.
    """
    field_exprs = {
        f"_field_{name}": expr(f"get(fields, {position})")
        for name, position in zip(columns, positions)
    }
    text_exprs = {
        f"_text_{name}": csv_text.parse_field(f"_field_{name}") for name in columns
    }
    format_check = {
        "_is_spelled": csv_text.all_match_type_patterns(
            dict(zip(text_exprs, columns.values()))
        )
    }
    value_exprs = {
        name: csv_text.parse_value(f"_text_{name}", columns[name], *format_check)
        for name in columns
    }
    parse_failures = (
        expr(f"IF(_text_{name} IS NOT NULL AND {name} IS NULL, '{name}', NULL)")
        for name in columns
    )
    typed_df = reduce(
        with_columns_computed_once,
        [field_exprs, text_exprs, format_check, value_exprs],
        records_df,
    )
    return typed_df.withColumn("unreadable", coalesce(*parse_failures)).drop(
        *field_exprs, *text_exprs, *format_check
    )


@contextmanager
def translate_load_errors() -> Iterator[None]:
    """Re-raise a Spark job failure caused by an invalid record as a :class:`FeedError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        error_match = _LOAD_ERROR_PATTERN.search(str(error))
        if error_match is None:
            raise
        raise FeedError(error_match.group(1)) from error


def _raise_on_invalid(
    records_df: DataFrame, error_reason: Column, keep: Column | bool = True
) -> DataFrame:
    """Filter records by ``keep``, raising during evaluation if ``error_reason`` is not null.

    The check is part of the filter so that column pruning cannot optimize it away.
    """
    message = format_string(
        f"{LOAD_ERROR_PREFIX}%s: record %d %s", "file_path", "record_no", error_reason
    )
    return records_df.where(
        when(error_reason.isNotNull(), raise_error(message)).otherwise(keep)
    )
