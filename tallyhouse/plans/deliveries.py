"""Landing zone audits: which files arrived, when, from whom, and whether they can be loaded."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    lit,
    min_by,
    nullif,
    regexp_extract,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from tallyhouse.functions import csv_text
from tallyhouse.functions.dates import timestamp_to_date, days_between
from tallyhouse.functions.measures import coalesce_zero
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import checkpoint
from tallyhouse.sources import csv_feed
from tallyhouse.sources.feeds import (
    DELIVERY_FOLDER,
    FEEDS,
    FOUNDING_DISTRIBUTORS,
    Feed,
    sender_from_path,
)
from tallyhouse.sources.landing import LandingZone

LOADED = "loaded"

# File-level failures, which are assigned to every record in the file.
FILE_OUTCOMES = ("bad_header", "open_quote")


def manifest(zone: LandingZone) -> DataFrame:
    """List the files that each feed would load. Fails if a feed has none."""
    deliveries = csv_feed.require_files(
        zone, {feed.pattern: feed.is_delivery() for feed in FEEDS}
    )
    file_name = substring_index("file_path", "/", -1)
    date_str = regexp_extract(file_name, "[0-9]{4}-[0-9]{2}-[0-9]{2}", 0)
    files = _explode_feeds(deliveries.files).withColumn("day", date_str)
    return files.select(
        "feed",
        "file_path",
        "size_bytes",
        sender_from_path().alias("distribuidor"),
        csv_text.parse_value("day", "date").alias("file_date"),
    )


def skipped_files(
    zone: LandingZone, distributors: Sequence[int] = FOUNDING_DISTRIBUTORS
) -> DataFrame:
    """List the files skipped by every strict load, with an ``in_full_load`` flag and a ``reason``.

    Reuses the loads' own predicates, so the report stays consistent with them.
    """

    def matches_any_feed(predicate: Callable[[Feed], Column]) -> Column:
        return reduce(or_, map(predicate, FEEDS))

    path = col("file_path")
    file_name = substring_index(path, "/", -1)
    lowercase_path = translate(path, ascii_uppercase, ascii_uppercase.lower())
    in_full_load = matches_any_feed(Feed.is_delivery)
    in_strict_load = reduce(
        or_, (feed.matches_glob(n) for feed in FEEDS for n in distributors)
    )
    reason = (
        when(in_full_load & path.endswith(".csv"), "other_folder")
        .when(in_full_load, "other_ending")
        .when(~path.startswith(DELIVERY_FOLDER), "outside_data")
        .when(
            matches_any_feed(
                lambda feed: lowercase_path.contains(feed.pattern.lower())
            ),
            "wrong_case",
        )
        .when(
            matches_any_feed(lambda feed: file_name.startswith(feed.prefix)),
            "misplaced",
        )
        .otherwise("not_a_feed")
    )
    return zone.files.where(~in_strict_load).select(
        path, in_full_load.alias("in_full_load"), reason.alias("reason"), "size_bytes"
    )


def delivery_calendar(zone: LandingZone) -> DataFrame:
    """Report file count, size and days since the last delivery per distributor, feed and day."""
    in_distributor_folder = col("file_path").rlike(
        f"^{DELIVERY_FOLDER}distribuidor_[0-9]+/"
    )
    daily_totals = (
        _explode_feeds(zone.files.where(in_distributor_folder))
        .groupBy(
            sender_from_path().alias("distribuidor"),
            "feed",
            timestamp_to_date("landed_at").alias("landing_date"),
        )
        .agg(F.count("*").alias("file_count"), F.sum("size_bytes").alias("size_bytes"))
    )
    date_spine = daily_totals.agg(
        sequence(F.min("landing_date"), F.max("landing_date"))
    ).scalar()
    calendar = (
        daily_totals.select("distribuidor")
        .distinct()
        .withColumn("feed", explode(lit([feed.name for feed in FEEDS])))
        .withColumn("days", date_spine)
        .select("distribuidor", "feed", explode("days").alias("landing_date"))
    )
    running_window = Window.partitionBy("distribuidor", "feed").orderBy("landing_date")
    last_delivery = F.max(when(col("file_count") > 0, col("landing_date"))).over(
        running_window
    )
    return calendar.join(daily_totals, calendar.columns, "left").select(
        *calendar.columns,
        coalesce_zero("file_count").alias("file_count"),
        coalesce_zero("size_bytes").alias("size_bytes"),
        days_between(last_delivery, "landing_date").alias("days_silent"),
    )


def find_duplicate_files(zone: LandingZone) -> DataFrame:
    """Find exact duplicates of earlier deliveries, which a full refresh would load twice.

    Files are read once and compared by a digest of their whole content; no text is shuffled.
    """
    is_delivery = array_size(_matching_feed_names()) > 0
    digests = checkpoint(zone.where(is_delivery & (col("size_bytes") > 0)).digests())
    content_key = ["digest", "size_bytes"]
    groups = digests.groupBy(content_key).agg(
        min_by("file_path", struct("landed_at", "file_path")).alias("original_path"),
        F.count("*").alias("group_size"),
    )
    return (
        lookup_join(digests, groups.where(col("group_size") > 1), content_key)
        .where(col("file_path") != col("original_path"))
        .select("file_path", "original_path", "group_size", "size_bytes")
    )


def validate_records(zone: LandingZone, feed: Feed) -> DataFrame:
    """Return a feed's uploaded records, including headers, with parsed values and an ``outcome``.

    A file's header must match the feed's exactly. Malformed content never raises an error.
    """
    records = zone.where(feed.is_upload()).records(
        is_usable=csv_feed.has_header(feed.columns)
    )
    return _with_outcome(records, feed.columns, range(len(feed.columns)))


def validate_records_by_header(zone: LandingZone, feed: Feed) -> DataFrame:
    """Like :func:`validate_records`, for senders that reorder or add columns.

    A header must contain all the feed's columns and have no empty or duplicate names. Additional
    columns are listed in ``extra_columns``.
    """
    header = col("header")
    expected_cols = lit(list(feed.columns))
    is_usable = (
        (size(array_except(expected_cols, header)) == 0)
        & (size(array_distinct(header)) == size(header))
        & ~array_contains(header, "")
    )
    records = zone.where(feed.is_upload()).records(
        is_usable=is_usable,
        places=transform(
            expected_cols, lambda name: array_position(header, name).cast("int") - 1
        ),
        extra_columns=nullif(
            array_join(array_except(header, expected_cols), ","), lit("")
        ),
    )
    return _with_outcome(
        records, feed.columns, [f"places[{n}]" for n in range(len(feed.columns))]
    )


def validate_files(zone: LandingZone) -> DataFrame:
    """Report whether each feed file, in any folder, would fail a load and why."""
    feed_name = coalesce(*(when(feed.is_upload(), feed.name) for feed in FEEDS))
    header_checks = (
        when(feed.is_upload(), csv_feed.has_header(feed.columns)) for feed in FEEDS
    )
    uploads = zone.where(feed_name.isNotNull())
    # Validate all feeds in one scan. A column's field index is null in other feeds' files.
    column_types, field_indices = {}, []
    for feed in FEEDS:
        for index, (name, sql_type) in enumerate(feed.columns.items()):
            if sql_type != "string":
                column_types[f"{feed.name}_{name}"] = sql_type
                field_indices.append(f"IF(feed = '{feed.name}', {index}, NULL)")
    records = uploads.records(feed=feed_name, is_usable=coalesce(*header_checks))
    outcome = col("outcome")
    counts = {
        "record_count": F.count("*") - 1,
        "short_count": count_if(size("fields") < size("header")),
        "long_count": count_if(outcome == "long"),
        "unreadable_count": count_if(outcome == "unreadable"),
    }
    file_stats = (
        _with_outcome(records, column_types, field_indices)
        .groupBy(
            "file_path", when(outcome.isin(*FILE_OUTCOMES), outcome).alias("fault")
        )
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    status = (
        when(isnull("record_count"), "empty")
        .when(col("fault").isNotNull(), col("fault"))
        .when(col("long_count") + col("unreadable_count") > 0, "bad_records")
        .when(col("short_count") > 0, "short_records")
        .otherwise("ok")
    )
    files = uploads.files.select("file_path", feed_name.alias("feed"))
    return files.join(file_stats, "file_path", "left").select(
        "file_path",
        "feed",
        status.alias("status"),
        *(when(isnull("fault"), col(name)).alias(name) for name in counts),
    )


def _with_outcome(
    records: DataFrame,
    column_types: Mapping[str, str],
    field_indices: Sequence[int | str],
) -> DataFrame:
    outcome = (
        when(~col("is_usable"), "bad_header")
        .when(col("open_quote"), "open_quote")
        .when(col("record_no") == 0, "header")
        .when(size("fields") > size("header"), "long")
        .when(col("unreadable").isNotNull(), "unreadable")
        .otherwise(LOADED)
    )
    return csv_feed.with_typed_columns(records, column_types, field_indices).withColumn(
        "outcome", outcome
    )


def _matching_feed_names() -> Column:
    names = array(
        *(when(feed.is_delivery(), feed.name).otherwise("") for feed in FEEDS)
    )
    return array_remove(names, "")


def _explode_feeds(files: DataFrame) -> DataFrame:
    return files.withColumn("feed", explode(_matching_feed_names()))
