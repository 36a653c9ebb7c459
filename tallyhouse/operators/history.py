"""Build slowly changing dimension (SCD Type 2) history from snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.functions.measures import coalesce_zero
from tallyhouse.session import checkpoint


def build_version_history(
    snapshots: DataFrame, key: str, time_column: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Collapse a key's consecutive snapshots with equal ``tracked_columns`` into one version.

    ``snapshots`` has one row per key and time. The result has the key, ``version_no`` from 1, the
    tracked columns, ``valid_from``, an exclusive ``valid_to`` and ``is_current``.

    A key's snapshots are range-partitioned by time across tasks. A window over one summary row per
    range carries state across the partition boundaries.
    """
    time, state = col(time_column), col("_state")
    range_keys = [key, "_range"]
    range_window = Window.partitionBy(range_keys).orderBy(time)
    partitioned = checkpoint(
        snapshots.repartitionByRange(key, time_column).select(
            key,
            time_column,
            struct(*tracked_columns).alias("_state"),
            spark_partition_id().alias("_range"),
        )
    )
    # Null for a key's first row in a range, since any previous row is in another partition.
    partitioned = partitioned.withColumn(
        "_changed", state != lag(state).over(range_window)
    )
    return (
        partitioned.join(
            _compute_range_context(partitioned, key, time_column), range_keys
        )
        .where(coalesce("_changed", "_opens"))
        .select(
            key,
            (col("_before") + row_number().over(range_window)).alias("version_no"),
            "_state.*",
            time.alias("valid_from"),
            coalesce(lead(time).over(range_window), "_next").alias("valid_to"),
        )
        .withColumn("is_current", isnull("valid_to"))
    )


def _compute_range_context(
    partitioned: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Compute the cross-partition context for each key and range.

    ``_opens`` is whether the range's first row starts a version, ``_before`` counts the versions
    started in earlier ranges, and ``_next`` is the start time of the first version in later ranges.
    """
    asc_window = Window.partitionBy(key).orderBy("_range")
    desc_window = Window.partitionBy(key).orderBy(desc("_range"))
    earlier_ranges = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    later_ranges = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    version_count = col("changes") + col("_opens").cast("int")
    first_valid_from = when(col("_opens"), col("first_time")).otherwise(
        col("first_change")
    )
    return (
        partitioned.groupBy(key, "_range")
        .agg(
            F.min(time_column).alias("first_time"),
            min_by("_state", time_column).alias("first_state"),
            max_by("_state", time_column).alias("last_state"),
            count_if("_changed").alias("changes"),
            F.min(when(col("_changed"), col(time_column))).alias("first_change"),
        )
        .withColumn(
            "_opens", ~col("first_state").eqNullSafe(lag("last_state").over(asc_window))
        )
        .withColumn("_before", coalesce_zero(F.sum(version_count).over(earlier_ranges)))
        .withColumn("_next", F.min(first_valid_from).over(later_ranges))
        .select(key, "_range", "_opens", "_before", "_next")
    )
