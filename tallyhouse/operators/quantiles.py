"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, lit, log1p, signum, struct

from tallyhouse.operators.joins import lookup_join

# Each bucket has a relative width of about 1 / BUCKETS_PER_LOG_UNIT.
BUCKETS_PER_LOG_UNIT = 100


def exact_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    percents: Sequence[int] = (50,),
) -> DataFrame:
    """Return the group ``size`` n and the exact ``percentile`` for each group and ``percent``.

    The percentile is the value at one-based ascending position ceil(n * percent / 100). Values are
    integers or monetary amounts. Null values are skipped; nulls in ``group_by`` form groups.

    No group is fully sorted or collected. Value counts are summed into log-scale buckets, fewer
    than 9,000 for the whole 64-bit range. A running total over the buckets finds the one containing
    the target position, and only that bucket's distinct values are sorted.
    """
    value = col("percentile").cast("double")
    bucket = floor(signum(value) * log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
    histogram = (
        df.where(col(value_col).isNotNull())
        .groupBy(*group_by, col(value_col).alias("percentile"))
        .count()
        .select(
            struct(*group_by).alias("group"),
            bucket.alias("band"),
            "percentile",
            "count",
        )
    )
    group_window = Window.partitionBy("group")
    preceding_window = group_window.orderBy("band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    target_buckets = (
        histogram.groupBy("group", "band")
        .agg(F.sum("count").alias("in_band"))
        .withColumn("size", F.sum("in_band").over(group_window))
        .withColumn("below", F.sum("in_band").over(preceding_window))
        .withColumn("percent", explode(lit(list(percents))))
        .withColumn(
            "position", expr("(size * percent + 99) DIV 100 - coalesce(below, 0)")
        )
        .where(col("position").between(1, col("in_band")))
    )
    value_window = Window.partitionBy("group", "percent").orderBy("percentile")
    return (
        lookup_join(histogram, target_buckets, ["group", "band"])
        .withColumn("beyond", F.sum("count").over(value_window) - col("position"))
        .where(col("beyond").between(0, col("count") - 1))
        .select("group.*", "size", "percent", "percentile")
    )
