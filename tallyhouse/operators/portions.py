"""Partitioning that keeps the rows per task bounded as a table grows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, rand, when, xxhash64

Transform = Callable[[DataFrame], DataFrame]

# Approximate number of rows that one task should sort or hold in a hash table.
TARGET_ROWS_PER_TASK = 500_000

_SAMPLES_PER_TASK = 100


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return enough tasks to use the cores and average at most ``TARGET_ROWS_PER_TASK`` rows."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        min(shuffle_partitions, spark.sparkContext.defaultParallelism),
        -(-row_count // TARGET_ROWS_PER_TASK),
    )


def transform_by_key_partition(
    df: DataFrame,
    key_cols: Sequence[str],
    transform: Transform,
    hot_key_transform: Transform | None = None,
) -> DataFrame:
    """Apply a per-key transform to a table whose keys are nearly unique.

    Map-side aggregation barely reduces such data and holds a whole input split in memory, so the
    rows are first repartitioned by key, with the partition count based on the row count.

    Hot keys, which sampling shows would fill much of a task, are not repartitioned. Their rows go
    to ``hot_key_transform`` (default: ``transform``), which should aggregate them map-side.
    """
    key_hash = xxhash64(*key_cols)
    row_count, hot_hashes = _count_rows_and_find_hot_keys(df, key_hash)
    num_partitions = estimate_task_count(df.sparkSession, row_count)
    if row_count <= TARGET_ROWS_PER_TASK or not hot_hashes:
        return transform(df.repartition(num_partitions, *key_cols))
    non_hot_result = transform(
        df.where(~key_hash.isin(hot_hashes)).repartition(num_partitions, *key_cols)
    )
    return non_hot_result.unionByName(
        (hot_key_transform or transform)(df.where(key_hash.isin(hot_hashes)))
    )


def _count_rows_and_find_hot_keys(
    df: DataFrame, key_hash: Column
) -> tuple[int, list[int]]:
    """Return the row count and the hashes of hot keys found by sampling, in one pass."""
    # Unsampled rows are counted together under a null hash.
    sampled_hash = when(
        rand(seed=0) < _SAMPLES_PER_TASK / TARGET_ROWS_PER_TASK, key_hash
    )
    counts = df.select(sampled_hash.alias("digest")).groupBy("digest").count()
    # Collects at most about four keys per task, regardless of input size.
    hot_hash = when(col("count") > _SAMPLES_PER_TASK / 4, col("digest"))
    row_count, hot_hashes = counts.agg(F.sum("count"), collect_list(hot_hash)).first()
    return row_count or 0, hot_hashes
