"""Range partitioning with explicit bounds embedded in the query plan.

``repartitionByRange`` does not expose its bounds. With explicit bounds, a row can be replicated to
every partition that needs it, and a retried task assigns its rows to the same partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, lit, when

SAMPLE_PER_RANGE = 50


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_range_bounds(df: DataFrame, key: Column, num_partitions: int) -> list:
    """Return up to ``num_partitions - 1`` sorted ``key`` bounds that split ``df`` about evenly."""
    if num_partitions < 2:
        return []
    fraction = min(SAMPLE_PER_RANGE * num_partitions / max(df.count(), 1), 1.0)
    sample_df = df.select(key.alias("key")).sample(fraction, seed=0).dropna()
    sample = sorted(row.key for row in sample_df.collect())
    return sorted(
        {
            sample[len(sample) * i // num_partitions]
            for i in range(1, num_partitions)
            if sample
        }
    )


def range_partition_id(key: Column, bounds: list, as_prefix: bool = False) -> Column:
    """Return the partition id of ``key``: the number of bounds <= ``key``, found by binary search.

    With ``as_prefix``, return the last partition that can contain a string starting with ``key``.
    """
    if not bounds:
        return lit(0)
    steps = [1 << power for power in reversed(range(len(bounds).bit_length()))]

    def advance(position: Column, step: Column) -> Column:
        bound = get(lit(bounds), position + step - 1)
        should_advance = (
            (bound <= key) | bound.startswith(key) if as_prefix else bound <= key
        )
        return when(should_advance, position + step).otherwise(position)

    return aggregate(lit(steps), lit(0), advance)
