"""Skew-resistant equi-joins that spread hot keys across tasks."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    collect_list,
    count,
    explode,
    get,
    last,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tallyhouse.functions.measures import coalesce_zero
from tallyhouse.operators.ordering import RangePartitioning
from tallyhouse.session import (
    COMPACT_PARQUET_OPTIONS,
    checkpoint,
    run_concurrently,
    materialize,
)

TILE_ROWS = 500

# A row with up to this many matches fans out within its task. Larger fan-outs are repartitioned.
LOCAL_COPIES = 32

# Spark applies its broadcast threshold to compressed files. Uncompressed rows may be this many
# times larger.
UNPACKED_RATIO = 6

# Maximum dimension size per partition on the build side of a shuffled hash join.
HASH_JOIN_MAX_BYTES = 64 * 1024 * 1024

_BLOCK_BITS = 6


def lookup_join(
    rows: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return ``rows.join(dimension, on, how)`` in a form that AQE can always split on skew.

    Spark broadcasts the dimension if it is under the broadcast threshold. Otherwise adaptive query
    execution (AQE) splits skewed partitions, but only if both sides come directly from a shuffle
    and the next step does not reuse that shuffle. Grouping the dimension by the key just before
    the join, or the result just after it, silently disables this. Joining on expressions of the
    keys instead of the bare columns gives the join its own shuffles.

    Null keys never match, and duplicate dimension keys produce one row per match.
    """
    key_aliases = {
        key: f"_their_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    conditions = [
        _as_expression(key) == _as_expression(alias)
        for key, alias in key_aliases.items()
    ]
    return rows.join(dimension.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def materialize_with_join_hint(dimension: DataFrame) -> DataFrame:
    """Materialize a dimension of simple columns and add a join hint based on its actual size.

    Spark estimates an aggregate's size from its input, and may shuffle and sort the other side
    before runtime statistics are available. A small dimension is broadcast instead, unless
    broadcasting is disabled. A larger one uses a shuffled hash join if it fits, which avoids
    sorting the other side.
    """
    materialized, strategy = _choose_join_strategy(dimension)
    return materialized.hint(strategy)


def lookup_by_id(rows: DataFrame, dimension: DataFrame, on: str) -> DataFrame:
    """Run an inner :func:`lookup_join` on consecutive, unique ids with low-cardinality attributes.

    The attributes are dictionary-encoded, and each block of ids is stored as one array of codes.
    At about 8 bytes per id, this can be broadcast even when the dimension itself is far too large.
    Otherwise the rows are shuffled by block, which keeps duplicate rows adjacent.
    """
    packed = dimension.select(on, struct(*dimension.drop(on).columns).alias("_values"))
    distinct_values = packed.select("_values").distinct()
    dictionary = materialize(
        distinct_values.withColumn("_number", monotonically_increasing_id())
    )
    block = shiftright(on, _BLOCK_BITS)
    slot = pmod(on, lit(1 << _BLOCK_BITS)).cast("int")
    slots = sequence(lit(0), lit((1 << _BLOCK_BITS) - 1))
    blocks = (
        lookup_join(packed.where(col(on).isNotNull()), dictionary, "_values")
        .groupBy(block.alias("_block"))
        .agg(map_from_entries(collect_list(struct(slot, "_number"))).alias("_by_slot"))
    )
    codes = transform(slots, lambda i: try_element_at("_by_slot", i)).alias("_numbers")
    blocks = materialize_with_join_hint(materialize(blocks).select("_block", codes))
    encoded = lookup_join(rows.withColumn("_block", block), blocks, "_block")
    encoded = encoded.select(*rows.columns, get("_numbers", slot).alias("_number"))
    attributes = materialize_with_join_hint(dictionary.select("_number", "_values.*"))
    return lookup_join(encoded, attributes, "_number").drop("_number")


def build_multi_lookup(
    rows: DataFrame, dimensions: Mapping[str, DataFrame]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that left-joins ``rows``, or a subset, to each join key's dimension.

    Dimensions are prepared as in :func:`materialize_with_join_hint`. If several are too large to
    broadcast, they are first joined to the distinct combinations of their keys, so the rows are
    shuffled at most once.
    """
    join_plans = _choose_join_strategies(rows.sparkSession, dimensions)
    shuffle_keys = [
        key for key, (_, strategy) in join_plans.items() if strategy != "broadcast"
    ]

    def join_dimensions(df: DataFrame, keys: Iterable[str]) -> DataFrame:
        for key in keys:
            dimension, strategy = join_plans[key]
            df = lookup_join(df, dimension.hint(strategy), key, "left")
        return df

    if len(shuffle_keys) < 2:
        return partial(join_dimensions, keys=join_plans)
    key_aliases = {key: f"_their_{key}" for key in shuffle_keys}
    combined = materialize_with_join_hint(
        join_dimensions(
            rows.select(shuffle_keys).distinct(), shuffle_keys
        ).withColumnsRenamed(key_aliases)
    )
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]

    def join_combined(df: DataFrame) -> DataFrame:
        joined = df.join(combined, conditions, "left").drop(*key_aliases.values())
        return join_dimensions(
            joined, [key for key in join_plans if key not in shuffle_keys]
        )

    return join_combined


def range_partitioned_lookup(
    ranges: RangePartitioning, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Range-partition the rows and left-join each join key's dimension within those partitions.

    Dimensions are prepared as in :func:`materialize_with_join_hint`. If one is too large to
    broadcast, each range receives only the dimension rows for its own keys.
    """
    rows = ranges.dealt()
    join_plans = _choose_join_strategies(rows.sparkSession, dimensions)
    range_keys = ranges.codes(
        [key for key, (_, strategy) in join_plans.items() if strategy != "broadcast"]
    )
    for key, (dimension, strategy) in join_plans.items():
        if strategy == "broadcast":
            rows = lookup_join(rows, dimension.hint(strategy), key, "left")
        else:
            rows = ranges.join(
                rows, lookup_join(range_keys[key], dimension.hint(strategy), key), key
            )
    return rows


def fanout_join(
    rows: DataFrame,
    dimension: DataFrame,
    on: str,
    how: str = "inner",
    tile_rows: int = 100,
) -> DataFrame:
    """Run an inner or left :func:`lookup_join` on a dimension with any number of rows per key.

    AQE detects skew from a join's input size, so it misses keys with modest input and huge output.
    The dimension's rows are therefore counted per key first. Both sides of a hot key are salted
    into buckets of about ``tile_rows`` rows, and the bucket pairs are spread across tasks. All
    other keys use the same strategy as :func:`materialize_with_join_hint`.
    """
    dimension, strategy = _choose_join_strategy(dimension)
    hot_keys = (
        dimension.where(col(on).isNotNull())
        .groupBy(on)
        .agg(count("*").alias("_theirs"))
    )
    hot_keys = hot_keys.where(col("_theirs") > LOCAL_COPIES)
    if hot_keys.isEmpty():
        return lookup_join(
            rows, dimension.where(col(on).isNotNull()).hint(strategy), on, how
        )
    key_counts = (
        lookup_join(rows, hot_keys, on)
        .groupBy(on, "_theirs")
        .agg(count("*").alias("_ours"))
    )
    key_counts = materialize(key_counts)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salts(df: DataFrame, own_col: str, other_col: str) -> DataFrame:
        row_hash = xxhash64(*df.columns, spark_partition_id())
        salt = pmod(row_hash, ceil(col(own_col) / tile_rows))
        other_salts = explode(sequence(lit(0), ceil(col(other_col) / tile_rows) - 1))
        salted = (
            lookup_join(df, key_counts, on)
            .withColumn(own_col, salt)
            .withColumn(other_col, other_salts)
        )
        return salted.repartition(num_partitions, on, "_ours", "_theirs")

    salted_left = add_salts(rows, "_ours", "_theirs")
    salted_right = add_salts(dimension, "_theirs", "_ours")
    hot_joined = salted_left.join(salted_right, [on, "_ours", "_theirs"]).drop(
        "_ours", "_theirs"
    )
    unsalted_right = lookup_join(
        dimension.where(col(on).isNotNull()), hot_keys, on, "left_anti"
    ).hint(strategy)
    return lookup_join(
        lookup_join(rows, key_counts, on, "left_anti"), unsalted_right, on, how
    ).unionByName(hot_joined)


def replicate_rows(
    rows: DataFrame, copies: Column, index_column: str, unique_key: str
) -> DataFrame:
    """Repeat each row ``copies`` times, evenly across tasks, with a zero-based ``index_column``."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = rows.withColumn(
        index_column, explode(sequence(lit(0), copies - 1, lit(TILE_ROWS)))
    )
    indices = sequence(
        col(index_column), least(col(index_column) + TILE_ROWS, copies) - 1
    )
    return chunks.repartition(num_partitions, unique_key, index_column).withColumn(
        index_column, explode(indices)
    )


def broadcast_if_small(rows: DataFrame, max_bytes: int = 32 * 1024 * 1024) -> DataFrame:
    """Checkpoint the rows and hint a broadcast join up to ``max_bytes``, or else a sort-merge join.

    AQE also measures a side's size, but only after it has shuffled the other side.
    """
    checkpointed = checkpoint(rows)
    size = checkpointed.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return checkpointed.hint("broadcast" if size <= max_bytes else "merge")


def salted_join(
    left: DataFrame, right: DataFrame, on: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner-join on a key that may be skewed on both sides.

    Each key's right rows are hashed into salt buckets of about ``tile_rows`` rows, its left rows
    are replicated to every bucket, and the buckets are spread across tasks. The left side is
    evaluated only once.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_counts = right.groupBy(on).agg(ceil(count("*") / tile_rows).alias("_tiles"))
    salt = pmod(xxhash64(*right.columns), col("_tiles"))
    all_salts = explode(sequence(lit(0), col("_tiles") - 1))
    salted_right = (
        lookup_join(right, salt_counts, on).withColumn("_tile", salt).drop("_tiles")
    )
    salted_left = (
        lookup_join(left, salt_counts, on).withColumn("_tile", all_salts).drop("_tiles")
    )
    salted_left, salted_right = (
        df.repartition(num_partitions, on, "_tile")
        for df in (salted_left, salted_right)
    )
    return salted_left.join(salted_right, [on, "_tile"]).drop("_tile")


def lookup_as_of(
    rows: DataFrame, states: DataFrame, key: str, date_column: str
) -> DataFrame:
    """As-of join each row to its key's latest state on or before its date, or nulls if none.

    ``states`` has at most one row per key and date. The effective state is computed once per
    distinct key and date, in a window bounded by the number of dates, and then equi-joined back.
    This avoids comparing each row with every state of its key.
    """
    value_columns = [name for name in states.columns if name not in (key, date_column)]
    lookup_keys = rows.select(key, date_column).dropna()
    packed_states = states.select(
        key, date_column, struct(*value_columns).alias("_state")
    )
    as_of_window = Window.partitionBy(key).orderBy(date_column)
    effective_states = (
        packed_states.unionByName(lookup_keys.distinct(), allowMissingColumns=True)
        .withColumn("_in_force", last("_state", ignorenulls=True).over(as_of_window))
        .where(col("_state").isNull() & col("_in_force").isNotNull())
        .select(key, date_column, "_in_force.*")
    )
    return lookup_join(rows, effective_states, [key, date_column], "left")


def _choose_join_strategy(dimension: DataFrame) -> tuple[DataFrame, str]:
    string_columns = (
        name for name, sql_type in dimension.dtypes if sql_type in ("string", "binary")
    )
    array_columns = (
        name for name, sql_type in dimension.dtypes if sql_type.startswith("array")
    )
    lengths = map(
        coalesce_zero,
        [
            *map(octet_length, string_columns),
            *(8 * array_size(n) for n in array_columns),
        ],
    )
    row_bytes = sum(lengths, lit(8 + 8 * len(dimension.columns)))
    observation = Observation()
    materialized = materialize(
        dimension.observe(observation, F.sum(row_bytes).alias("size")),
        **COMPACT_PARQUET_OPTIONS,
    )
    size = observation.get["size"] or 0
    conf = dimension.sparkSession.conf
    if size < UNPACKED_RATIO * _parse_byte_size(
        conf.get("spark.sql.autoBroadcastJoinThreshold")
    ):
        return materialized, "broadcast"
    fits_hash_join = size <= HASH_JOIN_MAX_BYTES * int(
        conf.get("spark.sql.shuffle.partitions")
    )
    return materialized, "shuffle_hash" if fits_hash_join else "merge"


def _choose_join_strategies(
    spark: SparkSession, dimensions: Mapping[str, DataFrame]
) -> dict[str, tuple[DataFrame, str]]:
    jobs = [
        partial(_choose_join_strategy, dimension) for dimension in dimensions.values()
    ]
    return dict(zip(dimensions, run_concurrently(spark, jobs)))


def _parse_byte_size(setting: str) -> int:
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", setting.lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def _as_expression(name: str) -> Column:
    return when(col(name).isNotNull(), col(name))
