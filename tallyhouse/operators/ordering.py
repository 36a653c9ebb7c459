"""Row numbers, running totals and top-N rows without a window over a whole group.

A window sends each of its partitions to one task. These operators use range partitioning instead,
so a large group spans many tasks, and then add each partition's offset to its rows. Range bounds
are sampled and differ between evaluations, so the sorted rows are checkpointed before anything is
derived from their position.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    expr,
    from_json,
    get,
    isnotnull,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tallyhouse.operators.portions import estimate_task_count
from tallyhouse.session import (
    COMPACT_PARQUET_OPTIONS,
    checkpoint,
    materialize,
    materialize_partitioned,
)

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33

_SAMPLES_PER_RANGE = 100


@dataclass(frozen=True)
class RangePartitioning:
    """Rows tagged with one of ``count`` range IDs in ``_range``, but not yet shuffled.

    Lookup data is computed per range and co-partitioned with the rows. The rows are therefore
    shuffled once, without the joined columns, however many large tables they are joined to.
    """

    rows: DataFrame
    count: int

    def codes(self, columns: Sequence[str]) -> dict[str, DataFrame]:
        """Return each column's distinct non-null values per ``_range``, computed in one pass."""
        if not columns:
            return {}
        grouping_sets = [["_range", name] for name in columns]
        distinct_values = (
            self.rows.groupingSets(grouping_sets, "_range", *columns)
            .count()
            .drop("count")
        )
        if len(columns) > 1:
            distinct_values = materialize(distinct_values, **COMPACT_PARQUET_OPTIONS)
        return {
            name: distinct_values.select("_range", name).where(isnotnull(name))
            for name in columns
        }

    def dealt(self) -> DataFrame:
        """Repartition the rows into one partition per range."""
        return self.rows.repartitionById(self.count, "_range")

    def join(self, partitioned: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
        """Null-safe left join on ``_range`` and ``on``, without reshuffling :meth:`dealt` rows."""
        lookup = lookup.withColumnsRenamed(
            {"_range": "_their_range", on: "_their_code"}
        )
        lookup = lookup.repartitionById(self.count, "_their_range").hint("shuffle_hash")
        join_condition = [
            col("_range") == col("_their_range"),
            equal_null(on, "_their_code"),
        ]
        return partitioned.join(lookup, join_condition, "left").drop(
            "_their_range", "_their_code"
        )


def sort_rows(
    df: DataFrame, order_by: SortOrder, num_partitions: int | None = None
) -> DataFrame:
    """Sort like ``df.orderBy(order_by)``, but let a long run of ties span several partitions.

    Ties are split by source partition ID, which is stable across task retries. Without
    ``num_partitions``, Spark sizes partitions by compressed bytes, which makes them too large for
    repetitive data.
    """
    tagged = df.withColumn("_origin", spark_partition_id())
    sort_cols = [*order_by, "_origin"]
    if num_partitions is None:
        return tagged.orderBy(*sort_cols).drop("_origin")
    return (
        tagged.repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("_origin")
    )


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Prepend ``output_col`` with consecutive row numbers in sort order, beginning at ``start``."""
    indexed = sort_rows(df, order_by).withColumn(
        "_place", monotonically_increasing_id()
    )
    indexed = checkpoint(indexed).withColumn(
        "_range", shiftright("_place", _ROW_BITS).cast("int")
    )
    # Collects one row per sort partition, regardless of input size.
    sizes = dict(indexed.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=start
    )
    row_number = _value_for_range(offsets) + col("_place").bitwiseAND(
        (1 << _ROW_BITS) - 1
    )
    return indexed.select(row_number.alias(output_col), *df.columns)


def plan_key_ranges(df: DataFrame, key_cols: Sequence[str]) -> RangePartitioning | None:
    """Plan balanced ranges that split no key, or return None if a sampled key would fill one."""
    num_ranges, fraction = _plan_sampling(df)
    sampled_keys = _collect_sorted_keys(
        df.sample(fraction, seed=0), key_cols, num_ranges
    )
    if max(Counter(sampled_keys).values(), default=0) > _SAMPLES_PER_RANGE:
        return None
    return RangePartitioning(
        _assign_ranges(df, sampled_keys, key_cols, num_ranges), num_ranges
    )


def add_row_numbers_in_ranges(
    ranges: RangePartitioning,
    partitioned: DataFrame,
    leading_col: str,
    order_by: SortOrder,
    output_col: str,
) -> DataFrame:
    """Number range-partitioned rows from 1, ordered by ``leading_col``, range and ``order_by``.

    ``leading_col`` has low cardinality, like a date. Row counts per value and range are computed
    up front, so the sorted rows need not be materialized.
    """
    with_offsets = ranges.join(
        partitioned,
        _compute_range_offsets(ranges.rows, leading_col, F.count("*")),
        leading_col,
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(leading_col, "_range").orderBy(*order_by)
    )
    return with_offsets.withColumn(output_col, col("_before") + local_row_number).drop(
        "_before", "_range"
    )


def add_group_offsets_in_ranges(
    partitioned: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`add_group_offsets`, for rows already partitioned into ranges that split no group.

    The first ``group_by`` column is the leading sort column, as in
    :func:`add_row_numbers_in_ranges`. Each window partition then holds only one of its values, and
    most sort comparisons need no other column.
    """
    leading_col, *other_cols = group_by
    segment_window = Window.partitionBy(leading_col, "_range")
    row_window = segment_window.orderBy(*other_cols, *order_by)
    group_window = segment_window.orderBy(*other_cols)
    window_cols = {
        "_row": F.row_number().over(row_window),
        "_weight": F.sum(weight).over(
            row_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "_ends_piece": lead(lit(False), default=True).over(row_window),
        "_first": F.rank().over(group_window).cast("bigint"),
        "_last": F.count("*").over(group_window),
    }
    group_exprs = ["_row - _first AS group_index", "_last - _first + 1 AS group_size"]
    indexed = partitioned.withColumns(window_cols)
    indexed = indexed.selectExpr(
        *partitioned.columns, "_weight", "_ends_piece", *group_exprs
    )
    indexed = materialize_partitioned(indexed, *partition_by, "_ends_piece")
    # The last row of each window partition holds its total weight.
    offsets = _compute_range_offsets(
        indexed.where("_ends_piece"), leading_col, F.max("_weight")
    )
    offsets = materialize(
        offsets.toDF("_their_code", "_their_range", "_before"),
        **COMPACT_PARQUET_OPTIONS,
    )
    join_condition = [
        col("_range") == col("_their_range"),
        equal_null(leading_col, "_their_code"),
    ]
    weight_before = (col("_before") + col("_weight") - weight).alias("weight_before")
    return indexed.join(offsets, join_condition, "left").select(
        *partitioned.drop("_range").columns, weight_before, "group_index", "group_size"
    )


def add_group_offsets(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Sort by ``group_by`` and then ``order_by``, and add each row's offsets.

    Adds ``weight_before`` (the total weight of all preceding rows), the zero-based ``group_index``
    and ``group_size``. A group may span ranges; only the first and last group of each range are
    needed to combine counts across range boundaries.

    ``enrich`` adds the columns needed for ordering or weighting, and must preserve the rows and
    their other columns. Range bounds come from an enriched sample, so the full input is enriched
    once and shuffled once.

    The result is materialized and partitioned by the low-cardinality ``partition_by`` columns, so
    filters on them benefit from partition pruning.
    """
    sort_cols, (num_ranges, fraction) = [*group_by, *order_by], _plan_sampling(df)
    tagged = df.withColumn("_origin", spark_partition_id())
    key_cols = [*sort_cols, "_origin"]
    sampled_keys = _collect_sorted_keys(
        enrich(tagged.sample(fraction, seed=0)), key_cols, num_ranges
    )
    ranged = _assign_ranges(enrich(tagged), sampled_keys, key_cols, num_ranges).drop(
        "_origin"
    )
    row_window = Window.partitionBy("_range").orderBy(*sort_cols)
    group_window = Window.partitionBy("_range").orderBy(*group_by)
    window_cols = {
        "_row": F.row_number().over(row_window),
        "_weight": F.sum(weight).over(
            row_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "_ends_range": lead(lit(False), default=True).over(row_window),
        "_first": F.rank().over(group_window),
        "_last": F.count("*").over(group_window),
    }
    indexed = materialize_partitioned(
        ranged.repartitionById(num_ranges, "_range").withColumns(window_cols),
        *partition_by,
    )
    group_segment = struct(struct(*group_by), col("_last") - col("_first") + 1)
    boundary_rows = indexed.where("_row = 1 OR _ends_range").select(
        "_range", "_row", "_weight", group_segment
    )
    # Collects at most two rows per range, regardless of input size.
    boundary_rows = sorted(boundary_rows.collect(), key=lambda row: row[:2])
    num_used_ranges = boundary_rows[-1][0] + 1 if boundary_rows else 1
    sizes, weights, heads, tails = (
        [default] * num_used_ranges for default in (0, 0, (None, 0), (None, 0))
    )
    for range_id, row_number, running_weight, group in boundary_rows:
        sizes[range_id], weights[range_id], tails[range_id] = (
            row_number,
            running_weight,
            group,
        )
        if row_number == 1:
            heads[range_id] = group
    group_sizes, head_offsets = Counter(), []
    for head, tail in zip(heads, tails):
        head_offsets.append(group_sizes[head[0]])
        group_sizes.update(dict([head, tail]))

    in_head = col("_first") == 1
    in_tail = col("_last") == _value_for_range(sizes)
    group_index = (
        col("_row")
        - col("_first")
        + when(in_head, _value_for_range(head_offsets)).otherwise(0)
    )
    group_size = (
        when(in_head, _value_for_range(group_sizes[group] for group, _ in heads))
        .when(in_tail, _value_for_range(group_sizes[group] for group, _ in tails))
        .otherwise(col("_last") - col("_first") + 1)
    )
    weight_before = (
        _value_for_range(accumulate(weights, initial=0)) + col("_weight") - weight
    )
    return indexed.select(
        *ranged.drop("_range").columns,
        weight_before.alias("weight_before"),
        group_index.alias("group_index"),
        group_size.alias("group_size"),
    )


def add_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    measures: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each non-null measure in ``measures``.

    These are the group's cumulative sum through the current row and its overall sum.
    ``order_by`` must be unique within a group. Nulls in ``group_by`` form their own groups.
    """
    ranged = checkpoint(
        df.repartitionByRange(*group_by, *order_by).withColumns(
            {"_group": struct(lit(0), *group_by), "_range": spark_partition_id()}
        )
    )
    segment_key = ["_group", "_range"]
    segment_totals = ranged.groupBy(segment_key).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = segment_totals.select(
        *segment_key,
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in measures),
    )
    running_window = (
        Window.partitionBy(segment_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        f"running_{name}": coalesce(f"_before_{name}", lit(0))
        + F.sum(value).over(running_window)
        for name, value in measures.items()
    }
    total_cols = [f"total_{name}" for name in measures]
    return (
        ranged.join(offsets, segment_key)
        .withColumns(running_cols)
        .select(*df.columns, *running_cols, *total_cols)
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based ``rank_no``.

    Spark applies the limit in each input partition before the shuffle (``WindowGroupLimit``), so
    the window sees at most ``n`` rows per group from each partition.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    ranked = df.withColumn("rank_no", rank).where(col("rank_no") <= n)
    return ranked.withColumn("rank_no", col("rank_no").cast("bigint"))


def _compute_range_offsets(df: DataFrame, leading_col: str, total: Column) -> DataFrame:
    """For each (``leading_col``, ``_range``) pair, sum the preceding totals as ``_before``."""
    segment_totals = df.groupBy(leading_col, col("_range").alias("_piece")).agg(
        total.alias("_total")
    )
    segment_totals = add_running_totals(
        segment_totals, [leading_col, "_piece"], {"sum": col("_total")}
    )
    return segment_totals.selectExpr(
        leading_col, "_piece AS _range", "running_sum - _total AS _before"
    )


def _plan_sampling(df: DataFrame) -> tuple[int, float]:
    """Return the number of ranges and the sampling fraction for estimating their bounds."""
    spark, row_count = df.sparkSession, df.count()
    num_ranges = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        estimate_task_count(spark, row_count),
    )
    return num_ranges, min(_SAMPLES_PER_RANGE * num_ranges / max(row_count, 1), 1.0)


def _collect_sorted_keys(
    sample: DataFrame, key_cols: Sequence[str], num_ranges: int
) -> list[str]:
    """Collect the keys sampled for ``num_ranges`` ranges as JSON strings, in key order."""
    keys = sample.select(struct(*key_cols).alias("_key"))
    # The limit lets Spark sort in a single pass; a sample almost never reaches it.
    sorted_keys = keys.orderBy("_key").limit(2 * _SAMPLES_PER_RANGE * num_ranges)
    return [key for (key,) in sorted_keys.select(to_json("_key")).collect()]


def _assign_ranges(
    df: DataFrame, sorted_keys: list[str], key_cols: Sequence[str], num_ranges: int
) -> DataFrame:
    """Assign each row a ``_range`` by binary search over bounds that split ``sorted_keys`` evenly.

    The bounds are literals in the query plan, so assignment is deterministic across task retries.
    """
    bounds_json = ",".join(
        sorted_keys[len(sorted_keys) * n // num_ranges]
        for n in range(1, num_ranges)
        if sorted_keys
    )
    bounds = from_json(lit(f"[{bounds_json}]"), ArrayType(df.select(*key_cols).schema))
    df = df.withColumns({"_key": struct(*key_cols), "_range": lit(0)})
    range_id = col("_range")
    for step in (
        1 << power for power in reversed(range((num_ranges - 1).bit_length()))
    ):
        reaches_bound = get(bounds, range_id + step - 1) <= col("_key")
        df = df.withColumn(
            "_range", when(reaches_bound, range_id + step).otherwise(range_id)
        )
    return df.drop("_key")


def _value_for_range(values: Iterable[int]) -> Column:
    """Return the element of ``values`` indexed by the row's ``_range``."""
    return get(expr(f"array({', '.join(f'{value}L' for value in values)})"), "_range")
