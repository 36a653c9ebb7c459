"""Compare operators with brute-force results on data with hot keys, nulls and many partitions."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id, when

from tallyhouse.functions.geo import distance_km, valid_position
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import create_literal_df, drop_adjacent_duplicates
from tallyhouse.operators.history import build_version_history
from tallyhouse.operators.itemsets import frequent_itemsets
from tallyhouse.operators.joins import (
    lookup_join,
    lookup_as_of,
    fanout_join,
    salted_join,
)
from tallyhouse.operators.ordering import (
    add_row_numbers,
    add_group_offsets,
    add_running_totals,
    sort_rows,
)
from tallyhouse.operators.proximity import join_within_radius
from tallyhouse.operators.quantiles import exact_percentiles
from tallyhouse.operators.similarity import find_single_edit_pairs
from tests.comparing import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def skewed(spark, chance):
    """Return a DataFrame in which about half the rows share one key."""
    keys = [1] * 6 + [None, 2, 3, 4, 5, 6]
    rows = [(chance.choice(keys), n, chance.randint(-5, 5) ** 9) for n in range(300)]
    return create_literal_df(spark, rows, "key bigint, n bigint, value bigint")


def get_partition_sizes(df):
    return [
        count for _, count in collect_rows(df.groupBy(spark_partition_id()).count())
    ]


def test_row_numbers_match_global_window(skewed):
    df = skewed.drop("n")
    expected = df.select(row_number().over(Window.orderBy("key", "value")) + 9, "*")
    assert_same_rows(add_row_numbers(df, ["key", "value"], "id", start=10), expected)


def test_add_row_numbers_handles_empty_input(skewed):
    assert collect_rows(add_row_numbers(skewed.where("n < 0"), ["n"], "id")) == []


def test_sort_distributes_identical_rows_across_partitions(spark):
    duplicates = spark.range(0, 800, numPartitions=8).select(
        (col("id") < 0).alias("same")
    )
    assert max(get_partition_sizes(sort_rows(duplicates, ["same"]))) <= 200


@pytest.mark.parametrize("group_by", [["key"], []])
def test_running_totals_match_window_sums(skewed, group_by):
    window = Window.partitionBy(*group_by)
    expected = skewed.select(
        "*", F.sum("value").over(window.orderBy(desc("n"))), F.sum("value").over(window)
    )
    assert_same_rows(
        add_running_totals(skewed, [desc("n")], {"v": col("value")}, group_by), expected
    )


def test_percentiles_are_exact(skewed):
    df = skewed.select(
        "key", when(col("n") % 9 > 0, col("value") + col("n") % 4).alias("value")
    )
    groups = defaultdict(list)
    for key, value in collect_rows(df.where("value IS NOT NULL")):
        groups[key].append(value)
    percents = (1, 50, 95, 100)
    expected = [
        (
            key,
            len(values),
            percent,
            sorted(values)[(len(values) * percent + 99) // 100 - 1],
        )
        for (key, values), percent in product(groups.items(), percents)
    ]
    assert_same_rows(exact_percentiles(df, ["key"], "value", percents), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, how):
    dimension = create_literal_df(
        spark, [(1, "a"), (1, "b"), (2, None), (None, "c")], "key bigint, name string"
    )
    assert_same_rows(
        lookup_join(skewed, dimension, "key", how), skewed.join(dimension, "key", how)
    )


def test_salted_join_matches_plain_join_and_distributes_hot_key(skewed):
    left = skewed.select("key", "n")
    right = skewed.select("key", col("n").alias("m"))
    joined = salted_join(left, right, "key", tile_rows=5)
    assert_same_rows(joined, left.join(right, "key"))
    sizes = get_partition_sizes(joined)
    assert max(sizes) < sum(sizes) / 3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_fanout_join_matches_plain_join(skewed, how):
    left = skewed.select("key", "n")
    right = skewed.where("key <=> 2 IS FALSE").drop("n")
    joined = fanout_join(left, right, "key", how, tile_rows=20)
    assert_same_rows(joined, left.join(right, "key", how))


def test_group_offsets_match_window_functions_across_range_partitions(skewed):
    weight = col("n") % 4
    window = Window.partitionBy("key")
    expected = skewed.select(
        "*",
        F.sum(weight).over(Window.orderBy("key", "n")) - weight,
        row_number().over(window.orderBy("n")) - 1,
        F.count("*").over(window),
    )
    assert_same_rows(add_group_offsets(skewed, ["key"], ["n"], weight), expected)


def test_drop_adjacent_duplicates_keeps_distinct_rows_and_limits_duplicates(skewed):
    keys = skewed.select("key").coalesce(2)
    assert_same_rows(drop_adjacent_duplicates(keys).distinct(), keys.distinct())
    assert drop_adjacent_duplicates(keys).count() <= 2 * keys.distinct().count()


def test_as_of_lookup_returns_latest_state_on_or_before_date(skewed):
    df = skewed.select("key", when(col("n") > 3, col("n") % 70).alias("day"))
    states = skewed.where("n % 7 = 5").select("key", col("n").alias("day"), "value")
    state_rows = collect_rows(states.dropna())

    def get_value_as_of(key, day):
        candidates = [
            state[1:]
            for state in state_rows
            if state[0] == key and day is not None and state[1] <= day
        ]
        return max(candidates)[1] if candidates else None

    expected = [(*row, get_value_as_of(*row)) for row in collect_rows(df)]
    assert_same_rows(lookup_as_of(df, states, "key", "day"), expected)


def test_version_history_handles_key_spanning_many_partitions(spark, chance):
    timelines = {
        1: [chance.choice([None, "a"]) for _ in range(60)] + ["b"] * 90 + ["a"],
        2: [None],
        3: ["c"] * 40,
    }
    expected = []
    for key, states in timelines.items():
        starts = [
            next(run) for _, run in groupby(enumerate(states), key=lambda item: item[1])
        ]
        ends = [time for time, _ in starts[1:]] + [None]
        expected += [
            (key, version, state, time, end, end is None)
            for version, ((time, state), end) in enumerate(zip(starts, ends), start=1)
        ]
    rows = [
        (key, *item) for key, states in timelines.items() for item in enumerate(states)
    ]
    snapshots = create_literal_df(spark, rows, "key bigint, time bigint, state string")
    assert_same_rows(
        build_version_history(snapshots, "key", "time", ["state"]), expected
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark, chance):
    path_nodes = chance.sample(range(200), 200)
    leaves = range(1000, 1100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((2000, leaf) for leaf in leaves),
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 1000) for node in [*leaves[1:], 2000]
    ]
    result = connected_components(create_literal_df(spark, edges, "a bigint, b bigint"))
    assert_same_rows(result, [*expected, (-1, -3), (-2, -3)])


def test_single_edit_pairs_match_brute_force_levenshtein(spark):
    words = [
        "".join(letters)
        for size in range(1, 5)
        for letters in product("abc", repeat=size)
    ]
    words += ["x" * 3000, "x" * 2999 + "y"]
    rows = [
        (n, *row) for n, row in enumerate([*product(["here"], words), ("there", "a")])
    ]
    texts = create_literal_df(spark, rows, "id bigint, scope string, text string")
    pairs = texts.toDF("a", "scope", "one").join(
        texts.toDF("b", "scope", "other"), "scope"
    )
    assert_same_rows(
        find_single_edit_pairs(texts),
        pairs.where("a < b AND levenshtein(one, other) = 1").select("a", "b"),
    )


def test_radius_join_handles_pole_and_antimeridian(spark, chance):
    pole_coords = [
        (90 - chance.uniform(0, 0.02), chance.uniform(-180, 180)) for _ in range(60)
    ]
    antimeridian_coords = [
        (
            chance.uniform(-0.02, 0.02),
            chance.choice([-1, 1]) * chance.uniform(179.98, 180),
        )
        for _ in range(60)
    ]
    points = create_literal_df(
        spark,
        [(n, *coords) for n, coords in enumerate(pole_coords + antimeridian_coords)],
        "n int, lat double, lon double",
    )
    left = points.select("n", valid_position("lat", "lon").alias("here"))
    right = left.toDF("m", "there")
    expected = left.join(right, distance_km(col("here"), col("there")) <= 1).select(
        "n", "m"
    )
    assert_same_rows(
        join_within_radius(left, right, "here", "there", 1).select("n", "m"), expected
    )


def test_frequent_itemsets_match_brute_force_counts(spark, chance):
    baskets = [
        sorted(chance.sample("abcdefghijkl", chance.randint(1, 7))) for _ in range(100)
    ]
    counts = Counter(
        subset
        for basket in baskets
        for size in (2, 3)
        for subset in combinations(basket, size)
    )
    rows = [(n, item) for n, basket in enumerate(baskets) for item in basket * 2]
    result = frequent_itemsets(
        create_literal_df(spark, rows, "basket int, item string"), 7, 3
    )
    expected = [(list(subset), count) for subset, count in counts.items() if count >= 7]
    assert_same_rows(result.drop("lift"), expected)
