"""Tests for physical plan properties that only matter at cluster scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from tallyhouse import MASTER, SALES, STOCK, Warehouse
from tallyhouse.functions import csv_text
from tallyhouse.jobs import layers
from tallyhouse.operators.joins import broadcast_if_small, lookup_join
from tallyhouse.plans import marts
from tallyhouse.queries import building_blocks, quality, reports, tables
from tallyhouse.queries.catalog import sql_definition
from tallyhouse.session import override_settings
from tallyhouse.sources.csv_feed import read_feed
from tallyhouse.sources.dataset import (
    FEED_FILES,
    read_feeds,
    read_landing,
    read_master,
    read_stock,
)
from tests.building import make_feed_df
from tests.comparing import assert_matches_sql, get_physical_plan, collect_rows


def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(
    spark, like_a_cluster
):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 500).alias("key")
    facts = spark.range(0, 40_000, numPartitions=8).select(
        key, xxhash64("id").alias("value")
    )
    dimension = spark.range(500).groupBy(key).count()
    settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }

    def uses_skew_join(joined):
        totals = joined.groupBy("key").agg(F.max("value"), F.sum("count"))
        totals.collect()
        return "skew=true" in get_physical_plan(totals)

    with override_settings(spark, settings):
        assert uses_skew_join(lookup_join(facts, dimension, "key"))
        assert not uses_skew_join(facts.join(dimension, "key"))


def test_broadcasts_only_when_measured_size_is_within_threshold(spark):
    left, right = spark.range(10), spark.range(100)
    assert "BroadcastHashJoin" in get_physical_plan(
        left.join(broadcast_if_small(right, 1000), "id")
    )
    assert "SortMergeJoin" in get_physical_plan(
        left.join(broadcast_if_small(right, 100), "id")
    )


@pytest.mark.parametrize(
    ("query", "last_day"),
    [
        (tables.mart_marketing, "2025-11-16"),
        (tables.mart_marketing_key_grain, "2025-11-16"),
        (tables.mart_logistics, "2025-11-17"),
        (reports.stock_days_of_cover, "2025-11-17"),
    ],
)
def test_period_filter_is_pushed_down_to_parquet_scan(
    spark, small_data, query, last_day
):
    pushed_filters = re.findall(
        "PushedFilters: .*", get_physical_plan(query(spark, small_data))
    )
    assert any(
        f"LessThanOrEqual(fecha_cierre,{last_day})" in filters
        for filters in pushed_filters
    )


@pytest.mark.parametrize(
    "query", [tables.mart_marketing, tables.mart_marketing_key_grain]
)
def test_marketing_mart_prunes_unused_columns(spark, small_data, query):
    read_schemas = " ".join(
        re.findall("ReadSchema: .*", get_physical_plan(query(spark, small_data)))
    )
    assert "venta_importe" in read_schemas
    assert not re.search(
        "razon_social|cuit|condicion_venta|sender|stock:", read_schemas
    )


@pytest.mark.parametrize(
    "query", [reports.finance_top_debtors, reports.marketing_top_products]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_data, query):
    assert re.search(
        r"row_number\(\), (5|20), Partial", get_physical_plan(query(spark, small_data))
    )


def test_header_and_records_are_extracted_in_one_regex_pass(spark, small_data):
    plan = get_physical_plan(read_feed(read_landing(spark, small_data), SALES))
    assert plan.count(csv_text._RECORD) == 1


@pytest.fixture
def earlier_plans(spark, monkeypatch):
    """Capture the plans of checkpointed or written DataFrames, which the final plan omits."""
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    write_spy = property(
        lambda df: plans.append(get_physical_plan(df)) or get_writer(df)
    )
    monkeypatch.setattr(df_class, "write", write_spy)
    return plans


def stored_mart(spark, data_dir):
    warehouse = Warehouse.scratch(spark)
    layers.build_star(warehouse, *read_feeds(spark, data_dir))
    layers.build_marts(warehouse)
    return warehouse.read(layers.MARKETING)


@pytest.mark.parametrize(
    "query",
    [
        stored_mart,
        building_blocks.fact_sequence,
        tables.mart_marketing,
        reports.product_abc_classes,
        reports.finance_debt_by_region,
        reports.stock_transfer_plan,
        quality.build_clean_sales,
    ],
)
def test_plans_avoid_forced_broadcasts_and_single_partition_shuffles(
    spark, small_data, like_a_cluster, earlier_plans, query
):
    plans = get_physical_plan(query(spark, small_data)) + "".join(earlier_plans)
    assert "Scan parquet" in plans
    assert not re.findall(
        "BroadcastExchange|SinglePartition|Cartesian|EvalPython|InArrow", plans
    )


@pytest.fixture(scope="module")
def daily_resends(spark, tmp_path_factory):
    """Write sales and stock spread evenly over 100 codes, with one code delivered 365 times."""
    folder = tmp_path_factory.mktemp("resends")
    codes = [*range(100), *[0] * 364]
    days = [f"2025-09-{day:02d}" for day in range(1, 31)]
    duplicate_sku_rows = [(days[0], n % 100, 1, "0", f"name {n}") for n in range(365)]
    feeds = {
        MASTER: ("sucursal cliente distribuidor", [(n, 99 - n, 1) for n in codes]),
        SALES: (
            "fecha_cierre sucursal cliente sku venta_importe",
            [
                (days[n % 29], 1, n % 100, str(n % 100), f"{n}.00")
                for n in range(70_000)
            ],
        ),
        STOCK: (
            "fecha_cierre sucursal distribuidor sku producto stock",
            duplicate_sku_rows
            + [
                (days[n % 29], n % 100, 1, str(1 + n % 99), "x", n)
                for n in range(70_000)
            ],
        ),
    }
    for feed, (columns, rows) in feeds.items():
        make_feed_df(spark, feed, columns, rows).repartition(8).write.parquet(
            f"{folder}/{FEED_FILES[feed]}"
        )
    return str(folder)


def logistics_rows(spark, data_dir):
    return marts.logistics_from_feeds(
        read_master(spark, data_dir), read_stock(spark, data_dir)
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, 10**7])
@pytest.mark.parametrize(
    "query",
    [
        tables.fact_sales,
        tables.fact_stock,
        logistics_rows,
        building_blocks.join_left_lookup,
        building_blocks.join_inner_star,
    ],
)
def test_duplicate_key_fanout_is_distributed_across_partitions(
    spark, daily_resends, like_a_cluster, query, broadcast_bytes
):
    with override_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        partition_counts = (
            query(spark, daily_resends).groupBy(spark_partition_id()).count()
        )
        counts = [count for _, count in collect_rows(partition_counts)]
    assert sum(counts) > 300_000 and max(counts) < sum(counts) / 4


def test_fanout_row_ids_match_global_sort(spark, daily_resends):
    facts = tables.fact_sales(spark, daily_resends).where("venta_id % 7 = 0")
    expected_sql = f"FROM ({sql_definition('fact_sales')}) WHERE venta_id % 7 = 0"
    assert_matches_sql(facts, expected_sql, daily_resends)
