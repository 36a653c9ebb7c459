"""Tests for scan counts, shuffle volume and partition sizes."""

import uuid
from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import isnull, spark_partition_id

from tallyhouse import MASTER, SALES, STOCK
from tallyhouse.jobs import curation, layers, raw
from tallyhouse.operators.joins import (
    build_multi_lookup,
    lookup_join,
    lookup_by_id,
    materialize_with_join_hint,
)
from tallyhouse.operators.portions import TARGET_ROWS_PER_TASK
from tallyhouse.plans import logistics, marts, quality, star
from tallyhouse.queries import building_blocks, tables
from tallyhouse.queries.catalog import sql_definition
from tallyhouse.queries.layers import rebuild_after_stop
from tallyhouse.session import override_settings, materialize
from tallyhouse.sources.dataset import FEED_FILES, read_feeds
from tallyhouse.sources.feeds import DELIVERY_COLUMNS
from tests.building import make_feed_path, make_feed_text, make_landing_zone
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)

SALES_LINE_COUNT = 40_000


def generate_feed_rows(spark, feed, row_count, **column_exprs):
    """Generate feed rows from SQL expressions over the row number ``id``.

    Columns with neither an expression nor a default are null.
    """
    column_exprs = {
        "fecha_cierre": "'2025-09-01'",
        "sender": 1,
        "landed_at": "'2025-09-02'",
        **column_exprs,
    }
    columns = {**feed.columns, **DELIVERY_COLUMNS}.items()
    return spark.range(0, row_count, numPartitions=2).selectExpr(
        *(
            f"CAST({column_exprs.get(name, 'NULL')} AS {sql_type}) AS {name}"
            for name, sql_type in columns
        )
    )


@contextmanager
def capture_row_metrics(spark):
    """Yield ``read``, ``shuffled`` and ``wrote`` row counts for the block's jobs, set on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        attempt = status_store.lastStageAttempt(stage_id)
        metrics["read"] += attempt.inputRecords()
        metrics["shuffled"] += attempt.shuffleWriteRecords()
        metrics["wrote"] += attempt.outputRecords()


def test_join_strategy_depends_on_actual_dimension_size(spark):
    facts_df = spark.range(SALES_LINE_COUNT)
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        for key_count, join_strategy in [
            (10, "BroadcastHashJoin"),
            (1000, "ShuffledHashJoin"),
        ]:
            dim_df = facts_df.selectExpr(f"id % {key_count} AS id").distinct()
            assert join_strategy in get_physical_plan(
                lookup_join(facts_df, materialize_with_join_hint(dim_df), "id")
            )


@pytest.mark.parametrize("count", [0, 1000])
def test_dimension_size_is_measured_without_extra_scan(spark, count):
    dim_df = materialize(
        spark.range(count).selectExpr("id", "string(nullif(id, 1)) AS name")
    )
    with capture_row_metrics(spark) as metrics:
        materialized_df = materialize_with_join_hint(dim_df.distinct())
    assert metrics["read"] == count
    assert_same_rows(materialized_df, dim_df)


def test_lookup_by_id_matches_inner_join(spark, like_a_cluster):
    facts_df = spark.range(-5, 400).selectExpr("nullif(id % 250, 7) AS id")
    dim_df = spark.range(1, 200).selectExpr(
        "id", "nullif(id % 3, 0) AS a", "nullif(id % 2, 0) b"
    )
    assert_same_rows(lookup_by_id(facts_df, dim_df, "id"), facts_df.join(dim_df, "id"))


def test_consecutive_ids_are_stored_in_under_a_byte_each(spark, warehouse, tmp_path):
    warehouse.replace("dwh.ids", spark.range(0, SALES_LINE_COUNT, numPartitions=1))
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < SALES_LINE_COUNT
    )


def test_marketing_mart_shuffles_weekly_aggregates_instead_of_facts(spark):
    master_df = generate_feed_rows(
        spark, MASTER, 5000, cliente="id", distribuidor=1, ciudad="id % 10"
    )
    stock_df = generate_feed_rows(spark, STOCK, 1, sku="'A'")
    facts_df = spark.range(SALES_LINE_COUNT).selectExpr(
        "id % 10 + 1 AS cliente_id",
        "DATE '2025-09-01' AS fecha_cierre",
        "'A' AS sku",
        "1L AS venta_unidades",
        "1.00 AS venta_importe",
        "1L AS distribuidor",
    )
    small_dimensions = (
        star.dim_distributor(master_df),
        star.dim_product(stock_df),
        star.dim_date(facts_df, stock_df),
    )
    dimensions = star.dim_customer(master_df), *map(materialize, small_dimensions)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "10k"}
    with override_settings(spark, settings), capture_row_metrics(spark) as metrics:
        units = collect_rows(
            marts.marketing(facts_df, *dimensions).select("venta_unidades_total")
        )
    assert units == [(SALES_LINE_COUNT // 10,)] * 10
    assert 0 < metrics["shuffled"] < SALES_LINE_COUNT / 4


def generate_feeds(spark):
    """Generate a master feed (10 branches, 4 customers each) and equal-sized sales and stock feeds."""
    key_exprs = {
        "sucursal": "id % 10",
        "cliente": "id % 40",
        "sku": "id % 7",
        "distribuidor": 1,
    }
    return (
        generate_feed_rows(spark, MASTER, 40, **key_exprs),
        generate_feed_rows(
            spark,
            SALES,
            SALES_LINE_COUNT,
            venta_unidades="id + 1",
            venta_importe="id + 1",
            **key_exprs,
        ),
        generate_feed_rows(spark, STOCK, SALES_LINE_COUNT, stock="id", **key_exprs),
    )


def test_build_star_shuffles_sales_twice_and_stock_once_before_fan_out(
    spark, warehouse, like_a_cluster
):
    with capture_row_metrics(spark) as metrics:
        layers.build_star(warehouse, *generate_feeds(spark))
    assert warehouse.read(layers.SALES_FACTS).count() == 4 * SALES_LINE_COUNT
    assert warehouse.read(layers.STOCK_FACTS).count() == 4 * SALES_LINE_COUNT
    assert 0 < metrics["shuffled"] < 3.2 * SALES_LINE_COUNT


def get_partition_sizes(df):
    return [
        count for _, count in collect_rows(df.groupBy(spark_partition_id()).count())
    ]


def test_distinct_rows_bounds_partition_size_and_deduplicates_hot_keys_map_side(
    spark, tmp_path
):
    unique_count = 2 * TARGET_ROWS_PER_TASK
    sales_df = generate_feed_rows(
        spark,
        SALES,
        3 * TARGET_ROWS_PER_TASK,
        cliente=f"IF(id < {unique_count}, id, NULL)",
    )
    sales_df.write.parquet(f"{tmp_path}/{FEED_FILES[SALES]}")
    with override_settings(
        spark, {"spark.sql.shuffle.partitions": 1}
    ), capture_row_metrics(spark) as metrics:
        partition_sizes = get_partition_sizes(
            building_blocks.distinct_rows(spark, str(tmp_path))
        )
    assert (
        sum(partition_sizes) == unique_count + 1
        and max(partition_sizes) <= TARGET_ROWS_PER_TASK
    )
    assert 0 < metrics["shuffled"] < 1.01 * unique_count


def test_stock_corrections_stay_within_target_rows_per_task(spark):
    landed_at = "IF(id % 2 = 0, '2025-09-02', '2025-09-03')"
    stock_exprs = {
        "sucursal": "id DIV 2",
        "sku": "'A'",
        "stock": "id",
        "landed_at": landed_at,
    }
    stock_df = materialize(
        generate_feed_rows(spark, STOCK, 3 * TARGET_ROWS_PER_TASK // 2, **stock_exprs)
    )
    with override_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        input_rows_per_task = [
            2 * size for size in get_partition_sizes(logistics.corrections(stock_df))
        ]
    assert (
        sum(input_rows_per_task) == stock_df.count()
        and max(input_rows_per_task) <= TARGET_ROWS_PER_TASK
    )


def write_feeds(spark, output_dir):
    for feed, df in zip([MASTER, SALES, STOCK], generate_feeds(spark)):
        df.write.parquet(f"{output_dir}/{FEED_FILES[feed]}")
    return str(output_dir)


def test_sales_facts_use_two_shuffles_without_broadcast(
    spark, tmp_path, like_a_cluster
):
    with capture_row_metrics(spark) as metrics:
        ids = collect_rows(
            tables.fact_sales(spark, write_feeds(spark, tmp_path)).select("venta_id")
        )
    assert sorted(ids) == [(n + 1,) for n in range(4 * SALES_LINE_COUNT)]
    assert 0 < metrics["shuffled"] < 2.2 * SALES_LINE_COUNT


def test_multi_lookup_matches_other_keys_when_one_is_null(spark, like_a_cluster):
    facts_df = spark.range(60).selectExpr(
        "nullif(id % 4, 0) AS a", "nullif(id % 5, 0) AS b"
    )
    lookups = {
        key: spark.range(3).selectExpr(f"id AS {key}", f"id AS {key}_id")
        for key in "ab"
    }
    expected_df = facts_df.join(lookups["a"], "a", "left").join(
        lookups["b"], "b", "left"
    )
    assert_same_rows(
        build_multi_lookup(facts_df, lookups)(facts_df).select(expected_df.columns),
        expected_df,
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, 1000])
def test_orphan_check_shuffles_distinct_keys_instead_of_rows(
    spark, tmp_path, broadcast_bytes
):
    master_df, sales_df, stock_df = read_feeds(spark, write_feeds(spark, tmp_path))
    settings = {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    with override_settings(spark, settings), capture_row_metrics(spark) as metrics:
        orphans_df = quality.orphan_keys(
            master_df.where("cliente > 0"), sales_df, stock_df
        )
        assert [row[:3] for row in collect_rows(orphans_df)] == [
            ("ventas.cliente", "0", SALES_LINE_COUNT // 40)
        ]
        assert "Join" not in get_physical_plan(orphans_df)
    assert 0 < metrics["shuffled"] < SALES_LINE_COUNT / 10


def test_key_grain_facts_use_two_shuffles_without_broadcast(
    spark, tmp_path, like_a_cluster
):
    with capture_row_metrics(spark) as metrics:
        facts_df = tables.fact_sales_key_grain(spark, write_feeds(spark, tmp_path))
        ids = collect_rows(facts_df.select("venta_id"))
    assert sorted(ids) == [(n + 1,) for n in range(SALES_LINE_COUNT)]
    assert 0 < metrics["shuffled"] < 2.2 * SALES_LINE_COUNT


def write_skewed_feeds(spark, output_dir):
    """Write feeds whose sales have null and unmatched keys, sort ties and a skewed customer key.

    The skewed customer spans several range partitions.
    """
    master_df, _, stock_df = generate_feeds(spark)
    sales_df = generate_feed_rows(
        spark,
        SALES,
        SALES_LINE_COUNT,
        fecha_cierre="date_add('2025-09-01', int(nullif(id % 5, 0)))",
        sucursal="nullif(id % 13, 3) - 1",
        cliente="IF(id % 3 = 0, 7, nullif(id % 43, 0))",
        sku="nullif(id % 11, 1)",
        venta_unidades="nullif(id % 4, 0)",
    )
    for feed, df in {MASTER: master_df, SALES: sales_df, STOCK: stock_df}.items():
        df.write.parquet(f"{output_dir}/{FEED_FILES[feed]}")


def test_sales_facts_with_fan_out_shuffle_once_and_preserve_order(
    spark, tmp_path, monkeypatch
):
    write_skewed_feeds(spark, tmp_path)
    # With this ratio, no dimension is small enough to broadcast.
    monkeypatch.setattr("tallyhouse.operators.joins.UNPACKED_RATIO", 0)
    with capture_row_metrics(spark) as metrics:
        facts_df = materialize(tables.fact_sales(spark, str(tmp_path)))
    assert_matches_sql(facts_df, sql_definition("fact_sales"), str(tmp_path))
    assert 0 < metrics["shuffled"] < 1.1 * SALES_LINE_COUNT


@pytest.mark.parametrize(("hot_lines", "passes"), [(0, 5), (SALES_LINE_COUNT // 5, 8)])
def test_each_fan_out_path_reads_only_its_own_rows(
    spark, tmp_path, like_a_cluster, hot_lines, passes
):
    # Customer 0 has 40 master rows, two distributors share customer 20, and 30 and up are unmatched.
    master_exprs = {
        "cliente": "IF(id < 40, 0, id DIV 2)",
        "distribuidor": "IF(id = 41, NULL, 1)",
    }
    uniform_exprs = {
        "fecha_cierre": "date_add('2025-09-01', int(nullif(id % 5, 0)))",
        "cliente": "nullif(id % 43, 1)",
        "sku": "nullif(id % 3, 2)",
    }
    sales_exprs = {
        name: f"IF(id < {hot_lines}, NULL, {expr})"
        for name, expr in uniform_exprs.items()
    }
    feeds = {
        MASTER: generate_feed_rows(spark, MASTER, 60, sucursal="id", **master_exprs),
        SALES: generate_feed_rows(
            spark, SALES, SALES_LINE_COUNT, sucursal="nullif(id % 4, 0)", **sales_exprs
        ),
        STOCK: generate_feed_rows(spark, STOCK, 2, sku=1, producto="id"),
    }
    for feed, df in feeds.items():
        df.write.parquet(f"{tmp_path}/{FEED_FILES[feed]}")
    with capture_row_metrics(spark) as metrics:
        facts_df = materialize(tables.fact_sales(spark, str(tmp_path)))
    assert_matches_sql(facts_df, sql_definition("fact_sales"), str(tmp_path))
    assert 0 < metrics["read"] < (passes + 0.1) * SALES_LINE_COUNT


def test_empty_feeds_produce_empty_star_tables(spark, warehouse, like_a_cluster):
    layers.build_star(
        warehouse, *(materialize(df.limit(0)) for df in generate_feeds(spark))
    )
    totals_df = layers.control_totals(warehouse, layers.STAR_TABLES)
    assert_same_rows(totals_df, [(table, 0, None) for table in layers.STAR_TABLES])


def test_key_grain_facts_shuffle_once_and_preserve_order(
    spark, tmp_path, like_a_cluster
):
    write_skewed_feeds(spark, tmp_path)
    with capture_row_metrics(spark) as metrics:
        facts_df = materialize(tables.fact_sales_key_grain(spark, str(tmp_path)))
    assert_matches_sql(facts_df, sql_definition("fact_sales_key_grain"), str(tmp_path))
    assert 0 < metrics["shuffled"] < 1.1 * SALES_LINE_COUNT


def test_key_grain_facts_split_hot_key_across_partitions(spark, like_a_cluster):
    (master_df, _, stock_df), grain = generate_feeds(spark), star.Grain.KEY
    sales_df = materialize(
        generate_feed_rows(
            spark, SALES, SALES_LINE_COUNT, cliente=1, sku=1, venta_unidades="id + 1"
        )
    )
    branches_df = star.dim_branch(master_df, grain)
    customers_df = star.dim_customer(master_df, grain)
    facts_df = star.fact_sales(
        sales_df, branches_df, customers_df, star.dim_product(stock_df, grain), grain
    )
    partition_sizes = get_partition_sizes(facts_df.where("venta_id = venta_unidades"))
    assert (
        sum(partition_sizes) == SALES_LINE_COUNT
        and max(partition_sizes) < SALES_LINE_COUNT
    )


def test_cleaning_shuffles_sales_three_times(
    spark, warehouse, tmp_path, like_a_cluster
):
    feeds = read_feeds(spark, write_feeds(spark, tmp_path))
    with capture_row_metrics(spark) as metrics:
        assert curation.build_clean_sales(warehouse, *feeds) == {
            "clean": SALES_LINE_COUNT
        }
    assert 0 < metrics["shuffled"] < 3.2 * SALES_LINE_COUNT


# Without broadcast joins, an extra scan finds the key pairs that are looked up together.
@pytest.mark.parametrize(("broadcast_bytes", "passes"), [(10**7, 8), (-1, 9)])
def test_cleaning_reads_stock_once_and_materializes_validated_rows_once(
    spark, warehouse, tmp_path, broadcast_bytes, passes
):
    feeds = read_feeds(spark, write_feeds(spark, tmp_path))
    settings = {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    with override_settings(spark, settings), capture_row_metrics(spark) as metrics:
        assert curation.build_clean_sales(warehouse, *feeds) == {
            "clean": SALES_LINE_COUNT
        }
    assert 0 < metrics["read"] < (passes + 0.1) * SALES_LINE_COUNT
    assert 0 < metrics["wrote"] < 2.1 * SALES_LINE_COUNT


def test_mark_resent_rows_handles_heavily_duplicated_rows(spark):
    landed_at = "IF(id % 4 = 0, '2025-09-03', '2025-09-02')"
    customer_expr = "IF(id < 1000, id DIV 2, NULL)"
    sales_df = generate_feed_rows(
        spark,
        SALES,
        TARGET_ROWS_PER_TASK + 1000,
        cliente=customer_expr,
        landed_at=landed_at,
    )
    resent_groups = (
        quality.mark_resent_rows(sales_df).where("is_resent").groupBy(isnull("cliente"))
    )
    assert_same_rows(
        resent_groups.count(), [(False, 250), (True, TARGET_ROWS_PER_TASK // 4)]
    )


def test_star_join_does_not_sort_sales(spark, tmp_path, like_a_cluster):
    joined_df = building_blocks.join_inner_star(spark, write_feeds(spark, tmp_path))
    assert "Sort" not in get_physical_plan(joined_df)
    assert joined_df.count() == SALES_LINE_COUNT


# Synthetic cases: no records, and a mix of duplicate, empty, short and multiline records.
@pytest.mark.parametrize(
    "records", [[], [*[",1,1,A,,2,9.00"] * 2, ",,,,,,", ',,,"A\nB"']]
)
def test_refresh_raw_counts_rows_without_extra_scan(spark, warehouse, records):
    zone = make_landing_zone(
        spark,
        {
            make_feed_path(SALES): make_feed_text(SALES, *records),
            make_feed_path(SALES, 2): "",
        },
    )
    with capture_row_metrics(spark) as metrics:
        counts = raw.refresh_raw(zone, warehouse, [SALES])
    assert counts == {SALES.table: len(records)}
    assert warehouse.read(SALES.table).count() == len(records)
    assert metrics["wrote"] > 0 and metrics["read"] == 0


def test_rebuild_after_stop_counts_initial_facts_and_marts_only_once(spark, small_data):
    report_df = rebuild_after_stop(spark, small_data)
    with capture_row_metrics(spark) as metrics:
        report_df = materialize(report_df)
    assert_matches_sql(report_df, sql_definition("rebuild_after_stop"), small_data)
    already_counted_tables = {
        layers.SALES_FACTS,
        layers.STOCK_FACTS,
        *layers.MART_TABLES,
    }
    assert metrics["read"] == sum(
        final_count + (0 if table in already_counted_tables else initial_count)
        for table, initial_count, final_count, _ in collect_rows(report_df)
    )
