"""Tests for full rebuilds and incremental jobs, including idempotency and failure recovery."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, month, raise_error

from tallyhouse import (
    MASTER,
    SALES,
    STOCK,
    FeedError,
    LandingZone,
    ReportingPeriod,
    cli,
)
from tallyhouse.jobs import curation, incremental, layers, raw
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.plans import marts
from tallyhouse.plans.star import Grain
from tallyhouse.queries.catalog import sql_definition
from tallyhouse.queries.incremental import warehouse_catch_up
from tallyhouse.sources.dataset import read_feeds, read_landing
from tallyhouse.sources.landing import ARCHIVE_SCHEMA
from tallyhouse.sources.warehouse import TableError
from tests.building import (
    make_feed_path,
    make_feed_df,
    make_feed_text,
    write_files,
    make_landing_zone,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


def make_feed_files(distributor: int) -> dict[str, str]:
    n = distributor
    records = {
        MASTER: f"{n},{n},{n},Salta,Cachi,,,,,,,,,1.00,,",
        SALES: f"2025-09-01,{n},{n},A,,2,10.00",
        STOCK: f"2025-09-01,{n},{n},A,Yerba,kg,3",
    }
    return {
        make_feed_path(feed, 1, n): make_feed_text(feed, record)
        for feed, record in records.items()
    }


def get_row_counts(warehouse) -> dict[str, int]:
    return dict(
        collect_rows(layers.control_totals(warehouse, layers.ALL_TABLES).drop("total"))
    )


def test_failed_rebuild_leaves_no_partial_tables_and_can_be_rerun(
    spark, warehouse, monkeypatch
):
    layers.rebuild_all(make_landing_zone(spark, make_feed_files(1)), warehouse)
    combined_zone = make_landing_zone(spark, make_feed_files(1) | make_feed_files(2))
    with monkeypatch.context() as patch, pytest.raises(
        layers.StageFailed, match="stage facts"
    ):
        patch.setattr(
            layers.star,
            "fact_stock",
            lambda stock, _: stock.where(raise_error("lost").isNull()),
        )
        layers.rebuild_all(combined_zone, warehouse)
    counts = get_row_counts(warehouse)
    assert [
        counts[table] for table in (layers.BRANCHES, layers.SALES_FACTS, layers.FINANCE)
    ] == [2, 1, 1]

    with pytest.raises(
        TableError, match="dwh.fact_ventas is older than dwh.dim_sucursal"
    ):
        layers.build_marts(warehouse)

    layers.rebuild_all(combined_zone, warehouse)
    shared_dim_counts = {layers.PRODUCTS: 1, layers.DATES: 1}
    assert (
        get_row_counts(warehouse)
        == dict.fromkeys(layers.ALL_TABLES, 2) | shared_dim_counts
    )


def test_cli_builds_each_layer_separately(spark, tmp_path, caplog):
    source_args = ["--landing", write_files(tmp_path / "in", make_feed_files(1))]
    target_args = ["--warehouse", str(tmp_path / "out")]
    assert cli.main(["star", *target_args]) == 1
    assert "raw.Maestro has not been built" in caplog.text
    assert cli.main(["raw", *source_args, *target_args, "--infer-schema"]) == 0
    assert (
        cli.main(["strict", "stock", *source_args, *target_args, "--distributors", "1"])
        == 0
    )
    assert cli.main(["star", *target_args, "--grain", "key"]) == 1
    assert "raw --with-delivery" in caplog.text
    assert cli.main(["star", *target_args]) == 0
    assert cli.main(["marts", *target_args, "--days", "2025-09-01", "2025-09-30"]) == 0
    assert collect_rows(spark.sql("SELECT semana, monto_total FROM dm.marketing")) == [
        (36, 10)
    ]


def test_cli_key_grain_rebuild_does_not_double_count_sales(spark, tmp_path, warehouse):
    files = make_feed_files(1)
    files[make_feed_path(MASTER, "again")] = files[make_feed_path(MASTER)]
    path_args = [
        "--landing",
        write_files(tmp_path / "in", files),
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]
    assert cli.main(["rebuild", *path_args, "--grain", "key", "--no-catalog"]) == 0
    assert collect_rows(warehouse.read(layers.MARKETING).select("monto_total")) == [
        (10,)
    ]

    master, sales, stock = raw.read_raw_tables(warehouse)
    with pytest.raises(TableError, match="built with grain key, not row"):
        incremental.refresh_marketing(warehouse, master, sales, stock, sales)
    september = ReportingPeriod(date(2025, 9, 1), date(2025, 9, 30))
    with pytest.raises(TableError, match="built with period 2025-08-24"):
        incremental.refresh_marketing(
            warehouse, master, sales, stock, sales, september, Grain.KEY
        )
    incremental.refresh_marketing(
        warehouse, master, sales, stock, sales, grain=Grain.KEY
    )
    assert collect_rows(warehouse.read(layers.MARKETING).select("monto_total")) == [
        (10,)
    ]

    for command in ("clean", "businesses"):
        assert cli.main([command, *path_args[2:], "--no-catalog"]) == 0
    outputs = [
        warehouse.read(table)
        for table in (curation.CLEAN_SALES, curation.QUARANTINED_SALES)
    ]
    assert sum(df.count() for df in outputs) == 1
    assert collect_rows(warehouse.read(curation.BUSINESS_CODES)) == [(1, 1)]


def test_clean_sales_counts_written_rows_and_empty_input_clears_tables(
    spark, any_data, warehouse
):
    def read_outputs():
        return warehouse.read(curation.CLEAN_SALES).union(
            warehouse.read(curation.QUARANTINED_SALES)
        )

    master, sales, stock = read_feeds(spark, any_data)
    counts = curation.build_clean_sales(warehouse, master, sales, stock)
    assert_matches_sql(read_outputs(), sql_definition("build_clean_sales"), any_data)
    assert counts == dict(
        Counter(
            outcome for (outcome,) in collect_rows(read_outputs().select("outcome"))
        )
    )
    assert set(
        collect_rows(warehouse.read(curation.CLEAN_SALES).select("outcome"))
    ) == {("clean",)}
    assert (
        warehouse.read(curation.QUARANTINED_SALES).where("outcome = 'clean'").isEmpty()
    )

    assert (
        curation.build_clean_sales(warehouse, master, sales.limit(0), stock.limit(0))
        == {}
    )
    assert (
        read_outputs().columns == [*sales.columns, "clean_sku", "outcome"]
        and read_outputs().isEmpty()
    )


def test_rebuild_from_files_on_disk_matches_sql(spark, small_data, tmp_path, warehouse):
    files = dict(
        collect_rows(
            read_landing(spark, small_data).contents.select("file_path", "file_text")
        )
    )
    zone = LandingZone.from_folder(spark, write_files(tmp_path / "in", files), 10_000)
    layers.rebuild_all(zone, warehouse)
    totals = layers.control_totals(warehouse, layers.ALL_TABLES)
    assert_matches_sql(totals, sql_definition("rebuild_all"), small_data)
    assert_same_rows(
        warehouse.read(raw.files_table(SALES)).select("file_path"),
        [
            (path,)
            for path in files
            if path.startswith("data/") and SALES.pattern in path
        ],
    )


def test_append_interrupted_before_ledger_write_loads_each_file_once(
    spark, warehouse, monkeypatch
):
    assert (
        incremental.append_new_files(
            make_landing_zone(spark, make_feed_files(1)), warehouse, SALES
        )
        == 1
    )
    replace_slices = warehouse.replace_slices

    def interrupt_ledger_write(table, df, layout):
        if table == incremental.ledger_table(SALES):
            raise KeyboardInterrupt
        replace_slices(table, df, layout)

    files = make_feed_files(1) | make_feed_files(2)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(warehouse, "replace_slices", interrupt_ledger_write)
        incremental.append_new_files(make_landing_zone(spark, files), warehouse, SALES)

    zone = make_landing_zone(spark, files | {make_feed_path(SALES, "empty"): ""})
    assert incremental.append_new_files(zone, warehouse, SALES) == 2
    assert incremental.append_new_files(zone, warehouse, SALES) == 0
    assert_same_rows(
        incremental.appended_files(warehouse, SALES, "venta_importe").drop("file_path"),
        [(1, 1, Decimal("10.00")), (2, 1, Decimal("10.00")), (2, 0, None)],
    )


def test_append_validates_only_new_files(spark, warehouse, tmp_path):
    def append(files):
        zone = LandingZone.from_folder(spark, write_files(tmp_path / "in", files))
        return incremental.append_new_files(zone, warehouse, SALES)

    assert append(make_feed_files(1)) == 1
    # The malformed file contents are synthetic test data.
    assert append({make_feed_path(SALES): 'spoiled "since', **make_feed_files(2)}) == 1
    with pytest.raises(FeedError, match="unreadable sucursal"):
        append({make_feed_path(SALES, 3): make_feed_text(SALES, ",s/d")})
    assert warehouse.read(SALES.table).count() == 2


def test_customer_ids_are_stable_across_replayed_and_late_batches(spark, warehouse):
    table = incremental.CURRENT_CUSTOMERS
    first_batch = [
        (30, "a", "2025-08-01"),
        (20, "b", "2025-08-02"),
        (None, "c", "2025-08-01"),
    ]
    second_batch = [(20, None, "2025-09-01"), (10, "d", "2025-09-01")]

    def merge(rows):
        incremental.merge_customers(
            warehouse, make_feed_df(spark, MASTER, "cliente ciudad landed_at", rows)
        )

    merge(first_batch)
    initial_files = set(warehouse.read(table).inputFiles())
    merge(second_batch)
    assert initial_files < set(warehouse.read(table).inputFiles())
    for batch in (second_batch, first_batch, []):
        merge(batch)
    assert_same_rows(
        warehouse.read(table).select(
            "cliente_id", "cliente", "ciudad", month("first_landed_at")
        ),
        [(1, 30, "a", 8), (2, 20, None, 8), (3, 10, "d", 9)],
    )


def test_late_null_overwrites_stock_level_regardless_of_batch_order(spark, warehouse):
    early_batch = [
        ("2025-08-01", 1, "A", 5, "2025-08-02"),
        ("2025-09-01", 1, "A", 6, "2025-09-02"),
    ]
    late_batch = [("2025-08-01", 1, "A", None, "2025-12-01")]
    for rows in (late_batch, early_batch, early_batch):
        incremental.merge_stock(
            warehouse,
            make_feed_df(
                spark, STOCK, "fecha_cierre sucursal sku stock landed_at", rows
            ),
        )
    snapshots = warehouse.read(incremental.STOCK_SNAPSHOTS).select("stock", "landed_at")
    assert_same_rows(
        snapshots, [(None, datetime(2025, 12, 1)), (6, datetime(2025, 9, 2))]
    )


def test_late_sales_rewrite_only_the_affected_week(spark, warehouse, small_data):
    master, sales, stock = read_feeds(spark, small_data)
    is_late = col("fecha_cierre") == date(2025, 9, 10)
    incremental.refresh_marketing(
        warehouse, master, sales.where(~is_late), stock, sales.limit(0)
    )
    before = warehouse.slices(layers.MARKETING)
    for _ in range(2):
        incremental.refresh_marketing(
            warehouse, master, sales, stock, sales.where(is_late)
        )
    after = warehouse.slices(layers.MARKETING)
    assert [week for week in after if after[week] != before[week]] == ["2025-09-08"]
    assert_same_rows(
        warehouse.read(layers.MARKETING),
        marts.marketing_from_feeds(master, sales, stock),
    )


def test_append_rejects_header_that_differs_from_previous_runs(spark, warehouse):
    incremental.append_new_files(
        make_landing_zone(spark, make_feed_files(1)), warehouse, SALES
    )
    reordered_zone = make_landing_zone(
        spark, {make_feed_path(SALES, 2): ",".join(reversed(SALES.columns))}
    )
    with pytest.raises(FeedError, match="differs from the header"):
        incremental.append_new_files(reordered_zone, warehouse, SALES)


def test_stock_merge_rewrites_only_affected_date_partitions(spark, warehouse):
    def merge(days):
        rows = [(f"2025-09-{day:02d}", 1, "A", day) for day in days]
        batch = make_feed_df(spark, STOCK, "fecha_cierre sucursal sku stock", rows)
        incremental.merge_stock(warehouse, batch)
        return warehouse.slices(incremental.STOCK_SNAPSHOTS)

    before = merge(range(1, 11))
    after = merge([10, 11])
    assert {day for day in after if after[day] != before.get(day)} == {
        "2025-09-10",
        "2025-09-11",
    }


def test_catch_up_backfills_sales_for_late_arriving_customer(spark, tmp_path):
    landing_months = {
        make_feed_path(MASTER): 10,
        make_feed_path(SALES): 9,
        make_feed_path(STOCK): 9,
    }
    files = [
        (path, datetime(2025, landing_months[path], 2), text)
        for path, text in make_feed_files(1).items()
    ]
    create_literal_df(spark, files, ARCHIVE_SCHEMA).write.parquet(
        f"{tmp_path}/landing_files.parquet"
    )
    assert_same_rows(
        warehouse_catch_up(spark, str(tmp_path)),
        [(date(2025, 9, 1), table, 0, None) for table in layers.MART_TABLES]
        + [
            (date(2025, 10, 1), table, 1, n)
            for table, n in zip(layers.MART_TABLES, (1, 3, 10))
        ],
    )


def test_catch_up_resumes_failed_run_and_is_idempotent(spark, warehouse, monkeypatch):
    incremental.catch_up(make_landing_zone(spark, make_feed_files(1)), warehouse)
    combined_zone = make_landing_zone(spark, make_feed_files(1) | make_feed_files(2))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(marts, "finance", lambda _: 1 / 0)
        incremental.catch_up(combined_zone, warehouse)
    for _ in range(2):
        incremental.catch_up(combined_zone, warehouse)
    assert [warehouse.version(table) for table in layers.MART_TABLES] == [2, 2, 2]
    assert [warehouse.read(table).count() for table in layers.MART_TABLES] == [2, 2, 2]
