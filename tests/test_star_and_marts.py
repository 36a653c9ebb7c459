"""Test the star schema and marts on a small dataset with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull

from tallyhouse import MASTER, SALES, STOCK, ReportingPeriod, Warehouse
from tallyhouse.jobs import layers
from tallyhouse.plans import marts, reconciliation, star
from tallyhouse.plans.master import get_current_customers
from tallyhouse.plans.star import Grain
from tallyhouse.queries import building_blocks, tables
from tallyhouse.sources.dataset import read_feeds
from tests.building import make_feed_df
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def feeds(spark):
    master_rows = [
        (10, 100, 1, "Buenos Aires", "La Plata", "50.00"),
        (10, 101, 1, "Santa Fe", "Rosario", "0.00"),
        (20, 200, 2, "Córdoba", "Río Cuarto", "10.00"),
        (20, 200, 2, "Córdoba", "Río Cuarto", "10.00"),
        (30, 300, None, "Salta", "Salta", "5.00"),
    ]
    sales_rows = [
        ("2025-08-24", 10, 100, "A", 1, "10.00"),  # in the period, but in week 34
        ("2025-08-25", 10, 101, "A", 2, "20.00"),  # its branch has two master rows
        (
            "2025-08-31",
            99,
            101,
            "C",
            3,
            "30.00",
        ),  # unknown branch; C and A share a product name
        (
            "2025-11-16",
            20,
            200,
            "B",
            1,
            "5.00",
        ),  # duplicate branch, customer and product keys
        ("2025-11-17", 30, 100, "A", 1, "10.00"),  # in the period, but in week 47
        ("2025-09-01", 30, 999, "A", 1, "10.00"),  # unknown customer
        ("2025-09-01", 30, 100, "Z", 1, "10.00"),  # SKU missing from the stock feed
        ("2025-09-01", 30, 300, "A", 1, "10.00"),  # customer without a distributor
        ("2025-09-01", 30, 100, "A", None, None),
    ]
    stock_rows = [
        ("2025-08-24", 10, 1, "A", "Yerba", "kg", 7),
        ("2025-11-17", 30, 2, "B", "Aceite", "l", 3),
        (
            "2025-11-18",
            20,
            2,
            "B",
            "Aceite",
            "ml",
            4,
        ),  # out of period, but adds a description of B
        ("2025-09-01", 99, 1, "A", "Yerba", "kg", 9),  # unknown branch
        ("2025-09-01", 30, 9, "C", "Yerba", "kg", 1),  # unknown distributor
    ]
    return (
        make_feed_df(
            spark,
            MASTER,
            "sucursal cliente distribuidor provincia ciudad deuda_vencida",
            master_rows,
        ),
        make_feed_df(
            spark,
            SALES,
            "fecha_cierre sucursal cliente sku venta_unidades venta_importe",
            sales_rows,
        ),
        make_feed_df(spark, STOCK, " ".join(STOCK.columns), stock_rows),
    )


@pytest.fixture(scope="module", params=list(Grain))
def grain(request):
    return request.param


@pytest.fixture(scope="module")
def built(spark, feeds, grain, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("star")), catalog=False)
    layers.build_star(warehouse, *feeds, grain)
    layers.build_marts(warehouse)
    return warehouse


def test_row_counts(built, grain):
    expected = {
        Grain.ROW: [5, 5, 4, 3, 7, 18, 7, 4, 4, 3],
        Grain.KEY: [3, 4, 3, 3, 7, 9, 5, 3, 2, 3],
    }
    table_names = [*layers.STAR_TABLES, *layers.MART_TABLES]
    assert [built.read(table).count() for table in table_names] == expected[grain]


def test_marketing_totals(built, grain):
    yerba_units, aceite_units = {Grain.ROW: (7, 16), Grain.KEY: (5, 1)}[grain]
    columns = [
        "semana",
        "filtro_provincia",
        "provincia",
        "monto_total",
        "venta_unidades_total",
    ]
    assert_same_rows(
        built.read(layers.MARKETING).select(columns),
        [
            (
                35,
                "Buenos Aires",
                "Santa Fe",
                Decimal("10.00") * yerba_units,
                yerba_units,
            ),
            (36, "Buenos Aires", "Buenos Aires", None, None),
            (46, "Córdoba", "Córdoba", Decimal("5.00") * aceite_units, aceite_units),
        ],
    )


def test_finance_mart_filters_on_customer_province(built):
    rosario_df = built.read(layers.FINANCE).where(col("ciudad") == "Rosario")
    assert collect_rows(rosario_df.select("filtro_provincia", "deuda_vencida")) == [
        ("Santa Fe", 0)
    ]


def test_distributor_dimension_includes_null_key(built):
    assert_same_rows(
        built.read(layers.DISTRIBUTORS).select("distribuidor", "provincia", "ciudad"),
        [
            (1, "Buenos Aires", "La Plata"),
            (2, "Córdoba", "Río Cuarto"),
            (None, "Salta", "Salta"),
        ],
    )


def test_sales_fact_keeps_orphan_rows_with_null_foreign_keys(built):
    fact_df = built.read(layers.SALES_FACTS)
    null_counts = [
        count_if(isnull(name)) for name in ("sucursal_id", "cliente_id", "sku")
    ]
    assert tuple(fact_df.agg(*null_counts).first()) == (1, 1, 1)


def test_marts_from_star_schema_match_marts_from_feeds(built, feeds, grain):
    master_df, _, stock_df = feeds
    assert_same_rows(
        built.read(layers.MARKETING), marts.marketing_from_feeds(*feeds, grain=grain)
    )
    expected_df = marts.logistics_from_feeds(master_df, stock_df, grain=grain)
    assert_same_rows(built.read(layers.LOGISTICS), expected_df)


def test_custom_reporting_period_changes_included_weeks(feeds):
    full_period = ReportingPeriod(date(2025, 8, 24), date(2025, 11, 17))
    weeks_df = marts.marketing_from_feeds(*feeds, full_period).select("semana")
    assert_same_rows(weeks_df, [(34,), (35,), (36,), (46,), (47,)])


def test_reconciliation_totals_match_facts_and_marts(feeds):
    master_df, _, stock_df = feeds
    sales_totals_df = reconciliation.reconcile_sales(*feeds).agg(
        F.sum("fact_rows"), F.sum("mart_amount")
    )
    stock_totals_df = reconciliation.reconcile_stock(master_df, stock_df).agg(
        F.sum("fact_rows"), F.sum("mart_rows")
    )
    assert collect_rows(sales_totals_df) == [(18, 150)]
    assert collect_rows(stock_totals_df) == [(7, 4)]


def test_iso_weeks_across_year_boundaries(spark):
    expected = [
        (date(2021, 1, 3), 53, date(2020, 12, 28)),
        (date(2024, 12, 30), 1, date(2024, 12, 30)),
        (date(2025, 8, 24), 34, date(2025, 8, 18)),
        (None, None, None),
    ]
    dates_df = make_feed_df(spark, SALES, "fecha_cierre", [row[:1] for row in expected])
    assert_same_rows(star.dim_date(dates_df, dates_df), expected)


def test_current_customers_uses_latest_record_and_preserves_nulls(spark):
    rows = [
        (1, 5, "old", "2025-09-01"),
        (1, 9, "tied, but of a higher branch", "2025-09-02"),
        (1, 8, None, "2025-09-02"),
        (None, 1, "no customer", "2025-09-03"),
    ]
    master_df = make_feed_df(spark, MASTER, "cliente sucursal ciudad landed_at", rows)
    assert collect_rows(get_current_customers(master_df, "ciudad")) == [(1, None)]
    assert collect_rows(
        get_current_customers(master_df.drop("landed_at"), "ciudad")
    ) == [(1, "old")]


def test_surrogate_keys_are_independent_of_input_order(
    spark, small_data, like_a_cluster
):
    master_df, sales_df, stock_df = (
        df.repartition(5) for df in read_feeds(spark, small_data)
    )
    dimensions = (
        star.dim_branch(master_df),
        star.dim_customer(master_df),
        star.dim_product(stock_df),
    )
    assert_same_rows(
        star.fact_sales(sales_df, *dimensions), tables.fact_sales(spark, small_data)
    )


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (tables.mart_logistics, marts.LOGISTICS_ORDER),
        (tables.mart_marketing, marts.MARKETING_ORDER),
        (building_blocks.sort_mart, marts.LOGISTICS_ORDER),
    ],
)
def test_marts_are_sorted(spark, small_data, query, order):
    rows = query(spark, small_data).collect()
    sort_keys = [[(row[name] is not None, row[name]) for name in order] for row in rows]
    assert sort_keys and sort_keys == sorted(sort_keys)
