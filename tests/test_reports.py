"""Tests for reports using small inputs and hand-calculated expected results."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from tallyhouse import MASTER, SALES, STOCK, ReportingPeriod
from tallyhouse.models.elasticity import price_elasticity
from tallyhouse.plans import (
    customers,
    finance,
    logistics,
    marketing,
    matching,
    quality,
    territory,
)
from tests.building import make_feed_df
from tests.comparing import assert_same_rows, collect_rows


def september_date(day: int) -> date:
    return date(2025, 9, day)


def make_daily_feed(spark, feed, values_by_day):
    """Build a feed of stock levels or units sold for one branch and product, by day of September."""
    measure = "stock" if feed is STOCK else "venta_unidades"
    rows = [
        (1, "A", september_date(day), value) for day, value in values_by_day.items()
    ]
    return make_feed_df(spark, feed, f"sucursal sku fecha_cierre {measure}", rows)


def test_stockout_periods_span_unreported_days_and_can_be_open_ended(spark):
    stockouts = logistics.stockout_periods(
        make_daily_feed(spark, STOCK, {1: 0, 4: -2, 5: None, 6: 3, 9: 0})
    )
    assert_same_rows(
        stockouts.drop("sucursal", "sku"),
        [
            (september_date(1), september_date(4), 2, september_date(6), 5),
            (september_date(9), september_date(9), 1, None, None),
        ],
    )


def test_implied_movements_include_sales_on_interval_end_date(spark):
    stock = make_daily_feed(spark, STOCK, {2: 10, 5: 12, 8: 4})
    sales = make_daily_feed(spark, SALES, {2: 100, 3: 1, 5: 2, 8: 5, 9: 100})
    assert collect_rows(logistics.implied_movements(sales, stock)) == [
        (1, "A", 2, 8, 5, 3)
    ]


def test_lost_sales_apply_in_stock_sales_rate_to_stockout_days(spark):
    stock = make_daily_feed(spark, STOCK, {1: 8, 5: 0})
    sales = make_daily_feed(spark, SALES, {1: 50, 3: 6, 5: 2, 9: 1})
    result = logistics.lost_sales(
        sales, stock, ReportingPeriod(september_date(1), september_date(10))
    )
    assert collect_rows(result) == [(1, "A", 5, 1, 2.0, 9.0)]


def test_debt_moves_to_new_distributor_and_aging_resets_after_zero_balance(spark):
    rows = [
        (1, 1, "9.00", "2025-09-07 23:59"),
        (1, 1, "0.00", "2025-09-15"),
        (1, 2, "4.00", "2025-09-22"),
    ]
    master = make_feed_df(
        spark, MASTER, "cliente distribuidor deuda_vencida landed_at", rows
    )
    weekly_debt = finance.weekly_debt(master).select(
        F.day("semana_inicio"), "distribuidor", "debtors"
    )
    assert_same_rows(weekly_debt, [(1, 1, 1), (8, 1, 1), (15, 1, 0), (22, 2, 1)])
    assert collect_rows(finance.debt_aging(master, september_date(30))) == [
        (1, 2, 4, 4, september_date(22), 8)
    ]


def test_abc_class_uses_cumulative_share_of_higher_ranked_products(spark):
    rows = [("a", "80.00"), ("b", "15.00"), ("c", "5.00"), ("returned", "-1.00")]
    classes = marketing.abc_classes(
        make_feed_df(spark, SALES, "sku venta_importe", rows)
    )
    assert_same_rows(
        classes.select("sku", "abc_class"), [("a", "A"), ("b", "B"), ("c", "C")]
    )


def test_tied_spend_gets_equal_rfm_scores(spark):
    rows = [
        (september_date(1), n, Decimal(amount))
        for n, amount in enumerate([1, 1, 1, 2, 3])
    ]
    scores = customers.rfm_scores(
        make_feed_df(spark, SALES, "fecha_cierre cliente venta_importe", rows)
    )
    assert_same_rows(
        scores.select("r_score", "m_score"), [(1, 1)] * 3 + [(1, 4), (1, 5)]
    )


def test_elasticity_recovers_known_curve_despite_price_outlier(spark):
    rows = [("A", units, "64.00") for units in (2, 4, 8)] * 10 + [("A", 1, "6400.00")]
    fitted = price_elasticity(
        make_feed_df(spark, SALES, "sku venta_unidades venta_importe", rows)
    )
    assert_same_rows(
        fitted.withColumn("intercept", exp("intercept")), [("A", 30, -1.0, 64.0, 1.0)]
    )


def test_identity_resolution_does_not_match_tax_ids_to_phone_numbers(spark):
    # Synthetic tax IDs and phone numbers.
    rows = [
        (1, "0-11", None),
        (2, "011", "(22)"),
        (3, "S/D", "22"),
        (4, "S/D", "011"),
        (5, "11", "0"),
    ]
    groups = matching.resolve_identities(
        make_feed_df(spark, MASTER, "cliente cuit telefono", rows)
    )
    assert_same_rows(groups, [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)])


def test_colocated_sites_are_counted_without_pairwise_join(spark):
    num_sites = 30_000
    master = spark.range(num_sites).select(
        col("id").alias("sucursal"),
        (col("id") % 2).alias("distribuidor"),
        lit(-31.0).alias("coordenada_latitud"),
        lit(-64.0).alias("coordenada_longitud"),
    )
    result = territory.overlapping_sites(master).drop("sucursal")
    half = num_sites // 2
    assert_same_rows(
        result.groupBy(result.columns).count(),
        [(0, half, 1, 1, 0.0, half), (1, half, 0, 0, 0.0, half)],
    )


def test_column_profile_handles_empty_table(spark):
    profile = quality.column_profile({"ventas": make_feed_df(spark, SALES, "", [])})
    assert_same_rows(profile, [("ventas", name, 0, 0, 0, 0) for name in SALES.columns])
