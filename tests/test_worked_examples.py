"""Test reports on small synthetic datasets with hand-calculated expected results.

Dates are in 2025 and written as month-day. 09-01, 09-08 and 09-15 are Mondays.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse import MASTER, SALES, STOCK, LandingZone, ReportingPeriod
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.plans import (
    cleaning,
    customers,
    deliveries,
    executive,
    finance,
    logistics,
    marketing,
    matching,
    prices,
    quality,
    returns,
    transfers,
)
from tallyhouse.sources.landing import ARCHIVE_SCHEMA
from tests.building import (
    make_feed_path,
    make_feed_df,
    make_feed_text,
    make_landing_zone,
)
from tests.comparing import assert_same_rows, collect_rows

THREE_WEEKS = ReportingPeriod(date(2025, 9, 1), date(2025, 9, 21))


def make_feed_builder(feed):
    @pytest.fixture
    def build(spark):
        def format_input_value(name, value):
            if value is not None and name.startswith(("fecha", "landed")):
                return f"2025-{value}"
            is_money = value is not None and name in ("venta_importe", "deuda_vencida")
            return f"{value:.2f}" if is_money else value

        return lambda column_names, *rows: make_feed_df(
            spark,
            feed,
            column_names,
            [tuple(map(format_input_value, column_names.split(), row)) for row in rows],
        )

    return build


master = make_feed_builder(MASTER)
sales = make_feed_builder(SALES)
stock = make_feed_builder(STOCK)


def assert_result_matches(result_df, *expected):
    def normalize_value(value):
        if isinstance(value, date):
            return f"{value:%m-%d}"
        return float(value) if isinstance(value, Decimal) else value

    assert_same_rows(
        [tuple(map(normalize_value, row)) for row in collect_rows(result_df)], expected
    )


def test_delivery_calendar(spark):
    files = [
        (make_feed_path(SALES, 1), datetime(2025, 9, 1, 23), "ñ"),
        (make_feed_path(SALES, 2), datetime(2025, 9, 1), ""),
        (make_feed_path(STOCK), datetime(2025, 9, 2), "abc"),
        (make_feed_path(STOCK, top="inbox"), datetime(2025, 9, 9), "abc"),
    ]
    assert_result_matches(
        deliveries.delivery_calendar(
            LandingZone.from_rows(create_literal_df(spark, files, ARCHIVE_SCHEMA))
        ),
        (1, "maestro", "09-01", 0, 0, None),
        (1, "maestro", "09-02", 0, 0, None),
        (1, "ventas", "09-01", 2, 2, 0),
        (1, "ventas", "09-02", 0, 0, 1),
        (1, "stock", "09-01", 0, 0, None),
        (1, "stock", "09-02", 1, 3, 0),
    )


def test_file_validation(spark):
    file_contents = [
        "\n",
        'a,"b\n',
        make_feed_text(SALES, ',,,"A'),
        make_feed_text(SALES, ",s/d,,,,,,", ",s/d", ",,,,,,"),
        make_feed_text(SALES, ",1"),
        make_feed_text(SALES, ',,,"a,\nb",,,'),
    ]
    zone = make_landing_zone(
        spark, {make_feed_path(SALES, n): text for n, text in enumerate(file_contents)}
    )
    assert_result_matches(
        deliveries.validate_files(zone).drop("file_path", "feed"),
        *(
            (status, None, None, None, None)
            for status in ("empty", "bad_header", "open_quote")
        ),
        ("bad_records", 3, 1, 1, 1),
        ("short_records", 1, 1, 0, 0),
        ("ok", 1, 0, 0, 0),
    )


def test_skipped_files(spark):
    skip_reasons = {
        make_feed_path(SALES) + ".bak": (True, "other_ending"),
        "data/_old/ventas/Venta_Clientes_1.csv": (True, "other_folder"),
        make_feed_path(SALES, top="inbox"): (False, "outside_data"),
        make_feed_path(SALES).lower(): (False, "wrong_case"),
        "data/Maestro_1.csv": (False, "misplaced"),
        "data/notes.txt": (False, "not_a_feed"),
    }
    zone = make_landing_zone(
        spark, dict.fromkeys([make_feed_path(SALES), *skip_reasons], "ñ")
    )
    assert_result_matches(
        deliveries.skipped_files(zone),
        *((path, *reason, 2) for path, reason in skip_reasons.items()),
    )


def test_key_conflicts(master, sales):
    master_df = master(
        "sucursal cliente distribuidor",
        (1, 7, 1),
        (1, 7, 1),
        (1, 8, 2),
        (2, 9, 1),
        (),
        (),
    )
    sales_df = sales("sucursal cliente", (1, 9), (1, 9), (2, 9))
    assert_result_matches(
        quality.key_conflicts(master_df, sales_df),
        ("sucursal", 1, 3, 2, 2, 2),
        ("cliente", 7, 2, 1, 1, 0),
    )


def test_orphan_keys(master, sales, stock):
    sales_df = sales(
        "fecha_cierre sucursal cliente sku",
        ("09-01", 1, 8, "a"),
        ("09-03", None, 8, "A"),
    )
    stock_df = stock("sucursal distribuidor sku", (1, 3, "A"))
    assert_result_matches(
        quality.orphan_keys(
            master("sucursal cliente distribuidor", (1, 7, 2), ()), sales_df, stock_df
        ),
        ("ventas.cliente", "8", 2, "09-01", "09-03"),
        ("ventas.sku", "a", 1, "09-01", "09-01"),
        ("ventas.sucursal", None, 1, "09-03", "09-03"),
        ("stock_periodo.distribuidor", "3", 1, None, None),
    )


def test_code_aliases(sales, stock):
    sales_df = sales(
        "sku venta_importe", ("a ", 1), ("a ", 2), ("b ", 4), ("A", 8), ("Z", 16)
    )
    stock_df = stock("sku", ("A",), ("B",), ("b",))
    assert_result_matches(
        quality.code_aliases(sales_df, stock_df),
        ("a ", 2, 3.0, "A", 1),
        ("b ", 1, 4.0, "B", 2),
    )


def test_description_conflicts(stock):
    rows = (
        ("A", "Yerba", "09-01"),
        ("A", "Yerba", "09-04"),
        ("A", None, "09-02"),
        ("B", "Té"),
    )
    assert_result_matches(
        quality.description_conflicts(stock("sku producto fecha_cierre", *rows)),
        ("A", "Yerba", None, 2, "09-01", "09-04", 2),
        ("A", None, None, 1, "09-02", "09-02", 2),
    )


def test_deduplicates_resent_rows(sales):
    rows = ("A", 1, "09-01"), ("A", 1, "09-01"), ("A", 2, "09-02"), ("a", 1, "09-02")
    sales_df = sales("sku sender landed_at", *rows, ("A", 1, "09-02"))
    assert_result_matches(
        quality.drop_resent_rows(sales_df).select("sku", "sender", "landed_at"), *rows
    )


def test_late_arrivals(sales, stock):
    rows = [
        ("09-02", "09-01"),
        ("09-01", "09-02"),
        ("09-01", "09-03"),
        ("09-01", "09-10"),
        (),
    ]
    assert_result_matches(
        quality.late_arrivals(
            {"sold": sales("fecha_cierre landed_at", *rows), "held": stock("", ())}
        ),
        ("sold", 1, 5, 1, 1, 2, 1, 9, 9, 9),
        ("held", 1, 1, 1, 0, 0, None, None, None, None),
    )


def test_sales_outside_customer_lifetime(master, sales):
    master_df = master(
        "cliente fecha_alta fecha_baja", (7, "09-03", "09-05"), (7, "09-04", "09-08")
    )
    sales_rows = [
        (7, day, 2**n)
        for n, day in enumerate(["09-01", "09-02", "09-03", "09-08", "09-09"])
    ]
    assert_result_matches(
        quality.sales_outside_customer_lifetime(
            master_df, sales("cliente fecha_cierre venta_importe", *sales_rows)
        ),
        (7, "before_signup", "09-03", 2, 3.0, "09-01", "09-02"),
        (7, "after_closure", "09-08", 1, 16.0, "09-09", "09-09"),
    )


def test_price_outliers(sales):
    sales_rows = [
        ("09-07", "A", 2, amount) for amount in (3.98, 4, 20, 20, 20, 100, 100.01)
    ]
    sales_df = sales(
        "fecha_cierre sku venta_unidades venta_importe",
        *sales_rows,
        ("09-08", "A", 1, 900),
    )
    assert_result_matches(
        quality.unit_price_outliers(sales_df),
        ("09-07", None, None, "A", 2, 3.98, 1.99, 10.0),
        ("09-07", None, None, "A", 2, 100.01, 50.01, 10.0),
    )


def test_weekly_trend(master, sales, stock):
    sales_rows = (7, "09-01", "A", 30), (8, "09-07", "A", 10), (7, "09-08", "A", 45)
    sales_df = sales(
        "cliente fecha_cierre sku venta_importe", *sales_rows, (8, "09-08", "Z", 9)
    )
    master_df = master("cliente distribuidor", (7, 1), (7, 1), (8, 2))
    assert_result_matches(
        executive.weekly_trend(master_df, sales_df, stock("sku", ("A",)), THREE_WEEKS),
        (1, "09-01", 30.0, 30.0, None, 0.75),
        (1, "09-08", 45.0, 75.0, 0.5, 1.0),
        (1, "09-15", 0.0, 75.0, -1.0, None),
        (2, "09-01", 10.0, 10.0, None, 0.25),
        (2, "09-08", 0.0, 10.0, -1.0, 0.0),
        (2, "09-15", 0.0, 10.0, None, None),
    )


def test_filter_totals(master, sales, stock):
    sales_rows = (
        (7, "09-01", "A", 1, 1),
        (7, "09-08", "A", 2, 1),
        (8, "09-08", "A", 4, None),
    )
    sales_df = sales(
        "cliente fecha_cierre sku venta_importe venta_unidades", *sales_rows
    )
    master_df = master("cliente distribuidor provincia", (7, 1, "Salta"), (8, 1, None))
    expected_groups = [
        ("Salta", "09-01", False, False, 1.0, 1, 1),
        ("Salta", "09-08", False, False, 2.0, 1, 1),
        (None, "09-08", False, False, 4.0, None, 1),
        ("Salta", None, False, True, 3.0, 2, 1),
        (None, None, False, True, 4.0, None, 1),
        (None, "09-01", True, False, 1.0, 1, 1),
        (None, "09-08", True, False, 6.0, 1, 2),
        (None, None, True, True, 7.0, 2, 2),
    ]
    assert_result_matches(
        marketing.filter_totals(master_df, sales_df, stock("sku", ("A",))),
        *(
            (distributor, *group[:2], distributor is None, *group[2:])
            for distributor in (1, None)
            for group in expected_groups
        ),
    )


def test_top_products(master, sales, stock):
    amounts = {"A": 1, "B": 5, "C": 5, "D": 4, "E": 3, "F": 2, "G": 6, "H": 99}
    sales_rows = [(7, "09-01", sku, amount, 1) for sku, amount in amounts.items()]
    sales_df = sales(
        "cliente fecha_cierre sku venta_importe venta_unidades", *sales_rows
    )
    stock_df = stock("sku producto", *zip("ABCDEFGH", [*"abcdefa", None]))
    expected_products = [
        ("a", 7.0, 2),
        ("b", 5.0, 1),
        ("c", 5.0, 1),
        ("d", 4.0, 1),
        ("e", 3.0, 1),
    ]
    assert_result_matches(
        marketing.top_products(
            master("cliente distribuidor", (7, 1)), sales_df, stock_df
        ),
        *(
            (1, None, rank, *product)
            for rank, product in enumerate(expected_products, start=1)
        ),
    )


def test_payment_terms_mix(sales):
    sales_rows = (
        ("09-01", "30 días", 4),
        ("09-07", " 30 DIAS", 2),
        ("09-02", "", 2),
        ("09-08", "x", -1),
    )
    assert_result_matches(
        marketing.terms_mix(
            sales("fecha_cierre condicion_venta venta_importe", *sales_rows, ())
        ),
        (1, "09-01", "30 DIAS", 2, 6.0, 0.75),
        (1, "09-01", None, 1, 2.0, 0.25),
        (1, "09-08", "X", 1, -1.0, None),
    )


def test_debt_by_region(master):
    rows = (
        (1, 1, "Cachi", 10),
        (2, 1, "Cachi", 40),
        (3, 1, None, 20),
        (4, 2, None, -5),
        (5, None),
    )
    assert_result_matches(
        finance.debt_by_region(
            master("cliente distribuidor ciudad deuda_vencida", *rows)
        ),
        (3, 1, None, "Cachi", 2, 2, 50.0, 10.0),
        (3, 1, None, None, 1, 1, 20.0, 20.0),
        *((level, 1, None, None, 3, 3, 70.0, 20.0) for level in (1, 2)),
        *((level, 2, None, None, 1, 0, 0.0, None) for level in (1, 2, 3)),
        (0, None, None, None, 4, 3, 70.0, 20.0),
    )


def test_top_debtors(master):
    rows = [(99, 1, 76), *((customer, 1, 1) for customer in range(24)), (50, 1, -9)]
    assert_result_matches(
        finance.top_debtors(master("cliente distribuidor deuda_vencida", *rows, *rows)),
        (1, 1, 99, None, None, None, 76.0, 0.76),
        *(
            (1, customer + 2, customer, None, None, None, 1.0, (77 + customer) / 100)
            for customer in range(19)
        ),
    )


def test_debt_to_sales(master, sales):
    master_df = master(
        "cliente deuda_vencida fecha_baja", (7, 10), (7, 10), (8, 5, "09-01"), (9, 0)
    )
    sales_rows = (7, "08-24", 50), (7, "11-17", -7), (7, "11-18", 99), (8, "08-23", 3)
    assert_result_matches(
        finance.debt_to_sales(
            master_df, sales("cliente fecha_cierre venta_importe", *sales_rows)
        ),
        (7, None, 10.0, False, 43.0, 20.0, "08-24"),
        (8, None, 5.0, True, 0.0, None, "08-23"),
    )


@pytest.fixture
def readings(stock):
    return stock(
        "sucursal sku fecha_cierre stock landed_at",
        (1, "A", "09-01", 9, "09-02"),
        (1, "A", "09-07", 8, "09-08"),
        (1, "A", "09-07", 5, "09-09"),
        (2, "A", "09-03", -1, "09-04"),
        (2, "A", "09-08", 4, "09-09"),
        (2, "A", "09-08", 4, "09-10"),
        (2, "A", "09-09", None, "09-10"),
    )


def test_weekly_closing_stock(readings):
    assert_result_matches(
        logistics.weekly_closing_stock(readings),
        ("A", "09-01", 4, 2, 1),
        ("A", "09-08", 4, 1, 0),
    )


def test_forward_fills_daily_stock(readings):
    assert_result_matches(
        logistics.forward_fill_daily(
            readings, ReportingPeriod(date(2025, 9, 2), date(2025, 9, 4))
        ),
        *((1, "A", f"09-0{day}", 9, day - 1) for day in (2, 3, 4)),
        (2, "A", "09-03", -1, 0),
        (2, "A", "09-04", -1, 1),
    )


def test_stock_corrections(readings):
    assert_result_matches(
        logistics.corrections(readings), ("09-07", 1, "A", 8, 5, "09-08", "09-09")
    )


def test_days_of_cover(sales, stock):
    stock_rows = [(1, sku, "11-17", level) for sku, level in zip("ABCD", (-2, 5, 6, 7))]
    stock_df = stock(
        "sucursal sku fecha_cierre stock", *stock_rows, (1, "A", "11-18", 50)
    )
    sales_rows = [(1, sku, "10-21", 28) for sku in "ACD"] + [(1, "B", "10-20", 28)]
    assert_result_matches(
        logistics.days_of_cover(
            sales("sucursal sku fecha_cierre venta_unidades", *sales_rows), stock_df
        ),
        (1, "A", "11-17", -2, 28, 0.0, "out"),
        (1, "B", "11-17", 5, 0, None, "idle"),
        (1, "C", "11-17", 6, 28, 6.0, "low"),
        (1, "D", "11-17", 7, 28, 7.0, "ok"),
    )


def test_cohort_retention(sales):
    sales_rows = (
        (7, "09-01", 1),
        (7, "09-02", 1),
        (8, "09-07", 1),
        (8, "09-08", -1),
        (8, "09-15", 1),
    )
    assert_result_matches(
        customers.cohort_retention(
            sales("cliente fecha_cierre venta_unidades", *sales_rows, (9, "09-09", 1))
        ),
        ("09-01", 0, 2, 2, 1.0),
        ("09-01", 2, 1, 2, 0.5),
        ("09-08", 0, 1, 1, 1.0),
    )


def test_visit_day_adherence(master, sales):
    master_df = master(
        "cliente dia_visita",
        (6, "miercoles"),
        (7, " MIÉRCOLES"),
        (8, "Lunes"),
        (9, "x"),
    )
    sales_rows = (7, "09-03", 1), (7, "09-03", 1), (7, "09-04", 1), (8, "09-01", -1)
    assert_result_matches(
        customers.visit_day_adherence(
            master_df, sales("cliente fecha_cierre venta_unidades", *sales_rows)
        ),
        (None, 3, 2, 2, 1, 0.5),
        (None, 1, 1, 0, 0, None),
    )


def test_similar_names(master):
    names = ["Don Ñato", "DONNATO!", "Don Pato", "Dona Pata"]
    rows = [(customer, name, "Salta", "Cachi") for customer, name in enumerate(names)]
    master_df = master(
        "cliente nombre_cliente provincia ciudad",
        *rows,
        (9, "Don Pato", "Salta", "Orán"),
    )
    assert_result_matches(
        matching.find_similar_names(master_df), (0, 1, 0), (0, 2, 1), (1, 2, 1)
    )


def test_sales_validation(master, sales, stock):
    valid_row = ("09-01", 7, "a ", 1, 10, "09-02")
    sales_df = sales(
        "fecha_cierre cliente sku venta_unidades venta_importe landed_at",
        *[valid_row] * 4,
        (*valid_row[:-1], "09-03"),
        ("09-03", 7, "A", 1, 1, "09-02"),
        ("09-01", 8, "A", 1, 2, "09-02"),
        ("09-01", 7, "b ", 1, 3, "09-02"),
        ("09-01", 7, "A", None, 4, "09-02"),
        ("09-01", 7, "A", 1, 51, "09-02"),
        ("09-01", 7, "A", -1, -99, "09-02"),
    )
    validated_df = cleaning.validate_sales(
        master("cliente", (7,), (7,)), sales_df, stock("sku", *zip("AABb"))
    )
    assert_result_matches(
        validated_df.select("venta_importe", "clean_sku", "outcome"),
        *[(10.0, "A", "clean")] * 4,
        (10.0, "A", "resent"),
        (1.0, "A", "bad_date"),
        (2.0, "A", "unknown_customer"),
        (3.0, None, "unknown_sku"),
        (4.0, "A", "no_measure"),
        (51.0, "A", "price_outlier"),
        (-99.0, "A", "clean"),
    )


def test_golden_records(master, sales):
    master_df = master(
        "cliente distribuidor nombre_cliente cuit telefono deuda_vencida landed_at fecha_baja",
        (7, 1, "Old", "20-1", "11", 5, "09-01", "09-01"),
        (8, 2, "New", "201", "000", -3, "09-02"),
        (9, None, None, "S/D"),
    )
    sales_df = sales(
        "cliente fecha_cierre venta_importe",
        (7, "09-01", 4),
        (8, "09-21", -1),
        (9, "09-22", 8),
    )
    assert_result_matches(
        matching.build_golden_records(
            matching.resolve_identities(master_df), master_df, sales_df, THREE_WEEKS
        ),
        (7, 2, 1, 2, "New", None, "201", "11", 5.0, 3.0),
        (9, 1, 1, 0, None, None, None, None, 0.0, 0.0),
    )


def test_transfer_plan(master, sales, stock, like_a_cluster):
    stock_levels = {1: 7, 2: 4, 3: -3, 4: 1, 5: 0}
    units_sold = {3: 9, 4: 10, 5: 8}
    plan_df = transfers.transfer_plan(
        master("sucursal distribuidor", *((branch, 1) for branch in stock_levels)),
        sales(
            "sucursal venta_unidades sku fecha_cierre",
            *((*entry, "A", "11-01") for entry in units_sold.items()),
        ),
        stock(
            "sucursal stock sku fecha_cierre",
            *((*entry, "A", "11-01") for entry in stock_levels.items()),
        ),
    )
    assert_result_matches(
        plan_df,
        (1, "A", 1, 3, 5),
        (1, "A", 1, 4, 2),
        (1, "A", 2, 4, 2),
        (1, "A", 2, 5, 2),
    )


def test_price_index(sales):
    week1_rows = [("09-01", sku, 1, 10) for sku in "ABC"]
    week2_rows = ("09-08", "A", 5, 60), ("09-08", "B", 1, 16), ("09-08", "C", 1, 54)
    sales_df = sales(
        "fecha_cierre sku venta_unidades venta_importe", *week1_rows, *week2_rows
    )
    assert_result_matches(
        prices.weekly_price_index(sales_df, THREE_WEEKS),
        (1, "09-01", 0, 100.0, 30.0, 30.0),
        (1, "09-08", 2, 130.0, 130.0, 100.0),
        (1, "09-15", 0, 130.0, 0.0, 0.0),
    )


def test_returns_match_purchases_in_lifo_order(sales):
    daily_units = [
        ("09-01", -1),
        ("09-02", 5),
        ("09-03", 2),
        ("09-04", 1),
        ("09-04", -4),
        ("09-09", -6),
    ]
    assert_result_matches(
        returns.match_returns(
            sales(
                "fecha_cierre venta_unidades cliente sku",
                *((*entry, 7, "A") for entry in daily_units),
            )
        ),
        (7, "A", "09-01", None, 1, None),
        (7, "A", "09-04", "09-04", 1, 0),
        (7, "A", "09-04", "09-03", 2, 1),
        (7, "A", "09-04", "09-02", 1, 2),
        (7, "A", "09-09", "09-02", 4, 7),
        (7, "A", "09-09", None, 2, None),
    )
