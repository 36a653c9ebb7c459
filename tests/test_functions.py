import math
import re
import unicodedata
from datetime import datetime, timezone
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, struct, unix_seconds

from tallyhouse.functions import csv_text, dates, geo, measures, text
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.session import override_settings
from tests.comparing import collect_rows


def evaluate(spark, expression, schema, rows):
    return [
        value
        for (value,) in collect_rows(
            create_literal_df(spark, rows, schema).select(expression)
        )
    ]


def test_matching_keys_agree_with_unicode_decomposition(spark):
    samples = [f"x{chr(code_point)}" for code_point in range(1, 0x3000)]
    expected = [
        re.sub("[^a-z0-9]", "", unicodedata.normalize("NFD", s).lower())
        for s in samples
    ]
    assert (
        evaluate(spark, text.matching_key("s"), "s string", [(s,) for s in samples])
        == expected
    )


def test_normalize_label_ignores_case_accents_unicode_form_and_padding(spark):
    variants = ["30 días", " 30 DI\N{COMBINING ACUTE ACCENT}AS ", "  ", "", None]
    labels = evaluate(
        spark, text.normalize_label("s"), "s string", [(s,) for s in variants]
    )
    assert labels == ["30 DIAS", "30 DIAS", None, None, None]


def test_extract_identifier_digits_returns_null_for_placeholders(spark):
    # Synthetic phone numbers and tax IDs.
    values = [("(000) 12-3",), ("00-00000000-0",), ("S/D",), (None,)]
    digits = evaluate(spark, text.extract_identifier_digits("s"), "s string", values)
    assert digits == ["000123", None, None, None]


def test_unit_prices_round_half_up_and_support_max_amount(spark):
    max_amount = "9999999999999999.99"
    cases = [
        ("0.01", 2, "0.01"),
        ("0.01", 3, "0.00"),
        ("10.00", 3, "3.33"),
        (max_amount, 1, max_amount),
    ]
    price_expr = measures.from_cents(measures.unit_cents("amount", "units"))
    rows = [(Decimal(amount), units) for amount, units, _ in cases]
    prices = evaluate(spark, price_expr, "amount decimal(18,2), units bigint", rows)
    assert prices == [Decimal(expected) for *_, expected in cases]


@pytest.mark.parametrize(
    ("sql_type", "readable", "unreadable"),
    [
        (
            "bigint",
            ["007", "-9223372036854775808"],
            ["+1", " 1", "1\n", "1.0", "9223372036854775808"],
        ),
        ("decimal(18,2)", ["-0.5", "12"], ["12,50", ".5", "5.", "1e3", "1" * 17]),
        ("double", ["-34.6", "0"], ["NaN", "Infinity", "1d"]),
        (
            "date",
            ["2024-02-29"],
            ["2025-09-31", "2025-9-1", "2025-09-01 10:00", "0000-01-01"],
        ),
    ],
)
def test_parse_value_accepts_only_well_formed_values(
    spark, sql_type, readable, unreadable
):
    is_parsed = csv_text.parse_value("s", sql_type).isNotNull()
    actual = evaluate(
        spark, is_parsed, "s string", [(s,) for s in readable + unreadable]
    )
    assert actual == [True] * len(readable) + [False] * len(unreadable)


def test_type_pattern_check_passes_only_if_all_values_are_well_formed(spark):
    valid_rows = [("-7", "x,y", "0.5"), (None, None, "12"), (None, None, None)]
    invalid_rows = [
        ("1,2", "x", None),
        (None, "x", "12,50"),
        ("1.0", "x", "1"),
        ("1", "x", "1\n"),
    ]
    all_match = csv_text.all_match_type_patterns(
        {"a": "bigint", "b": "string", "c": "decimal(18,2)"}
    )
    actual = evaluate(
        spark, all_match, "a string, b string, c string", valid_rows + invalid_rows
    )
    assert actual == [True] * len(valid_rows) + [False] * len(invalid_rows)


def test_detects_unclosed_quotes_in_all_short_strings(spark):
    texts = [
        ("".join(chars),)
        for size in range(8)
        for chars in product('a",\n', repeat=size)
    ]
    text_col = col("s")
    is_unclosed = (
        csv_text.quote_count(text_col) % 2 == 1
    ) | csv_text.ends_inside_quotes(text_col)
    assert all(
        evaluate(
            spark,
            csv_text.has_unclosed_quote(text_col) == is_unclosed,
            "s string",
            texts,
        )
    )


def test_landing_timestamps_are_utc_regardless_of_session_time_zone(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 123456)
    utc_timestamp = dates.ntz_to_utc_timestamp("at")
    round_trip_expr = struct(
        unix_seconds(utc_timestamp).alias("seconds"),
        dates.utc_timestamp_to_ntz(utc_timestamp).alias("back"),
    )
    with override_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        [actual] = evaluate(
            spark, round_trip_expr, "at timestamp_ntz", [(dst_gap_time,)]
        )
    epoch_seconds = int(dst_gap_time.replace(tzinfo=timezone.utc).timestamp())
    assert actual == {"seconds": epoch_seconds, "back": dst_gap_time}


def test_distance_km_computes_great_circle_distance(spark):
    distance_expr = geo.distance_km(
        geo.valid_position("a", "b"), geo.valid_position("c", "d")
    )
    coordinate_pairs = [
        (1.0, 2.0, 1.0, 2.0),
        (0.0, 179.5, 0.0, -179.5),
        (90.0, 1.0, -90.0, 1.0),
        (0.0, 0.0, 1.0, 1.0),
    ]
    actual = evaluate(
        spark, distance_expr, "a double, b double, c double, d double", coordinate_pairs
    )
    assert actual[:3] == pytest.approx([0, math.radians(1) * 6371, math.pi * 6371])
    assert actual[3] is None
