"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

from pyspark.sql.functions import expr, lit

from tallyhouse import SALES
from tallyhouse.plans import sketches
from tallyhouse.queries import reports
from tests.building import make_feed_df
from tests.comparing import assert_same_rows, collect_rows, run_reference_sql


def test_approx_buyer_counts_are_within_tolerance(spark, any_data):
    exact = {row[:2]: row[2] for row in run_reference_sql("weekly_buyers", any_data)}
    estimated = {
        row[:2]: row[2]
        for row in collect_rows(reports.approx_weekly_buyers(spark, any_data))
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= max(0.05 * count, 2)
        for key, count in exact.items()
    )


def test_sketch_size_is_bounded_and_repeat_buyers_are_counted_once(spark):
    sales = spark.range(400_000).select(
        lit("A").alias("sku"),
        expr("id DIV 2").alias("cliente"),
        expr("DATE '2025-09-01' + CAST(id % 2 * 7 AS INT)").alias("fecha_cierre"),
        lit(1).alias("venta_unidades"),
    )
    buyer_sketches = sketches.weekly_buyer_sketches(sales)
    assert max(len(row.sketch) for row in buyer_sketches.collect()) < 9_000
    estimates = [
        row.buyers for row in sketches.estimated_buyers(buyer_sketches).collect()
    ]
    assert len(estimates) == 3 and all(
        abs(buyers - 200_000) < 10_000 for buyers in estimates
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, any_data):
    groups = {row[:2]: row[2] for row in run_reference_sql("monthly_amounts", any_data)}
    result = reports.approx_amount_quantiles(spark, any_data)
    for sender, month, size, *estimates in collect_rows(result):
        amounts = groups.pop((sender, month))
        tolerance = 0.002 * size + 1
        assert size == len(amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * size <= max_rank + tolerance
            )
    assert not groups


def test_heavy_hitters_include_exactly_one_percent_and_exclude_nulls(spark):
    codes = [7] * 10 + [8] * 9 + [None] * 300 + list(range(1000, 1681))
    sales = make_feed_df(spark, SALES, "cliente", [(code,) for code in codes])
    assert_same_rows(sketches.find_heavy_hitters(sales), [("cliente", "7", 10, 1000)])


def test_quantiles_preserve_decimal_precision_for_large_amounts(spark):
    amounts = ["1234567890123456.78", "9999999999999999.99", "-9999999999999999.99"]
    rows = [("2025-09-01", sender, amount) for sender, amount in enumerate(amounts)]
    sales = make_feed_df(spark, SALES, "fecha_cierre sender venta_importe", rows)
    estimates = sketches.amount_quantiles(sales).selectExpr(
        "string(p50)", "string(p99)"
    )
    assert_same_rows(estimates, zip(amounts, amounts))
