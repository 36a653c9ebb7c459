"""Tests for model holdout accuracy, data leakage and reproducibility."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tallyhouse import MASTER, SALES
from tallyhouse.models import demand, recommendations, risk, segments
from tallyhouse.queries import models
from tallyhouse.queries.catalog import sql_definition
from tallyhouse.sources.dataset import read_master, read_sales
from tests.building import make_feed_df
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_reference_sql,
)

CUTOFF = date(2025, 11, 17)


@pytest.fixture(scope="module")
def master(spark, medium_data):
    return read_master(spark, medium_data)


@pytest.fixture(scope="module")
def sales(spark, medium_data):
    return read_sales(spark, medium_data)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    ("query", "learned", "definition"),
    [
        (models.weekly_demand_forecast, ["forecast_units"], "weekly_demand"),
        (models.customer_segments, ["segment"], "customer_spending"),
        (models.customer_lapse_risk, ["risk"], "customer_lapses"),
        (models.overdue_debt_risk, ["fold", "risk"], "buyers_with_debt"),
    ],
)
def test_all_rows_are_scored_and_other_columns_match_sql(
    spark, any_data, query, learned, definition
):
    result = query(spark, any_data)
    assert_matches_sql(result.drop(*learned), sql_definition(definition), any_data)
    assert np.isfinite(result.select(learned).toPandas()).all(axis=None)


def test_forecast_is_competitive_with_mean_baseline_and_ignores_future_sales(sales):
    forecast = demand.weekly_forecast(sales)
    pdf = forecast.toPandas()
    errors = (
        pdf[["forecast_units", "baseline_units"]]
        .sub(pdf.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_units <= 1.1 * errors.baseline_units
    assert (pdf.forecast_units >= 0).all()
    assert (pdf.forecast_units != pdf.baseline_units).mean() > 0.9
    cutoff_forecast = demand.weekly_forecast(
        sales.where(col("fecha_cierre") < CUTOFF).repartition(3)
    )
    assert_same_rows(
        cutoff_forecast.drop("actual_units"), forecast.drop("actual_units")
    )


def test_forecast_extrapolates_linear_trend_and_clips_at_zero(spark):
    weeks = [(date(2025, 8, 25) + timedelta(weeks=n), n) for n in range(12)]
    rows = [(day, "up", 100 + 50 * n) for day, n in weeks] + [
        (day, "down", 1200 - 100 * n) for day, n in weeks
    ]
    sales = make_feed_df(spark, SALES, "fecha_cierre sku venta_unidades", rows)
    pdf = (
        demand.weekly_forecast(sales)
        .toPandas()
        .pivot(index="semana_inicio", columns="sku")
    )
    assert (
        pdf.forecast_units.up.is_monotonic_increasing
        and pdf.forecast_units.up.min() > 650
    )
    assert pdf.forecast_units.down.min() == 0


def test_segments_are_compact_and_independent_of_row_order(sales):
    result = segments.customer_segments(sales)
    pdf = result.toPandas().sort_values(["amount", "cliente"])
    log_features = np.log1p(pdf[list(segments.MEASURES)].astype(float))
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(pdf.segment).mean()
    nearest = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (nearest == pdf.segment).mean() >= 0.95
    assert compute_inertia(pdf.segment) <= compute_inertia(
        np.arange(len(pdf)) * 5 // len(pdf)
    )
    assert_same_rows(segments.customer_segments(sales.repartition(7)), result)


def test_churn_risk_meets_auc_and_calibration_thresholds_without_leakage(master, sales):
    result = risk.predict_churn_risk(master, sales)
    pdf = result.toPandas()
    assert pdf.cliente.is_unique and pdf.risk.between(0, 1).all()
    assert compute_roc_auc(pdf.risk, pdf.lapsed) >= 0.68
    assert abs(pdf.risk.mean() - pdf.lapsed.mean()) <= 0.1
    cutoff_master = master.where(col("landed_at").cast("date") <= CUTOFF)
    cutoff_result = risk.predict_churn_risk(
        cutoff_master, sales.where(col("fecha_cierre") <= CUTOFF).repartition(3)
    )
    assert_same_rows(cutoff_result.drop("lapsed"), result.drop("lapsed"))


def test_debt_risk_meets_auc_threshold_and_is_scored_out_of_fold(master, sales):
    result = risk.predict_debt_risk(master, sales)
    pdf = result.toPandas()
    assert sorted(set(pdf.fold)) == [0, 1, 2, 3, 4]
    assert compute_roc_auc(pdf.risk, pdf.has_debt) >= 0.7
    in_fold = col("cliente").isin(pdf.cliente[pdf.fold == 0].tolist())
    debt = col("deuda_vencida")
    zeroed_debt_result = risk.predict_debt_risk(
        master.withColumn("deuda_vencida", when(in_fold, debt * 0).otherwise(debt)),
        sales,
    )
    assert_same_rows(
        *(df.where(in_fold).drop("has_debt") for df in (zeroed_debt_result, result))
    )


def test_recommendations_match_exact_top_k_and_predict_future_purchases(
    spark, any_data
):
    sales = read_sales(spark, any_data)
    pairs = run_reference_sql("customer_products", any_data)
    holdout = {
        (customer, sku) for customer, sku, _, bought_later in pairs if bought_later
    }
    purchases = defaultdict(dict)
    for customer, sku, days, _ in pairs:
        if days:
            purchases[customer][sku] = days
    buyer_counts = Counter(sku for history in purchases.values() for sku in history)
    popular_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    groups = defaultdict(list)
    for customer, history in purchases.items():
        groups[
            min(history, key=lambda sku: (-history[sku], -buyer_counts[sku], sku))
        ].append(customer)

    expected, popularity_baseline = [], set()
    for peers in groups.values():
        peer_counts, prior = (
            Counter(sku for peer in peers for sku in purchases[peer]),
            recommendations.PRIOR_CUSTOMERS,
        )
        scores = {
            sku: (peer_counts[sku] + buyer_counts[sku] * prior / len(purchases))
            / (len(peers) + prior)
            for sku in popular_skus
        }
        for customer in peers:
            candidates = [sku for sku in popular_skus if sku not in purchases[customer]]
            top_skus = sorted(candidates, key=lambda sku: (-scores[sku], sku))[:5]
            expected += [
                (customer, rank, sku, scores[sku])
                for rank, sku in enumerate(top_skus, start=1)
            ]
            popularity_baseline |= {(customer, sku) for sku in candidates[:5]}

    assert_same_rows(recommendations.recommend_products(sales), expected)
    assert len(
        {(customer, sku) for customer, _, sku, _ in expected} & holdout
    ) >= 0.9 * len(popularity_baseline & holdout)


@pytest.mark.parametrize("customers", [0, 1, 2])
def test_models_handle_minimal_input(spark, customers):
    rows = [("2025-11-03", n, f"sku {n}", 1, "5.00") for n in range(customers)] * 2
    sales = make_feed_df(
        spark,
        SALES,
        "fecha_cierre cliente sku venta_unidades venta_importe",
        [*rows, ()],
    )
    master = make_feed_df(
        spark, MASTER, "cliente deuda_vencida", [(0, "1.00"), (1, "0.00"), ()]
    )
    assert len(collect_rows(demand.weekly_forecast(sales).dropna())) == 4 * customers
    assert [row.segment for row in segments.customer_segments(sales).collect()] == [
        0
    ] * customers
    assert len(collect_rows(recommendations.recommend_products(sales))) == customers * (
        customers - 1
    )
    for scored in (
        risk.predict_churn_risk(master, sales),
        risk.predict_debt_risk(master, sales),
    ):
        assert scored.where(col("risk").between(0, 1)).count() == customers


def test_debt_risk_learns_from_rare_payment_terms(spark):
    common_terms = [(code, f"common {n}") for code in range(200) for n in range(12)]
    rare_terms = [(code, f"rare {code % 2}") for code in range(200)]
    sales = make_feed_df(
        spark, SALES, "cliente condicion_venta", common_terms * 2 + rare_terms
    )
    debts = [(code, f"{code % 2}.00") for code in range(200)]
    master = make_feed_df(spark, MASTER, "cliente deuda_vencida", debts)
    pdf = risk.predict_debt_risk(master, sales).toPandas()
    assert compute_roc_auc(pdf.risk, pdf.has_debt) > 0.95


def test_duplicate_feature_vectors_do_not_produce_empty_segments(spark):
    amounts = [10, 1000, 100_000] * 3000 + list(range(20, 80))
    rows = [("2025-11-03", code, f"{amount}.00") for code, amount in enumerate(amounts)]
    sales = make_feed_df(spark, SALES, "fecha_cierre cliente venta_importe", rows)
    assert segments.customer_segments(sales).select("segment").distinct().count() == 5
