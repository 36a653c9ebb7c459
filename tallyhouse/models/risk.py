"""Customer churn and overdue debt risk models."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    ln,
    log1p,
    pmod,
    when,
    xxhash64,
)

from tallyhouse.functions.dates import timestamp_to_date, days_between
from tallyhouse.functions.measures import positive_or_null, coalesce_zero
from tallyhouse.functions.text import normalize_label
from tallyhouse.models.training import (
    fit_logistic_regression,
    repartition_deterministically,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.period import DEFAULT_PERIOD
from tallyhouse.plans.customers import filter_purchases
from tallyhouse.plans.master import get_current_customers
from tallyhouse.session import checkpoint, run_concurrently

# Each sale term's target encoding is smoothed with a prior of this many average customers.
PRIOR_CUSTOMERS = 5


def predict_churn_risk(
    master: DataFrame,
    sales: DataFrame,
    as_of: date = DEFAULT_PERIOD.last_day,
    active_days: int = 56,
    horizon_days: int = 28,
) -> DataFrame:
    """Predict each active customer's ``risk`` of no purchase in the horizon after ``as_of``.

    The model is trained at a cutoff one horizon earlier, so its labels are known by ``as_of``.
    Later rows are used only for ``lapsed``, the observed outcome.
    """

    def build_examples(cutoff: date) -> DataFrame:
        day = col("fecha_cierre")
        in_horizon = (day > cutoff) & (day <= cutoff + timedelta(horizon_days))
        retained = (
            filter_purchases(sales)
            .where(in_horizon)
            .select("cliente", lit(False).alias("lapsed"))
        )
        features = _build_activity_features(master, sales, cutoff, active_days)
        return features.join(retained.distinct(), "cliente", "left").fillna(
            {"lapsed": True}
        )

    training = repartition_deterministically(
        checkpoint(build_examples(as_of - timedelta(horizon_days))), "cliente"
    )
    risk = fit_logistic_regression(
        training, training.drop("cliente", "lapsed").columns, "lapsed"
    )
    return build_examples(as_of).select("cliente", risk.alias("risk"), "lapsed")


def predict_debt_risk(
    master: DataFrame, sales: DataFrame, num_folds: int = 5
) -> DataFrame:
    """Predict each buying customer's ``risk`` of overdue debt from purchase and payment features.

    Customers are split into folds by a hash of their code, and each fold is scored by a model
    trained on the others. A customer's own debt never leaks into its features or its model.
    """
    fold = col("fold")
    labels = (
        get_current_customers(master, "deuda_vencida")
        .dropna()
        .select(
            "cliente",
            pmod(xxhash64("cliente"), lit(num_folds)).alias("fold"),
            (col("deuda_vencida") > 0).alias("has_debt"),
        )
    )
    examples = repartition_deterministically(
        checkpoint(_build_payment_features(sales, labels, num_folds)), "cliente"
    )
    base_features = ["volume", "line_amount", "return_share"]
    fit_jobs = [
        partial(
            fit_logistic_regression,
            examples.where(fold != n),
            [*base_features, f"terms_{n}"],
            "has_debt",
        )
        for n in range(num_folds)
    ]
    fold_risks = run_concurrently(sales.sparkSession, fit_jobs)
    risk = coalesce(*(when(fold == n, risk) for n, risk in enumerate(fold_risks)))
    return examples.select("cliente", fold, risk.alias("risk"), "has_debt")


def _build_activity_features(
    master: DataFrame, sales: DataFrame, cutoff: date, active_days: int
) -> DataFrame:
    """Build point-in-time features for customers who bought in the ``active_days`` up to cutoff."""
    age = col("age")
    # Assume a weekly purchase interval for customers who bought only once.
    avg_interval = (F.max(age) - F.min(age) + 7) / count("*")
    features = (
        filter_purchases(sales)
        .where(col("fecha_cierre").between(cutoff - timedelta(active_days - 1), cutoff))
        .groupBy("cliente", days_between("fecha_cierre", lit(cutoff)).alias("age"))
        .count()
        .groupBy("cliente")
        .agg(
            F.min(age).alias("days_idle"),
            log1p(F.min(age) / avg_interval).alias("visits_missed"),
            ln(count("*")).alias("purchase_days"),
            log1p(count_if(age < active_days / 2)).alias("late_purchase_days"),
            ln(avg("count")).alias("lines_per_day"),
        )
    )
    customers = get_current_customers(
        master.where(timestamp_to_date("landed_at") <= cutoff), "fecha_baja"
    )
    closed_flags = customers.select(
        "cliente", col("fecha_baja").isNotNull().cast("int").alias("is_closed")
    )
    return features.join(closed_flags, "cliente", "left").fillna({"is_closed": 0})


def _build_payment_features(
    sales: DataFrame, labels: DataFrame, num_folds: int
) -> DataFrame:
    """Build volume, return and sale term features for the labelled customers with sales.

    Sale terms are target-encoded into one feature per model, ``terms_<fold>``: the debt rate of
    the customer's terms in excess of the average, weighted by the customer's line counts.
    """
    lines = col("lines")
    by_terms = (
        sales.groupBy("cliente", "condicion_venta")
        .agg(
            count("*").alias("lines"),
            count_if(col("venta_unidades") < 0).alias("returns"),
            F.sum(positive_or_null("venta_importe")).alias("amount"),
        )
        .withColumn("terms", coalesce(normalize_label("condicion_venta"), lit("")))
    )
    by_terms = checkpoint(lookup_join(by_terms, labels, "cliente"))
    out_of_fold_encodings = (col("excess")[n][col("fold")] for n in range(num_folds))
    return (
        lookup_join(by_terms, _target_encode_sale_terms(by_terms, num_folds), "terms")
        .groupBy(labels.columns)
        .agg(
            ln(F.sum(lines)).alias("volume"),
            log1p(coalesce_zero(F.sum("amount")) / F.sum(lines)).alias("line_amount"),
            (F.sum("returns") / F.sum(lines)).alias("return_share"),
            *(
                F.round(F.sum(lines * encoding) / F.sum(lines), 9).alias(f"terms_{n}")
                for n, encoding in enumerate(out_of_fold_encodings)
            ),
        )
    )


def _target_encode_sale_terms(by_terms: DataFrame, num_folds: int) -> DataFrame:
    """Compute ``excess[m][n]``, each sale term's debt rate above average, excluding folds m and n.

    This prevents target leakage from both the fold being scored and the example's own fold.
    """
    totals = by_terms.groupBy("cliente").agg(F.sum("lines").alias("all_lines"))
    term_shares = lookup_join(by_terms, totals, "cliente").withColumn(
        "use", expr("lines / all_lines")
    )
    conditions = {"users": "true", "owing": "has_debt"}
    fold_sums = [
        array(
            *(
                expr(f"sum(IF(fold = {n} AND {condition}, use, 0))")
                for n in range(num_folds)
            )
        )
        for condition in conditions.values()
    ]
    customers, debtors = (
        [n or 0 for n in sums] for sums in term_shares.agg(*fold_sums).first()
    )

    def excess_debt_rate(*excluded_folds: int) -> Column:
        included_folds = [n for n in range(num_folds) if n not in excluded_folds]
        base_rate = sum(debtors[n] for n in included_folds) / (
            sum(customers[n] for n in included_folds) or 1
        )
        users_sql, debtors_sql = (
            " + ".join(["0", *(f"{name}[{n}]" for n in included_folds)])
            for name in conditions
        )
        return expr(
            f"({debtors_sql} - {base_rate:.9f} * ({users_sql})) / ({users_sql} + {PRIOR_CUSTOMERS})"
        )

    encodings = array(
        *(
            array(*(excess_debt_rate(m, n) for n in range(num_folds)))
            for m in range(num_folds)
        )
    )
    term_totals = (
        term_shares.groupBy("terms").agg(*fold_sums).toDF("terms", *conditions)
    )
    return term_totals.select("terms", encodings.alias("excess"))
