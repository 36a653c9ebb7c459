"""Customer reports covering master data history and purchasing patterns."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    lit,
)

from tallyhouse.functions.dates import (
    timestamp_to_date,
    days_between,
    iso_weekday,
    week_start,
)
from tallyhouse.functions.measures import money_sum, coalesce_zero, safe_ratio
from tallyhouse.functions.text import normalize_label
from tallyhouse.operators.history import build_version_history
from tallyhouse.operators.joins import lookup_join, lookup_as_of
from tallyhouse.operators.quantiles import exact_percentiles
from tallyhouse.period import DEFAULT_PERIOD
from tallyhouse.plans.master import get_current_customers, get_current_rows
from tallyhouse.session import checkpoint

TRACKED_COLUMNS = (
    "sucursal",
    "distribuidor",
    "provincia",
    "ciudad",
    "deuda_vencida",
    "fecha_baja",
)

# Weekday names as used in the customer master, starting on Monday.
VISIT_DAYS = ("LUNES", "MARTES", "MIERCOLES", "JUEVES", "VIERNES", "SABADO", "DOMINGO")


def build_history(master: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's branch, location, debt and closure date."""
    with_customer_id = master.where(col("cliente").isNotNull())
    snapshots = get_current_rows(
        with_customer_id, ["cliente", "landed_at"], TRACKED_COLUMNS
    )
    return build_version_history(snapshots, "cliente", "landed_at", TRACKED_COLUMNS)


def sales_as_of(master: DataFrame, sales: DataFrame) -> DataFrame:
    """Enrich each sale with the customer's distributor, location and debt as of the sale date."""
    attribute_cols = [
        "distribuidor",
        "provincia",
        "ciudad",
        "deuda_vencida",
        "landed_at",
    ]
    dated_master = master.withColumn("fecha_cierre", timestamp_to_date("landed_at"))
    snapshots = get_current_rows(
        dated_master, ["cliente", "fecha_cierre"], attribute_cols
    )
    snapshots = snapshots.withColumnRenamed("landed_at", "master_landed_at")
    lines = sales.select(
        "fecha_cierre", "cliente", "sku", "venta_unidades", "venta_importe"
    )
    return lookup_as_of(lines, snapshots, "cliente", "fecha_cierre")


def filter_purchases(sales: DataFrame) -> DataFrame:
    """Keep sales with positive units and a non-null customer and date."""
    return sales.where(col("venta_unidades") > 0).dropna(
        subset=["cliente", "fecha_cierre"]
    )


def rfm_metrics(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute days since last purchase, distinct purchase days and spend per paying customer."""
    sale_date = col("fecha_cierre")
    paid_sales = sales.where(
        col("cliente").isNotNull() & (col("venta_importe") > 0) & (sale_date <= as_of)
    )
    return paid_sales.groupBy("cliente").agg(
        days_between(F.max(sale_date), lit(as_of)).alias("recency_days"),
        count_distinct(sale_date).alias("purchase_days"),
        money_sum("venta_importe").alias("amount"),
    )


def rfm_scores(sales: DataFrame, as_of: date = DEFAULT_PERIOD.last_day) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5. Equal values get equal scores.

    A value exceeds the first quintile if and only if at least a fifth of customers are strictly
    worse. Each score is therefore 1 plus the number of exact quintiles the value exceeds, which
    avoids a global ranking of customers.
    """
    customers = checkpoint(rfm_metrics(sales, as_of))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("purchase_days"),
        "m_score": col("amount"),
    }
    metric_values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    scores = dict.fromkeys(metrics, lit(1).cast("bigint"))
    # Collects twelve rows: four quintiles for each of three metrics.
    for quintile in exact_percentiles(
        metric_values, ["score"], "merit", (20, 40, 60, 80)
    ).collect():
        scores[quintile.score] += (metrics[quintile.score] > quintile.percentile).cast(
            "int"
        )
    return customers.withColumns(scores)


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of first purchase.

    In both windows, each partition holds at most one row per week.
    """
    active_weeks = (
        filter_purchases(sales)
        .select("cliente", week_start("fecha_cierre").alias("week"))
        .distinct()
    )
    weeks_since = (days_between("cohort_week", "week") / 7).cast("bigint")
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("cliente"))
        )
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_week")),
        )
        .withColumn(
            "retention", safe_ratio(col("active_customers"), col("cohort_size"))
        )
    )


def visit_day_adherence(master: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute the share of purchase days on the scheduled day, per distributor and visit day."""
    visit_day = array_position(lit(list(VISIT_DAYS)), normalize_label("dia_visita"))
    routes = (
        get_current_customers(master, "distribuidor", "dia_visita")
        .withColumn("visit_day", visit_day)
        .where(col("visit_day") > 0)
    )
    weekday = iso_weekday("fecha_cierre")
    purchase_day_counts = (
        filter_purchases(sales)
        .select("cliente", "fecha_cierre")
        .distinct()
        .groupBy("cliente")
        .agg(
            count("*").alias("days"),
            array(*(count_if(weekday == n) for n in range(1, 8))).alias("by_weekday"),
        )
    )
    on_visit_day = element_at("by_weekday", col("visit_day").cast("int"))
    return (
        lookup_join(routes, purchase_day_counts, "cliente", "left")
        .groupBy("distribuidor", "visit_day")
        .agg(
            count("*").alias("customers"),
            coalesce_zero(F.sum("days")).alias("purchase_days"),
            coalesce_zero(F.sum(on_visit_day)).alias("on_visit_day"),
        )
        .withColumn("adherence", safe_ratio(col("on_visit_day"), col("purchase_days")))
    )
