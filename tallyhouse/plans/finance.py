"""Overdue debt reports. Customers are deduplicated to their current master row."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    desc,
    every,
    explode,
    expr,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from tallyhouse.functions.dates import timestamp_to_date, days_between, week_start
from tallyhouse.functions.measures import (
    MONEY_TOTAL,
    positive_or_null,
    money_sum,
    coalesce_zero,
    safe_ratio,
)
from tallyhouse.operators.ordering import top_n_per_group
from tallyhouse.operators.quantiles import exact_percentiles
from tallyhouse.period import DEFAULT_PERIOD, ReportingPeriod
from tallyhouse.plans.master import (
    get_current_customers,
    get_current_rows,
    get_customers_with_distributor,
)


def debt_by_region(master: DataFrame) -> DataFrame:
    """Roll up customer count, debtor count, total debt and exact median debt by region.

    ``level_no`` is the number of grouping columns in use: 3 for a city and 0 for the grand total.
    """
    region_cols = ["distribuidor", "provincia", "ciudad"]
    level = col("level_no")
    group_cols = ["level_no", *region_cols]
    customers = (
        get_customers_with_distributor(master, "provincia", "ciudad", "deuda_vencida")
        .withColumn("level_no", explode(lit([0, 1, 2, 3]).cast("array<bigint>")))
        .withColumns(
            {name: when(level > i, col(name)) for i, name in enumerate(region_cols)}
        )
        .withColumn("debt", positive_or_null("deuda_vencida"))
    )
    totals = customers.groupBy(group_cols).agg(
        F.count("*").alias("customers"),
        F.count("debt").alias("debtors"),
        coalesce_zero(money_sum("debt")).alias("overdue_debt"),
    )
    medians = exact_percentiles(customers, group_cols, "debt").select(
        struct(*group_cols).alias("group"), col("percentile").alias("median_debt")
    )
    return totals.join(medians, struct(*group_cols) == col("group"), "left").drop(
        "group"
    )


def top_debtors(master: DataFrame, count: int = 20) -> DataFrame:
    """Return each distributor's top ``count`` debtors with their cumulative share of its debt."""
    detail_cols = ["nombre_cliente", "cuit", "telefono", "deuda_vencida"]
    debtors = get_customers_with_distributor(master, *detail_cols).where(
        col("deuda_vencida") > 0
    )
    totals = debtors.groupBy("distribuidor").agg(F.sum("deuda_vencida").alias("total"))
    ranked = top_n_per_group(
        debtors, ["distribuidor"], [desc("deuda_vencida"), "cliente"], count
    )
    running_debt = F.sum("deuda_vencida").over(
        Window.partitionBy("distribuidor").orderBy("rank_no")
    )
    return ranked.join(totals, "distribuidor").select(
        "distribuidor",
        "rank_no",
        "cliente",
        *detail_cols,
        safe_ratio(running_debt, col("total")).alias("cumulative_share"),
    )


def debt_to_sales(
    master: DataFrame, sales: DataFrame, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return each debtor's last purchase date and debt in days of its average period purchases."""
    debt = col("deuda_vencida")
    customers = get_current_customers(
        master, "distribuidor", "deuda_vencida", "fecha_baja"
    )
    debtors = customers.where(debt > 0)
    day = col("fecha_cierre")
    amount = col("venta_importe")
    purchase_summary = (
        sales.where(day <= period.last_day)
        .groupBy("cliente")
        .agg(
            money_sum(when(day >= period.first_day, amount)).alias("amount"),
            F.max(when(amount > 0, day)).alias("last_purchase"),
        )
    )
    return debtors.join(purchase_summary, "cliente", "left").select(
        "cliente",
        "distribuidor",
        debt,
        col("fecha_baja").isNotNull().alias("is_closed"),
        coalesce_zero("amount").alias("period_amount"),
        safe_ratio(debt * period.days, col("amount")).alias("debt_days"),
        "last_purchase",
    )


def debt_aging(master: DataFrame, as_of: date = DEFAULT_PERIOD.last_day) -> DataFrame:
    """Return the debtors known on ``as_of`` and how long each has been continuously in debt.

    The master has no invoice dates, so the age is a lower bound based on delivery dates.
    Each window partition holds at most one row per day.
    """
    day, debt = col("day"), col("deuda_vencida")
    history = master.withColumn("day", timestamp_to_date("landed_at"))
    history = history.where(col("cliente").isNotNull() & (day <= as_of))
    latest_first_window = Window.partitionBy("cliente").orderBy(day.desc())
    return (
        get_current_rows(history, ["cliente", "day"], ["distribuidor", "deuda_vencida"])
        .withColumn(
            "kept_owing", every(coalesce_zero(debt) > 0).over(latest_first_window)
        )
        .where("kept_owing")
        .groupBy("cliente")
        .agg(
            max_by("distribuidor", day).alias("distribuidor"),
            max_by(debt, day).alias("deuda_vencida"),
            min_by(debt, day).alias("first_debt"),
            F.min(day).alias("owing_since"),
            days_between(F.min(day), lit(as_of)).alias("days_owing"),
        )
    )


def weekly_debt(master: DataFrame) -> DataFrame:
    """Return end-of-week snapshots of customer count, debtor count and debt per distributor.

    Each customer version adds a positive delta in the week it lands and a negative one when it is
    superseded. Balances are running sums of the deltas, which avoids exploding customers by week.
    Each window partition holds at most one row per week.
    """
    week = col("semana_inicio")
    weekly = master.withColumn(
        "semana_inicio", week_start(timestamp_to_date("landed_at"))
    )
    versions = get_current_rows(
        weekly.where(col("cliente").isNotNull()),
        ["cliente", "semana_inicio"],
        ["distribuidor", "deuda_vencida"],
    ).withColumn(
        "replaced", lead(week).over(Window.partitionBy("cliente").orderBy(week))
    )
    signed_entries = expr("stack(2, semana_inicio, 1, replaced, -1)").alias(
        "semana_inicio", "sign"
    )
    sign = col("sign")
    debt = coalesce_zero(positive_or_null("deuda_vencida"))
    deltas = (
        versions.select("distribuidor", "deuda_vencida", signed_entries)
        .where(week.isNotNull())
        .groupBy("distribuidor", week)
        .agg(
            F.sum(sign).alias("customers"),
            F.sum(sign * (debt > 0).cast("int")).alias("debtors"),
            money_sum(sign * debt).alias("overdue_debt"),
        )
    )
    distributor_window = Window.partitionBy("distribuidor").orderBy(week)
    balances = deltas.withColumns(
        {
            "customers": F.sum("customers").over(distributor_window),
            "debtors": F.sum("debtors").over(distributor_window),
            "overdue_debt": F.sum("overdue_debt")
            .over(distributor_window)
            .cast(MONEY_TOTAL),
            "until": date_sub(lead(week).over(distributor_window), 7),
        }
    ).withColumn("until", coalesce("until", weekly.agg(F.max(week)).scalar()))
    return balances.where(col("customers") > 0).select(
        explode(sequence(week, "until", expr("INTERVAL 7 DAYS"))).alias(
            "semana_inicio"
        ),
        "distribuidor",
        "customers",
        "debtors",
        "overdue_debt",
    )
