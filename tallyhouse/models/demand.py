"""Weekly demand forecasts for replenishment."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit

from tallyhouse.functions.dates import days_between, week_start
from tallyhouse.functions.measures import coalesce_zero
from tallyhouse.period import DEFAULT_PERIOD, ReportingPeriod
from tallyhouse.session import checkpoint

# Fraction of the trend that carries over into each subsequent week.
DAMPING = 0.8


def weekly_forecast(
    sales: DataFrame, period: ReportingPeriod = DEFAULT_PERIOD, weeks_ahead: int = 4
) -> DataFrame:
    """Forecast weekly units per product after the period, with the mean baseline and actuals.

    The model is a damped linear trend per product, fitted only to the reported weeks. Short,
    low-volume series produce noisy slopes, so each slope is shrunk towards zero according to its
    variance relative to the variance of true trends across products (empirical Bayes).
    """
    mondays = period.mondays
    if len(mondays) < 3 or (mondays[-1] - mondays[0]).days != 7 * (len(mondays) - 1):
        raise ValueError("a forecast needs three or more reported weeks in a row")
    forecast_weeks = [mondays[-1] + timedelta(weeks=n + 1) for n in range(weeks_ahead)]
    day = col("fecha_cierre")
    week = col("semana_inicio")
    in_horizon = day.between(forecast_weeks[0], forecast_weeks[-1] + timedelta(days=6))
    demand = checkpoint(
        sales.where(col("sku").isNotNull() & (col("venta_unidades") > 0))
        .where(period.in_weeks("fecha_cierre") | in_horizon)
        .groupBy("sku", week_start(day).alias("semana_inicio"))
        .agg(F.sum("venta_unidades").alias("units"))
    )
    midpoint = (len(mondays) - 1) / 2
    time = days_between(lit(mondays[0]), week) / 7 - midpoint
    trends = _apply_shrinkage(
        _fit_trends(demand.where(week <= mondays[-1]), time, len(mondays))
    )
    damped_time = midpoint + DAMPING * (1 - F.pow(DAMPING, time - midpoint)) / (
        1 - DAMPING
    )
    forecast = greatest(col("mean") * (1 + col("growth") * damped_time), lit(0.0))
    return (
        trends.withColumn("semana_inicio", explode(lit(forecast_weeks)))
        .join(demand, ["sku", "semana_inicio"], "left")
        .select(
            "sku",
            week,
            forecast.alias("forecast_units"),
            col("mean").alias("baseline_units"),
            coalesce_zero("units").alias("actual_units"),
        )
    )


def _fit_trends(demand: DataFrame, time: Column, num_weeks: int) -> DataFrame:
    """Estimate each product's weekly ``mean``, ``growth`` (slope / mean) and growth ``variance``.

    ``time`` is centred on 0. Weeks without demand add nothing to the sums, so they need no rows.
    """
    units = col("units").cast("double")
    time_sum_sq = num_weeks * (num_weeks**2 - 1) / 12
    mean = F.sum(units) / num_weeks
    slope = F.sum(units * time) / time_sum_sq
    residual_variance = (
        F.sum(units * units) - num_weeks * mean**2 - time_sum_sq * slope**2
    ) / (num_weeks - 2)
    # Floor the variance of the counts at their mean (Poisson), as a short series may fit by chance.
    variance = greatest(residual_variance, mean) / time_sum_sq / mean**2
    return demand.groupBy("sku").agg(
        mean.alias("mean"), (slope / mean).alias("growth"), variance.alias("variance")
    )


def _apply_shrinkage(trends: DataFrame) -> DataFrame:
    growth = col("growth")
    variance = col("variance")
    excess_variance = F.sum(growth**2 / variance - 1) / F.sum(1 / variance)
    # Round so that floating-point summation order does not change results between runs.
    prior_variance = trends.agg(
        greatest(F.round(excess_variance, 9), lit(1e-6))
    ).scalar()
    return trends.withColumn("growth", growth / (1 + variance / prior_variance))
