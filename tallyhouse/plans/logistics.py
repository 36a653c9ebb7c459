"""Stock reports. Stock is semi-additive: it can be summed across branches but not across dates.

Every window is partitioned by branch and product and runs after deduplication by date, so
partition size is bounded by the number of dates regardless of how often a distributor reports.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    when,
)

from tallyhouse.functions.dates import days_between, week_start
from tallyhouse.functions.measures import coalesce_zero, safe_ratio, sum_if
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.picking import max_row_per_group
from tallyhouse.operators.portions import transform_by_key_partition
from tallyhouse.period import DEFAULT_PERIOD, ReportingPeriod

# Identifies one product at one branch.
STOCK_KEY = ("sucursal", "sku")

# Deduplication order: latest date, then latest delivery (a correction), then highest stock level.
PRECEDENCE_COLUMNS = ("fecha_cierre", "landed_at", "stock")


def get_latest_readings(stock: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Return the latest stock reading per branch, product and any ``extra_keys``.

    Rows with a null date, branch, product or stock level are dropped.
    """
    readings = stock.dropna(subset=["fecha_cierre", *STOCK_KEY, "stock"])
    return max_row_per_group(
        readings,
        [*STOCK_KEY, *extra_keys],
        [name for name in PRECEDENCE_COLUMNS if name not in extra_keys],
    )


def weekly_closing_stock(stock: DataFrame) -> DataFrame:
    """Sum each branch's last reading of the week, by product and week."""
    weekly = stock.withColumn("semana_inicio", week_start("fecha_cierre"))
    return (
        get_latest_readings(weekly, ["semana_inicio"])
        .groupBy("sku", "semana_inicio")
        .agg(
            F.sum("stock").alias("closing_stock"),
            count("*").alias("branches"),
            count_if(col("stock") <= 0).alias("branches_out"),
        )
    )


def forward_fill_daily(
    stock: DataFrame, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Forward-fill daily stock per branch and product over the period, with each reading's age."""
    return (
        _stock_level_intervals(stock, period)
        .withColumn("fecha", explode(sequence("since", "until")))
        .select(
            *STOCK_KEY,
            "fecha",
            "stock",
            days_between("fecha_cierre", "fecha").alias("age_days"),
        )
    )


def stockout_periods(stock: DataFrame) -> DataFrame:
    """Return each run of consecutive readings at or below 0, with its recovery date."""
    day = col("fecha_cierre")
    latest_first_window = Window.partitionBy(*STOCK_KEY).orderBy(day.desc())
    return (
        get_latest_readings(stock, ["fecha_cierre"])
        .withColumn(
            "recovered_on", F.min(when(col("stock") > 0, day)).over(latest_first_window)
        )
        .where(col("stock") <= 0)
        .groupBy(*STOCK_KEY, "recovered_on")
        .agg(
            F.min(day).alias("start_date"),
            F.max(day).alias("last_date"),
            count("*").alias("readings"),
        )
        .select(
            *STOCK_KEY,
            "start_date",
            "last_date",
            "readings",
            "recovered_on",
            days_between("start_date", "recovered_on").alias("days_out"),
        )
    )


def lost_sales(
    sales: DataFrame, stock: DataFrame, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate unit sales lost on the period's out-of-stock days, per branch and product.

    Days are classified by opening stock, the last reading before that day. The loss is expected
    sales at the in-stock daily rate minus actual sales; it is null if there are no in-stock days.
    """
    intervals = _stock_level_intervals(stock, period, days_later=1).select(
        *STOCK_KEY, "since", "stock", (days_between("since", "until") + 1).alias("days")
    )
    demand = sales.where(period.in_days("fecha_cierre") & (col("venta_unidades") > 0))
    daily_sales = _daily_units(demand, stock).withColumnRenamed("fecha_cierre", "since")
    stock_window = Window.partitionBy(*STOCK_KEY).orderBy("since")
    is_stockout = col("opening") <= 0
    shortfall = col("daily_rate") * col("days_empty") - col("units_while_empty")
    return (
        intervals.unionByName(daily_sales, allowMissingColumns=True)
        .withColumn("opening", last("stock", ignorenulls=True).over(stock_window))
        .groupBy(*STOCK_KEY)
        .agg(
            sum_if(is_stockout, "days").alias("days_empty"),
            sum_if(is_stockout, "units").alias("units_while_empty"),
            safe_ratio(
                sum_if(~is_stockout, "units"), sum_if(~is_stockout, "days")
            ).alias("daily_rate"),
        )
        .where(col("days_empty") > 0)
        .withColumn("lost_units", when(shortfall < 0, 0.0).otherwise(shortfall))
    )


def corrections(stock: DataFrame) -> DataFrame:
    """Return readings corrected by a later delivery, with their first and final stock levels."""
    key_cols = ["fecha_cierre", *STOCK_KEY]

    def get_first_and_final_levels(partition_df: DataFrame) -> DataFrame:
        readings = get_latest_readings(partition_df, ["fecha_cierre", "landed_at"])
        return readings.groupBy(key_cols).agg(
            min_by("stock", "landed_at").alias("first_stock"),
            max_by("stock", "landed_at").alias("final_stock"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )

    levels = transform_by_key_partition(stock, key_cols, get_first_and_final_levels)
    return levels.where(col("first_stock") != col("final_stock"))


def days_of_cover(
    sales: DataFrame,
    stock: DataFrame,
    period: ReportingPeriod = DEFAULT_PERIOD,
    lookback_days: int = 28,
    low_cover_days: int = 7,
) -> DataFrame:
    """Compute period-end days of cover per branch and product from ``lookback_days`` of sales."""
    day = col("fecha_cierre")
    units_sold = col("units_sold")
    recent_sales = sales.where(
        day.between(period.last_day - timedelta(lookback_days - 1), period.last_day)
    )
    sales_totals = recent_sales.groupBy(*STOCK_KEY).agg(
        F.sum("venta_unidades").alias("units_sold")
    )
    on_hand = greatest("stock", lit(0)).cast("double")
    status = (
        when(col("stock") <= 0, "out")
        .when(units_sold <= 0, "idle")
        .when(col("cover_days") < low_cover_days, "low")
        .otherwise("ok")
    )
    return (
        get_latest_readings(stock.where(day <= period.last_day))
        .join(sales_totals, list(STOCK_KEY), "left")
        .select(
            *STOCK_KEY,
            day.alias("stock_date"),
            "stock",
            coalesce_zero(units_sold).alias("units_sold"),
        )
        .withColumn("cover_days", safe_ratio(on_hand * lookback_days, units_sold))
        .withColumn("status", status)
    )


def implied_movements(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Infer units received and lost per branch and product from stock readings and sales.

    Readings and daily sales are unioned and ordered by date. Sales between two readings are then
    the difference in a running total, which avoids a range join.
    """
    levels = get_latest_readings(stock, ["fecha_cierre"]).drop("landed_at")
    daily_sales = _daily_units(sales.where(col("fecha_cierre").isNotNull()), stock)
    stock_window = Window.partitionBy(*STOCK_KEY).orderBy("fecha_cierre")
    movement = col("movement")
    return (
        levels.unionByName(daily_sales, allowMissingColumns=True)
        .withColumn("sold_so_far", coalesce_zero(F.sum("units").over(stock_window)))
        .where(col("stock").isNotNull())
        .withColumn("sold", col("sold_so_far") - lag("sold_so_far").over(stock_window))
        .withColumn(
            "movement", col("stock") - lag("stock").over(stock_window) + col("sold")
        )
        .where(movement.isNotNull())
        .groupBy(*STOCK_KEY)
        .agg(
            count("*").alias("intervals"),
            F.sum("sold").alias("units_sold"),
            F.sum(greatest(movement, lit(0))).alias("units_received"),
            F.sum(greatest(-movement, lit(0))).alias("units_lost"),
        )
    )


def _daily_units(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Sum daily ``units`` sold per branch and product, excluding the majority with no stock data."""
    matched_sales = lookup_join(
        sales, stock.select(*STOCK_KEY).distinct(), STOCK_KEY, "left_semi"
    )
    return matched_sales.groupBy(*STOCK_KEY, "fecha_cierre").agg(
        F.sum("venta_unidades").alias("units")
    )


def _stock_level_intervals(
    stock: DataFrame, period: ReportingPeriod, days_later: int = 0
) -> DataFrame:
    """Return the readings in effect during the period, valid from ``since`` through ``until``."""
    effective_date = greatest(
        date_add("fecha_cierre", days_later), lit(period.first_day)
    )
    history = stock.where(
        col("fecha_cierre") <= period.last_day - timedelta(days_later)
    )
    next_effective_date = lead("since").over(
        Window.partitionBy(*STOCK_KEY).orderBy("since")
    )
    end_date = coalesce(date_sub(next_effective_date, 1), lit(period.last_day))
    readings = get_latest_readings(
        history.withColumn("since", effective_date), ["since"]
    )
    return readings.withColumn("until", end_date)
