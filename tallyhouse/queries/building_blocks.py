"""Individual steps of the star schema and marts, each run in isolation over a full feed.

Use them as operator examples, or to benchmark a single step when sizing a cluster.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import dates
from tallyhouse.functions.measures import money_sum
from tallyhouse.jobs import layers, raw
from tallyhouse.operators.joins import (
    lookup_join,
    materialize_with_join_hint,
    fanout_join,
)
from tallyhouse.operators.ordering import add_row_numbers, sort_rows
from tallyhouse.operators.picking import first_non_null
from tallyhouse.operators.portions import transform_by_key_partition
from tallyhouse.period import DEFAULT_PERIOD
from tallyhouse.plans import marts, star
from tallyhouse.sources.dataset import (
    read_feeds,
    read_landing,
    read_master,
    read_sales,
    read_stock,
)
from tallyhouse.sources.feeds import SALES
from tallyhouse.sources.warehouse import Warehouse


def sink_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the period's sales to a new raw table, overwrite it with all sales and read it back."""
    sales = read_sales(spark, data_dir).select(*SALES.columns)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(SALES.table, sales.where(DEFAULT_PERIOD.in_days("fecha_cierre")))
    warehouse.replace(SALES.table, sales)
    return warehouse.read(SALES.table)


def sink_replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table's data and schema from a query on itself, keeping one name per product."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(layers.PRODUCTS, star.dim_product(read_stock(spark, data_dir)))
    warehouse.replace(
        layers.PRODUCTS, marts.product_names(warehouse.read(layers.PRODUCTS))
    )
    return warehouse.read(layers.PRODUCTS)


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load and return the row count of each raw table."""
    warehouse = Warehouse.scratch(spark)
    raw.refresh_raw(read_landing(spark, data_dir), warehouse)
    return layers.control_totals(warehouse, raw.RAW_TABLES).drop("total")


def project_filter_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select customer locations and add the distributor and province dashboard filter columns."""
    master = read_master(spark, data_dir)
    return star.with_filter_columns(
        master.select("cliente", "distribuidor", "provincia", "ciudad")
    )


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter stock rows to the reporting period."""
    return read_stock(spark, data_dir).where(DEFAULT_PERIOD.in_days("fecha_cierre"))


def filter_week_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter sales to the period's reported ISO weeks."""
    return read_sales(spark, data_dir).where(DEFAULT_PERIOD.in_weeks("fecha_cierre"))


def join_left_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join sales to every description of their product, with nulls for unmatched SKUs."""
    sales = read_sales(spark, data_dir).select(*SALES.columns)
    return fanout_join(
        sales, star.dim_product(read_stock(spark, data_dir)), "sku", "left"
    )


def join_inner_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join sales to customer, distributor, product and date, dropping unmatched lines."""
    master, sales, stock = read_feeds(spark, data_dir)
    lines = sales.select("fecha_cierre", "cliente", "sku", "venta_importe")
    lines = fanout_join(
        lines, master.select("cliente", "distribuidor", "ciudad"), "cliente"
    )
    distributors = star.dim_distributor(master).drop("provincia", "ciudad")
    lines = lookup_join(lines, materialize_with_join_hint(distributors), "distribuidor")
    lines = fanout_join(lines, star.dim_product(stock), "sku")
    return lookup_join(
        lines, materialize_with_join_hint(star.dim_date(sales, stock)), "fecha_cierre"
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sales lines."""
    lines = read_sales(spark, data_dir).select(*SALES.columns)
    return transform_by_key_partition(lines, lines.columns, lambda df: df.distinct())


def group_representative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically select one non-null city and business type per branch."""
    order_by = ["cliente", "ciudad", "tipo_negocio"]
    branches = read_master(spark, data_dir).groupBy("sucursal")
    return branches.agg(
        *(first_non_null(name, order_by).alias(name) for name in order_by[1:])
    )


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum amount and units by date, product and sale terms."""
    grouped = read_sales(spark, data_dir).groupBy(
        "fecha_cierre", "sku", "condicion_venta"
    )
    return grouped.agg(
        money_sum("venta_importe").alias("monto_total"),
        F.sum("venta_unidades").alias("venta_unidades_total"),
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the master rows from 1, ordered by customer and branch code."""
    codes = read_master(spark, data_dir).select("cliente", "sucursal")
    return add_row_numbers(codes, codes.columns, "row_id")


def fact_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the sales lines from 1, ordered by date, customer and product."""
    lines = read_sales(spark, data_dir).select(
        "fecha_cierre", "cliente", "sku", "venta_importe"
    )
    return add_row_numbers(lines, lines.columns, "venta_id")


def sort_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the key-grain logistics mart into its write order: date, distributor and product."""
    master = read_master(spark, data_dir)
    stock = read_stock(spark, data_dir)
    logistics_mart = marts.logistics_from_feeds(master, stock, grain=star.Grain.KEY)
    return sort_rows(logistics_mart, marts.LOGISTICS_ORDER)


def union_distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates across sales and stock."""
    return star.business_dates(read_sales(spark, data_dir), read_stock(spark, data_dir))


def iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales line's date and ISO week number."""
    week = dates.iso_week("fecha_cierre").alias("semana")
    return read_sales(spark, data_dir).select("fecha_cierre", week)


def week_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales line's date and week start (Monday)."""
    monday = dates.week_start("fecha_cierre").alias("semana_inicio")
    return read_sales(spark, data_dir).select("fecha_cierre", monday)
