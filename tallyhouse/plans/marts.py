"""Finance, logistics and marketing data marts that back the dashboards.

The logistics and marketing marts have no surrogate keys, so each can be built from the star schema
or directly from the feeds with identical results. Rows with no dimension match are dropped; see
:mod:`tallyhouse.plans.reconciliation` for dropped rows and join fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from tallyhouse.functions.dates import iso_week, week_start
from tallyhouse.functions.measures import money_sum, coalesce_one
from tallyhouse.operators.joins import (
    lookup_join,
    lookup_by_id,
    materialize_with_join_hint,
    fanout_join,
)
from tallyhouse.period import DEFAULT_PERIOD, ReportingPeriod
from tallyhouse.plans import star
from tallyhouse.plans.master import get_current_branches, get_customers_with_distributor
from tallyhouse.plans.star import Grain

LOGISTICS_ORDER = ("fecha_cierre", "distribuidor", "producto")
MARKETING_ORDER = ("semana_inicio", "distribuidor", "producto")
MARKETING_KEY = ("ciudad", "distribuidor", "producto", "provincia", "semana_inicio")

_MARKET_COLUMNS = ("ciudad", "provincia", "distribuidor")


def finance(customers: DataFrame) -> DataFrame:
    """Return debt and contact details for customer dimension rows that have a distributor.

    Closed and debt-free customers are included. Unlike in the other marts, ``filtro_provincia`` is
    the customer's own province, so no join to the distributor dimension is needed.
    """
    return star.with_filter_columns(
        customers.where(col("distribuidor").isNotNull())
    ).select(
        "ciudad",
        "cliente_id",
        "cuit",
        "deuda_vencida",
        "distribuidor",
        "filtro_distribuidor",
        "filtro_provincia",
        "nombre_cliente",
        "provincia",
        "telefono",
    )


def logistics(
    stock_facts: DataFrame,
    branches: DataFrame,
    distributors: DataFrame,
    products: DataFrame,
    period: ReportingPeriod = DEFAULT_PERIOD,
    branch_key: str = "sucursal_id",
) -> DataFrame:
    """Enrich the period's stock levels with product, branch location and distributor filters."""
    levels = stock_facts.where(period.in_days("fecha_cierre"))
    levels = lookup_join(
        levels,
        materialize_with_join_hint(_select_filter_columns(distributors)),
        "distribuidor",
    )
    locations = branches.select(branch_key, "ciudad", "provincia")
    join_fn = lookup_by_id if branch_key == "sucursal_id" else fanout_join
    levels = join_fn(fanout_join(levels, products, "sku"), locations, branch_key)
    return levels.select(
        "ciudad",
        "distribuidor",
        "fecha_cierre",
        "filtro_distribuidor",
        "filtro_provincia",
        "producto",
        "provincia",
        "sku",
        "stock",
        "unidad",
    )


def logistics_from_feeds(
    master: DataFrame,
    stock: DataFrame,
    period: ReportingPeriod = DEFAULT_PERIOD,
    grain: Grain = Grain.ROW,
) -> DataFrame:
    """Build the logistics mart from the feeds, joining on branch codes instead of surrogate keys."""
    levels = stock.select("sucursal", "fecha_cierre", "sku", "stock", "distribuidor")
    branches = (
        master
        if grain is Grain.ROW
        else get_current_branches(master, "provincia", "ciudad")
    )
    products = star.dim_product(stock, grain)
    return logistics(
        levels, branches, star.dim_distributor(master), products, period, "sucursal"
    )


def marketing(
    sales_facts: DataFrame,
    customers: DataFrame,
    distributors: DataFrame,
    products: DataFrame,
    dates: DataFrame,
    period: ReportingPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Aggregate weekly sales amount and units by product name, customer location and distributor.

    SKUs that share a product name are aggregated together.
    """
    weeks = dates.where(col("semana").isin(period.weeks)).select(
        "fecha_cierre", "semana_inicio"
    )
    lines = lookup_join(
        sales_facts.where(period.in_days("fecha_cierre")), weeks, "fecha_cierre"
    )
    lines = lookup_by_id(
        lines, customers.select("cliente_id", "ciudad", "provincia"), "cliente_id"
    )
    return _build_marketing_rows(fanout_join(lines, products, "sku"), distributors)


def marketing_from_feeds(
    master: DataFrame,
    sales: DataFrame,
    stock: DataFrame,
    period: ReportingPeriod = DEFAULT_PERIOD,
    grain: Grain = Grain.ROW,
) -> DataFrame:
    """Build the marketing mart directly from the feeds.

    At row grain, the star schema fans out a sale to every dimension row matching its branch,
    customer and product code, and the mart fans out again per product row. To avoid materializing
    those duplicates, sales are aggregated before each join and multiplied by the match count.
    """
    distributors = star.dim_distributor(master)
    if grain is Grain.KEY:
        customers = get_customers_with_distributor(master, "provincia", "ciudad")
        lines = reported_sales(sales, customers, product_names(stock), period)
        return _build_marketing_rows(lines, distributors)

    lines = sales.where(period.in_weeks("fecha_cierre"))
    lines = lines.withColumn("semana_inicio", week_start("fecha_cierre"))
    lines = _aggregate_sales(lines, "sucursal", "cliente", "sku", "semana_inicio")
    lines = lookup_join(
        lines,
        star.count_rows_per_code(master, "sucursal", "copies"),
        "sucursal",
        "left",
    )
    sales_by_customer = _aggregate_sales(
        lines, "cliente", "sku", "semana_inicio", times=coalesce_one("copies")
    )

    sales_with_market = lookup_join(
        sales_by_customer,
        master.groupBy("cliente", *_MARKET_COLUMNS).count(),
        "cliente",
    )
    sales_by_sku = _aggregate_sales(
        sales_with_market, *_MARKET_COLUMNS, "sku", "semana_inicio", times=col("count")
    )

    products = star.dim_product(stock)
    products = lookup_join(
        products, star.count_rows_per_code(products, "sku", "copies"), "sku"
    )
    return _build_marketing_rows(
        lookup_join(sales_by_sku, products, "sku"), distributors, times=col("copies")
    )


def marketing_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each row of a refreshed marketing mart with its previous totals and change type."""
    join_key = struct(*MARKETING_KEY)
    totals = struct("monto_total", "venta_unidades_total")
    previous_totals = before.select(join_key.alias("key"), totals.alias("earlier"))
    change_kind = when(isnull("earlier"), "new").when(
        col("earlier") == totals, "unchanged"
    )
    return after.join(previous_totals, join_key == col("key"), "left").select(
        *MARKETING_KEY,
        "monto_total",
        "venta_unidades_total",
        col("earlier.monto_total").alias("previous_monto"),
        col("earlier.venta_unidades_total").alias("previous_unidades"),
        change_kind.otherwise("restated").alias("change_kind"),
    )


def product_names(stock: DataFrame) -> DataFrame:
    """Return one row per ``sku`` in the stock feed, with the name that sorts first as ``producto``."""
    return star.dim_product(stock, Grain.KEY).select("sku", "producto")


def reported_sales(
    sales: DataFrame, customers: DataFrame, products: DataFrame, period: ReportingPeriod
) -> DataFrame:
    """Enrich sales in the reporting weeks with ``semana_inicio``, customer and product columns.

    ``customers`` and ``products`` must be unique by code to avoid fan-out. ``sales`` may be a stream.
    """
    lines = lookup_join(sales.where(period.in_weeks("fecha_cierre")), products, "sku")
    lines = lookup_join(lines, customers, "cliente")
    return lines.withColumn("semana_inicio", week_start("fecha_cierre"))


def _select_filter_columns(distributors: DataFrame) -> DataFrame:
    return distributors.select(
        "distribuidor", "filtro_distribuidor", "filtro_provincia"
    )


def _aggregate_sales(
    lines: DataFrame, *group_by: str, times: Column | None = None
) -> DataFrame:
    amount = col("venta_importe")
    units = col("venta_unidades")
    if times is not None:
        amount, units = amount * times, units * times
    return lines.groupBy(*group_by).agg(
        money_sum(amount).alias("venta_importe"), F.sum(units).alias("venta_unidades")
    )


def _build_marketing_rows(
    lines: DataFrame, distributors: DataFrame, times: Column | None = None
) -> DataFrame:
    totals = _aggregate_sales(lines, *MARKETING_KEY, times=times)
    return lookup_join(
        totals, _select_filter_columns(distributors), "distribuidor"
    ).select(
        "ciudad",
        "distribuidor",
        "filtro_distribuidor",
        "filtro_provincia",
        col("venta_importe").alias("monto_total"),
        "producto",
        "provincia",
        iso_week("semana_inicio").alias("semana"),
        "semana_inicio",
        col("venta_unidades").alias("venta_unidades_total"),
    )
