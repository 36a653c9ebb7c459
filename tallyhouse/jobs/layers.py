"""Rebuild the warehouse layer by layer: raw tables, star schema and data marts.

Each stage reads only the previous stage's persisted output and fully overwrites its own tables.
Any stage can therefore run independently, and an interrupted run is recovered by rerunning it.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions.measures import MONEY_TOTAL, money_sum
from tallyhouse.jobs.raw import RAW_TABLES, refresh_raw, read_raw_tables, with_delivery
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.portions import estimate_task_count
from tallyhouse.period import DEFAULT_PERIOD, ReportingPeriod
from tallyhouse.plans import marts, star
from tallyhouse.plans.star import Grain
from tallyhouse.sources.feeds import DELIVERY_COLUMNS, SALES, STOCK
from tallyhouse.sources.landing import LandingZone
from tallyhouse.sources.warehouse import TableLayout, TableError, Warehouse

log = logging.getLogger(__name__)

BRANCHES = "dwh.dim_sucursal"
CUSTOMERS = "dwh.dim_cliente"
PRODUCTS = "dwh.dim_producto"
DISTRIBUTORS = "dwh.dim_distribuidor"
DATES = "dwh.dim_fecha"
SALES_FACTS = "dwh.fact_ventas"
STOCK_FACTS = "dwh.fact_stock"
FINANCE = "dm.finanzas"
LOGISTICS = "dm.logistica"
MARKETING = "dm.marketing"

STAR_TABLES = (
    BRANCHES,
    CUSTOMERS,
    PRODUCTS,
    DISTRIBUTORS,
    DATES,
    SALES_FACTS,
    STOCK_FACTS,
)
MART_TABLES = (FINANCE, LOGISTICS, MARKETING)
ALL_TABLES = (*RAW_TABLES, *STAR_TABLES, *MART_TABLES)

STAGES = ("raw", "dimensions", "facts", "marts")

# A table's control total is the sum of whichever of these columns it has.
CONTROL_COLUMNS = ("deuda_vencida", "venta_importe", "stock", "monto_total")


class StageFailed(Exception):
    """Raised when a rebuild stage fails. Downstream stages are not run."""


def rebuild_all(
    zone: LandingZone,
    warehouse: Warehouse,
    period: ReportingPeriod = DEFAULT_PERIOD,
    grain: Grain = Grain.ROW,
    stop_after: str = STAGES[-1],
) -> None:
    """Rebuild all 13 tables from the landing zone, stopping at the first stage that fails.

    At key grain the raw tables also store delivery metadata, used to identify the current rows.
    """
    metadata_columns = list(DELIVERY_COLUMNS) if grain is Grain.KEY else []
    stages = {
        "raw": lambda: refresh_raw(zone, warehouse, keep=metadata_columns),
        "dimensions": lambda: build_dimensions(
            warehouse, *read_raw_tables(warehouse), grain
        ),
        "facts": lambda: build_facts(
            warehouse, *map(warehouse.read, (SALES.table, STOCK.table))
        ),
        "marts": lambda: build_marts(warehouse, period),
    }
    for stage in STAGES[: STAGES.index(stop_after) + 1]:
        log.info("stage %s", stage)
        try:
            stages[stage]()
        except Exception as error:
            raise StageFailed(f"stage {stage} failed: {error}") from error


def build_star(
    warehouse: Warehouse,
    master: DataFrame,
    sales: DataFrame,
    stock: DataFrame,
    grain: Grain = Grain.ROW,
) -> None:
    """Rebuild the five dimension tables and then the two fact tables from the raw tables."""
    build_dimensions(warehouse, master, sales, stock, grain)
    build_facts(warehouse, sales, stock)


def build_dimensions(
    warehouse: Warehouse,
    master: DataFrame,
    sales: DataFrame,
    stock: DataFrame,
    grain: Grain = Grain.ROW,
) -> None:
    """Rebuild the five dimension tables. Key grain requires ``landed_at`` in ``master``."""
    master = with_delivery(master) if grain is Grain.KEY else master
    warehouse.replace_all(
        {
            BRANCHES: lambda: star.dim_branch(master, grain),
            CUSTOMERS: lambda: star.dim_customer(master, grain),
            PRODUCTS: lambda: star.dim_product(stock, grain),
            DISTRIBUTORS: lambda: star.dim_distributor(master),
            DATES: lambda: star.dim_date(sales, stock),
        },
        grain=grain.value,
    )


def build_facts(warehouse: Warehouse, sales: DataFrame, stock: DataFrame) -> None:
    """Rebuild the two fact tables, using the surrogate keys of the stored dimensions.

    Sales are clustered by date, so a mart can skip most data outside its period. Stock is left
    unsorted because shuffling all its duplicated rows costs more than the mart would save.
    """
    dimensions = (BRANCHES, CUSTOMERS, PRODUCTS)
    branches, customers, products = map(warehouse.read, dimensions)
    grains = {_get_stored_grain(warehouse, table) for table in dimensions}
    grain = Grain.ROW if Grain.ROW in grains else Grain.KEY
    warehouse.replace_all(
        {
            SALES_FACTS: lambda: star.fact_sales(
                sales, branches, customers, products, grain
            ),
            STOCK_FACTS: lambda: star.fact_stock(stock, branches),
        },
        built_from=dimensions,
    )


def build_marts(warehouse: Warehouse, period: ReportingPeriod = DEFAULT_PERIOD) -> None:
    """Rebuild the three marts from the stored star schema.

    Surrogate keys change when a dimension is rebuilt, so a partially rebuilt schema is rejected.
    """
    for fact_table in (SALES_FACTS, STOCK_FACTS):
        if newer_sources := warehouse.stale_sources(fact_table):
            raise TableError(
                f"{fact_table} is older than {', '.join(newer_sources)}; build the star again"
            )
    branches, customers, products, distributors, dates, sales, stock = map(
        warehouse.read, STAR_TABLES
    )
    layouts = mart_layouts()
    stock_row_count = stock.where(period.in_days("fecha_cierre")).count()
    layouts[LOGISTICS] = replace(
        layouts[LOGISTICS],
        sort_tasks=estimate_task_count(warehouse.spark, stock_row_count),
    )
    warehouse.replace_all(
        {
            FINANCE: lambda: marts.finance(customers),
            LOGISTICS: lambda: marts.logistics(
                stock, branches, distributors, products, period
            ),
            MARKETING: lambda: marts.marketing(
                sales, customers, distributors, products, dates, period
            ),
        },
        layouts,
        **mart_metadata(period, _get_stored_grain(warehouse, CUSTOMERS)),
    )


def mart_metadata(period: ReportingPeriod, grain: Grain) -> dict[str, str]:
    """Return the metadata stored with a mart to stop a refresh from mixing grains or periods."""
    return {"grain": grain.value, "period": str(period)}


def mart_layouts() -> dict[str, TableLayout]:
    return {
        LOGISTICS: TableLayout(sort_by=marts.LOGISTICS_ORDER),
        MARKETING: marketing_layout(),
    }


def marketing_layout() -> TableLayout:
    """Return a sorted layout partitioned by week, so late sales rewrite only the affected weeks."""
    return TableLayout(slice_by=col("semana_inicio"), sort_by=marts.MARKETING_ORDER)


def control_totals(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` and ``total`` of each table, for reconciliation between runs."""

    def compute_totals(table: str) -> DataFrame:
        df = warehouse.read(table)
        sums = [money_sum(name) for name in CONTROL_COLUMNS if name in df.columns]
        return df.agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            (sums[0] if sums else lit(None).cast(MONEY_TOTAL)).alias("total"),
        )

    return union_all(map(compute_totals, tables))


def _get_stored_grain(warehouse: Warehouse, dimension: str) -> Grain:
    return Grain(warehouse.notes(dimension).get("grain", Grain.ROW))
