"""The star schema: five dimensions and two fact tables.

Codes are global natural keys. Branch and customer codes match regardless of which distributor sent
them, and null codes never match.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
)

from tallyhouse.functions.dates import iso_week, week_start
from tallyhouse.functions.measures import coalesce_one
from tallyhouse.operators.joins import (
    LOCAL_COPIES,
    build_multi_lookup,
    lookup_join,
    range_partitioned_lookup,
    materialize_with_join_hint,
    fanout_join,
    replicate_rows,
)
from tallyhouse.operators.ordering import (
    RangePartitioning,
    add_row_numbers_in_ranges,
    add_row_numbers,
    add_group_offsets,
    add_group_offsets_in_ranges,
    top_n_per_group,
    plan_key_ranges,
)
from tallyhouse.operators.picking import first_non_null
from tallyhouse.plans.master import get_current_rows
from tallyhouse.session import run_concurrently

BRANCH_ATTRIBUTES = (
    "provincia",
    "ciudad",
    "tipo_negocio",
    "distribuidor",
    "coordenada_latitud",
    "coordenada_longitud",
)
CUSTOMER_ATTRIBUTES = (
    "nombre_cliente",
    "razon_social",
    "cuit",
    "telefono",
    "provincia",
    "ciudad",
    "dia_visita",
    "fecha_alta",
    "fecha_baja",
    "deuda_vencida",
    "distribuidor",
)
SALE_DETAIL_COLUMNS = ("condicion_venta", "venta_unidades", "venta_importe")

# Range-partition by customer rather than date, so each partition needs few customers and branches.
_CUSTOMER_SORT_KEY = ("cliente", "fecha_cierre", "sku")

# Fan-out strategies: explode in place, repartition, or repartition and look up the distributor.
_LOCAL, _SPREAD, _SHARED = range(3)


class Grain(Enum):
    """The grain of the branch, customer and product dimensions.

    ``ROW`` keeps every master row and every product description. Duplicate codes then fan out the
    matching fact rows and inflate the marts' totals. ``KEY`` deduplicates to one row per code, so
    fact rows map one-to-one to feed rows.
    """

    ROW = "row"
    KEY = "key"


def dim_branch(master: DataFrame, grain: Grain = Grain.ROW) -> DataFrame:
    """Build the branch dimension, numbering ``sucursal_id`` from 1 by code, then attributes."""
    return _build_dimension(master, "sucursal", BRANCH_ATTRIBUTES, grain)


def dim_customer(master: DataFrame, grain: Grain = Grain.ROW) -> DataFrame:
    """Build the customer dimension, numbering ``cliente_id`` from 1 by code, then attributes."""
    return _build_dimension(master, "cliente", CUSTOMER_ATTRIBUTES, grain)


def dim_product(stock: DataFrame, grain: Grain = Grain.ROW) -> DataFrame:
    """Build the product dimension from the stock feed, the only source of product names.

    At key grain, keep the first row per SKU ordered by name and unit, nulls last.
    """
    descriptions = stock.select("producto", "sku", "unidad").distinct()
    if grain is Grain.ROW:
        return descriptions
    with_sku = descriptions.where(col("sku").isNotNull())
    order_by = [asc_nulls_last("producto"), asc_nulls_last("unidad")]
    return top_n_per_group(with_sku, ["sku"], order_by, 1).drop("rank_no")


def dim_distributor(master: DataFrame) -> DataFrame:
    """Build the distributor dimension with the dashboard filter columns.

    Each distributor gets the first non-null province and city of its branches, by branch code.
    """
    order_by = ["sucursal", "provincia", "ciudad"]
    locations = master.groupBy("distribuidor").agg(
        first_non_null("provincia", order_by).alias("provincia"),
        first_non_null("ciudad", order_by).alias("ciudad"),
    )
    return with_filter_columns(locations)


def dim_date(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Build the date dimension with ISO week and week start (Monday). Gaps are not filled."""
    return business_dates(sales, stock).withColumns(
        {
            "semana": iso_week("fecha_cierre"),
            "semana_inicio": week_start("fecha_cierre"),
        }
    )


def fact_sales(
    sales: DataFrame,
    branches: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    grain: Grain = Grain.ROW,
) -> DataFrame:
    """Build the sales fact with dimension ids, numbered by date, customer code and product code.

    Lines with an unmatched code are kept with a null id, and products that were never stocked get a
    null ``sku``. The distributor comes from the customer dimension.

    Duplicate codes fan out a line, but sorting happens before the fan-out. A code's surrogate keys
    are consecutive, so each copy's ids can be derived from its line's offset. Within one date,
    customer, product and branch, rows are ordered by branch id, customer id and then line.

    The lines are shuffled once, unless a single customer, date and product would fill a task.
    ``grain`` must match the dimensions. At key grain there is no fan-out.
    """
    lines = sales.select(
        "fecha_cierre", "sucursal", "cliente", "sku", *SALE_DETAIL_COLUMNS
    )
    ranges = plan_key_ranges(lines, _CUSTOMER_SORT_KEY)
    if ranges and grain is Grain.KEY:
        return _build_fact_rows_without_fanout(ranges, branches, customers, products)

    least, greatest = (agg_fn(struct("distribuidor")) for agg_fn in (F.min, F.max))
    distributor_aggs = least.distribuidor.alias("distribuidor"), (
        least != greatest
    ).alias("is_shared")
    customer_ids = _id_ranges(customers, "cliente", "customers", *distributor_aggs)
    group_by = ["fecha_cierre", "cliente", "sku", "sucursal_id"]
    fanout_cols = ["branches", "customers", "products"]
    fanout = expr(" * ".join(fanout_cols))
    dimensions = {
        "sucursal": _id_ranges(branches, "sucursal", "branches"),
        "cliente": customer_ids,
        "sku": count_rows_per_code(products, "sku", "products"),
    }

    def add_fanout_columns(df: DataFrame) -> DataFrame:
        counts = {name: coalesce_one(name) for name in fanout_cols}
        df = df.withColumns({"is_stocked": col("products").isNotNull(), **counts})
        strategy = when(col("is_shared"), _SHARED).when(fanout > LOCAL_COPIES, _SPREAD)
        return df.withColumn("route", strategy.otherwise(_LOCAL)).drop(
            "sucursal", "is_shared"
        )

    def compute_offsets() -> DataFrame:
        if ranges:
            joined = add_fanout_columns(range_partitioned_lookup(ranges, dimensions))
            return add_group_offsets_in_ranges(
                joined, group_by, SALE_DETAIL_COLUMNS, fanout, ["route"]
            )
        add_ids = build_multi_lookup(sales, dimensions)
        return add_group_offsets(
            lines,
            group_by,
            SALE_DETAIL_COLUMNS,
            fanout,
            lambda df: add_fanout_columns(add_ids(df)),
            ["route"],
        )

    def replicate_to_fact_rows(df: DataFrame) -> DataFrame:
        return _build_fact_rows(replicate_rows(df, fanout, "copy", "weight_before"))

    # Only customer codes shared by several distributors need a distributor lookup after fan-out.
    shared_customers = customers.join(
        customer_ids.where("is_shared"), "cliente", "semi"
    )
    steps = [
        compute_offsets,
        lambda: materialize_with_join_hint(
            shared_customers.select("cliente_id", "distribuidor")
        ),
    ]
    with_offsets, distributors = run_concurrently(sales.sparkSession, steps)
    local, spread, shared = (
        with_offsets.where(col("route") == n) for n in (_LOCAL, _SPREAD, _SHARED)
    )
    copy_index = explode(sequence(lit(0), fanout - 1))
    return (
        _build_fact_rows(local.withColumn("copy", copy_index))
        .union(replicate_to_fact_rows(spread))
        .union(
            lookup_join(
                replicate_to_fact_rows(shared).drop("distribuidor"),
                distributors,
                "cliente_id",
                "left",
            )
        )
    )


def fact_stock(stock: DataFrame, branches: DataFrame) -> DataFrame:
    """Build the stock fact from stock levels. ``sucursal_id`` is null for unmatched branches."""
    levels = stock.select("sucursal", "fecha_cierre", "sku", "stock", "distribuidor")
    stock_branches = stock.select("sucursal").distinct()
    branch_ids = branches.select("sucursal", "sucursal_id").join(
        stock_branches, "sucursal", "semi"
    )
    levels = fanout_join(levels, branch_ids, "sucursal", "left")
    return levels.select("sucursal_id", "fecha_cierre", "sku", "stock", "distribuidor")


def business_dates(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Return the distinct ``fecha_cierre`` values across sales and stock."""
    return sales.select("fecha_cierre").union(stock.select("fecha_cierre")).distinct()


def with_filter_columns(rows: DataFrame) -> DataFrame:
    """Copy distributor and province into the filter columns shared by all dashboards."""
    return rows.withColumns(
        {
            "filtro_distribuidor": col("distribuidor"),
            "filtro_provincia": col("provincia"),
        }
    )


def count_rows_per_code(dimension: DataFrame, key_col: str, name: str) -> DataFrame:
    """Count the rows per code, which is the fan-out of a join on ``key_col``."""
    return dimension.groupBy(key_col).agg(count("*").alias(name))


def _id_ranges(
    dimension: DataFrame, key_col: str, name: str, *extra_aggs: Column
) -> DataFrame:
    """Return each code's first surrogate key, and its number of surrogate keys as ``name``."""
    first_id = F.min(f"{key_col}_id").alias(f"{key_col}_id")
    return dimension.groupBy(key_col).agg(first_id, count("*").alias(name), *extra_aggs)


def _build_fact_rows(replicated: DataFrame) -> DataFrame:
    """Build a fact row per ``copy`` of a line. ``pair`` indexes its branch-customer combination."""
    return replicated.withColumn("pair", expr("copy DIV products")).selectExpr(
        """weight_before - group_index * branches * customers * products
            + (pair * group_size + group_index) * products + copy % products + 1 AS venta_id""",
        "sucursal_id + pair DIV customers AS sucursal_id",
        "cliente_id + pair % customers AS cliente_id",
        "fecha_cierre",
        "IF(is_stocked, sku, NULL) AS sku",
        *SALE_DETAIL_COLUMNS,
        "distribuidor",
    )


def _build_fact_rows_without_fanout(
    ranges: RangePartitioning,
    branches: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Build one fact row per line. Within a date, ranges are ordered by customer and product."""
    dimensions = {
        "sucursal": branches.select("sucursal", "sucursal_id"),
        "cliente": customers.select("cliente", "cliente_id", "distribuidor"),
        "sku": products.select("sku", lit(True).alias("is_stocked")),
    }
    lines = range_partitioned_lookup(ranges, dimensions)
    order_by = ["cliente", "sku", "sucursal_id", *SALE_DETAIL_COLUMNS]
    return add_row_numbers_in_ranges(
        ranges, lines, "fecha_cierre", order_by, "venta_id"
    ).selectExpr(
        "venta_id",
        "sucursal_id",
        "cliente_id",
        "fecha_cierre",
        "IF(is_stocked, sku, NULL) AS sku",
        *SALE_DETAIL_COLUMNS,
        "distribuidor",
    )


def _build_dimension(
    master: DataFrame, key_col: str, description: Sequence[str], grain: Grain
) -> DataFrame:
    if grain is Grain.KEY:
        master = get_current_rows(
            master.where(col(key_col).isNotNull()), [key_col], description
        )
    columns = [key_col, *description]
    return add_row_numbers(master.select(columns), columns, f"{key_col}_id")
