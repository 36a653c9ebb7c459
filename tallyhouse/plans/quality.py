"""Data quality checks on delivered rows, to run before modelling or report to the distributors."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.dates import timestamp_to_date, days_between, week_start
from tallyhouse.functions.measures import (
    from_cents,
    money_sum,
    coalesce_zero,
    sum_if,
    unit_cents,
)
from tallyhouse.functions.text import normalize_label
from tallyhouse.operators.frames import create_literal_df, union_all
from tallyhouse.operators.joins import lookup_join, materialize_with_join_hint
from tallyhouse.operators.portions import transform_by_key_partition
from tallyhouse.operators.quantiles import exact_percentiles
from tallyhouse.plans.star import (
    BRANCH_ATTRIBUTES,
    CUSTOMER_ATTRIBUTES,
    count_rows_per_code,
)
from tallyhouse.session import materialize
from tallyhouse.sources.feeds import DELIVERY_COLUMNS

# Rows are due on the day after their business date.
DUE_AFTER_DAYS = 1


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each feed column: row, null, exact distinct and most frequent value counts.

    Columns of the same type are unpivoted together, so each is read once and never cast to string.
    """
    histograms, placeholder_rows = [], []
    for table_name, table in tables.items():
        columns_by_type = defaultdict(list)
        for name, sql_type in table.drop(*DELIVERY_COLUMNS).dtypes:
            columns_by_type[sql_type].append(name)
            placeholder_rows.append((table_name, name, True, 0))
        for columns in columns_by_type.values():
            counts = (
                table.unpivot([], columns, "column_name", "value")
                .groupBy("column_name", "value")
                .count()
            )
            histograms.append(
                counts.select(
                    lit(table_name).alias("table_name"),
                    "column_name",
                    isnull("value").alias("is_null"),
                    "count",
                )
            )
    schema = "table_name string, column_name string, is_null boolean, count bigint"
    empty_table_defaults = create_literal_df(
        histograms[0].sparkSession, placeholder_rows, schema
    )
    is_null, count = col("is_null"), col("count")
    return (
        union_all([empty_table_defaults, *histograms])
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            sum_if(is_null, "count").alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            coalesce_zero(F.max(when(~is_null, count))).alias("top_count"),
        )
    )


def key_conflicts(master: DataFrame, sales: DataFrame) -> DataFrame:
    """Find duplicate branch and customer codes in the master and count the sales they fan out."""

    def find_duplicate_keys(key_col: str, attributes: Sequence[str]) -> DataFrame:
        variants = (
            master.where(col(key_col).isNotNull()).groupBy(key_col, *attributes).count()
        )
        duplicates = (
            variants.groupBy(key_col)
            .agg(
                F.sum("count").alias("master_rows"),
                F.count("*").alias("variants"),
                count_distinct("distribuidor").alias("distributors"),
            )
            .where(col("master_rows") > 1)
        )
        return duplicates.join(
            count_rows_per_code(sales, key_col, "sales_rows"), key_col, "left"
        ).select(
            lit(key_col).alias("key_column"),
            col(key_col).alias("code"),
            "master_rows",
            "variants",
            "distributors",
            coalesce_zero("sales_rows").alias("sales_rows"),
        )

    branch_conflicts = find_duplicate_keys("sucursal", BRANCH_ATTRIBUTES)
    return branch_conflicts.union(find_duplicate_keys("cliente", CUSTOMER_ATTRIBUTES))


def orphan_keys(master: DataFrame, sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Find sales and stock codes with no dimension match. A column's nulls count as one code."""

    def find_orphans(
        table_name: str, df: DataFrame, key_col: str, dim_df: DataFrame
    ) -> DataFrame:
        # Avoid an anti join: Spark would push it below the aggregation and run it on every row.
        fact_keys = df.select(key_col, "fecha_cierre", lit(False).alias("is_entry"))
        dim_keys = dim_df.select(key_col, lit(True).alias("is_entry")).dropna()
        all_keys = fact_keys.unionByName(dim_keys, allowMissingColumns=True)
        key_stats = all_keys.groupBy(key_col).agg(
            bool_or("is_entry").alias("is_known"),
            F.count("*").alias("row_count"),
            F.min("fecha_cierre").alias("first_date"),
            F.max("fecha_cierre").alias("last_date"),
        )
        return key_stats.where(~col("is_known")).select(
            lit(f"{table_name}.{key_col}").alias("source_column"),
            col(key_col).cast("string").alias("code"),
            "row_count",
            "first_date",
            "last_date",
        )

    return union_all(
        [
            find_orphans("ventas", sales, "sucursal", master),
            find_orphans("ventas", sales, "cliente", master),
            find_orphans("ventas", sales, "sku", stock),
            find_orphans("stock_periodo", stock, "sucursal", master),
            find_orphans("stock_periodo", stock, "distribuidor", master),
        ]
    )


def code_aliases(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Find unknown sales SKUs that match a stocked SKU after normalizing case, accents and spaces.

    The marts drop these sales. ``suggested_sku`` is the minimum of the stocked ``candidates``.
    """
    normalized_sku = normalize_label("sku").alias("spelling")
    stocked_skus = stock.select("sku").distinct()
    suggestions = stocked_skus.groupBy(normalized_sku).agg(
        F.min("sku").alias("suggested_sku"), F.count("*").alias("candidates")
    )
    sku_sales = sales.groupBy("sku").agg(
        F.count("*").alias("sales_rows"), money_sum("venta_importe").alias("amount")
    )
    # Avoid an anti join: Spark would push it below the aggregation and run it on every sales row.
    sku_sales = sku_sales.join(
        stocked_skus.withColumn("is_stocked", lit(True)), "sku", "left"
    )
    unmatched = (
        sku_sales.where(isnull("is_stocked"))
        .drop("is_stocked")
        .select("*", normalized_sku)
    )
    return lookup_join(unmatched, suggestions, "spelling").drop("spelling")


def description_conflicts(stock: DataFrame) -> DataFrame:
    """List the conflicting descriptions of each SKU, with their date ranges and row counts.

    At row grain the marketing mart counts such a SKU's sales ``descriptions`` squared times.
    """
    variants = stock.groupBy("sku", "producto", "unidad").agg(
        F.count("*").alias("stock_rows"),
        F.min("fecha_cierre").alias("first_date"),
        F.max("fecha_cierre").alias("last_date"),
    )
    conflicts = count_rows_per_code(variants, "sku", "descriptions").where(
        col("descriptions") > 1
    )
    return lookup_join(variants, conflicts, "sku")


def drop_resent_rows(df: DataFrame) -> DataFrame:
    """Drop rows that duplicate a row from an earlier delivery by the same sender."""
    return mark_resent_rows(df).where(~col("is_resent")).select(df.columns)


def mark_resent_rows(df: DataFrame) -> DataFrame:
    """Add ``is_resent``: whether the row duplicates one from the sender's earlier deliveries.

    The feeds have no line id, so identical rows within one delivery are treated as separate lines.
    Duplicates are found with a single-shuffle window, except for hot keys, which use a join.
    """
    dedup_cols = df.drop("landed_at").columns
    time_aggs = {"_first": F.min("landed_at"), "_last": F.max("landed_at")}

    def add_bounds_via_window(subset: DataFrame) -> DataFrame:
        window = Window.partitionBy(*dedup_cols)
        return subset.withColumns(
            {name: agg.over(window) for name, agg in time_aggs.items()}
        )

    def add_bounds_via_join(hot_key_df: DataFrame) -> DataFrame:
        keyed = hot_key_df.withColumn("_line", struct(*dedup_cols))
        bounds = keyed.groupBy("_line").agg(
            *(agg.alias(name) for name, agg in time_aggs.items())
        )
        return lookup_join(keyed, materialize(bounds), "_line").drop("_line")

    in_multiple_deliveries = coalesce(col("_first") < col("_last"), lit(False))
    is_resent = in_multiple_deliveries & (col("landed_at") > col("_first"))
    with_bounds = transform_by_key_partition(
        df, dedup_cols, add_bounds_via_window, add_bounds_via_join
    )
    return with_bounds.select(*df.columns, is_resent.alias("is_resent"))


def late_arrivals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize the delay in days from business date to landing date, per table and sender.

    The percentiles are exact, computed from a histogram with one row per delay value.
    """
    delay = days_between("fecha_cierre", timestamp_to_date("landed_at")).alias("delay")
    histogram = union_all(
        table.groupBy(lit(name).alias("table_name"), "sender", delay).count()
        for name, table in tables.items()
    )
    delay, count = col("delay"), col("count")
    sender_window = Window.partitionBy("table_name", "sender")
    dated_count = F.sum(when(delay.isNotNull(), count))
    cumulative_pct = expr("running * 100 DIV nullif(total, 0)")
    return (
        histogram.withColumn("running", dated_count.over(sender_window.orderBy(delay)))
        .withColumn("total", dated_count.over(sender_window))
        .groupBy("table_name", "sender")
        .agg(
            F.sum(count).alias("row_count"),
            sum_if(delay.isNull(), "count").alias("undated_rows"),
            sum_if(delay < 0, "count").alias("early_rows"),
            sum_if(delay > DUE_AFTER_DAYS, "count").alias("late_rows"),
            *(
                F.min(when(cumulative_pct >= p, delay)).alias(f"p{p}_delay")
                for p in (50, 95, 99)
            ),
            F.max(delay).alias("max_delay"),
        )
    )


def sales_outside_customer_lifetime(master: DataFrame, sales: DataFrame) -> DataFrame:
    """Summarize each customer's sales before its earliest sign-up or after its latest closure."""
    lifetimes = master.groupBy("cliente").agg(
        F.min("fecha_alta").alias("before_signup"),
        F.max("fecha_baja").alias("after_closure"),
    )
    day = col("fecha_cierre")
    signup = col("before_signup")
    closure = col("after_closure")
    violations = {
        "before_signup": when(day < signup, signup),
        "after_closure": when(day > closure, closure),
    }
    return (
        lookup_join(sales, lifetimes, "cliente")
        .withColumns(violations)
        .unpivot(
            ["cliente", day, "venta_importe"], list(violations), "issue", "limit_date"
        )
        .where(col("limit_date").isNotNull())
        .groupBy("cliente", "issue", "limit_date")
        .agg(
            F.count("*").alias("sales_rows"),
            money_sum("venta_importe").alias("amount"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
        )
    )


def filter_priced_lines(sales: DataFrame) -> DataFrame:
    """Keep sales with a SKU that are neither returns nor free, adding unit price as ``cents``."""
    lines = sales.where(col("sku").isNotNull() & _is_priced())
    return lines.withColumn("cents", unit_cents("venta_importe", "venta_unidades"))


def median_prices(lines: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return each group's priced line count (``size``) and exact ``median`` price in cents."""
    medians = exact_percentiles(lines, group_by, "cents")
    return materialize(
        medians.select(*group_by, "size", col("percentile").alias("median"))
    )


def unit_price_outliers(sales: DataFrame) -> DataFrame:
    """Return the lines flagged by :func:`mark_price_outliers`, with unit and median prices."""
    return (
        mark_price_outliers(sales)
        .where("is_outlier")
        .select(
            "fecha_cierre",
            "sucursal",
            "cliente",
            "sku",
            "venta_unidades",
            "venta_importe",
            from_cents(col("cents")).alias("unit_price"),
            from_cents(col("median")).alias("median_price"),
        )
    )


def mark_price_outliers(
    sales: DataFrame, key_col: str = "sku", factor: int = 5, min_lines: int = 5
) -> DataFrame:
    """Add ``is_outlier``: a price over ``factor`` times above or below the key's weekly median.

    Unpriced lines and (key, week) groups with fewer than ``min_lines`` are never flagged.
    ``median`` is populated only for groups that contain an outlier, which are usually few.
    """
    keys = [key_col, "week"]
    cents = when(_is_priced(), unit_cents("venta_importe", "venta_unidades"))
    lines = sales.withColumns({"week": week_start("fecha_cierre"), "cents": cents})
    medians = median_prices(lines.dropna(subset=keys), keys).where(
        col("size") >= min_lines
    )
    bounds = lines.groupBy(keys).agg(
        F.min("cents").alias("low"), F.max("cents").alias("high")
    )

    def is_outlier(price_col: str) -> Column:
        median = col("median")
        return (col(price_col) > median * factor) | (col(price_col) * factor < median)

    outlier_groups = medians.join(bounds, keys).where(
        is_outlier("low") | is_outlier("high")
    )
    joined = lookup_join(
        lines,
        materialize_with_join_hint(outlier_groups.drop("low", "high")),
        keys,
        "left",
    )
    return joined.withColumn("is_outlier", coalesce(is_outlier("cents"), lit(False)))


def _is_priced() -> Column:
    return (col("venta_unidades") > 0) & (col("venta_importe") > 0)
