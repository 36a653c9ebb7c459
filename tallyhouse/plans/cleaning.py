"""Validation and cleaning of sales lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from tallyhouse.functions.dates import timestamp_to_date, days_between
from tallyhouse.operators.joins import build_multi_lookup
from tallyhouse.plans import quality
from tallyhouse.session import COMPACT_PARQUET_OPTIONS, materialize

CLEAN = "clean"
OUTCOMES = (
    "resent",
    "bad_date",
    "unknown_customer",
    "unknown_sku",
    "no_measure",
    "price_outlier",
    CLEAN,
)


def validate_sales(
    master: DataFrame, sales: DataFrame, stock: DataFrame, max_delay_days: int = 180
) -> DataFrame:
    """Return one row per sales line, with its corrected ``clean_sku`` and validation ``outcome``.

    A misspelled SKU is corrected if exactly one stocked SKU matches it. The outcome is the first
    failed check among ``resent``, ``bad_date``, ``unknown_customer``, ``unknown_sku``,
    ``no_measure`` and ``price_outlier``, or ``clean`` if all pass. Reference prices are computed
    only from lines that pass the other checks.
    """
    stocked_skus = materialize(stock.select("sku").distinct())
    aliases = quality.code_aliases(sales, stocked_skus).where(col("candidates") == 1)
    sku_lookup = stocked_skus.withColumn("clean_sku", col("sku"))
    sku_lookup = sku_lookup.union(aliases.select("sku", "suggested_sku"))
    customers = master.select("cliente", lit(True).alias("is_known")).distinct()
    # Customers missing from the master are usually few enough to broadcast, unlike the known ones.
    buyers = sales.select("cliente").distinct().join(customers, "cliente", "left")
    customer_flags = buyers.select("cliente", isnull("is_known").alias("is_stranger"))
    apply_lookups = build_multi_lookup(
        sales, {"sku": sku_lookup, "cliente": customer_flags.where("is_stranger")}
    )
    lines = apply_lookups(quality.mark_resent_rows(sales))
    delay = days_between("fecha_cierre", timestamp_to_date("landed_at"))
    failure_reason = (
        when(col("is_resent"), "resent")
        .when(delay.isNull() | ~delay.between(0, max_delay_days), "bad_date")
        .when(isnull("cliente") | col("is_stranger"), "unknown_customer")
        .when(isnull("clean_sku"), "unknown_sku")
        .when(isnull("venta_unidades") | isnull("venta_importe"), "no_measure")
    )
    lines = lines.select(*sales.columns, "clean_sku", failure_reason.alias("fault"))
    lines = materialize(lines, **COMPACT_PARQUET_OPTIONS)
    lines = lines.withColumn("sound_sku", when(isnull("fault"), col("clean_sku")))
    outcome = coalesce("fault", when(col("is_outlier"), "price_outlier"), lit(CLEAN))
    flagged_lines = quality.mark_price_outliers(lines, "sound_sku")
    return flagged_lines.select(*sales.columns, "clean_sku", outcome.alias("outcome"))
