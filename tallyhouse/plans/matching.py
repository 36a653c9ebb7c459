"""Entity resolution for customer codes across the distributors' source systems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    md5,
    min_by,
    struct,
    unhex,
    when,
)

from tallyhouse.functions.dates import descending_time_key
from tallyhouse.functions.measures import positive_or_null, money_sum, coalesce_zero
from tallyhouse.functions.text import extract_identifier_digits, matching_key
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import with_columns_computed_once
from tallyhouse.operators.joins import lookup_join, salted_join
from tallyhouse.operators.similarity import find_single_edit_pairs
from tallyhouse.period import ReportingPeriod
from tallyhouse.plans.master import get_current_customers
from tallyhouse.session import checkpoint


def find_similar_names(master: DataFrame) -> DataFrame:
    """Find pairs of customer codes in the same city whose names are within edit distance 1.

    Case, accents, spaces and punctuation are ignored. Matching runs on distinct names, and the
    results are then joined back to customer codes.
    """
    match_keys = {
        "province": matching_key("provincia"),
        "city": matching_key("ciudad"),
        "text": matching_key("nombre_cliente"),
    }
    customer_names = checkpoint(
        with_columns_computed_once(master, match_keys)
        .dropna(subset=["cliente", *match_keys])
        .select("cliente", concat_ws("/", "province", "city").alias("scope"), "text")
        .distinct()
        .withColumn("id", unhex(md5(concat_ws("/", "scope", "text"))))
    )
    distinct_names = customer_names.groupBy("id", "scope", "text").count()
    exact_matches = distinct_names.where(col("count") > 1).select("id", "id", lit(0))
    name_matches = (
        find_single_edit_pairs(distinct_names)
        .withColumn("distance", lit(1))
        .union(exact_matches)
    )
    codes = customer_names.select("id", "cliente")
    pairs = salted_join(
        lookup_join(codes.toDF("a", "one"), name_matches, "a"),
        codes.toDF("b", "other"),
        "b",
    )
    return (
        pairs.where(col("one") != col("other"))
        .groupBy(
            least("one", "other").alias("cliente_a"),
            greatest("one", "other").alias("cliente_b"),
        )
        .agg(F.min("distance").cast("bigint").alias("distance"))
    )


def resolve_identities(master: DataFrame) -> DataFrame:
    """Cluster customer codes into businesses by transitively matching tax IDs and phone numbers.

    ``group_id`` is the minimum code in the cluster. Each code is linked only to the minimum code
    with the same identifier, so a widely shared identifier adds just one edge per code.
    """
    customers = master.where(col("cliente").isNotNull())
    identifier_key = ["kind", "digits"]
    customer_identifiers = (
        customers.unpivot("cliente", ["cuit", "telefono"], "kind", "text")
        .select("cliente", "kind", extract_identifier_digits("text").alias("digits"))
        .dropna()
    )
    shared_identifiers = (
        customer_identifiers.groupBy(identifier_key)
        .agg(F.min("cliente").alias("b"), F.max("cliente").alias("last"))
        .where(col("b") < col("last"))
    )
    edges = lookup_join(
        customer_identifiers, shared_identifiers, identifier_key
    ).select(col("cliente").alias("a"), "b")
    non_root_nodes = connected_components(edges).toDF("cliente", "root")
    members = (
        customers.select("cliente").distinct().join(non_root_nodes, "cliente", "left")
    )
    members = members.select("cliente", coalesce("root", "cliente").alias("group_id"))
    non_root_counts = non_root_nodes.groupBy(col("root").alias("group_id")).count()
    return lookup_join(members, non_root_counts, "group_id", "left").select(
        "cliente", "group_id", (coalesce_zero("count") + 1).alias("group_size")
    )


def build_golden_records(
    codes: DataFrame, master: DataFrame, sales: DataFrame, period: ReportingPeriod
) -> DataFrame:
    """Build one record per ``group_id`` in ``codes``, with contact details, total debt and sales.

    Only each code's current row is used. Each contact field takes the latest valid value.
    """
    name_cols = ("nombre_cliente", "razon_social")
    identifier_cols = ("cuit", "telefono")
    contact_exprs = {name: col(name) for name in name_cols} | {
        n: extract_identifier_digits(n) for n in identifier_cols
    }
    account_cols = ("distribuidor", "deuda_vencida", "fecha_baja", "landed_at")
    sales_by_customer = sales.where(period.in_days("fecha_cierre")).groupBy("cliente")
    precedence = struct(descending_time_key("landed_at"), "cliente")
    return (
        codes.join(
            get_current_customers(master, *contact_exprs, *account_cols), "cliente"
        )
        .join(
            sales_by_customer.agg(money_sum("venta_importe").alias("amount")),
            "cliente",
            "left",
        )
        .groupBy("group_id")
        .agg(
            count("*").alias("codes"),
            count_if(isnull("fecha_baja")).alias("open_codes"),
            count_distinct("distribuidor").alias("distributors"),
            *(
                min_by(name, when(value.isNotNull(), precedence)).alias(name)
                for name, value in contact_exprs.items()
            ),
            coalesce_zero(money_sum(positive_or_null("deuda_vencida"))).alias(
                "overdue_debt"
            ),
            coalesce_zero(money_sum("amount")).alias("period_amount"),
        )
    )
