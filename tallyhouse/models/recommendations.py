"""Product recommendations for each customer."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    min_by,
    sequence,
    struct,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import (
    add_row_numbers,
    add_running_totals,
    top_n_per_group,
)
from tallyhouse.period import DEFAULT_PERIOD
from tallyhouse.plans.customers import filter_purchases
from tallyhouse.session import checkpoint

# Scores are smoothed with a prior of this many average customers, which stabilises small groups.
PRIOR_CUSTOMERS = 50


def recommend_products(
    sales: DataFrame, as_of: date = DEFAULT_PERIOD.last_day, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products that each customer had not bought by ``as_of``.

    Customers are grouped into peers by ``staple``, the product they buy on the most days. A
    product's ``score`` is the smoothed share of peers who buy it.

    The result is the exact top N over all candidates, without a customer-product cross join. Peers
    share one ranking, and a customer who has bought k products only needs its first k + ``top_n``
    entries. The cost therefore scales only with the number of purchases.
    """
    purchases = checkpoint(
        filter_purchases(sales)
        .where(col("sku").isNotNull() & (col("fecha_cierre") <= as_of))
        .groupBy("cliente", "sku")
        .agg(count_distinct("fecha_cierre").alias("days"))
    )
    products = purchases.groupBy("sku").agg(count("*").alias("buyers"))
    products = add_row_numbers(products, [desc("buyers"), "sku"], "place")
    customers = checkpoint(
        lookup_join(purchases, products, "sku")
        .groupBy("cliente")
        .agg(
            min_by("place", struct(-col("days"), "place")).alias("staple"),
            (count("*") + top_n).alias("depth"),
        )
    )
    rankings = _rank_peer_products(purchases, products, customers)
    candidates = lookup_join(_explode_ranks(customers), rankings, ["staple", "place"])
    unpurchased = candidates.join(purchases, ["cliente", "sku"], "left_anti")
    recommendations = top_n_per_group(unpurchased, ["cliente"], ["place"], top_n)
    return recommendations.select("cliente", "rank_no", "sku", "score")


def _rank_peer_products(
    purchases: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute product ``score`` and rank (``place``) per peer group, to the depth its peers need.

    Products that no peer buys rank by overall popularity, so only the most popular are needed.
    """
    groups = customers.groupBy("staple").agg(
        count("*").alias("peers"), F.max("depth").alias("depth")
    )
    peer_purchases = lookup_join(purchases, customers, "cliente").select(
        "staple", "sku", lit(1).alias("buying")
    )
    popular = lookup_join(_explode_ranks(groups), products, "place").select(
        "staple", "sku", lit(0)
    )
    counts = (
        peer_purchases.union(popular)
        .groupBy("staple", "sku")
        .agg(F.sum("buying").alias("buying"))
    )
    prior = col("buyers") * PRIOR_CUSTOMERS / customers.count()
    score = (col("buying") + prior) / (col("peers") + PRIOR_CUSTOMERS)
    scored = lookup_join(lookup_join(counts, products, "sku"), groups, "staple")
    scored = scored.select("staple", "sku", score.alias("score"))
    ranked = add_running_totals(
        scored, [desc("score"), "sku"], {"rows": lit(1)}, ["staple"]
    )
    return ranked.select(*scored.columns, col("running_rows").alias("place"))


def _explode_ranks(df: DataFrame) -> DataFrame:
    return df.withColumn("place", explode(sequence(lit(1), "depth")))
