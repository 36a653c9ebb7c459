"""Frequent itemsets up to a given size."""

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    size,
    sort_array,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import checkpoint


def frequent_itemsets(
    basket_items: DataFrame, min_percent: int, max_size: int
) -> DataFrame:
    """Find itemsets of size 2 to ``max_size`` in at least ``min_percent`` of baskets (minimum two).

    ``basket_items`` has the columns ``basket`` and ``item``. The result has the sorted ``items``,
    the exact number of ``baskets`` and the itemset's ``lift`` over independent items.

    A subset of a basket is a subsequence of its sorted items, so MLlib's PrefixSpan can mine them.
    FP-growth has no size limit and would enumerate all 2^n subsets of n co-occurring items. Only
    frequent items are collected into baskets, and their number is at most 100 / ``min_percent``
    times the mean basket size.
    """
    basket_items = checkpoint(basket_items.distinct())
    num_baskets = max(basket_items.select("basket").distinct().count(), 2)
    min_count = max(-(-num_baskets * min_percent // 100), 2)
    frequent_items = (
        basket_items.groupBy("item").count().where(col("count") >= min_count)
    )
    baskets = (
        lookup_join(basket_items, frequent_items, "item", "left_semi")
        .groupBy("basket")
        .agg(sort_array(collect_list(array("item"))).alias("sequence"))
        .where(size("sequence") > 1)
    )
    baskets = checkpoint(baskets.select("sequence"))
    # Subtract 0.5 because PrefixSpan rounds up when it converts minSupport to a count.
    min_support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    prefix_span = PrefixSpan(minSupport=min_support, maxPatternLength=max_size)
    itemsets = (
        prefix_span.findFrequentSequentialPatterns(baskets)
        .select(flatten("sequence").alias("items"), col("freq").alias("baskets"))
        .where((size("items") > 1) & (col("baskets") >= min_count))
    )
    item_supports = sort_array(collect_list(col("count") / num_baskets))
    expected_count = aggregate(
        item_supports, lit(float(num_baskets)), lambda acc, x: acc * x
    )
    return (
        lookup_join(
            itemsets.withColumn("item", explode("items")), frequent_items, "item"
        )
        .groupBy("items", "baskets")
        .agg((col("baskets") / expected_count).alias("lift"))
    )
