"""Connected components of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to its ``root``, its component's smallest node.

    Roots themselves are omitted. This is the alternating star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). It needs about log(n) iterations even for
    a chain, never adds edges, and uses only min aggregates and joins, so no node's neighbours are
    collected in one task. Every iteration is materialized: a checkpoint would propagate the plan's
    size estimate, which grows with each join until planning takes longer than execution.
    """
    links = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    links = materialize(links.where(col("node") != col("root")).distinct())
    while not _has_converged(links):
        links = materialize(_small_star(_large_star(links)))
    return links


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's smaller endpoint with that endpoint's smallest lower neighbour, if any."""
    min_neighbours = links.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = lookup_join(links, min_neighbours, "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all its lower neighbours to the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("least"))
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = lookup_join(links, min_neighbours, "node")
    return joined.select(node.alias("node"), col("least").alias("root")).distinct()


def _has_converged(links: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one link."""
    endpoints = links.unpivot([], ["node", "root"], "end", "value").groupBy("value")
    is_unresolved = (count("*") > 1) & bool_or(col("end") == "node")
    return (
        endpoints.agg(is_unresolved.alias("is_tangled")).where("is_tangled").isEmpty()
    )
