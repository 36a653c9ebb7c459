"""Detect overlaps between distributor territories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.geo import distance_km, valid_position
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import top_n_per_group
from tallyhouse.operators.proximity import join_within_radius
from tallyhouse.session import checkpoint

# A site is a (branch, distributor) pair. It may be reported at several positions.
SITE_KEY = ["sucursal", "distribuidor"]

# A site group is all sites of one distributor that share a position and a main position.
_SITE_GROUP_KEY = ["their_distribuidor", "their_position", "their_main"]


def overlapping_sites(master: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Find sites near another distributor's branches, with the neighbour count and the nearest one.

    Many sites can share a position, such as a town centre used as the default for unknown
    addresses. They are pre-aggregated into groups with a site count to avoid a pairwise join. To
    avoid double counting a site with several positions, the one shared by the most sites is its
    main position. Neighbours whose main positions are within the radius are counted per group; only
    those that match solely through other positions are enumerated and deduplicated.
    """
    points = checkpoint(_site_positions(master))
    members = points.select("distribuidor", "position", "main", "sucursal").toDF(
        *_SITE_GROUP_KEY, "member"
    )
    groups = checkpoint(_summarize_site_groups(members))
    distributor_cols = ("distribuidor", "their_distribuidor")
    pairs = join_within_radius(
        points, groups, "position", "their_position", radius_km, distributor_cols
    )
    main_in_radius = distance_km(col("main"), col("their_main")) <= radius_km
    counts = checkpoint(_count_neighbours_by_group(pairs, main_in_radius))
    secondary_pairs = counts.where(col("unsure").isNotNull()).select(
        *SITE_KEY, "unsure.*"
    )
    corrections = [
        (_same_branch_sites(points, members).where(main_in_radius), -1),
        (_list_neighbours(secondary_pairs, members), 1),
    ]
    deltas = union_all(
        df.select(*SITE_KEY, lit(delta).alias("neighbours"))
        for df, delta in corrections
    )
    return (
        counts.unionByName(deltas, allowMissingColumns=True)
        .groupBy(SITE_KEY)
        .agg(F.sum("neighbours").alias("neighbours"), F.min("nearest").alias("nearest"))
        .where(col("neighbours") > 0)
        .select(
            *SITE_KEY,
            "neighbours",
            "nearest.other_sucursal",
            "nearest.other_distribuidor",
            "nearest.distance_km",
        )
    )


def _count_neighbours_by_group(pairs: DataFrame, main_in_radius: Column) -> DataFrame:
    """Aggregate pairs, as they are produced, to each site's neighbour count and nearest neighbour.

    A group's sites are counted only when both sides are at their main positions. Groups that match
    solely through other positions keep a separate row, with the group key in ``unsure``.
    """
    both_at_main = expr("position = main AND their_position = their_main")
    other_branch = get(array_remove("least_two", col("sucursal")), 0)
    nearest = struct(
        "distance_km",
        other_branch.alias("other_sucursal"),
        col("their_distribuidor").alias("other_distribuidor"),
    )
    return pairs.groupBy(
        *SITE_KEY, when(~main_in_radius, struct(*_SITE_GROUP_KEY)).alias("unsure")
    ).agg(
        F.sum(when(both_at_main, col("heads"))).alias("neighbours"),
        F.min(when(other_branch.isNotNull(), nearest)).alias("nearest"),
    )


def _same_branch_sites(points: DataFrame, members: DataFrame) -> DataFrame:
    """Pair sites of the same branch, which are included in group counts but are not neighbours.

    A branch has at most one site per distributor, so this join stays small.
    """
    same_branch = expr("sucursal = member AND distribuidor != their_distribuidor")
    members_at_main = members.where("their_position = their_main")
    return points.where("position = main").join(members_at_main, same_branch)


def _list_neighbours(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each site's nearby groups into distinct neighbour sites, excluding its own branch."""
    return (
        lookup_join(pairs, members, _SITE_GROUP_KEY)
        .where(col("member") != col("sucursal"))
        .select(*SITE_KEY, "member", "their_distribuidor")
        .distinct()
    )


def _site_positions(master: DataFrame) -> DataFrame:
    """Return one row per site and distinct ``position``, with the site's ``main`` position."""
    position = valid_position("coordenada_latitud", "coordenada_longitud").alias(
        "position"
    )
    points = master.select(*SITE_KEY, position).dropna().distinct()
    main_positions = (
        lookup_join(points, points.groupBy("position").count(), "position")
        .groupBy(SITE_KEY)
        .agg(max_by("position", struct("count", "position")).alias("main"))
    )
    return lookup_join(points, main_positions, SITE_KEY)


def _summarize_site_groups(members: DataFrame) -> DataFrame:
    """Return each group's site count (``heads``) and two lowest branch codes.

    Two codes are kept because one may belong to the site whose neighbours are being searched.
    """
    site_counts = members.groupBy(_SITE_GROUP_KEY).agg(count("*").alias("heads"))
    lowest_codes = top_n_per_group(members, _SITE_GROUP_KEY, ["member"], 2).groupBy(
        _SITE_GROUP_KEY
    )
    return site_counts.join(
        lowest_codes.agg(sort_array(collect_list("member")).alias("least_two")),
        _SITE_GROUP_KEY,
    )
