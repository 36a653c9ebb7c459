"""Near-duplicate clustering with MinHash LSH, without materializing all pairs in a cluster.

1. Sketch every document. Documents with identical shingle sets are linked to the one with the
   minimum id, which alone proceeds. It is keyed by *node*, a hash of its id and text, so texts that
   share an id are processed independently. Edges connect ids, so a node collision creates no edge.
2. Bucket the nodes by LSH band. A bucket's *pivot* is the minimum node that shares any bucket with
   the bucket's own minimum node. All buckets with one pivot form its *neighbourhood*, so every
   candidate pair is in one, and a text is shuffled to one or two of them instead of once per band.
3. Split each neighbourhood into small blocks and replicate its *centre* to each: the member with
   the largest buckets, which for edited copies is the original. A task matches a block by signature
   and exact similarity and emits only a spanning forest. Alternating large-star and small-star
   passes merge the forests. This resolves most neighbourhoods, and the bulk of the largest ones.
4. In neighbourhoods with several blocks, compare the *outliers* (``stray``) outside the largest
   component with all members, in tiles of bounded size. This covers all remaining candidate pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import to_list_array, sizes_to_offsets
from tallyhouse.llm.frames import (
    join_findings,
    map_texts,
    quoted_col,
    build_output_schema,
    clean_text_col,
    unique_column_name,
)
from tallyhouse.llm.minhash import MinHash, set_digest
from tallyhouse.llm.ranges import get_shuffle_partitions
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import broadcast_if_small, lookup_join
from tallyhouse.operators.ordering import top_n_per_group
from tallyhouse.session import materialize

# Approximate shingle limit for a block or one side of a tile. A single large text may exceed it.
SHINGLES_PER_BLOCK = 500_000

SKETCH_FIELDS = "node bigint, n_shingles bigint, digest binary, buckets array<bigint>"


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_documents: int = 64,
    tile_documents: int = 500,
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for each row.

    ``component_id`` is the minimum id in the connected component, and that document is kept. Null
    texts and texts without words never match. Rows with a null id never match either: they have a
    null component and are kept. Rows that share an id are treated as one document, which can match
    on any of their texts.
    """
    texts = docs.select(
        quoted_col(id_column).alias("id"), clean_text_col(text_column).alias("text")
    )
    texts = texts.withColumn("node", xxhash64("id", "text"))
    schema = build_output_schema(texts, "id", SKETCH_FIELDS)
    sketches = materialize(
        map_texts(texts, partial(_compute_sketches, minhash=minhash), schema)
    )
    eligible = sketches.where(col("id").isNotNull() & (col("n_shingles") > 0))
    min_sketch = F.min(struct("id", "node", "n_shingles", "buckets")).alias("least")
    by_digest = eligible.groupBy("digest").agg(min_sketch, count("*").alias("holders"))
    canonical = materialize(by_digest.select("digest", "holders", "least.*"))
    duplicate_digests = canonical.where(col("holders") > 1).select(
        "digest", col("id").alias("b")
    )
    exact_matches = lookup_join(
        eligible, broadcast_if_small(duplicate_digests), "digest"
    )

    members = materialize(_build_neighbourhoods(canonical, block_documents))
    candidate_nodes = broadcast_if_small(members.select("node").distinct())
    texts = materialize(texts.join(candidate_nodes, "node", "left_semi").distinct())
    blocks = lookup_join(_assign_blocks(members), texts, "node").withColumn(
        "label", col("id")
    )
    roots = connected_components(
        _find_duplicate_edges(blocks, minhash).union(exact_matches.select("id", "b"))
    )
    labelled = _relabel(sketches.withColumn("label", col("id")), roots)

    multi_block_members = members.where(col("blocks") > 1).withColumn(
        "label", col("id")
    )
    if not multi_block_members.isEmpty():
        tiles = _assign_tiles(
            materialize(_relabel(multi_block_members, roots)), tile_documents
        )
        edges = _find_duplicate_edges(
            lookup_join(tiles, texts, ["node", "id"]), minhash
        )
        labelled = _relabel(labelled, connected_components(edges))
    return labelled.select(
        col("id").alias(id_column),
        "n_shingles",
        col("label").alias("component_id"),
        col("label").eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one unmodified row per cluster found by :func:`find_near_duplicates`.

    If the kept id has several rows, the one whose text sorts last is kept. Rows with a null id are
    always kept.
    """
    clusters = find_near_duplicates(docs, minhash, id_column, text_column)
    id_counts = (
        clusters.groupBy(quoted_col(id_column).alias("id"), "kept").count().dropna()
    )
    duplicate_ids = materialize(
        id_counts.where(~col("kept") | (col("count") > 1)).select("id", "kept")
    )
    flag_column = unique_column_name(docs, "repeats")
    flagged = join_findings(docs, quoted_col(id_column), duplicate_ids, flag_column)
    unique_docs = flagged.where(col(flag_column).isNull()).drop(flag_column)
    if duplicate_ids.where("kept").isEmpty():
        return unique_docs
    row = struct(*map(quoted_col, docs.columns)).alias("row")
    duplicates = flagged.where(flag_column).select(
        quoted_col(id_column), quoted_col(text_column), row
    )
    deduped = top_n_per_group(
        duplicates.toDF("id", "text", "row"), ["id"], [desc("text")], 1
    )
    return unique_docs.union(deduped.select("row.*"))


def _compute_sketches(rows: pa.RecordBatch, minhash: MinHash) -> dict:
    sets = minhash.shingle_sets(rows["text"])
    buckets = minhash.buckets(minhash.signatures(sets))
    return {
        "id": rows["id"],
        "node": rows["node"],
        "n_shingles": [len(shingles) for shingles in sets],
        "digest": [set_digest(shingles) for shingles in sets],
        "buckets": to_list_array(
            sizes_to_offsets(np.full(*buckets.shape)), buckets.ravel()
        ),
    }


def _build_neighbourhoods(sketches: DataFrame, block_documents: int) -> DataFrame:
    """Return neighbourhood members with their ``pivot``, ``centre`` and number of ``blocks``."""
    node_buckets = sketches.select("node", explode("buckets").alias("bucket"))
    bucket_stats = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("nodes")
    )
    edges = lookup_join(node_buckets, bucket_stats.where(col("nodes") > 1), "bucket")
    edges = materialize(
        edges.groupBy("pivot", "node").agg(F.sum("nodes").alias("company"))
    )
    nodes = edges.groupBy("node").agg(F.min("pivot"), F.sum("company"))
    nodes = nodes.toDF("node", "leader", "company")
    leaders = nodes.select(col("node").alias("pivot"), "leader")
    members = lookup_join(edges, leaders, "pivot").select(
        col("leader").alias("pivot"), "node"
    )
    node_attrs = nodes.drop("leader").join(
        sketches.select("node", "id", "n_shingles"), "node"
    )
    members = materialize(members.distinct().join(node_attrs, "node"))
    layouts = members.groupBy("pivot").agg(
        F.max(struct("company", "node")).node.alias("centre"),
        _partition_count(lit(True), block_documents).alias("blocks"),
    )
    return lookup_join(members.drop("company"), layouts, "pivot")


def _partition_count(condition: Column, max_documents: int) -> Column:
    """Aggregate to the number of bounded-size partitions needed for rows matching ``condition``."""
    weight = greatest(col("n_shingles") / SHINGLES_PER_BLOCK, lit(1 / max_documents))
    return ceil(F.sum(when(condition, least(weight, lit(1.0)))))


def _partition_index(count_column: str) -> Column:
    """Return a member's hash partition, salted by pivot so a large cluster's blocks overlap."""
    return pmod(xxhash64("pivot", "node"), col(count_column))


def _assign_blocks(members: DataFrame) -> DataFrame:
    cell = struct("pivot", _partition_index("blocks").alias("block")).alias("cell")
    assigned = members.select(
        cell, explode(array("node", "centre")).alias("node")
    ).distinct()
    return assigned.withColumn("asks", lit(True))


def _assign_tiles(members: DataFrame, tile_documents: int) -> DataFrame:
    """Build cells pairing every outlier partition with every member partition per neighbourhood."""
    components = members.groupBy("pivot", "label").count().groupBy("pivot")
    largest = components.agg(F.max(struct("count", "label"))["label"].alias("largest"))
    members = lookup_join(members, largest, "pivot").withColumn(
        "stray", expr("label != largest")
    )
    members = materialize(members)
    grids = members.groupBy("pivot").agg(
        _partition_count(col("stray"), tile_documents).alias("rows"),
        _partition_count(lit(True), tile_documents).alias("columns"),
    )
    members = lookup_join(members, grids.dropna(), "pivot")

    def explode_partitions(count_column: str) -> Column:
        return explode(sequence(lit(0), col(count_column) - 1))

    def assign_cells(
        rows: DataFrame, row: Column, column: Column, is_query: bool
    ) -> DataFrame:
        cells = rows.select("*", row.alias("row"), column.alias("column"))
        cell = struct("pivot", "row", "column").alias("cell")
        return cells.select(cell, "node", "id", "label", lit(is_query).alias("asks"))

    outliers = assign_cells(
        members.where("stray"),
        _partition_index("rows"),
        explode_partitions("columns"),
        is_query=True,
    )
    return outliers.union(
        assign_cells(
            members,
            explode_partitions("rows"),
            _partition_index("columns"),
            is_query=False,
        )
    )


def _find_duplicate_edges(cells: DataFrame, minhash: MinHash) -> DataFrame:
    """Return edges ``(a, b)`` connecting the labels of matching texts within each ``cell``."""

    def build_spanning_forest(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("asks", "descending"), ("label", "ascending")])
        labels = pc.unique(cell["label"]).sort()
        label_idx = pc.index_in(cell["label"], labels).to_numpy()
        roots = np.arange(len(labels))
        num_queries = pc.sum(cell["asks"]).as_py()
        roots[label_idx] = minhash.link(
            cell["text"].combine_chunks(), label_idx, num_queries
        )
        non_roots = np.flatnonzero(roots != np.arange(len(labels)))
        return pa.table(
            {"a": labels.take(non_roots), "b": labels.take(roots[non_roots])}
        )

    id_type = cells.schema["label"].dataType.simpleString()
    cell_texts = cells.select("cell", "label", "asks", "text")
    grouped = cell_texts.repartition(get_shuffle_partitions(cells), "cell").groupBy(
        "cell"
    )
    return grouped.applyInArrow(build_spanning_forest, f"a {id_type}, b {id_type}")


def _relabel(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each ``label`` with its component root, if it has one."""
    joined = lookup_join(
        rows, roots.withColumnRenamed("node", "label"), "label", "left"
    )
    return joined.withColumn("label", coalesce("root", "label")).drop("root")
