"""Detect documents that contain exact or near-duplicate copies of benchmark items.

Each item is indexed by its anchors: enough of its highest-weighted word shingles that the rest
cannot reach the similarity threshold on their own. Every matching window therefore contains an
anchor, wherever the item was edited. Around each anchor in a document, a window of the item's
length slides one word at a time and is scored against all the item's shingles. This finds the same
leaks as scoring every window.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    log1p,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    HashIndex,
    distinct,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    batch_slices,
    concat_ranges,
    segment_sums,
)
from tallyhouse.llm.frames import (
    WorkerCache,
    join_findings,
    document_key,
    map_texts,
    quoted_col,
    build_output_schema,
    clean_text_col,
    unique_column_name,
)
from tallyhouse.llm.texts import extract_normalized_words, shingle_hashes
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize

# Approximate batch size, in words, for matching anchors to items and scoring windows.
WORDS_PER_BATCH = 1 << 14

# A window of a text scored against an item. ``end`` is an exclusive word offset into the batch.
_WINDOW_DTYPE = np.dtype(
    [("text", "i8"), ("item", "i8"), ("end", "i8"), ("similarity", "f8")]
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Similarity threshold and indexing settings for leak detection.

    A window's similarity is the fraction of an item's shingle weight that it contains. Shingles are
    weighted by inverse document frequency, so a template shared by many items contributes little.

    Every window that reaches ``min_similarity``, which must be above 0, is found.

    The benchmark is indexed in blocks of about ``block_words`` words, counting at least 20 per
    item. Each block takes one pass over the documents, and its index is held in worker memory.
    """

    min_similarity: float = 0.8
    shingle_words: int = 5
    block_words: int = 150_000


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    name: str = "leaks",
) -> DataFrame:
    """Add an array column of leaks from ``benchmark``, a table of ``item_id`` and ``text``.

    Each leak has the ``item_id``, and the ``similarity``, ``start`` and ``end`` (in code points) of
    the item's best window. Ties go to the earliest window. Matching ignores case and punctuation.

    Texts and items that are null or under two words never match. An item shorter than a shingle is
    treated as one shingle, and items with identical text are reported under their minimum id.
    Every row is preserved and matched on its own text, even if its id is null or duplicated.
    """
    join_key = document_key(id_column, text_column)
    texts_df = docs.select(
        join_key.alias("document"), clean_text_col(text_column).alias("text")
    )
    items_df = _build_weighted_items(benchmark, config.shingle_words)
    schema = build_output_schema(
        texts_df, "document", "similarity double, start bigint, end bigint"
    )
    schema.add(items_df.schema["item_id"])
    indexes = (
        WorkerCache(docs.sparkSession, partial(_ItemIndex, config), block)
        for block in _iter_item_blocks(items_df, config.block_words)
    )
    leaks_df = union_all(
        map_texts(texts_df, partial(_find_batch_leaks, index=index), schema)
        for index in indexes
    )
    leak = struct("item_id", "similarity", "start", "end")
    doc_leaks_df = leaks_df.groupBy("document").agg(sort_array(collect_set(leak)))
    empty_array = array().cast(doc_leaks_df.schema[1].dataType)
    return join_findings(docs, join_key, doc_leaks_df, name).withColumn(
        name, coalesce(quoted_col(name), empty_array)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows in which :func:`find_leaks` finds a leak, leaving the rest unchanged."""
    leaks_column = unique_column_name(docs, "leaks")
    annotated_df = find_leaks(
        docs, benchmark, config, id_column, text_column, leaks_column
    )
    return annotated_df.where(size(leaks_column) == 0).drop(leaks_column)


def _build_weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Deduplicate items by text and compute their word counts, shingles and IDF weights."""
    texts_df = benchmark.groupBy(clean_text_col("text").alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    texts_df = texts_df.withColumn("item", xxhash64("text"))
    added_ddl = "item bigint, words bigint, shingles array<bigint>"
    hash_batch = partial(_hash_items, shingle_words=shingle_words)
    items_df = map_texts(
        texts_df, hash_batch, build_output_schema(texts_df, "item_id", added_ddl)
    )
    items_df = materialize(items_df.where(col("words") > 1))
    shingles_df = items_df.select("item", explode("shingles").alias("shingle"))
    # Use integer weights so that totals do not depend on summation order.
    weight = F.ceil(1000 * log1p(items_df.count() / count("*"))).alias("weight")
    weighted = lookup_join(
        shingles_df, shingles_df.groupBy("shingle").agg(weight), "shingle"
    ).groupBy("item")
    weighted = weighted.agg(collect_list(struct("shingle", "weight")).alias("all"))
    columns = col("all.shingle").alias("shingles"), col("all.weight").alias("weights")
    return materialize(
        items_df.join(weighted, "item").select("item", "item_id", "words", *columns)
    )


def _hash_items(rows: pa.RecordBatch, shingle_words: int) -> dict:
    _, words, hashes = extract_normalized_words(rows["text"])
    items = np.split(hashes, words.offsets[1:-1])
    shingle_sets = [
        distinct(shingle_hashes(item, min(shingle_words, len(item)))) for item in items
    ]
    return {
        "item_id": rows["item_id"],
        "item": rows["item"],
        "words": np.diff(words.offsets),
        "shingles": [shingles.view(np.int64) for shingles in shingle_sets],
    }


def _iter_item_blocks(items_df: DataFrame, block_words: int) -> Iterator[pa.Table]:
    total_words = items_df.agg(F.sum(greatest("words", lit(20)))).first()[0]
    num_blocks = ceil((total_words or 1) / block_words)
    for block_id in range(num_blocks):
        yield items_df.where(pmod("item", lit(num_blocks)) == block_id).toArrow()


class _ItemIndex:
    """An in-memory inverted index over one block of benchmark items."""

    def __init__(self, config: LeakSearchConfig, items: pa.Table):
        shingles, weights = (
            items[name].combine_chunks() for name in ("shingles", "weights")
        )
        self.search = config
        self.ids = items["item_id"].combine_chunks()
        self.lengths = items["words"].to_numpy()
        counts = shingles.value_lengths().to_numpy()
        item_indices = sizes_to_segment_ids(counts)
        offsets = sizes_to_offsets(counts)
        self._weights = weights.flatten().to_numpy()
        self._totals = segment_sums(self._weights, offsets)
        shingles = shingles.flatten().to_numpy().view(np.uint64)
        self._shingles = HashIndex.of(_item_shingle_keys(shingles, item_indices))

        by_weight_desc = np.lexsort((shingles, -self._weights, item_indices))
        cumulative_weights = sizes_to_offsets(self._weights[by_weight_desc])
        remaining_weights = (
            cumulative_weights[offsets[item_indices + 1]] - cumulative_weights[:-1]
        )
        anchors = by_weight_desc[
            remaining_weights / self._totals[item_indices] >= config.min_similarity
        ]
        anchors = anchors[np.argsort(shingles[anchors])]
        widths = np.minimum(self.lengths[item_indices[anchors]], config.shingle_words)
        self._anchors = {}
        for width in np.unique(widths).tolist():
            width_anchors = anchors[widths == width]
            keys, posting_counts = np.unique(
                shingles[width_anchors], return_counts=True
            )
            self._anchors[width] = (
                HashIndex.of(keys),
                sizes_to_offsets(posting_counts),
                item_indices[width_anchors],
            )

    def best_windows(self, word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the highest-scoring window for each matching (text, item) pair."""
        matches = [np.empty(0, _WINDOW_DTYPE)]
        for width in self._anchors:
            shingles = shingle_hashes(word_hashes, width)
            for spans in self._stretches(shingles, width, offsets):
                for batch_slice in batch_slices(spans[:, -1], WORDS_PER_BATCH):
                    matches.append(
                        _select_best_windows(
                            self._leaking_windows(shingles, width, spans[batch_slice])
                        )
                    )
        return _select_best_windows(np.concatenate(matches))

    def _stretches(
        self, shingles: np.ndarray, width: int, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidate spans around anchors as (text, item, first shingle, shingle count) rows.

        Overlapping spans are merged to avoid rescoring the same passage for each anchor.
        """
        index, posting_offsets, postings = self._anchors[width]
        anchor_ids = index.find(shingles)
        hits = np.flatnonzero(anchor_ids >= 0)
        hits = hits[hits + width <= offsets[offsets.searchsorted(hits, "right")]]
        posting_starts = posting_offsets[anchor_ids[hits]]
        posting_counts = posting_offsets[anchor_ids[hits] + 1] - posting_starts
        for batch_slice in batch_slices(posting_counts, WORDS_PER_BATCH):
            items = postings[
                concat_ranges(posting_starts[batch_slice], posting_counts[batch_slice])
            ]
            by_item = np.argsort(items, kind="stable")
            items = items[by_item]
            positions = np.repeat(hits[batch_slice], posting_counts[batch_slice])[
                by_item
            ]
            texts = offsets.searchsorted(positions, "right") - 1
            radius = self.lengths[items] - width
            starts = np.maximum(positions - radius, offsets[texts])
            stops = np.minimum(positions + radius, offsets[texts + 1] - width) + 1
            is_boundary = (items[1:] != items[:-1]) | (starts[1:] >= stops[:-1])
            is_span_start = np.append(True, is_boundary)
            is_span_end = np.append(is_boundary, True)
            counts = stops[is_span_end] - starts[is_span_start]
            yield np.column_stack(
                [
                    texts[is_span_start],
                    items[is_span_start],
                    starts[is_span_start],
                    counts,
                ]
            )

    def _leaking_windows(
        self, shingles: np.ndarray, width: int, spans: np.ndarray
    ) -> np.ndarray:
        """Return the windows within the candidate spans that meet the similarity threshold."""
        texts, items, starts, counts = spans.T
        span_ids = sizes_to_segment_ids(counts)
        positions = concat_ranges(starts, counts)
        texts, items = texts[span_ids], items[span_ids]
        shingle_ids = self._shingles.find(
            _item_shingle_keys(shingles[positions], items)
        )
        hits = np.flatnonzero(shingle_ids >= 0)
        hits = hits[np.argsort(shingle_ids[hits], kind="stable")]
        # A shingle adds to the score until it leaves the window, its span ends, or it occurs again.
        window_exits = hits + self.lengths[items[hits]] - width + 1
        expires_at = np.minimum(
            window_exits, sizes_to_offsets(counts)[span_ids[hits] + 1]
        )
        repeats = np.flatnonzero(np.diff(shingle_ids[hits]) == 0)
        expires_at[repeats] = np.minimum(expires_at[repeats], hits[repeats + 1])
        deltas = np.zeros(len(positions) + 1, np.int64)
        weights = self._weights[shingle_ids[hits]]
        deltas[hits] = weights
        np.subtract.at(deltas, expires_at, weights)
        similarity = np.cumsum(deltas[:-1]) / self._totals[items]
        is_leak = similarity >= self.search.min_similarity
        columns = texts, items, positions + width, similarity
        return np.rec.fromarrays(
            [column[is_leak] for column in columns], dtype=_WINDOW_DTYPE
        )


def _item_shingle_keys(shingles: np.ndarray, items: np.ndarray) -> np.ndarray:
    return shingles ^ mix64(items.astype(np.uint64))


def _select_best_windows(windows: np.ndarray) -> np.ndarray:
    """Select the most similar window per (text, item) pair. Ties go to the earliest window."""
    order = np.lexsort(
        (windows["end"], -windows["similarity"], windows["item"], windows["text"])
    )
    text_diffs, item_diffs = (
        np.diff(windows[name][order], prepend=-1) for name in ("text", "item")
    )
    return windows[order[(text_diffs != 0) | (item_diffs != 0)]]


def _find_batch_leaks(rows: pa.RecordBatch, index: WorkerCache[_ItemIndex]) -> dict:
    """Return the best window per (text, item) pair in code points, clipped to the text's start."""
    block_index = index.get()
    batch, words, hashes = extract_normalized_words(rows["text"])
    best_windows = block_index.best_windows(hashes, words.offsets)
    texts, items, ends, similarity = (
        best_windows[name] for name in _WINDOW_DTYPE.names
    )
    starts = np.maximum(ends - block_index.lengths[items], words.offsets[texts])
    return {
        "document": rows["document"].take(texts),
        "similarity": similarity,
        "start": batch.characters_before(words.starts[starts], texts),
        "end": batch.characters_before(words.ends[ends - 1], texts),
        "item_id": block_index.ids.take(items),
    }
