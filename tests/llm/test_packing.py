import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from math import ceil

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.bin_packing import (
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from tallyhouse.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tallyhouse.llm.pretokens import resolve_tokenizer_path
from tallyhouse.llm.queries import PACKING_TOKENIZER, packed_sequences, read_table
from tallyhouse.operators.frames import create_literal_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def expand_bin_patterns(patterns):
    return [
        [size for size, copies in contents for _ in range(copies)]
        for contents, num_bins in patterns
        for _ in range(num_bins)
    ]


@cache
def brute_force_min_bins(items, capacity):
    other_indices = range(1, len(items))
    remainders = (
        tuple(items[n] for n in other_indices if n not in chosen)
        for count in range(len(items))
        for chosen in combinations(other_indices, count)
        if items[0] + sum(items[n] for n in chosen) <= capacity
    )
    return (
        1 + min(brute_force_min_bins(remainder, capacity) for remainder in remainders)
        if items
        else 0
    )


def reference_pieces(rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = token_ids[start : start + 2048]
            yield doc_id, piece, start, len(piece_tokens), struct.pack(
                f"<{len(piece_tokens)}I", *piece_tokens
            )


def get_sequence_lengths(packed_df):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df[["sequence_id", "offset", "length"]])
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


def test_dominance_reduction_preserves_items_and_optimal_bin_count():
    rng, items_per_bin = random.Random(6), set()
    for _ in range(1500):
        items = sorted(rng.choices(range(rng.randint(1, 9), 24), k=rng.randint(1, 9)))
        fixed_patterns, remaining_counts = reduce_by_dominance(Counter(items), 30)
        bins, remaining_items = expand_bin_patterns(fixed_patterns), tuple(
            sorted(remaining_counts.elements(), reverse=True)
        )
        assert sorted(sum(bins, list(remaining_items))) == items and all(
            sum(bin_items) <= 30 for bin_items in bins
        )
        assert len(bins) + brute_force_min_bins(
            remaining_items, 30
        ) == brute_force_min_bins(tuple(items[::-1]), 30)
        items_per_bin.update(map(len, bins))
    assert items_per_bin == {1, 2, 3}


def test_bulk_best_fit_matches_sequential_best_fit():
    rng = random.Random(7)
    for _ in range(300):
        items, loads = rng.choices(rng.sample(range(1, 31), 6), k=80), []
        for item in sorted(items, reverse=True):
            best_fit_load = max(
                (load for load in loads if load + item <= 30), default=0
            )
            if best_fit_load:
                loads.remove(best_fit_load)
            loads.append(best_fit_load + item)
        bins = expand_bin_patterns(best_fit_decreasing(Counter(items), 30))
        assert sorted(map(sum, bins)) == sorted(loads) and sorted(
            sum(bins, [])
        ) == sorted(items)


def test_bin_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(8)
    histogram = {size: rng.randrange(10**12 // size) for size in range(1, 2049)}
    patterns = plan_bins(histogram, 2048)
    packed_counts = Counter()
    for contents, num_bins in patterns:
        packed_counts.update({size: copies * num_bins for size, copies in contents})
    assert packed_counts == histogram and len(patterns) <= 3 * 2048


def test_corpus_packing_is_lossless_and_near_optimal(spark, small_data):
    packed_df = packed_sequences(spark, small_data)
    pieces = reference_pieces(
        collect_rows(read_table(spark, small_data)[["doc_id", "text"]])
    )
    expected = [(*piece, zlib.crc32(token_bytes)) for *piece, token_bytes in pieces]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    lengths = get_sequence_lengths(packed_df)
    assert max(lengths) <= 2048 and len(lengths) <= ceil(sum(lengths) / 2048) + 1


def test_edge_case_rows_round_trip_through_sequences(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "piece", "length"
    )
    packed_df = pack_pieces(
        tokenize_and_split(docs_df, resolve_tokenizer_path(PACKING_TOKENIZER))
    )
    restored = [
        (
            doc_id,
            piece,
            2048 * piece,
            length,
            bytes(token_bytes[4 * offset : 4 * (offset + length)]),
        )
        for _, token_bytes, pieces in assemble_sequences(packed_df).collect()
        for doc_id, piece, offset, length in pieces
    ]
    assert_same_rows(restored, reference_pieces(EDGE_CASE_ROWS))
    assert max(get_sequence_lengths(packed_df)) == 2048


def test_layout_is_independent_of_partitioning(spark, like_a_cluster):
    rows = [(n, 0, 3 if n % 2 else 1 + n % 10) for n in range(900)]
    pieces_df = with_conflicting_columns(
        create_literal_df(spark, rows, PIECES_SCHEMA), "offset"
    )
    single_partition_df, multi_partition_df = (
        pack_pieces(pieces_df.repartition(num_partitions), capacity=10)
        for num_partitions in (1, 7)
    )
    assert_same_rows(single_partition_df, multi_partition_df)
    assert max(
        get_sequence_lengths(single_partition_df)
    ) == 10 and preserves_conflicting_columns(single_partition_df)


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    pieces_df = tokenize_and_split(
        documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    assert collect_rows(pack_pieces(pieces_df)) == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_literal_df(
                spark, [(1, 0, 11), (2, 0, None), (3, 0, 10)], PIECES_SCHEMA
            ),
            capacity=10,
        )
