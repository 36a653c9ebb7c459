import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)


def brute_force_clusters(texts, minhash):
    def get_shingles(text):
        words = re.findall("[^ \t-\r]+", text.lower())
        width = minhash.shingle_words
        return {
            tuple(words[n : n + width]) for n in range(max(len(words) - width, 0) + 1)
        } - {()}

    shingle_sets, roots = [get_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        is_near_duplicate = (
            100 * len(left & right) >= minhash.min_percent * len(left | right) > 0
        )
        if is_near_duplicate and roots[i] != roots[j]:
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return [(n, len(shingle_sets[n]), root, root == n) for n, root in enumerate(roots)]


def test_signatures_estimate_jaccard_similarity():
    minhash = MinHash(shingle_words=1)
    words = [f"w{n}" for n in range(2000)]
    texts = pa.array([" ".join(words[:1600]), " ".join(words[400:])])
    left, right = minhash.signatures(minhash.shingle_sets(texts))
    assert (left == right).mean() == pytest.approx(0.6, abs=0.1)
    assert (MinHash().band_rows, MinHash(min_percent=85).band_rows) == (6, 7)


@pytest.mark.parametrize(
    ("minhash", "block", "tile"), [(MinHash(), 64, 500), (MinHash(3, 85), 3, 20)]
)
def test_clusters_match_brute_force(spark, like_a_cluster, minhash, block, tile):
    rng = random.Random(10)
    random_variants = [
        replace_words(generate_text(0, 100), *rng.sample(range(30), rng.randint(0, 5)))
        for _ in range(250)
    ]
    chained_variants = [
        replace_words(generate_text(1, 120), *range(0, 3 * num_edits, 3))
        for num_edits in range(30)
    ]
    texts = [
        *random_variants,
        *chained_variants,
        *(f"{generate_text(2)} {generate_text(n, n)}" for n in range(3, 50)),
    ]
    rng.shuffle(texts)
    docs_df = documents(spark, texts)
    clusters_df = find_near_duplicates(
        docs_df, minhash, block_documents=block, tile_documents=tile
    )
    assert_same_rows(clusters_df, brute_force_clusters(texts, minhash))


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = generate_text(3, 22).split()
    texts = [
        " ".join(words),
        " ".join(words[:19]),
        " ".join(words[4:]),
        "A\x0bb",
        "a b",
        "É",
        "é",
    ]
    assert_same_rows(
        find_near_duplicates(documents(spark, texts), MinHash(3, 85)).drop("kept"),
        [
            (0, 20, 0),
            (1, 17, 0),
            (2, 16, 2),
            (3, 1, 3),
            (4, 1, 3),
            (5, 1, 5),
            (6, 1, 6),
        ],
    )


@pytest.fixture
def sent(monkeypatch):
    """Record the row count of each group passed to applyInArrow."""
    group_sizes = []
    original_apply = GroupedData.applyInArrow

    def record_group_sizes(grouped_data, *args):
        group_sizes.extend(size for _, size in collect_rows(grouped_data.count()))
        return original_apply(grouped_data, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", record_group_sizes)
    return group_sizes


def test_large_cluster_shuffles_few_rows_per_document(spark, sent):
    original = generate_text(4, 150)
    texts = [
        original,
        *(replace_words(original, n % 150, n * 7 % 149, tag=n) for n in range(3000)),
    ]
    clusters_df = find_near_duplicates(documents(spark, texts + [original] * 3000))
    assert collect_rows(clusters_df.groupBy("component_id").count()) == [(0, 6001)]
    assert max(sent) < 128 and sum(sent) < 6 * len(texts)


def test_star_cluster_shuffles_few_rows_when_original_has_highest_id(spark, sent):
    original = generate_text(5, 150)
    texts = [
        *(f"{original} {generate_text(f'comment {n}', 25)}" for n in range(3000)),
        original,
    ]
    clusters_df = find_near_duplicates(documents(spark, texts))
    assert collect_rows(clusters_df.groupBy("component_id").count()) == [(0, 3001)]
    assert sum(sent) < 3 * len(texts) and max(sent) < 128


def test_duplicate_ids_do_not_cause_task_skew(spark, sent):
    rows = [
        *((7, generate_text(n, 80)) for n in range(1000)),
        (3, replace_words(generate_text(500, 80), 40)),
    ]
    clusters_df = find_near_duplicates(documents(spark, rows))
    assert collect_rows(clusters_df.groupBy("component_id").count()) == [(3, 1001)]
    assert sent == [2]


def test_handles_edge_case_rows(spark):
    long_copy = replace_words(generate_text("long", 150_000), 7)
    rows = [
        *EDGE_CASE_ROWS,
        (0, ""),
        (9, long_copy),
        (10, generate_text("no id")),
        (11, generate_text("two of two")),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "kept")
    components = {None: None, 9: 6, 11: 5}
    assert_same_rows(
        find_near_duplicates(docs_df).drop("n_shingles"),
        [
            (doc_id, components.get(doc_id, doc_id), doc_id not in (9, 11))
            for doc_id, _ in rows
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(n,) for n in (None, None, *range(9), 10)]
    )
    assert deduplicated_df.columns == docs_df.columns and preserves_conflicting_columns(
        deduplicated_df
    )


def test_handles_empty_input(spark):
    assert collect_rows(drop_near_duplicates(documents(spark, []))) == []
