import random

import pytest

from tallyhouse.llm.repeated_lines import remove_repeated_lines
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)


def reference_deduplicate_lines(texts, window):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines, removed_indices = text.split("\n"), set()
        non_blank_indices = [n for n, line in enumerate(lines) if line.strip(" \t\r")]
        for window_indices in zip(
            *(non_blank_indices[offset:] for offset in range(window))
        ):
            window_lines = tuple(lines[n].strip(" \t\r") for n in window_indices)
            if window_lines in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window_lines)
        deduplicated_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
        yield doc_id, deduplicated_text, len(lines), len(removed_indices)


def test_keeps_first_occurrence_and_merges_overlapping_duplicates(spark):
    texts = ["a\nb\nc\nd", "x\na\r\n\n b\nc\nd\ny", "a\nb\nz", "b\nc\nd"]
    assert_same_rows(
        remove_repeated_lines(documents(spark, texts)),
        [(0, texts[0], 4, 0), (1, "x\ny", 7, 5), (2, texts[2], 3, 0), (3, "", 3, 3)],
    )


@pytest.mark.parametrize("window", [1, 3])
def test_matches_sequential_deduplication_in_id_order(spark, like_a_cluster, window):
    rng = random.Random(11)
    lines = ["a", "b", "ab", "A", "é", " a\t", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(300)]
    docs_df = documents(spark, list(enumerate(texts))[::-1])
    assert_same_rows(
        remove_repeated_lines(docs_df, window),
        reference_deduplicate_lines(texts, window),
    )


def test_highly_repetitive_text_takes_linear_time(spark):
    text = "".join(f"a\nb\nc\n{n}\n" for n in range(60_000))
    assert_same_rows(
        remove_repeated_lines(documents(spark, [text])),
        reference_deduplicate_lines([text], 3),
    )


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (None, "a\nb\nc\nd"), (9, "a\nb\nc"), (9, "a\nb\nc")]
    deduplicated_df = remove_repeated_lines(
        with_conflicting_columns(documents(spark, rows), "n_lines", "first")
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [*EDGE_CASE_ROWS, (None, "d"), *rows[-2:]],
    )
    assert (
        collect_rows(
            deduplicated_df.where("text IS NULL").select("n_lines", "n_removed")
        )
        == [(0, 0)] * 2
    )
    assert preserves_conflicting_columns(deduplicated_df)


def test_handles_empty_input(spark):
    assert collect_rows(remove_repeated_lines(documents(spark, []))) == []
