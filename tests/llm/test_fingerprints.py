import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.llm import fingerprints
from tallyhouse.llm.fingerprints import (
    add_fingerprint,
    find_chunk_starts,
    compare_texts,
    fingerprint_to_hex,
)
from tallyhouse.llm.texts import TextBatch
from tallyhouse.operators.frames import create_literal_df
from tests.comparing import get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)


def reference_chunks(text):
    chunks, chunk, gear_hash = [], b"", 0
    for byte in (text or "").encode():
        chunk = chunk + bytes([byte])
        gear_hash = (2 * gear_hash + int(fingerprints.GEAR_TABLE[byte])) % 2**16
        use_strict_threshold = len(chunk) <= fingerprints.NORMAL_BYTES
        is_cut_candidate = gear_hash < (
            fingerprints.STRICT_CUT_THRESHOLD
            if use_strict_threshold
            else fingerprints.LOOSE_CUT_THRESHOLD
        )
        if (
            len(chunk) >= fingerprints.MIN_BYTES
            and is_cut_candidate
            or len(chunk) == fingerprints.MAX_BYTES
        ):
            chunks, chunk = [*chunks, chunk], b""
    return [*chunks, chunk] if chunk else chunks


def compute_containment(spark, pairs):
    pairs_df = create_literal_df(spark, pairs, "one string, other string")
    return [
        row.near_other for row in compare_texts(pairs_df, ["other"], "one").collect()
    ]


def test_chunks_match_bytewise_rolling_hash():
    texts = [
        generate_text(1, 2000),
        "",
        "short",
        "a" * 700,
        "é漢" * 99,
        *(generate_text(n, n) for n in range(40)),
    ]
    batch = TextBatch(pa.array(texts))
    starts, ends, _ = batch.cut(find_chunk_starts(batch))
    assert [batch.raw[start:end] for start, end in zip(starts, ends)] == sum(
        map(reference_chunks, texts), []
    )
    assert 60 < np.mean([len(chunk) for chunk in reference_chunks(texts[0])]) < 90


def test_containment_weights_distinct_chunks_by_length(spark):
    left = generate_text(1, 80) * 3 + generate_text(2)
    right = generate_text(3) + generate_text(1, 80)
    left_chunks = set(reference_chunks(left))
    right_chunks = set(reference_chunks(right))
    expected = sum(map(len, left_chunks & right_chunks)) / sum(map(len, left_chunks))
    assert compute_containment(spark, [(left, right)]) == [pytest.approx(expected)]


def test_containment_is_shift_resistant_and_asymmetric(spark):
    text = generate_text(1, 1000)
    padded_text = f"{generate_text(2, 1001)} {text} {generate_text(3, 1000)}"
    forward_score, reverse_score, unrelated_score = compute_containment(
        spark,
        [(text, padded_text), (padded_text, text), (text, generate_text(4, 1000))],
    )
    assert forward_score > 0.9 and 0.25 < reverse_score < 0.4 and unrelated_score == 0


def test_empty_texts_match_only_empty_texts(spark):
    assert compute_containment(
        spark, [(None, ""), ("", "a"), ("a", None), ("a", "a")]
    ) == [1, 0, 0, 1]


def test_edge_case_fingerprints_are_equal_iff_texts_are_equal(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + EDGE_CASE_ROWS[::-1]), "fingerprint"
    )
    fingerprinted_df = add_fingerprint(docs_df)
    pairs = collect_rows(
        fingerprinted_df.select(
            coalesce("text", lit("")), fingerprint_to_hex(col("fingerprint"))
        )
    )
    assert len(pairs) == 2 * len(EDGE_CASE_ROWS) and dict(pairs)[""] == ""
    assert len(set(pairs)) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert preserves_conflicting_columns(
        fingerprinted_df
    ) and "Exchange" not in get_physical_plan(fingerprinted_df)


def test_handles_empty_input(spark):
    assert collect_rows(add_fingerprint(documents(spark, []))) == []
