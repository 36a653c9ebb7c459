"""All keys, tokens and passwords in this module are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.randomness import (
    ALPHABETS,
    run_randomness_tests,
    infer_encoding,
    score_randomness,
)
from tallyhouse.llm.secret_scan import BINS, DETECTORS, find_secrets, find_threshold_bin
from tallyhouse.llm.spans import detect_spans
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
NAME_PARTS = "get set user account handler factory request buffer index string config list".split()


def reference_secrets(text):
    return [
        (*match.span(), kind)
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]


def keys(encoding, length, count):
    rng = random.Random(length)
    return ["".join(rng.choices(ALPHABETS[encoding], k=length)) for _ in range(count)]


def test_detectors_match_reference_regexes():
    rng = random.Random(4)
    fragments = [
        *"\"' =:é",
        "Token",
        "to\u212aen",
        "API_key",
        "passwd",
        "AKIA",
        "ABCDEFG1",
        "0123abcd",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 15))) for _ in range(30_000)
    ]
    spans_per_text = detect_spans(pa.array(texts), DETECTORS)
    assert [[span[:3] for span in spans] for spans in spans_per_text] == [
        sorted(reference_secrets(text)) for text in texts
    ]
    assert {span.kind for spans in spans_per_text for span in spans} == set(
        REFERENCE_RULES
    )


def test_infer_encoding_selects_smallest_matching_alphabet():
    tokens = ["0af", "0AF", "AZ27", "az0", "AZ0", "aZ0", "aZ+", "aZ_", "a+_"]
    assert [infer_encoding(token) for token in tokens] == [*range(8), -1]


@pytest.mark.parametrize("encoding", ["hex", "base32", "base64"])
@pytest.mark.parametrize("length", [20, 64])
def test_random_keys_have_approximately_uniform_p_values(encoding, length):
    p_values = score_randomness(
        keys(encoding, length, 4000), np.full(4000, list(ALPHABETS).index(encoding))
    )
    assert np.quantile(p_values, [0.1, 0.5, 0.9]) == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.06
    )


@pytest.mark.parametrize(
    ("test", "token"),
    [
        ("symbols", "aA1bB2" * 8),
        ("classes", "aeiouAEIOUbuoiea1UOIEA"),
        ("runs", "qhxkdmwzbtQHXKDMWZBT8305"),
        ("serial", "0z1y2x3w4v5u6t7s8r9q"),
    ],
)
def test_each_randomness_test_rejects_its_target_pattern(test, token):
    assert run_randomness_tests([token], ALPHABETS["base62"])[test][0] < 0.001


def test_threshold_increases_with_fraction_of_non_random_tokens():
    random_histogram = np.full(BINS, 10.0)
    identifier_histogram = 5000 * 0.8 ** np.arange(BINS)
    assert find_threshold_bin(random_histogram, 0.05) == 1
    threshold_bin = find_threshold_bin(random_histogram + identifier_histogram, 0.05)
    false_discovery_rates = [
        identifier_histogram[n:].sum()
        / (identifier_histogram + random_histogram)[n:].sum()
        for n in (threshold_bin, threshold_bin - 1)
    ]
    assert false_discovery_rates[0] <= 0.05 < false_discovery_rates[1]


def test_detects_keys_among_long_identifiers_with_low_false_discovery_rate(spark):
    rng = random.Random(5)
    identifiers = [
        "".join(map(str.title, rng.sample(NAME_PARTS, 5))) for _ in range(3000)
    ]
    injected_keys = keys("base62", 28, 150) + keys("base64", 40, 150)
    redacted_df = find_secrets(
        documents(spark, [f"é {token}." for token in injected_keys + identifiers])
    )
    flagged_ids = [
        doc_id
        for (doc_id,) in collect_rows(
            redacted_df.where("redacted_text = 'é [random].'")[["doc_id"]]
        )
    ]
    true_positives = sum(doc_id < len(injected_keys) for doc_id in flagged_ids)
    assert true_positives >= 0.95 * len(injected_keys) and true_positives >= 0.95 * len(
        flagged_ids
    )


@pytest.mark.parametrize(
    ("encoding", "length"), [("base36", 12), ("base32", 16), ("base62", 19)]
)
def test_detects_short_standalone_keys_among_words_of_similar_length(
    spark, encoding, length
):
    # The keys and compound words are synthetic.
    rng = random.Random(6)
    words = ["".join(rng.sample(NAME_PARTS, 3)) for _ in range(1000)]
    words += [*map(str.upper, words), *map(str.title, words)]
    injected_keys = keys(encoding, length, 300)
    redacted_df = find_secrets(
        documents(spark, [f"é {token}." for token in injected_keys + words])
    )
    flagged_rows = collect_rows(
        redacted_df.where("redacted_text = 'é [random].'")[["doc_id"]]
    )
    true_positives = sum(doc_id < len(injected_keys) for (doc_id,) in flagged_rows)
    assert true_positives >= 0.95 * len(injected_keys) and true_positives >= 0.95 * len(
        flagged_rows
    )


def test_short_identifiers_do_not_affect_detection_of_longer_keys(spark):
    # The keys and identifiers are synthetic.
    rng = random.Random(7)
    injected_keys = keys("base62", 20, 100)
    identifiers = [
        "".join(map(str.title, rng.sample(NAME_PARTS, 3))) for _ in range(6000)
    ]

    def get_detected_doc_ids(background_texts):
        redacted_df = find_secrets(documents(spark, injected_keys + background_texts))
        return redacted_df.where(
            f"doc_id < {len(injected_keys)} AND size(spans) > 0"
        ).select("doc_id")

    assert_same_rows(
        get_detected_doc_ids([name for name in identifiers if len(name) < 20]),
        get_detected_doc_ids([]),
    )


def test_handles_edge_case_rows(spark):
    assignment_text = f'say token = "{keys("hex", 40, 1)[0]}" 😀'
    rows = [*EDGE_CASE_ROWS, (None, assignment_text), (None, assignment_text)]
    redacted_df = find_secrets(
        with_conflicting_columns(documents(spark, rows), "spans")
    )
    assert_same_rows(
        redacted_df.select("doc_id", "redacted_text"),
        EDGE_CASE_ROWS + [(None, 'say [assign]" 😀')] * 2,
    )
    kinds_df = redacted_df.where("size(spans) > 0").select("spans.kind")
    assert collect_rows(kinds_df) == [(["assign", "hex"],)] * 2
    assert preserves_conflicting_columns(redacted_df)


def test_handles_empty_input(spark):
    assert collect_rows(find_secrets(documents(spark, []))) == []
