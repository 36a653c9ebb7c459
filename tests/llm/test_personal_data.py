"""All addresses, card numbers, phone numbers and names in this module are synthetic."""

import math
import random
import re

import pyarrow as pa
import pytest

from tallyhouse.llm.personal_data import (
    DETECTORS,
    DisclosurePolicy,
    find_personal_data,
    find_revealing_terms,
)
from tallyhouse.llm.spans import detect_spans
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    doubled = [2 * n - 9 * (n > 4) for n in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda candidate: 14 <= len(extract_digits(candidate)) <= 19
        and passes_luhn(extract_digits(candidate)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
    ),
}


def reference_entities(text):
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_detectors_match_reference_regexes():
    rng = random.Random(2)
    fragments = [
        *"a@.+- _é(",
        "1",
        "25",
        "256",
        "0001",
        "4111 1111",
        "1111",
        "b.c",
        "1.2.",
        "😀",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(30_000)
    ]
    spans_per_text = detect_spans(pa.array(texts), DETECTORS)
    assert [[span[:3] for span in spans] for spans in spans_per_text] == [
        sorted(reference_entities(text)) for text in texts
    ]
    assert {span.kind for spans in spans_per_text for span in spans} == set(
        REFERENCE_RULES
    )


def test_long_non_matching_runs_take_linear_time():
    text = f"{'a' * 500_000} {'7' * 500_000}.1.1.1 a@b.c"
    assert [span.kind for span in detect_spans(pa.array([text]), DETECTORS)[0]] == [
        "email"
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus where two terms co-occur with one email address.

    Zorblat appears only with that address; Quillton also appears once without it.
    """
    email_texts = [
        f"{generate_text(n, 3)} the Zorblat of Quillton zb@example.org"
        for n in range(4)
    ]
    duplicate_texts = ["the Hapax beside 10.0.0.1"] * 5
    clean_texts = [f"the {generate_text(n, 20)} of" for n in range(100, 290)]
    return documents(
        spark, [*email_texts, "Él vive en QUILLTON.", *duplicate_texts, *clean_texts]
    )


def test_disclosure_is_mutual_information_over_information_content(corpus):
    terms_df = find_revealing_terms(corpus, DisclosurePolicy(generalise_at=0.5))
    prior = 4 / 204
    expected = [(1.0, "email"), (math.log(4 / 5 / prior) / -math.log(prior), "email")]
    assert_same_rows(terms_df.drop("term"), expected)


def test_revealing_terms_are_removed_or_generalised_in_all_documents(corpus):
    sanitised_df = find_personal_data(corpus, DisclosurePolicy(generalise_at=0.9))
    changed_texts = dict(
        collect_rows(
            sanitised_df.where("size(spans) > 0").select("doc_id", "sanitised_text")
        )
    )
    assert changed_texts == {
        **{n: f"{generate_text(n, 3)} the  of [email hint] [email]" for n in range(4)},
        4: "Él vive en [email hint].",
        **dict.fromkeys(range(5, 10), "the Hapax beside [ip]"),
    }


def test_handles_edge_case_rows(spark):
    overlapping = "😀 +1 192.168.100.200 x"
    rows = [
        *EDGE_CASE_ROWS,
        (None, overlapping),
        (None, overlapping),
        (6, f"{generate_text(0, 90_000)} a@b.c"),
    ]
    sanitised_df = find_personal_data(
        with_conflicting_columns(documents(spark, rows), "spans", "term")
    )
    expected = [
        (None, "😀 [phone] x"),
        (None, "😀 [phone] x"),
        (6, f"{generate_text(0, 90_000)} [email]"),
    ]
    assert_same_rows(
        sanitised_df.select("doc_id", "sanitised_text"), [*EDGE_CASE_ROWS, *expected]
    )
    assert preserves_conflicting_columns(sanitised_df)


def test_handles_empty_input(spark):
    assert collect_rows(find_personal_data(documents(spark, []))) == []
