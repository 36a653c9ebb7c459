import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import inline, lit

from tallyhouse.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from tallyhouse.operators.frames import create_literal_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)


def make_benchmark(spark, texts):
    return create_literal_df(
        spark, list(enumerate(texts)), "item_id bigint, text string"
    )


def get_leak_rows(spark, texts, items, **options):
    leaks_df = find_leaks(
        documents(spark, texts),
        make_benchmark(spark, items),
        LeakSearchConfig(**options),
    )
    return collect_rows(leaks_df.select("doc_id", inline("leaks")))


def brute_force_leaks(texts, items):
    def get_shingles(words):
        return {tuple(words[n : n + 5]) for n in range(len(words) - 4)}

    shingle_sets = [get_shingles(item.split()) for item in items]
    frequencies = Counter(
        shingle for item_shingles in shingle_sets for shingle in item_shingles
    )
    weights = {
        shingle: math.ceil(1000 * math.log1p(len(items) / n))
        for shingle, n in frequencies.items()
    }
    similarities = {}
    for doc_id, words in enumerate(map(str.split, texts)):
        doc_shingles = get_shingles(words)
        for item_id, (item, item_shingles) in enumerate(zip(items, shingle_sets)):
            windows = (
                words[n : n + len(item.split())]
                for n in range(len(words))
                if doc_shingles & item_shingles
            )
            max_overlap = max(
                (
                    sum(map(weights.get, get_shingles(window) & item_shingles))
                    for window in windows
                ),
                default=0,
            )
            similarities[doc_id, item_id] = max_overlap / sum(
                map(weights.get, item_shingles)
            )
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


@pytest.mark.parametrize("block_words", [100_000, 700])
def test_leaks_match_brute_force(spark, block_words):
    rng = random.Random(9)
    items = [
        f"{generate_text('template', 8)} {generate_text(n, rng.randint(6, 70))}"
        for n in range(40)
    ]

    def replace_random_words(item, num_edits):
        return replace_words(item, *rng.sample(range(len(item.split())), num_edits))

    texts = [
        f"{generate_text(-n, 15)} {replace_random_words(item, n % 3)} {generate_text(n + 0.5, 9)}"
        for n, item in enumerate(items * 6, start=1000)
    ]
    expected = brute_force_leaks(texts, items)
    actual = {
        row[:2]: row[2]
        for row in get_leak_rows(spark, texts, items, block_words=block_words)
    }
    assert all(
        similarity == pytest.approx(expected[pair])
        for pair, similarity in actual.items()
    )
    assert all(
        pair in actual for pair, similarity in expected.items() if similarity == 1
    )
    assert len(actual) == len(expected) > 132


@pytest.mark.parametrize(("words", "run"), [(44, 4), (50, 4), (150, 20)])
def test_detects_leaks_with_consecutive_words_replaced(spark, words, run):
    # The items and their edits are synthetic. Most retain 0.8 to 0.84 of the shingle weight.
    rng = random.Random(words)
    items = [generate_text(n, words) for n in range(40)]

    def replace_random_span(item):
        start = rng.randint(0, words - run)
        return replace_words(item, *range(start, start + run))

    texts = [
        f"{generate_text('a', 9)} {replace_random_span(item)} {generate_text('z', 9)}"
        for item in items * 4
    ]
    expected = brute_force_leaks(texts, items)
    actual = {row[:2]: row[2] for row in get_leak_rows(spark, texts, items)}
    assert len(actual) == len(expected) == len(texts)
    assert actual == pytest.approx(expected)
    assert drop_contaminated(
        documents(spark, texts), make_benchmark(spark, items)
    ).isEmpty()


def test_repetitive_texts_with_insertions_and_deletions_match_brute_force(spark):
    # Synthetic texts use a three-word vocabulary so that shingles repeat within and across items.
    rng = random.Random(3)

    def sample_words(min_words, max_words):
        return rng.choices(
            ["la", "di", "do"], [6, 2, 1], k=rng.randint(min_words, max_words)
        )

    def splice_random_words(words):
        position = rng.randint(0, len(words))
        return (
            words[:position]
            + sample_words(0, 3)
            + words[position + rng.randint(0, 3) :]
        )

    items = sorted({" ".join(sample_words(5, 40)) for _ in range(25)})
    texts = [
        " ".join(
            sample_words(0, 9) + splice_random_words(item.split()) + sample_words(0, 9)
        )
        for item in items * 4
    ]
    actual = {row[:2]: row[2] for row in get_leak_rows(spark, texts, items)}
    assert actual == pytest.approx(brute_force_leaks(texts, items)) and len(actual) > 50


def test_detects_leaks_regardless_of_position_case_and_punctuation(spark):
    item = "¿Qué dijo el niño, al ver la luna llena?"
    long_item = generate_text("long item", 400)
    uppercase_item = "QUÉ!! DIJO EL NIÑO\nAL | VER LA LUNA LLENA"
    padding = generate_text(1, 8188)
    texts = [
        item,
        f"😀 {uppercase_item}",
        f"{padding} {item}",
        "qué dijo el niño al",
        "ver la luna llena",
    ]
    assert_same_rows(
        get_leak_rows(
            spark,
            [*texts, f"so {long_item}", "say forty two"],
            [item, long_item, "Forty-two"],
        ),
        [
            (0, 0, 1.0, 1, len(item) - 1),
            (1, 0, 1.0, 2, 2 + len(uppercase_item)),
            (2, 0, 1.0, len(padding) + 2, len(padding) + len(item)),
            (5, 1, 1.0, 3, 3 + len(long_item)),
            (6, 2, 1.0, 4, 13),
        ],
    )


def test_handles_edge_case_rows_and_items(spark):
    item = generate_text("item", 20)
    rows = [
        *EDGE_CASE_ROWS,
        (None, item),
        (5, item),
        (9, f"{item} " * 500),
        (9, f"{item} " * 500),
    ]
    benchmark_df = make_benchmark(spark, [None, "", "?!", item, item]).withColumn(
        "item_id", lit(None).cast("int")
    )
    decontaminated_df = drop_contaminated(
        with_conflicting_columns(documents(spark, rows)),
        with_conflicting_columns(benchmark_df),
    )
    assert_same_rows(decontaminated_df.select("doc_id", "text"), EDGE_CASE_ROWS)
    assert preserves_conflicting_columns(decontaminated_df)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        get_leak_rows(spark, [], [generate_text(1)])
        == get_leak_rows(spark, [generate_text(1)], [])
        == []
    )
