import math
import re
from collections import Counter

import pytest

from tallyhouse.llm.language import (
    UNSEEN_FREQUENCY,
    fit_language_model,
    identify_languages,
    keep_identified,
)
from tallyhouse.llm.queries import document_languages, read_table
from tallyhouse.operators.frames import create_literal_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

TRAINING_TEXTS = {
    "en": "The king was thinking of the things that no one was singing.",
    "es": "El niño no oyó la canción de la nación, ni la del año.",
}


def make_labelled_texts(spark, rows):
    return create_literal_df(spark, list(rows), "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "unlabelled words"), ("fr", None), ("de", "123")]
    return fit_language_model(
        make_labelled_texts(
            spark, [*TRAINING_TEXTS.items(), *TRAINING_TEXTS.items(), *invalid_rows]
        )
    )


def extract_features(word, size):
    padded = f" {word} "
    ngrams = [padded[n : n + size] for n in range(len(padded) - size + 1)]
    return [ngram for ngram in ngrams if ngram != " "] if size else [word]


def reference_prediction(text):
    def tokenize(text):
        return re.findall(r"[^\W\d_]+", text.lower())

    counts = {
        (language, size): Counter(
            feature
            for word in tokenize(training_text)
            for feature in extract_features(word, size)
        )
        for language, training_text in TRAINING_TEXTS.items()
        for size in range(6)
    }
    scores = dict.fromkeys(TRAINING_TEXTS, 0.0)
    num_scored_words = 0
    for word in tokenize(text):
        for size in (0, 5, 4, 3, 2, 1):
            known_features = [
                feature
                for feature in extract_features(word, size)
                if any(counts[lang, size][feature] for lang in TRAINING_TEXTS)
            ]
            for language in TRAINING_TEXTS:
                feature_counts = counts[language, size]
                weights = (
                    math.log1p(
                        feature_counts[feature]
                        / feature_counts.total()
                        / UNSEEN_FREQUENCY
                    )
                    for feature in known_features
                )
                scores[language] += sum(
                    weight / len(known_features) for weight in weights
                )
            if known_features:
                num_scored_words += 1
                break
    best_language = max(scores, key=scores.get)
    return best_language, num_scored_words / len(tokenize(text)) / sum(
        math.exp(score - scores[best_language]) for score in scores.values()
    )


def test_known_word_and_ngram_backoff_scores_match_reference(spark, model):
    texts = [
        "no",
        "KING",
        "ringing",
        "estación",
        "no привет",
        "мир",
        *(generate_text(n, 2) for n in range(60)),
    ]
    predictions = (
        identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert [row.lang_pred for row in predictions[1:4]] == ["en", "en", "es"]
    for row in predictions:
        language, score = reference_prediction(row.text)
        assert (row.lang_pred, row.score) == (language, pytest.approx(score, abs=1e-4))


def test_held_out_documents_are_identified(spark, medium_data):
    predictions_df = document_languages(spark, medium_data).join(
        read_table(spark, medium_data), "doc_id"
    )
    outcomes = collect_rows(
        predictions_df.where("held_out").selectExpr("lang = lang_pred")
    )
    assert 200 < len(outcomes) < 300 and outcomes.count((True,)) >= 0.98 * len(outcomes)


def test_sampling_limits_model_size_and_keeps_rare_language(spark):
    training_df = make_labelled_texts(
        spark, [("rare", "ñandú"), *(("common", generate_text(n)) for n in range(300))]
    )
    for sample_limit in ({"max_documents": 4}, {"max_characters": 1000}):
        small_model = fit_language_model(training_df, **sample_limit)
        assert (
            small_model.languages == ("common", "rare")
            and len(small_model.weights) < 3000
        )


def test_handles_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (9, "12 \u0301!"), (10, "мир")]), "score"
    )
    predictions_df = identify_languages(docs_df, model)
    undetermined_df = predictions_df.where("lang_pred = 'und' AND score = 0").select(
        "doc_id"
    )
    assert_same_rows(undetermined_df, [(1,), (2,), (3,), (None,), (9,)])
    assert preserves_conflicting_columns(predictions_df)
    assert_same_rows(
        keep_identified(docs_df, model)[["doc_id"]],
        [(n,) for n in (None, 4, 4, 5, 5, 6, 8)],
    )


def test_handles_empty_training_set_or_input(spark, model):
    empty_model = fit_language_model(make_labelled_texts(spark, []))
    docs_df = documents(spark, ["words", "42"])
    assert (
        collect_rows(identify_languages(docs_df, empty_model)[["lang_pred", "score"]])
        == [("und", 0.0)] * 2
    )
    assert collect_rows(keep_identified(docs_df, empty_model)) == [(0, "words")]
    assert collect_rows(identify_languages(documents(spark, []), model)) == []
