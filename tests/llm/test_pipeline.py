import pytest

import corpus_pipeline
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.session import materialize
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_words,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEM = generate_text("item", 25)
FOOTER = "home\nabout us\ncontact"


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_literal_df(spark, [(1, ITEM)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def make_corpus(spark, rows):
    lang_overrides = {20: None, 26: None}
    document_rows = [
        (
            doc_id,
            text,
            lang_overrides.get(doc_id, "xx"),
            None,
            len(text) if text else None,
        )
        for doc_id, text in rows
    ]
    return create_literal_df(spark, document_rows, DOCUMENTS_SCHEMA)


def test_each_stage_drops_expected_rows_and_handles_edge_cases(spark, folder):
    texts_by_id = {
        20: f"{generate_text(20)}\n{FOOTER}",
        21: f"{generate_text(21)}\n{FOOTER}",
        22: FOOTER,
        23: generate_text(23, 200),
        24: replace_words(generate_text(23, 200), 50),
        25: f"{generate_text(25)} {ITEM}",
        26: "только незнакомые слова",
    }
    docs_df = with_conflicting_columns(
        make_corpus(spark, [*EDGE_CASE_ROWS, *texts_by_id.items()])
    )
    remaining_ids = [doc_id for (doc_id,) in collect_rows(docs_df.select("doc_id"))]
    expected_dtypes = docs_df.dtypes
    dropped_ids_by_stage = [[1, 2, 3, None, 26], [22], [4, 5, 24], [25]]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs_df = materialize(stage(spark, docs_df, folder))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert_same_rows(docs_df.select("doc_id"), zip(remaining_ids))
        assert docs_df.dtypes == expected_dtypes
    assert preserves_conflicting_columns(docs_df)
    assert collect_rows(docs_df.where("doc_id = 21").select("text", "n_chars")) == [
        (generate_text(21), len(generate_text(21)))
    ]
    packed_df = corpus_pipeline.pack(spark, docs_df, folder)
    assert_same_rows(packed_df.where("piece = 0").select("doc_id"), zip(remaining_ids))


@pytest.mark.parametrize(
    "texts", [[], [generate_text(1), generate_text(1), ITEM, None]]
)
def test_run_packs_documents_that_pass_all_stages(spark, folder, texts):
    make_corpus(spark, enumerate(texts)).write.parquet(f"{folder}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, folder).select(
        "doc_id", "sequence_id", "offset"
    )
    assert collect_rows(packed_df) == [(0, 0, 0)][: len(texts)]
