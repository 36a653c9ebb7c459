import hashlib

import pytest

from tallyhouse.llm import queries
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.session import override_settings
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.test_personal_data import reference_entities
from tests.llm.test_secret_scan import reference_secrets


@pytest.mark.parametrize(
    "name", ["url_verdicts", "near_duplicate_groups", "deduplicated_lines"]
)
def test_query_matches_sql_definition(spark, medium_data, name):
    views_sql = "".join(
        f"CREATE VIEW {table} AS FROM '{medium_data}/{table}.parquet';"
        for table in ("documents", "pages")
    )
    result_df = getattr(queries, name)(spark, medium_data)
    assert_matches_sql(
        result_df, views_sql + queries.read_sql_definition(name), medium_data
    )


@pytest.mark.parametrize(
    ("query", "plain", "kinds"),
    [
        (
            queries.personal_data_spans,
            reference_entities,
            ["email", "ip", "card", "phone"],
        ),
        (queries.secret_spans, reference_secrets, ["assign", "access", "hex"]),
    ],
)
def test_span_reports_include_all_regex_matches_with_few_false_positives(
    spark, medium_data, query, plain, kinds
):
    texts_by_id = dict(
        collect_rows(queries.read_table(spark, medium_data).select("doc_id", "text"))
    )
    report = collect_rows(query(spark, medium_data))
    false_positives = 0
    for doc_id, *counts, digest, reported_labels in report:
        spans = sorted(plain(texts_by_id[doc_id]), key=lambda span: span[0])
        expected_labels = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert counts == [sum(span[2] == kind for span in spans) for kind in kinds]
        assert digest == hashlib.sha256(",".join(expected_labels).encode()).hexdigest()
        assert [
            label for label in reported_labels.split(",") if label in expected_labels
        ] == expected_labels
        false_positives += bool(reported_labels and not expected_labels)
    assert len(report) == len(texts_by_id) and false_positives <= 0.005 * len(
        texts_by_id
    )


def test_documents_are_contaminated_iff_they_contain_a_benchmark_item(
    spark, medium_data
):
    items = [
        row.text.lower()
        for row in queries.read_table(spark, medium_data, "benchmark").collect()
    ]
    docs = queries.read_table(spark, medium_data).collect()
    expected = {
        row.doc_id: any(item in row.text.lower() for item in items) for row in docs
    }
    leaks_df = queries.benchmark_leaks(spark, medium_data).select(
        "doc_id", "contaminated"
    )
    assert dict(collect_rows(leaks_df)) == expected and any(expected.values())


@pytest.fixture(scope="module")
def scattered_data(spark, small_data, tmp_path_factory):
    """Repartition each small table into multiple files with a different row order."""
    output_dir = tmp_path_factory.mktemp("scattered")
    for name in ("documents", "pages", "benchmark"):
        df = queries.read_table(spark, small_data, name)
        df.repartition(5).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.personal_data_spans,
        queries.document_languages,
        queries.secret_spans,
        queries.token_counts,
        queries.packed_sequences,
        queries.benchmark_leaks,
        queries.near_duplicate_groups,
        queries.deduplicated_lines,
    ],
)
def test_results_are_independent_of_file_layout_batch_size_and_broadcasts(
    spark, small_data, scattered_data, monkeypatch, query
):
    expected = collect_rows(query(spark, small_data))
    monkeypatch.setattr(broadcast_if_small, "__defaults__", (-1,))
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        "spark.sql.shuffle.partitions": 3,
    }
    with override_settings(spark, settings):
        assert_same_rows(query(spark, scattered_data), expected)
