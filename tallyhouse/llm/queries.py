"""Queries that apply each operator to a full table, given a Spark session and a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url)
and ``benchmark`` (item_id, text), each stored as ``<name>.parquet``.
"""

from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tallyhouse.llm.decontamination import find_leaks
from tallyhouse.llm.language import fit_language_model, identify_languages
from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.near_duplicates import find_near_duplicates
from tallyhouse.llm.packing import tokenize_and_split, pack_pieces
from tallyhouse.llm.personal_data import ENTITY_KINDS, TERM_KINDS, find_personal_data
from tallyhouse.llm.pretokens import resolve_tokenizer_path
from tallyhouse.llm.repeated_lines import remove_repeated_lines
from tallyhouse.llm.secret_scan import PATTERN_KINDS, RANDOM_KIND, find_secrets
from tallyhouse.llm.spans import format_spans, filter_spans_by_kind
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.url_filter import apply_url_rules
from tallyhouse.operators.frames import create_literal_df

# URL filter rules for pages, as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_sql_definition(name: str) -> str:
    """Read the DuckDB SQL that defines the expected result of the named query."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of PII, and of terms that reveal it, in each document."""
    return _build_span_report(
        find_personal_data(read_table(spark, data_dir)), ENTITY_KINDS, TERM_KINDS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training."""
    docs = read_table(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(docs, fit_language_model(docs.where(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of credentials and other random-looking tokens in each document."""
    return _build_span_report(
        find_secrets(read_table(spark, data_dir)), PATTERN_KINDS, [RANDOM_KIND]
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 1,024 tokens."""
    docs_with_counts = count_tokens(
        read_table(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return docs_with_counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the position of every piece."""
    return sequence_layout(read_table(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination, with matched items and maximum similarity."""
    docs_with_leaks = find_leaks(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_spans = transform(
        "leaks", lambda leak: concat_ws(":", leak.item_id, leak.start, leak.end)
    )
    return docs_with_leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("bigint").alias("n_items"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        array_join(item_spans, ",").alias("item_spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    minhash = MinHash(shingle_words=3, min_percent=85)
    return find_near_duplicates(read_table(spark, data_dir), minhash)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows across the corpus, keeping the first occurrence of each."""
    deduplicated = remove_repeated_lines(read_table(spark, data_dir))
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with their checksum."""
    pieces = tokenize_and_split(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def _build_span_report(
    docs: DataFrame, base_kinds: Sequence[str], extra_kinds: Sequence[str]
) -> DataFrame:
    """Return counts and a digest of the ``base_kinds`` spans, plus a formatted list of all spans."""
    spans = col("spans")
    return docs.select(
        "doc_id",
        *(
            size(filter_spans_by_kind(spans, kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(
            format_spans(filter_spans_by_kind(spans, *base_kinds), base_kinds), 256
        ).alias("base_sha256"),
        format_spans(spans, [*base_kinds, *extra_kinds]).alias("spans"),
    )
