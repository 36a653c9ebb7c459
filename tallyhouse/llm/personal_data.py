"""Detect personal data (PII) and the terms that allow re-identification.

Regexes detect the protected entities: email addresses, IP addresses, card and phone numbers.
Masking them is not enough if a name or handle still identifies the person. Following Sánchez and
Batet, "C-sanitized" (2016), an entity c has information content ``-log p(c)``, of which a term t
discloses ``log(p(c | t) / p(c))``, their pointwise mutual information. The disclosed fraction is
the term's *disclosure*: 0 if it is independent of the entity, 1 if it only occurs near the entity.
All probabilities are estimated over the whole corpus.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    format_string,
    inline,
    log,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.measures import sum_if
from tallyhouse.llm.arrays import distinct, to_list_array, sizes_to_offsets
from tallyhouse.llm.frames import (
    join_findings,
    document_key,
    map_texts,
    quoted_col,
    build_output_schema,
    clean_text_col,
)
from tallyhouse.llm.spans import (
    SPANS_ARROW_TYPE,
    SPANS_TYPE,
    Detector,
    detect_spans,
    redact_spans,
)
from tallyhouse.llm.texts import extract_normalized_words, text_batch_slices
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize

# Bloom filter size in bits per term, capped at 32 MB in total.
BLOOM_BITS_PER_TERM = 256
BLOOM_MAX_BITS = 1 << 28

# Each term sets four bits in one 64-bit block. Their positions come from its hash at these shifts.
BLOOM_PROBE_SHIFTS = (32, 38, 44, 50)

# A task flushes its partial counts once they exceed this many terms.
TERMS_PER_TASK = 1_000_000


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip_address(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match[0])
    luhn_terms = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        14 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0
    )


def _is_phone_number(match: re.Match) -> bool:
    return 10 <= len(_extract_digits(match[0])) <= 15


EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
DETECTORS = (
    Detector(
        "email",
        rf"{EMAIL_LOCAL_CHARS}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        opening=EMAIL_LOCAL_CHARS,
    ),
    Detector("ip", r"[0-9]+(?:\.[0-9]+){3}", _is_ip_address, opening="[0-9]"),
    Detector("card", r"[0-9](?:[ -]?[0-9]){13,}", _is_card_number),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
)
ENTITY_KINDS = tuple(detector.kind for detector in DETECTORS)
TERM_KINDS = ("identifier", "hint")


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for deciding whether a term discloses an entity.

    A term co-occurs with an entity if it is within ``context_words`` of it. One co-occurrence may
    be coincidental, so a pair must appear in ``min_contexts`` distinct contexts; duplicate passages
    count once. A term is a ``hint`` once its disclosure reaches ``generalise_at``, and an
    ``identifier`` once it reaches ``remove_at``.
    """

    context_words: int = 10
    min_contexts: int = 2
    generalise_at: float = 0.95
    remove_at: float = 0.999


def find_personal_data(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add the ``spans`` of entities and revealing terms, and the ``sanitised_text``, to each row.

    Entities are replaced by their kind, hints are generalised to the entity kind they disclose, and
    identifiers are removed. Revealing terms are redacted wherever they occur, even in documents
    that contain no entity. Spans of different entity kinds may overlap.

    Null or empty texts have no spans and are unchanged. All rows are kept, including those with
    null or duplicate ids, and identical texts get identical spans.
    """
    join_key = document_key(id_column, text_column)
    texts = docs.select(
        join_key.alias("document"), clean_text_col(text_column).alias("text")
    )
    terms = materialize(find_revealing_terms(docs, policy, text_column))
    output_fields = f"entities {SPANS_TYPE}, words array<struct<term:bigint,start:bigint,end:bigint>>"
    extract_fn = partial(_extract_entities_and_terms, sieve=_build_bloom_filter(terms))
    detections = materialize(
        map_texts(
            texts, extract_fn, build_output_schema(texts, "document", output_fields)
        )
    )

    is_identifier = col("disclosure") >= policy.remove_at
    term_span = struct(
        "start",
        "end",
        when(is_identifier, "identifier").otherwise("hint").alias("kind"),
        when(is_identifier, "")
        .otherwise(format_string("[%s hint]", "kind"))
        .alias("replacement"),
    )
    term_matches = lookup_join(
        detections.select("document", inline("words")), terms, "term"
    )
    spans = term_matches.select("document", term_span.alias("span")).union(
        detections.select("document", explode("entities"))
    )
    spans_by_document = spans.groupBy("document").agg(sort_array(collect_set("span")))
    return (
        join_findings(docs, join_key, spans_by_document, "spans")
        .withColumn("spans", coalesce("spans", array().cast(SPANS_TYPE)))
        .withColumn(
            "sanitised_text", redact_spans(quoted_col(text_column), col("spans"))
        )
    )


def find_revealing_terms(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    text_column: str = "text",
) -> DataFrame:
    """Return each revealing ``term`` hash, its max ``disclosure`` and that entity's ``kind``."""
    texts = docs.select(clean_text_col(text_column).alias("text"))
    schema = "kind string, value string, words array<bigint>, new_words array<bigint>"
    mentions = map_texts(
        texts, partial(_extract_mentions, reach=policy.context_words), schema
    )
    entity = xxhash64("kind", "value").alias("entity")
    mentions = mentions.groupBy(entity, "kind", "words", "new_words").count()
    mentions = materialize(mentions.withColumn("context", xxhash64("words")))
    entities = mentions.groupBy("entity").agg(
        count_distinct("context").alias("all_contexts")
    )
    cooccurrences = materialize(
        mentions.withColumn("term", explode(array_distinct("words")))
        .groupBy("entity", "kind", "term")
        .agg(
            count_distinct("context").alias("contexts"),
            sum_if(array_contains("new_words", col("term")), "count").alias("together"),
        )
        .where(col("contexts") >= policy.min_contexts)
    )
    count_fn = partial(
        _count_document_frequencies, sieve=_build_bloom_filter(cooccurrences)
    )
    frequencies = texts.mapInArrow(count_fn, "term bigint, documents bigint").groupBy(
        "term"
    )
    frequencies = frequencies.agg(F.sum("documents").alias("documents"))

    term_only_count = col("documents") - col("together")
    prior = col("all_contexts") / (col("all_contexts") + docs.count())
    posterior = col("contexts") / (col("contexts") + term_only_count)
    disclosure = (log(posterior / prior) / -log(prior)).alias("disclosure")
    return (
        lookup_join(lookup_join(cooccurrences, entities, "entity"), frequencies, "term")
        .where(disclosure >= policy.generalise_at)
        .groupBy("term")
        .agg(F.max(struct(disclosure, "kind")).alias("strongest"))
        .select("term", "strongest.*")
    )


def _build_bloom_filter(terms: DataFrame) -> Broadcast:
    """Build and broadcast a bounded-size Bloom filter of the given terms.

    It only reduces shuffle volume. An exact join always follows, which removes false positives.
    """
    num_bits = min(BLOOM_BITS_PER_TERM << terms.count().bit_length(), BLOOM_MAX_BITS)
    block_idx = col("term").bitwiseAND(num_bits // 64 - 1).alias("cell")
    mask_sql = " | ".join(
        f"shiftleft(1L, int((term >> {shift}) & 63))" for shift in BLOOM_PROBE_SHIFTS
    )
    set_bits = expr(f"bit_or({mask_sql}) AS set")
    blocks = terms.groupBy(block_idx).agg(set_bits).toArrow()
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[blocks["cell"].to_numpy()] = blocks["set"].to_numpy()
    return terms.sparkSession.sparkContext.broadcast(bitmap)


def _bloom_might_contain(terms: np.ndarray, sieve: Broadcast) -> np.ndarray:
    bitmap = sieve.value
    blocks = bitmap.take(terms & (len(bitmap) - 1))
    hits = np.flatnonzero(blocks)
    for shift in BLOOM_PROBE_SHIFTS:
        hits = hits[(blocks[hits] >> (terms[hits] >> shift & 63)) & 1 == 1]
    return hits


class _Words:
    """Hashes and code point offsets of the words that fall outside the given spans."""

    def __init__(
        self, texts: pa.Array, spans: list[list], sieve: Broadcast | None = None
    ):
        batch, words, hashes = extract_normalized_words(texts)
        selected = (
            _bloom_might_contain(hashes.view(np.int64), sieve) if sieve else slice(None)
        )
        row_ids = words.owners[selected]
        starts = batch.characters_before(words.starts[selected], row_ids)
        ends = batch.characters_before(words.ends[selected], row_ids)
        keep_mask = np.ones(len(row_ids), bool)
        offsets = row_ids.searchsorted(np.arange(len(texts) + 1))
        for lo, hi, doc_spans in zip(offsets, offsets[1:], spans):
            for span in doc_spans:
                num_before = ends[lo:hi].searchsorted(span.start, "right")
                keep_mask[
                    lo + num_before : lo + starts[lo:hi].searchsorted(span.end)
                ] = False
        self.terms = hashes.view(np.int64)[selected][keep_mask]
        self.starts = starts[keep_mask]
        self.ends = ends[keep_mask]
        self.offsets = row_ids[keep_mask].searchsorted(np.arange(len(texts) + 1))


def _extract_mentions(rows: pa.RecordBatch, reach: int) -> dict:
    """Extract each entity mention with up to ``reach`` context ``words`` on either side.

    ``new_words`` are those not seen around an earlier mention of that entity in the same text.
    """
    spans = detect_spans(rows["text"], DETECTORS)
    texts = rows["text"].filter(pa.array(map(bool, spans), pa.bool_()))
    spans = [doc_spans for doc_spans in spans if doc_spans]
    words = _Words(texts, spans)
    columns: dict[str, list] = {"kind": [], "value": [], "words": [], "new_words": []}
    for text, doc_spans, (lo, hi) in zip(
        texts.tolist(), spans, pairwise(words.offsets)
    ):
        seen_by_entity: dict[tuple[str, str], set[int]] = {}
        for start, end, kind, _ in doc_spans:
            value = (
                text[start:end].lower()
                if kind in ("email", "ip")
                else _extract_digits(text[start:end])
            )
            position = lo + words.starts[lo:hi].searchsorted(start)
            context = words.terms[
                max(lo, position - reach) : min(hi, position + reach)
            ].tolist()
            seen = seen_by_entity.setdefault((kind, value), set())
            for column, item in zip(
                columns.values(), (kind, value, context, {*context} - seen)
            ):
                column.append(item)
            seen.update(context)
    return columns


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch], sieve: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield a task's partial document frequencies for the terms that pass the Bloom filter."""

    def count_batch(texts: pa.Array) -> pa.Table:
        _, words, hashes = extract_normalized_words(texts)
        hits = _bloom_might_contain(hashes.view(np.int64), sieve)
        terms = pa.array(hashes.view(np.int64)[hits]).dictionary_encode()
        term_doc_keys = (
            terms.indices.to_numpy().astype(np.int64) * len(texts) + words.owners[hits]
        )
        doc_counts = np.bincount(distinct(term_doc_keys) // len(texts))
        return pa.table({"term": terms.dictionary, "documents": doc_counts})

    totals: list[pa.Table] = []
    for texts in (batch["text"] for batch in batches):
        partials = pa.concat_tables(
            [
                *totals,
                *(count_batch(texts[chunk]) for chunk in text_batch_slices(texts)),
            ]
        )
        merged = partials.group_by("term", use_threads=False).aggregate(
            [("documents", "sum")]
        )
        totals = [merged.rename_columns({"documents_sum": "documents"})]
        if len(merged) > TERMS_PER_TASK:
            yield from totals.pop().to_batches()
    for remaining in totals:
        yield from remaining.to_batches()


def _extract_entities_and_terms(rows: pa.RecordBatch, sieve: Broadcast) -> dict:
    """Extract entities and words that pass the Bloom filter, skipping documents with neither."""
    spans = detect_spans(rows["text"], DETECTORS)
    words = _Words(rows["text"], spans, sieve)
    word_counts = np.diff(words.offsets)
    matched_rows = np.flatnonzero(word_counts + [len(doc_spans) for doc_spans in spans])
    fields = {"term": words.terms, "start": words.starts, "end": words.ends}
    candidate_terms = pa.StructArray.from_arrays(fields.values(), fields)
    return {
        "document": rows["document"].take(matched_rows),
        "entities": pa.array([spans[i] for i in matched_rows], SPANS_ARROW_TYPE),
        "words": to_list_array(
            sizes_to_offsets(word_counts[matched_rows]), candidate_terms
        ),
    }
