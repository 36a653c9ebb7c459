"""Secret detection using known credential patterns and statistical randomness tests.

Every long token gets a p-value from :mod:`tallyhouse.llm.randomness`. The p-values of truly random
tokens are uniform between 0 and 1, while those of names, paths and words cluster near 0, though
shorter ones score higher by chance more often. The p-values of the whole corpus are therefore
stratified by encoding and length, and each stratum gets the lowest threshold that controls its
false discovery rate.
"""

from collections import defaultdict
from collections.abc import Mapping
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tallyhouse.llm.arrays import deterministic_random_uint64
from tallyhouse.llm.frames import (
    map_texts,
    quoted_col,
    apply_text_udf,
    clean_text_col,
    with_struct_fields,
)
from tallyhouse.llm.randomness import (
    ALPHABETS,
    LONG_TOKEN_LENGTH,
    infer_encoding,
    score_randomness,
)
from tallyhouse.llm.spans import (
    SPANS_ARROW_TYPE,
    SPANS_TYPE,
    Detector,
    Span,
    detect_spans,
    redact_spans,
)
from tallyhouse.llm.texts import TextBatch

# Minimum secret length, for both pattern matching and the randomness tests.
MIN_SECRET_LENGTH = 12

DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[1]) >= MIN_SECRET_LENGTH,
    ),
    Detector("access", "AKIA[A-Z0-9]{14,}"),
    Detector("hex", "[0-9a-f]{16,}"),
)
PATTERN_KINDS = tuple(detector.kind for detector in DETECTORS)
RANDOM_KIND = "random"

TOKEN_CHARACTERS = frozenset("".join(ALPHABETS.values()))

# Number of equal-width p-value bins. A token in the lowest bin has failed the randomness tests.
BINS = 200

# The fraction of uniformly distributed p-values in or above each bin.
UNIFORM_TAIL_PROBABILITIES = 1 - np.arange(BINS) / BINS

# Number of random tokens simulated to estimate the p-value distribution of short tokens.
NUM_SIMULATED_TOKENS = 20_000

Stratum = tuple[int, int]


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = 0.05,
    min_length: int = MIN_SECRET_LENGTH,
    text_column: str = "text",
) -> DataFrame:
    """Add the ``spans`` of detected secrets and the ``redacted_text`` to each row.

    Spans of kind ``assign``, ``access`` and ``hex`` are pattern matches and may overlap. A span of
    kind ``random`` is a token of at least ``min_length`` characters that passes the randomness tests
    and is not already covered by a pattern. Shorter words and names are likelier false positives.

    A null or empty text has no spans and is left unchanged. Rows are evaluated on their text alone,
    so duplicate rows and rows without an id are handled like any other.
    """
    thresholds = fit_thresholds(docs, false_discovery_rate, min_length, text_column)
    scan = partial(_spans, thresholds=thresholds, min_length=min_length)
    spans = struct(apply_text_udf(scan, SPANS_TYPE, text_column).alias("spans"))
    docs_with_spans = with_struct_fields(docs, spans, ["spans"])
    return docs_with_spans.withColumn(
        "redacted_text", redact_spans(quoted_col(text_column), col("spans"))
    )


def fit_thresholds(
    docs: DataFrame,
    false_discovery_rate: float,
    min_length: int,
    text_column: str = "text",
) -> dict[Stratum, int]:
    """Return the lowest p-value bin to report for each (encoding, length band) in the corpus."""
    texts = docs.select(clean_text_col(text_column).alias("text"))
    schema = "encoding int, band int, bin int"
    scores = map_texts(
        texts, lambda batch: _score_tokens(batch["text"], min_length), schema
    )
    histograms: dict[Stratum, np.ndarray] = defaultdict(lambda: np.zeros(BINS))
    # Safe to collect: at most 9 encodings x 63 bands x 200 bins, regardless of corpus size.
    for encoding, band, bin_index, token_count in (
        scores.groupBy(scores.columns).count().collect()
    ):
        histograms[encoding, band][bin_index] = token_count
    return {
        stratum: find_threshold_bin(
            counts, false_discovery_rate, _null_tail_probabilities(*stratum)
        )
        for stratum, counts in histograms.items()
    }


def find_threshold_bin(
    histogram: np.ndarray,
    false_discovery_rate: float,
    tail_probs: np.ndarray = UNIFORM_TAIL_PROBABILITIES,
) -> int:
    """Return the lowest threshold bin whose estimated false discovery rate is within the target.

    As in Storey's estimator, the number of random tokens is inferred from the upper half of the
    p-values. Any tail count above what ``tail_probs`` predicts for them counts as false discoveries.
    """
    tail_counts = np.cumsum(histogram[::-1])[::-1]
    expected_random = (tail_counts[BINS // 2] + 1) / tail_probs[BINS // 2] * tail_probs
    meets_target = tail_counts - expected_random <= false_discovery_rate * tail_counts
    return 1 + int(meets_target[1:].argmax())


def _null_tail_probabilities(encoding: int, band: int) -> np.ndarray:
    """Return the fraction of a stratum's random tokens expected in or above each bin.

    Short random tokens land in the upper half more often than a uniform distribution predicts, so
    assuming uniformity would overestimate their number and report words as secrets. Their tail
    probabilities are simulated instead, at the band's minimum length.
    """
    length = ceil(2 ** (band / 2))
    if encoding < 0 or not 1 < length < LONG_TOKEN_LENGTH:
        return UNIFORM_TAIL_PROBABILITIES
    alphabet = np.array(list(list(ALPHABETS.values())[encoding]))
    samples = alphabet[
        deterministic_random_uint64(NUM_SIMULATED_TOKENS * length) % len(alphabet)
    ].view(f"U{length}")
    p_values = np.sort(
        score_randomness(samples.tolist(), np.full(NUM_SIMULATED_TOKENS, encoding))
    )
    return 1 - p_values.searchsorted(np.arange(BINS) / BINS) / NUM_SIMULATED_TOKENS


def _score_tokens(texts: pa.Array, min_length: int) -> dict[str, np.ndarray]:
    """Return the text index, position, stratum and bin of each token of at least ``min_length``.

    There are two length bands per doubling of length. One band is split at ``LONG_TOKEN_LENGTH`` so
    that the many shorter names do not mask slightly longer keys.
    """
    batch = TextBatch(texts)
    runs = batch.runs(batch.where(TOKEN_CHARACTERS.__contains__))
    candidates = np.flatnonzero(runs.ends - runs.starts >= min_length)
    starts = runs.starts[candidates]
    ends = runs.ends[candidates]
    text_indices = runs.offsets.searchsorted(candidates, "right") - 1
    tokens = batch.strings(starts, ends)
    lengths = ends - starts
    encodings = np.fromiter(map(infer_encoding, tokens), np.int32)
    return {
        "text": text_indices,
        "start": batch.characters_before(starts, text_indices),
        "length": lengths,
        "encoding": encodings,
        "band": (2 * np.log2(lengths)).astype(np.int32)
        + (lengths >= LONG_TOKEN_LENGTH),
        "bin": np.minimum(score_randomness(tokens, encodings) * BINS, BINS - 1).astype(
            np.int32
        ),
    }


def _spans(
    texts: pa.Array, thresholds: Mapping[Stratum, int], min_length: int
) -> pa.Array:
    spans = detect_spans(texts, DETECTORS)
    coverage_masks: dict[int, np.ndarray] = {}
    score_columns = (
        column.tolist() for column in _score_tokens(texts, min_length).values()
    )
    for text_index, start, length, encoding, band, bin_index in zip(*score_columns):
        if bin_index < thresholds.get((encoding, band), BINS):
            continue
        if text_index not in coverage_masks:
            coverage_masks[text_index] = _span_coverage_mask(spans[text_index])
        if coverage_masks[text_index][start : start + length].sum() < length:
            spans[text_index].append(
                Span(start, start + length, RANDOM_KIND, f"[{RANDOM_KIND}]")
            )
    return pa.array(map(sorted, spans), SPANS_ARROW_TYPE)


def _span_coverage_mask(spans: list[Span]) -> np.ndarray:
    """Return a boolean mask of the characters covered by any span, up to the largest span end."""
    mask = np.zeros(max((span.end for span in spans), default=0), bool)
    for span in spans:
        mask[span.start : span.end] = True
    return mask
