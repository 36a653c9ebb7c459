"""Word-based language identification with backoff to character n-grams.

Implements Jauhiainen et al., "HeLI" (2016). A word in the vocabulary of any language is scored by
its log frequency in each language. An out-of-vocabulary word is scored by the mean over its longest
known character n-grams. The predicted language has the highest total over all words in the text.
"""

import unicodedata
from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    floor,
    get,
    lit,
    log2,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    HashIndex,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from tallyhouse.llm.frames import (
    WorkerCache,
    map_texts,
    quoted_col,
    apply_text_udf,
    clean_text_col,
    with_struct_fields,
)
from tallyhouse.llm.texts import ByteRanges, TextBatch

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
PREDICTION_TYPE = "struct<lang_pred:string,score:double>"

# Texts are sampled by log-scale hash bucket ("draw"). Each bucket grows the sample by about 4%.
DRAWS_PER_DOUBLING = 16

# Smoothing: the relative frequency assumed for a word or n-gram not seen in a language.
UNSEEN_FREQUENCY = 1e-8


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``weights`` has one row per observed ``feature`` and ``language`` pair, with
    a ``gain`` equal to its log frequency relative to that of an unseen feature.
    """

    languages: tuple[str, ...]
    longest_ngram: int
    weights: pa.Table


def fit_language_model(
    labelled_docs: DataFrame,
    max_documents: int = 40_000,
    max_characters: int = 16_000_000,
    longest_ngram: int = 5,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit per-language word and n-gram frequencies on a bounded sample of the labelled rows.

    ``max_documents`` and ``max_characters`` are split evenly across languages. Each language is
    sampled as whole texts in hash order up to its quota, which bounds the model size. Rows with no
    label or no letters are ignored, and duplicate texts count once.
    """
    rows = labelled_docs.select(
        quoted_col(label_column).cast("string"), clean_text_col(text_column)
    )
    rows = rows.toDF("lang", "text").dropna().where(col("text").rlike(r"\p{L}"))
    sample_hash = shiftrightunsigned(xxhash64("text"), 2) + 1
    rows = rows.withColumn("draw", floor(DRAWS_PER_DOUBLING * log2(sample_hash)))
    num_labels = (
        labelled_docs.select(quoted_col(label_column)).dropna().distinct().count()
    )
    if num_labels > MAX_LANGUAGES:
        raise ValueError(
            f"{label_column} has {num_labels} values, too many to be languages"
        )
    cutoffs = _compute_sample_cutoffs(
        rows, max_documents // (num_labels or 1), max_characters // (num_labels or 1)
    )
    languages = tuple(sorted(cutoffs))
    if not languages:
        return LanguageModel(languages, longest_ngram, pa.table({}))

    language_id = (array_position(lit(list(languages)), col("lang")) - 1).cast("int")
    cutoff = get(lit([cutoffs[name] for name in languages]), language_id)
    sample = rows.where(col("draw") <= cutoff).select(
        language_id.alias("language"), "text"
    )
    count_fn = partial(_count_features, longest_ngram=longest_ngram)
    counts = (
        map_texts(
            sample.distinct(),
            count_fn,
            "language int, size int, feature bigint, n bigint",
        )
        .groupBy("language", "size", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by([("feature", "ascending"), ("language", "ascending")])
    )
    group_ids = (
        counts["language"].to_numpy() * (longest_ngram + 1) + counts["size"].to_numpy()
    )
    frequency = counts["n"].to_numpy() / np.bincount(group_ids, counts["n"])[group_ids]
    gains = pa.array(np.log1p(frequency / UNSEEN_FREQUENCY), pa.float32())
    weights = counts.select(["feature", "language"]).append_column("gain", gains)
    return LanguageModel(languages, longest_ngram, weights)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1 to each row, based only on its full text.

    The score is the language's probability among the model's languages, times the fraction of words
    with any known feature, so a text in an unknown script scores near 0. Ties are broken by
    ascending language name. A text that is null or has no letters gets ``und`` with score 0, as
    does every text if the model has no languages.
    """
    return with_struct_fields(
        docs, _prediction_column(docs, model, text_column), ["lang_pred", "score"]
    )


def keep_identified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Filter to rows in one of the model's languages with a score of at least ``min_score``.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(clean_text_col(text_column).rlike(r"\p{L}"))
    prediction = _prediction_column(docs, model, text_column)
    return docs.where(
        (prediction.lang_pred != UNDETERMINED) & (prediction.score >= min_score)
    )


def _prediction_column(
    docs: DataFrame, model: LanguageModel, text_column: str
) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED), lit(0.0)).cast(PREDICTION_TYPE)
    scorer_args = model.languages, model.longest_ngram, model.weights
    scorer = WorkerCache(docs.sparkSession, _LanguageScorer, *scorer_args)
    return apply_text_udf(
        lambda texts: scorer.get().predict(texts), PREDICTION_TYPE, text_column
    )


def _compute_sample_cutoffs(
    rows: DataFrame, max_docs: int, max_chars: int
) -> dict[str, int]:
    """Return each language's last hash bucket within quota. The first is always included."""
    texts = rows.select(
        "lang", "draw", xxhash64("text"), F.length("text").alias("length")
    )
    histogram = (
        texts.distinct().groupBy("lang", "draw").agg(F.count("*"), F.sum("length"))
    )
    cutoffs = {}
    doc_counts = Counter()
    char_counts = Counter()
    # Safe to collect: at most about 1,000 buckets per language, regardless of corpus size.
    for language, bucket, count, length in sorted(histogram.collect()):
        doc_counts[language] += count
        char_counts[language] += length
        within_quota = (
            doc_counts[language] <= max_docs and char_counts[language] <= max_chars
        )
        if within_quota or language not in cutoffs:
            cutoffs[language] = bucket
    return cutoffs


def _is_alphabetic(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


def _split_words(texts: pa.Array) -> tuple[TextBatch, ByteRanges]:
    batch = TextBatch(pc.utf8_lower(texts))
    return batch, batch.runs(batch.where(_is_alphabetic))


class _PaddedWords:
    """Words padded with a space on each side so that n-grams capture word boundaries."""

    def __init__(self, batch: TextBatch, starts: np.ndarray, ends: np.ndarray):
        offsets = sizes_to_offsets(ends - starts + 2)
        padded = batch.data.take(
            concat_ranges(starts - 1, ends - starts + 2), mode="clip"
        )
        padded[offsets[:-1]] = padded[offsets[1:] - 1] = ord(" ")
        self._batch = TextBatch(pa.array([padded.tobytes()]))
        self._characters = np.append(np.flatnonzero(padded & 0xC0 != 0x80), len(padded))
        self._offsets = self._characters.searchsorted(offsets)

    def ngrams(self, word_ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' n-gram hashes and per-word counts. Unigrams exclude the padding."""
        margin = int(size == 1)
        starts = self._offsets[word_ids] + margin
        ends = self._offsets[word_ids + 1] - margin
        counts = np.maximum(ends - starts - size + 1, 0)
        positions = concat_ranges(starts, counts)
        hashes = self._batch.hashes(
            self._characters[positions], self._characters[positions + size]
        )
        return hashes + np.uint64(size), counts


def _count_features(rows: pa.RecordBatch, longest_ngram: int) -> dict:
    """Count occurrences of each word (size 0) and n-gram per language."""
    batch, words = _split_words(rows["text"])
    hashes = batch.hashes(words.starts, words.ends)
    languages = rows["language"].to_numpy()[words.owners]
    _, first_idx, counts = np.unique(
        hashes + languages.astype(np.uint64), True, return_counts=True
    )
    padded_words = _PaddedWords(batch, words.starts[first_idx], words.ends[first_idx])
    tables, word_ids = [], np.arange(len(first_idx))
    for size in range(longest_ngram + 1):
        features, repeats = (
            padded_words.ngrams(word_ids, size) if size else (hashes[first_idx], 1)
        )
        columns = {
            "language": np.repeat(languages[first_idx], repeats),
            "size": np.full(len(features), size, np.int32),
            "feature": features.view(np.int64),
            "n": np.repeat(counts, repeats),
        }
        tables.append(pa.table(columns))
    groups = pa.concat_tables(tables).group_by(
        ["language", "size", "feature"], use_threads=False
    )
    totals = groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
    return {name: totals[name].to_numpy() for name in totals.column_names}


class _LanguageScorer:
    """Scores texts using the model weights as a sparse feature-by-language matrix."""

    def __init__(
        self, languages: tuple[str, ...], longest_ngram: int, weights: pa.Table
    ):
        self._labels = pa.array([*languages, UNDETERMINED])
        self._width = len(languages)
        self._longest_ngram = longest_ngram
        features, self._firsts, self._sizes = np.unique(
            weights["feature"], True, return_counts=True
        )
        self._index = HashIndex.of(features.view(np.uint64))
        self._languages = weights["language"].to_numpy()
        self._gains = weights["gain"].to_numpy()

    def predict(self, texts: pa.Array) -> pa.StructArray:
        batch, words = _split_words(texts)
        row_ids = words.owners
        totals = np.zeros((len(texts), self._width))
        features = self._index.find(batch.hashes(words.starts, words.ends))
        in_vocab = features >= 0
        self._add(
            totals, features[in_vocab], row_ids[in_vocab], np.ones(in_vocab.sum())
        )

        oov_words = _PaddedWords(batch, words.starts[~in_vocab], words.ends[~in_vocab])
        row_ids = row_ids[~in_vocab]
        unscored = np.arange(len(row_ids))
        for size in range(self._longest_ngram, 0, -1):
            ngrams, counts = oov_words.ngrams(unscored, size)
            features = self._index.find(ngrams)
            scored = sizes_to_segment_ids(counts)[features >= 0]
            hits = np.bincount(scored, minlength=len(unscored))
            self._add(
                totals,
                features[features >= 0],
                row_ids[unscored][scored],
                1 / hits[scored],
            )
            unscored = unscored[hits == 0]

        probability = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        unscored_counts = np.bincount(row_ids[unscored], minlength=len(texts))
        coverage = 1 - unscored_counts / np.maximum(np.diff(words.offsets), 1)
        has_letter = segment_sums(batch.where(str.isalpha), batch.offsets) > 0
        labels = self._labels.take(
            np.where(has_letter, totals.argmax(axis=1), self._width)
        )
        scores = probability * coverage * has_letter
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    def _add(
        self,
        totals: np.ndarray,
        features: np.ndarray,
        row_ids: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add each feature's weighted gains to the corresponding row of ``totals``, in place."""
        sizes = self._sizes[features]
        segment_ids = sizes_to_segment_ids(sizes)
        entries = (self._firsts[features] - sizes_to_offsets(sizes)[:-1])[
            segment_ids
        ] + np.arange(len(segment_ids))
        flat_idx = row_ids[segment_ids] * self._width + self._languages[entries]
        gains = self._gains[entries] * weights[segment_ids]
        totals += np.bincount(flat_idx, gains, totals.size).reshape(totals.shape)
