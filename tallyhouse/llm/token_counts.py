"""Exact token counts without tokenizing most of the text or shuffling any pre-tokens.

A text's token count is the sum over its pre-tokens. Each task uses a two-tier lookup: a broadcast
table of token counts for frequent pre-tokens, then a per-worker cache that calls the tokenizer on
a miss. Both tiers are purely optimizations and never affect the counts.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, struct

from tallyhouse.llm.arrays import HashIndex, segment_sums
from tallyhouse.llm.frames import (
    WorkerCache,
    apply_text_udf,
    clean_text_col,
    with_struct_fields,
)
from tallyhouse.llm.pretokens import PretokenEncoder, read_tokenizer
from tallyhouse.llm.texts import TextBatch, text_batch_slices

# Number of tasks that scan the sample. Each emits at most ``table_size`` candidate pre-tokens.
SAMPLE_TASKS = 4


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    token_limit: int = 1024,
    table_size: int = 65_536,
    sample_size: int = 4_000,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag to every row.

    Counts match encoding the whole text with the ``tokenizers`` file, without added special tokens,
    truncation or padding. A special token's string inside a text counts as that token. A null or
    empty text has zero bytes and tokens. Each row is counted independently, including duplicates.

    The broadcast table holds up to ``table_size`` of the most frequent pre-tokens in a sample of
    about ``sample_size`` documents.
    """
    spark = docs.sparkSession
    encoder = WorkerCache(spark, PretokenEncoder, read_tokenizer(tokenizer_path))
    texts = docs.select(clean_text_col(text_column).alias("text"))
    sample = texts.sample(min(sample_size / max(docs.count(), 1), 1.0), seed=0)
    hashes, lengths = _find_frequent_pretokens(sample, encoder, table_size)
    table = WorkerCache(
        spark, lambda keys, values: (HashIndex.of(keys), values), hashes, lengths
    )

    n_tokens = apply_text_udf(
        partial(_count_batch_tokens, table=table, encoder=encoder),
        "bigint",
        text_column,
    )
    n_bytes = octet_length(clean_text_col(text_column)).cast("bigint")
    counts = struct(n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
    docs_with_counts = with_struct_fields(docs, counts, ["n_bytes", "n_tokens"])
    return docs_with_counts.withColumn("over_limit", col("n_tokens") > token_limit)


def _find_frequent_pretokens(
    sample: DataFrame, encoder: WorkerCache[PretokenEncoder], table_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and token counts of the sample's most frequent pre-tokens."""

    def find_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies: Counter[str] = Counter()
        for texts in (record_batch["text"] for record_batch in batches):
            for batch in (
                TextBatch(texts[batch_slice])
                for batch_slice in text_batch_slices(texts)
            ):
                starts, ends, _ = encoder.get().split(batch)
                _, indices, counts = np.unique(
                    batch.hashes(starts, ends), True, return_counts=True
                )
                frequencies.update(
                    dict(
                        zip(
                            batch.strings(starts[indices], ends[indices]),
                            counts.tolist(),
                        )
                    )
                )
        frequent = {
            pretoken: count
            for pretoken, count in frequencies.most_common(table_size)
            if count > 1
        }
        batch = TextBatch(pa.array(list(frequent), pa.string()))
        starts = batch.offsets[:-1]
        ends = batch.offsets[1:]
        hashes = batch.hashes(starts, ends)
        lengths = encoder.get().lengths(batch, starts, ends, hashes)
        counts = np.fromiter(frequent.values(), np.int64)
        yield pa.record_batch(
            {"hash": hashes.view(np.int64), "length": lengths, "uses": counts}
        )

    schema = "hash bigint, length bigint, uses bigint"
    candidates = (
        sample.repartition(SAMPLE_TASKS).mapInArrow(find_candidates, schema).toArrow()
    )
    totals = candidates.group_by(["hash", "length"]).aggregate([("uses", "sum")])
    top_k = totals.sort_by([("uses_sum", "descending")])[:table_size]
    return top_k["hash"].to_numpy().view(np.uint64), top_k["length"].to_numpy().astype(
        np.int32
    )


def _count_batch_tokens(
    texts: pa.Array,
    table: WorkerCache[tuple[HashIndex, np.ndarray]],
    encoder: WorkerCache[PretokenEncoder],
) -> pa.Array:
    batch = TextBatch(texts)
    starts, ends, offsets = encoder.get().split(batch)
    hashes = batch.hashes(starts, ends)
    index, known_lengths = table.get()
    entries = index.find(hashes)
    # A lookup miss has index -1, which selects the appended zero.
    lengths = np.append(known_lengths, 0)[entries]
    misses = np.flatnonzero(entries < 0)
    lengths[misses] = encoder.get().lengths(
        batch, starts[misses], ends[misses], hashes[misses]
    )
    return pa.array(segment_sums(lengths, offsets), pa.int64())
