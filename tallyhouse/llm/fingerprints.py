"""Document fingerprinting with content-defined chunking.

A rolling gear hash is computed over the text's bytes, and a chunk ends where the hash falls below a
threshold. Boundaries thus depend only on nearby bytes: an edit changes the chunks it touches
without shifting the others. As in Xia et al., "FastCDC" (2016), the threshold is stricter before
the normal chunk size and looser after it, which keeps most chunks near that size.

A fingerprint is the sorted set of a text's chunks. Each is encoded as a 64-bit integer, with the
chunk's length minus one in the low byte and its digest in the remaining bytes.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    coalesce,
    col,
    lpad,
    size,
    struct,
    transform,
    try_divide,
)

from tallyhouse.llm.arrays import (
    distinct,
    to_list_array,
    sizes_to_offsets,
    deterministic_random_uint64,
)
from tallyhouse.llm.frames import quoted_col, apply_text_udf, with_struct_fields
from tallyhouse.llm.texts import TextBatch

MIN_BYTES, NORMAL_BYTES, MAX_BYTES = 16, 64, 256

# The 16-bit hash shifts by one bit per byte, so it depends on the last 16 bytes.
GEAR_TABLE = deterministic_random_uint64(256).astype(np.uint16)
STRICT_CUT_THRESHOLD = 2**16 // (2 * NORMAL_BYTES)
LOOSE_CUT_THRESHOLD = 2**16 // (NORMAL_BYTES // 2)


def add_fingerprint(
    docs: DataFrame, text_column: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add a column with the fingerprint of each row's full text, without a shuffle.

    Identical texts have identical fingerprints. Null or empty text has an empty fingerprint.
    """
    return _with_fingerprints(docs, {name: text_column})


def compare_texts(
    df: DataFrame, other_columns: Sequence[str], text_column: str = "text"
) -> DataFrame:
    """Measure how much of each row's text is contained in ``other_columns``, e.g. later versions.

    Adds the text's ``fingerprint``, and for each other text column ``<other>_fingerprint`` and the
    :func:`containment` score ``near_<other>``.
    """
    source_columns = {f"{other}_fingerprint": other for other in other_columns}
    fingerprinted_df = _with_fingerprints(
        df, {"fingerprint": text_column, **source_columns}
    )
    fingerprint = col("fingerprint")
    return fingerprinted_df.withColumns(
        {
            f"near_{other}": containment(fingerprint, quoted_col(name))
            for name, other in source_columns.items()
        }
    )


def containment(fingerprint: Column, other: Column) -> Column:
    """Return the fraction (0 to 1) of a fingerprint's bytes in chunks shared with ``other``.

    An empty fingerprint scores 1 against an empty one and 0 against any other.
    """
    shared_fraction = try_divide(
        _total_chunk_bytes(array_intersect(fingerprint, other)),
        _total_chunk_bytes(fingerprint),
    )
    return coalesce(shared_fraction, (size(other) == 0).cast("double"))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 hexadecimal digits per chunk."""
    return array_join(
        transform(fingerprint, lambda chunk: lpad(F.hex(chunk), 16, "0")), ""
    )


def find_chunk_starts(batch: TextBatch) -> np.ndarray:
    """Return the starting byte offset of every chunk in the batch."""
    gear_hashes = GEAR_TABLE.take(batch.data)
    for shift in (1, 2, 4, 8):
        gear_hashes[shift:] += gear_hashes[:-shift] << shift
    find_strict_cut = (gear_hashes < STRICT_CUT_THRESHOLD).tobytes().find
    find_loose_cut = (gear_hashes < LOOSE_CUT_THRESHOLD).tobytes().find
    starts, offsets = [], batch.offsets.tolist()
    for start, end in zip(offsets, offsets[1:]):
        while start < end:
            starts.append(start)
            start = (
                find_strict_cut(1, start + MIN_BYTES - 1, start + NORMAL_BYTES) + 1
                or find_loose_cut(1, start + NORMAL_BYTES, start + MAX_BYTES) + 1
                or start + MAX_BYTES
            )
    return np.array(starts, np.int64)


def _with_fingerprints(df: DataFrame, texts: Mapping[str, str]) -> DataFrame:
    fingerprints = (
        apply_text_udf(_compute_fingerprints, "array<bigint>", texts[name]).alias(name)
        for name in texts
    )
    return with_struct_fields(df, struct(*fingerprints), texts)


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    batch = TextBatch(texts)
    starts, ends, offsets = batch.cut(find_chunk_starts(batch))
    chunks = batch.hashes(starts, ends).view(np.int64) & -MAX_BYTES | (
        ends - starts - 1
    )
    chunk_sets = [
        distinct(text_chunks) for text_chunks in np.split(chunks, offsets[1:-1])
    ]
    return to_list_array(
        sizes_to_offsets([len(text_chunks) for text_chunks in chunk_sets]),
        np.concatenate(chunk_sets),
    )


def _total_chunk_bytes(chunks: Column) -> Column:
    def add_length(acc: Column, chunk: Column) -> Column:
        return acc + chunk.bitwiseAND(MAX_BYTES - 1)

    return aggregate(chunks, size(chunks).cast("bigint"), add_length)
