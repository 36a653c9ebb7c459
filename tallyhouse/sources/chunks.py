"""Line-aligned chunking of files that Spark reads in blocks."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    size,
    when,
)

from tallyhouse.functions.csv_text import BYTE_ORDER_MARK, split_lines
from tallyhouse.functions.measures import coalesce_zero
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.session import checkpoint

# Columns that identify a chunk and define its order within a file.
CHUNK_KEY = ["file_path", "block", "chunk_no"]


def chunk_lines(lines: DataFrame) -> DataFrame:
    """Pack lines into checkpointed chunks whose ``text`` holds a few thousand LF-terminated lines.

    This reduces the row count for steps that depend on ordering within a file.
    """

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for chunk_no, batch in enumerate(batches):
            path, block, line = batch.columns
            changes = pc.or_(
                pc.not_equal(path[1:], path[:-1]), pc.not_equal(block[1:], block[:-1])
            )
            offsets = [0, *(np.flatnonzero(changes) + 1)]
            texts = pc.binary_join(
                pa.ListArray.from_arrays([*offsets, len(line)], line), "\n"
            )
            columns = [
                path.take(offsets),
                block.take(offsets),
                [chunk_no] * len(offsets),
                texts,
            ]
            yield pa.record_batch(columns, [*CHUNK_KEY, "text"])

    chunks = lines.select("file_path", "block", "line").mapInArrow(
        pack_batches, "file_path string, block bigint, chunk_no bigint, text string"
    )
    return checkpoint(chunks.withColumn("text", concat("text", lit("\n"))))


def preceding_chunks_window() -> WindowSpec:
    """Return a window over a file's preceding chunks. Use it on chunk summaries, not their text."""
    ordered_window = Window.partitionBy("file_path").orderBy("block", "chunk_no")
    return ordered_window.rowsBetween(Window.unboundedPreceding, -1)


def restore_original_lines(chunks: DataFrame, files: DataFrame) -> DataFrame:
    """Return each ``line`` exactly as it appears in its source file, with its ``line_no``.

    The scan strips the byte-order mark (BOM) and hides whether the last line ended in LF. Both are
    inferred from the file size: the BOM takes three bytes and the LF takes one.
    """
    text = col("text")
    file_window = Window.partitionBy("file_path")
    chunk_sizes = chunks.select(
        *CHUNK_KEY,
        size(split_lines(text)).alias("lines"),
        octet_length(text).alias("bytes"),
    )
    size_diff = col("size_bytes") - F.sum("bytes").over(file_window)
    line_offset = coalesce_zero(F.sum("lines").over(preceding_chunks_window()))
    is_last_chunk = line_offset + col("lines") == F.sum("lines").over(file_window)
    corrections = chunk_sizes.join(files, "file_path").select(
        *CHUNK_KEY,
        line_offset.alias("before"),
        when((line_offset == 0) & (size_diff >= 2), BYTE_ORDER_MARK)
        .otherwise("")
        .alias("mark"),
        (is_last_chunk & size_diff.isin(-1, 2)).cast("int").alias("added"),
    )
    raw_text = concat("mark", left(text, length(text) - col("added")))
    return (
        chunks.join(broadcast_if_small(corrections), CHUNK_KEY)
        .select(
            "file_path",
            "before",
            posexplode(split_lines(raw_text)).alias("place", "line"),
        )
        .select("file_path", (col("before") + col("place")).alias("line_no"), "line")
    )
