"""Pack tokenized documents into as few training sequences as possible.

Only the histogram of piece lengths (at most ``capacity`` rows) is collected to the driver. It is
solved as one bin packing problem, so the result is independent of the input partitioning. The plan
reserves a range of slots for each length, and pieces are assigned to slots by their length rank.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    collect_list,
    concat,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tallyhouse.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, concat_ranges
from tallyhouse.llm.bin_packing import BinPattern, plan_bins
from tallyhouse.llm.frames import (
    WorkerCache,
    map_texts,
    quoted_col,
    build_output_schema,
    clean_text_col,
)
from tallyhouse.llm.pretokens import PretokenEncoder, read_tokenizer
from tallyhouse.llm.texts import TextBatch
from tallyhouse.operators.ordering import add_row_numbers
from tallyhouse.session import materialize


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Each output row has the document id, a zero-based ``piece`` index, its ``start`` token offset in
    the document, its ``length``, and its ``token_ids`` as little-endian uint32 values. A null or
    empty text yields one piece containing only ``end_id``. Each input row is treated as a separate
    document, even if its id is null or duplicated.
    """
    encoder = WorkerCache(
        docs.sparkSession, PretokenEncoder, read_tokenizer(tokenizer_path)
    )
    texts = docs.select(
        quoted_col(id_column).alias("id"), clean_text_col(text_column).alias("text")
    )
    schema = build_output_schema(
        texts, "id", "piece int, start bigint, length bigint, token_ids binary"
    )
    split_fn = partial(
        _tokenize_and_split_batch, encoder=encoder, capacity=capacity, end_id=end_id
    )
    return map_texts(texts, split_fn, schema).withColumnRenamed("id", id_column)


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, id_column: str = "doc_id"
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, zero-based with no gaps.

    Every ``length`` must be between 1 and ``capacity``. Pieces of equal length are assigned slots
    in id and ``piece`` order, and duplicate rows each get their own slot. All other columns are
    carried through one sort, so drop ``token_ids`` first if only the layout is needed.
    """
    materialized = materialize(pieces)
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have a length outside 1 to {capacity}"
        )
    row = struct(
        *map(quoted_col, materialized.drop("sequence_id", "offset").columns)
    ).alias("row")
    keyed = materialized.select(
        "length", quoted_col(id_column).alias("id"), "piece", row
    )
    ranked = add_row_numbers(keyed, ["length", "id", "piece"], "rank", start=0)
    slot = _assign_slot(
        pieces.sparkSession, plan_bins(histogram, capacity), col("rank")
    )
    return ranked.select("row.*", inline(array(slot)))


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its concatenated ``token_ids`` and source ``pieces``."""
    piece = struct(quoted_col(id_column), "piece", "offset", "length").alias("piece")
    sorted_pieces = sort_array(collect_list(struct("offset", piece, "token_ids")))
    token_ids = aggregate(
        sorted_pieces.token_ids, lit(b""), lambda acc, x: concat(acc, x)
    )
    sequences = packed.groupBy("sequence_id")
    return sequences.agg(
        token_ids.alias("token_ids"), sorted_pieces.piece.alias("pieces")
    )


def _tokenize_and_split_batch(
    rows: pa.RecordBatch,
    encoder: WorkerCache[PretokenEncoder],
    capacity: int,
    end_id: int,
) -> dict:
    ids, offsets = encoder.get().token_ids(TextBatch(rows["text"]))
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    row_ids = sizes_to_segment_ids(piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(doc_lengths[row_ids] - piece_idx * capacity, capacity)
    buffers = [
        None,
        pa.py_buffer(ids.itemsize * sizes_to_offsets(lengths)),
        pa.py_buffer(ids),
    ]
    return {
        "id": rows["id"].take(row_ids),
        "piece": piece_idx,
        "start": piece_idx * capacity,
        "length": lengths,
        "token_ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers),
    }


def _assign_slot(
    spark: SparkSession, patterns: list[BinPattern], rank: Column
) -> Column:
    """Map each piece's rank by length to its sequence id and offset."""
    runs, first_sequence_id = [], 0
    for contents, num_bins in patterns:
        offset = 0
        for length, slots_per_bin in contents:
            runs.append(
                (
                    length,
                    first_sequence_id,
                    offset,
                    slots_per_bin,
                    num_bins * slots_per_bin,
                )
            )
            offset += length * slots_per_bin
        first_sequence_id += num_bins
    plan = spark.sparkContext.broadcast(np.array(sorted(runs), np.int64).reshape(-1, 5))

    def lookup_slots(ranks: pa.Array) -> pa.Array:
        rank_offsets = sizes_to_offsets(plan.value[:, -1])
        run_idx = rank_offsets.searchsorted(ranks, "right") - 1
        length, sequence_id, offset, slots_per_bin, _ = plan.value[run_idx].T
        bin_idx, slot_idx = np.divmod(
            ranks.to_numpy() - rank_offsets[run_idx], slots_per_bin
        )
        fields = [sequence_id + bin_idx, offset + slot_idx * length]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return arrow_udf(lookup_slots, "struct<sequence_id:bigint,offset:bigint>")(rank)
