"""Split landed files into CSV records.

Whole-file and chunked reads return the same columns: ``file_path`` and ``landed_at``; the file's
``header`` as an array of names; ``open_quote``, true if the file has an odd number of double quotes
or ends inside a quoted field; ``record_no``, which is 0 for the header; and the ``record`` text.
``per_file_columns`` adds columns that depend only on the path and header, computed once per file.

An unclosed quote makes record boundaries unreliable, so such a file yields only its first line.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    concat,
    count_if,
    get,
    length,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    substr,
    when,
)

from tallyhouse.functions import csv_text
from tallyhouse.functions.measures import coalesce_zero
from tallyhouse.operators.frames import with_columns_computed_once
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.session import checkpoint
from tallyhouse.sources.chunks import CHUNK_KEY, preceding_chunks_window

_FILE_COLUMNS = ("file_path", "landed_at", "header", "open_quote")


def from_texts(texts: DataFrame, per_file_columns: Mapping[str, Column]) -> DataFrame:
    """Split whole files stored in ``file_text`` into records, without a shuffle."""
    files_df = with_columns_computed_once(
        _with_parsable_body(texts), {"records": csv_text.split_records(col("body"))}
    )
    files_df = _with_header(files_df, get("records", 0)).withColumns(per_file_columns)
    return files_df.select(
        *_FILE_COLUMNS, *per_file_columns, _explode_records(col("records"))
    )


def from_chunks(
    chunks: DataFrame, files_df: DataFrame, per_file_columns: Mapping[str, Column]
) -> DataFrame:
    """Split chunked files into records without loading a whole file into a single task.

    When a chunk starts inside a quoted field, the rest of that record is appended to the chunk
    where the record began. Each chunk can then be split independently, given only its file's
    header and the number of preceding records.
    """
    split_df = _split_at_first_record(chunks)
    context_df = _compute_chunk_context(split_df).join(
        files_df.select("file_path", "landed_at"), "file_path"
    )
    context_df = _with_header(
        context_df, csv_text.first_record(col("opening"))
    ).withColumns(per_file_columns)
    records = csv_text.split_records(concat("body", "tail"))
    return (
        split_df.join(broadcast_if_small(context_df), CHUNK_KEY)
        .select(*_FILE_COLUMNS, *per_file_columns, "before", _explode_records(records))
        .withColumn("record_no", col("before") + col("record_no"))
        .drop("before")
    )


def headers_of_texts(texts: DataFrame) -> DataFrame:
    first_record = csv_text.first_record(col("body"))
    return _with_header(_with_parsable_body(texts), first_record).select(
        "file_path", "header"
    )


def headers_of_chunks(chunks: DataFrame, _files: DataFrame) -> DataFrame:
    first_chunks_df = _compute_chunk_context(_split_at_first_record(chunks)).where(
        col("before") == 0
    )
    first_record = csv_text.first_record(col("opening"))
    return _with_header(first_chunks_df, first_record).select("file_path", "header")


def _with_parsable_body(texts: DataFrame) -> DataFrame:
    """Add each file's ``open_quote`` flag and the ``body`` text to parse records from."""
    text = col("file_text")
    has_open_quote = csv_text.has_unclosed_quote(text)
    without_bom_df = texts.withColumn("file_text", csv_text.strip_byte_order_mark(text))
    body = when(col("open_quote"), csv_text.first_line(text)).otherwise(text)
    return with_columns_computed_once(
        without_bom_df, {"open_quote": has_open_quote}
    ).withColumn("body", body)


def _split_at_first_record(chunks: DataFrame) -> DataFrame:
    """Split each chunk into a ``head`` continuing an earlier record and the remaining ``body``."""
    text = col("text")
    has_open_quote = col("open_quote")
    head = when(
        col("begins_inside") & ~has_open_quote, csv_text.rest_of_record(text)
    ).otherwise("")
    body = (
        when(~has_open_quote, substr(text, length("head") + 1))
        .when(col("has_first_line"), csv_text.first_line(text))
        .otherwise("")
    )
    with_state_df = chunks.join(
        broadcast_if_small(_compute_quote_state(chunks)), CHUNK_KEY
    )
    return with_state_df.withColumn("head", head).select(
        *CHUNK_KEY, "open_quote", "head", body.alias("body")
    )


def _compute_quote_state(chunks: DataFrame) -> DataFrame:
    """Compute whether each chunk ``begins_inside`` quotes and its file has an ``open_quote``.

    Each chunk is evaluated from both initial states: outside and inside quotes. If both give the
    same end state, the chunk resets the state. Otherwise it preserves or toggles the incoming one.
    """
    text = col("text")
    file_window = Window.partitionBy("file_path")
    transitions_df = chunks.select(
        *CHUNK_KEY,
        csv_text.quote_count(text).alias("quotes"),
        csv_text.first_line(text).isNotNull().alias("has_line"),
        csv_text.ends_inside_quotes(text).alias("from_outside"),
        csv_text.ends_inside_quotes(concat(lit('"'), text)).alias("from_inside"),
    )
    toggle_count = count_if(col("from_outside") & ~col("from_inside"))
    reset_state = when(
        col("from_outside") == col("from_inside"),
        col("from_outside").cast("int") + toggle_count.over(preceding_chunks_window()),
    )

    def is_inside_quotes_after(window: WindowSpec) -> Column:
        reset_position = when(col("settled").isNotNull(), struct("block", "chunk_no"))
        return _is_odd(
            coalesce_zero(max_by("settled", reset_position).over(window))
            + toggle_count.over(window)
        )

    has_first_line = col("has_line") & (
        count_if("has_line").over(preceding_chunks_window()) == 0
    )
    return transitions_df.withColumn("settled", reset_state).select(
        *CHUNK_KEY,
        is_inside_quotes_after(preceding_chunks_window()).alias("begins_inside"),
        (
            _is_odd(F.sum("quotes").over(file_window))
            | is_inside_quotes_after(file_window)
        ).alias("open_quote"),
        has_first_line.alias("has_first_line"),
    )


def _compute_chunk_context(split_df: DataFrame) -> DataFrame:
    """Compute the cross-chunk context for each chunk in which a record starts.

    ``before`` is the number of preceding records, ``tail`` is the text that completes the chunk's
    last record, and ``opening`` is the start of the file, which contains the header.
    """
    body = col("body")
    chunk_position = struct("block", "chunk_no")
    has_records = col("count") > 0
    summaries_df = checkpoint(
        split_df.select(
            *CHUNK_KEY,
            "head",
            size(csv_text.split_records(body)).alias("count"),
            csv_text.first_record(body).alias("first"),
        )
        .withColumn(
            "before", coalesce_zero(F.sum("count").over(preceding_chunks_window()))
        )
        .withColumn(
            "owner",
            F.max(when(has_records, chunk_position)).over(preceding_chunks_window()),
        )
    )
    sorted_heads = array_sort(collect_list(struct(chunk_position, "head")))["head"]
    tails_df = (
        summaries_df.where(col("head") != "")
        .groupBy("file_path", "owner.block", "owner.chunk_no")
        .agg(array_join(sorted_heads, "").alias("tail"))
    )
    leading_text = when(col("count") == 1, concat("first", "tail")).otherwise(
        col("first")
    )
    return (
        summaries_df.where(has_records)
        .join(tails_df, CHUNK_KEY, "left")
        .fillna({"tail": ""})
        .withColumn(
            "opening",
            min_by(leading_text, chunk_position).over(Window.partitionBy("file_path")),
        )
        .select(*CHUNK_KEY, "before", "tail", "opening")
    )


def _explode_records(records: Column) -> Column:
    return posexplode(records).alias("record_no", "record")


def _with_header(files_df: DataFrame, first_record: Column) -> DataFrame:
    raw_header_df = files_df.withColumn("header", csv_text.split_fields(first_record))
    return raw_header_df.withColumn("header", csv_text.column_names("header"))


def _is_odd(count: Column) -> Column:
    return count % 2 == 1
