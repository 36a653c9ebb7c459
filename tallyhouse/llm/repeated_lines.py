"""Removing runs of lines that occurred earlier in the corpus, with built-in functions only.

Only hashes and line numbers are shuffled to find the repeats. A window's first occurrence is a
minimum, which each task reduces before the shuffle, so a notice on a third of all pages costs no
more than any other window.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.frames import (
    join_findings,
    document_key,
    quoted_col,
    unique_column_name,
    with_struct_fields,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize

LINE_PADDING = " \t\r"


def remove_repeated_lines(
    docs: DataFrame,
    window: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every row with its text cleaned, its former ``n_lines`` and the ``n_removed`` of them.

    Lines end at line feeds. A window is ``window`` consecutive lines that are not blank, compared
    without the spaces, tabs and carriage returns around them. Its first occurrence is the one with
    the least id and then the least line number. All lines that a later occurrence covers are
    removed, blank ones between them included, and the others stay as they are.

    A null text stays null and has no lines. A text with too few lines for a window never changes,
    and one that loses all its lines becomes empty. Null ids come last, and texts that share an id
    are ordered by their hash. Repeated rows, equal in id and text, are one document and all get its
    result.
    """
    key = document_key(id_column, text_column)
    covered = unique_column_name(docs, "covered")
    windows = materialize(
        _hash_line_windows(
            docs.select(key.alias("document"), quoted_col(text_column)), window
        )
    )
    place = struct(col("document.id").isNull().alias("unnamed"), "document", "first")
    ends = windows.groupBy("hash").agg(
        F.min(place).alias("earliest"), F.count("*").alias("uses")
    )
    later = lookup_join(windows, ends.where(col("uses") > 1), "hash").where(
        place != col("earliest")
    )
    ranges = later.groupBy("document").agg(
        sort_array(collect_set(struct("first", "last")))
    )

    def outcome(lines: Column) -> Column:
        def described(kept: Column) -> Column:
            return struct(
                array_join(kept, "\n").alias(text_column),
                _count_lines(lines).alias("n_lines"),
                (_count_lines(lines) - _count_lines(kept)).alias("n_removed"),
            )

        return _bind_once(
            coalesce(_lines_outside_ranges(lines, col(covered)), lines), described
        )

    cleaned = _bind_once(split(quoted_col(text_column), "\n"), outcome)
    marked = join_findings(docs, key, ranges, covered)
    return with_struct_fields(
        marked, cleaned, [text_column, "n_lines", "n_removed"]
    ).drop(covered)


def _hash_line_windows(texts: DataFrame, window: int) -> DataFrame:
    """Each window's ``document``, its ``first`` and ``last`` line from 1, and 128-bit ``hash``."""

    def numbered(line: Column, index: Column) -> Column:
        trimmed = btrim(line, lit(LINE_PADDING))
        return struct((index + 1).alias("number"), trimmed.alias("text"))

    def windows(lines: Column) -> Column:
        def starting_at(line: Column, index: Column) -> Column:
            contents = [get(lines, index + step).text for step in range(window)]
            halves = (
                xxhash64(lit(half), *contents).alias(half) for half in ("high", "low")
            )
            last = get(lines, index + window - 1).number.alias("last")
            return struct(
                line.number.alias("first"), last, struct(*halves).alias("hash")
            )

        count = greatest(size(lines) - window + 1, lit(0))
        return transform(F.slice(lines, 1, count), starting_at)

    filled = F.filter(
        transform(split("text", "\n"), numbered), lambda line: line.text != ""
    )
    return texts.toDF("document", "text").select(
        "document", inline(_bind_once(filled, windows))
    )


def _lines_outside_ranges(lines: Column, ranges: Column) -> Column:
    """The lines in the gaps between sorted ranges. Ranges that overlap or touch leave no gap."""

    def gap(after: Column, before: Column) -> Column:
        return F.slice(lines, after + 1, greatest(before - after - 1, lit(0)))

    afters = concat(array(lit(0)), ranges["last"])
    befores = concat(ranges["first"], array(size(lines) + 1))
    return flatten(zip_with(afters, befores, gap))


def _count_lines(lines: Column) -> Column:
    return coalesce(array_size(lines), lit(0)).cast("bigint")


def _bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once per row however often and deep it is used."""
    return transform(array(value), use)[0]
