"""Regex-based detection, formatting and redaction of text spans.

A span is a struct of ``start``, ``end``, ``kind`` and ``replacement``. Positions are 0-based code
point offsets, and the end is exclusive.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrow_udf,
    concat_ws,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
)

SPANS_TYPE = "array<struct<start:bigint,end:bigint,kind:string,replacement:string>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {"start": "int64", "end": "int64", "kind": "string", "replacement": "string"}
    )
)


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    replacement: str


class Detector(NamedTuple):
    """Detects one kind of span: the leftmost matches of ``pattern`` that satisfy ``accepts``.

    If the pattern starts with a repeated character class, ``opening`` is that class. A match that
    fails at the start of a run of those characters also fails inside it, so skipping those positions
    keeps the search linear.
    """

    kind: str
    pattern: str
    accepts: Callable[[re.Match], bool] = bool
    opening: str | None = None

    def matches(self, text: str) -> Iterator[re.Match]:
        pattern = re.compile(self.pattern, re.ASCII)
        search_pattern = (
            re.compile(f"(?<!{self.opening}){self.pattern}")
            if self.opening
            else pattern
        )
        position = 0
        while match := pattern.match(text, position) or search_pattern.search(
            text, position
        ):
            position = match.end()
            if self.accepts(match):
                yield match


def detect_spans(texts: pa.Array, detectors: Sequence[Detector]) -> list[list[Span]]:
    """Return the spans in each text, using an Arrow regex prefilter to skip texts with no match."""
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    combined_pattern = "|".join(f"(?:{detector.pattern})" for detector in detectors)
    for text_index in np.flatnonzero(pc.match_substring_regex(texts, combined_pattern)):
        text = texts[text_index].as_py()
        spans[text_index] = sorted(
            Span(*match.span(), detector.kind, f"[{detector.kind}]")
            for detector in detectors
            for match in detector.matches(text)
        )
    return spans


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def format_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Format spans as comma-separated ``kind:start:end``, sorted by start, then order in ``kinds``."""

    def to_sortable_entry(span: Column) -> Column:
        label = concat_ws(":", span.kind, span.start, span.end).alias("label")
        return struct(span.start, array_position(lit(list(kinds)), span.kind), label)

    return array_join(sort_array(transform(spans, to_sortable_entry)).label, ",")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text. Overlapping spans are merged and use the first's replacement."""

    def replace(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_replace_spans, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return arrow_udf(replace, "string")(make_valid_utf8(text), sort_array(spans))


def _replace_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    parts, position = [], 0
    for span in spans:
        if span["start"] >= position:
            parts += [text[position : span["start"]], span["replacement"]]
        position = max(position, span["end"])
    return "".join(parts) + text[position:]
