"""Text normalization for comparison and matching."""

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
)


def strip_accents(text: Column | str) -> Column:
    """Remove accents by decomposing letters (Unicode NFD) and dropping combining marks.

    Spark has no normalization function, so precomposed letters are translated to their base
    letter, which keeps the work in the JVM. Hangul syllables have no marks and stay composed.
    """
    return regexp_replace(translate(text, *_build_accent_translation()), r"\p{M}", "")


def normalize_label(text: Column | str) -> Column:
    """Strip accents, uppercase and trim the text. Return null if the result is empty."""
    return _null_if_empty(trim(upper(strip_accents(text))))


def matching_key(text: Column | str) -> Column:
    """Build a lowercase ASCII alphanumeric key with accents stripped, or null if it is empty."""
    return _null_if_empty(
        lower(regexp_replace(strip_accents(text), "[^A-Za-z0-9]", ""))
    )


def extract_identifier_digits(text: Column | str) -> Column:
    """Extract the digits of a tax id or phone number. Empty or all-zero placeholders become null."""
    digits = regexp_replace(text, "[^0-9]", "")
    return when(digits.rlike("[1-9]"), digits)


def _null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Return the characters that decompose to one base plus marks, and their base characters."""
    base_by_char = {}
    for char in filter(unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))):
        decomposed = unicodedata.normalize("NFD", char)
        base = "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        )
        if len(base) == 1 and base != char:
            base_by_char[char] = base
    return "".join(base_by_char), "".join(base_by_char.values())
