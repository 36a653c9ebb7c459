"""Fuzzy matching of strings at edit distance 1, without comparing all pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    shiftright,
    substr,
    xxhash64,
)


def find_single_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return ID pairs ``(a, b)``, with a < b, of texts in the same scope at edit distance 1.

    ``texts`` has one row per distinct ``scope`` and ``text``, with a unique ``id``. Two texts are
    one insertion, deletion or substitution apart if and only if they share a pattern with a single
    wildcard on or between characters. A pattern matches at most one text per letter of the alphabet
    plus one, so candidate groups stay small regardless of scope size. Patterns are shuffled only as
    hashes, and the candidate pairs are verified against the full texts.
    """
    text, slot = col("text"), col("slot")
    prefix = left(text, shiftright(slot, 1))
    suffix = substr(text, shiftright(slot + 1, 1) + 1)
    patterns = texts.withColumn(
        "slot", explode(sequence(lit(0), 2 * length(text)))
    ).select(xxhash64("scope", prefix, length(prefix), suffix).alias("pattern"), "id")
    # Size estimates ignore explode, so without the hint the patterns might be broadcast.
    candidates = (
        patterns.toDF("pattern", "a")
        .join(patterns.toDF("pattern", "b").hint("merge"), "pattern")
        .where(col("a") < col("b"))
        .select("a", "b")
        .distinct()
    )
    text_lookup = texts.select("id", "scope", "text")
    return (
        candidates.join(text_lookup.toDF("a", "scope", "text_a"), "a")
        .join(text_lookup.toDF("b", "scope", "text_b"), ["b", "scope"])
        .where(levenshtein("text_a", "text_b", threshold=1) == 1)
        .select("a", "b")
    )
