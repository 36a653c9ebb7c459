"""Deterministic selection of one row or value per group.

These are aggregates rather than windows, so each task reduces a hot key to one row before the
shuffle. Structs compare field by field with nulls first, and strings by code point.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, when


def max_row_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's key and the ``order_by`` columns of its last row in that order."""
    max_rows = df.groupBy(*group_by).agg(F.max(struct(*order_by)).alias("_row"))
    return max_rows.select(*group_by, "_row.*")


def first_non_null(value_col: str, order_by: Sequence[str]) -> Column:
    """Aggregate to the first non-null value by ``order_by``, as a deterministic ``any_value``."""
    return min_by(value_col, when(col(value_col).isNotNull(), struct(*order_by)))
