"""Sum, ratio and price expressions. Amounts stay decimal, so totals do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_if(condition: Column, col_name: str) -> Column:
    """Sum a column over the rows that match ``condition``, defaulting to 0."""
    return coalesce_zero(F.sum(when(condition, col(col_name))))


def coalesce_one(value: Column | str) -> Column:
    """Replace null with 1, since an unmatched row still appears once in a left join."""
    return coalesce(value, lit(1))


def positive_or_null(col_name: str) -> Column:
    """Return the column's value if it is positive, otherwise null."""
    return when(col(col_name) > 0, col(col_name))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a double, or null if the denominator is not positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def unit_cents(amount: str, units: str) -> Column:
    """Return the unit price of a positive amount in integer cents, rounded half up.

    Uses integer division, which is much faster than decimal division.
    """
    return expr(f"(CAST({amount} * 200 AS BIGINT) DIV nullif({units}, 0) + 1) DIV 2")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents.cast("decimal(18,0)") / 100).cast(MONEY)
