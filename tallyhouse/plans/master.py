"""Deduplicate the master feed to the current row for each code.

Distributors resend customers, changed or not, sometimes twice in one delivery. The current row is
the one that landed last. Ties within a delivery are broken by the feed's columns in ascending
order, so the result is deterministic regardless of input order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyhouse.functions.dates import descending_time_key
from tallyhouse.sources.feeds import MASTER


def current_row_agg(
    columns: Sequence[str], timestamp_col: str | None = "landed_at"
) -> Column:
    """Build an aggregate that returns a struct containing ``columns`` of a group's current row.

    Feed columns after the last requested one cannot affect the result, so they are pruned to
    avoid reading and shuffling them.
    """
    feed_cols = list(MASTER.columns)
    last_index = max(
        (feed_cols.index(name) for name in columns if name in feed_cols), default=-1
    )
    recency_key = [] if timestamp_col is None else [descending_time_key(timestamp_col)]
    extra_cols = [name for name in columns if name not in feed_cols]
    return F.min(struct(*recency_key, *feed_cols[: last_index + 1], *extra_cols))


def get_current_rows(
    master: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of each group's current row. Without ``landed_at``, rows tie on recency."""
    row_agg = current_row_agg(
        columns, "landed_at" if "landed_at" in master.columns else None
    )
    current_rows = master.groupBy(*group_by).agg(row_agg.alias("_row"))
    return current_rows.select(*group_by, *(f"_row.{name}" for name in columns))


def get_current_customers(master: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` of the current row for each non-null ``cliente``."""
    return get_current_rows(
        master.where(col("cliente").isNotNull()), ["cliente"], columns
    )


def get_current_branches(master: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` of the current row for each non-null ``sucursal``."""
    return get_current_rows(
        master.where(col("sucursal").isNotNull()), ["sucursal"], columns
    )


def get_customers_with_distributor(master: DataFrame, *columns: str) -> DataFrame:
    """Return ``distribuidor`` and ``columns`` for current customers that have a distributor."""
    customers = get_current_customers(master, "distribuidor", *columns)
    return customers.where(col("distribuidor").isNotNull())
