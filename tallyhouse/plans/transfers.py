"""Plan stock transfers from a distributor's overstocked branches to its understocked ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, greatest, lit

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import add_running_totals
from tallyhouse.period import DEFAULT_PERIOD, ReportingPeriod
from tallyhouse.plans.logistics import days_of_cover
from tallyhouse.plans.master import get_current_branches

_TRANSFER_GROUP_KEY = ["distribuidor", "sku"]


def transfer_plan(
    master: DataFrame,
    sales: DataFrame,
    stock: DataFrame,
    period: ReportingPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Compute the ``units`` of each product to move from ``from_sucursal`` to ``to_sucursal``.

    A branch's target stock is half of its last four weeks' sales. The largest surplus is allocated
    to the largest deficit first. The running totals of surpluses and deficits define breakpoints on
    the same range of cumulative units. Each interval between consecutive breakpoints is one
    transfer, which avoids a cross join of source and destination branches.
    """
    branches = get_current_branches(master, "distribuidor").dropna()
    surplus = expr("greatest(stock, 0) - (greatest(units_sold, 0) + 1) DIV 2")
    imbalances = (
        lookup_join(days_of_cover(sales, stock, period), branches, "sucursal")
        .where(surplus != 0)
        .select(
            *_TRANSFER_GROUP_KEY,
            "sucursal",
            (surplus > 0).alias("gives"),
            F.abs(surplus).alias("size"),
        )
    )
    measures = {"units": col("size"), "branches": lit(1)}
    ranked = add_running_totals(
        imbalances,
        [desc("size"), "sucursal"],
        measures,
        [*_TRANSFER_GROUP_KEY, "gives"],
    )
    breakpoints = ranked.groupBy(
        *_TRANSFER_GROUP_KEY, col("running_units").alias("cut")
    ).agg(
        count_if("gives").alias("from_ends"), count_if(~col("gives")).alias("to_ends")
    )
    end_counts = {side: col(f"{side}_ends") for side in ("from", "to")}
    intervals = add_running_totals(
        breakpoints, ["cut"], end_counts, _TRANSFER_GROUP_KEY
    )
    for side, end_count in end_counts.items():
        side_branches = ranked.where(col("gives") == (side == "from")).select(
            *_TRANSFER_GROUP_KEY,
            (col("running_branches") - 1).alias("ahead"),
            col("sucursal").alias(f"{side}_sucursal"),
            (col("running_units") - col("size")).alias(f"{side}_start"),
        )
        indexed_intervals = intervals.withColumn(
            "ahead", col(f"running_{side}") - end_count
        )
        intervals = lookup_join(
            indexed_intervals, side_branches, [*_TRANSFER_GROUP_KEY, "ahead"]
        )
    units = col("cut") - greatest("from_start", "to_start")
    return intervals.select(
        *_TRANSFER_GROUP_KEY, "from_sucursal", "to_sucursal", units.alias("units")
    )
