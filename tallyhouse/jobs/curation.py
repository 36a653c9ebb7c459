"""Jobs that clean and consolidate raw tables into curated tables for analysts."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, when

from tallyhouse.jobs.raw import with_delivery
from tallyhouse.period import DEFAULT_PERIOD, ReportingPeriod
from tallyhouse.plans import cleaning, matching
from tallyhouse.session import materialize
from tallyhouse.sources.warehouse import DESTINATION_COLUMN, Warehouse

log = logging.getLogger(__name__)

CLEAN_SALES = "dwh.ventas_limpias"
QUARANTINED_SALES = "quarantine.ventas_dudosas"
BUSINESSES = "dwh.negocio"
BUSINESS_CODES = "dwh.negocio_cliente"


def build_clean_sales(
    warehouse: Warehouse, master: DataFrame, sales: DataFrame, stock: DataFrame
) -> dict[str, int]:
    """Overwrite the clean and quarantined sales tables and return row counts by outcome."""
    outcome = col("outcome")
    observation = Observation()
    target_table = when(outcome == cleaning.CLEAN, CLEAN_SALES).otherwise(
        QUARANTINED_SALES
    )
    validated_df = (
        cleaning.validate_sales(master, with_delivery(sales), stock)
        .withColumn(DESTINATION_COLUMN, target_table)
        .observe(
            observation,
            *(count_if(outcome == name).alias(name) for name in cleaning.OUTCOMES)
        )
    )
    warehouse.replace_all({(CLEAN_SALES, QUARANTINED_SALES): lambda: validated_df})
    counts = {name: count for name, count in observation.get.items() if count}
    for name, count in sorted(counts.items()):
        log.info("%d sales lines are %s", count, name)
    return counts


def build_business_master(
    warehouse: Warehouse,
    master: DataFrame,
    sales: DataFrame,
    period: ReportingPeriod = DEFAULT_PERIOD,
) -> None:
    """Overwrite the business golden records and the mapping from customer code to business."""
    mapping_df = materialize(
        matching.resolve_identities(with_delivery(master)).drop("group_size")
    )
    warehouse.replace_all(
        {
            BUSINESSES: lambda: matching.build_golden_records(
                mapping_df, master, sales, period
            ),
            BUSINESS_CODES: lambda: mapping_df,
        }
    )
