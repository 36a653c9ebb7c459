"""Streaming jobs that maintain stock levels and sold-out alerts from stock reports and sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    expr,
    greatest,
    lit,
    pmod,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import (
    timestamp_to_date,
    month_start,
    ntz_to_utc_timestamp,
)
from tallyhouse.operators.frames import drop_adjacent_duplicates
from tallyhouse.plans.logistics import (
    PRECEDENCE_COLUMNS,
    STOCK_KEY,
    get_latest_readings,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.parcels import join_packed_rows, pack_rows
from tallyhouse.streaming.sinks import merging_writer, table_writer

CURRENT_STOCK_TABLE = "live.stock_actual"
SOLD_OUT_ALERTS_TABLE = "live.alertas_sin_stock"

MICROSECONDS_PER_HOUR = 3_600_000_000


def current_stock(stock: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the latest stock level per branch and product, even if reports arrive out of order.

    Rows dated after the day they landed are data entry errors that would mask all later reports,
    and are ignored. The stored table is the only state. Each micro-batch appends its own latest
    readings without reading the table, and replaying it after a restart is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        levels_df = get_latest_readings(batch_df).select(
            *STOCK_KEY, "fecha_cierre", "stock", "landed_at"
        )
        warehouse.append(CURRENT_STOCK_TABLE, levels_df, STOCK_KEY, PRECEDENCE_COLUMNS)

    valid_df = stock.where(col("fecha_cierre") <= timestamp_to_date("landed_at"))
    return table_writer(valid_df, warehouse, CURRENT_STOCK_TABLE, upsert_batch)


def sold_out_alerts(
    sales: DataFrame,
    stock: DataFrame,
    warehouse: Warehouse,
    within_hours: int = 72,
    sections: int = 32,
) -> DataStreamWriter:
    """Alert when a branch sold a product and ended that day out of stock.

    A sale and a stock report match if they land at most ``within_hours`` apart, and are evicted
    from state once they can no longer match. Each side is first deduplicated per delivery, so a hot
    key does not join every sales line with every report. Batches must come in ``landed_at`` order.

    Branch-product keys are hashed into ``sections`` buckets, which caps the parallelism for one
    business date; the bucket count must not change when a stream resumes. Rows are packed by date,
    bucket and landing day. The packed rows are joined first, then the keys within each pair.
    """
    alert_key = ["fecha_cierre", *STOCK_KEY]
    bucket_key = ["fecha_cierre", "section"]

    def pack_and_deduplicate(
        df: DataFrame, time_column: str, *extra_columns: str
    ) -> DataFrame:
        df = drop_adjacent_duplicates(
            df.select(
                *alert_key, *extra_columns, col("landed_at").alias(time_column)
            ).dropna()
        )
        group_exprs = {
            "section": pmod(xxhash64(*STOCK_KEY), lit(sections)),
            "day": timestamp_to_date(time_column),
        }
        packed_df = pack_rows(df.withColumns(group_exprs), [*bucket_key, "day"]).select(
            *bucket_key,
            "contents",
            array_max(f"contents.{time_column}").alias(time_column),
        )
        hashed_df = packed_df.withColumns(
            {
                time_column: ntz_to_utc_timestamp(time_column),
                "digest": xxhash64("contents"),
            }
        )
        deduplicated_df = hashed_df.withWatermark(time_column, "1 hour").dropDuplicates(
            [*bucket_key, time_column, "digest"]
        )
        return deduplicated_df.drop("digest")

    def merge_alerts(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        grouped_alerts = existing_df.union(batch_df).groupBy(alert_key)
        return grouped_alerts.agg(
            F.min("alerted_at").alias("alerted_at"),
            F.min("lowest_stock").alias("lowest_stock"),
        )

    sold_df = pack_and_deduplicate(sales.where(col("venta_unidades") > 0), "sold_at")
    stockouts_df = pack_and_deduplicate(
        stock.where(col("stock") <= 0), "empty_at", "stock"
    )
    stockouts_df = stockouts_df.withColumnsRenamed(
        {name: f"empty_{name}" for name in [*bucket_key, "contents"]}
    )
    # The interval tells Spark when to evict a packed row, whose contents are up to a day older than
    # its timestamp. It is added in local days, which DST changes lengthen or shorten. So it gets
    # some slack, and the exact timestamps of the unpacked rows decide the match.
    join_interval = expr(f"INTERVAL {within_hours + 24 + 3} HOURS")
    same_bucket = [col(name) == col(f"empty_{name}") for name in bucket_key]
    within_interval = col("sold_at").between(
        col("empty_at") - join_interval, col("empty_at") + join_interval
    )
    pairs_df = sold_df.join(stockouts_df, [*same_bucket, within_interval])
    pairs_df = join_packed_rows(
        pairs_df, "contents", "empty_contents", STOCK_KEY, keep=["fecha_cierre"]
    )
    gap_micros = F.abs(
        unix_micros(ntz_to_utc_timestamp("sold_at"))
        - unix_micros(ntz_to_utc_timestamp("empty_at"))
    )
    alerts_df = pairs_df.where(
        gap_micros <= within_hours * MICROSECONDS_PER_HOUR
    ).select(
        *alert_key,
        greatest("sold_at", "empty_at").alias("alerted_at"),
        col("stock").alias("lowest_stock"),
    )
    return merging_writer(
        alerts_df,
        warehouse,
        SOLD_OUT_ALERTS_TABLE,
        month_start("fecha_cierre"),
        merge_alerts,
    )
