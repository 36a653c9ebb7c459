"""Test streaming queries by manually adding input, stopping and restarting them."""

from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import SALES, STOCK, cli
from tallyhouse.session import override_settings
from tallyhouse.sources.landing import stream_folder
from tallyhouse.streaming import landing, stock
from tallyhouse.streaming.parcels import join_packed_rows, pack_rows
from tallyhouse.streaming.replay import replay
from tests.building import make_feed_path, make_feed_df, make_feed_text, write_files
from tests.comparing import assert_same_rows, collect_rows


class StreamSourceDirectory:
    """A Parquet directory used as a streaming file source."""

    def __init__(self, spark, base_dir, feed, column_names):
        self._frame = partial(make_feed_df, spark, feed, column_names)
        self._path = str(base_dir / feed.name)
        (base_dir / feed.name).mkdir()
        self.stream = spark.readStream.schema(self._frame([]).schema).parquet(
            self._path
        )

    def deliver(self, *rows):
        self._frame(rows).write.mode("append").parquet(self._path)


def run(writer):
    """Process all available input, then return the number of rows left in the state store."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def run_and_fail_before_commit(
    writer, warehouse, monkeypatch, method_name="replace_slices"
):
    """Fail between the sink write and the checkpoint commit, so a restart replays the batch."""
    original_write = getattr(warehouse, method_name)

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(warehouse, method_name, write_then_fail)
        run(writer)


def test_files_are_ingested_exactly_once_across_restarts(
    spark, tmp_path, warehouse, monkeypatch
):
    landing_root = write_files(
        tmp_path / "in",
        {make_feed_path(SALES): make_feed_text(SALES, ",1"), "data/notes": "x"},
    )
    writer = landing.ingest_deliveries(
        stream_folder(spark, landing_root), warehouse, SALES
    )
    run_and_fail_before_commit(writer, warehouse, monkeypatch, "append")
    write_files(
        tmp_path / "in", {make_feed_path(SALES, 2, 6): make_feed_text(SALES, ",2")}
    )
    path_args = ["--landing", landing_root, "--warehouse", str(tmp_path / "warehouse")]
    assert cli.main(["watch", "ventas", *path_args, "--once", "--no-catalog"]) == 0

    # This malformed file is synthetic test data.
    write_files(
        tmp_path / "in", {make_feed_path(SALES, 3): make_feed_text(SALES, ",3", ",s/d")}
    )
    with pytest.raises(
        StreamingQueryException, match="record 2 has an unreadable sucursal"
    ):
        run(writer)
    ingested_df = warehouse.read(SALES.table).select("file_path", "sucursal")
    assert_same_rows(
        ingested_df, [(make_feed_path(SALES), 1), (make_feed_path(SALES, 2, 6), 2)]
    )


def test_current_stock_applies_corrections_and_ignores_stale_reports(
    spark, tmp_path, warehouse
):
    stock_source = StreamSourceDirectory(
        spark, tmp_path, STOCK, "sucursal sku fecha_cierre stock landed_at"
    )
    writer = stock.current_stock(stock_source.stream, warehouse)
    stock_source.deliver(
        (1, "A", "2025-09-05", 5, "2025-09-06"), (2, "A", "2025-09-05", 6, "2025-09-06")
    )
    run(writer)
    initial_files = set(warehouse.read(stock.CURRENT_STOCK_TABLE).inputFiles())
    stock_source.deliver(
        (1, "A", "2025-09-05", 3, "2025-09-09"),
        (2, "A", "2025-09-01", 9, "2025-09-09"),
        (2, "A", "2027-09-01", 9, "2025-09-09"),
        (2, "A", "2025-09-08", None, "2025-09-09"),
    )
    run(writer)
    assert_same_rows(
        warehouse.read(stock.CURRENT_STOCK_TABLE).select("sucursal", "stock"),
        [(1, 3), (2, 6)],
    )
    assert initial_files < set(warehouse.read(stock.CURRENT_STOCK_TABLE).inputFiles())


def test_alerts_join_across_batches_within_72_hours_and_evict_expired_state(
    spark, tmp_path, warehouse
):
    sales_source = StreamSourceDirectory(
        spark, tmp_path, SALES, "fecha_cierre sucursal sku venta_unidades landed_at"
    )
    stock_source = StreamSourceDirectory(
        spark, tmp_path, STOCK, "fecha_cierre sucursal sku stock landed_at"
    )
    writer = stock.sold_out_alerts(sales_source.stream, stock_source.stream, warehouse)
    day = "2025-09-01"
    sales_source.deliver(
        (day, 1, "A", 1, "2025-09-02"),
        (day, 1, "B", 1, "2025-09-02"),
        (day, 2, "Y", 1, "2025-09-05"),
    )
    stock_source.deliver((day, 2, "Z", 0, "2025-09-05"))
    run(writer)
    sales_source.deliver((day, 3, "Y", 1, "2025-12-01"))
    stock_source.deliver(
        (day, 1, "A", -1, "2025-09-05"),
        (day, 1, "B", 0, "2025-09-05 00:00:00.000001"),
        (day, 3, "Z", 0, "2025-12-01"),
    )
    expected_state_rows = 4  # the two latest rows in each of two stateful operators
    assert run(writer) == expected_state_rows
    alerts_df = warehouse.read(stock.SOLD_OUT_ALERTS_TABLE).select(
        "sku", "alerted_at", "lowest_stock"
    )
    assert collect_rows(alerts_df) == [("A", datetime(2025, 9, 5), -1)]


def test_alerts_use_elapsed_hours_across_dst_transitions(spark, tmp_path, warehouse):
    """In New York, daylight saving time starts on 9 March 2025 and ends on 2 November."""
    sales_rows = []
    stockout_rows = []
    day = "2025-03-01"
    for transition_idx, start in enumerate(
        [datetime(2025, 3, 8), datetime(2025, 11, 1)]
    ):
        for hours in (71.5, 72.5):
            timestamps = [start, start + timedelta(hours=hours)]
            for order_idx, (sale_ts, stock_ts) in enumerate(
                [timestamps, timestamps[::-1]]
            ):
                sales_rows.append(
                    (day, 2 * transition_idx + order_idx, str(hours), 1, sale_ts)
                )
                stockout_rows.append(
                    (day, 2 * transition_idx + order_idx, str(hours), 0, stock_ts)
                )
    history_dfs = [
        make_feed_df(
            spark,
            SALES,
            "fecha_cierre sucursal sku venta_unidades landed_at",
            sales_rows,
        ),
        make_feed_df(
            spark, STOCK, "fecha_cierre sucursal sku stock landed_at", stockout_rows
        ),
    ]
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": 3,
    }
    with override_settings(spark, settings):
        replay(
            history_dfs,
            partial(stock.sold_out_alerts, warehouse=warehouse),
            instalments=1,
        )
    assert (
        collect_rows(warehouse.read(stock.SOLD_OUT_ALERTS_TABLE).select("sku"))
        == [("71.5",)] * 4
    )
    assert len(list(tmp_path.glob("warehouse/live/*/checkpoint/state/0/[0-9]*"))) == 3


def test_alert_state_has_far_fewer_rows_than_sales_input(spark, tmp_path, warehouse):
    sales_source = StreamSourceDirectory(
        spark, tmp_path, SALES, "fecha_cierre sucursal sku venta_unidades landed_at"
    )
    stock_source = StreamSourceDirectory(
        spark, tmp_path, STOCK, "fecha_cierre sucursal sku stock landed_at"
    )
    writer = stock.sold_out_alerts(sales_source.stream, stock_source.stream, warehouse)
    day = "2025-09-01"
    sales_source.deliver(
        *((day, n, "A", 1, datetime(2025, 9, 5, n % 24)) for n in range(2400))
    )
    stock_source.deliver(*((day, n, "A", 0, "2025-09-02 01:00") for n in range(24)))
    assert run(writer) < 200
    assert_same_rows(
        warehouse.read(stock.SOLD_OUT_ALERTS_TABLE).select("sucursal"), [(0,), (1,)]
    )


def test_packed_join_with_small_batches_matches_regular_join(spark):
    left_df = spark.range(300).selectExpr(
        "id % 3 AS label", "id % 7 AS key", "id % 50 AS ours"
    )
    right_df = spark.range(90).selectExpr(
        "id % 4 AS label", "id % 9 AS key", "id AS theirs"
    )
    with override_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 8}):
        packed_left_df, packed_right_df = (
            pack_rows(df, ["label"], max_rows=10) for df in (left_df, right_df)
        )
        pairs_df = packed_left_df.join(
            packed_right_df.withColumnRenamed("contents", "other"), "label"
        )
        joined_df = join_packed_rows(pairs_df, "contents", "other", ["key"], ["label"])
        assert_same_rows(
            joined_df.distinct(), left_df.join(right_df, ["label", "key"]).distinct()
        )
