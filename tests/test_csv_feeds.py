"""Tests for reading CSV feeds from the landing zone. All malformed files are synthetic."""

import csv
import io
import os
import random
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse import MASTER, SALES, STOCK, FeedError, LandingZone
from tallyhouse.jobs import raw, uploads
from tallyhouse.plans import deliveries
from tallyhouse.session import run_concurrently, override_settings
from tallyhouse.sources import csv_feed, inference
from tallyhouse.sources.chunks import chunk_lines
from tallyhouse.sources.dataset import read_landing
from tests.awkward import generate_edge_case_files
from tests.building import (
    make_feed_path,
    make_feed_text,
    write_files,
    make_landing_zone,
)
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows

SALE_CSV_LINE = "2025-09-01,10,100,A,CONTADO,2,20.50"
SALE_ROW = (date(2025, 9, 1), 10, 100, "A", "CONTADO", 2, Decimal("20.50"))
SALES_PATH = make_feed_path(SALES)

EDGE_CASE_TEXT = st.none() | st.text(
    alphabet='añ ,"\\\r\n#\t\N{BYTE ORDER MARK}', min_size=1, max_size=8
)
BIGINT_VALUES = st.none() | st.integers(-(2**63), 2**63 - 1)
STOCK_ROWS = st.tuples(
    st.none() | st.dates(), *[BIGINT_VALUES] * 2, *[EDGE_CASE_TEXT] * 3, BIGINT_VALUES
)


@pytest.fixture
def tiny_blocks(spark):
    with override_settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": 70, "spark.sql.files.maxPartitionNum": 8},
    ):
        yield


@settings(max_examples=12, deadline=None, database=None)
@given(
    rows=st.lists(STOCK_ROWS, min_size=10),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_writer_output_round_trips(spark, rows, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([STOCK.columns, *rows])
    assert_same_rows(
        csv_feed.read_feed(
            make_landing_zone(spark, {make_feed_path(STOCK): buffer.getvalue()}), STOCK
        ),
        rows,
    )


def test_handles_mixed_line_endings_blank_lines_and_bom(spark):
    text = f"\N{BYTE ORDER MARK}{make_feed_text(SALES)}\r\n{SALE_CSV_LINE}\r\n\n{SALE_CSV_LINE}\n{SALE_CSV_LINE}"
    assert (
        collect_rows(
            csv_feed.read_feed(make_landing_zone(spark, {SALES_PATH: text}), SALES)
        )
        == [SALE_ROW] * 3
    )


def test_long_quoted_field_is_not_truncated(spark):
    payment_terms = 'a"b,\n' * 100_000
    escaped = payment_terms.replace('"', '""')
    zone = make_landing_zone(
        spark, {SALES_PATH: make_feed_text(SALES, f',,,,"{escaped}",,')}
    )
    assert csv_feed.read_feed(zone, SALES).first().condicion_venta == payment_terms


def test_columns_are_mapped_by_header_name(spark):
    text = (
        ",".join(["nota", *reversed(SALES.columns)])
        + "\nx,"
        + ",".join(reversed(SALE_CSV_LINE.split(",")))
    )
    assert collect_rows(
        csv_feed.read_feed(make_landing_zone(spark, {SALES_PATH: text}), SALES)
    ) == [SALE_ROW]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (make_feed_text(SALES, SALE_CSV_LINE, SALE_CSV_LINE + ","), "record 2 is long"),
        (
            make_feed_text(SALES, SALE_CSV_LINE.replace("100", "zz")),
            "record 1 has an unreadable cliente",
        ),
        (make_feed_text(SALES, SALE_CSV_LINE.replace("A,", '"A,')), "open quote"),
        (",".join(reversed(SALES.columns)), "differs from the header"),
    ],
)
def test_malformed_file_fails_load_and_preserves_existing_table(
    spark, warehouse, text, complaint
):
    valid_files = {SALES_PATH: make_feed_text(SALES, SALE_CSV_LINE)}
    assert raw.refresh_raw(
        make_landing_zone(spark, valid_files), warehouse, [SALES]
    ) == {"raw.Ventas": 1}
    with pytest.raises(FeedError, match=f"Venta_Clientes_2.csv: .*{complaint}"):
        raw.refresh_raw(
            make_landing_zone(spark, {**valid_files, make_feed_path(SALES, 2): text}),
            warehouse,
            [SALES],
        )
    assert collect_rows(warehouse.read(SALES.table)) == [SALE_ROW]


def test_rejects_header_missing_required_column(spark):
    with pytest.raises(FeedError, match="lacks sku"):
        csv_feed.read_feed(
            make_landing_zone(
                spark, {SALES_PATH: make_feed_text(SALES).replace("sku", "SKU")}
            ),
            SALES,
        )


def test_count_validates_all_values(spark):
    df = csv_feed.read_feed(
        make_landing_zone(spark, {SALES_PATH: make_feed_text(SALES, ",,,,,,s/d")}),
        SALES,
    )
    with pytest.raises(
        FeedError, match="venta_importe"
    ), csv_feed.translate_load_errors():
        df.count()


def test_error_identifies_feed_without_files(spark):
    zone = make_landing_zone(
        spark,
        {
            SALES_PATH: "",
            make_feed_path(STOCK): "",
            make_feed_path(MASTER, top="inbox"): "",
        },
    )
    assert csv_feed.read_feed(zone, SALES).count() == 0
    with pytest.raises(FeedError, match="/maestro/Maestro_"):
        csv_feed.read_feed(zone, MASTER)
    with pytest.raises(FeedError, match="/maestro/Maestro_"):
        deliveries.manifest(zone)


def test_strict_load_matches_fewer_paths_than_tolerant_load(spark, warehouse):
    paths = [
        SALES_PATH,
        SALES_PATH + ".bak",
        make_feed_path(SALES, 1, 6),
        make_feed_path(SALES, top="data/historico"),
    ]
    zone = make_landing_zone(
        spark,
        dict.fromkeys(
            [*paths, SALES_PATH.replace("/ventas", "")],
            make_feed_text(SALES, SALE_CSV_LINE),
        ),
    )
    assert csv_feed.read_feed(zone, SALES).count() == 4
    assert raw.load_strict(zone, warehouse, SALES, [1]) == 1
    with pytest.raises(FeedError, match="data/distribuidor_2/ventas/Venta_Clientes_"):
        raw.load_strict(zone, warehouse, SALES)


def test_short_records_are_null_padded_unless_load_is_strict(spark, warehouse):
    zone = make_landing_zone(spark, {SALES_PATH: make_feed_text(SALES, ",10")})
    assert collect_rows(csv_feed.read_feed(zone, SALES)) == [
        (None, 10, None, None, None, None, None)
    ]
    with pytest.raises(FeedError, match="record 1 is short"):
        raw.load_strict(zone, warehouse, SALES, [1])
    assert not warehouse.exists(SALES.table)


def test_schema_is_inferred_from_all_files(spark):
    header = "whole,number,huge,day,mixed,none,,whole\n"
    files = {
        "a": header + f"011,1,{2**63},2025-09-01,1\n",
        "b": header + '"-2",1.5,1,,2025-09-01,"",x,y',
    }
    zone = make_landing_zone(spark, files)
    df = inference.read_with_detected_schema(zone, inference.detect_columns(zone))
    assert df.columns == [
        "whole",
        "number",
        "huge",
        "day",
        "mixed",
        "none",
        "_c6",
        "_c7",
    ]
    assert_same_rows(
        df,
        [
            (11, 1.0, 2.0**63, date(2025, 9, 1), "1", None, None, None),
            (-2, 1.5, 1.0, None, "2025-09-01", None, "x", "y"),
        ],
    )


def test_quarantine_stores_path_reason_and_original_text(spark, warehouse):
    bad_header_path = make_feed_path(SALES, top="inbox")
    files = {
        SALES_PATH: make_feed_text(SALES, SALE_CSV_LINE + ",", SALE_CSV_LINE, ",s/d"),
        bad_header_path: "a;b\n1;2\n",
    }
    uploads.load_with_quarantine(make_landing_zone(spark, files), warehouse, SALES)
    assert collect_rows(warehouse.read(SALES.table)) == [(SALES_PATH, 2, *SALE_ROW)]
    assert_same_rows(
        warehouse.read(uploads.quarantine_table(SALES)),
        [
            (SALES_PATH, 1, "long", SALE_CSV_LINE + ","),
            (SALES_PATH, 3, "unreadable", ",s/d"),
            (bad_header_path, 0, "bad_header", "a;b\n"),
            (bad_header_path, 1, "bad_header", "1;2\n"),
        ],
    )


def test_load_by_header_allows_different_column_order_per_file(spark, warehouse):
    reordered_csv = (
        ",".join([*reversed(SALES.columns), "z", "y"])
        + "\n"
        + ",".join(reversed(SALE_CSV_LINE.split(",")))
    )
    zone = make_landing_zone(
        spark,
        {
            SALES_PATH: make_feed_text(SALES, SALE_CSV_LINE),
            make_feed_path(SALES, 2): reordered_csv,
        },
    )
    uploads.load_by_header(zone, warehouse, SALES)
    loaded_df = warehouse.read(SALES.table).drop("file_path", "record_no")
    assert_same_rows(loaded_df, [(*SALE_ROW, None), (*SALE_ROW, "z,y")])


@pytest.mark.parametrize("whole_file_bytes", [10**6, 0], ids=["whole", "in blocks"])
def test_folder_source_matches_archive_source(
    spark, tmp_path, tiny_blocks, whole_file_bytes
):
    rng = random.Random(1)
    fragments = ['"', '""', ',"', '",', "\n", '"\n', "\r\n", "abcdefgh", "ñ,"]
    fuzz_files = {
        f"noise/{n}": "".join(rng.choices(fragments, k=70)) for n in range(40)
    }
    files = (
        generate_edge_case_files(rng)
        | fuzz_files
        | {SALES_PATH + ".gz": make_feed_text(SALES, SALE_CSV_LINE)}
    )
    root = write_files(tmp_path / "landing [zone]", files)
    folder_zone = LandingZone.from_folder(spark, root, whole_file_bytes)
    archive_zone = make_landing_zone(spark, files)
    assert_same_rows(
        *(zone.records().drop("landed_at") for zone in (folder_zone, archive_zone))
    )
    assert_same_rows(folder_zone.headers(), archive_zone.headers())
    restored = dict.fromkeys(files, "")
    for path, _, line in sorted(collect_rows(folder_zone.lines())):
        restored[path] += line
    assert restored == files
    assert_same_rows(
        deliveries.manifest(folder_zone), deliveries.manifest(archive_zone)
    )


def test_large_and_small_files_load_together(spark, tmp_path, tiny_blocks):
    files = {
        SALES_PATH: make_feed_text(SALES, *[SALE_CSV_LINE] * 30),
        make_feed_path(SALES, 2): make_feed_text(SALES, SALE_CSV_LINE),
    }
    zone = LandingZone.from_folder(
        spark, write_files(tmp_path, files), whole_file_bytes=200
    )
    assert chunk_lines(zone.scan_lines()).count() > 10
    assert collect_rows(csv_feed.read_feed(zone, SALES)) == [SALE_ROW] * 31


def test_load_scans_archive_text_once_without_shuffle(spark, small_data):
    plan = get_physical_plan(csv_feed.read_feed(read_landing(spark, small_data), SALES))
    assert (
        len(re.findall("ReadSchema: .*file_text", plan)) == 1 and "Exchange" not in plan
    )


@pytest.mark.parametrize("whole_file_bytes", [10**6, 0], ids=["whole", "in blocks"])
def test_quote_inside_unquoted_field_is_literal(
    spark, tmp_path, tiny_blocks, whole_file_bytes
):
    rows = [('Tubo 1/2"', 1), ("Yerba", 2), ('Tubo 3/4"', 3)]
    text = make_feed_text(STOCK, *(f",,,,{name},,{level}" for name, level in rows))
    root = write_files(tmp_path, {make_feed_path(STOCK): text})
    zone = LandingZone.from_folder(spark, root, whole_file_bytes)
    assert_same_rows(
        csv_feed.read_feed_strict(zone, STOCK, [1])[["producto", "stock"]], rows
    )
    assert collect_rows(
        deliveries.validate_files(zone)[["status", "record_count"]]
    ) == [("ok", 3)]


def test_literal_quote_does_not_mask_unclosed_quote(spark):
    zone = make_landing_zone(
        spark,
        {
            make_feed_path(STOCK): make_feed_text(
                STOCK, ',,,,Tubo 1/2"', ',,,,"Yerba', ",1"
            )
        },
    )
    assert deliveries.validate_files(zone).first().status == "open_quote"


def test_rejected_file_can_be_restored_from_quarantine(spark, warehouse):
    text = (
        f'\N{BYTE ORDER MARK}{make_feed_text(SALES)}\r\n\n,,,"open\r\n{SALE_CSV_LINE}'
    )
    uploads.load_with_quarantine(
        make_landing_zone(spark, {SALES_PATH: text}), warehouse, SALES
    )
    quarantined_rows = (
        warehouse.read(uploads.quarantine_table(SALES)).orderBy("record_no").collect()
    )
    assert "".join(row.original_text for row in quarantined_rows) == text
    assert {row.reason for row in quarantined_rows} == {"open_quote"}


def test_resolve_header_prefers_canonical_header_regardless_of_file_order(spark):
    reordered_files = {
        make_feed_path(SALES, n): ",".join(reversed(SALES.columns)) for n in range(30)
    }
    zone = make_landing_zone(
        spark, {**reordered_files, make_feed_path(SALES, "last"): make_feed_text(SALES)}
    )
    assert csv_feed.resolve_header(zone, SALES) == list(SALES.columns)


def test_hidden_folders_are_loaded_and_hidden_files_reported(
    spark, tmp_path, warehouse
):
    loaded_paths = [
        SALES_PATH,
        make_feed_path(SALES, top="data/_old"),
        make_feed_path(SALES, top="data/_old/.older"),
    ]
    files = dict.fromkeys(
        [*loaded_paths, "data/.notes", "data/_old/_DONE"],
        make_feed_text(SALES, SALE_CSV_LINE),
    )
    zone = LandingZone.from_folder(spark, write_files(tmp_path / "in", files))
    assert raw.refresh_raw(zone, warehouse, [SALES]) == {SALES.table: 3}
    assert_same_rows(
        deliveries.skipped_files(zone)[["file_path"]], zip(list(files)[1:])
    )

    root = write_files(
        tmp_path / "in",
        {make_feed_path(SALES, "2/_part"): make_feed_text(SALES, SALE_CSV_LINE)},
    )
    with pytest.raises(FeedError, match="_part.csv: its name begins with"):
        raw.refresh_raw(LandingZone.from_folder(spark, root), warehouse, [SALES])


def test_inferred_load_stops_at_first_feed_without_files(spark, warehouse):
    zone = make_landing_zone(
        spark, {make_feed_path(MASTER): "a\n1", make_feed_path(STOCK): "b\n2"}
    )
    with pytest.raises(
        FeedError, match="no landed file matches /ventas/Venta_Clientes_"
    ):
        raw.refresh_raw_inferred(zone, warehouse)
    assert [warehouse.exists(table) for table in raw.RAW_TABLES] == [True, False, False]


def test_strict_inferred_load_keeps_extra_columns_and_rejects_short_records(
    spark, warehouse
):
    raw.load_strictly_inferred(
        make_landing_zone(spark, {SALES_PATH: "sku,lote\nA,007"}), warehouse, SALES, [1]
    )
    with pytest.raises(FeedError, match="record 1 is short"):
        raw.load_strictly_inferred(
            make_landing_zone(spark, {SALES_PATH: "sku,lote\nB"}), warehouse, SALES, [1]
        )
    assert collect_rows(warehouse.read(SALES.table)) == [("A", 7)]


def test_header_and_field_can_span_multiple_chunks(spark, tmp_path, tiny_blocks):
    long_field = 'many\r\n\n"" lines, ' * 40
    text = f'"{long_field}",{make_feed_text(SALES)}' + f'x,,,,"{long_field}"\r\n' * 3
    zone = LandingZone.from_folder(
        spark, write_files(tmp_path, {make_feed_path(SALES, "[1]*"): text}), 0
    )
    with override_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        skus = collect_rows(csv_feed.read_feed(zone, SALES).select("sku"))
    assert skus == [(long_field.replace('""', '"'),)] * 3


def test_chunked_read_detects_unclosed_quote(spark, tmp_path, warehouse, tiny_blocks):
    root = write_files(
        tmp_path / "in",
        {
            SALES_PATH: make_feed_text(
                SALES, *[SALE_CSV_LINE] * 9, ',,,"A', *[SALE_CSV_LINE] * 9
            )
        },
    )
    with pytest.raises(FeedError, match="open quote"):
        raw.refresh_raw(LandingZone.from_folder(spark, root, 0), warehouse, [SALES])


def test_large_files_are_duplicates_only_if_byte_identical(
    spark, tmp_path, tiny_blocks
):
    text = make_feed_text(SALES, *(f",{n}" for n in range(100)))
    texts = [text, text, text.replace(",1\n,2\n", ",2\n,1\n"), text[:-1]]
    root = write_files(
        tmp_path, {make_feed_path(SALES, n): text for n, text in enumerate(texts)}
    )
    duplicates_df = deliveries.find_duplicate_files(
        LandingZone.from_folder(spark, root, 0)
    )
    assert collect_rows(duplicates_df) == [
        (make_feed_path(SALES, 1), make_feed_path(SALES, 0), 2, len(text))
    ]


def test_folder_source_uses_modification_time_as_landed_at(spark, tmp_path):
    root = write_files(tmp_path, {"data/empty": "", "data/filled": "x"})
    for name in ("data/empty", "data/filled"):
        os.utime(tmp_path / name, (0, 86_400))
    landed_at = datetime(1970, 1, 2)
    files_df = LandingZone.from_folder(spark, root).files
    assert_same_rows(
        files_df, [("data/empty", landed_at, 0), ("data/filled", landed_at, 1)]
    )


def test_concurrent_loads_each_see_all_files(spark, tmp_path):
    root = write_files(
        tmp_path,
        {make_feed_path(SALES, "9" * (n % 7) + str(n)): "x" for n in range(500)},
    )
    files_df = LandingZone.from_folder(spark, root).files
    count_actions = [files_df.where(SALES.is_delivery()).count for _ in range(12)]
    assert run_concurrently(spark, count_actions) == [files_df.count()] * 12


def test_error_identifies_missing_landing_folder(spark, tmp_path):
    with pytest.raises(FeedError, match="nothing has landed in .*nowhere"):
        LandingZone.from_folder(spark, str(tmp_path / "nowhere"))
