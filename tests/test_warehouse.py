from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, date_add, floor, lit, raise_error, when

from tallyhouse import Warehouse
from tallyhouse.session import new_scratch_path, override_settings
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.warehouse import DESTINATION_COLUMN, TableLayout, TableError
from tests.comparing import assert_same_rows, collect_rows


def make_failing_df(spark):
    return spark.range(8).where(
        when(col("id") == 7, raise_error("broken")).otherwise(True)
    )


def test_replace_overwrites_rows_and_schema_with_snapshot_isolation(spark, warehouse):
    warehouse.replace("a.t", spark.range(2))
    snapshot_df = warehouse.read("a.t")
    warehouse.replace("a.t", snapshot_df.agg(lit("x").alias("text")))
    assert collect_rows(warehouse.read("a.t")) == [("x",)]
    assert_same_rows(snapshot_df, [(0,), (1,)])
    assert len(warehouse.unused_folders("a.t")) == 1


def test_multi_table_write_routes_rows_to_separate_directories(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    tables = ("split.even", "split.odd", "split.unused")
    destination = when(col("id") % 2 == 0, tables[0]).otherwise(tables[1])

    def write_tables(df):
        warehouse.replace_all(
            {tables: lambda: df.withColumn(DESTINATION_COLUMN, destination)}
        )

    def assert_table_ids(*expected_ids):
        for table, ids in zip(tables, expected_ids):
            assert_same_rows(warehouse.read(table), zip(ids))
            assert_same_rows(spark.table(table), zip(ids))

    write_tables(spark.range(3))
    assert not any(map(warehouse.unused_folders, tables))
    with pytest.raises(Exception, match="broken"):
        write_tables(make_failing_df(spark))
    assert_table_ids([0, 2], [1], [])

    write_tables(spark.range(5, 6))
    assert_table_ids([], [5], [])
    assert [len(warehouse.unused_folders(table)) for table in tables[1:]] == [1, 0]


def test_replace_all_commits_nothing_if_any_write_fails(spark, warehouse):
    warehouse.replace("a.one", spark.range(1))
    with pytest.raises(Exception, match="broken"):
        warehouse.replace_all(
            {"a.one": lambda: spark.range(5), "a.two": lambda: make_failing_df(spark)}
        )
    assert warehouse.read("a.one").count() == 1
    with pytest.raises(TableError, match="a.two has not been built"):
        warehouse.read("a.two")


def test_partition_overwrite_rewrites_only_partitions_in_input(spark, warehouse):
    layout = TableLayout(date_add(lit(date(2025, 1, 1)), (col("id") % 2).cast("int")))
    warehouse.replace("a.t", spark.range(4), layout)
    initial_partitions = warehouse.slices("a.t")
    warehouse.replace_slices("a.t", spark.range(11, 12), layout)
    assert_same_rows(warehouse.read("a.t"), [(0,), (2,), (11,)])
    assert_same_rows(warehouse.read("a.t", ["2025-01-02"]), [(11,)])
    assert warehouse.slices("a.t")["2025-01-01"] == initial_partitions["2025-01-01"]


def test_append_preserves_existing_rows(spark, warehouse):
    warehouse.append("a.t", spark.range(1))
    warehouse.append("a.t", spark.range(2))
    assert_same_rows(warehouse.read("a.t"), [(0,), (0,), (1,)])


def test_finds_latest_table_version(spark, warehouse):
    for version in range(1, 10):
        warehouse.replace("a.t", spark.range(0, version, numPartitions=1))
        assert warehouse.version("a.t") == version


def test_rejects_incompatible_writes_and_invalid_table_names(spark, warehouse):
    warehouse.replace("a.whole", spark.range(1))
    warehouse.replace("a.sliced", spark.range(1), TableLayout(col("id")))
    with pytest.raises(TableError, match="not stored in slices"):
        warehouse.replace_slices("a.whole", spark.range(1), TableLayout(col("id")))
    with pytest.raises(TableError, match="is stored in slices"):
        warehouse.append("a.sliced", spark.range(1))
    with pytest.raises(TableError, match="its columns"):
        warehouse.append("a.whole", spark.range(1).toDF("other"))
    with pytest.raises(ValueError, match="namespace.table"):
        warehouse.replace("../outside", spark.range(1))


def test_second_writer_fails_on_write_conflict(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_new_text("version", "first")
    with pytest.raises(FileExistsError):
        folder.write_new_text("version", "second")
    assert folder.read_text("version") == "first"


@pytest.mark.parametrize("sliced", [False, True])
def test_sorted_tables_are_globally_ordered_across_files(
    spark, warehouse, like_a_cluster, sliced
):
    layout = TableLayout(floor(col("id") / 40) if sliced else None, sort_by=["id"])
    warehouse.replace("a.t", spark.range(100).repartition(4), layout)
    files = sorted(
        Path(urlparse(uri).path) for uri in warehouse.read("a.t").inputFiles()
    )
    stored_ids = [
        row["id"] for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert len(files) > 1 and stored_ids == list(range(100))


def test_tables_can_be_queried_by_name_in_sql(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"))
    layout = TableLayout(col("id"))
    warehouse.replace("shop.t", spark.range(0), layout)
    assert spark.table("shop.t").dtypes == [("id", "bigint")]
    warehouse.replace_slices("shop.t", spark.range(2), layout)
    warehouse.replace_slices("shop.t", spark.range(1, 3), layout)
    assert_same_rows(spark.sql("SELECT * FROM shop.t"), [(0,), (1,), (2,)])
    warehouse.replace("shop.t", spark.range(1).toDF("other"))
    assert_same_rows(spark.sql("SELECT other FROM shop.t"), [(0,)])


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": "hdfs://cluster/shared",
    }
    new_scratch_path(spark)
    with override_settings(spark, settings):
        assert new_scratch_path(spark).startswith("hdfs://cluster/shared/tallyhouse-")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=mock_context, conf={}))


def test_keyed_append_upserts_rows_and_compacts_only_small_directories(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.append(
        "shop.keyed", spark.range(100).withColumn("n", lit(0)), ["id"], by="me"
    )
    base_files = set(warehouse.read("shop.keyed").inputFiles())
    for n in range(1, 11):
        update_df = spark.range(n % 2, n % 2 + 1, numPartitions=1).withColumn(
            "n", lit(-n)
        )
        warehouse.append("shop.keyed", update_df, ["id"])
    assert len(warehouse.slices("shop.keyed")) == 4
    assert warehouse.notes("shop.keyed") == {"by": "me"}
    assert base_files < set(warehouse.read("shop.keyed").inputFiles())
    for df in (warehouse.read("shop.keyed"), spark.table("shop.keyed")):
        assert_same_rows(df, [(0, -10), (1, -9), *((key, 0) for key in range(2, 100))])
    with pytest.raises(TableError, match="by this key"):
        warehouse.append("shop.keyed", update_df)
