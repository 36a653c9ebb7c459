"""Spark session setup, shared scratch storage and concurrent execution of actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Keep streaming state on disk instead of on the heap, and checkpoint only the changelog.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A rebuild or a merge generates more than the 100 classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # AQE numbers stages in completion order, so identical code can get a new class name and need
    # recompilation and JIT warm-up.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **ROCKSDB_STATE_SETTINGS,
}

# Parquet v2 pages delta-encode ids and counters, using only a few bits per row.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# A task writing fewer partitions than this keeps a writer open for each instead of sorting rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 8}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with recommended settings; ``spark-submit`` sets the master and resources."""
    builder = SparkSession.builder.appName("tallyhouse")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate data that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyhouse-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/tallyhouse-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that they survive executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so join planning has accurate size statistics."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitioned(rows: DataFrame, path: str, *partition_cols: str) -> None:
    """Write compact Parquet partitioned by low-cardinality columns, without sorting the rows."""
    with override_settings(rows.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        rows.write.options(**COMPACT_PARQUET_OPTIONS).partitionBy(
            *partition_cols
        ).parquet(path)


def materialize_partitioned(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Like :func:`materialize`, but allow partition pruning on ``partition_cols``."""
    path = new_scratch_path(rows.sparkSession)
    write_partitioned(rows, path, *partition_cols)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave executors idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override SQL settings for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in reversed(previous_settings.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
