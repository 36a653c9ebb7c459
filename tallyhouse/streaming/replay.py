"""Replay historical data through a streaming job, to backfill its table or test a change."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.operators.frames import union_all
from tallyhouse.session import run_concurrently, new_scratch_path, override_settings
from tallyhouse.sources.folders import Folder

# The next run evicts expired state, so no empty micro-batch is needed to do it.
SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def replay(
    history_dfs: Sequence[DataFrame],
    job: Callable[..., DataStreamWriter],
    instalments: int = 3,
) -> None:
    """Replay stored rows through a streaming job in ``landed_at`` order.

    ``job`` takes one stream per DataFrame. The time range is split into ``instalments`` equal
    intervals. Each in turn is moved into the streams' source folders; the job then resumes from its
    checkpoint, processes the new files and stops, just as it would when run on a schedule. Its
    state has as many partitions as the session's ``spark.sql.shuffle.partitions``.
    """
    spark = history_dfs[0].sparkSession
    source_folders = [Folder(spark, new_scratch_path(spark)) for _ in history_dfs]
    timestamps_df = union_all(df.select("landed_at") for df in history_dfs)
    min_time, max_time = timestamps_df.agg(
        F.min("landed_at"), F.max("landed_at")
    ).first()
    interval_filters = _spans(min_time, max_time, instalments)
    # File streams ignore a staged folder as long as its name begins with an underscore.
    staging_writes = [
        partial(
            df.where(interval_filter).write.parquet, folder.locate(f"rows/_{index}")
        )
        for df, folder in zip(history_dfs, source_folders)
        for index, interval_filter in enumerate(interval_filters)
    ]
    run_concurrently(spark, staging_writes)
    streams = (
        spark.readStream.schema(df.schema).parquet(
            folder.locate("rows"), recursiveFileLookup=True
        )
        for df, folder in zip(history_dfs, source_folders)
    )
    writer = job(*streams).trigger(availableNow=True)
    for index in range(len(interval_filters)):
        for folder in source_folders:
            folder.rename(f"rows/_{index}", f"rows/{index}")
        with override_settings(spark, SETTINGS):
            query = writer.start()
        query.awaitTermination()


def _spans(
    min_time: datetime | None, max_time: datetime | None, count: int
) -> list[Column]:
    """Return predicates on ``landed_at`` that split a time range into equal intervals."""
    boundaries = (
        []
        if min_time is None
        else [min_time + (max_time - min_time) * n / count for n in range(1, count)]
    )
    at_or_after = [
        col("landed_at") >= timestamp_ntz_literal(boundary) for boundary in boundaries
    ]
    return [
        start & ~end
        for start, end in zip([lit(True), *at_or_after], [*at_or_after, lit(False)])
    ]
