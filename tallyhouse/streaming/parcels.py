"""Stream-stream joins on packed rows, each holding many input rows as one array per column.

A stateful operator reads, writes and later evicts each state row individually, which costs far
more than matching it. Packing amortizes that cost over thousands of rows.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, get, struct

from tallyhouse.operators.portions import TARGET_ROWS_PER_TASK


def pack_rows(
    df: DataFrame, group_columns: Sequence[str], max_rows: int = TARGET_ROWS_PER_TASK
) -> DataFrame:
    """Group distinct rows by ``group_columns``, packing the other columns into ``contents``.

    A task deduplicates and packs about ``max_rows`` at a time, so a group may produce several
    packed rows, and a duplicate input row may appear in more than one.
    """
    value_columns = df.drop(*group_columns).columns

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        batches = iter(batches)
        for first_batch in batches:
            buffer = [first_batch]
            row_count = len(first_batch)
            while row_count < max_rows and (batch := next(batches, None)) is not None:
                buffer.append(batch)
                row_count += len(batch)
            table = pa.Table.from_batches(buffer)
            table = table.group_by(table.column_names, use_threads=False).aggregate([])
            groups = table.group_by(list(group_columns), use_threads=False)
            packed = groups.aggregate([(name, "list") for name in value_columns])
            packed = packed.select(
                [*group_columns, *(f"{name}_list" for name in value_columns)]
            )
            yield from packed.rename_columns(
                [*group_columns, *value_columns]
            ).to_batches()

    schema = df.select(
        *group_columns, *(array(name).alias(name) for name in value_columns)
    ).schema
    packed_df = df.repartition(*group_columns).mapInArrow(
        pack_batches, schema.toNullable()
    )
    return packed_df.select(*group_columns, struct(*value_columns).alias("contents"))


def join_packed_rows(
    pairs_df: DataFrame,
    left: str,
    right: str,
    join_keys: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Inner-join the packed ``left`` and ``right`` of each row, retaining its ``keep`` columns.

    The two sides must share no column names other than ``join_keys``.
    """
    pairs_df = pairs_df.select(*keep, left, right)
    left_columns, right_columns = (
        pairs_df.schema[side].dataType.names for side in (left, right)
    )
    side_by_column = {
        **dict.fromkeys(left_columns, left),
        **dict.fromkeys(right_columns, right),
    }
    element_columns = (
        get(f"{side}.{name}", 0).alias(name) for name, side in side_by_column.items()
    )
    schema = pairs_df.select(*keep, *element_columns).schema.toNullable()

    def unpack(contents: pa.StructArray) -> pa.Table:
        list_columns = dict(
            zip((field.name for field in contents.type), contents.flatten())
        )
        columns = {name: column.flatten() for name, column in list_columns.items()}
        return pa.table(
            {"_pair": pc.list_parent_indices(list_columns[join_keys[0]]), **columns}
        )

    def join_batches(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            left_table = unpack(batch[left])
            right_table = unpack(batch[right])
            joined = left_table.join(
                right_table, ["_pair", *join_keys], join_type="inner", use_threads=False
            )
            passthrough = {name: pc.take(batch[name], joined["_pair"]) for name in keep}
            yield from pa.table(
                passthrough | {name: joined[name] for name in side_by_column}
            ).to_batches()

    return pairs_df.mapInArrow(join_batches, schema)
