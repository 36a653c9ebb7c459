"""Helpers for applying batch functions to a text column and joining results back to documents."""

from collections.abc import Callable, Iterable, Iterator
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.texts import text_batch_slices
from tallyhouse.operators.joins import broadcast_if_small

T = TypeVar("T")


class WorkerCache(Generic[T]):
    """A value that each Python worker builds once from broadcast data and caches across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[..., T], *data: object):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> T:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["data"])
        return cache["built"]


def quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so that the name may contain dots."""
    return col("`{}`".format(name.replace("`", "``")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def clean_text_col(name: str) -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(quoted_col(name)), lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a join key that tolerates null or duplicate ids. Duplicate rows share a key."""
    return struct(
        quoted_col(id_column).alias("id"),
        xxhash64(quoted_col(text_column)).alias("text_hash"),
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, text_column: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in batches of whole texts."""

    def compute(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch_slice]) for batch_slice in text_batch_slices(texts)]
        )

    return arrow_udf(compute, result_type)(clean_text_col(text_column))


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str | StructType
) -> DataFrame:
    """Map ``func``, which returns a dict of output columns, over batches sized by ``text``."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in text_batch_slices(batch["text"]):
                yield pa.RecordBatch.from_pydict(func(batch[batch_slice]), arrow_schema)

    return df.mapInArrow(compute, spark_schema)


def build_output_schema(
    df: DataFrame, passthrough_column: str, added_ddl: str
) -> StructType:
    """Build a schema from one column of ``df``, of any type, and the fields in ``added_ddl``."""
    return StructType([df.schema[passthrough_column], *StructType.fromDDL(added_ddl)])


def with_struct_fields(
    df: DataFrame, struct_expr: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct only once."""
    temp_column = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_column, explode(array(struct_expr)))
    return struct_df.withColumns(
        {name: col(temp_column)[name] for name in field_names}
    ).drop(temp_column)


def join_findings(
    docs: DataFrame, join_key: Column, findings: DataFrame, name: str
) -> DataFrame:
    """Left join ``findings`` (unique key, value) as column ``name``. Unmatched rows get null.

    The findings are materialized first to measure their size. If small enough they are broadcast,
    which avoids shuffling the documents; otherwise both sides are shuffled.
    """
    right_key = unique_column_name(docs, "their_key")
    right_value = unique_column_name(docs, "their_value")
    right_df = broadcast_if_small(findings.toDF(right_key, right_value))
    joined_df = docs.join(right_df, join_key == col(right_key), "left")
    return joined_df.withColumn(name, col(right_value)).drop(right_key, right_value)
