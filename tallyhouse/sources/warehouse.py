"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder empties it first, so a failed load would leave readers without data.
Instead, Spark writes every change to a new folder, and only after the write succeeds is a small
version file committed, listing the folders that now make up the table::

    <root>/<namespace>/<table>/data/<write id>/[_slice=<value>/]part-*.parquet
    <root>/<namespace>/<table>/versions/<number>.json

Nothing is ever deleted, so readers of older versions are unaffected.
:meth:`Warehouse.unused_folders` lists what a retention policy may remove; version files must stay.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.operators.ordering import sort_rows
from tallyhouse.session import (
    COMPACT_PARQUET_OPTIONS,
    run_concurrently,
    new_scratch_path,
    write_partitioned,
)
from tallyhouse.sources.folders import Folder

log = logging.getLogger(__name__)

# Holds each row's target table when one DataFrame is written to several tables.
DESTINATION_COLUMN = "_destination"

_SLICE_COLUMN = "_slice"

# Unpartitioned writes use this prefix plus their version number as the slice name.
_DEFAULT_SLICE = "#"

# The version in which a change to a keyed table was appended.
_REVISION_COLUMN = "_revision"

# Appended folders are compacted into one when this many are of comparable size.
COMPACTION_FOLDER_THRESHOLD = 8

# In a table without a key, a folder with this many rows gains nothing from compaction.
COMPACTION_ROW_LIMIT = 100_000_000


class TableError(Exception):
    """Raised when a table is missing, stale, or incompatible with the requested write."""


@dataclass(frozen=True, eq=False)
class TableLayout:
    """Partitioning and sort order of a table's files.

    ``slice_by`` is a low-cardinality partition expression that yields a non-null date, integer or
    single-word string. Each partition (slice) can later be overwritten without rewriting the rest.
    ``sort_tasks`` sets the parallelism of the sort, which is otherwise left to Spark.
    """

    slice_by: Column | None = None
    sort_by: Sequence[str] = ()
    sort_tasks: int | None = None


@dataclass(frozen=True)
class _TableVersion:
    number: int
    schema: dict
    folders: dict[str, str]
    sources: dict[str, int] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)
    appended_rows: dict[str, int] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    precedence: list[str] = field(default_factory=list)


class Warehouse:
    """The tables under one root, named ``namespace.table``. A table has one writer at a time.

    With ``catalog``, namespaces are also databases of the session's catalog and each table is a
    view there, so that dashboards can query ``dm.marketing`` in SQL.
    """

    def __init__(self, spark: SparkSession, root: str, catalog: bool = True) -> None:
        self.spark = spark
        self.catalog = catalog
        self._root = Folder(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage, without catalog registration."""
        return cls(spark, new_scratch_path(spark), catalog=False)

    def ensure_namespace(self, namespace: str) -> None:
        """Create a namespace if it is missing."""
        self._root.create(namespace)
        if self.catalog:
            location = self._root.locate(namespace).replace("'", r"\'")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'"
            )

    def locate(self, table: str, relative_path: str) -> str:
        """Return the full path of an entry in a table's folder."""
        return self._root.locate(_entry(table, relative_path))

    def exists(self, table: str) -> bool:
        return self._root.exists(_version_file(table, 1))

    def version(self, table: str) -> int:
        """Return the table's latest version number, or 0 if it does not exist.

        Binary search avoids listing the many version files that a streaming job creates.
        """

        def is_missing(number: int) -> bool:
            return not self._root.exists(_version_file(table, number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def stale_sources(self, table: str) -> list[str]:
        """Return the ``built_from`` tables that have changed since this table was built."""
        sources = self._current(table).sources
        return [
            source
            for source, number in sources.items()
            if self.version(source) != number
        ]

    def notes(self, table: str) -> dict[str, str]:
        """Return the metadata recorded by the table's writers; empty if it does not exist."""
        return self._current(table).notes if self.exists(table) else {}

    def slices(self, table: str) -> dict[str, str]:
        """Return a mapping of slice name to folder; empty if the table does not exist."""
        return self._current(table).folders if self.exists(table) else {}

    def read(self, table: str, slices: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of a table or of selected slices. Later writes do not affect it."""
        version = self._current(table)
        slice_names = [
            name for name in version.folders if slices is None or name in slices
        ]
        return self._scan(table, version, slice_names)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        layout: TableLayout = TableLayout(),
        **notes: str,
    ) -> None:
        """Create a table, or overwrite its rows and schema. A failure leaves it unchanged."""
        self._publish(table, replace(self._write(table, rows, layout), notes=notes))

    def replace_all(
        self,
        builders: Mapping[str | tuple[str, ...], Callable[[], DataFrame]],
        layouts: Mapping[str, TableLayout] | None = None,
        built_from: Sequence[str] = (),
        **notes: str,
    ) -> None:
        """Build independent tables concurrently, and publish them only once all are written.

        The versions of the ``built_from`` tables are recorded as their lineage.

        A builder keyed by a tuple of tables writes them all in one pass, without a layout. Each
        row names its target table in ``DESTINATION_COLUMN``, which is not stored.
        """
        sources = {source: self.version(source) for source in built_from}

        def write_target(target: str | tuple[str, ...]) -> dict[str, _TableVersion]:
            rows = builders[target]()
            if isinstance(target, tuple):
                return self._write_split(target, rows)
            return {
                target: self._write(
                    target, rows, (layouts or {}).get(target, TableLayout())
                )
            }

        for versions in run_concurrently(
            self.spark, [partial(write_target, target) for target in builders]
        ):
            for table, version in versions.items():
                self._publish(table, replace(version, sources=sources, notes=notes))

    def replace_slices(self, table: str, rows: DataFrame, layout: TableLayout) -> None:
        """Atomically replace only the slices present in ``rows`` (dynamic partition overwrite)."""
        if layout.slice_by is None or any(
            _DEFAULT_SLICE in name for name in self.slices(table)
        ):
            raise TableError(f"table {table} is not stored in slices")
        current = self._to_extend(table, rows)
        folders = {**current.folders, **self._write(table, rows, layout).folders}
        self._publish(
            table, replace(current, number=current.number + 1, folders=folders)
        )

    def append(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str] = (),
        precedence: Sequence[str] = (),
        **notes: str,
    ) -> None:
        """Append rows atomically, at a cost that scales with the batch rather than the table.

        With a ``key``, the rows are merge-on-read upserts. Readers see one row per key: the
        greatest by the ``precedence`` columns, with ties going to the latest append.

        The newest folders are periodically compacted into one. That keeps the number of folders,
        and the number of times that a row is rewritten, logarithmic in the table's size.
        """
        current = self._to_extend(table, rows)
        if not all(_DEFAULT_SLICE in name for name in current.folders):
            raise TableError(f"table {table} is stored in slices")
        if current.number and (current.key, current.precedence) != (
            list(key),
            list(precedence),
        ):
            raise TableError(f"table {table} was not appended to by this key before")
        staged = replace(
            current,
            number=current.number + 1,
            key=list(key),
            precedence=list(precedence),
        )
        staged = self._with_folder(table, staged, rows, replaced=[])
        if to_compact := _select_folders_to_compact(staged):
            compacted_df = self._scan(table, staged, to_compact).hint("rebalance")
            staged = self._with_folder(table, staged, compacted_df, replaced=to_compact)
        self._publish(table, replace(staged, notes={**current.notes, **notes}))

    def unused_folders(self, table: str) -> list[str]:
        """List the unreferenced folders left by superseded, failed or in-progress writes."""
        referenced = {folder.split("/")[1] for folder in self.slices(table).values()}
        written = self._root.names(_entry(table, "data"))
        return [
            self.locate(table, f"data/{name}")
            for name in sorted(set(written) - referenced)
        ]

    def _scan(
        self, table: str, version: _TableVersion, slice_names: Sequence[str]
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        paths = [self.locate(table, version.folders[name]) for name in slice_names]
        if not version.key:
            return self.spark.read.schema(schema).parquet(*paths)
        changes_df = self.spark.read.schema(
            schema.add(_REVISION_COLUMN, "long")
        ).parquet(*paths)
        return self.spark.sql(
            _latest_rows_sql(version, "{changes}"), changes=changes_df
        )

    def _to_extend(self, table: str, rows: DataFrame) -> _TableVersion:
        schema = _stored_schema(rows)
        current = (
            self._current(table) if self.exists(table) else _TableVersion(0, schema, {})
        )
        if current.schema != schema:
            raise TableError(f"the new rows of {table} do not have its columns")
        return current

    def _with_folder(
        self,
        table: str,
        version: _TableVersion,
        rows: DataFrame,
        replaced: Sequence[str],
    ) -> _TableVersion:
        if version.key:
            rows = rows.withColumn(_REVISION_COLUMN, lit(version.number).cast("bigint"))
        [(slice_name, folder)] = self._write(table, rows, TableLayout()).folders.items()
        row_count = (
            self.spark.read.schema(rows.schema)
            .parquet(self.locate(table, folder))
            .count()
        )

        def drop_replaced(by_slice: dict) -> dict:
            return {
                name: value for name, value in by_slice.items() if name not in replaced
            }

        folders = drop_replaced(version.folders) | {slice_name: folder}
        row_counts = drop_replaced(version.appended_rows)
        return replace(
            version, folders=folders, appended_rows=row_counts | {slice_name: row_count}
        )

    def _write(self, table: str, rows: DataFrame, layout: TableLayout) -> _TableVersion:
        next_version = self.version(table) + 1
        schema = _stored_schema(rows)
        folder = f"data/{uuid.uuid4().hex}"
        if layout.slice_by is None:
            rows = (
                sort_rows(rows, layout.sort_by, layout.sort_tasks)
                if layout.sort_by
                else rows
            )
            rows.write.options(**COMPACT_PARQUET_OPTIONS).parquet(
                self.locate(table, folder)
            )
            return _TableVersion(
                next_version, schema, {f"{_DEFAULT_SLICE}{next_version}": folder}
            )
        rows = rows.withColumn(_SLICE_COLUMN, layout.slice_by)
        if layout.sort_by:
            rows = sort_rows(rows, [_SLICE_COLUMN, *layout.sort_by], layout.sort_tasks)
        rows.write.options(**COMPACT_PARQUET_OPTIONS).partitionBy(
            _SLICE_COLUMN
        ).parquet(self.locate(table, folder))
        partitions = [
            name for name in self._root.names(_entry(table, folder)) if "=" in name
        ]
        return _TableVersion(
            next_version,
            schema,
            {name.split("=")[1]: f"{folder}/{name}" for name in partitions},
        )

    def _write_split(
        self, tables: Sequence[str], rows: DataFrame
    ) -> dict[str, _TableVersion]:
        """Write all rows under the first table, then move each other partition to its own table."""
        folder = f"data/{uuid.uuid4().hex}"
        schema = _stored_schema(rows.drop(DESTINATION_COLUMN))
        write_partitioned(rows, self.locate(tables[0], folder), DESTINATION_COLUMN)
        versions = {}
        for table in tables:
            next_version = self.version(table) + 1
            partition_path = f"{folder}/{DESTINATION_COLUMN}={table}"
            has_rows = self._root.exists(_entry(tables[0], partition_path))
            if has_rows and table != tables[0]:
                self._root.create(_entry(table, folder))
                self._root.rename(
                    _entry(tables[0], partition_path), _entry(table, partition_path)
                )
            folders = (
                {f"{_DEFAULT_SLICE}{next_version}": partition_path} if has_rows else {}
            )
            versions[table] = _TableVersion(next_version, schema, folders)
        return versions

    def _publish(self, table: str, version: _TableVersion) -> None:
        self.ensure_namespace(table.partition(".")[0])
        self._root.write_new_text(
            _version_file(table, version.number), json.dumps(asdict(version))
        )
        if self.catalog:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {table} AS {self._select(table, version)}"
            )
        log.info("published version %d of %s", version.number, table)

    def _select(self, table: str, version: _TableVersion) -> str:
        if version.folders:
            folders = ",".join(sorted(version.folders.values()))
            relation = f"parquet.`{self.locate(table, '{' + folders + '}')}`"
            return (
                _latest_rows_sql(version, relation)
                if version.key
                else f"SELECT * FROM {relation}"
            )
        columns = self.read(table).dtypes
        null_columns = ", ".join(
            f"CAST(NULL AS {sql_type}) `{name}`" for name, sql_type in columns
        )
        return f"SELECT {null_columns} WHERE FALSE"

    def _current(self, table: str) -> _TableVersion:
        number = self.version(table)
        if number == 0:
            raise TableError(f"table {table} has not been built in {self._root.uri}")
        return _TableVersion(
            **json.loads(self._root.read_text(_version_file(table, number)))
        )


def _latest_rows_sql(version: _TableVersion, relation: str) -> str:
    """Build SQL that selects the latest change for each key, by precedence and then revision."""
    column_names = StructType.fromJson(version.schema).names
    value_columns = ", ".join(name for name in column_names if name not in version.key)
    latest = f"max_by(struct({value_columns}), struct({', '.join([*version.precedence, _REVISION_COLUMN])}))"
    select_exprs = (
        name if name in version.key else f"{latest}.{name} AS {name}"
        for name in column_names
    )
    return f"SELECT {', '.join(select_exprs)} FROM {relation} GROUP BY {', '.join(version.key)}"


def _select_folders_to_compact(version: _TableVersion) -> list[str]:
    """Return the slice names of the newest folders to compact, or none if too few qualify.

    The selection starts at the first folder that is no larger than all later ones combined.
    """
    slice_names = list(version.appended_rows)
    row_counts = list(version.appended_rows.values())
    for index, row_count in enumerate(row_counts[: 1 - COMPACTION_FOLDER_THRESHOLD]):
        is_eligible = version.key or max(row_counts[index:]) < COMPACTION_ROW_LIMIT
        if is_eligible and row_count <= sum(row_counts[index + 1 :]):
            return slice_names[index:]
    return []


def _entry(table: str, relative_path: str) -> str:
    namespace, _, short_name = table.partition(".")
    if not (namespace.isidentifier() and short_name.isidentifier()):
        raise ValueError(f"a table is named namespace.table, not {table!r}")
    return f"{namespace}/{short_name}/{relative_path}"


def _version_file(table: str, number: int) -> str:
    return _entry(table, f"versions/{number:010d}.json")


def _stored_schema(rows: DataFrame) -> dict:
    """Return a schema of names and types only, as Parquet drops nullability and watermarks."""
    schema = StructType()
    for column in rows.schema.toNullable():
        schema.add(column.name, column.dataType)
    return schema.jsonValue()
