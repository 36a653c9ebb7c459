"""Discovery of named queries and their SQL definitions."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries import (
    building_blocks,
    customers,
    incremental,
    landing,
    layers,
    models,
    quality,
    reports,
    streams,
    tables,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    layers,
    tables,
    landing,
    quality,
    incremental,
    reports,
    customers,
    streams,
    models,
    building_blocks,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


def sql_definition(name: str) -> str | None:
    """Return the SQL for ``name`` with ``${other}`` references expanded, or None if missing."""
    sql_file = files(__package__) / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    sql = sql_file.read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{sql_definition(match[1])})", sql)
