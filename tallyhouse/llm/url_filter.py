"""Apply allow and block rules to URLs with a sort-merge range join.

With its labels reversed, a host and all its subdomains share a prefix (``org.example.``), so a rule
covers one interval of the sorted keys, and any two intervals are nested or disjoint. URLs and rules
are sorted together. A single scan keeps the open intervals on a stack and matches each URL against
only those. Neither side is broadcast or collected, so the rules may be a blocklist of any size.
"""

from collections.abc import Iterable, Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    reverse,
    sequence,
    spark_partition_id,
    split,
    translate,
    xxhash64,
)

from tallyhouse.llm.frames import quoted_col, build_output_schema, clean_text_col
from tallyhouse.llm.ranges import (
    compute_range_bounds,
    range_partition_id,
    get_shuffle_partitions,
)
from tallyhouse.operators.frames import with_columns_computed_once

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = "allow",
    id_column: str = "page_id",
    url_column: str = "url",
    rules_per_task: int = 500_000,
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    A rule ``(host, path, verdict)`` matches its host and all subdomains if its path is a prefix of
    the URL's path. Precedence goes to the longest host plus path, then the longer host, then
    ``block`` over ``allow``. If no rule matches, ``rule`` is null and the default verdict applies.

    A null URL, or one without ``://``, has an empty host and path. Rows are evaluated
    independently, so null and duplicate ids are preserved. A rule without a host or verdict is
    ignored, and one without a path matches every path.

    A hot host's URLs span several ranges, each of which receives the rules that overlap it. If any
    host has more than ``rules_per_task`` rules, every range is further partitioned by path.
    """
    host, path = (
        regexp_extract(clean_text_col(url_column), HOST_AND_PATH, group)
        for group in (1, 2)
    )
    urls = _with_host_key(
        pages.select(quoted_col(id_column), host, path).toDF("id", "host", "path")
    )
    rule_columns = (
        clean_text_col(name).alias(name) for name in ("host", "path", "verdict")
    )
    rules = _with_host_key(
        rules.dropna(subset=["host", "verdict"]).select(*rule_columns)
    )

    # Salted keys sort after the host's own key and let a hot host be split across ranges.
    salt = F.hex(xxhash64("id", "path", spark_partition_id()))
    urls = urls.withColumn("place", concat("key", lit(" "), salt))
    num_partitions = get_shuffle_partitions(pages)
    max_rules_per_host = (
        rules.groupBy("key").count().agg(F.max("count")).first()[0] or 1
    )
    key_bounds = compute_range_bounds(urls, col("place"), num_partitions)
    path_bounds = compute_range_bounds(
        rules, col("path"), ceil(max_rules_per_host / rules_per_task)
    )

    ranged_urls = urls.withColumn(
        "key_range", range_partition_id(col("place"), key_bounds)
    ).withColumn("path_range", range_partition_id(col("path"), path_bounds))
    ranged_rules = rules.withColumn(
        "key_range", _explode_prefix_ranges("key", key_bounds)
    ).withColumn("path_range", _explode_prefix_ranges("path", path_bounds))
    cell = col("path_range") * (len(key_bounds) + 1) + col("key_range")
    result = (
        ranged_urls.unionByName(ranged_rules, allowMissingColumns=True)
        .select(cell.alias("cell"), "key", "id", "host", "path", "verdict")
        .repartitionById(num_partitions, "cell")
        .sortWithinPartitions("cell", "key", col("verdict").asc_nulls_last())
    )
    schema = build_output_schema(
        result, "id", "host string, path string, rule string, verdict string"
    )
    result = result.mapInArrow(_match_sorted_urls, schema).fillna(
        {"verdict": default_verdict}
    )
    return result.withColumnRenamed("id", id_column)


def _with_host_key(df: DataFrame) -> DataFrame:
    """Lowercase ``host`` and add its ``key``: the labels reversed, each followed by a dot."""
    lowercased = df.withColumn(
        "host", translate("host", UPPER_CASE, UPPER_CASE.lower())
    )
    labels = reverse(split("host", r"\."))
    return with_columns_computed_once(
        lowercased, {"key": concat(array_join(labels, "."), lit("."))}
    )


def _explode_prefix_ranges(prefix: str, bounds: list[str]) -> Column:
    """Generate one row for each range that overlaps the prefix's interval."""
    first = range_partition_id(col(prefix), bounds)
    last = range_partition_id(col(prefix), bounds, as_prefix=True)
    return explode(sequence(first, last))


class _HostRules:
    """Path prefix rules for one host, held while the scan is inside its key interval."""

    def __init__(self, cell: int, key: str, host: str):
        self.cell, self.key, self.host = cell, key, host
        self._verdicts: dict[str, str] = {}
        self._lengths: set[int] = set()

    def add(self, path: str, verdict: str) -> None:
        self._verdicts[path] = verdict
        self._lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        for prefix in (path[:length] for length in self._lengths):
            if prefix in self._verdicts:
                yield self.host + prefix, self._verdicts[prefix]


def _match_sorted_urls(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match sorted URLs to rules. Rows with a verdict are rules and precede their key's URLs."""
    stack: list[_HostRules] = []
    for batch in batches:
        best_matches = []
        columns = batch.select(["cell", "key", "host", "path", "verdict"]).to_pydict()
        for cell, key, host, path, verdict in zip(*columns.values()):
            while stack and not (
                cell == stack[-1].cell and key.startswith(stack[-1].key)
            ):
                stack.pop()
            if verdict is None:
                matches = (
                    rule for rules in reversed(stack) for rule in rules.fitting(path)
                )
                best_matches.append(
                    max(matches, key=lambda rule: len(rule[0]), default=(None, None))
                )
                continue
            if not stack or stack[-1].key != key:
                stack.append(_HostRules(cell, key, host))
            stack[-1].add(path, verdict)
        result = batch.filter(batch["verdict"].is_null()).select(["id", "host", "path"])
        for i, name in enumerate(("rule", "verdict")):
            result = result.append_column(
                name, pa.array([match[i] for match in best_matches], "string")
            )
        yield result
