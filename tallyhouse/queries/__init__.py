"""Named queries for every table, report and job. Each takes a SparkSession and a data directory.

The input tables are described in :mod:`tallyhouse.sources.dataset`. Queries that write tables use a
new scratch warehouse and return the written data. Where SQL can express it, ``sql/<name>.sql``
defines a query's expected result in plain DuckDB SQL, and the tests compare the two.
"""
