"""Compare each named query with its SQL definition on typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.queries.catalog import named_queries, sql_definition
from tests.comparing import assert_matches_sql, get_physical_plan

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if sql_definition(name)]

SLOW_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


def assert_query_matches_sql(spark, name, data_dir, time_zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", time_zone)
    result = QUERIES[name](session, data_dir)
    assert_matches_sql(result, sql_definition(name), data_dir)
    return result


@pytest.fixture(scope="module")
def checks(request, spark, small_data, awkward_data):
    """Yield a future per selected check, run concurrently as one small query leaves most cores idle."""
    inputs = {
        "ordinary": (small_data, "UTC"),
        "awkward": (awkward_data, "Pacific/Auckland"),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["rows"]): pool.submit(
            assert_query_matches_sql, spark, case["name"], *inputs[case["rows"]]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("rows", ["ordinary", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_and_has_no_slow_operators(checks, name, rows):
    plan = get_physical_plan(checks[name, rows].result())
    assert [operator for operator in SLOW_OPERATORS if operator in plan] == []
