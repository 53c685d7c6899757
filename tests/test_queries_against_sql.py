"""Test that every query with a reference SQL statement matches DuckDB's result."""

import inspect
from functools import partial

import pytest

from hearthscore.queries.catalog import all_queries
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    run_jobs_concurrently,
    physical_plan,
)

QUERIES = {
    name: (query, statement)
    for name, query in all_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    def run_query(query):
        df = query(spark, data_dir)
        return df, df.collect()

    callspecs = [getattr(item, "callspec", None) for item in request.session.items]
    selected = {callspec.params.get("name") for callspec in callspecs if callspec}
    return run_jobs_concurrently(
        {
            name: partial(run_query, QUERIES[name][0])
            for name in QUERIES.keys() & selected
        }
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(name, results, data_dir):
    df, rows = results[name].result()
    connection = connect_duckdb(data_dir)
    expected = connection.sql(QUERIES[name][1])
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(rows, expected.fetchall())
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in physical_plan(df)
    ]
