"""Tests that every query with a reference SQL statement returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from eventlake.queries.catalog import all_queries
from eventlake.queries.statements import load_statements
from eventlake.session import settings
from tests.support import (
    MANY_TASKS_CONF,
    assert_same_as_sql,
    get_physical_plan,
    get_sample_dir,
)

QUERIES = all_queries()
STATEMENTS = load_statements()
EMPTY_INPUT_ROW_COUNTS = {
    "analyze_table": 10,
    "estimate_query_sizes": 8,
    "forecast_daily_pushes": 92,
    "layout_footprints": 6,
}
CASES = [
    *((tables, name) for tables in ("sample", "awkward") for name in STATEMENTS),
    *(("empty", name) for name in QUERIES),
]


def check(session, tables: str, data_dir: str, name: str) -> None:
    with settings(session, MANY_TASKS_CONF if tables == "awkward" else {}):
        result_df = QUERIES[name](session, data_dir)
        if name in STATEMENTS:
            assert (
                assert_same_as_sql(result_df, STATEMENTS[name], data_dir)
                or tables == "empty"
            )
        else:
            assert result_df.count() == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
        for slow_operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert slow_operator not in get_physical_plan(result_df)


@pytest.fixture(scope="module")
def checks(request, spark, awkward_dir, empty_dir):
    """Run the selected cases concurrently in separate sessions, since each needs few cores."""
    data_dirs = {
        "sample": get_sample_dir("sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (tables, name): pool.submit(
            check, spark.newSession(), tables, data_dirs[tables], name
        )
        for tables, name in (item.callspec.params["case"] for item in selected_items)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query(checks, case):
    checks[case].result()
