"""Compare each batch query that has a SQL equivalent against that SQL run in DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from onwing.plans import (
    dashboard,
    dashboard_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    preprocessing,
    preprocessing_sql,
    splits,
    splits_sql,
)
from tests.support import assert_same_rows, get_physical_plan, run_sql, size_limits

SQL_MODULES = {
    ingestion: ingestion_sql,
    exploration: exploration_sql,
    features: features_sql,
    preprocessing: preprocessing_sql,
    splits: splits_sql,
    evaluation: evaluation_sql,
    dashboard: dashboard_sql,
}

# These queries list every candidate feature even on empty input, whereas their SQL derives the names from the rows.
PER_CANDIDATE_QUERIES = ("preprocessing_report", "select_features")

CASES = [
    pytest.param(
        tables, query, getattr(sql_module, name.upper()), id=f"{name}-{tables}"
    )
    for module, sql_module in SQL_MODULES.items()
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and hasattr(sql_module, name.upper())
    for tables in ("ordinary", "odd", "empty")
    if tables != "empty" or name not in PER_CANDIDATE_QUERIES
]


@pytest.fixture(scope="module")
def folders(small_dir, odd_dir, empty_dir):
    return {"ordinary": small_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected case, running them concurrently because query planning uses only one core.

    The edge-case ("odd") tables use a session that splits skewed groups and broadcasts almost nothing.
    """
    constrained_session = spark.newSession()

    def run_query(tables, query):
        result_df = query(
            constrained_session if tables == "odd" else spark, folders[tables]
        )
        return get_physical_plan(result_df), result_df.toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    keys = [(case["tables"], case["query"]) for case in selected_cases]
    with size_limits(
        constrained_session, task_rows=50, broadcast_rows=3
    ), ThreadPoolExecutor(6) as pool:
        yield {key: pool.submit(run_query, *key) for key in keys}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "query", "sql"), CASES)
def test_query_matches_sql_without_cross_joins_or_python_udfs(
    results, folders, tables, query, sql
):
    plan, actual = results[tables, query].result()
    assert_same_rows(actual, run_sql(folders[tables], sql))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
