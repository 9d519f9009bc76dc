"""Test that each query with a reference SQL statement matches DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from cardmill.queries import all_queries
from cardmill.queries.sql_files import read_sql, sql_files
from cardmill.session import shared_folder
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import CLUSTER_SETTINGS, assert_same_rows, explain_plan, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & sql_files().keys())
EMPTY_INPUT_QUERIES = [
    "category_rollup",
    "id_funnel",
    "keyword_search",
    "product_families",
    "warning_report",
]
UNSCALABLE_STEPS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

CASES = [
    *[(name, "sample") for name in QUERIES_WITH_SQL],
    *[(name, "awkward") for name in QUERIES_WITH_SQL],
    *[(name, "empty") for name in EMPTY_INPUT_QUERIES],
]


def assert_scalable_plan(df):
    plan = explain_plan(df)
    assert not [operator for operator in UNSCALABLE_STEPS if operator in plan]
    return df


def compare(spark, name, kind, tables):
    session = spark.newSession()
    for setting in CLUSTER_SETTINGS.items() if kind == "sample" else ():
        session.conf.set(*setting)

    result_df = QUERIES[name](session, str(tables))
    expected = run_sql(read_sql(name), tables)

    assert len(expected) > 0 or kind != "sample"
    assert_same_rows(assert_scalable_plan(result_df), expected)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_folder, tmp_path_factory):
    """Yield futures for the selected cases, run concurrently as each leaves most cores idle.

    Checkpoints and writes truncate lineage, so both are patched to check the upstream plan first.
    """
    patcher = pytest.MonkeyPatch()
    write = DataFrame.write.fget
    checkpoint = DataFrame.checkpoint
    patcher.setattr(
        DataFrame, "write", property(lambda df: write(assert_scalable_plan(df)))
    )
    patcher.setattr(
        DataFrame, "checkpoint", lambda df: checkpoint(assert_scalable_plan(df))
    )
    tables = {
        "sample": data_folder / "sf0.01",
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_empty_tables(tmp_path_factory.mktemp("empty")),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    shared_folder(spark)
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["kind"]): pool.submit(
            compare, spark, tables=tables[case["kind"]], **case
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)
    patcher.undo()


@pytest.mark.parametrize(("name", "kind"), CASES)
def test_query_matches_reference_sql(comparisons, name, kind):
    comparisons[name, kind].result()
