"""Compare each query with its reference SQL on sample, edge-case and empty tables."""

from functools import partial

import pytest

from skytally.catalog import all_queries
from skytally.session import run_concurrently
from skytally.statements import statement, list_statement_files
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_statement_files()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(
    spark, small_dir, odd_dir, empty_dir, capsys, name
):
    def check_query(data_dir: str) -> None:
        result_df = QUERIES[name](spark.newSession(), data_dir)
        assert_matches_sql(result_df, statement(name), data_dir)
        result_df.explain()

    run_concurrently(
        spark,
        [
            partial(check_query, input_dir)
            for input_dir in (small_dir, odd_dir, empty_dir)
        ],
    )
    plans = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plans]


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_estimates_and_models_handle_edge_case_and_empty_tables(
    spark, odd_dir, empty_dir, name
):
    edge_case_df = QUERIES[name](spark, odd_dir)
    empty_df = QUERIES[name](spark, empty_dir)
    assert edge_case_df.collect()
    assert empty_df.collect() == []
    assert empty_df.dtypes == edge_case_df.dtypes
