"""Check that every query with a SQL equivalent matches DuckDB on an edge-case feed."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cardmart.operators import sequences
from cardmart.queries import portable_sql
from cardmart.queries.index import all_queries
from tests.support import assert_same_rows, run_reference_sql, get_spark_types

QUERY_NAMES = sorted(all_queries().keys() & portable_sql.load_statements().keys())


@pytest.fixture(scope="module")
def results(spark, hostile_folder, request):
    """Collect each selected query's schema and rows from both engines, concurrently since one query leaves most cores idle."""

    def run_on_both_engines(name):
        actual = all_queries()[name](spark, hostile_folder)
        expected = run_reference_sql(hostile_folder, name)
        return (actual.dtypes, actual.collect()), (
            get_spark_types(expected),
            expected.fetchall(),
        )

    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=4
    ) as pool:
        patch.setattr(sequences, "MIN_HOT_ROWS", 100)
        return {
            name: pool.submit(run_on_both_engines, name) for name in selected_queries
        }


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_reference_sql(results, name):
    (actual_schema, actual_rows), (expected_schema, expected_rows) = results[
        name
    ].result()
    assert actual_schema == expected_schema
    assert_same_rows(actual_rows, expected_rows)
