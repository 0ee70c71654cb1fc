"""Check that every query with a SQL spec exactly matches DuckDB's result for that spec."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from bondrecon.catalog import get_all_queries
from bondrecon.specs import has_spec
from tests.support import assert_tables_equal, expected_table

QUERIES = {name: query for name, query in get_all_queries().items() if has_spec(name)}
DATASETS = ("sample", "awkward", "empty")


@pytest.fixture(scope="module", params=QUERIES)
def comparisons(request, spark):
    """Return one query's comparison futures by dataset, run concurrently to avoid idle cores."""

    def assert_matches_sql(data_dir):
        actual_df = QUERIES[request.param](spark.newSession(), data_dir)
        assert_tables_equal(actual_df, expected_table(data_dir, request.param))

    with ThreadPoolExecutor() as pool:
        return {
            dataset: pool.submit(
                assert_matches_sql, request.getfixturevalue(f"{dataset}_dir")
            )
            for dataset in DATASETS
        }


@pytest.mark.parametrize("kind", DATASETS)
def test_query_matches_sql_spec(comparisons, kind):
    comparisons[kind].result()
