"""Check that named queries match the results of their reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from snapfold.catalog import get_reference_sql, discover_queries
from tests import odd_data
from tests.helpers import assert_matches_sql

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, sample_root, tmp_path_factory):
    """Return a future per selected case. Cases run concurrently because one leaves cores idle."""
    empty_dir = odd_data.write_tables({}, tmp_path_factory.mktemp("empty"))
    dataset_dirs = {
        "odd": odd_dir,
        "sample": sample_root / "sf0.001",
        "empty": empty_dir,
    }
    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            (name, dataset): pool.submit(
                assert_matches_sql, spark, QUERIES[name], dataset_dirs[dataset]
            )
            for name, dataset in cases
        }


@pytest.mark.parametrize("name", ["recency_rank", "plan_transitions", "plan_totals"])
def test_matches_sql_when_skewed_keys_are_split(spark, odd_dir, tiny_slices, name):
    assert_matches_sql(spark, QUERIES[name], odd_dir)
