"""Tests that every query with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from liftlake.queries import expected
from liftlake.queries.catalog import all_queries
from tests.compare import assert_same_result, connect
from tests.samples import write_snapshot

MAX_CONCURRENT_QUERIES = 6


def compare(name: str, spark, data_dir) -> None:
    with connect(data_dir) as connection:
        assert_same_result(
            all_queries()[name](spark, str(data_dir)),
            connection.sql(expected.sql(name)),
        )


@pytest.fixture(scope="module")
def comparisons(
    request, spark, awkward_session, data_root, messy_dir, tmp_path_factory
):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    scenarios = {
        "sample": (spark, data_root / "sf0.01"),
        "messy": (awkward_session, messy_dir),
        "empty": (spark, write_snapshot(tmp_path_factory.mktemp("empty"))),
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, case["name"], *scenarios[case["tables"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", expected.names())
@pytest.mark.parametrize("tables", ["sample", "messy", "empty"])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
