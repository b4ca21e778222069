"""Compare each query with its reference SQL, if it has one, on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from jobflow.queries.catalog import all_queries, get_reference_sql
from tests.comparison import assert_matches_sql
from tests.world import InputTablesBuilder

QUERIES_WITH_SQL = [name for name in all_queries() if get_reference_sql(name)]


@pytest.fixture(scope="module", params=["ordinary", "odd", "empty"])
def comparisons(
    request, spark, strained_spark, data_root, odd_folder, tmp_path_factory
):
    """Run the selected comparisons concurrently, since a small query leaves most cores idle."""
    if request.param == "ordinary":
        session, data_dir = spark, str(data_root / "sf0.01")
    elif request.param == "odd":
        session, data_dir = strained_spark, odd_folder
    else:
        session, data_dir = (
            spark,
            InputTablesBuilder(spark, tmp_path_factory.mktemp("empty")).folder(),
        )

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(
            all_queries()[name](session, data_dir), get_reference_sql(name), data_dir
        )

    collected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected_queries = [
        params["name"]
        for params in collected_params
        if params["comparisons"] == request.param
    ]
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(compare_with_sql, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.alone
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
