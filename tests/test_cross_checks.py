"""Compare every query that can be expressed in SQL against its reference SQL, run in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from airstrata.cross_checks import load_cross_check_sql, statement_files
from airstrata.named_queries import named_queries
from tests.comparing import assert_same_rows, run_sql

QUERIES = named_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & statement_files().keys())
# Columns with implementation-specific values; other tests cover them.
IGNORED_COLUMNS = {"station_history_rebuild": ["attr_hash"]}


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple, Future]]:
    """Run the selected queries concurrently, since each mostly waits on small Spark jobs."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        (
            item.callspec.params["name"],
            request.getfixturevalue(item.callspec.params["tables"]),
        )
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["tiny_dir", "awkward_dir"])
def test_query_matches_its_sql(request, results, name, tables):
    data_dir = request.getfixturevalue(tables)
    actual = (
        results[name, data_dir].result().drop_columns(IGNORED_COLUMNS.get(name, []))
    )
    assert_same_rows(actual, run_sql(load_cross_check_sql(name), data_dir))
    assert actual.num_rows or tables != "awkward_dir"


def test_only_approximate_and_model_queries_lack_sql():
    assert sorted(QUERIES.keys() - QUERIES_WITH_SQL) == [
        "anomaly_seasonal_model",
        "distinct_counts_approx",
        "o3_model",
        "station_profile_clusters",
        "value_percentiles_approx",
    ]
