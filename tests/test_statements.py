"""Tests comparing each query with its reference SQL on realistic, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, connect
from tripflow.plans.catalogue import QUERIES
from tripflow.plans.statements import load_query_sql, list_sql_queries

QUERIES_WITH_SQL = list_sql_queries()
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - set(QUERIES_WITH_SQL))


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future per selected case, run concurrently as small queries are latency-bound."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_query, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_reference_sql_has_a_registered_query():
    assert set(QUERIES_WITH_SQL) <= QUERIES.keys()


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, tables):
    expected = (
        connect(request.getfixturevalue(tables))
        .sql(load_query_sql(name))
        .to_arrow_table()
    )
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_returns_no_rows_on_empty_input(
    results, name, tables
):
    assert results[name, tables].result().num_rows == 0
