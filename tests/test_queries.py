"""Tests for every query on sample, edge-case and empty tables, compared with its reference SQL where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playlake.plans.warehouse.raw_zone import NoLoadDateError
from playlake.reports import all_queries
from playlake.specs import build_spec_sql
from tests.comparison import assert_same_result, run_sql

QUERIES = all_queries()

# Excluded from comparison because Spark determines the Parquet file count per archive and the JSON formatting.
UNSPECIFIED_COLUMNS = {
    "compact_raw_files": ["archive_files"],
    "transform_new_fields": ["value_json"],
}

QUERIES_REQUIRING_LOAD_DATE = {"latest_load_dates", "transform_latest_load"}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected case. Queries run concurrently because one small query leaves most cores idle."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["small_data", "odd_data", "empty_data"])
def test_query(request, results, name, data):
    future = results[name, data]
    if data == "empty_data" and name in QUERIES_REQUIRING_LOAD_DATE:
        assert isinstance(future.exception(), NoLoadDateError)
        return
    result = future.result().drop_columns(UNSPECIFIED_COLUMNS.get(name, []))
    if sql := build_spec_sql(QUERIES[name]):
        assert_same_result(result, run_sql(request.getfixturevalue(data), sql))
    if data == "odd_data":
        assert result.num_rows, "the odd rows should give every query something to do"
