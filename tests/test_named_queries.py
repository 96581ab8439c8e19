"""Test named queries for documented columns and finite estimates, using sample, edge-case and empty tables."""

import math
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from tests.support.awkward import write_edge_case_tables
from tests.support.building import append_input_file
from tillshift.plans.directory import QUERIES
from tillshift.plans.sql import has_sql
from tillshift.sources.schemas import CLEAN_WEEKLY_SALES, TABLE_SCHEMAS

ORDERED_QUERIES = {
    "sales_by_region_month",
    "transaction_size_by_platform",
    "transaction_size_exact",
    "monthly_platform_sales",
    "sales_through_the_year",
    "largest_regions",
}


@pytest.fixture(scope="module")
def data_dirs(small_dir, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(edge_case_dir)
    for table in TABLE_SCHEMAS.keys() - {CLEAN_WEEKLY_SALES}:
        append_input_file(empty_dir, table, [])
    return {"sample": small_dir, "awkward": str(edge_case_dir), "empty": str(empty_dir)}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield a future per selected case, running cases concurrently because a single query leaves most cores idle."""

    def run_query(name: str, dataset: str) -> pa.Table:
        return QUERIES[name](spark, data_dirs[dataset]).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    cases = dict.fromkeys(
        (params["name"], params["data"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not has_sql(query)]
)
def test_estimates_are_finite(results, name, data):
    rows = results[name, data].result().to_pylist()
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row.values()
        if isinstance(value, float)
    )
    assert data == "empty" or rows


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_columns_match_documentation(results, name, data):
    documentation = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    (columns,) = re.findall(
        rf"^\| `{name}` \|.*\| (.*) \|$", documentation, re.MULTILINE
    )
    assert results[name, data].result().column_names == columns.split(", ")
