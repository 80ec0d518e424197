"""Verify that queries with reference SQL return the same column names, types and rows as it."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import tillbook
from tests.compare import assert_matches_sql, database, collect_rows, get_reference_sql
from tillbook.discovery import RETAIL_PACKAGES, find_queries

QUERIES = find_queries()
STATEMENTS = {
    f"{package}.{path.stem}": path.read_text(encoding="utf-8")
    for package in RETAIL_PACKAGES
    for path in Path(tillbook.__file__).parent.glob(f"{package}/sql/*.sql")
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def run_comparison(name, data_dir):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_reference_sql(QUERIES[name]), data_dir
        )

    pool = ThreadPoolExecutor(max_workers=5)
    futures = {}
    for item in request.session.items:
        if getattr(item, "function", None) is test_query_matches_its_sql:
            name, dataset = (item.callspec.params[key] for key in ("name", "data"))
            data_dir = request.getfixturevalue(f"{dataset}_dir")
            futures[name, dataset] = pool.submit(run_comparison, name, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name in STATEMENTS])
def test_query_matches_its_sql(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize(
    "name, order",
    [
        ("analytics.top_decile_products", "category, line_total DESC, product_id"),
        ("drilldowns.sorted_catalogue", "category, price DESC, product_id"),
    ],
)
def test_sorted_queries_return_rows_in_order(spark, sample_dir, name, order):
    expected_sql = (
        f"SELECT product_id FROM ({get_reference_sql(QUERIES[name])}) ORDER BY {order}"
    )
    actual_df = QUERIES[name](spark, sample_dir).select("product_id")
    assert collect_rows(actual_df) == database(sample_dir).sql(expected_sql).fetchall()


def test_no_unused_sql_statements():
    shared_references = re.findall(
        r"-- uses: (\w+)/(\w+)", "".join(STATEMENTS.values())
    )
    assert STATEMENTS.keys() - QUERIES == set(map(".".join, shared_references))
