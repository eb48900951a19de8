"""Verify that every table, check and report with an exact result matches its reference SQL query."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from starmill.jobs.loads import import_extracts
from starmill.jobs.snapshot import snapshot_star
from starmill.plain_sql import plain_sql
from starmill.plans.layers import DEFAULT_RUN_TIME
from starmill.reports import MODELS, REPORTS
from starmill.storage.warehouse import given_or_scratch
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_matches_sql,
    connect_duckdb,
    fetch,
    collect_rows,
    settings,
)

REPORTS_WITHOUT_SQL = {
    *MODELS,
    "profile_cleaning",
    *(name for name in REPORTS if name.startswith("approx_")),
}
EXACT_REPORTS = [name for name in REPORTS if name not in REPORTS_WITHOUT_SQL]

SORT_KEYS = {
    "check_sales_consistency": "layer, sls_sales, sls_quantity, sls_price",
    "profile_sales_repair": "sls_sales, sls_quantity, sls_price",
    "profile_source_conflicts": "cst_gndr, gen",
    "product_hierarchy": "category, subcategory, product_name",
    "customers_by_country": "total_customers",
    "average_cost_by_category": "average_price",
    "revenue_by_category": "total_revenue",
    "top_customers": "total_revenue, customer_key",
    "bottom_products": "total_revenue, product_name",
}


def compare_in_parallel(request, spark, data_dir, source=None):
    """Compare the selected reports with their reference SQL concurrently, since one report leaves most cores idle.

    Return a future per report name that resolves to the report's DataFrame or re-raises the comparison's exception.
    """

    def compare_report(name):
        result_df = REPORTS[name](spark, source or data_dir)
        assert_matches_sql(result_df, data_dir, name)
        return result_df

    dependent_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(compare_report, name)
            for name in (test.callspec.params["name"] for test in dependent_tests)
        }


@pytest.fixture(scope="module")
def compared_on_sample(request, spark, sample_dir):
    return compare_in_parallel(request, spark, sample_dir)


@pytest.fixture(scope="module")
def compared_on_odd(request, spark, odd_dir):
    with settings(spark, LARGE_TABLE_SETTINGS):
        return compare_in_parallel(request, spark, odd_dir)


@pytest.fixture(scope="module")
def compared_on_empty(request, spark, empty_dir):
    return compare_in_parallel(request, spark, empty_dir)


@pytest.fixture(scope="module")
def compared_on_snapshot(request, spark, odd_dir):
    with given_or_scratch(spark, None) as warehouse:
        import_extracts(warehouse, odd_dir, DEFAULT_RUN_TIME)
        snapshot_star(spark, warehouse.layers(), warehouse)
        return compare_in_parallel(request, spark, odd_dir, warehouse.layers())


@pytest.mark.parametrize(("name", "columns"), SORT_KEYS.items())
def test_row_order(spark, odd_dir, name, columns):
    expected = (
        connect_duckdb(odd_dir)
        .sql(plain_sql(name))
        .to_arrow_table()
        .select(columns.split(", "))
    )
    result_df = REPORTS[name](spark, odd_dir).select(columns.split(", "))
    assert collect_rows(result_df) == [
        tuple(record.values()) for record in expected.to_pylist()
    ]
