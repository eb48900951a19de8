"""Tests that approximate aggregations stay within tolerance of the exact results."""

import pytest

from starmill.analytics.dashboard import (
    approx_order_value_quantiles,
    approx_orders_and_buyers,
)
from starmill.plain_sql import plain_sql
from starmill.quality.profiles import approx_column_profile
from starmill.schemas import EXTRACTS
from tests.support import connect_duckdb, fetch


@pytest.fixture(params=["larger_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_approx_column_profile_is_within_tolerance(spark, folder):
    connection = connect_duckdb(folder)
    expected = {}
    for extract in EXTRACTS:
        for column in extract.columns.names:
            exact_sql = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {extract.table}"
            ((row_count, null_count, distinct_count),) = connection.sql(
                exact_sql
            ).fetchall()
            expected[extract.table, column] = (
                row_count,
                null_count,
                approx_count(distinct_count),
            )
    assert {
        row[:2]: row[2:] for row in approx_column_profile(spark, folder).collect()
    } == expected


def test_approx_orders_and_buyers_are_within_tolerance(spark, folder):
    exact_sql = f"""
        SELECT if(grouping(order_month) = 1, 'all', 'month'), order_month, country,
            count(*), count(DISTINCT order_number), count(DISTINCT customer_key)
        FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM ({plain_sql("wide_sales")}))
        GROUP BY GROUPING SETS ((order_month, country), (country))
    """
    expected = {
        row[:3]: (row[3], approx_count(row[4]), approx_count(row[5]))
        for row in fetch(folder, exact_sql)
    }
    assert {
        row[:3]: row[3:] for row in approx_orders_and_buyers(spark, folder).collect()
    } == expected
