"""Tests for model performance against baselines on held-out data, and for data leakage."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmill.models.clusters import customer_clusters
from starmill.models.forecast import sales_forecast
from starmill.models.repeat_purchase import repeat_purchase_scores
from starmill.plain_sql import plain_sql
from starmill.plans.layers import Layers, open_layers
from starmill.schemas import SALES
from tests.support import to_multiset, fetch, collect_rows, settings, write_tables


def layers_before_2024(spark, folder):
    """Return the layers with sales filtered to order dates before 2024."""
    read_bronze = open_layers(spark, folder).bronze
    past_sales = read_bronze(SALES).filter(col("sls_order_dt") < 20240101)
    return Layers(
        lambda extract: past_sales if extract is SALES else read_bronze(extract)
    )


def make_sale(order, customer_id, day, amount):
    return str(order), "P", customer_id, day, day, day, amount, 1, amount


def area_under_curve(scores, labels):
    negatives = np.sort(scores[~labels])
    doubled_ranks = np.searchsorted(
        negatives, scores[labels], "left"
    ) + np.searchsorted(negatives, scores[labels], "right")
    return doubled_ranks.mean() / 2 / len(negatives)


@pytest.mark.parametrize(
    "model", [customer_clusters, sales_forecast, repeat_purchase_scores]
)
def test_empty_input_returns_no_rows(spark, empty_dir, model):
    assert collect_rows(model(spark, empty_dir)) == []


def test_clusters_do_not_depend_on_partitioning(spark, sample_dir):
    expected = collect_rows(customer_clusters(spark, sample_dir))
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert to_multiset(
            customer_clusters(spark, sample_dir).collect()
        ) == to_multiset(expected)


def test_identical_customers_share_a_cluster(spark, tmp_path):
    customers = [(n, *[None] * 6) for n in range(3)]
    sales = [make_sale(n, n, 20240101, 5) for n in range(3)]
    folder = write_tables(tmp_path, crm_cust_info=customers, crm_sales_details=sales)
    assert [row.cluster for row in customer_clusters(spark, folder).collect()] == [
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "larger_dir", "odd_dir"])
def test_forecast_error_is_within_tolerance_of_prior_year_baseline(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    revenue_sql = f"""
        SELECT category, date_trunc('month', order_date)::DATE, sum(coalesce(sales_amount, 0))
        FROM ({plain_sql("wide_sales")}) WHERE order_date IS NOT NULL GROUP BY ALL
    """
    revenue = defaultdict(int, {row[:2]: row[2] for row in fetch(folder, revenue_sql)})
    categories = {category for category, month in revenue if month.year < 2024}
    expected = [
        (
            category,
            date(2024, n, 1),
            revenue[category, date(2024, n, 1)],
            revenue[category, date(2023, n, 1)],
        )
        for category in categories
        for n in range(1, 13)
    ]
    rows = sales_forecast(spark, folder).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    assert all(
        math.isfinite(row.forecast_revenue) and row.forecast_revenue >= 0
        for row in rows
    )
    error = sum(abs(row.forecast_revenue - row.actual_revenue) for row in rows)
    assert error <= 1.25 * sum(
        abs(row.last_year_revenue - row.actual_revenue) for row in rows
    )


@pytest.mark.parametrize("months", [range(1, 13), [12]], ids=["all year", "one season"])
def test_forecast_is_robust_to_outlier_order(spark, tmp_path, months):
    sales = [
        make_sale(n, 1, year * 10_000 + n * 100 + 1, 100 * (year - 2017))
        for year in range(2019, 2025)
        for n in months
    ]
    sales += [make_sale("first", 1, 20190101, 1), make_sale("huge", 1, 20210615, 10**9)]
    rows = sales_forecast(
        spark, write_tables(tmp_path, crm_sales_details=sales)
    ).collect()
    error = sum(abs(row.forecast_revenue - row.actual_revenue) for row in rows)
    assert error <= 1.25 * sum(
        abs(row.last_year_revenue - row.actual_revenue) for row in rows
    )


def test_forecast_captures_growth_of_sparse_category(spark, tmp_path):
    amounts = {2022: 1000, 2023: 1100, 2024: 1200}
    sales = [
        make_sale(n, 1, year * 10_000 + n * 100 + 1, amount)
        for year, amount in amounts.items()
        for n in (11, 12)
    ]
    rows = sales_forecast(
        spark,
        write_tables(
            tmp_path, crm_sales_details=[*sales, make_sale(0, 1, 20190301, 5)]
        ),
    ).collect()
    assert sum(abs(row.forecast_revenue - row.actual_revenue) for row in rows) < 200


def test_forecast_trains_on_full_history(spark, tmp_path):
    sales = [
        make_sale(year, 1, year * 10_000 + 601, 100 * (year - 2010))
        for year in range(2015, 2024)
    ]
    forecasts = [
        sales_forecast(
            spark,
            write_tables(
                tmp_path / str(n),
                crm_sales_details=[*sales, make_sale(0, 1, 20140601, n)],
            ),
        )
        for n in (100, 400)
    ]
    early_jump_total, linear_total = (
        forecast.agg(F.sum("forecast_revenue")).first()[0] for forecast in forecasts
    )
    assert early_jump_total > linear_total == pytest.approx(1400)


def test_forecast_does_not_treat_category_launch_as_growth(spark, tmp_path):
    days = [year * 10_000 + n * 100 + 1 for year in (2022, 2023) for n in range(1, 13)][
        7:
    ]
    forecast = sales_forecast(
        spark,
        write_tables(
            tmp_path, crm_sales_details=[make_sale(day, 1, day, 50) for day in days]
        ),
    )
    assert [row.forecast_revenue for row in forecast.collect()] == pytest.approx(
        [50] * 12
    )


def test_forecast_ignores_sales_after_cutoff(spark, sample_dir):
    columns = ("category", "forecast_month", "forecast_revenue")
    without_holdout = sales_forecast(
        spark, layers_before_2024(spark, sample_dir)
    ).select(*columns)
    assert to_multiset(without_holdout.collect()) == to_multiset(
        sales_forecast(spark, sample_dir).select(*columns).collect()
    )


@pytest.mark.parametrize(
    "cutoff", [date(2020, 1, 1), date(2020, 3, 1), date(2021, 1, 1)]
)
def test_repeat_scores_beat_baselines_on_short_history(spark, larger_dir, cutoff):
    assert_scores_beat_their_baselines(
        repeat_purchase_scores(spark, larger_dir, cutoff).collect()
    )


def assert_scores_beat_their_baselines(rows):
    scores = np.array([row.score for row in rows])
    labels = np.array([row.bought_again for row in rows])
    recency = np.array([row.last_order_date.toordinal() for row in rows])
    assert ((scores >= 0) & (scores <= 1)).all()
    assert area_under_curve(scores, labels) >= area_under_curve(recency, labels) - 0.05
    assert ((scores - labels) ** 2).mean() < labels.var()


def test_repeat_scores_ignore_orders_after_cutoff(spark, tmp_path):
    customers = [(n, *[None] * 6) for n in range(30)]
    order_years = {n: range(2020, min(2021 + n % 5, 2024)) for n in range(30)}
    past_sales = [
        make_sale((n, year), n, year * 10_000 + 301, 5)
        for n in order_years
        for year in order_years[n]
    ]
    holdout_sales = [make_sale(n, n, 20240101, 5) for n in range(0, 30, 2)]
    folders = [
        write_tables(
            tmp_path / str(len(sales)), crm_cust_info=customers, crm_sales_details=sales
        )
        for sales in (past_sales, past_sales + holdout_sales)
    ]
    without_holdout, with_holdout = (
        repeat_purchase_scores(spark, folder) for folder in folders
    )
    assert sorted(collect_rows(without_holdout.drop("bought_again"))) == sorted(
        collect_rows(with_holdout.drop("bought_again"))
    )


def test_repeat_scores_without_training_examples_rank_by_recency(spark, tmp_path):
    sales = [make_sale(n, n, 20231210 + 10 * n, 5) for n in range(3)]
    folder = write_tables(
        tmp_path,
        crm_cust_info=[(n, *[None] * 6) for n in range(3)],
        crm_sales_details=sales,
    )
    earliest, middle, latest = (
        row.score for row in sorted(repeat_purchase_scores(spark, folder).collect())
    )
    assert 0 < earliest < middle < latest < 1
