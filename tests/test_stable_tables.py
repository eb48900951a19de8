"""Test the stable star schema, customer history, revenue restatement and trusted sales.

Covers hand-computed results, reference SQL comparisons and failure recovery.
"""

from datetime import date, datetime

import pytest

from starmill.jobs import history, restatement, trusted
from starmill.plain_sql import plain_sql
from starmill.storage.warehouse import Table
from tests.support import to_multiset, fetch, collect_rows, write_tables


def make_customer(customer_id, last_name, create_day=None):
    return (
        customer_id,
        f"K{customer_id}",
        None,
        last_name,
        "S",
        "F",
        create_day and date(2024, 1, create_day),
    )


def make_product(product_id, product_number, cost, start_year=2020):
    return (
        product_id,
        f"AA-BB-{product_number}",
        product_number,
        cost,
        "R",
        datetime(start_year, 1, 1),
        None,
    )


def line(order, product_number, customer_id, amount=10, date_key=20240115):
    return (
        order,
        product_number,
        customer_id,
        date_key,
        date_key,
        date_key,
        amount,
        1,
        amount,
    )


def run_with_commit_failure(table_name, job, spark, data_dir, warehouse, monkeypatch):
    original_commit = Table.commit

    def fail_on_second_commit(table, *args, **kwargs):
        if table.name.endswith(table_name) and table.exists():
            raise OSError("storage went away")
        original_commit(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(Table, "commit", fail_on_second_commit)
        job(spark, data_dir, warehouse)


def test_restatement_is_idempotent_after_commit_failure(
    spark, warehouse, odd_dir, monkeypatch
):
    run_with_commit_failure(
        "monthly_revenue",
        restatement.restate_revenue,
        spark,
        odd_dir,
        warehouse,
        monkeypatch,
    )
    expected = [
        (*row[:2], *row[5:])
        for row in fetch(odd_dir, plain_sql("restated_revenue"))
        if row[6]
    ]
    for _ in range(2):
        restatement.restate_revenue(spark, odd_dir, warehouse)
        assert to_multiset(
            restatement.monthly_revenue(warehouse).read().collect()
        ) == to_multiset(expected)


def test_backdated_record_splits_customer_version(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        crm_cust_info=[
            make_customer(1, "Lee"),
            make_customer(1, " Lee", 20),
            make_customer(1, "Typo", 25),
        ],
        crm_cust_delta=[
            make_customer(1, "Kim", 10),
            make_customer(1, "Lee", 25),
            make_customer(None, "Nobody"),
        ],
    )
    versions_df = history.dim_customer_versions(spark, data_dir)
    assert sorted(
        collect_rows(
            versions_df.select("version_no", "cst_lastname", "valid_from", "valid_to")
        )
    ) == [
        (1, "Lee", None, date(2024, 1, 9)),
        (2, "Kim", date(2024, 1, 10), date(2024, 1, 19)),
        (3, "Lee", date(2024, 1, 20), None),
    ]


def test_redelivered_order_moves_revenue_to_new_month(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        crm_sales_details=[
            line("moved", "P", 1, 10),
            line("kept", "P", 1, 5, 20240201),
        ],
        crm_sales_delta=[line("moved", "P", 1, 12, 20240229), line(None, "P", 1, 99)],
    )
    assert sorted(collect_rows(restatement.restate_revenue(spark, data_dir))) == [
        (date(2024, 1, 1), None, 10, 10, 0, 0, 0),
        (date(2024, 2, 1), None, 5, 0, 12, 17, 2),
    ]


def test_exceeding_quarantine_threshold_holds_sales_and_preserves_published_table(
    spark, warehouse, tmp_path
):
    def publish(valid_line_count):
        lines = [line("good", "P", 1)] * valid_line_count + [
            line("bad", "p", None, 0, 20500102)
        ]
        dimension_sources = {
            "crm_cust_info": [make_customer(1, "Lee")],
            "crm_prd_info": [make_product(1, "P", 1)] * 2,
        }
        data_dir = write_tables(
            tmp_path / str(valid_line_count),
            crm_sales_details=lines,
            **dimension_sources,
        )
        return to_multiset(
            trusted.publish_trusted_sales(spark, data_dir, warehouse)
            .select("reasons", "status")
            .collect()
        )

    expected_quarantined = {("order_date,amounts,product,customer", "quarantined"): 1}
    assert publish(19) == {(None, "published"): 19, **expected_quarantined}
    assert publish(18) == {(None, "held"): 18, **expected_quarantined}
    assert spark.table(trusted.trusted_sales(warehouse).name).count() == 19
    assert spark.table(trusted.sales_quarantine(warehouse).name).count() == 1
