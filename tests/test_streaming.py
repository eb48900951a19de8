"""Verify that streaming results match batch results regardless of micro-batch boundaries, restarts and failures."""

from datetime import date

import pytest

from starmill.sources.parsing import REJECTS_SCHEMA
from starmill.storage import dataset
from starmill.streaming import customers, ingest, sales
from starmill.streaming.runner import StreamJob
from tests.support import SCHEMAS, add_file, assert_matches_sql, fetch, write_delivery


def test_delivered_files_are_ingested_incrementally(spark, odd_dir, tmp_path):
    job = StreamJob(spark, str(tmp_path / "job"))
    for folder_filter in ("folder = 'a'", "folder <> 'a'"):
        delivery_dir = write_delivery(
            tmp_path / "delivery",
            fetch(odd_dir, f"FROM source_file_lines WHERE {folder_filter}"),
        )
        line_counts_df = ingest.stream_source_files(spark, delivery_dir, job)
    assert_matches_sql(line_counts_df, odd_dir, "lines_per_file")
    assert_matches_sql(
        job.dataset("quarantine", REJECTS_SCHEMA).read(),
        odd_dir,
        "bronze_rejected_lines",
    )


def test_ingestion_fails_on_file_in_hidden_folder(spark, tmp_path):
    delivery_dir = write_delivery(
        tmp_path,
        [(folder, "sales_details.csv", 1, "header") for folder in ("a", "a/_late/b")],
    )
    with pytest.raises(ingest.HiddenDeliveryError, match="a/_late$"):
        ingest.stream_source_files(spark, delivery_dir)


def test_single_customer_batch_writes_one_row(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dataset, "MOST_APPENDED_SEGMENTS", 2)
    source_dir = str(tmp_path / "source")
    job = StreamJob(spark, str(tmp_path / "job"))
    customer_changes = job.dataset("customers", customers.CHANGES_SCHEMA)
    segment_row_counts = []
    for day, customer_ids in enumerate([range(2000), [7], [7]], 1):
        add_file(
            source_dir,
            "crm_cust_info",
            [
                (n, f"K{n}", f"day {day}", *[None] * 3, date(2024, 1, day))
                for n in customer_ids
            ],
        )
        latest_df = customers.stream_latest_customers(spark, source_dir, job)
        segment_row_counts.append(
            [
                customer_changes.read_segments([segment]).count()
                for segment in customer_changes.locations()
            ]
        )
    assert segment_row_counts == [[2000], [2000, 1], [2000, 1]]
    assert dict(latest_df.groupBy("cst_firstname").count().collect()) == {
        "day 1": 1999,
        "day 3": 1,
    }


def test_surrogate_keys_are_stable_across_restarts(spark, tmp_path):
    source_dir = str(tmp_path / "source")
    job = StreamJob(spark, str(tmp_path / "job"))
    for table_name in SCHEMAS:
        add_file(source_dir, table_name, [])
    for customer_id in (5, 1):
        add_file(source_dir, "crm_cust_info", [(customer_id, *[None] * 6)])
        add_file(source_dir, "crm_sales_details", [("SO1", "P", 5, *[None] * 6)])
        fact_df = sales.stream_fact_sales(spark, source_dir, job)
    assert [row.customer_key for row in fact_df.collect()] == [1, 1]
