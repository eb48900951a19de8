"""End-to-end tests for full loads, from source files to published views. The malformed lines are synthetic."""

import time
import uuid
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import coalesce, raise_error

from starmill.jobs import lineage, loads
from starmill.jobs.steps import LoadFailed, load_log
from starmill.operators.frames import union_all
from starmill.plain_sql import plain_sql
from starmill.plans.layers import Layers, open_layers
from starmill.schemas import CUSTOMERS, EXTRACTS, LOAD_TIME_COLUMN, PRODUCTS, SALES
from starmill.sources.delivery import FILE_NAMES, LINES_SCHEMA, Delivery, open_delivery
from starmill.sources.parsing import parse_lines
from starmill.storage.scratch import shared_folder
from tests.support import (
    assert_matches_sql,
    to_multiset,
    fetch,
    collect_rows,
    settings,
    write_delivery,
    write_tables,
)

PRODUCT_LINES = {
    "1,K,N,5,M,2020-02-29,2020-03-01 23:59:59": None,
    ",,,,,,\r": None,
    '-0009223372036854775808," a ,NULL,-2147483648,,0001-01-01,9999-12-31': None,
    "": "field_count",
    "1,K,N,5,M,": "field_count",
    '1,K,"N, M",5,M,,': "field_count",
    "9223372036854775808,K,N,x,M,,": "prd_id",
    "+1,K,N,5,M,,": "prd_id",
    "1 ,K,N,5,M,,": "prd_id",
    "١,K,N,5,M,,": "prd_id",
    "1,K,N,2147483648,M,,": "prd_cost",
    "1,K,N,5.0,M,,": "prd_cost",
    "1,K,N,-,M,,": "prd_cost",
    "1,K,N,5,M,2021-02-29,": "prd_start_dt",
    "1,K,N,5,M,0000-01-01,": "prd_start_dt",
    "1,K,N,5,M,2021-2-1,": "prd_start_dt",
    "1,K,N,5,M,2021-02-01T10:00:00,": "prd_start_dt",
    "1,K,N,5,M,,2021-02-01 24:00:00": "prd_end_dt",
    "1,K,N,5,M,,2021-02-01\r\r": "prd_end_dt",
}


@pytest.fixture(scope="module")
def odd_lines(odd_dir):
    return fetch(odd_dir, "FROM source_file_lines")


def parse_texts(spark, extract, texts):
    lines = spark.createDataFrame(
        [("f", extract.file_name, n, text) for n, text in enumerate(texts, 2)],
        LINES_SCHEMA,
    )
    return parse_lines(lines, extract.columns)


def test_malformed_lines_report_first_parse_error(spark):
    errors = parse_texts(spark, PRODUCTS, PRODUCT_LINES).select(
        "line_text", coalesce("column_name", "reason")
    )
    assert dict(errors.collect()) == PRODUCT_LINES


def test_fields_are_parsed_without_cleaning(spark):
    parsed = parse_texts(spark, CUSTOMERS, ['007, k ,"A,NULL,,\t,2020-01-02\r']).select(
        CUSTOMERS.columns.names
    )
    assert collect_rows(parsed) == [
        (7, " k ", '"A', "NULL", None, "\t", date(2020, 1, 2))
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, odd_lines, tmp_path):
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        delivery = open_delivery(
            spark, write_delivery(tmp_path / "the drop [1]", odd_lines)
        )
        line_dfs = [delivery.lines_of(extract) for extract in EXTRACTS]
    assert to_multiset(union_all(line_dfs).collect()) == to_multiset(
        line for line in odd_lines if line[1] in FILE_NAMES
    )


def test_files_load_from_all_folders_without_scratch_copies(spark, tmp_path):
    folders = ["", "day1", "_late", ".hidden/deep/er", "day2/_retry", "_part=1"]
    marker = uuid.uuid4().hex
    texts = ["header", *(f"{marker}{number},P,1,,,,,," for number in range(3000))]
    source = write_delivery(
        tmp_path,
        [
            (folder, SALES.file_name, *line)
            for folder in folders
            for line in enumerate(texts, 1)
        ],
    )

    scratch_dir = Path(urlsplit(shared_folder(spark)).path)
    existing_paths = set(scratch_dir.iterdir())
    lines = open_delivery(spark, source).lines_of(SALES)
    assert dict(lines.groupBy("folder").count().collect()) == dict.fromkeys(
        folders, len(texts)
    )
    assert (
        sum(
            file.stat().st_size
            for path in set(scratch_dir.iterdir()) - existing_paths
            for file in path.rglob("*")
        )
        < 20_000
    )
    assert loads.bronze_sales_rows(spark, source).count() == 3000 * len(folders)


def test_missing_source_folder_is_logged_as_failure(spark, warehouse, tmp_path):
    log = loads.load_bronze(spark, str(tmp_path / "nowhere"), warehouse)
    assert [row.status for row in log.collect()] == ["failed", *["skipped"] * 5]
    failure = load_log(warehouse).read().filter("status = 'failed'").first()
    assert (
        failure.error_code == "MissingSource"
        and "nowhere does not exist" in failure.error
    )


def test_step_duration_includes_file_open_time(spark, warehouse):
    def read_lines_with_delay(file_name):
        if file_name == CUSTOMERS.file_name:
            time.sleep(2)
            return spark.createDataFrame([], LINES_SCHEMA)

    first_step, *_ = loads.refresh_bronze(
        warehouse, Delivery(read_lines_with_delay), datetime(2025, 1, 1)
    ).steps
    assert first_step.status == "loaded" and first_step.seconds > 1.9


def test_lineage_is_overwritten_on_reload_and_needs_no_source_files(
    spark, warehouse, sample_dir, odd_dir
):
    assert_matches_sql(
        lineage.bronze_row_lineage(spark, sample_dir, warehouse),
        sample_dir,
        "traced_rows",
    )
    loads.load_bronze(spark, odd_dir, warehouse)
    assert_matches_sql(lineage.build_row_lineage(warehouse), odd_dir, "traced_rows")


def test_first_occurrence_of_latest_record_reaches_silver(spark, tmp_path):
    old = "1,K,A,B,S,F,2020-01-01"
    new = "1,K,A,B,M,F,2021-01-01"
    lines = [
        ("a", 2, old),
        ("a", 3, ",K,,,,,"),
        ("a", 10, new),
        ("a", 9, new),
        ("b", 2, new),
        ("b", 3, "broken"),
    ]
    folder = write_tables(
        tmp_path,
        source_file_lines=[
            (subfolder, CUSTOMERS.file_name, *line) for subfolder, *line in lines
        ],
    )
    lineage_df = lineage.bronze_row_lineage(spark, folder).select(
        "folder", "line_no", "row_values", "reaches_silver"
    )
    assert to_multiset(lineage_df.collect()) == to_multiset(
        (*line, line[:2] == ("a", 9)) for line in lines[:-1]
    )


@pytest.mark.parametrize(
    "query", [loads.bronze_sales_rows, loads.bronze_rejected_lines]
)
@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_lines_are_loaded_or_rejected(spark, request, folder, query):
    folder = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, folder), folder, query.__name__)


def test_bronze_load_stops_on_failure_and_completes_on_rerun(
    spark, warehouse, odd_dir, odd_lines, tmp_path
):
    counts_sql = f"SELECT file_name, sum(rows_loaded), sum(rows_rejected) FROM ({plain_sql('lines_per_file')}) GROUP BY ALL"
    counts_by_file = {
        file_name: counts for file_name, *counts in fetch(odd_dir, counts_sql)
    }
    expected = [
        (n, extract.table, "loaded", *counts_by_file[extract.file_name])
        for n, extract in enumerate(EXTRACTS, 1)
    ]
    run_time = datetime(2025, 2, 3, 4, 5)

    folder = write_delivery(
        tmp_path, [line for line in odd_lines if line[1] != SALES.file_name]
    )
    first_run = collect_rows(
        loads.load_bronze(spark, folder, warehouse).drop("seconds")
    )
    assert first_run[:2] == expected[:2]
    assert [row[2:] for row in first_run[2:]] == [
        ("failed", 0, 0),
        *[("skipped", 0, 0)] * 3,
    ]
    assert [warehouse.bronze(extract).read().count() for extract in EXTRACTS] == [
        row[3] for row in first_run
    ]

    write_delivery(tmp_path, [line for line in odd_lines if line[1] == SALES.file_name])
    assert (
        collect_rows(
            loads.load_bronze(spark, folder, warehouse, run_time).drop("seconds")
        )
        == expected
    )
    assert [
        spark.table(warehouse.bronze(extract).name).count() for extract in EXTRACTS
    ] == [row[3] for row in expected]
    quarantined = [
        row
        for extract in EXTRACTS
        for row in loads.quarantine_table(warehouse, extract).read().collect()
    ]
    assert to_multiset(quarantined) == to_multiset(
        fetch(odd_dir, plain_sql("bronze_rejected_lines"))
    )
    assert collect_rows(
        warehouse.bronze(CUSTOMERS).read().select(LOAD_TIME_COLUMN).distinct()
    ) == [(run_time,)]

    log = load_log(warehouse).read().collect()
    assert len(log) == 12 and all(0 <= row.seconds <= row.batch_seconds for row in log)
    assert [
        (row.error_code, SALES.file_name in row.error) for row in log if row.error
    ] == [("MissingSource", True)]


def test_empty_files_load_as_empty_tables(spark, tmp_path):
    for file_name in FILE_NAMES:
        (tmp_path / file_name).touch()
    assert (
        collect_rows(
            loads.load_bronze(spark, str(tmp_path)).select("status", "rows_loaded")
        )
        == [("loaded", 0)] * 6
    )


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_silver_load_writes_all_tables(spark, warehouse, request, folder):
    folder = request.getfixturevalue(folder)
    log = collect_rows(loads.load_silver(spark, folder, warehouse).drop("seconds"))
    entities = (
        "customers",
        "products",
        "sales",
        "demographics",
        "locations",
        "categories",
    )
    for step, (extract, entity) in enumerate(zip(EXTRACTS, entities), 1):
        assert_matches_sql(
            spark.table(warehouse.silver(extract).name), folder, f"silver_{entity}"
        )
        counts = len(fetch(folder, f"FROM {extract.table}")), len(
            fetch(folder, plain_sql(f"silver_{entity}"))
        )
        assert log[step - 1] == (step, extract.table, "loaded", *counts)


def test_failed_silver_load_keeps_previous_table_version(spark, warehouse, odd_dir):
    read_bronze = open_layers(spark, odd_dir).bronze
    loads.load_silver(spark, odd_dir, warehouse)

    def read_with_failure(extract):
        df = read_bronze(extract)
        return (
            df.withColumn("sls_price", raise_error("unreadable").cast("int"))
            if extract is SALES
            else df
        )

    run = loads.refresh_silver(warehouse, Layers(read_with_failure))
    assert [step.status for step in run.steps] == [
        "loaded",
        "loaded",
        "failed",
        "skipped",
        "skipped",
        "skipped",
    ]
    with pytest.raises(LoadFailed, match="USER_RAISED_EXCEPTION.*unreadable"):
        run.raise_on_failure()
    assert_matches_sql(warehouse.silver(SALES).read(), odd_dir, "silver_sales")
    assert [warehouse.silver(extract).current().number for extract in EXTRACTS] == [
        2,
        2,
        1,
        1,
        1,
        1,
    ]


def test_only_first_failure_is_reported(spark, warehouse, odd_dir):
    read_bronze = open_layers(spark, odd_dir).bronze

    def read_with_failures(extract):
        if extract is SALES:
            raise OSError("cannot open")
        df = read_bronze(extract)
        return (
            df.withColumn("prd_cost", raise_error("unreadable").cast("int"))
            if extract is PRODUCTS
            else df
        )

    run = loads.refresh_silver(warehouse, Layers(read_with_failures))
    assert [step.status for step in run.steps] == ["loaded", "failed", *["skipped"] * 4]
    assert [
        spark.table(warehouse.silver(extract).name).count() for extract in EXTRACTS[1:]
    ] == [0] * 5


def test_refresh_report_matches_loaded_data_and_is_repeatable(
    spark, warehouse, odd_dir, tmp_path
):
    report = loads.refresh_warehouse(spark, odd_dir, warehouse)
    assert_matches_sql(report, odd_dir, "delivered_sales_totals")
    first_run = collect_rows(report)
    read_bronze = warehouse.layers().bronze
    loaded_dir = write_tables(
        tmp_path,
        **{extract.table: collect_rows(read_bronze(extract)) for extract in EXTRACTS},
    )
    totals_sql = f"SELECT category, country, count(*), sum(quantity), sum(sales_amount) FROM ({plain_sql('wide_sales')})"
    assert to_multiset(first_run) == to_multiset(
        fetch(loaded_dir, f"{totals_sql} GROUP BY ALL")
    )
    assert warehouse.superseded() == []
    assert to_multiset(
        loads.refresh_warehouse(spark, odd_dir, warehouse).collect()
    ) == to_multiset(first_run)
    assert len(warehouse.superseded()) == 12


def test_refresh_skips_silver_after_bronze_failure(spark, warehouse, empty_dir):
    with pytest.raises(LoadFailed, match=CUSTOMERS.file_name):
        loads.refresh_warehouse(spark, empty_dir, warehouse)
    assert collect_rows(load_log(warehouse).read().select("layer").distinct()) == [
        ("bronze",)
    ]
