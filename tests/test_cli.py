"""End-to-end CLI tests, from source file ingestion to reports, quality checks and SQL."""

import uuid

import pytest

from starmill.cli import main
from starmill.plain_sql import plain_sql
from starmill.reports import REPORTS
from tests.support import assert_matches_sql, fetch, collect_rows, write_delivery


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command, asserts success and returns its export as a DataFrame."""

    def run_and_read(*args):
        assert (
            main([*args, "--output", str(tmp_path / "export"), "--format", "parquet"])
            == 0
        )
        return spark.read.parquet(capsys.readouterr().out.strip())

    return run_and_read


def warehouse_options(root):
    """Return CLI options with a unique prefix, so each command starts with no catalog entries, as in a new process."""
    return (
        "--warehouse",
        str(root),
        "--prefix",
        f"test_{uuid.uuid4().hex}_",
        "--run-time",
        "2025-01-01",
    )


@pytest.fixture(scope="module")
def loaded(spark, odd_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("warehouse")
    assert main(["load", *warehouse_options(root), "--extracts", odd_dir]) == 0
    return root


def test_list_shows_every_report_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert all(descriptions[name].endswith(".") for name in REPORTS)


def test_report_accepts_parameters(run, loaded, odd_dir):
    top_products_df = run(
        "report", "top_products", *warehouse_options(loaded), "--set", "count=2"
    )
    assert (
        collect_rows(top_products_df) == fetch(odd_dir, plain_sql("top_products"))[:2]
    )


@pytest.mark.parametrize("assignment", ["size=2", "count=two"])
def test_invalid_parameter_exits_with_usage_error(odd_dir, assignment):
    with pytest.raises(SystemExit, match="2"):
        main(["report", "top_products", "--extracts", odd_dir, "--set", assignment])


def test_catalog_lists_columns_for_table(run, loaded):
    columns_df = run("catalog", "erp_loc_a101", *warehouse_options(loaded)).filter(
        "layer = 'bronze'"
    )
    assert sorted(
        collect_rows(columns_df.select("ordinal_position", "column_name"))
    ) == [(1, "cid"), (2, "cntry")]


def test_exit_code_reflects_check_results(loaded, empty_dir):
    assert main(["check", "--extracts", empty_dir]) == 0
    assert main(["check", *warehouse_options(loaded), "--layers", "gold"]) == 1


def test_trust_fails_when_quarantined_sales_exceed_limit(loaded):
    assert main(["trust", *warehouse_options(loaded)]) == 1
    assert main(["trust", *warehouse_options(loaded), "--limit", "1"]) == 0


def test_lineage_traces_raw_row_to_source_line(run, tmp_path):
    lines = [
        ("a", "cust_info.csv", 1, "header"),
        ("a", "cust_info.csv", 2, "07,K,,,,,"),
    ]
    delivery_dir = write_delivery(tmp_path / "delivery", lines)
    assert (
        main(
            ["load", *warehouse_options(tmp_path / "root"), "--delivery", delivery_dir]
        )
        == 1
    )
    lineage_df = run(
        "lineage",
        *warehouse_options(tmp_path / "root"),
        "--where",
        "row_values LIKE '7,%'",
    )
    assert collect_rows(lineage_df) == [
        ("crm_cust_info", "a", "cust_info.csv", 2, "7,K,,,,,", True)
    ]


def test_check_fails_for_nonexistent_warehouse(spark, tmp_path):
    assert main(["check", *warehouse_options(tmp_path / "nowhere")]) == 1


def test_load_with_missing_file_fails_before_silver_layer(spark, odd_dir, tmp_path):
    lines = fetch(odd_dir, "FROM source_file_lines WHERE file_name <> 'LOC_A101.csv'")
    delivery_dir = write_delivery(tmp_path / "delivery", lines)
    assert (
        main(
            [
                "load",
                *warehouse_options(tmp_path / "warehouse"),
                "--delivery",
                delivery_dir,
            ]
        )
        == 1
    )
    assert not (tmp_path / "warehouse" / "silver").exists()


def test_stream_processes_all_available_input(run, odd_dir, tmp_path, capsys):
    job_dir = str(tmp_path / "job")
    totals_df = run(
        "stream",
        "stream_daily_revenue",
        "--extracts",
        odd_dir,
        "--folder",
        job_dir,
        "--files-per-batch",
        "1",
    )
    assert_matches_sql(totals_df, odd_dir, "daily_revenue")

    assert main(["superseded", "--job", job_dir]) == 0
    (first_batch_path,) = capsys.readouterr().out.splitlines()
    assert "/daily_revenue/v000001-" in first_batch_path


def test_new_export_supersedes_previous_export(run, odd_dir, tmp_path, capsys):
    for name in ("silver_categories", "silver_locations"):
        assert_matches_sql(
            run("report", name, "--extracts", odd_dir, "--run-time", "2025-01-01"),
            odd_dir,
            name,
        )
    assert main(["superseded", "--export", str(tmp_path / "export")]) == 0
    (superseded_path,) = capsys.readouterr().out.splitlines()
    assert "/export/_earlier-" in superseded_path
