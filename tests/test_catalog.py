"""Tests for the warehouse snapshots and exports consumed by SQL users and BI tools."""

from datetime import date

import duckdb
import pytest
from pyspark.errors import PySparkException

from starmill.analytics.breakdowns import revenue_by_category
from starmill.analytics.measures import total_sales
from starmill.jobs import catalog, exports, loads, snapshot
from tests.support import assert_matches_sql, to_multiset, fetch, get_physical_plan


def test_reports_use_snapshot_unless_stale(spark, warehouse, sample_dir, odd_dir):
    snapshot.snapshot_star(spark, sample_dir, warehouse)
    plan = get_physical_plan(total_sales(spark, warehouse.layers()))
    assert "Join" not in plan and "struct<sales_amount:bigint>" in plan

    loads.load_silver(spark, odd_dir, warehouse)
    assert_matches_sql(total_sales(spark, warehouse.layers()), odd_dir, "total_sales")


def test_export_replaces_previous_export(
    spark, sample_dir, odd_dir, empty_dir, tmp_path
):
    for export in (exports.export_dim_products, exports.export_dashboard_sales):
        for folder in (sample_dir, odd_dir, empty_dir):
            assert_matches_sql(
                export(spark, folder, str(tmp_path / export.__name__)),
                folder,
                export.__name__,
            )


@pytest.mark.parametrize(
    ("export", "suffix"),
    [(exports.export_csv, "csv"), (exports.export_parquet, "parquet")],
)
def test_current_path_contains_only_latest_successful_export(
    spark, tmp_path, export, suffix
):
    export(spark.range(5), str(tmp_path))
    export(spark.range(7, 9, 1, 2), str(tmp_path))
    with pytest.raises(PySparkException):
        export(
            spark.range(9).selectExpr("if(id = 8, raise_error('broken'), id) AS id"),
            str(tmp_path),
        )

    assert sorted(duckdb.sql(f"FROM '{tmp_path}/current/*.{suffix}'").fetchall()) == [
        (7,),
        (8,),
    ]
    assert (
        spark.read.load(
            str(tmp_path), suffix, recursiveFileLookup=True, header=True
        ).count()
        == 2
    )
    assert not any(
        path.endswith("current")
        for path in exports.superseded_exports(spark, str(tmp_path))
    )


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    # Synthetic values covering every character with a special meaning in CSV.
    texts = [None, "", " ", " a ", ",", '"', '""', '"a"', 'a""', "\\", '\\"', "a\\"]
    texts += ["\n", "\r", "a\r\nb", "#", "\t", "\0", "null"]
    rows = [(text, text) for text in texts]
    df = spark.createDataFrame(rows, "first string, last string")
    path = exports.export_csv(df, str(tmp_path))
    assert to_multiset(
        spark.read.load(path, "csv", df.schema, **exports.CSV_OPTIONS).collect()
    ) == to_multiset(rows)


def test_csv_export_writes_header_iso_dates_and_null_markers(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, None, 'a,"b"', date(2020, 1, 2))],
        "id int, none string, name string, day date",
    )
    exports.export_csv(df.coalesce(1), str(tmp_path))
    (file,) = tmp_path.glob("*/*.csv")
    assert file.read_text() == 'id,none,name,day\n1,NULL,"a,""b""",2020-01-02\n'
