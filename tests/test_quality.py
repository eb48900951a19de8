"""Tests for the cleaning audit and the data quality gate. The dirty rows are synthetic."""

from datetime import date, datetime

import pytest

from starmill.quality.profiles import profile_cleaning
from starmill.quality.report import REPORT_SCHEMA, ChecksFailed, require_passed
from starmill.schemas import EXTRACTS
from tests.support import write_tables


def test_cleaning_is_audited_per_column(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        crm_cust_info=[
            (1, "K1", " Old ", " Old ", "S", "F", date(2020, 1, 1)),
            (1, "K1", " Ada", "Lee", None, "F", date(2021, 1, 1)),
            (None, None, " ", " ", None, None, None),
        ],
        crm_prd_info=[
            (1, "AA-BB-P", "Tent", None, "M", datetime(2020, 1, 1), None),
            (
                2,
                "AA-BB-P",
                "Tent",
                5,
                None,
                datetime(2021, 1, 1, 8),
                datetime(2019, 1, 1),
            ),
        ],
        crm_sales_details=[
            *[("SO1", "P", 1, 20240229, 20230229, None, None, 2, 10)] * 2,
            (None, None, None, 0, 20240301, 20240302, 20, 2, -10),
        ],
        erp_cust_az12=[
            ("NASK1", date(2025, 1, 2), "Male"),
            ("K2", date(2025, 1, 1), "f\r"),
        ],
    )
    rows = profile_cleaning(spark, folder).collect()

    assert [row[:2] for row in rows] == [
        (extract.table, name) for extract in EXTRACTS for name in extract.columns.names
    ]
    assert {(row.table_name, row.row_count) for row in rows} == {
        (extract.table, count)
        for extract, count in zip(EXTRACTS, [1, 2, 3, 2, 0, 0], strict=True)
    }
    assert {row.column_name: row[3:] for row in rows if any(row[3:])} == {
        "cst_firstname": (0, 0, 1),
        "cst_material_status": (1, 0, 0),
        "cst_gndr": (0, 0, 1),
        "prd_key": (0, 0, 2),
        "prd_cost": (1, 0, 0),
        "prd_line": (1, 0, 1),
        "prd_start_dt": (0, 0, 1),
        "prd_end_dt": (1, 1, 0),
        "sls_order_dt": (0, 1, 0),
        "sls_ship_dt": (0, 2, 0),
        "sls_sales": (2, 0, 0),
        "sls_price": (0, 0, 1),
        "cid": (0, 0, 1),
        "bdate": (0, 1, 0),
        "gen": (0, 0, 1),
    }


def test_only_required_check_failures_raise(spark):
    check_results = [
        ("keys", "bronze", 3, False),
        ("keys", "silver", 0, True),
        ("dates", "silver", 1, False),
    ]
    report = spark.createDataFrame(check_results, REPORT_SCHEMA)
    require_passed(report, layers=["silver"], tolerated=["dates"])
    with pytest.raises(ChecksFailed, match=r"^Failed checks: dates in silver \(1\)$"):
        require_passed(report, layers=["silver", "gold"])
