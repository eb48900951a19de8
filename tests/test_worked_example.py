"""Test reports on a synthetic shop dataset small enough to compute every expected row by hand.

Customer 2 has two ERP rows and product X1 is current in two categories, so the joins fan out each of their sales
lines to two fact rows, or four when a line matches both. The seven lines produce 1 + 2 + 4 + 2 + 1 + 1 + 1 fact rows.
"""

from datetime import date, datetime

import pytest

from starmill.plans.layers import open_layers
from starmill.reports import REPORTS
from tests.support import to_multiset, collect_rows, write_tables

SHOP_TABLES = {
    "crm_cust_info": [
        (1, "CU1", "Old", "Name", "M", "M", date(2020, 1, 1)),
        (1, "CU1", " Ada", "Lee ", "s", None, date(2020, 1, 3)),
        (1, "CU1", "Undated", "Name", "M", "M", None),
        (2, "CU2", "Bo", "Kim", "M", "M", None),
        (3, "CU3", "Cy", "Roe", None, "x", date(2021, 5, 5)),
        (None, "CU9", "No", "Id", "S", "F", date(2022, 1, 1)),
    ],
    "erp_cust_az12": [
        ("NASCU1", date(1990, 12, 31), "F"),
        ("NASCU2", date(1920, 6, 1), "Female"),
        ("CU2", date(2030, 1, 1), None),
        ("CU8", None, None),
    ],
    "erp_loc_a101": [("CU-1", "DE"), ("CU-2", "US"), ("CU-7", "DE")],
    "erp_px_cat_giv2": [
        ("AA_AA", "Camping", "Tents", "Yes"),
        ("BB_BB", "Climbing", "Ropes", "No"),
    ],
    "crm_prd_info": [
        (1, "AA-AA-T1", "Tent", 40, "M", datetime(2011, 7, 1), datetime(2010, 1, 1)),
        (2, "AA-AA-T1", "Tent", 51, "M", datetime(2012, 7, 1), None),
        (3, "AA-AA-X1", "Cord", None, "R", datetime(2013, 1, 1), None),
        (4, "BB-BB-X1", "Rope", 4, "S", datetime(2013, 1, 1), None),
        (5, "CC-CC-U1", "Unsold", -1, None, datetime(2010, 1, 1), None),
    ],
    "crm_sales_details": [
        ("A", "T1", 1, 20241227, 20241228, 20241230, 100, 1, 100),
        ("A", "X1", 1, 20241227, 20241228, 20241230, None, 2, 5),
        ("B", "X1", 2, 20241228, 20241231, 20241229, 5, 1, 5),
        ("C", "T1", 2, 20241229, 0, 20241230, 100, 1, -100),
        ("D", "T1", 8, 20241230, 20241229, 20241231, 90, 1, 90),
        ("D", "Z9", 9, 20241230, 20241230, 20241231, 7, 1, 7),
        (None, "Z9", 1, 20241131, None, None, 23, 1, 23),
    ],
}
T1, X1, U1 = "AA-AA-T1", "AA-AA-X1", "CC-CC-U1"
ADA = (1, "Ada", "Lee")
BO = (2, "Bo", "Kim")
BO_AGAIN = (3, "Bo", "Kim")
NOBODY = (None, None, None)
# Maps each ranking report to its row limit and the expected rows in order.
RANKINGS = {
    "top_products": (3, [("Tent", 390), (None, 30), ("Cord", 20)]),
    "bottom_products": (1, [("Cord", 20)]),
    "top_customers": (2, [(*ADA, 143), (*BO, 110)]),
    "customers_fewest_orders": (4, [(*NOBODY, 1), (*ADA, 1), (*BO, 2), (*BO_AGAIN, 2)]),
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return open_layers(
        spark, write_tables(tmp_path_factory.mktemp("shop"), **SHOP_TABLES)
    )


@pytest.mark.parametrize("name", RANKINGS)
def test_ranking(spark, shop, name):
    limit, expected = RANKINGS[name]
    assert collect_rows(REPORTS[name](spark, shop, limit)) == expected


def test_tied_products_share_a_rank(spark, shop):
    expected_top = [("Tent", 390, 1), (None, 30, 2), ("Cord", 20, 3), ("Rope", 20, 3)]
    assert to_multiset(
        REPORTS["top_products_ranked"](spark, shop, 3).collect()
    ) == to_multiset(expected_top)
    assert to_multiset(
        REPORTS["bottom_products_ranked"](spark, shop, 1).collect()
    ) == to_multiset([("Cord", 20, 1), ("Rope", 20, 1)])


def test_price_outlier_check_flags_only_extreme_price(spark, tmp_path):
    lines = [
        (f"SO{price}", "P", 1, None, None, None, price, 1, price)
        for price in [10] * 10 + [1000]
    ]
    outliers_df = REPORTS["check_price_outliers"](
        spark, write_tables(tmp_path, crm_sales_details=lines)
    )
    assert collect_rows(outliers_df) == [("SO1000", "P", None, 1, 1000, 10)]
