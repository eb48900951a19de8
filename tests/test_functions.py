"""Unit tests for the cleaning rules, using synthetic dirty inputs and hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, struct

from starmill.functions import amounts, codes, dates, text
from tests.support import collect_rows, settings

TEXT_RULES = {
    codes.decode_marital_status: {
        " s ": "Single",
        "M": "Married",
        "Single": "n/a",
        "ſ": "n/a",
        None: "n/a",
    },
    codes.decode_gender: {
        "f": "Female",
        " M": "Male",
        "Male": "n/a",
        "M\r": "n/a",
        "": "n/a",
        None: "n/a",
    },
    codes.decode_product_line: {
        "R ": "Road",
        "s": "Other Sales",
        "M": "Mountain",
        "t": "Touring",
        None: "n/a",
    },
    codes.normalize_gender: {
        "M\r": "Male",
        " fe male\t": "Female",
        "F ": "n/a",
        " ": "n/a",
        None: "n/a",
    },
    codes.normalize_country: {
        "de": "Germany",
        "USA\r": "United States",
        "united kingdom": "United Kingdom",
        "UNITED STATES": "United STATES",
        "united unitedX": "United United X",
        "Reunited": "Reunited",
        "New Zealand": "NewZealand",
        " \r": "n/a",
        None: None,
    },
    text.scrub_whitespace: {
        "Yes\r": "Yes",
        " N o\t\n": "No",
        "a b": "a b",
        " ": "",
        None: None,
    },
    text.strip_prefix: {
        "NASK1": "K1",
        "nAsK1": "K1",
        "NASNAS1": "NAS1",
        " NAS1": " NAS1",
        "NAS": "",
        None: None,
    },
    text.strip_separator: {"K-0-1": "K01", "--": "", None: None},
    text.category_id: {"AB-CD-EF-123": "AB_CD", "A-": "A_", None: None},
    text.product_number: {"AB-CD-EF-123 ": "EF-123 ", "AB-CD": "", None: None},
}


def apply_rule(spark, rule, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [value for (value,) in df.select(rule(*map(col, df.columns))).collect()]


@pytest.mark.parametrize("rule", TEXT_RULES, ids=lambda rule: rule.__name__)
def test_text_rule(spark, rule):
    cases = TEXT_RULES[rule]
    assert apply_rule(spark, rule, [(raw,) for raw in cases], "value string") == list(
        cases.values()
    )


def test_country_aliases_can_be_extended(spark):
    def rule(value):
        return codes.normalize_country(
            value, {**codes.COUNTRIES, "NEWZEALAND": "New Zealand"}
        )

    assert apply_rule(spark, rule, [("new zealand",), ("DE",)], "value string") == [
        "New Zealand",
        "Germany",
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_int_date_matches_python_dates(spark, ansi):
    def expected_date(number):
        try:
            return (
                date(number // 10_000, number // 100 % 100, number % 100)
                if number >= 10_000_000
                else None
            )
        except ValueError:
            return None

    years = (999, 1000, 1582, 1900, 2000, 2023, 2024, 9999, 10_000)
    numbers = [year * 10_000 + month_day for year in years for month_day in range(1400)]
    numbers += [0, -20240229, 20249999, -(2**31), 2**31 - 1]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = apply_rule(
            spark,
            dates.parse_int_date,
            [(number,) for number in [*numbers, None]],
            "value int",
        )
    assert parsed == [*map(expected_date, numbers), None]


def test_amount_repairs_use_raw_values(spark):
    cases = {
        (20, 2, 10): (20, 10),
        (None, 2, 10): (20, 10),
        (25, 2, 10): (20, 10),
        (20, 2, -10): (20, 10),
        (25, 2, None): (25, 12),
        (20, 2, 0): (0, 10),
        (None, 2, -10): (20, None),
        (-25, 2, None): (None, -12),
        (20, 0, None): (20, None),
        (20, -2, 10): (-20, 10),
        (0, None, 5): (None, 5),
        (-(2**31), -1, -(2**31)): (-(2**31), 2**31),
        (1, 2**31 - 1, 2**31 - 1): ((2**31 - 1) ** 2, 2**31 - 1),
    }

    def repair_amounts(*raw_cols):
        return struct(amounts.repair_sales(*raw_cols), amounts.repair_price(*raw_cols))

    assert apply_rule(
        spark, repair_amounts, list(cases), "sales int, quantity int, price int"
    ) == list(cases.values())


def test_integer_mean_truncates_toward_zero_and_skips_nulls(spark):
    rows = [
        ("a", -3, 1),
        ("a", -4, 1),
        ("b", 1, 3),
        ("b", 10, 1),
        ("b", None, 5),
        ("c", None, 1),
    ]
    df = spark.createDataFrame(rows, "name string, value int, weight bigint")
    means = df.groupBy("name").agg(amounts.int_mean("value", "weight"))
    assert dict(means.collect()) == {"a": -3, "b": 3, "c": None}


def test_date_differences_count_calendar_boundaries(spark):
    date_ranges = [
        (date(2020, 12, 31), date(2021, 1, 1)),
        (date(2020, 1, 1), date(2020, 12, 31)),
    ]
    assert apply_rule(
        spark, dates.years_crossed, date_ranges, "start date, end date"
    ) == [1, 0]
    assert apply_rule(
        spark, dates.months_crossed, date_ranges, "start date, end date"
    ) == [1, 11]


def test_time_literal_ignores_session_time_zone(spark):
    run_time = datetime(2025, 3, 9, 2, 30)
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert collect_rows(spark.range(1).select(dates.time_literal(run_time))) == [
            (run_time,)
        ]
