"""Small synthetic test tables with ties, duplicates, nulls, hot keys and malformed text."""

import random
from datetime import date, datetime

from starmill.schemas import EXTRACTS

NAMES = [
    None,
    "",
    " ",
    "Ada",
    " Ada",
    "Ada ",
    "ada",
    "\tBo",
    "Bo ",
    'C"y, D',
    "é\\",
    "名",
    "\U0001f3d5",
    "～",
]
CODES = [None, "", "M", "m", " F ", "f", "S", " s", "R ", "t", "Male", "M\r", "X"]
COUNTRIES = [
    None,
    "",
    " \r",
    "de",
    "U S A",
    "united kingdom",
    "UNITED STATES",
    "New Zealand",
    "Reunited",
    "n/a",
]
DAYS = [None, date(2020, 1, 1), date(2020, 1, 1), date(2021, 6, 30), date(2024, 2, 29)]
CUSTOMER_IDS = [None, -3, 2**40, *range(1, 40), *[7] * 15]
CUSTOMER_NUMBERS = [None, "", " ", "k1", " K1", *(f"K{n}" for n in range(45))]
PRODUCT_NUMBERS = [f"P-{n}" for n in range(12)]
START_TIMES = [
    None,
    datetime(2019, 1, 1),
    datetime(2019, 1, 1, 8, 30),
    datetime(2021, 3, 1),
    datetime(2021, 3, 2),
    datetime(2023, 12, 31, 23, 59, 59),
]
BAD_DATES = [
    None,
    0,
    -20200101,
    2020011,
    202001011,
    20230229,
    20231301,
    20230100,
    20500101,
    20500102,
    20640229,
]
AMOUNTS = [None, 0, -7, 1, 2, 3, 10, 10, 20, 25, 4000]


def generate_edge_case_tables(seed):
    """Generate edge-case rows for every table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def generate_with_duplicates(make_row, count):
        rows = [make_row() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 8)

    def make_customer(ids=CUSTOMER_IDS):
        return (
            pick(ids),
            pick(CUSTOMER_NUMBERS),
            pick(NAMES),
            pick(NAMES),
            pick(CODES),
            pick(CODES),
            pick(DAYS),
        )

    def make_product_version():
        key = pick(["AA-BB-", "AA-BB-", "AA_BB+", "CC-DD-", "ZZ-ZZ-"]) + pick(
            PRODUCT_NUMBERS
        )
        key = pick([key] * 12 + [None, "AA", "AA-BB-P-0", "AA-BB-UNSOLD"])
        name = pick([*NAMES, "NULL", "two\r\nlines", "#1"])
        return (
            pick([None, *range(60)]),
            key,
            name,
            pick(AMOUNTS),
            pick(CODES),
            pick(START_TIMES),
            pick(START_TIMES),
        )

    def make_date_int():
        valid_date = (
            rng.randint(2021, 2024) * 10_000
            + pick([1, 2, 3, 12]) * 100
            + pick([1, 2, 28])
        )
        return pick(BAD_DATES) if rng.random() < 0.15 else valid_date

    def make_sales_line(order_ids=range(150)):
        order_number = pick(
            [None, "SO1", "so1", *(f"SO{pick(order_ids)}" for _ in range(12))]
        )
        product_number = pick(
            [None, "", "p-1", " P-1", "GONE", *PRODUCT_NUMBERS, *["P-0"] * 6]
        )
        customer_id = pick([*CUSTOMER_IDS[:35], *[7] * 10, 998, 999])
        return (
            order_number,
            product_number,
            customer_id,
            *(make_date_int() for _ in range(3)),
            *rng.choices(AMOUNTS, k=3),
        )

    def make_erp_id(prefixes):
        customer_number = pick(CUSTOMER_NUMBERS)
        return None if customer_number is None else pick(prefixes) + customer_number

    def make_erp_customer():
        birthdates = [
            None,
            date(1, 1, 1),
            date(1923, 12, 31),
            date(1924, 1, 1),
            date(2025, 1, 1),
            date(2025, 1, 2),
        ]
        return (
            make_erp_id(["", "NAS", "nas", "NASNAS"]),
            pick(birthdates),
            pick([*CODES, " fe male\t", "MALE\n", "F "]),
        )

    def make_location():
        return make_erp_id(["", "-", "--"]), pick(COUNTRIES)

    tables = {
        "crm_cust_info": generate_with_duplicates(make_customer, 90),
        "crm_prd_info": generate_with_duplicates(make_product_version, 80),
        "crm_sales_details": [
            *generate_with_duplicates(make_sales_line, 400),
            ("SO2", "GONE", 998, 20240229, 0, 0, -(2**31), -1, -(2**31)),
        ],
        "erp_cust_az12": generate_with_duplicates(make_erp_customer, 50),
        "erp_loc_a101": generate_with_duplicates(make_location, 40),
        "erp_px_cat_giv2": [
            ("AA_BB", "Tents", " Domes", "Yes\r"),
            ("CC_DD", "Stoves", None, " N o"),
            ("CC_DD", "stoves", "Gas ", None),
            ("CC_DD", "stoves", "Gas ", None),
            ("EE_FF", None, "", "\t"),
            (None, "Lost", "Lost", "No"),
        ],
        "crm_cust_delta": generate_with_duplicates(
            lambda: make_customer([None, -9, *range(30, 50)]), 30
        ),
        "crm_prd_delta": generate_with_duplicates(make_product_version, 12),
        "crm_sales_delta": generate_with_duplicates(
            lambda: make_sales_line(range(140, 170)), 40
        ),
    }
    tables["crm_cust_delta"] += tables["crm_cust_info"][:15]
    return {**tables, "source_file_lines": _build_delivery_lines(tables, rng)}


def _build_delivery_lines(tables, rng):
    """Render the six extracts as CSV lines across two folders, with some malformed lines and an unrelated file."""
    lines = [
        ("a", "notes.txt", 1, "hello"),
        ("a", "Cust_Info.csv", 1, ""),
        ("only header", "LOC_A101.csv", 1, "cid,cntry"),
    ]
    for extract in EXTRACTS:
        for offset, (folder, line_ending) in enumerate(
            [("a", ""), ("b/c+d 100%", "\r")]
        ):
            csv_lines = [",".join(extract.columns.names)]
            for row in tables[extract.table][offset::2]:
                text = ",".join(
                    "" if value is None else str(value) for value in row
                ).replace("\n", "")
                csv_lines.append(
                    rng.choice(
                        [text] * 25
                        + ["", text[:-2], f"{text},", f" {text}", csv_lines[0]]
                    )
                )
            lines += [
                (folder, extract.file_name, line_no, text + line_ending)
                for line_no, text in enumerate(csv_lines, 1)
            ]
    return lines
