"""Bronze-to-silver cleaning for each raw table.

Only the customer table has rows dropped, and only customers and products need a shuffle. Columns outside the declared
schema, such as lineage metadata, pass through unchanged.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, trim

from starmill.functions import codes, text
from starmill.functions.amounts import repair_price, repair_sales
from starmill.functions.dates import null_future_date, parse_int_date, time_literal
from starmill.operators.latest import latest_per_key
from starmill.operators.validity import rebuild_validity
from starmill.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOAD_TIME_COLUMN,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Extract,
)

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_AMOUNTS = ("sls_sales", "sls_quantity", "sls_price")


def with_load_time(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add a load timestamp column set to `run_time`."""
    return df.withColumn(LOAD_TIME_COLUMN, time_literal(run_time))


def get_latest_customer_records(raw: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest raw record per customer id and any `extra_keys`. Records with a null id are dropped."""
    order_cols = [
        name for name in ("cst_create_date", "cst_key") if name not in extra_keys
    ]
    return latest_per_key(
        raw.filter(col("cst_id").isNotNull()), ["cst_id", *extra_keys], order_cols
    )


def clean_customer_values(df: DataFrame) -> DataFrame:
    """Trim names and decode marital status and gender."""
    rules = {
        "cst_firstname": trim("cst_firstname"),
        "cst_lastname": trim("cst_lastname"),
        "cst_material_status": codes.decode_marital_status(col("cst_material_status")),
        "cst_gndr": codes.decode_gender(col("cst_gndr")),
    }
    return df.withColumns(rules)


def clean_customers(raw: DataFrame, run_time: datetime) -> DataFrame:
    """Deduplicate to the latest record per customer id, and clean its values."""
    return with_load_time(
        clean_customer_values(get_latest_customer_records(raw)), run_time
    )


def clean_products(raw: DataFrame, run_time: datetime) -> DataFrame:
    """Split the product key, fill null costs, decode the product line and rebuild the source's unreliable end dates.

    Versions are grouped by the raw, unsplit key, so a product number under two categories has two histories.
    """
    versions_df = rebuild_validity(
        raw,
        key="prd_key",
        start="prd_start_dt",
        tie_breakers=["prd_id", "prd_nm", "prd_cost", "prd_line"],
        end="prd_end_dt",
    )
    rules = {
        "cat_id": text.category_id(col("prd_key")),
        "prd_key": text.product_number(col("prd_key")),
        "prd_cost": coalesce("prd_cost", lit(0)),
        "prd_line": codes.decode_product_line(col("prd_line")),
        "prd_start_dt": col("prd_start_dt").cast("date"),
    }
    extra_cols = [name for name in raw.columns if name not in PRODUCTS.columns.names]
    return with_load_time(
        versions_df.withColumns(rules).select(
            *PRODUCTS.clean_columns.names, *extra_cols
        ),
        run_time,
    )


def clean_sales(raw: DataFrame, run_time: datetime) -> DataFrame:
    """Parse integer-encoded dates, and repair sales amounts and prices. Both repairs use the raw values."""
    amounts = [col(name) for name in SALES_AMOUNTS]
    rules = {
        **{name: parse_int_date(col(name)) for name in SALES_DATES},
        "sls_sales": repair_sales(*amounts),
        "sls_price": repair_price(*amounts),
    }
    return with_load_time(raw.withColumns(rules), run_time)


def clean_demographics(raw: DataFrame, run_time: datetime) -> DataFrame:
    """Strip the prefix from ids, null out birthdates after the run date and standardise gender."""
    rules = {
        "cid": text.strip_prefix(col("cid")),
        "bdate": null_future_date(col("bdate"), run_time.date()),
        "gen": codes.normalize_gender(col("gen")),
    }
    return with_load_time(raw.withColumns(rules), run_time)


def clean_locations(raw: DataFrame, run_time: datetime) -> DataFrame:
    """Remove the dashes from ids and standardise countries."""
    rules = {
        "cid": text.strip_separator(col("cid")),
        "cntry": codes.normalize_country(col("cntry")),
    }
    return with_load_time(raw.withColumns(rules), run_time)


def clean_categories(raw: DataFrame, run_time: datetime) -> DataFrame:
    """Remove stray whitespace from the maintenance flag."""
    return with_load_time(
        raw.withColumn("maintenance", text.scrub_whitespace(col("maintenance"))),
        run_time,
    )


CLEANERS: dict[Extract, Callable[[DataFrame, datetime], DataFrame]] = {
    CUSTOMERS: clean_customers,
    PRODUCTS: clean_products,
    SALES: clean_sales,
    DEMOGRAPHICS: clean_demographics,
    LOCATIONS: clean_locations,
    CATEGORIES: clean_categories,
}
