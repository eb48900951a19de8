"""Maintain customer history as a Type 2 slowly changing dimension (SCD2) for point-in-time queries.

A backdated record can turn a later record that was originally a no-op into a new version. The deduplicated record
for each customer and day is therefore stored too, and a merge rebuilds all versions of the affected customers.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, date_sub, lag, lead, row_number, struct

from starmill.operators.lookup import Lookup
from starmill.plans.cleaning import clean_customer_values, get_latest_customer_records
from starmill.plans.layers import DEFAULT_RUN_TIME, open_layers
from starmill.schemas import BIGINT, CUSTOMERS, DATE, TEXT, schema
from starmill.sources.tables import read_delta
from starmill.storage.scratch import checkpoint
from starmill.storage.warehouse import (
    CONTROL_NAMESPACE,
    STABLE,
    Table,
    Warehouse,
    given_or_scratch,
)

TRACKED_COLUMNS = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_material_status",
    "cst_gndr",
)
VERSIONS_SCHEMA = schema(
    cst_id=BIGINT,
    version_no=BIGINT,
    **dict.fromkeys(TRACKED_COLUMNS, TEXT),
    valid_from=DATE,
    valid_to=DATE,
)


def customer_versions(warehouse: Warehouse) -> Table:
    """Return the SCD2 table of customer versions."""
    return warehouse.table(STABLE, "dim_customer_versions", VERSIONS_SCHEMA)


def deduplicate_daily_records(raw_df: DataFrame) -> DataFrame:
    """Return one cleaned record per customer ID and date, treating null dates as equal."""
    return clean_customer_values(get_latest_customer_records(raw_df, "cst_create_date"))


def build_scd2_versions(daily_df: DataFrame) -> DataFrame:
    """Build a version for each customer's first record and each change. One row per day bounds the window size."""
    customer_window = Window.partitionBy("cst_id").orderBy("cst_create_date")
    attributes = struct(*TRACKED_COLUMNS)
    changes_df = daily_df.withColumn(
        "changed", ~attributes.eqNullSafe(lag(attributes).over(customer_window))
    ).filter("changed")
    return changes_df.select(
        "cst_id",
        row_number().over(customer_window).alias("version_no"),
        *TRACKED_COLUMNS,
        col("cst_create_date").alias("valid_from"),
        date_sub(lead("cst_create_date").over(customer_window), 1).alias("valid_to"),
    )


def upsert_history(
    daily_table: Table, versions_table: Table, delta_df: DataFrame
) -> None:
    """Upsert the delta into the daily records by customer ID and date, and rebuild the affected customers' versions."""
    incoming_df = deduplicate_daily_records(delta_df)
    affected_ids = Lookup(incoming_df.select("cst_id").distinct(), "cst_id")
    merge_key = struct("cst_id", "cst_create_date").alias("day")
    retained_df = (
        affected_ids.join(daily_table.read(), "left_semi")
        .select("*", merge_key)
        .join(incoming_df.select(merge_key), "day", "left_anti")
    )
    merged_df = checkpoint(retained_df.drop("day").unionByName(incoming_df))
    versions_table.upsert(build_scd2_versions(merged_df), col("cst_id"), affected_ids)
    daily_table.upsert(merged_df, col("cst_id"), affected_ids)


def dim_customer_versions(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Merge the customer delta into the stored customer history, and return all versions.

    If no history exists, it is initialized from the full extract. The merge is idempotent and safe to retry.
    """
    with given_or_scratch(spark, warehouse) as warehouse:
        daily_table = warehouse.table(
            CONTROL_NAMESPACE, "customer_days", CUSTOMERS.columns
        )
        versions_table = customer_versions(warehouse)
        daily_table.fill_once(
            lambda: deduplicate_daily_records(
                open_layers(spark, source, run_time).bronze(CUSTOMERS)
            )
        )
        versions_table.fill_once(lambda: build_scd2_versions(daily_table.read()))
        upsert_history(
            daily_table, versions_table, read_delta(spark, source, CUSTOMERS)
        )
    return versions_table.read()
