"""Row-level lineage from bronze rows back to their source file lines.

Loads write lineage metadata to the same data files as the declared columns. The metadata is therefore overwritten
together with the rows, and can be read without the source files.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, isnotnull, lit, struct

from starmill.jobs.loads import refresh_bronze
from starmill.operators.frames import union_all
from starmill.operators.lookup import Lookup
from starmill.plans.cleaning import get_latest_customer_records
from starmill.plans.layers import DEFAULT_RUN_TIME
from starmill.schemas import CUSTOMERS, EXTRACTS, TEXT, Extract, schema
from starmill.sources.delivery import ORIGIN_SCHEMA, open_delivery
from starmill.storage.warehouse import Warehouse, given_or_scratch


def build_row_lineage(warehouse: Warehouse) -> DataFrame:
    """Return each bronze row's table, source location, values as a string, and whether it reaches silver.
    Rows imported from typed extracts have no lineage metadata and are excluded."""
    return union_all(_build_table_lineage(warehouse, extract) for extract in EXTRACTS)


def bronze_row_lineage(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Overwrite the bronze tables from the delivery in a source folder, and return their row-level lineage."""
    with given_or_scratch(spark, warehouse) as warehouse:
        refresh_bronze(warehouse, open_delivery(spark, source), run_time)
        return build_row_lineage(warehouse)


def _build_table_lineage(warehouse: Warehouse, extract: Extract) -> DataFrame:
    bronze_table = replace(
        warehouse.bronze(extract), schema=schema(extract.columns, ORIGIN_SCHEMA)
    )
    df = bronze_table.read().dropna(subset="line_no")
    df = (
        _flag_retained_customers(df)
        if extract is CUSTOMERS
        else df.withColumn("kept", lit(True))
    )
    string_cols = (
        coalesce(col(name).cast(TEXT), lit("")) for name in extract.columns.names
    )
    return df.select(
        lit(extract.table).alias("table_name"),
        *ORIGIN_SCHEMA.names,
        concat_ws(",", *string_cols).alias("row_values"),
        isnotnull("kept").alias("reaches_silver"),
    )


def _flag_retained_customers(df: DataFrame) -> DataFrame:
    """Flag the row that deduplication retains per customer ID. For exact duplicates, flag the first source line."""
    distinct_df = df.groupBy(*CUSTOMERS.columns.names).agg(
        F.min(struct("folder", "line_no")).alias("origin")
    )
    retained_df = get_latest_customer_records(distinct_df).select(
        "origin.*", lit(True).alias("kept")
    )
    return Lookup(retained_df, "folder", "line_no").join(df)
