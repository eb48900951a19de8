"""Set up a warehouse from typed extracts and list the tables, views and columns in its catalog."""

from collections.abc import Iterator
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmill.jobs.history import customer_versions
from starmill.jobs.loads import import_extracts, quarantine_table, refresh_silver
from starmill.jobs.merges import stable_keys
from starmill.jobs.publish import declare_warehouse, publish_mart_views, publish_views
from starmill.jobs.restatement import monthly_revenue
from starmill.jobs.stable_star import DIMENSIONS, stable_dimension, stable_fact
from starmill.jobs.steps import load_log
from starmill.jobs.trusted import sales_quarantine, trusted_sales
from starmill.operators.frames import create_small_df
from starmill.plans.layers import DEFAULT_RUN_TIME
from starmill.plans.stored_star import STAR_SCHEMAS
from starmill.schemas import BIGINT, BOOLEAN, EXTRACTS, INT, TEXT, schema
from starmill.session import run_in_parallel
from starmill.storage.warehouse import LAYERS, Warehouse, given_or_scratch

TABLES_SCHEMA = schema(layer=TEXT, table_name=TEXT, kind=TEXT, row_count=BIGINT)
COLUMNS_SCHEMA = schema(
    layer=TEXT,
    table_name=TEXT,
    column_name=TEXT,
    ordinal_position=INT,
    data_type=TEXT,
    is_nullable=BOOLEAN,
)


def attach_warehouse(warehouse: Warehouse) -> None:
    """Register a warehouse's layers, marts and any existing optional tables in the session catalog."""
    declare_warehouse(warehouse)
    publish_mart_views(warehouse)
    optional_tables = [
        *(
            get_table(warehouse)
            for get_table in (load_log, stable_fact, customer_versions, monthly_revenue)
        ),
        *(get_table(warehouse) for get_table in (trusted_sales, sales_quarantine)),
        *(
            get_table(warehouse, dimension)
            for get_table in (stable_keys, stable_dimension)
            for dimension in DIMENSIONS
        ),
        *(quarantine_table(warehouse, extract) for extract in EXTRACTS),
        *(warehouse.snapshot(view) for view in STAR_SCHEMAS),
    ]
    for table in optional_tables:
        if table.exists():
            table.register()


def list_tables(warehouse: Warehouse) -> DataFrame:
    """List the tables and views registered in the three layers, with their row counts."""

    def describe_table(layer: str, table: str, kind: str) -> dict[str, str | int]:
        row_count = warehouse.spark.table(warehouse.name(layer, table)).count()
        return {
            "layer": layer,
            "table_name": table,
            "kind": kind,
            "row_count": row_count,
        }

    tables = run_in_parallel(
        warehouse.spark,
        (partial(describe_table, *entry) for entry in _catalog_entries(warehouse)),
    )
    return create_small_df(warehouse.spark, tables, TABLES_SCHEMA)


def list_columns(warehouse: Warehouse, table_name: str | None = None) -> DataFrame:
    """List the columns of the tables and views in all three layers, optionally filtered by `table_name`."""
    columns = [
        {
            "layer": layer,
            "table_name": table,
            "column_name": field.name,
            "ordinal_position": position,
            "data_type": field.dataType.simpleString(),
            "is_nullable": field.nullable,
        }
        for layer, table, _ in _catalog_entries(warehouse)
        if table_name in (None, table)
        for position, field in enumerate(
            warehouse.spark.table(warehouse.name(layer, table)).schema, 1
        )
    ]
    return create_small_df(warehouse.spark, columns, COLUMNS_SCHEMA)


def publish_warehouse(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Build all three layers from a folder of typed extracts, and list the tables and views."""
    with given_or_scratch(spark, warehouse) as warehouse:
        import_extracts(warehouse, source, run_time).raise_on_failure()
        refresh_silver(warehouse, warehouse.layers(run_time)).raise_on_failure()
        publish_views(warehouse)
        return list_tables(warehouse)


def catalog_columns(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Import a folder of typed extracts, register the layers, and list the columns of every table and view."""
    with given_or_scratch(spark, warehouse) as warehouse:
        import_extracts(warehouse, source, run_time).raise_on_failure()
        declare_warehouse(warehouse)
        return list_columns(warehouse)


def _catalog_entries(warehouse: Warehouse) -> Iterator[tuple[str, str, str]]:
    for layer in LAYERS:
        for entry in warehouse.spark.catalog.listTables(warehouse.namespaces[layer]):
            if not entry.isTemporary:
                yield layer, entry.name, (
                    "view" if entry.tableType == "VIEW" else "table"
                )
