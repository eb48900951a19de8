"""Full loads: source files to bronze, bronze to silver, and both in sequence.

Each table is overwritten atomically. After a failure, every table remains readable with either its old or new data,
and rerunning the load gives the same result as an uninterrupted run.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from starmill.jobs.publish import publish_views
from starmill.jobs.steps import LoadRun, StagedWrite, load_layer
from starmill.operators.frames import create_small_df, union_all
from starmill.plans.cleaning import CLEANERS, with_load_time
from starmill.plans.layers import DEFAULT_RUN_TIME, Layers, Source, open_layers
from starmill.schemas import EXTRACTS, SALES, Extract
from starmill.sources.delivery import Delivery, open_delivery
from starmill.sources.parsing import (
    LOADED,
    REJECTED,
    REJECTS_SCHEMA,
    is_header,
    parse_lines,
    stage_by_outcome,
)
from starmill.sources.tables import read_extract
from starmill.storage.warehouse import (
    BRONZE,
    CONTROL_NAMESPACE,
    SILVER,
    Table,
    Warehouse,
    given_or_scratch,
)


def quarantine_table(warehouse: Warehouse, extract: Extract) -> Table:
    """Return the table of lines rejected by the latest load of an extract."""
    return warehouse.table(
        CONTROL_NAMESPACE, f"{extract.table}_rejected", REJECTS_SCHEMA
    )


def stage_raw_table(
    warehouse: Warehouse, run_time: datetime, extract: Extract, lines: DataFrame
) -> StagedWrite:
    """Stage new data for a bronze table and its quarantine table, parsing each line once."""
    table = warehouse.bronze(extract)
    parsed_df = with_load_time(
        parse_lines(lines.filter(~is_header()), extract.columns), run_time
    )
    observation = Observation()
    count_exprs = (
        count_if(col("outcome") == outcome).alias(outcome)
        for outcome in (LOADED, REJECTED)
    )
    segments = stage_by_outcome(parsed_df.observe(observation, *count_exprs), table)
    counts = observation.get
    return StagedWrite(
        commits=[
            (quarantine_table(warehouse, extract), segments[REJECTED]),
            (table, segments[LOADED]),
        ],
        rows_read=counts[LOADED] + counts[REJECTED],
        rows_written=counts[LOADED],
        rows_rejected=counts[REJECTED],
    )


def stage_rows(table: Table, source: DataFrame, output_df: DataFrame) -> StagedWrite:
    """Stage `output_df`, derived from `source`, as the table's new data and record both row counts."""
    observation = Observation()
    segments = table.stage(output_df.observe(observation, count("*").alias("rows")))
    # Observing the source too would double-count rows whenever a lost shuffle output is recomputed.
    return StagedWrite(
        commits=[(table, segments)],
        rows_read=source.count(),
        rows_written=observation.get["rows"],
    )


def refresh_bronze(
    warehouse: Warehouse, delivery: Delivery, run_time: datetime
) -> LoadRun:
    """Overwrite the six bronze tables from a delivery."""
    return load_layer(
        warehouse,
        BRONZE,
        run_time,
        delivery.lines_of,
        partial(stage_raw_table, warehouse, run_time),
    )


def import_extracts(warehouse: Warehouse, folder: str, run_time: datetime) -> LoadRun:
    """Overwrite the six bronze tables with the typed extracts in a folder, leaving their values unchanged."""

    def stage_extract(extract: Extract, extract_df: DataFrame) -> StagedWrite:
        return stage_rows(
            warehouse.bronze(extract), extract_df, with_load_time(extract_df, run_time)
        )

    return load_layer(
        warehouse,
        BRONZE,
        run_time,
        partial(read_extract, warehouse.spark, folder),
        stage_extract,
    )


def refresh_silver(warehouse: Warehouse, layers: Layers) -> LoadRun:
    """Overwrite the six silver tables from the bronze tables of `layers`, using its run time as the load timestamp."""

    def clean_and_stage(extract: Extract, bronze_df: DataFrame) -> StagedWrite:
        return stage_rows(
            warehouse.silver(extract),
            bronze_df,
            CLEANERS[extract](bronze_df, layers.run_time),
        )

    return load_layer(
        warehouse, SILVER, layers.run_time, layers.bronze, clean_and_stage
    )


def load_bronze(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Overwrite the bronze tables from the delivery in a source folder, and return one log row per table."""
    with given_or_scratch(spark, warehouse) as warehouse:
        log_df = refresh_bronze(warehouse, open_delivery(spark, source), run_time).log
    rows_loaded = col("rows_written").alias("rows_loaded")
    return log_df.select(
        "step", "table_name", "status", rows_loaded, "rows_rejected", "seconds"
    )


def bronze_sales_rows(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite only the bronze sales table from a source folder, and return its rows as stored."""
    with given_or_scratch(spark, warehouse) as warehouse:
        stage_raw_table(
            warehouse,
            DEFAULT_RUN_TIME,
            SALES,
            open_delivery(spark, source).lines_of(SALES),
        ).commit()
        return warehouse.bronze(SALES).read()


def bronze_rejected_lines(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate a delivery without loading it. Store and return the invalid lines with their rejection reasons."""
    delivery = open_delivery(spark, source)
    rejects_per_extract = [
        parse_lines(lines, extract.columns)
        .filter(col("outcome") == REJECTED)
        .select(*REJECTS_SCHEMA.names)
        for extract in EXTRACTS
        if (lines := delivery.lines_named(extract.file_name)) is not None
    ]
    rejected_df = union_all(
        [*rejects_per_extract, create_small_df(spark, [], REJECTS_SCHEMA)]
    )
    with given_or_scratch(spark, warehouse) as warehouse:
        table = warehouse.table(
            CONTROL_NAMESPACE, "validation_quarantine", REJECTS_SCHEMA
        )
        table.replace(rejected_df)
        return table.read()


def load_silver(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Overwrite the silver tables from the bronze tables of `source`, and return one log row per table."""
    with given_or_scratch(spark, warehouse) as warehouse:
        log_df = refresh_silver(warehouse, open_layers(spark, source, run_time)).log
    return log_df.select(
        "step", "table_name", "status", "rows_read", "rows_written", "seconds"
    )


def refresh_warehouse(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Refresh all three layers from a source folder, and return sales totals by category and country.

    Raises LoadFailed, without starting the next layer, if a table cannot be loaded.
    """
    with given_or_scratch(spark, warehouse) as warehouse:
        refresh_bronze(
            warehouse, open_delivery(spark, source), run_time
        ).raise_on_failure()
        refresh_silver(warehouse, warehouse.layers(run_time)).raise_on_failure()
        publish_views(warehouse)
        totals_df = warehouse.layers(run_time).gold.totals("category", "country")
    return totals_df.withColumnsRenamed(
        {"quantity": "total_items_sold", "sales_amount": "total_revenue"}
    )
