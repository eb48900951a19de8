"""Helpers for writing small test tables and comparing Spark results with DuckDB."""

import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from starmill.plain_sql import plain_sql
from starmill.schemas import EXTRACTS
from starmill.session import SINGLE_TASK_ROW_LIMIT_SETTING
from starmill.sources.delivery import LINES_SCHEMA, PACKED_TABLE
from starmill.sources.tables import DELTA_TABLES, table_file_name

# Force the large-table code paths on small inputs: no broadcast joins, and range-partitioned row numbering.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    SINGLE_TASK_ROW_LIMIT_SETTING: "0",
}
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

SCHEMAS = {
    **{extract.table: extract.columns for extract in EXTRACTS},
    **{table: extract.columns for extract, table in DELTA_TABLES.items()},
    PACKED_TABLE: LINES_SCHEMA,
}


def add_file(folder, table, rows):
    """Append row tuples to a table as a new Parquet file."""
    schema = to_arrow_schema(SCHEMAS[table])
    table_dir = Path(folder) / table_file_name(table)
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(folder, **rows):
    """Write every table as two files, empty unless rows are given, and return the folder."""
    for table in SCHEMAS:
        for offset in range(2):
            add_file(folder, table, rows.get(table, [])[offset::2])
    return str(folder)


def write_delivery(folder, lines):
    """Write (subfolder, file name, line number, text) tuples to text files and return the folder."""
    for subfolder, file_name, _, text in sorted(lines):
        path = Path(folder) / subfolder / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("ab") as file:
            file.write(f"{text}\n".encode())
    return str(folder)


def connect_duckdb(folder):
    """Return an in-process DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder) / table_file_name(table)
        connection.sql(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch(folder, sql):
    """Run a DuckDB query against the tables in the folder and return all rows."""
    return connect_duckdb(folder).sql(sql).fetchall()


def collect_rows(df):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def to_multiset(rows):
    """Convert rows to a multiset for order-independent comparison, rounding floats to 12 significant digits."""
    return Counter(
        tuple(f"{value:.12g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_matches_sql(df, folder, query_name):
    """Assert that the DataFrame's column names, types and rows match the named reference SQL query."""
    expected = connect_duckdb(folder).sql(plain_sql(query_name)).to_arrow_table()
    schema = to_arrow_schema(df.schema)
    assert list(zip(schema.names, schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert to_multiset(df.collect()) == to_multiset(
        record.values() for record in expected.to_pylist()
    )


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        partition_id
        for partition_id, *_ in df.select(spark_partition_id(), "*").collect()
    )
    return max(sizes.values()) / sizes.total()


def get_physical_plan(df):
    """Return the physical plan as text. After an action, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df):
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
