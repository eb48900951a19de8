"""Readers for typed extracts. Each table is stored as `<table>.parquet`, either a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from starmill.schemas import CUSTOMERS, PRODUCTS, SALES, Extract

# Tables of incremental changes that the CRM sends between full extracts.
DELTA_TABLES = {
    CUSTOMERS: "crm_cust_delta",
    PRODUCTS: "crm_prd_delta",
    SALES: "crm_sales_delta",
}


def table_file_name(table: str) -> str:
    """Return the Parquet file or directory name for `table`."""
    return f"{table}.parquet"


def read_table(
    spark: SparkSession, folder: str, table: str, table_schema: StructType
) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(table_schema).parquet(f"{folder}/{table_file_name(table)}")


def read_extract(spark: SparkSession, folder: str, extract: Extract) -> DataFrame:
    """Read a full extract."""
    return read_table(spark, folder, extract.table, extract.columns)


def read_delta(spark: SparkSession, folder: str, extract: Extract) -> DataFrame:
    """Read the incremental changes sent after a full CRM extract."""
    return read_table(spark, folder, DELTA_TABLES[extract], extract.columns)


def stream_table(
    reader: DataStreamReader, folder: str, table: str, table_schema: StructType
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    # The braces turn the path into a glob. Without one, the file source accepts a directory but not a single file.
    return reader.schema(table_schema).parquet(f"{folder}/{{{table_file_name(table)}}}")
