"""Parse raw lines against their declared schema and record a rejection reason for malformed lines.

Source fields are unquoted, so lines are split on every comma. Spark's CSV reader is too permissive for quarantining
bad records: it drops blank lines, accepts padded numbers and loosely formatted dates, and does not report which
column is invalid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    get,
    lit,
    regexp_replace,
    size,
    split,
    when,
)
from pyspark.sql.types import DataType, StructType

from starmill.schemas import BIGINT, DATE, INT, TEXT, TIMESTAMP, schema
from starmill.sources.delivery import LINES_SCHEMA
from starmill.storage.dataset import Dataset

HEADER = "header"
LOADED = "loaded"
REJECTED = "rejected"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"
REJECTS_SCHEMA = schema(LINES_SCHEMA, reason=TEXT, column_name=TEXT)

# Required format for each type. The subsequent cast validates numeric ranges and calendar dates.
INTEGER_PATTERN = "-?[0-9]+"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + "( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
TYPE_PATTERNS = {
    INT: INTEGER_PATTERN,
    BIGINT: INTEGER_PATTERN,
    DATE: DATE_PATTERN,
    TIMESTAMP: TIMESTAMP_PATTERN,
}


def is_header() -> Column:
    """Flag the first line of each file as its header, regardless of content."""
    return F.col("line_no") == 1


def parse_lines(lines_df: DataFrame, columns: StructType) -> DataFrame:
    """Parse numbered lines into typed `columns`, adding `outcome` and, for malformed lines, `reason` and `column_name`.

    A single trailing carriage return is stripped, and empty fields become null.
    """
    fields = split(regexp_replace("line_text", r"\r\z", ""), ",")
    # Use a generator to stop the optimizer from repeating the split in every filter that reads a field.
    split_df = lines_df.select("*", explode(array(fields)).alias("_fields"))

    raw_values = {col.name: get("_fields", index) for index, col in enumerate(columns)}
    typed_df = split_df.withColumns(
        {col.name: _parse_field(raw_values[col.name], col.dataType) for col in columns}
    )

    columns_to_check = [col.name for col in columns if col.dataType in TYPE_PATTERNS]
    invalid_columns = (
        when((raw_values[name] != "") & F.col(name).isNull(), name)
        for name in columns_to_check
    )
    count_matches = size("_fields") == len(columns)
    return (
        typed_df.withColumn(
            "column_name",
            when(count_matches, coalesce(*invalid_columns, lit(None).cast(TEXT))),
        )
        .withColumn(
            "reason",
            when(~count_matches, FIELD_COUNT).when(
                F.col("column_name").isNotNull(), BAD_VALUE
            ),
        )
        .withColumn(
            "outcome",
            when(is_header(), HEADER)
            .when(F.col("reason").isNull(), LOADED)
            .otherwise(REJECTED),
        )
        .drop("_fields")
    )


def stage_by_outcome(parsed_df: DataFrame, table: Dataset) -> dict[str, list[str]]:
    """Stage parsed lines in a single pass and return the segment paths for each outcome.

    The files contain the columns of both `table` and the quarantine table, so each table can commit its segments and
    read them with its own schema.
    """
    quarantine_fields = StructType(
        [col for col in REJECTS_SCHEMA if col.name not in table.schema.names]
    )
    staging_dataset = Dataset(
        table.spark, table.folder, schema(table.schema, quarantine_fields)
    )
    output_df = parsed_df.withColumn(
        "line_text", when(F.col("outcome") != LOADED, F.col("line_text"))
    )
    segments = staging_dataset.stage(output_df, split_by=F.col("outcome"))
    return {
        outcome: [path for path in segments if path.endswith(outcome)]
        for outcome in (HEADER, LOADED, REJECTED)
    }


def _parse_field(raw_value: Column, data_type: DataType) -> Column:
    if data_type == TEXT:
        return when(raw_value != "", raw_value)
    return when(
        raw_value.rlike(rf"\A{TYPE_PATTERNS[data_type]}\z"),
        raw_value.try_cast(data_type),
    )
