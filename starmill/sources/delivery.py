"""Read a delivery (the CSV files sent by the source systems) as numbered lines.

A source directory contains either the raw files, at any depth, or a single packed table of their lines.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    parse_url,
    regexp_extract,
    replace,
    substr,
    substring_index,
    url_decode,
)

from starmill.operators.lookup import Lookup
from starmill.schemas import BIGINT, EXTRACTS, TEXT, Extract, schema
from starmill.sources.tables import read_table, table_file_name
from starmill.storage.files import Folder

PACKED_TABLE = "source_file_lines"
ORIGIN_SCHEMA = schema(folder=TEXT, file_name=TEXT, line_no=BIGINT)
LINES_SCHEMA = schema(ORIGIN_SCHEMA, line_text=TEXT)
FILE_NAMES = tuple(extract.file_name for extract in EXTRACTS)


class MissingSource(FileNotFoundError):
    """Raised when a delivery has no file for an extract."""


@dataclass(frozen=True)
class Delivery:
    """Looks up source lines by file name across all directories. `lines_named` returns None if no file matches."""

    lines_named: Callable[[str], DataFrame | None]

    def lines_of(self, extract: Extract) -> DataFrame:
        """Return the lines of an extract, or raise MissingSource if it has no file."""
        if (lines_df := self.lines_named(extract.file_name)) is None:
            raise MissingSource(f"The delivery has no file named {extract.file_name}")
        return lines_df


def is_packed(spark: SparkSession, source: str) -> bool:
    """Return whether the source directory stores its files as a packed table of lines."""
    return Folder(spark, source).holds(table_file_name(PACKED_TABLE))


def open_delivery(spark: SparkSession, source: str) -> Delivery:
    """Open the delivery in `source` lazily. No files are listed or read until an extract's lines are requested."""
    get_packed_delivery = cache(
        lambda: delivery_from_lines(
            read_table(spark, source, PACKED_TABLE, LINES_SCHEMA)
        )
    )

    def read_file_lines(file_name: str) -> DataFrame | None:
        folder = Folder(spark, source)
        if not folder.holds("."):
            raise MissingSource(f"The folder {folder.path} does not exist")
        if is_packed(spark, source):
            return get_packed_delivery().lines_named(file_name)
        # Spark's recursive listing would skip directories whose names start with an underscore or a dot.
        patterns = folder.find(file_name)
        return read_lines(spark, patterns, source) if patterns else None

    return Delivery(read_file_lines)


def delivery_from_lines(lines_df: DataFrame) -> Delivery:
    """Build a Delivery from a DataFrame of numbered lines."""
    names_df = (
        lines_df.select("file_name")
        .filter(col("file_name").isin(*FILE_NAMES))
        .distinct()
    )
    return Delivery(
        {
            name: lines_df.filter(col("file_name") == name)
            for (name,) in names_df.collect()
        }.get
    )


def read_lines(spark: SparkSession, patterns: list[str], source: str) -> DataFrame:
    """Read matching files under `source` as numbered lines, while still splitting large files across tasks.

    A line number is the line's position in its input split plus the line count of the file's preceding splits. A first
    pass computes these counts and materializes only one row per split.
    """
    scan_df = spark.read.text(patterns, lineSep="\n").selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
        "value AS line_text",
    )
    indexed_df = _with_fixed_partitions(scan_df).withColumn(
        "position", monotonically_increasing_id()
    )

    root = urlsplit(Folder(spark, source).path, allow_fragments=False).path.rstrip("/")
    # File paths are URLs with literal plus signs, which must be escaped so they are not decoded as spaces.
    full_path = url_decode(
        replace(parse_url("path", lit("PATH")), lit("+"), lit("%2B"))
    )
    relative_path = substr(full_path, lit(len(root) + 2))
    cumulative_lines = F.sum("lines").over(Window.partitionBy("path").orderBy("split"))
    splits_df = (
        indexed_df.groupBy("path", "split")
        .agg(count("*").alias("lines"), F.min("position").alias("first_position"))
        .select(
            "path",
            "split",
            regexp_extract(relative_path, "^(.*)/", 1).alias("folder"),
            substring_index("path", "/", -1).alias("file_name"),
            (cumulative_lines - col("lines") - col("first_position") + 1).alias(
                "shift"
            ),
        )
    )
    lines_df = Lookup(splits_df, "path", "split").join(indexed_df)
    return lines_df.withColumn("line_no", col("position") + col("shift")).select(
        *LINES_SCHEMA.names
    )


def _with_fixed_partitions(scan_df: DataFrame) -> DataFrame:
    """Pin the scan's partitioning. Replanning could produce different input splits, e.g. after executor loss."""
    spark = scan_df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan_df._jdf.rdd(), scan_df._jdf.schema()),
        spark,
    )
