"""Small helpers for building DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

COPIES = "copies"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def prepend_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend a literal column for each label."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def deduplicate_with_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per distinct combination of `columns`, with its row count in `copies`.

    If the input already has a `copies` column, the existing counts are summed.
    """
    copies = F.sum(COPIES) if COPIES in df.columns else count("*")
    return df.groupBy(*columns).agg(copies.alias(COPIES))


def create_small_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few records, such as log entries, using Arrow to avoid Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )
