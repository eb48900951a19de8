"""Sorting, ranking and quantile bucketing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, count, desc, spark_partition_id

from starmill.functions.amounts import int_divide
from starmill.operators.numbering import RowNumbering


def sort_skewed(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort ascending, nulls first. The input partition id breaks ties, so a hot sort key can span several tasks."""
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order, "_origin")
        .drop("_origin")
    )


def filter_top_ranks(
    df: DataFrame, sort_col: str, max_rank: int, rank_col: str, descending: bool = False
) -> DataFrame:
    """Rank rows by `sort_col` and keep those ranked up to `max_rank`, including ties. Nulls sort lowest.

    Any number of rows may tie, so ranks are computed on the distinct values. At most `max_rank` values qualify,
    and only those are broadcast and joined back to the rows.
    """
    order = desc("_value") if descending else asc("_value")
    top_values_df = (
        df.groupBy(col(sort_col).alias("_value")).count().orderBy(order).limit(max_rank)
    )
    rank = F.sum("count").over(Window.orderBy(order)) - col("count") + 1
    ranked_df = top_values_df.select("_value", rank.alias(rank_col)).filter(
        col(rank_col) <= max_rank
    )
    return df.join(broadcast(ranked_df), col(sort_col).eqNullSafe(col("_value"))).drop(
        "_value"
    )


def assign_quantile_buckets(
    df: DataFrame, numbering: RowNumbering, num_buckets: int
) -> DataFrame:
    """Split rows into equal-sized buckets in `numbering` order. Column `numbering.name` holds the 0-based bucket."""
    numbered_df = numbering.apply(df)
    bucket = int_divide(
        (col(numbering.name) - 1) * num_buckets, numbered_df.agg(count("*")).scalar()
    )
    return numbered_df.withColumn(numbering.name, bucket.cast("int"))
