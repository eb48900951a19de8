"""Validity ranges for versioned (SCD Type 2) rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, date_sub, lead, spark_partition_id, struct, when

SLICES_PER_DAY = 256


def rebuild_validity(
    df: DataFrame, key: str, start: str, tie_breakers: Sequence[str], end: str
) -> DataFrame:
    """Set `end` to the day before the key's next version starts, or to null if there is no next start.

    Versions are ordered by `start`, then by `tie_breakers`, nulls first. A single window per key would sort a hot
    key in one task, so two windows are used. The first partitions each key's versions into slices by start date and
    input partition; if a version has a successor in its slice, the next start is on the same day. Only the last
    version of each slice is sorted across the whole key in the second window, so the number of distinct dates bounds
    the size of that partition.
    """
    order_cols = [start, *tie_breakers]
    sliced_df = df.withColumns(
        {
            "_day": col(start).cast("date"),
            "_slice": spark_partition_id() % SLICES_PER_DAY,
        }
    )
    slice_window = Window.partitionBy(key, "_day", "_slice").orderBy(*order_cols)
    flagged_df = sliced_df.withColumn(
        "_settled", lead("_slice").over(slice_window).isNotNull()
    )

    has_next_in_slice = col("_settled")
    key_window = Window.partitionBy(
        key, when(has_next_in_slice, struct("_day", "_slice"))
    ).orderBy(*order_cols)
    next_start = when(has_next_in_slice, col("_day")).otherwise(
        lead("_day").over(key_window)
    )
    return flagged_df.withColumn(end, date_sub(next_start, 1)).drop(
        "_day", "_slice", "_settled"
    )
