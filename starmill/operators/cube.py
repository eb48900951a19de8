"""Cube aggregation with exact distinct counts that avoids expanding the input for every grouping set.

Spark's built-in cube replicates each row per grouping set and distinct count, 24 times for three dimensions and two
counts. Here, rows are pre-aggregated to one per distinct value and cell. For each grouping set, the first occurrence
of a value in each group is then flagged. Unlike distinct counts, these flags are additive, so the final cube runs
over one row per cell.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lag,
    lit,
    row_number,
    when,
    xxhash64,
)

Axes = tuple[str, str, str]
GROUPING_LEVELS = range(8)


def exact_cube(
    df: DataFrame,
    axes: Axes,
    level: str,
    sums: Mapping[str, str],
    counts: Mapping[str, str],
) -> DataFrame:
    """Aggregate by every subset of three `axes`. Column `level` is the grouping ID (bits 4, 2, 1 mark rolled-up axes).

    `sums` maps output names to columns to sum, and `counts` to columns whose distinct non-null values are counted.
    """
    distinct_columns = list(counts.values())
    column_index = col("_turn")
    preaggregated = (
        df.withColumn("_turn", explode(lit(list(range(len(distinct_columns))))))
        .groupBy(
            *axes,
            *(
                when(column_index == index, col(name)).alias(name)
                for index, name in enumerate(distinct_columns)
            ),
        )
        .agg(
            *(
                F.sum(when(column_index == 0, col(column))).alias(name)
                for name, column in sums.items()
            )
        )
    )
    flags = {
        f"_first_{grouping_id}": flag
        for grouping_id, flag in _first_occurrence_flags(distinct_columns, axes).items()
    }
    flagged = preaggregated.withColumn(
        "_hash", xxhash64(*distinct_columns)
    ).withColumns(flags)
    cell_totals = flagged.groupBy(*axes).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(
            count(when(col(f"_first_{grouping_id}"), col(column))).alias(
                f"{name}_{grouping_id}"
            )
            for name, column in counts.items()
            for grouping_id in GROUPING_LEVELS
        ),
    )
    current_grouping_id = F.grouping_id().cast("int")
    cube = cell_totals.cube(*axes).agg(
        current_grouping_id.alias(level),
        *(F.sum(name).alias(name) for name in sums),
        *(
            array(*(F.sum(f"{name}_{grouping_id}") for grouping_id in GROUPING_LEVELS))[
                current_grouping_id
            ].alias(name)
            for name in counts
        ),
    )
    return cube.select(level, *axes, *sums, *counts)


def _first_occurrence_flags(
    distinct_columns: list[str], axes: Axes
) -> dict[int, Column]:
    """Map each grouping ID to a flag marking the first occurrence of each distinct value in its group.

    Every subset of three axes is a prefix of one of their rotations, so three sorts cover all grouping sets. A window
    partition holds at most one row per output cell, regardless of skew. Using the value's hash as the leading key
    speeds up the sorts.
    """
    flags = {0: lit(True)}
    for shift in range(3):
        rotated_axes = axes[shift:] + axes[:shift]
        window = Window.partitionBy("_hash", *distinct_columns).orderBy(*rotated_axes)
        grouping_id = GROUPING_LEVELS[-1]
        is_first = row_number().over(window) == 1
        flags.setdefault(grouping_id, is_first)
        for axis in rotated_axes[:2]:
            grouping_id -= 4 >> axes.index(axis)
            is_first = is_first | ~lag(axis).over(window).eqNullSafe(col(axis))
            flags[grouping_id] = is_first
    return flags
