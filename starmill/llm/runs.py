"""Global sort with running totals, range-partitioned to balance the load across tasks."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from starmill.llm.tasks import long_array
from starmill.operators.numbering import RANGES_PER_PARTITION, RangePartitioner
from starmill.session import shuffle_partitions
from starmill.storage.scratch import checkpoint, checkpoint_and_measure


def sort_into_runs(
    df: DataFrame,
    keys_df: DataFrame,
    order: Sequence[str],
    weight: Column,
    load: Column | None = None,
) -> DataFrame:
    """Sort by the `order` columns, adding `before` (the total `weight` of all preceding rows) and `run`.

    Runs are contiguous key ranges of roughly equal `load` (by default `weight`), one per partition. `keys_df` is a
    materialised projection of `df` that only needs the columns used by `order`, `weight` and `load`. Range bounds are
    computed from it, and only the per-range totals (at most 65,536) are collected. `df` is read and shuffled once.
    Rows with the same sort key share a run; see `salt_skewed_keys`.
    """
    spark = df.sparkSession
    num_runs = shuffle_partitions(spark)
    load = weight if load is None else load
    # Sample range bounds in proportion to load, so that ranges of high-load rows contain fewer rows.
    partitioner = RangePartitioner("{bounds}", order, num_runs, known_rows=1)
    load_per_range = (keys_df.agg(F.sum(load)).first()[0] or 0) // partitioner.count + 1
    bounds_df = keys_df.filter(pmod(xxhash64(*order), lit(load_per_range)) < load)

    def assign_ranges(input_df: DataFrame) -> DataFrame:
        return spark.sql(partitioner.assign("{rows}"), rows=input_df, bounds=bounds_df)

    totals_df = (
        assign_ranges(keys_df).groupBy("row_range").agg(F.sum(weight), F.sum(load))
    )
    range_totals = np.zeros((2, partitioner.count + 1), np.int64)
    for row_range, *totals in totals_df.collect():
        range_totals[:, row_range + 1] = totals
    range_offsets, cumulative_loads = range_totals.cumsum(axis=1)
    run_by_range = cumulative_loads[:-1] // (cumulative_loads[-1] // num_runs + 1)
    run_offsets = range_offsets[np.searchsorted(run_by_range, np.arange(num_runs))]

    assigned_df = (
        assign_ranges(df)
        .withColumn("run", long_array(run_by_range)[col("row_range")].cast("int"))
        .drop("row_range")
    )
    running_window = (
        Window.partitionBy("run")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_weight = (
        long_array(run_offsets)[col("run")]
        + F.sum(weight).over(running_window)
        - weight
    )
    return assigned_df.repartitionById(num_runs, "run").withColumn(
        "before", preceding_weight
    )


def salt_skewed_keys(
    df: DataFrame, keys_df: DataFrame, order: Sequence[str], load: Column
) -> list[DataFrame]:
    """Return `df` and `keys_df` with a salt column, `copy`, that extends the sort key so skewed keys can span runs.

    A key in `order` is skewed if it has multiple rows totalling over a sixteenth of a run's `load`, which bounds the
    number of skewed keys. Their rows get unique salts, checkpointed to be stable across task retries. Others get 0.
    """
    key_hash = xxhash64(*order)
    num_ranges = shuffle_partitions(df.sparkSession) * RANGES_PER_PARTITION
    key_stats_df = keys_df.groupBy(key_hash.alias("crowd")).agg(
        count("*").alias("rows"), F.sum(load).alias("load")
    )
    is_skewed = (col("rows") > 1) & (
        col("load") > keys_df.agg(F.sum(load)).scalar() / num_ranges
    )
    skewed_keys_df, metrics = checkpoint_and_measure(
        key_stats_df.filter(is_skewed).select("crowd"), crowds=count("*")
    )
    zero_salt_dfs = [
        input_df.withColumn("copy", lit(0).cast("long")) for input_df in (df, keys_df)
    ]
    if not metrics["crowds"]:
        return zero_salt_dfs

    def join_skewed_keys(input_df: DataFrame, how: str) -> DataFrame:
        return input_df.join(broadcast(skewed_keys_df), key_hash == col("crowd"), how)

    salted_df = checkpoint(
        join_skewed_keys(df, "left_semi").withColumn(
            "copy", monotonically_increasing_id()
        )
    )
    return [
        join_skewed_keys(input_df, "left_anti").union(
            salted_df.select(input_df.columns)
        )
        for input_df in zero_salt_dfs
    ]
