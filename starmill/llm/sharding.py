"""Sharding by Hilbert clustering on several metadata columns.

Each column is quantised by rank, and rows are sorted by their cell's Hilbert index and split into shards. A contiguous
range of the curve is compact in every dimension, so a filter on any of the columns can skip most files.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from starmill.functions.amounts import int_divide
from starmill.llm.hilbert import hilbert_index
from starmill.llm.runs import salt_skewed_keys, sort_into_runs
from starmill.llm.tasks import prepare_executors
from starmill.storage.scratch import checkpoint, checkpoint_and_measure

ADDED_COLUMNS = ("curve", "shard", "slot")


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    tiebreakers: Sequence[Column],
    row_size: Column | int = 1,
    bits: int = 8,
) -> DataFrame:
    """Sort all rows, including duplicates, by Hilbert index, adding it as `curve` with a 0-based `shard` and `slot`.

    Shard sizes differ by at most one row, so some are empty if there are fewer rows than shards. `dimensions` may have
    any sortable type; each is bucketed into 2 ** `bits` cells at its exact quantiles, nulls first. `tiebreakers` orders
    rows within a cell. Rows that still tie get slots in arbitrary order, and large groups are spread across tasks.
    Existing columns named like the added ones are replaced. `row_size` must not be null, and is only used to balance
    tasks and files where large rows cluster together.
    """
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    keyed_df = df.select(
        struct("*").alias("row"),
        lit(row_size).alias("size"),
        struct(
            *(tiebreaker.alias(f"tie_{i}") for i, tiebreaker in enumerate(tiebreakers))
        ).alias("ties"),
        *(
            struct(col(name).alias("value")).alias(axis)
            for name, axis in zip(dimensions, axes, strict=True)
        ),
    )
    keys_df, metrics = checkpoint_and_measure(keyed_df.drop("row"), rows=count("*"))
    row_count = max(metrics["rows"], 1)
    boundaries_df = _quantile_boundaries(keys_df, axes, row_count, 1 << bits)

    indexed_keys_df = checkpoint(
        _with_hilbert_index(keys_df, boundaries_df, axes, bits)
    )
    indexed_df = _with_hilbert_index(keyed_df, boundaries_df, axes, bits)
    order = ["curve", "ties"]
    load = col("size")
    indexed_df, indexed_keys_df = salt_skewed_keys(
        indexed_df, indexed_keys_df, order, load
    )
    sorted_df = sort_into_runs(
        indexed_df, indexed_keys_df, [*order, "copy"], lit(1), load
    )
    shard = int_divide(col("before") * num_shards, lit(row_count))
    slot = col("before") - int_divide(
        shard * row_count + num_shards - 1, lit(num_shards)
    )
    result_df = sorted_df.withColumn("row", col("row").dropFields(*ADDED_COLUMNS))
    return result_df.select(
        "row.*", "curve", shard.cast("int").alias("shard"), slot.alias("slot")
    )


@dataclass(frozen=True)
class ShardedTable:
    """A Parquet table partitioned by shard, with a manifest of per-file min/max statistics for each dimension."""

    spark: SparkSession
    folder: str

    def write(self, sharded_df: DataFrame, dimensions: Sequence[str]) -> None:
        """Write the output of `assign_shards`. Large shards span multiple files. The table must not already exist."""
        sharded_df.limit(0).write.parquet(f"{self.folder}/columns")
        sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(self._data)
        min_max_exprs = {
            name: struct(
                *(agg_func(dimension).alias(dimension) for dimension in dimensions)
            )
            for name, agg_func in (("lowest", F.min), ("highest", F.max))
        }
        written_df = self.read()
        file_groups = written_df.groupBy(
            written_df.metadataColumn("_metadata")["file_name"].alias("file"), "shard"
        )
        manifest_df = file_groups.agg(
            count("*").alias("rows"),
            *(expr.alias(name) for name, expr in min_max_exprs.items()),
        )
        manifest_df.write.parquet(f"{self.folder}/manifest")

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._read(self._data)

    def manifest(self) -> DataFrame:
        """Return one row per `file` with its `shard`, `rows` count, and each dimension's `lowest` and `highest` value."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def files_between(self, bounds: Mapping[str, tuple[Any, Any]]) -> list[str]:
        """List the files that may contain rows within the inclusive per-dimension `bounds`."""
        files_df = self.manifest()
        for name, (low, high) in bounds.items():
            files_df = files_df.filter(
                (col("highest")[name] >= low) & (col("lowest")[name] <= high)
            )
        return [
            f"{self._data}/shard={shard}/{file}"
            for shard, file in files_df.select("shard", "file").collect()
        ]

    def read_between(self, bounds: Mapping[str, tuple[Any, Any]]) -> DataFrame:
        """Read the rows within `bounds`, scanning only the files returned by `files_between`."""
        df = self._read(*self.files_between(bounds))
        for name, (low, high) in bounds.items():
            df = df.filter(col(name).between(low, high))
        return df

    @property
    def _data(self) -> str:
        return f"{self.folder}/data"

    @property
    def _columns(self) -> StructType:
        return self.spark.read.parquet(f"{self.folder}/columns").schema

    def _read(self, *paths: str) -> DataFrame:
        schema = self._columns
        return (
            self.spark.read.schema(schema)
            .option("basePath", self._data)
            .parquet(*paths)
            .to(schema)
        )


def _quantile_boundaries(
    keys_df: DataFrame, axes: Sequence[str], row_count: int, num_cells: int
) -> DataFrame:
    """Return a single row with the lower bound of every cell on each axis. All axes are ranked in one sort."""
    exploded_df = keys_df.select(
        explode(sequence(lit(0), lit(len(axes) - 1))).alias("number"), *axes
    )
    masked_axes = [
        when(col("number") == i, col(axis)).alias(axis) for i, axis in enumerate(axes)
    ]
    value_counts_df = checkpoint(exploded_df.groupBy("number", *masked_axes).count())
    ranked_df = sort_into_runs(
        value_counts_df, value_counts_df, ["number", *axes], col("count"), load=lit(1)
    )

    rank = col("before") - col("number").cast("long") * row_count
    cell_range = [
        int_divide(row_offset * num_cells + row_count - 1, lit(row_count))
        for row_offset in (rank, rank + col("count"))
    ]
    boundaries_df = ranked_df.select(
        *axes,
        explode(array_repeat(lit(0), (cell_range[1] - cell_range[0]).cast("int"))),
    )
    return checkpoint(
        boundaries_df.agg(
            struct(*(sort_array(collect_list(axis)).alias(axis) for axis in axes))
        )
    )


def _with_hilbert_index(
    df: DataFrame, boundaries_df: DataFrame, axes: Sequence[str], bits: int
) -> DataFrame:
    """Replace the axis columns with their Hilbert index, `curve`."""
    prepare_executors(df.sparkSession)

    @arrow_udf("long")
    def compute_hilbert_index(cells: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(np.asarray(cells.flatten()).reshape(-1, len(axes)), bits)
        )

    cells = array(
        *(_find_cell_index(col(axis), col("borders")[axis], bits) for axis in axes)
    )
    return (
        df.withColumn("borders", boundaries_df.scalar())
        .withColumn("curve", compute_hilbert_index(cells))
        .drop("borders", *axes)
    )


def _find_cell_index(value: Column, boundaries: Column, bits: int) -> Column:
    """Binary search for the last cell whose lower bound is at most `value`."""
    steps = array(*(lit(1 << bit) for bit in reversed(range(bits))))
    return aggregate(
        steps,
        lit(0),
        lambda cell, step: when(
            get(boundaries, cell + step) <= value, cell + step
        ).otherwise(cell),
    )
