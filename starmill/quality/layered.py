"""Helpers for reporting findings in both the bronze and silver layers."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from starmill.operators.frames import prepend_labels, union_all
from starmill.plans.layers import Layers
from starmill.schemas import Extract, Layer


def union_layers(bronze_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Union the bronze and silver findings, labelled by a `layer` column."""
    return prepend_labels(bronze_df, layer="bronze").unionByName(
        prepend_labels(silver_df, layer="silver")
    )


def run_on_both_layers(
    layers: Layers, query: Callable[[Layer], DataFrame]
) -> DataFrame:
    """Run `query` on the bronze and silver layers and union the results."""
    return union_layers(query(layers.bronze), query(layers.silver))


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    keep: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Count each value in each of `columns` in a single pass, optionally filtered by the `keep` predicate."""
    values_df = df.select(*columns).unpivot([], list(columns), "column_name", "value")
    if keep is not None:
        values_df = values_df.filter(keep(col("value")))
    return values_df.groupBy("column_name", "value").agg(count("*").alias("row_count"))


def layered_value_counts(
    layers: Layers,
    columns_by_extract: Mapping[Extract, Sequence[str]],
    keep: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Compute `value_counts` for multiple tables in both layers."""
    return run_on_both_layers(
        layers,
        lambda layer: union_all(
            prepend_labels(
                value_counts(layer(extract), columns, keep), table_name=extract.table
            )
            for extract, columns in columns_by_extract.items()
        ),
    )
