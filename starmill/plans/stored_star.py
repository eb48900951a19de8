"""A star schema backed by a snapshot, so that reports do not recompute its joins."""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from starmill.operators.frames import deduplicate_with_counts
from starmill.operators.lookup import Lookup, join_lookups
from starmill.plans.dimensions import DIM_CUSTOMER, DIM_PRODUCT, Dimension
from starmill.plans.star import (
    FACT_NAME,
    FACT_SCHEMA,
    StarSchema,
    join_order,
    measure_sums,
)
from starmill.schemas import BIGINT, Layer

STAR_SCHEMAS = {
    DIM_CUSTOMER.name: DIM_CUSTOMER.schema,
    DIM_PRODUCT.name: DIM_PRODUCT.schema,
    FACT_NAME: FACT_SCHEMA,
}

# These columns are not in the stored fact table, so a report that requests one falls back to the silver order lines.
UNSTORED_COLUMNS = {
    DIM_CUSTOMER.natural_key,
    DIM_CUSTOMER.key_count,
    DIM_PRODUCT.natural_key,
    DIM_PRODUCT.key_count,
}


class StoredStarSchema(StarSchema):
    """A star schema whose dimensions and sales fact, built from the same silver tables, are loaded by `read_table`.

    The stored fact already includes surrogate keys and join fan-out, so a dimension is joined only for its
    attributes, and a plain total needs no join.
    """

    def __init__(self, silver: Layer, read_table: Callable[[str], DataFrame]):
        super().__init__(silver)
        self._stored = cache(read_table)

    def keyed(self, dimension: Dimension, *columns: str) -> DataFrame:
        """Return the given columns of the stored dimension."""
        return self._stored(dimension.name).select(*columns)

    def lines(self, *columns: str) -> DataFrame:
        """Return the stored fact with the given dimension columns."""
        if UNSTORED_COLUMNS.intersection(columns):
            return super().lines(*columns)
        lookups = [
            Lookup(attributes_df, dimension.surrogate_key)
            for dimension in (DIM_PRODUCT, DIM_CUSTOMER)
            if (attributes_df := self._described(dimension, columns)) is not None
        ]
        return join_lookups(
            self._stored(FACT_NAME).withColumn("line_count", lit(1).cast(BIGINT)),
            lookups,
        )

    def measures(self, **group_exprs: Column) -> DataFrame:
        """Return the stored fact with the line-level `group_exprs` added as columns."""
        return self.lines().withColumns(group_exprs)

    def totals(self, *columns: str, **group_exprs: Column) -> DataFrame:
        """Sum the stored fact's measures, pre-aggregating by surrogate key before joining the last dimension."""
        if UNSTORED_COLUMNS.intersection(columns):
            return super().totals(*columns, **group_exprs)
        first_dim, last_dim = join_order(columns)
        lines_df = self.lines(*first_dim.own(columns)).withColumns(group_exprs)
        key_totals_df = lines_df.groupBy(
            last_dim.surrogate_key, *first_dim.own(columns), *group_exprs
        ).agg(*measure_sums())
        if (attributes_df := self._described(last_dim, columns)) is not None:
            key_totals_df = key_totals_df.join(
                attributes_df, last_dim.surrogate_key, "left"
            )
        return key_totals_df.groupBy(*columns, *group_exprs).agg(*measure_sums())

    def _rows(self, dimension: Dimension, attributes: Sequence[str]) -> DataFrame:
        return deduplicate_with_counts(self._stored(dimension.name), attributes)

    def _described(
        self, dimension: Dimension, columns: Sequence[str]
    ) -> DataFrame | None:
        """Return the dimension's surrogate key and its attributes in `columns`, or None if none are requested."""
        attributes = [name for name in columns if name in dimension.attributes]
        return (
            self.keyed(dimension, dimension.surrogate_key, *attributes)
            if attributes
            else None
        )
