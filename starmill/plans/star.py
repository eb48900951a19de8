"""The star schema, computed on demand for only the columns that each report needs.

A report that groups by category needs no surrogate keys, and only needs the few customers that are duplicated in
the dimension. Reports therefore request attributes, which are joined by natural key, rather than building the
full fact table and joining it back to the dimensions. The results are the same.
"""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from starmill.operators.frames import COPIES, deduplicate_with_counts
from starmill.operators.lookup import Lookup, join_lookups
from starmill.operators.salting import KeySample
from starmill.plans.dimensions import DIM_CUSTOMER, DIM_PRODUCT, Dimension
from starmill.schemas import BIGINT, DATE, INT, SALES, TEXT, Layer, schema
from starmill.session import run_in_parallel
from starmill.storage.scratch import checkpoint

# Maps silver sales columns to their star schema names.
SALES_COLUMN_MAP = {
    "sls_ord_num": "order_number",
    "sls_prd_key": "product_number",
    "sls_cust_id": "customer_id",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "shipping_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
    "sls_price": "price",
}

FACT_NAME = "fact_sales"
FACT_SCHEMA = schema(
    order_number=TEXT,
    product_key=BIGINT,
    customer_key=BIGINT,
    order_date=DATE,
    shipping_date=DATE,
    due_date=DATE,
    sales_amount=BIGINT,
    quantity=INT,
    price=BIGINT,
)

MEASURES = ("line_count", "quantity", "sales_amount")


def to_order_lines(sales_df: DataFrame) -> DataFrame:
    """Rename the sales columns to their star schema names and add a `line_count` of 1."""
    return sales_df.selectExpr(
        *(f"{column} AS {alias}" for column, alias in SALES_COLUMN_MAP.items()),
        "1L AS line_count",
    )


def sample_dimension_keys(lines_df: DataFrame) -> KeySample:
    """Return one sample of order lines, shared by both dimension joins for hot key detection."""
    return KeySample(lines_df, DIM_PRODUCT.natural_key, DIM_CUSTOMER.natural_key)


def measure_sums() -> list[Column]:
    """Return a sum expression for each measure, aliased to the measure's name."""
    return [F.sum(name).alias(name) for name in MEASURES]


def weigh(joined: DataFrame) -> DataFrame:
    """Multiply each line's measures by its number of matching dimension rows. Unmatched lines count once."""
    if COPIES not in joined.columns:
        return joined
    weight = coalesce(COPIES, lit(1))
    return joined.withColumns({name: col(name) * weight for name in MEASURES}).drop(
        COPIES
    )


def aggregate_orders(lines_df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate lines by order number: earliest order date, latest shipping and due dates, measures and `extra_aggs`."""
    valid_df = lines_df.filter(col("order_number").isNotNull())
    return valid_df.groupBy("order_number").agg(
        F.min("order_date").alias("order_date"),
        F.max("shipping_date").alias("shipping_date"),
        F.max("due_date").alias("due_date"),
        *measure_sums(),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def preaggregate_lines(
    lines_df: DataFrame, fanout_lookups: Sequence[Lookup], *columns: str
) -> DataFrame:
    """Pre-aggregate lines before weighting them by duplicate-key lookups, when only measures and `columns` are needed.

    Few keys are duplicated, so if a join would shuffle, the lines of all other keys are first combined map-side.
    """
    if all(lookup.broadcast for lookup in fanout_lookups):
        return lines_df
    for lookup in fanout_lookups:
        lines_df = lookup.blank_misses(lines_df)
    join_keys = [key for lookup in fanout_lookups for key in lookup.keys]
    return checkpoint(lines_df.groupBy(*join_keys, *columns).agg(*measure_sums()))


def join_order(columns: Sequence[str]) -> tuple[Dimension, Dimension]:
    """Return the dimension to join before aggregating lines by `columns`, and the one to join after."""
    return (
        (DIM_CUSTOMER, DIM_PRODUCT)
        if DIM_PRODUCT.own(columns)
        else (DIM_PRODUCT, DIM_CUSTOMER)
    )


class StarSchema:
    """Dimensions and facts derived from one set of silver tables."""

    def __init__(self, silver: Layer):
        self._silver = silver

    @cached_property
    def sales(self) -> DataFrame:
        """The order lines before any dimension is joined.

        Dimension joins can only duplicate lines, so min, max and distinct counts can be computed without them.
        """
        return to_order_lines(self._silver(SALES))

    def members(self, dimension: Dimension, *attributes: str) -> DataFrame:
        """Return the distinct combinations of `attributes`, with each one's dimension row count in `copies`."""
        return deduplicate_with_counts(self._rows(dimension, attributes), attributes)

    def keyed(self, dimension: Dimension, *columns: str) -> DataFrame:
        """Return the given dimension columns, with one row per surrogate key."""
        numbering = dimension.numbering(columns)
        return numbering.apply(self._rows(dimension, numbering.columns)).select(
            *columns
        )

    def matches(self, dimension: Dimension, *columns: str) -> DataFrame:
        """Return a lookup table of `columns` by natural key, plus `copies` unless the surrogate key is requested.

        With no columns, only duplicate keys are returned, since a line counts once whether it has one match or none.
        """
        if dimension.surrogate_key in columns:
            return self.keyed(dimension, dimension.natural_key, *columns)
        attributes = [name for name in columns if name != dimension.key_count]
        dim_df = self._rows(dimension, [dimension.natural_key, *attributes])
        if dimension.key_count in columns:
            return dim_df.withColumn(dimension.key_count, col(COPIES))
        return dim_df if columns else dim_df.filter(col(COPIES) > 1)

    def lines(self, *columns: str) -> DataFrame:
        """Return the sales fact with the given dimension columns, which are null for unmatched lines.

        Rows produced by join fan-out that are identical on `columns` stay collapsed into one: `line_count` is the
        number of fact rows it represents, and `quantity` and `sales_amount` are their totals. Requesting both
        surrogate keys gives exactly one row per fact row. `product_number` and `customer_id` come from the order
        line, whether or not it has a match.
        """
        return join_lookups(
            self.sales,
            self.lookups((DIM_PRODUCT, DIM_CUSTOMER), columns),
            after_each=weigh,
        )

    def measures(self, **group_exprs: Column) -> DataFrame:
        """Return rows whose measures sum to the fact totals when grouped by the line-level `group_exprs`."""
        fanout_lookups = self.lookups((DIM_PRODUCT, DIM_CUSTOMER), ())
        weighted_df = preaggregated_df = preaggregate_lines(
            self.sales.withColumns(group_exprs), fanout_lookups, *group_exprs
        )
        for lookup in fanout_lookups:
            weighted_df = weigh(lookup.join(weighted_df, origin=preaggregated_df))
        return weighted_df

    def lines_with(self, dimension: Dimension, *columns: str) -> DataFrame:
        """Join the order lines to a single dimension, with the same semantics as `lines`."""
        return weigh(self._lookup(dimension, columns).join(self.sales))

    def totals(self, *columns: str, **group_exprs: Column) -> DataFrame:
        """Sum the fact measures, grouped by dimension columns and line-level expressions.

        Lines are pre-aggregated by product, or by customer if only customer columns are requested, before that
        dimension is joined. This removes key skew from the join.
        """
        first_dim, last_dim = join_order(columns)
        first_lookup, last_lookup = self.lookups((first_dim, last_dim), columns)
        lines_df = self.sales.withColumns(group_exprs)
        if not first_dim.own(columns):
            lines_df = preaggregate_lines(
                lines_df, [first_lookup], last_dim.natural_key, *group_exprs
            )
        lines_df = weigh(first_lookup.join(lines_df))
        key_totals_df = lines_df.groupBy(
            last_dim.natural_key, *first_dim.own(columns), *group_exprs
        ).agg(*measure_sums())
        joined_df = weigh(last_lookup.join_totals(key_totals_df))
        return joined_df.groupBy(*columns, *group_exprs).agg(*measure_sums())

    def customer_orders(self) -> DataFrame:
        """Return orders that have a date and a customer, each assigned the minimum `customer_key` of its lines."""
        orders_df = aggregate_orders(
            self.lines("customer_key"), customer_key=F.min("customer_key")
        )
        return orders_df.dropna(subset=["customer_key", "order_date"])

    def lookups(
        self, dimensions: Sequence[Dimension], columns: Sequence[str]
    ) -> list[Lookup]:
        """Build one lookup per dimension in parallel, from its `matches` for the `columns` that belong to it."""
        return run_in_parallel(
            self.sales.sparkSession,
            (partial(self._lookup, dim, columns) for dim in dimensions),
        )

    def _rows(self, dimension: Dimension, attributes: Sequence[str]) -> DataFrame:
        return dimension.rows(self._silver, attributes)

    def _lookup(self, dimension: Dimension, columns: Sequence[str]) -> Lookup:
        return Lookup(
            self.matches(dimension, *dimension.own(columns)), dimension.natural_key
        )
