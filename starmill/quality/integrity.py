"""Star schema integrity checks for duplicate dimension keys and orphan fact rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from starmill.plans.dimensions import DIM_CUSTOMER, DIM_PRODUCT, Dimension
from starmill.plans.layers import Source, open_layers
from starmill.plans.star import FACT_SCHEMA, StarSchema, weigh


def find_unmatched_lines(
    gold: StarSchema, missing: Dimension, other: Dimension, *columns: str
) -> DataFrame:
    """Return fact lines with no match in the `missing` dimension, joined to `columns` from the `other` dimension."""
    key_lookup, attribute_lookup = gold.lookups(
        (missing, other), [missing.key_count, *columns]
    )
    return weigh(
        attribute_lookup.join(
            key_lookup.join(gold.sales, "left_anti"), origin=gold.sales
        )
    )


def check_customer_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Find customers with multiple dimension rows caused by duplicate ERP rows, which inflates their sales."""
    return (
        open_layers(spark, source)
        .gold.matches(DIM_CUSTOMER)
        .toDF("cst_id", "row_count")
    )


def check_product_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Find product numbers with multiple dimension rows, caused by multiple or duplicate categories."""
    return (
        open_layers(spark, source)
        .gold.matches(DIM_PRODUCT)
        .toDF("prd_key", "row_count")
    )


def check_fact_integrity(spark: SparkSession, source: Source) -> DataFrame:
    """Find fact rows with no matching product, with their customer attributes appended."""
    return _find_orphan_facts(
        open_layers(spark, source).gold, missing=DIM_PRODUCT, shown=DIM_CUSTOMER
    )


def check_fact_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Find fact rows with no matching customer, with their product attributes appended."""
    return _find_orphan_facts(
        open_layers(spark, source).gold, missing=DIM_CUSTOMER, shown=DIM_PRODUCT
    )


def _find_orphan_facts(
    gold: StarSchema, missing: Dimension, shown: Dimension
) -> DataFrame:
    orphans_df = find_unmatched_lines(gold, missing, shown, *shown.columns)
    key_exprs = {
        missing.surrogate_key: lit(None).cast("bigint"),
        shown.natural_key: when(
            col(shown.surrogate_key).isNotNull(), col(shown.natural_key)
        ),
    }
    return orphans_df.withColumns(key_exprs).select(
        *FACT_SCHEMA.names, *shown.attributes
    )
