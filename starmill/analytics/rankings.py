"""Top-N and bottom-N rankings of products and customers.

Null totals sort lowest. Products and customers with no sales are excluded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, desc, isnull, xxhash64

from starmill.analytics.breakdowns import CUSTOMER_COLUMNS, revenue_by_customer
from starmill.operators.lookup import Lookup
from starmill.operators.ordering import filter_top_ranks
from starmill.plans.dimensions import DIM_CUSTOMER
from starmill.plans.layers import Source, open_layers
from starmill.storage.scratch import checkpoint


def _revenue_by_product_name(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue by product name, combining products that share a name."""
    totals_df = open_layers(spark, source).gold.totals("product_name")
    return totals_df.select("product_name", col("sales_amount").alias("total_revenue"))


def top_products(spark: SparkSession, source: Source, count: int = 5) -> DataFrame:
    """Return the products with the highest revenue, breaking ties by ascending name."""
    return (
        _revenue_by_product_name(spark, source)
        .orderBy(desc("total_revenue"), "product_name")
        .limit(count)
    )


def bottom_products(spark: SparkSession, source: Source, count: int = 5) -> DataFrame:
    """Return the products with the lowest revenue, breaking ties by ascending name."""
    return (
        _revenue_by_product_name(spark, source)
        .orderBy("total_revenue", "product_name")
        .limit(count)
    )


def top_products_ranked(
    spark: SparkSession, source: Source, ranks: int = 5
) -> DataFrame:
    """Return the top-ranked products by revenue. Ties share a rank, so the row count may exceed `ranks`."""
    return filter_top_ranks(
        _revenue_by_product_name(spark, source),
        "total_revenue",
        ranks,
        "revenue_rank",
        descending=True,
    )


def bottom_products_ranked(
    spark: SparkSession, source: Source, ranks: int = 5
) -> DataFrame:
    """Return the bottom-ranked products by revenue. Ties share a rank, so the row count may exceed `ranks`."""
    return filter_top_ranks(
        _revenue_by_product_name(spark, source), "total_revenue", ranks, "revenue_rank"
    )


def top_customers(spark: SparkSession, source: Source, count: int = 10) -> DataFrame:
    """Return the customers with the highest revenue, breaking ties by ascending key."""
    return revenue_by_customer(spark, source).limit(count)


def customers_fewest_orders(
    spark: SparkSession, source: Source, count: int = 3
) -> DataFrame:
    """Return the customers with the fewest distinct orders, breaking ties by ascending key.

    Orders are counted per customer id before joining keys and names. Order lines with unmatched ids form a single
    group, in which each order is counted once even if it has several unmatched ids.
    """
    gold = open_layers(spark, source).gold
    order_count = count_distinct("order_number").alias("total_orders")
    counts_df = gold.sales.groupBy("customer_id").agg(order_count)
    buyers_df = checkpoint(
        counts_df.join(
            gold.matches(DIM_CUSTOMER, *CUSTOMER_COLUMNS), "customer_id", "left"
        )
    )

    # Null-safe join keys: the hash of a single 64-bit id is unique, and is non-null even for a null id.
    join_keys = [
        xxhash64("customer_id").alias("id_hash"),
        isnull("customer_id").alias("no_id"),
    ]
    unmatched_ids = Lookup(
        buyers_df.filter(isnull("customer_key")).select(*join_keys, *CUSTOMER_COLUMNS),
        "id_hash",
        "no_id",
    )
    unmatched_df = (
        unmatched_ids.join(gold.sales.select("order_number", *join_keys), "inner")
        .groupBy(*CUSTOMER_COLUMNS)
        .agg(order_count)
    )
    matched_df = buyers_df.dropna(subset="customer_key").select(*unmatched_df.columns)
    return (
        matched_df.union(unmatched_df)
        .orderBy("total_orders", "customer_key")
        .limit(count)
    )
