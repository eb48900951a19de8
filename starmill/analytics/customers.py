"""Customer lifetime analytics: segmentation, cohort retention and revenue concentration."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    try_divide,
    when,
)

from starmill.functions.amounts import sum_or_zero
from starmill.functions.dates import month_start, months_crossed
from starmill.operators.frames import deduplicate_with_counts
from starmill.operators.lookup import Lookup
from starmill.operators.numbering import RowNumbering
from starmill.operators.ordering import assign_quantile_buckets
from starmill.plans.dimensions import DIM_CUSTOMER, DIM_PRODUCT
from starmill.plans.layers import Source, open_layers


def customer_segments(
    spark: SparkSession, source: Source, min_months: int = 12, high_spend: int = 5000
) -> DataFrame:
    """Return each customer's order count, total spend, lifespan and segment.

    Buyers whose orders span fewer than `min_months` months are 'Short-term'. Other buyers are 'High value' if they
    spent more than `high_spend`, and 'Regular' otherwise.
    """
    gold = open_layers(spark, source).gold
    # All surrogate keys of a duplicated customer share the same order lines, so aggregate once per customer id.
    lines_df = gold.lines_with(DIM_PRODUCT)
    order_history_df = lines_df.groupBy("customer_id").agg(
        count_distinct("order_number").alias("total_orders"),
        F.sum("sales_amount").alias("total_spend"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    lifespan = months_crossed("first_order_date", "last_order_date")
    segment = (
        when(col("total_orders").isNull(), "No purchases")
        .when(lifespan.isNull() | (lifespan < min_months), "Short-term")
        .when(coalesce("total_spend", lit(0)) > high_spend, "High value")
        .otherwise("Regular")
    )
    customers_df = Lookup(order_history_df, "customer_id").join(
        gold.keyed(DIM_CUSTOMER, "customer_id", "customer_key")
    )
    segmented_df = customers_df.select(
        "*", lifespan.alias("lifespan_months"), segment.alias("segment")
    )
    return segmented_df.drop("customer_id").fillna(
        {"total_orders": 0, "total_spend": 0}
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly active customers and retention for each cohort, defined by month of first order."""
    gold = open_layers(spark, source).gold
    activity_df = (
        gold.sales.select("customer_id", month_start("order_date").alias("month"))
        .distinct()
        .dropna()
    )
    cohorts_df = activity_df.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    counts_df = (
        cohorts_df.join(gold.matches(DIM_CUSTOMER, "customer_keys"), "customer_id")
        .groupBy(
            "cohort_month",
            months_crossed("cohort_month", "month").alias("months_since"),
        )
        .agg(F.sum("customer_keys").alias("active_customers"))
    )
    with_size_df = counts_df.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return with_size_df.withColumn(
        "retention", col("active_customers") / col("cohort_size")
    )


def revenue_concentration(
    spark: SparkSession, source: Source, bands: int = 10
) -> DataFrame:
    """Return revenue and revenue share by buyer spend quantile. Band 1 contains the highest spenders."""
    gold = open_layers(spark, source).gold
    spend_df = (
        gold.lines_with(DIM_PRODUCT)
        .groupBy("customer_id")
        .agg(sum_or_zero("sales_amount").alias("spend"))
    )
    buyers_df = deduplicate_with_counts(
        spend_df.join(gold.matches(DIM_CUSTOMER, "customer_keys"), "customer_id"),
        ["spend"],
    )
    banded_df = assign_quantile_buckets(
        buyers_df,
        RowNumbering("band", ("spend",), order=("spend",), descending=True),
        bands,
    )
    totals_df = banded_df.groupBy((col("band") + 1).alias("band")).agg(
        count("*").alias("total_customers"), F.sum("spend").alias("total_revenue")
    )
    revenue_sum = F.sum("total_revenue")
    grand_total = revenue_sum.over(Window.partitionBy())
    return totals_df.select(
        "*",
        try_divide("total_revenue", grand_total).alias("revenue_share"),
        try_divide(revenue_sum.over(Window.orderBy("band")), grand_total).alias(
            "running_share"
        ),
    )
