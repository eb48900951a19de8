"""Product analytics: lifecycle, market basket analysis and margins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from starmill.functions.amounts import sum_or_zero
from starmill.functions.dates import month_start
from starmill.operators.as_of import as_of_join
from starmill.operators.cooccurrence import frequent_pairs
from starmill.plans.layers import Source, open_layers
from starmill.schemas import PRODUCTS, SALES


def product_lifecycle(spark: SparkSession, source: Source) -> DataFrame:
    """Return version count, launch date, first and last sale, and peak month (earliest on ties) per product number."""
    layers = open_layers(spark, source)
    launches_df = (
        layers.silver(PRODUCTS)
        .filter(col("prd_key").isNotNull())
        .groupBy(col("prd_key").alias("product_number"))
        .agg(
            count("*").alias("version_count"),
            F.min("prd_start_dt").alias("launch_date"),
        )
    )
    monthly_df = layers.gold.sales.groupBy(
        "product_number", month_start("order_date").alias("month")
    ).agg(
        sum_or_zero("sales_amount").alias("revenue"),
        F.min("order_date").alias("first_sale"),
        F.max("order_date").alias("last_sale"),
    )
    peak_sort_key = when(col("month").isNotNull(), struct(-col("revenue"), "month"))
    sales_df = monthly_df.groupBy("product_number").agg(
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
        count("month").alias("active_months"),
        F.min(peak_sort_key)["month"].alias("peak_month"),
        F.sum("revenue").alias("total_revenue"),
    )
    return launches_df.join(sales_df, "product_number", "left").fillna(
        {"active_months": 0, "total_revenue": 0}
    )


def products_bought_together(
    spark: SparkSession, source: Source, min_orders: int = 2
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders, with their `lift` (observed / expected)."""
    lines_df = (
        open_layers(spark, source).bronze(SALES).select("sls_ord_num", "sls_prd_key")
    )
    pairs_df = frequent_pairs(lines_df.toDF("basket", "item"), min_orders)
    return pairs_df.toDF("product_a", "product_b", "orders_together", "lift")


def margin_at_order_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order line with the product cost as of its order date and the resulting margin."""
    silver = open_layers(spark, source).silver
    lines_df = silver(SALES).select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity"
    )
    versions_df = silver(PRODUCTS).select(
        col("prd_key").alias("sls_prd_key"), "prd_start_dt", "prd_id", "prd_cost"
    )
    joined_df = as_of_join(
        lines_df,
        versions_df,
        "sls_prd_key",
        "sls_order_dt",
        "prd_start_dt",
        ["prd_id", "prd_cost"],
    )
    margin = col("sls_sales") - col("sls_quantity").cast("bigint") * col("prd_cost")
    return joined_df.drop("prd_start_dt").withColumn("margin", margin)
