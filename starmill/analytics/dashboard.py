"""Pre-aggregated and approximate metrics for dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    year,
)

from starmill.functions.dates import month_start
from starmill.functions.sketches import distinct_sketch
from starmill.operators.cube import exact_cube
from starmill.plans.layers import Source, open_layers
from starmill.plans.star import aggregate_orders

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def dashboard_aggregates(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of revenue, items, orders and buyers by year, category and country, including all subtotals.

    `rollup_level` is a bitmask of the rolled-up dimensions: 4 for year, 2 for category and 1 for country.
    """
    lines_df = open_layers(spark, source).gold.lines(
        "category", "country", "customer_key"
    )
    return exact_cube(
        lines_df.withColumn("order_year", year("order_date")),
        axes=("order_year", "category", "country"),
        level="rollup_level",
        sums={"total_revenue": "sales_amount", "total_items_sold": "quantity"},
        counts={"total_orders": "order_number", "total_customers": "customer_key"},
    )


def approx_orders_and_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly and all-time line counts and approximate distinct order and buyer counts by country.

    Order lines are scanned once. Monthly HyperLogLog sketches are merged into the all-time sketches, so a buyer
    active in several months is counted once.
    """
    lines_df = open_layers(spark, source).gold.lines("country", "customer_key")
    monthly_df = lines_df.groupBy(
        month_start("order_date").alias("month"), "country"
    ).agg(
        F.sum("line_count").alias("line_count"),
        distinct_sketch("order_number").alias("orders"),
        distinct_sketch("customer_key").alias("buyers"),
    )
    periods_df = monthly_df.withColumn("period", explode(lit(["month", "all"])))
    order_month = when(col("period") == "month", col("month")).alias("order_month")
    return periods_df.groupBy("period", order_month, "country").agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
    )


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the approximate median and upper quantiles of order value by year, which are robust to outliers."""
    orders_df = aggregate_orders(open_layers(spark, source).gold.lines()).filter(
        col("sales_amount").isNotNull()
    )
    quantiles = percentile_approx(
        "sales_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return orders_df.groupBy(year("order_date").alias("order_year")).agg(
        count("*").alias("order_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES))
    )
