"""Summary metrics: date ranges and overall business totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from starmill.functions.amounts import int_mean, sum_or_zero
from starmill.functions.dates import date_literal, years_crossed
from starmill.operators.frames import COPIES, union_all
from starmill.plans.dimensions import DIM_CUSTOMER, DIM_PRODUCT
from starmill.plans.layers import Source, open_layers


def order_date_range(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first and last order dates and their difference in calendar years."""
    first_date = F.min("order_date")
    last_date = F.max("order_date")
    return open_layers(spark, source).gold.sales.agg(
        first_date.alias("first_order_date"),
        last_date.alias("last_order_date"),
        years_crossed(first_date, last_date).alias("years_of_sales"),
    )


def customer_age_range(spark: SparkSession, source: Source) -> DataFrame:
    """Return the birthdates of the oldest and youngest customers and their ages at the end of the run year."""
    layers = open_layers(spark, source)
    run_date = date_literal(layers.run_time.date())
    min_birthdate = F.min("birthdate")
    max_birthdate = F.max("birthdate")
    return layers.gold.members(DIM_CUSTOMER, "birthdate").agg(
        min_birthdate.alias("oldest_customer"),
        years_crossed(min_birthdate, run_date).alias("oldest_age"),
        max_birthdate.alias("youngest_customer"),
        years_crossed(max_birthdate, run_date).alias("youngest_age"),
    )


def _line_totals(spark: SparkSession, source: Source) -> DataFrame:
    return (
        open_layers(spark, source)
        .gold.measures(price=col("price"))
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            F.sum("quantity").alias("total_items_sold"),
            int_mean("price", weight="line_count").alias("average_price"),
        )
    )


def total_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return total revenue from the sales fact table."""
    return (
        open_layers(spark, source)
        .gold.measures()
        .agg(F.sum("sales_amount").alias("total_sales"))
    )


def total_items_sold(spark: SparkSession, source: Source) -> DataFrame:
    """Return total quantity sold from the sales fact table."""
    return (
        open_layers(spark, source)
        .gold.measures()
        .agg(F.sum("quantity").alias("total_items_sold"))
    )


def average_price(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean price across fact rows in whole units, not weighted by quantity."""
    return _line_totals(spark, source).select("average_price")


def total_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct orders."""
    return open_layers(spark, source).gold.sales.agg(
        count_distinct("order_number").alias("total_orders")
    )


def total_products(spark: SparkSession, source: Source) -> DataFrame:
    """Count the keys in the product dimension."""
    return (
        open_layers(spark, source)
        .gold.members(DIM_PRODUCT)
        .agg(sum_or_zero(COPIES).alias("total_products"))
    )


def total_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Count the keys in the customer dimension, including customers with no orders."""
    return (
        open_layers(spark, source)
        .gold.members(DIM_CUSTOMER)
        .agg(sum_or_zero(COPIES).alias("total_customers"))
    )


def measures_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return the six summary measures, one per row, with display names such as 'Total Sales'."""
    layers = open_layers(spark, source)
    measure_dfs = (
        measure(spark, layers)
        for measure in (_line_totals, total_orders, total_products, total_customers)
    )
    renamed_dfs = (
        df.toDF(*(name.replace("_", " ").title() for name in df.columns))
        for df in measure_dfs
    )
    return union_all(
        df.unpivot([], None, "measure_name", "measure_value") for df in renamed_dfs
    )
