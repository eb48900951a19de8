"""Customer, product and sales breakdowns, sorted by measure in descending order. Nulls form their own group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from starmill.functions.amounts import int_mean
from starmill.operators.frames import COPIES
from starmill.plans.dimensions import DIM_CUSTOMER, DIM_PRODUCT
from starmill.plans.layers import Source, open_layers

CUSTOMER_COLUMNS = ("customer_key", "first_name", "last_name")


def _sort_by_measure_desc(
    rows: DataFrame, group_cols: tuple[str, ...], measure_col: str, name: str
) -> DataFrame:
    return rows.select(*group_cols, col(measure_col).alias(name)).orderBy(
        desc(name), *group_cols
    )


def customer_countries(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct customer countries, sorted."""
    return (
        open_layers(spark, source)
        .gold.members(DIM_CUSTOMER, "country")
        .select("country")
        .orderBy("country")
    )


def product_hierarchy(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct category, subcategory and name combinations of current products, sorted."""
    levels = ("category", "subcategory", "product_name")
    return (
        open_layers(spark, source)
        .gold.members(DIM_PRODUCT, *levels)
        .select(*levels)
        .orderBy(*levels)
    )


def customers_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Count customer keys by country."""
    counts_df = open_layers(spark, source).gold.members(DIM_CUSTOMER, "country")
    return _sort_by_measure_desc(counts_df, ("country",), COPIES, "total_customers")


def customers_by_gender(spark: SparkSession, source: Source) -> DataFrame:
    """Count customer keys by resolved gender."""
    counts_df = open_layers(spark, source).gold.members(DIM_CUSTOMER, "gender")
    return _sort_by_measure_desc(counts_df, ("gender",), COPIES, "total_customers")


def products_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Count product keys by category."""
    counts_df = open_layers(spark, source).gold.members(DIM_PRODUCT, "category")
    return _sort_by_measure_desc(counts_df, ("category",), COPIES, "total_products")


def average_cost_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean cost of current products by category, in whole units, aliased `average_price` for dashboards."""
    costs_df = open_layers(spark, source).gold.members(DIM_PRODUCT, "category", "cost")
    mean_costs_df = costs_df.groupBy("category").agg(
        int_mean("cost", weight=COPIES).alias("mean_cost")
    )
    return _sort_by_measure_desc(
        mean_costs_df, ("category",), "mean_cost", "average_price"
    )


def revenue_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue by category. Order lines with no matching product are grouped under null."""
    totals_df = open_layers(spark, source).gold.totals("category")
    return _sort_by_measure_desc(
        totals_df, ("category",), "sales_amount", "total_revenue"
    )


def revenue_by_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue for each customer with sales. Order lines with no matching customer are grouped under null."""
    totals_df = open_layers(spark, source).gold.totals(*CUSTOMER_COLUMNS)
    return _sort_by_measure_desc(
        totals_df, CUSTOMER_COLUMNS, "sales_amount", "total_revenue"
    )


def items_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return quantity sold by country. Order lines with no matching customer are grouped under null."""
    totals_df = open_layers(spark, source).gold.totals("country")
    return _sort_by_measure_desc(
        totals_df, ("country",), "quantity", "total_items_sold"
    )
