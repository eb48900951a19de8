"""The six silver tables. Their cleaning rules are defined in `starmill.plans.cleaning`."""

from pyspark.sql import DataFrame, SparkSession

from starmill.plans.layers import Source, open_layers
from starmill.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)


def silver_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest CRM record for each customer id, with names trimmed and codes expanded."""
    return open_layers(spark, source).silver(CUSTOMERS)


def silver_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return all product versions, with the composite key split and validity ranges recomputed."""
    return open_layers(spark, source).silver(PRODUCTS)


def silver_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return all order lines, with parsed dates and repaired amounts and prices."""
    return open_layers(spark, source).silver(SALES)


def silver_demographics(spark: SparkSession, source: Source) -> DataFrame:
    """Return ERP birthdates and genders, keyed by CRM customer number."""
    return open_layers(spark, source).silver(DEMOGRAPHICS)


def silver_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Return standardised ERP countries, keyed by CRM customer number."""
    return open_layers(spark, source).silver(LOCATIONS)


def silver_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ERP categories with a cleaned maintenance flag."""
    return open_layers(spark, source).silver(CATEGORIES)
