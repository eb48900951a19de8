"""Single-table data quality checks. Each returns its violations, so an empty result means the check passed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, inline, lit, struct, when

from starmill.functions.dates import to_int_date
from starmill.operators.frames import prepend_labels, union_all
from starmill.operators.lookup import Lookup
from starmill.operators.ordering import sort_skewed
from starmill.plans.cleaning import SALES_AMOUNTS, SALES_DATES
from starmill.plans.layers import Layers, Source, open_layers
from starmill.quality import rules
from starmill.quality.layered import (
    union_layers,
    run_on_both_layers,
    layered_value_counts,
    value_counts,
)
from starmill.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    PRODUCTS,
    SALES,
    TIMESTAMP,
    Layer,
)

PRIMARY_KEYS = {CUSTOMERS: "cst_id", PRODUCTS: "prd_id"}

TRIMMED_COLUMNS = {
    CUSTOMERS: ("cst_firstname", "cst_lastname", "cst_gndr"),
    PRODUCTS: ("prd_nm",),
    CATEGORIES: ("cat", "subcat", "maintenance"),
}


def find_key_violations(rows: DataFrame, key: str) -> DataFrame:
    """Return the null or duplicate values of `key`, with their row counts."""
    counts_df = rows.groupBy(col(key).alias("key_value")).agg(
        count("*").alias("row_count")
    )
    return counts_df.filter(col("key_value").isNull() | (col("row_count") > 1))


def check_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find null or duplicate customer and product ids."""

    def find_violations(layer: Layer) -> DataFrame:
        return union_all(
            prepend_labels(
                find_key_violations(layer(extract), key), table_name=extract.table
            )
            for extract, key in PRIMARY_KEYS.items()
        )

    return run_on_both_layers(open_layers(spark, source), find_violations)


def check_untrimmed(spark: SparkSession, source: Source) -> DataFrame:
    """Find names, codes and categories with leading or trailing spaces."""
    return layered_value_counts(
        open_layers(spark, source), TRIMMED_COLUMNS, keep=rules.is_untrimmed
    )


def check_null_or_negative(spark: SparkSession, source: Source) -> DataFrame:
    """Find product versions with a null or negative cost."""

    def find_violations(layer: Layer) -> DataFrame:
        costs_df = layer(PRODUCTS).select("prd_id", "prd_key", "prd_cost")
        return costs_df.filter(rules.is_null_or_negative(col("prd_cost")))

    return run_on_both_layers(open_layers(spark, source), find_violations)


def check_validity_order(spark: SparkSession, source: Source) -> DataFrame:
    """Find product versions that end before they start. In silver, these are versions superseded on their start date."""

    def find_violations(layer: Layer) -> DataFrame:
        start = col("prd_start_dt")
        end = col("prd_end_dt")
        invalid_df = layer(PRODUCTS).filter(end < start)
        return invalid_df.select(
            "prd_id", "prd_key", start.cast(TIMESTAMP), end.cast(TIMESTAMP)
        )

    return run_on_both_layers(open_layers(spark, source), find_violations)


def check_int_date(spark: SparkSession, source: Source) -> DataFrame:
    """Find bronze yyyyMMdd dates that are not positive, have the wrong length or are too far in the future."""
    counts_df = value_counts(
        open_layers(spark, source).bronze(SALES),
        SALES_DATES,
        keep=rules.is_bad_int_date,
    )
    return counts_df.withColumnRenamed("value", "raw_value")


def check_impossible_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Find invalid calendar dates in bronze, such as 20230230, that pass `check_int_date` but are nulled by cleaning."""
    counts_df = value_counts(
        open_layers(spark, source).bronze(SALES),
        SALES_DATES,
        keep=rules.is_impossible_date,
    )
    return counts_df.withColumnRenamed("value", "raw_value")


def check_order_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Find order lines shipped or due before their order date, with dates as yyyyMMdd in both layers."""
    return _find_date_violations(open_layers(spark, source), rules.is_out_of_sequence())


def check_ship_before_due(spark: SparkSession, source: Source) -> DataFrame:
    """Find order lines shipped after their due date, with dates as yyyyMMdd and `days_late` for silver rows."""
    days_late = datediff("sls_ship_dt", "sls_due_dt")
    return _find_date_violations(
        open_layers(spark, source), rules.is_shipped_late(), days_late=days_late
    )


def _find_date_violations(
    layers: Layers, is_violation: Column, **silver_exprs: Column
) -> DataFrame:
    """Find lines in both layers that violate a date rule. Bronze dates compare as integers, even if invalid."""
    key_columns = ("sls_ord_num", "sls_prd_key", "sls_cust_id")
    null_exprs = dict.fromkeys(silver_exprs, lit(None))
    bronze_df = (
        layers.bronze(SALES)
        .filter(is_violation)
        .select(*key_columns, *SALES_DATES)
        .withColumns(null_exprs)
    )
    # Select the silver rows with a generator (`inline`). A filter would duplicate the date parsing expressions,
    # making the generated method too large for the JVM to compile.
    output_exprs = {name: to_int_date(col(name)) for name in SALES_DATES} | silver_exprs
    dates = struct(*(value.alias(name) for name, value in output_exprs.items()))
    return union_layers(
        bronze_df,
        layers.silver(SALES).select(
            *key_columns, inline(when(is_violation, array(dates)))
        ),
    )


def check_sales_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """Return the amount, quantity and price of order lines where they are null, not positive or inconsistent, sorted."""

    def find_violations(layer: Layer) -> DataFrame:
        return layer(SALES).filter(rules.is_inconsistent_sale()).select(*SALES_AMOUNTS)

    return sort_skewed(
        run_on_both_layers(open_layers(spark, source), find_violations),
        ["layer", *SALES_AMOUNTS],
    )


def check_order_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders whose silver lines have conflicting customers or order dates. The orders fact keeps only one of each."""
    lines_df = open_layers(spark, source).gold.sales.filter(
        col("order_number").isNotNull()
    )
    orders_df = lines_df.groupBy("order_number").agg(
        count("*").alias("line_count"),
        F.min("customer_id").alias("lowest_customer_id"),
        F.max("customer_id").alias("highest_customer_id"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return orders_df.filter(
        "lowest_customer_id < highest_customer_id OR first_order_date < last_order_date"
    )


def check_price_outliers(
    spark: SparkSession, source: Source, factor: int = 5
) -> DataFrame:
    """Find silver order lines priced more than `factor` times above or below the product's median price.

    Such a line can be internally consistent, so the repair rules miss it. The baseline is the lower median of the
    product's positive prices, which is robust to a few outliers. It is computed from counts per product and price.
    """
    price = col("sls_price")
    median_price = col("usual_price")
    lines_df = open_layers(spark, source).silver(SALES).filter(price > 0)
    product_window = Window.partitionBy("sls_prd_key")
    at_or_above_median = 2 * F.sum("count").over(
        product_window.orderBy(price)
    ) >= F.sum("count").over(product_window)
    prices_df = (
        lines_df.groupBy("sls_prd_key", price)
        .count()
        .withColumn("reaches_half", at_or_above_median)
    )
    medians_df = (
        prices_df.filter("reaches_half")
        .groupBy("sls_prd_key")
        .agg(F.min(price).alias("usual_price"))
    )
    return (
        Lookup(medians_df, "sls_prd_key")
        .join(lines_df, "inner")
        .filter((price > factor * median_price) | (factor * price < median_price))
        .select(
            "sls_ord_num",
            "sls_prd_key",
            "sls_order_dt",
            "sls_quantity",
            price,
            median_price,
        )
    )


def check_date_range(spark: SparkSession, source: Source) -> DataFrame:
    """Find distinct birthdates that are implausibly old or later than the run date."""
    layers = open_layers(spark, source)
    is_implausible = rules.is_implausible_birthdate(
        col("bdate"), layers.run_time.date()
    )
    return run_on_both_layers(
        layers, lambda layer: layer(DEMOGRAPHICS).filter(is_implausible).select("bdate")
    ).distinct()
