"""Data profiling for the source tables and the effects of the cleaning rules."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
)

from starmill.functions import codes
from starmill.functions.amounts import repair_price, repair_sales
from starmill.functions.dates import to_int_date
from starmill.functions.sketches import distinct_sketch
from starmill.functions.text import scrub_whitespace
from starmill.operators.frames import prepend_labels, union_all
from starmill.operators.ordering import sort_skewed
from starmill.plans.cleaning import CLEANERS, SALES_AMOUNTS, SALES_DATES
from starmill.plans.layers import Source, open_layers
from starmill.quality.layered import layered_value_counts, value_counts
from starmill.quality.rules import is_inconsistent_sale
from starmill.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    EXTRACTS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)

CODED_COLUMNS = {
    CUSTOMERS: ("cst_material_status", "cst_gndr"),
    PRODUCTS: ("prd_line",),
    DEMOGRAPHICS: ("gen",),
    LOCATIONS: ("cntry",),
    CATEGORIES: ("id", "cat", "subcat", "maintenance"),
}

STANDARDISED_COLUMNS = (
    (CUSTOMERS, "cst_material_status", codes.decode_marital_status),
    (CUSTOMERS, "cst_gndr", codes.decode_gender),
    (PRODUCTS, "prd_line", codes.decode_product_line),
    (DEMOGRAPHICS, "gen", codes.normalize_gender),
    (LOCATIONS, "cntry", codes.normalize_country),
    (CATEGORIES, "maintenance", scrub_whitespace),
)


def profile_domain(spark: SparkSession, source: Source) -> DataFrame:
    """Return value counts for each coded column, before and after cleaning."""
    return layered_value_counts(open_layers(spark, source), CODED_COLUMNS)


def profile_mapping(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct raw value with its standardised value and row count."""
    bronze = open_layers(spark, source).bronze
    value = col("value")
    return union_all(
        value_counts(bronze(extract), [column]).select(
            "column_name",
            value.alias("raw_value"),
            rule(value).alias("clean_value"),
            "row_count",
        )
        for extract, column, rule in STANDARDISED_COLUMNS
    )


def profile_sales_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct inconsistent (sales, quantity, price) rows before and after repair, sorted by repaired values."""
    sales, quantity, price = amount_cols = [col(name) for name in SALES_AMOUNTS]
    inconsistent_df = (
        open_layers(spark, source)
        .bronze(SALES)
        .filter(is_inconsistent_sale())
        .select(*amount_cols)
        .distinct()
    )
    repaired_df = inconsistent_df.select(
        sales.alias("old_sls_sales"),
        quantity,
        price.alias("old_sls_price"),
        repair_sales(*amount_cols).alias("sls_sales"),
        repair_price(*amount_cols).alias("sls_price"),
    )
    return sort_skewed(repaired_df, SALES_AMOUNTS)


def profile_source_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct CRM and ERP gender pairs with the resolved value. `gen` is null if no ERP row matches."""
    silver = open_layers(spark, source).silver
    crm_df = (
        silver(CUSTOMERS).select(col("cst_key").alias("cid"), "cst_gndr").distinct()
    )
    erp_df = silver(DEMOGRAPHICS).select("cid", "gen").distinct()
    pairs_df = crm_df.join(erp_df, "cid", "left").select("cst_gndr", "gen").distinct()
    return pairs_df.withColumn(
        "new_gen", codes.coalesce_known(col("cst_gndr"), col("gen"))
    ).orderBy("cst_gndr", "gen")


def profile_cleaning(spark: SparkSession, source: Source) -> DataFrame:
    """Count the values that cleaning fills, sets to null or changes in each raw column, excluding dropped rows.

    Each raw row is carried through its table's cleaner as a struct column, so the comparison needs no join.
    """

    def build_metrics(column_name: str) -> dict[str, Column]:
        before = col("raw")[column_name]
        after = (
            to_int_date(col(column_name))
            if column_name in SALES_DATES
            else col(column_name)
        )
        return {
            "filled": count_if(before.isNull() & after.isNotNull()),
            "blanked": count_if(before.isNotNull() & after.isNull()),
            "changed": count_if(before != after),
        }

    layers = open_layers(spark, source)
    profiles = []
    for extract in EXTRACTS:
        cleaned_df = CLEANERS[extract](
            layers.bronze(extract).withColumn("raw", struct("*")), layers.run_time
        )
        profiles.append(
            prepend_labels(
                _aggregate_per_column(cleaned_df, extract.columns.names, build_metrics),
                table_name=extract.table,
            )
        )
    return union_all(profiles)


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return the row count, null count and approximate distinct count for each column of a DataFrame."""

    def build_metrics(column_name: str) -> dict[str, Column]:
        return {
            "null_count": count("*") - count(column_name),
            "approx_distinct": hll_sketch_estimate(distinct_sketch(column_name)),
        }

    return _aggregate_per_column(rows, rows.columns, build_metrics)


def approx_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count, null count and approximate distinct count for each column of the bronze tables."""
    bronze = open_layers(spark, source).bronze
    return union_all(
        prepend_labels(profile_columns(bronze(extract)), table_name=extract.table)
        for extract in EXTRACTS
    )


def _aggregate_per_column(
    rows: DataFrame,
    column_names: Sequence[str],
    build_metrics: Callable[[str], dict[str, Column]],
) -> DataFrame:
    """Compute the table's `row_count` and each given column's metrics in a single pass, returning one row per column."""
    profiles = (
        struct(
            lit(column_name).alias("column_name"),
            count("*").alias("row_count"),
            *(
                agg_expr.alias(metric_name)
                for metric_name, agg_expr in build_metrics(column_name).items()
            ),
        )
        for column_name in column_names
    )
    return rows.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
