"""Referential integrity checks between tables.

A row with a null foreign key is not an orphan, and nulls among the referenced keys do not mask orphans. SQL's NOT IN
treats nulls differently; `check_null_references` reports the difference.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starmill.functions import text
from starmill.functions.amounts import sum_or_zero
from starmill.operators.frames import prepend_labels, union_all
from starmill.operators.lookup import Lookup
from starmill.plans.layers import Layers, Source, open_layers
from starmill.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint: column `key` of `rows` references the single column of `listed`."""

    rows: DataFrame
    key: str
    listed: DataFrame

    def orphans(self) -> DataFrame:
        """Return rows whose non-null key is missing from the referenced keys."""
        parent_lookup = Lookup(self.listed.toDF(self.key).distinct(), self.key)
        return parent_lookup.join(
            self.rows.filter(col(self.key).isNotNull()), "left_anti"
        )

    def counts(self, weight: Column | int = 1) -> DataFrame:
        """Return one row of counts: null keys on each side, orphans, and rows that NOT IN would report.

        Each referencing row is counted `weight` times.
        """
        key = col("key")
        child_count = col("tested")
        parent_count = col("listed")
        keys_df = self.rows.select(self.key, lit(weight), lit(0)).union(
            self.listed.select("*", lit(0), lit(1))
        )
        key_counts_df = (
            keys_df.toDF("key", "tested", "listed")
            .groupBy(key)
            .agg(
                F.sum(child_count).alias("tested"), F.sum(parent_count).alias("listed")
            )
        )
        null_parent_count = sum_or_zero(when(key.isNull(), parent_count))
        orphan_count = sum_or_zero(
            when(key.isNotNull() & (parent_count == 0), child_count)
        )
        not_in_count = (
            when(sum_or_zero(parent_count) == 0, sum_or_zero(child_count))
            .when(null_parent_count == 0, orphan_count)
            .otherwise(0)
        )
        return key_counts_df.agg(
            sum_or_zero(when(key.isNull(), child_count)).alias("null_keys"),
            null_parent_count.alias("null_list_keys"),
            orphan_count.alias("orphans"),
            not_in_count.alias("strict_orphans"),
        )


def _product_category_fk(layers: Layers) -> ForeignKey:
    cat_id = text.category_id(col("prd_key")).alias("cat_id")
    products_df = layers.bronze(PRODUCTS).select("prd_id", "prd_key", cat_id, "prd_nm")
    return ForeignKey(products_df, "cat_id", layers.bronze(CATEGORIES).select("id"))


def _product_sales_fk(layers: Layers) -> ForeignKey:
    product_number = text.product_number(col("prd_key")).alias("product_number")
    products_df = layers.bronze(PRODUCTS).select(
        "prd_id", "prd_key", product_number, "prd_nm"
    )
    return ForeignKey(
        products_df, "product_number", layers.bronze(SALES).select("sls_prd_key")
    )


def _sales_product_fk(layers: Layers) -> ForeignKey:
    return ForeignKey(
        layers.bronze(SALES), "sls_prd_key", layers.silver(PRODUCTS).select("prd_key")
    )


def _sales_customer_fk(layers: Layers) -> ForeignKey:
    return ForeignKey(
        layers.bronze(SALES), "sls_cust_id", layers.silver(CUSTOMERS).select("cst_id")
    )


def _demographics_customer_fk(layers: Layers) -> ForeignKey:
    clean_cid = text.strip_prefix(col("cid")).alias("clean_cid")
    demographics_df = layers.bronze(DEMOGRAPHICS).select(
        "cid", clean_cid, "bdate", "gen"
    )
    return ForeignKey(
        demographics_df, "clean_cid", layers.silver(CUSTOMERS).select("cst_key")
    )


def _location_customer_fk(layers: Layers) -> ForeignKey:
    clean_cid = text.strip_separator(col("cid")).alias("clean_cid")
    locations_df = layers.bronze(LOCATIONS).select("cid", clean_cid, "cntry")
    return ForeignKey(
        locations_df, "clean_cid", layers.silver(CUSTOMERS).select("cst_key")
    )


FOREIGN_KEYS = {
    "check_product_category": _product_category_fk,
    "check_unsold_products": _product_sales_fk,
    "check_sales_product": _sales_product_fk,
    "check_sales_customer": _sales_customer_fk,
    "check_demographics_customer": _demographics_customer_fk,
    "check_location_customer": _location_customer_fk,
}


def check_product_category(spark: SparkSession, source: Source) -> DataFrame:
    """Find bronze product versions whose category is missing from the ERP categories."""
    return _product_category_fk(open_layers(spark, source)).orphans()


def check_unsold_products(spark: SparkSession, source: Source) -> DataFrame:
    """Find bronze product versions whose product number does not appear on any order line."""
    return _product_sales_fk(open_layers(spark, source)).orphans()


def check_sales_product(spark: SparkSession, source: Source) -> DataFrame:
    """Find bronze order lines whose product is missing from the silver product table."""
    return _sales_product_fk(open_layers(spark, source)).orphans()


def check_sales_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Find bronze order lines whose customer is missing from the silver customer table."""
    return _sales_customer_fk(open_layers(spark, source)).orphans()


def check_demographics_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Find ERP demographic rows whose id, with the prefix removed, matches no silver customer number."""
    return _demographics_customer_fk(open_layers(spark, source)).orphans()


def check_location_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Find ERP location rows whose id, with dashes removed, matches no silver customer number."""
    return _location_customer_fk(open_layers(spark, source)).orphans()


def check_null_references(spark: SparkSession, source: Source) -> DataFrame:
    """For each foreign key, count null keys on both sides, orphans, and orphans under NOT IN semantics."""
    layers = open_layers(spark, source)
    return union_all(
        prepend_labels(build_fk(layers).counts(), check_name=name)
        for name, build_fk in FOREIGN_KEYS.items()
    )
