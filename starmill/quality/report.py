"""Summaries of data quality across the whole warehouse."""

from collections.abc import Callable, Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from starmill.functions.amounts import sum_or_zero
from starmill.operators.frames import COPIES, create_small_df, union_all
from starmill.plans.dimensions import DIM_CUSTOMER, DIM_PRODUCT
from starmill.plans.layers import Layers, Source, open_layers
from starmill.plans.star import to_order_lines
from starmill.quality import checks, integrity, links, rules
from starmill.quality.links import FOREIGN_KEYS
from starmill.schemas import BIGINT, BOOLEAN, SALES, TEXT, schema
from starmill.session import run_in_parallel
from starmill.storage.scratch import checkpoint_and_measure

Check = Callable[[SparkSession, Source], DataFrame]
# Maps (check name, layer) to the number of findings.
Findings = dict[tuple[str, str], int]

REPORT_SCHEMA = schema(check_name=TEXT, layer=TEXT, findings=BIGINT, passed=BOOLEAN)

LAYERED_CHECKS = (
    checks.check_primary_key,
    checks.check_untrimmed,
    checks.check_null_or_negative,
    checks.check_validity_order,
    checks.check_date_range,
)

SINGLE_LAYER_CHECKS = {
    checks.check_int_date: "bronze",
    integrity.check_customer_fanout: "gold",
    integrity.check_product_fanout: "gold",
}

LINE_CHECKS = {
    checks.check_order_dates.__name__: rules.is_out_of_sequence,
    checks.check_sales_consistency.__name__: rules.is_inconsistent_sale,
}
UNSOLD_PRODUCTS = links.check_unsold_products.__name__
UNKNOWN_PRODUCTS = links.check_sales_product.__name__


class ChecksFailed(RuntimeError):
    """Raised when a required data quality check fails."""


def quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return the finding count and pass/fail status of each check in each layer it covers.

    The checks run in parallel and return only counts. The order line checks share four scans of the sales data.
    """
    layers = open_layers(spark, source)
    tasks = [
        partial(_count_in_raw_lines, layers),
        partial(_count_in_clean_lines, layers),
        *(partial(_count_per_layer, spark, layers, check) for check in LAYERED_CHECKS),
        *(partial(_count_rows, spark, layers, check) for check in SINGLE_LAYER_CHECKS),
        *(
            partial(_count_orphans, layers, name)
            for name in FOREIGN_KEYS
            if name not in (UNSOLD_PRODUCTS, UNKNOWN_PRODUCTS)
        ),
    ]
    findings = sorted(
        finding
        for result in run_in_parallel(spark, tasks)
        for finding in result.items()
    )
    report_rows = [
        {"check_name": name, "layer": layer, "findings": count, "passed": count == 0}
        for (name, layer), count in findings
    ]
    return create_small_df(spark, report_rows, REPORT_SCHEMA)


def require_passed(
    report_df: DataFrame, layers: Collection[str], tolerated: Collection[str] = ()
) -> None:
    """Raise ChecksFailed if any check not in `tolerated` failed in one of `layers`."""
    failures = [
        f"{row.check_name} in {row.layer} ({row.findings})"
        for row in report_df.filter(~col("passed")).collect()
        if row.layer in layers and row.check_name not in tolerated
    ]
    if failures:
        raise ChecksFailed(f"Failed checks: {', '.join(failures)}")


def _count_per_layer(spark: SparkSession, layers: Layers, check: Check) -> Findings:
    counts = dict(check(spark, layers).groupBy("layer").count().collect())
    return {
        (check.__name__, layer): counts.get(layer, 0) for layer in ("bronze", "silver")
    }


def _count_rows(spark: SparkSession, layers: Layers, check: Check) -> Findings:
    return {(check.__name__, SINGLE_LAYER_CHECKS[check]): check(spark, layers).count()}


def _count_orphans(layers: Layers, link: str) -> Findings:
    """Count orphans by aggregating per key, which is cheaper than listing the orphan rows."""
    return {(link, "bronze"): FOREIGN_KEYS[link](layers).counts().first()["orphans"]}


def _check_lines(
    lines_df: DataFrame, layer: str, *keys: str
) -> tuple[DataFrame, Findings]:
    """Compute `line_count` grouped by `keys` and the findings of the row-level checks in a single pass."""
    violation_counts = (
        count_if(rule()).alias(name) for name, rule in LINE_CHECKS.items()
    )
    counts_df, totals = checkpoint_and_measure(
        lines_df.groupBy(*keys).agg(
            F.count("*").alias("line_count"), *violation_counts
        ),
        **{name: sum_or_zero(name) for name in LINE_CHECKS},
    )
    return counts_df, {(name, layer): totals[name] for name in LINE_CHECKS}


def _count_in_raw_lines(layers: Layers) -> Findings:
    line_counts_df, findings = _check_lines(
        layers.bronze(SALES), "bronze", "sls_prd_key"
    )
    product_sales_fk = replace(
        FOREIGN_KEYS[UNSOLD_PRODUCTS](layers),
        listed=line_counts_df.select("sls_prd_key"),
    )
    sales_product_fk = replace(
        FOREIGN_KEYS[UNKNOWN_PRODUCTS](layers), rows=line_counts_df
    )
    return findings | {
        (UNSOLD_PRODUCTS, "bronze"): product_sales_fk.counts().first()["orphans"],
        (UNKNOWN_PRODUCTS, "bronze"): sales_product_fk.counts(
            weight=col("line_count")
        ).first()["orphans"],
    }


def _count_in_clean_lines(layers: Layers) -> Findings:
    """Count the silver row-level findings and the fact rows with no matching product.

    Customer attributes are not joined, since they are only needed when listing those rows.
    """
    product_lookup, customer_fanout_lookup = layers.gold.lookups(
        (DIM_PRODUCT, DIM_CUSTOMER), [DIM_PRODUCT.key_count]
    )
    key_mapping = {
        "sls_prd_key": DIM_PRODUCT.natural_key,
        "sls_cust_id": DIM_CUSTOMER.natural_key,
    }
    lines_df = customer_fanout_lookup.blank_misses(
        layers.silver(SALES).withColumnsRenamed(key_mapping)
    )
    line_counts_df, findings = _check_lines(lines_df, "silver", *key_mapping.values())
    orphans_df = customer_fanout_lookup.join(
        product_lookup.join(line_counts_df, "left_anti"), origin=line_counts_df
    )
    orphan_count = orphans_df.agg(
        sum_or_zero(col("line_count") * coalesce(COPIES, lit(1)))
    ).first()[0]
    return findings | {(integrity.check_fact_integrity.__name__, "gold"): orphan_count}


def reconcile_layers(spark: SparkSession, source: Source) -> DataFrame:
    """Compare lines, orders, missing amounts, quantity and revenue by layer to show the effect of cleaning and joins.

    Neither step changes order numbers, so orders are counted once, unless silver is stored and may differ from bronze.
    """
    layers = open_layers(spark, source)
    is_missing = isnull("sales_amount")
    bronze_df = to_order_lines(layers.bronze(SALES)).withColumn("missing", is_missing)
    silver_df = layers.gold.sales.withColumn("missing", is_missing)
    silver_order_count = _order_count(silver_df)
    inputs_by_layer = {
        "bronze": (
            bronze_df,
            _order_count(bronze_df) if layers.silver_is_stored else silver_order_count,
        ),
        "silver": (silver_df, silver_order_count),
        "gold": (layers.gold.measures(missing=is_missing), silver_order_count),
    }
    return union_all(
        df.agg(
            lit(layer).alias("layer"),
            sum_or_zero("line_count").alias("line_count"),
            order_count.alias("order_count"),
            sum_or_zero(when(col("missing"), col("line_count"))).alias(
                "missing_amounts"
            ),
            F.sum("quantity").alias("total_quantity"),
            F.sum("sales_amount").alias("total_sales"),
        )
        for layer, (df, order_count) in inputs_by_layer.items()
    )


def _order_count(lines_df: DataFrame) -> Column:
    return lit(lines_df.agg(count_distinct("order_number")).first()[0]).cast(BIGINT)
