"""Streaming jobs for sales order lines.

Product and customer lookups are snapshotted on a job's first run, so that order lines resolve to the same keys
across restarts.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from starmill.operators.lookup import Lookup
from starmill.plans.cleaning import SALES_DATES, clean_sales
from starmill.plans.dimensions import DIM_CUSTOMER, DIM_PRODUCT
from starmill.plans.layers import Layers, open_layers
from starmill.plans.star import (
    FACT_NAME,
    FACT_SCHEMA,
    measure_sums,
    to_order_lines,
    weigh,
)
from starmill.quality import rules
from starmill.schemas import (
    BIGINT,
    BOOLEAN,
    CUSTOMERS,
    DATE,
    PRODUCTS,
    SALES,
    TEXT,
    schema,
)
from starmill.session import run_in_parallel
from starmill.streaming.runner import StreamJob, add_to_totals

DAILY_REVENUE_SCHEMA = schema(
    order_date=DATE,
    category=TEXT,
    line_count=BIGINT,
    total_items_sold=BIGINT,
    total_revenue=BIGINT,
)
SALES_QUALITY_SCHEMA = schema(check_name=TEXT, lines_seen=BIGINT, lines_failed=BIGINT)


@dataclass(frozen=True)
class StaticLookup:
    """A lookup table snapshotted on the job's first run. The first field in `columns` is the join key."""

    name: str
    columns: StructType
    rows: Callable[[Layers], DataFrame]

    def open(self, job: StreamJob, layers: Layers) -> Lookup:
        """Write the snapshot to the job's folder if it does not exist, and return a lookup backed by it."""
        snapshot = job.dataset(self.name, self.columns)
        snapshot.fill_once(lambda: self.rows(layers).toDF(*self.columns.names))
        return Lookup(snapshot.read(), self.columns.names[0])


PRODUCT_KEYS = StaticLookup(
    "products",
    schema(product_number=TEXT, product_key=BIGINT),
    lambda layers: layers.gold.matches(DIM_PRODUCT, "product_key"),
)
CUSTOMER_KEYS = StaticLookup(
    "customers",
    schema(customer_id=BIGINT, customer_key=BIGINT),
    lambda layers: layers.gold.matches(DIM_CUSTOMER, "customer_key"),
)
PRODUCT_CATEGORIES = StaticLookup(
    "categories",
    schema(product_number=TEXT, category=TEXT, copies=BIGINT),
    lambda layers: layers.gold.matches(DIM_PRODUCT, "category"),
)
KNOWN_PRODUCTS = StaticLookup(
    "known_products",
    schema(sls_prd_key=TEXT, has_product=BOOLEAN),
    lambda layers: layers.silver(PRODUCTS).select("prd_key", lit(True)).distinct(),
)
KNOWN_CUSTOMERS = StaticLookup(
    "known_customers",
    schema(sls_cust_id=BIGINT, has_customer=BOOLEAN),
    lambda layers: layers.silver(CUSTOMERS).select("cst_id", lit(True)),
)


def stream_fact_sales(
    spark: SparkSession, source: str, job: StreamJob | None = None
) -> DataFrame:
    """Clean incoming order lines, look up their surrogate keys, append them to the fact table and return it."""
    job = job or StreamJob.scratch(spark)
    layers = open_layers(spark, source)
    products, customers = _open_lookups(job, layers, PRODUCT_KEYS, CUSTOMER_KEYS)
    fact_table = job.dataset(FACT_NAME, FACT_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        fact_table.append(
            customers.join(products.join(batch_df), origin=batch_df), batch_id
        )

    job.run(
        to_order_lines(
            clean_sales(job.read(source, SALES.table, SALES.columns), layers.run_time)
        ),
        write_batch,
    )
    return fact_table.read()


def stream_daily_revenue(
    spark: SparkSession, source: str, job: StreamJob | None = None
) -> DataFrame:
    """Update and return running totals by order date and category, including all late-arriving order lines."""
    job = job or StreamJob.scratch(spark)
    layers = open_layers(spark, source)
    categories = PRODUCT_CATEGORIES.open(job, layers)
    totals = job.dataset("daily_revenue", DAILY_REVENUE_SCHEMA)
    group_keys = ("order_date", "category")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = (
            weigh(categories.join(batch_df)).groupBy(*group_keys).agg(*measure_sums())
        )
        add_to_totals(
            totals, batch_totals_df.toDF(*totals.schema.names), group_keys, batch_id
        )

    job.run(
        to_order_lines(
            clean_sales(job.read(source, SALES.table, SALES.columns), layers.run_time)
        ),
        write_batch,
    )
    return totals.read()


def stream_sales_quality(
    spark: SparkSession, source: str, job: StreamJob | None = None
) -> DataFrame:
    """Update and return running counts of the raw order lines that fail each data quality check."""
    job = job or StreamJob.scratch(spark)
    products, customers = _open_lookups(
        job, open_layers(spark, source), KNOWN_PRODUCTS, KNOWN_CUSTOMERS
    )
    counts = job.dataset("sales_quality", SALES_QUALITY_SCHEMA)

    def count_failures(sales_df: DataFrame) -> DataFrame:
        failure_counts = (
            count_if(is_invalid).alias(name)
            for name, is_invalid in _line_checks().items()
        )
        totals_df = customers.join(products.join(sales_df), origin=sales_df).agg(
            count("*").alias("lines_seen"), *failure_counts
        )
        return totals_df.unpivot("lines_seen", None, "check_name", "lines_failed")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        add_to_totals(counts, count_failures(batch_df), ["check_name"], batch_id)

    job.run(job.read(source, SALES.table, SALES.columns), write_batch)
    counts.fill_once(lambda: count_failures(spark.createDataFrame([], SALES.columns)))
    return counts.read()


def _line_checks() -> dict[str, Column]:
    invalid_order_date, invalid_ship_date, invalid_due_date = (
        rules.is_bad_int_date(col(name)) for name in SALES_DATES
    )
    return {
        "check_int_date": invalid_order_date | invalid_ship_date | invalid_due_date,
        "check_order_dates": rules.is_out_of_sequence(),
        "check_sales_consistency": rules.is_inconsistent_sale(),
        "check_sales_product": col("sls_prd_key").isNotNull()
        & col("has_product").isNull(),
        "check_sales_customer": col("sls_cust_id").isNotNull()
        & col("has_customer").isNull(),
    }


def _open_lookups(
    job: StreamJob, layers: Layers, *lookups: StaticLookup
) -> list[Lookup]:
    return run_in_parallel(
        job.spark, (partial(lookup.open, job, layers) for lookup in lookups)
    )
