"""Data quality gate for silver order lines: only lines that pass every sales check are published."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull, lit, nullif, when

from starmill.functions.dates import LATEST_SALES_DATE, null_future_date
from starmill.operators.lookup import Lookup
from starmill.operators.salting import KeySample
from starmill.plans.layers import Layers, Source, open_layers
from starmill.quality import rules
from starmill.schemas import CUSTOMERS, PRODUCTS, SALES, TEXT, schema
from starmill.storage.warehouse import (
    CONTROL_NAMESPACE,
    TRUSTED,
    Table,
    Warehouse,
    given_or_scratch,
)

logger = logging.getLogger(__name__)

PUBLISHED = "published"
HELD = "held"
QUARANTINED = "quarantined"
DEFAULT_MAX_FAILURE_RATE = 0.05


def trusted_sales(warehouse: Warehouse) -> Table:
    """Return the table of valid order lines from the latest run that stayed within its failure rate limit."""
    return warehouse.table(TRUSTED, "sales", SALES.clean_columns)


def sales_quarantine(warehouse: Warehouse) -> Table:
    """Return the table of order lines that failed a check in the latest run, with their failure reasons."""
    return warehouse.table(
        CONTROL_NAMESPACE, "sales_quarantine", schema(SALES.clean_columns, reasons=TEXT)
    )


def with_failure_reasons(layers: Layers) -> DataFrame:
    """Return each silver order line once, with its failed checks listed in `reasons` (null if all pass)."""
    sales_df = layers.silver(SALES)
    products_df = (
        layers.silver(PRODUCTS)
        .select("prd_key", lit(True))
        .distinct()
        .toDF("sls_prd_key", "has_product")
    )
    customers_df = (
        layers.silver(CUSTOMERS)
        .select("cst_id", lit(True))
        .toDF("sls_cust_id", "has_customer")
    )
    joined_df = sales_df
    key_sample = KeySample(sales_df, "sls_prd_key", "sls_cust_id")
    for lookup in (
        Lookup(products_df, "sls_prd_key"),
        Lookup(customers_df, "sls_cust_id"),
    ):
        joined_df = lookup.join(joined_df, origin=key_sample)
    failed_checks = concat_ws(
        ",",
        *(when(condition, name) for name, condition in _failure_conditions().items())
    )
    return joined_df.withColumn("reasons", nullif(failed_checks, lit("")))


def publish_trusted_sales(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    limit: float = DEFAULT_MAX_FAILURE_RATE,
) -> DataFrame:
    """Validate the silver order lines, and return each with its failure reasons and status.

    Invalid lines overwrite the quarantine table. Valid lines overwrite the trusted table unless the failure rate
    exceeds `limit`, in which case they are withheld and the trusted table is left unchanged. All lines are staged in
    a single pass before either table is committed.
    """
    with given_or_scratch(spark, warehouse) as warehouse:
        quarantine = sales_quarantine(warehouse)
        validation_status = when(isnull("reasons"), PUBLISHED).otherwise(QUARANTINED)
        segments = quarantine.stage(
            with_failure_reasons(open_layers(spark, source)), split_by=validation_status
        )
        valid_segments, invalid_segments = (
            [path for path in segments if path.endswith(suffix)]
            for suffix in (PUBLISHED, QUARANTINED)
        )
        valid_df = quarantine.read_segments(valid_segments)
        invalid_df = quarantine.read_segments(invalid_segments)
        invalid_count = invalid_df.count()
        failure_rate = invalid_count / max(invalid_count + valid_df.count(), 1)

        quarantine.commit(invalid_segments)
        if failure_rate <= limit:
            trusted_sales(warehouse).commit(valid_segments)
        else:
            logger.warning(
                "Sales are held back: %.2f %% of the lines fail a check",
                100 * failure_rate,
            )
    status = lit(PUBLISHED if failure_rate <= limit else HELD)
    return valid_df.withColumn("status", status).union(
        invalid_df.withColumn("status", lit(QUARANTINED))
    )


def _failure_conditions() -> dict[str, Column]:
    return {
        "order_date": isnull(null_future_date(col("sls_order_dt"), LATEST_SALES_DATE)),
        "date_order": rules.is_out_of_sequence(),
        "amounts": rules.is_inconsistent_sale(),
        "product": isnull("has_product"),
        "customer": isnull("has_customer"),
    }
