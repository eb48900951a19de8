"""Incrementally restate monthly revenue by category for late-arriving and resent orders.

The report records the version of the silver tables it was built from. If a load, another merge or a partially failed
restatement has left it stale, it is fully recomputed before corrections are applied. This prevents double counting.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from starmill.functions.amounts import sum_or_zero
from starmill.functions.dates import month_start
from starmill.jobs.merges import delivered_lines, fill_silver, upsert_orders
from starmill.operators.frames import prepend_labels, union_all
from starmill.plans.layers import DEFAULT_RUN_TIME
from starmill.plans.star import StarSchema
from starmill.schemas import BIGINT, DATE, EXTRACTS, SALES, TEXT, schema
from starmill.session import run_in_parallel
from starmill.sources.tables import read_delta
from starmill.storage.scratch import checkpoint
from starmill.storage.warehouse import STABLE, Table, Warehouse, given_or_scratch

GROUP_COLUMNS = ("order_month", "category")
REVENUE_SCHEMA = schema(
    order_month=DATE, category=TEXT, revenue=BIGINT, line_count=BIGINT
)


def monthly_revenue(warehouse: Warehouse) -> Table:
    """Return the monthly revenue report table."""
    return warehouse.table(STABLE, "monthly_revenue", REVENUE_SCHEMA)


def restate(warehouse: Warehouse, delta_df: DataFrame, run_time: datetime) -> DataFrame:
    """Merge a sales delta, update the report from only the removed and added lines, and return the corrections."""
    report_table = monthly_revenue(warehouse)
    sales_table = warehouse.silver(SALES)
    previous_sales_df = sales_table.read()
    if report_table.current().batch_id != (
        silver_version := _count_silver_commits(warehouse)
    ):
        report_table.replace(
            _aggregate_revenue(warehouse, previous_sales_df), batch_id=silver_version
        )

    upserted_orders = upsert_orders(sales_table, delta_df, run_time)
    changed_lines = upserted_orders.join(
        previous_sales_df, "left_semi"
    ), delivered_lines(delta_df, run_time)
    removed_df, added_df = run_in_parallel(
        warehouse.spark,
        (partial(_aggregate_revenue, warehouse, lines) for lines in changed_lines),
    )
    totals_by_part = {
        "before": report_table.read(),
        "removed": removed_df,
        "added": added_df,
    }

    part, revenue = col("part"), col("revenue")
    sign = when(part == "removed", -1).otherwise(1)
    corrections_df = checkpoint(
        union_all(
            prepend_labels(totals_df, part=name)
            for name, totals_df in totals_by_part.items()
        )
        .groupBy(*GROUP_COLUMNS)
        .agg(
            *(
                sum_or_zero(when(part == name, revenue)).alias(f"revenue_{name}")
                for name in totals_by_part
            ),
            F.sum(sign * revenue).alias("revenue_after"),
            F.sum(sign * col("line_count")).alias("lines_after"),
        )
    )
    restated_df = corrections_df.filter("lines_after > 0").select(
        *GROUP_COLUMNS, "revenue_after", "lines_after"
    )
    report_table.replace(
        restated_df.toDF(*REVENUE_SCHEMA.names),
        batch_id=_count_silver_commits(warehouse),
    )
    return corrections_df


def restate_revenue(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Merge the sales delta, and return the corrections to previously reported monthly revenue by category."""
    with given_or_scratch(spark, warehouse) as warehouse:
        fill_silver(warehouse, source, run_time)
        return restate(warehouse, read_delta(spark, source, SALES), run_time)


def _count_silver_commits(warehouse: Warehouse) -> int:
    """Count commits across all silver tables, giving a version number that increases with every change."""
    return sum(warehouse.silver(extract).current().number for extract in EXTRACTS)


def _aggregate_revenue(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Aggregate cleaned order lines by month and category, using the stored dimensions."""
    star = StarSchema(
        lambda extract: lines if extract is SALES else warehouse.silver(extract).read()
    )
    totals_df = star.totals("category", order_month=month_start("order_date"))
    return totals_df.select(
        *GROUP_COLUMNS, coalesce("sales_amount", lit(0)).alias("revenue"), "line_count"
    )
