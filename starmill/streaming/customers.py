"""Incrementally update the cleaned customer table from a stream of CRM records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmill.operators.latest import latest_per_key
from starmill.plans.cleaning import clean_customers
from starmill.plans.layers import DEFAULT_RUN_TIME
from starmill.schemas import BIGINT, CUSTOMERS, schema
from starmill.streaming.runner import StreamJob

CHANGES_SCHEMA = schema(CUSTOMERS.columns, batch_id=BIGINT)


def stream_latest_customers(
    spark: SparkSession, source: str, job: StreamJob | None = None
) -> DataFrame:
    """Store and return the latest record for each customer, regardless of arrival order.

    The streaming state holds the latest raw record per ID. There is no watermark, because customers never expire.
    Each micro-batch appends only the customers it contains, and readers deduplicate by keeping each customer's row
    with the highest batch ID. Stale rows are dropped when the table compacts its small segments.
    """
    job = job or StreamJob.scratch(spark)
    changelog = job.dataset("customers", CHANGES_SCHEMA)
    deduplicate = partial(latest_per_key, keys=["cst_id"], order=["batch_id"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changelog.append(
            batch_df.withColumn("batch_id", lit(batch_id)), batch_id, reduce=deduplicate
        )

    stream_df = job.read(source, CUSTOMERS.table, CUSTOMERS.columns)
    job.run(
        clean_customers(stream_df, DEFAULT_RUN_TIME), write_batch, output_mode="update"
    )
    return deduplicate(changelog.read()).drop("batch_id")
