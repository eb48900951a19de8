"""Diagnostics for duplicate customer records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, trim

from starmill.operators.components import connected_components
from starmill.operators.lookup import Lookup
from starmill.operators.numbering import RowNumbering
from starmill.plans.layers import Source, open_layers
from starmill.schemas import CUSTOMERS

CUSTOMER_RECORD_NUMBERING = RowNumbering(
    name="flag_last",
    columns=tuple(CUSTOMERS.columns.names),
    order=(
        "cst_create_date",
        "cst_key",
        "cst_firstname",
        "cst_lastname",
        "cst_material_status",
        "cst_gndr",
    ),
    within=("cst_id",),
    descending=True,
)


def customer_record_history(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each customer id's bronze records from newest to oldest. Deduplication keeps rank 1."""
    ranked_df = CUSTOMER_RECORD_NUMBERING.apply(
        open_layers(spark, source).bronze(CUSTOMERS)
    )
    return ranked_df.select(
        *CUSTOMER_RECORD_NUMBERING.columns, CUSTOMER_RECORD_NUMBERING.name
    )


def customer_spot_check(
    spark: SparkSession, source: Source, customer_id: int | None = None
) -> DataFrame:
    """Return all bronze records for `customer_id`, defaulting to the id with the most records."""
    customers_df = open_layers(spark, source).bronze(CUSTOMERS)
    if customer_id is not None:
        return customers_df.filter(col("cst_id") == customer_id)
    counts_df = customers_df.filter(col("cst_id").isNotNull()).groupBy("cst_id").count()
    most_frequent_df = (
        counts_df.orderBy(desc("count"), "cst_id").limit(1).select("cst_id")
    )
    return customers_df.filter(col("cst_id") == most_frequent_df.scalar())


def customer_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve customer identities by grouping ids that share a customer number, directly or transitively.

    Each id is returned with its group's minimum id and size. Blank customer numbers are not used for matching.
    """
    customers_df = (
        open_layers(spark, source).bronze(CUSTOMERS).filter(col("cst_id").isNotNull())
    )
    keys_df = customers_df.filter(trim("cst_key") != "").select("cst_key", "cst_id")
    id_ranges_df = keys_df.groupBy("cst_key").agg(
        F.min("cst_id").alias("first_id"), F.max("cst_id").alias("last_id")
    )
    shared_key_lookup = Lookup(
        id_ranges_df.filter(col("first_id") < col("last_id")).drop("last_id"), "cst_key"
    )

    # Linking each id to the minimum id for its customer number connects them all with only one edge per record.
    edges_df = shared_key_lookup.join(keys_df, "inner").select("cst_id", "first_id")
    components_df = connected_components(edges_df).toDF("cst_id", "group_id")
    size_lookup = Lookup(
        components_df.groupBy("group_id").agg(count("*").alias("group_size")),
        "group_id",
    )
    return (
        customers_df.select("cst_id")
        .distinct()
        .join(size_lookup.join(components_df, "inner"), "cst_id", "left")
        .select(
            "cst_id",
            coalesce("group_id", "cst_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
