"""Customer segmentation by k-means on recency, frequency and monetary (RFM) features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, greatest, lit, log1p

from starmill.functions.dates import date_literal
from starmill.operators.kmeans import refine_clusters
from starmill.operators.numbering import RowNumbering
from starmill.operators.ordering import assign_quantile_buckets
from starmill.plans.layers import Source, open_layers

FEATURES = ("recency_days", "total_orders", "total_spend")


def customer_clusters(
    spark: SparkSession, source: Source, clusters: int = 5
) -> DataFrame:
    """Return each customer's recency, order count, spend and cluster, based on orders before the run date.

    K-means runs on log-transformed features and is initialized from spend quantile buckets, so the clusters are
    reproducible and at least as compact as those buckets.
    """
    layers = open_layers(spark, source)
    run_date = date_literal(layers.run_time.date())
    customer_rfm = (
        layers.gold.customer_orders()
        .filter(col("order_date") < run_date)
        .groupBy("customer_key")
        .agg(
            datediff(run_date, F.max("order_date")).alias("recency_days"),
            count("*").alias("total_orders"),
            greatest(F.sum("sales_amount"), lit(0)).alias("total_spend"),
        )
    )
    spend_numbering = RowNumbering(
        "cluster", ("customer_key", *FEATURES), order=("total_spend", "customer_key")
    )
    initial_clusters = assign_quantile_buckets(
        customer_rfm, spend_numbering, clusters
    ).select(*spend_numbering.columns, "cluster")
    return refine_clusters(
        initial_clusters, [log1p(name) for name in FEATURES], "cluster"
    )
