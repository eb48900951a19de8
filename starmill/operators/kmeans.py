"""Deterministic k-means that starts from existing cluster assignments.

MLlib's random initialisation depends on how the rows are partitioned, and its DataFrame API does not accept initial
centroids. Here each iteration of Lloyd's algorithm is a single aggregation. Features are stored as fixed-point
integers, so their sums do not depend on task completion order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from starmill.storage.scratch import checkpoint_and_measure

FIXED_POINT_SCALE = 1_000_000
CONVERGENCE_THRESHOLD = 0.99

Centroids = Mapping[int, Sequence[float]]


def refine_clusters(
    df: DataFrame, features: Sequence[Column], label_col: str
) -> DataFrame:
    """Refine the integer labels in `label_col` until nearly all rows are assigned to their nearest centroid.

    Uses Euclidean distance over `features`, each scaled to unit variance. No iteration increases the within-cluster
    sum of squares.
    """
    feature_cols = [f"_feature_{index}" for index in range(len(features))]
    fixed_point = {
        name: (feature * FIXED_POINT_SCALE).cast("bigint")
        for name, feature in zip(feature_cols, features)
    }
    points_df, stats = checkpoint_and_measure(
        df.withColumns(fixed_point),
        count=F.count("*"),
        **{name: F.sum(name) for name in feature_cols},
        **{
            f"{name}_squared": F.sum((col(name) * col(name)).cast("decimal(28, 0)"))
            for name in feature_cols
        },
    )
    count = stats["count"]
    if count == 0:
        return points_df.drop(*feature_cols)
    variances = [
        (int(stats[f"{name}_squared"]) * count - stats[name] ** 2) / count**2
        for name in feature_cols
    ]
    weights = {
        name: 1 / variance if variance else 0.0
        for name, variance in zip(feature_cols, variances)
    }

    cached_df = points_df.select(*feature_cols, label_col).persist()
    try:
        labels = _iterate_until_converged(cached_df, col(label_col), weights, count)
    finally:
        cached_df.unpersist()
    return points_df.withColumn(label_col, labels).drop(*feature_cols)


def _iterate_until_converged(
    df: DataFrame, labels: Column, weights: Mapping[str, float], row_count: int
) -> Column:
    """Reassign points to their nearest centroid until few labels change, and return the final label expression.

    The loop always terminates: each reassignment either reduces the within-cluster sum of squares or breaks a tie in
    favour of the lower label.
    """
    feature_cols = list(weights)
    centroids, _ = _compute_centroids(df, feature_cols, labels, labels)
    while True:
        new_labels = _nearest_centroid(centroids, weights)
        new_centroids, unchanged_count = _compute_centroids(
            df, feature_cols, new_labels, labels
        )
        if unchanged_count >= CONVERGENCE_THRESHOLD * row_count:
            return labels
        labels = new_labels
        centroids = {**centroids, **new_centroids}


def _compute_centroids(
    df: DataFrame, columns: Sequence[str], labels: Column, previous: Column
) -> tuple[Centroids, int]:
    """Return the centroid of each cluster in `labels`, and the number of rows whose label equals `previous`."""
    labelled_df = df.select(
        *columns, labels.alias("_label"), previous.alias("_previous")
    )
    sums_df = labelled_df.groupBy("_label").agg(
        F.count("*"),
        count_if(col("_label") == col("_previous")),
        *(F.sum(name) for name in columns),
    )
    cluster_stats = sums_df.collect()
    centroids = {
        cluster: [total / size for total in totals]
        for cluster, size, _, *totals in cluster_stats
    }
    return centroids, sum(
        unchanged_count for _, _, unchanged_count, *_ in cluster_stats
    )


def _nearest_centroid(centroids: Centroids, weights: Mapping[str, float]) -> Column:
    def distance_sql(centroid: Sequence[float]) -> str:
        terms = zip(weights.items(), centroid)
        return " + ".join(
            f"{weight!r}D * ({name} - {mean!r}D) * ({name} - {mean!r}D)"
            for (name, weight), mean in terms
        )

    candidates = (
        f"struct({distance_sql(centroid)} AS distance, {label} AS label)"
        for label, centroid in centroids.items()
    )
    return expr(f"array_min(array({', '.join(candidates)})).label")
