"""Connected components using the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014).

The iteration count grows logarithmically with the longest path, and no iteration increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from starmill.operators.lookup import Lookup
from starmill.storage.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` in a two-column edge list with the minimum node ID of its `component`."""
    endpoint_columns = edges.columns
    edges = edges.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("other"),
    )
    edges = checkpoint(edges.filter(col("node") > col("other")).distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    roots = edges.select("other", "other").toDF("node", "other").distinct()
    return edges.union(roots).withColumnRenamed("other", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("lowest"), count("*").alias("degree"))
    )
    return node_stats.filter(
        (col("lowest") < col("node")) & (col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = Lookup(
        edges.groupBy("node")
        .agg(F.min("other").alias("lowest"))
        .toDF("other", "lowest"),
        "other",
    )
    return checkpoint(
        min_neighbours.join(edges)
        .select("node", coalesce("lowest", "other").alias("other"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = Lookup(
        edges.groupBy("node").agg(F.min("other").alias("lowest")), "node"
    )
    node = when(col("other") == col("lowest"), col("node")).otherwise(col("other"))
    return checkpoint(
        min_neighbours.join(edges)
        .select(node.alias("node"), col("lowest").alias("other"))
        .distinct()
    )
