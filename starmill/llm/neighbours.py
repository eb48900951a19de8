"""Approximate nearest neighbour search by inner product, using balanced posting lists.

Based on Chen et al., "SPANN" (2021): vectors near a cluster boundary are replicated to several lists. A query finds
nearby centroids in an in-memory graph and probes the lists within a ratio of its nearest centroid's distance. The ratio
is tuned against brute force on a sample of the queries, so recall holds on any distribution and only the cost varies.

Clustering requires a distance metric, so vectors are scaled into the unit ball and lifted onto the unit sphere with
one extra component. A larger inner product with a query then means a smaller distance (Bachrach et al., 2014).
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_set,
    count_if,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    sqrt,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from starmill.llm.centroids import (
    CentroidGraph,
    assign_lists,
    balanced_centroids,
    boundary_ratio,
)
from starmill.llm.tasks import Batches, long_array, map_batches
from starmill.llm.top_matches import MATCHES_SCHEMA, Matches, Vectors, merge_matches
from starmill.storage.scratch import checkpoint, checkpoint_and_measure

MIN_SAMPLES_PER_LIST = 8
BLOCK_VECTORS, BLOCK_QUERIES = 2048, 512
LISTS_FIELD = pa.field("lists", pa.list_(pa.int32()))
CANDIDATE_RATIOS = [*(1 + 0.002 * 1.1**step for step in range(127)), float("inf")]


@dataclass(frozen=True)
class TuningResult:
    """A distance `ratio`, its measured `recall`, and the mean `share` of all postings scanned per query."""

    ratio: float
    recall: float
    share: float


@dataclass(frozen=True)
class VectorIndex:
    """The indexed vectors with their posting `lists`, the size of each list, and the centroid graph."""

    rows: DataFrame
    postings: np.ndarray
    graph: CentroidGraph

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_rows: int = 32_768,
        replicas: int = 4,
        replica_share: float = 0.25,
    ) -> "VectorIndex":
        """Index each (`vec_id`, `embedding`) row in up to `replicas` posting lists; see `assign_lists`.

        Rows are dropped if the id is null, or the vector is null, empty, zero or has a null or non-finite component.
        Shorter vectors are zero-padded. Other columns are ignored. Centroids are fitted on at most `sample_rows`
        vectors. The centroid count is the square root of the row count, capped at an eighth of the sample size.
        The rows closest to a cluster boundary are replicated, up to about `replica_share` replicas per row overall.
        """
        valid_df = _filter_valid_vectors(vectors)
        squared_norm = aggregate(
            "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        stats_df = valid_df.agg(
            F.count("*"), F.max(F.size("embedding")), sqrt(F.max(squared_norm))
        )
        row_count, dimensions, max_norm = stats_df.first()
        if row_count:
            points = _lift_to_unit_sphere(
                Vectors.of(_sample(valid_df, row_count, sample_rows), dimensions).values
                / max_norm
            )
            centroids = balanced_centroids(
                points,
                max(min(isqrt(row_count), len(points) // MIN_SAMPLES_PER_LIST), 1),
            )
            replica_ratio = boundary_ratio(points, centroids, replicas, replica_share)
        else:
            centroids = np.zeros((1, 2), np.float32)
            replica_ratio = 1.0

        centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)
        indexed_df = _with_lists(
            valid_df,
            partial(
                _assign_batch_to_lists, centroids_bc, max_norm, replicas, replica_ratio
            ),
        )
        posting_counts, primary_counts = _list_sizes(indexed_df, len(centroids))
        return cls(
            indexed_df, posting_counts, CentroidGraph.of(centroids, primary_counts)
        )

    def search(self, queries: DataFrame, count: int, ratio: float) -> DataFrame:
        """Return each query's top `count` matches by inner product: `query_id`, 1-based `rank`, `vec_id` and `score`.

        Queries have the same schema and validation as indexed rows, and never match their own id. Scores use double
        precision on the original vectors; ties go to the smaller id. Duplicate vector or query ids are deduplicated,
        keeping the best score. Fewer than `count` rows are returned only if candidates run out or ids are duplicated.
        Large or heavily probed lists are split into blocks, and each is compared with every query block of that list.
        """
        graph_bc = queries.sparkSession.sparkContext.broadcast(self.graph)
        probes_df = _with_lists(
            _filter_valid_vectors(queries), partial(_probe, graph_bc, ratio, count)
        )
        query_counts, _ = _list_sizes(probes_df, len(self.postings))
        vector_block_counts = -(-self.postings // BLOCK_VECTORS)
        query_block_counts = -(-query_counts // BLOCK_QUERIES)

        query_groups = _replicate_for_block_join(
            probes_df, query_block_counts, vector_block_counts
        ).groupBy("list", "own_block", "other_block")
        vector_groups = _replicate_for_block_join(
            self.rows, vector_block_counts, query_block_counts
        ).groupBy("list", "other_block", "own_block")
        dimensions = self._dimensions

        def score_block_pair(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
            if not len(query_block) or not len(vector_block):
                return MATCHES_SCHEMA.empty_table()
            blocks = Vectors.of(query_block, dimensions), Vectors.of(
                vector_block, dimensions
            )
            return pa.Table.from_batches([Matches.between(*blocks, count).pack()])

        return merge_matches(
            query_groups.cogroup(vector_groups).applyInArrow(
                score_block_pair, from_arrow_schema(MATCHES_SCHEMA)
            ),
            count,
        )

    def tune(
        self, queries: DataFrame, count: int, recall: float, sample_rows: int = 256
    ) -> TuningResult:
        """Find the smallest ratio that reaches `recall` on up to `sample_rows` queries, against brute-force search."""
        valid_df, metrics = checkpoint_and_measure(
            _filter_valid_vectors(queries), rows=F.count("*")
        )
        sample = Vectors.of(
            _sample(valid_df, metrics["rows"], sample_rows), self._dimensions
        )
        ground_truth = self._lists_of_true_neighbours(sample, count)
        if not ground_truth:
            return TuningResult(CANDIDATE_RATIOS[-1], 1.0, 1.0)

        def evaluate_ratio(ratio: float) -> TuningResult:
            probed_lists = defaultdict(set)
            for query_id, list_ids in zip(
                sample.ids.tolist(),
                _select_probe_lists(self.graph, sample, ratio, count),
                strict=True,
            ):
                probed_lists[query_id].update(list_ids.tolist())
            hits = [
                not probed_lists[query_id].isdisjoint(list_ids)
                for query_id, list_ids in ground_truth
            ]
            postings_scanned = [
                self.postings[list(list_ids)].sum()
                for list_ids in probed_lists.values()
            ]
            return TuningResult(
                ratio,
                float(np.mean(hits)),
                float(np.mean(postings_scanned) / self.postings.sum()),
            )

        return evaluate_ratio(
            CANDIDATE_RATIOS[
                bisect_left(
                    CANDIDATE_RATIOS[:-1],
                    recall,
                    key=lambda ratio: evaluate_ratio(ratio).recall,
                )
            ]
        )

    @property
    def _dimensions(self) -> int:
        return self.graph.centroids.shape[1] - 1

    def _lists_of_true_neighbours(
        self, queries: Vectors, count: int
    ) -> list[tuple[int, list[int]]]:
        """Return (query id, posting list ids) for each exact top-`count` neighbour of a small set of queries."""
        queries_bc = self.rows.sparkSession.sparkContext.broadcast(queries)
        exact_df = merge_matches(
            map_batches(
                self.rows,
                partial(_brute_force_search, queries_bc, count),
                MATCHES_SCHEMA,
            ),
            count,
        )
        postings_df = self.rows.join(
            broadcast(checkpoint(exact_df)), "vec_id"
        ).withColumn("list", explode("lists"))
        neighbour_lists_df = postings_df.groupBy("query_id", "vec_id").agg(
            collect_set("list").alias("lists")
        )
        return [
            tuple(row)
            for row in neighbour_lists_df.select("query_id", "lists").collect()
        ]


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int, recall: float = 0.97
) -> DataFrame:
    """Index `vectors`, tune the search for `recall` and run it for all `queries`; see `VectorIndex` for details."""
    index = VectorIndex.build(vectors)
    return index.search(queries, count, index.tune(queries, count, recall).ratio)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(embedding, lambda x: F.abs(x) < float("inf"))
    valid_df = vectors.where(
        col("vec_id").isNotNull() & is_finite & exists(embedding, lambda x: x != 0)
    )
    return valid_df.select(col("vec_id").cast("long"), embedding.alias("embedding"))


def _sample(rows: DataFrame, count: int, size: int) -> pa.Table:
    """Sample at most `size` of the `count` rows by hash, pre-filtering to keep the sort small."""
    row_hash = xxhash64("vec_id", "embedding")
    sample = (
        rows.where(pmod(row_hash, lit(count // (2 * size) + 1)) == 0)
        .orderBy(row_hash)
        .limit(size)
        .toArrow()
    )
    return sample if len(sample) else rows.orderBy(row_hash).limit(size).toArrow()


def _lift_to_unit_sphere(scaled_vectors: np.ndarray) -> np.ndarray:
    extra_component = np.sqrt(
        np.maximum(1 - np.einsum("ij,ij->i", scaled_vectors, scaled_vectors), 0)
    )
    return np.hstack([scaled_vectors, extra_component[:, None]], dtype=np.float32)


def _select_probe_lists(
    graph: CentroidGraph, queries: Vectors, ratio: float, count: int
) -> list[np.ndarray]:
    norms = np.maximum(
        np.linalg.norm(queries.values, axis=1, keepdims=True), np.finfo(float).tiny
    )
    return [
        graph.select(point, ratio, count + 1)
        for point in _lift_to_unit_sphere(queries.values / norms)
    ]


def _probe(
    graph: Broadcast, ratio: float, count: int, batch: pa.RecordBatch
) -> pa.Array:
    queries = Vectors.of(batch, graph.value.centroids.shape[1] - 1)
    return pa.array(
        _select_probe_lists(graph.value, queries, ratio, count), LISTS_FIELD.type
    )


def _assign_batch_to_lists(
    centroids: Broadcast,
    longest: float,
    replicas: int,
    ratio: float,
    batch: pa.RecordBatch,
) -> pa.Array:
    points = _lift_to_unit_sphere(
        Vectors.of(batch, centroids.value.shape[1] - 1).values / longest
    )
    list_ids = assign_lists(points, centroids.value, replicas, ratio)
    offsets = np.concatenate([[0], np.cumsum((list_ids >= 0).sum(axis=1))])
    return pa.ListArray.from_arrays(offsets, list_ids[list_ids >= 0].astype(np.int32))


def _split_batches(batches: Batches) -> Batches:
    return (
        batch.slice(start, BLOCK_VECTORS)
        for batch in batches
        for start in range(0, len(batch), BLOCK_VECTORS)
    )


def _with_lists(
    rows: DataFrame, select_lists: Callable[[pa.RecordBatch], pa.Array]
) -> DataFrame:
    def add_lists(batches: Batches) -> Batches:
        return (
            block.append_column(LISTS_FIELD, select_lists(block))
            for block in _split_batches(batches)
        )

    return checkpoint(
        map_batches(rows, add_lists, to_arrow_schema(rows.schema).append(LISTS_FIELD))
    )


def _list_sizes(rows: DataFrame, num_lists: int) -> np.ndarray:
    """Count the rows assigned to each posting list, and the rows for which it is the primary (first) list."""
    exploded_df = rows.select(posexplode("lists").alias("place", "list"))
    sizes = np.zeros((2, num_lists), np.int64)
    for list_id, *counts in (
        exploded_df.groupBy("list")
        .agg(F.count("*"), count_if(col("place") == 0))
        .collect()
    ):
        sizes[:, list_id] = counts
    return sizes


def _replicate_for_block_join(
    rows: DataFrame, own_block_counts: np.ndarray, other_block_counts: np.ndarray
) -> DataFrame:
    """Hash-partition each list's rows into blocks, replicating them for each of that list's blocks on the other side."""
    num_own_blocks, num_other_blocks = (
        long_array(counts)[col("list")]
        for counts in (own_block_counts, other_block_counts)
    )
    exploded_df = rows.select(
        "vec_id", "embedding", explode("lists").alias("list")
    ).where(num_other_blocks > 0)
    partitioned_df = exploded_df.withColumn(
        "own_block", pmod(xxhash64("vec_id", "embedding"), num_own_blocks)
    )
    return partitioned_df.withColumn(
        "other_block", explode(sequence(lit(0), num_other_blocks - 1))
    )


def _brute_force_search(queries: Broadcast, count: int, batches: Batches) -> Batches:
    """Yield the exact top matches within one partition for a small set of queries."""
    top_matches = []
    for block in _split_batches(batches):
        block_matches = Matches.between(
            queries.value, Vectors.of(block, queries.value.values.shape[1]), count
        )
        top_matches = [
            Matches.unpack(*top_matches, block_matches.pack()).best(count).pack()
        ]
    yield from top_matches
