"""Tests for approximate nearest neighbour search against a brute-force reference."""

from collections import defaultdict

import numpy as np
import pytest

from starmill.llm import neighbours
from starmill.llm.centroids import (
    CentroidGraph,
    assign_lists,
    balanced_centroids,
    boundary_ratio,
    nearest_centroids,
)
from starmill.llm.queries import nearest_embeddings
from starmill.llm.top_matches import Matches, Vectors
from tests.llm.corpora import EDGE_CASE_EMBEDDINGS, create_corpus_df, read_records


def brute_force_neighbours(vectors):
    def rank_neighbours(query_id):
        return sorted(
            (-float(vectors[query_id] @ vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )

    return {
        query_id: rank_neighbours(query_id)[:20]
        for query_id in vectors
        if query_id % 20 == 0
    }


def collect_ranked_neighbours(result_df):
    matches_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(result_df.collect()):
        matches_by_query[query_id].append((-score, vec_id))
        assert rank == len(matches_by_query[query_id])
    return matches_by_query


def recall(actual, expected):
    return np.mean(
        [
            vec_id in {match_id for _, match_id in actual[query_id]}
            for query_id, top_k in expected.items()
            for _, vec_id in top_k
        ]
    )


def random_unit_vectors(count, dimensions):
    points = (
        np.random.default_rng(0).normal(size=(count, dimensions)).astype(np.float32)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_sample_search_meets_recall_target_with_exact_scores(spark, larger_dir):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_records(larger_dir, "embeddings")
    }
    actual = collect_ranked_neighbours(nearest_embeddings(spark, larger_dir))
    expected = brute_force_neighbours(vectors)
    assert actual.keys() == expected.keys()
    assert recall(actual, expected) >= 0.9
    for query_id, matches in actual.items():
        assert len(matches) == 20 and matches == sorted(matches)
        assert all(
            -neg_score == pytest.approx(vectors[query_id] @ vectors[match_id], 1e-12)
            for neg_score, match_id in matches
        )


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark, odd_corpus):
    valid_vectors = {
        vec_id: np.pad(vector, (0, 3 - len(vector)))
        for vec_id, vector in EDGE_CASE_EMBEDDINGS[:17]
    }
    assert collect_ranked_neighbours(
        nearest_embeddings(spark, odd_corpus)
    ) == brute_force_neighbours(valid_vectors)


def test_recall_with_varying_norms_and_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 200)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 30)
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(30, 12))[rng.integers(30, size=6000)] + rng.normal(
        0, 0.3, (6000, 12)
    )
    embeddings = (
        (embeddings * rng.lognormal(0, 0.2, (6000, 1))).astype(np.float32).astype(float)
    )
    embeddings[::3] = embeddings[0] * 2
    vectors_df = create_corpus_df(
        spark, "embeddings", list(enumerate(embeddings.tolist()))
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")

    index = neighbours.VectorIndex.build(vectors_df, sample_rows=2000)
    tuning = index.tune(queries_df, 20, recall=0.97, sample_rows=60)
    assert (
        index.rows.count() == index.graph.own_rows.sum() == 6000 < index.postings.sum()
    )
    assert tuning.recall >= 0.97 and tuning.share < 0.5
    assert (
        recall(
            collect_ranked_neighbours(index.search(queries_df, 20, tuning.ratio)),
            brute_force_neighbours(dict(enumerate(embeddings))),
        )
        >= 0.9
    )


def test_deduplicates_matches_by_id_keeping_highest_score():
    vectors = Vectors(
        np.array([1, 1, 1, 2, 3, 9]),
        np.array([[5.0], [7.0], [6.0], [2.0], [1.0], [8.0]]),
    )
    matches = Matches.between(Vectors(np.array([9]), np.array([[1.0]])), vectors, 2)
    assert (matches.vec_id.tolist(), matches.score.tolist()) == ([1, 2], [7.0, 2.0])


def test_posting_lists_are_balanced_on_skewed_data():
    points = random_unit_vectors(8000, 8)
    points[:6000] = points[0] + 0.2 * points[:6000]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    sizes = np.bincount(
        nearest_centroids(points, balanced_centroids(points, 50), 1)[0][:, 0],
        minlength=50,
    )
    assert sizes.max() < 2 * sizes.mean()


def test_only_boundary_points_are_replicated():
    centroids = np.array([[0.0, 0.0], [2.0, 0.0], [2.0, 0.01], [9.0, 9.0]])
    assignments = assign_lists(
        np.array([[0.1, 0.0], [0.99, 0.0]]), centroids, replicas=4, ratio=1.1
    )
    assert [row[row >= 0].tolist() for row in assignments] == [[0], [0, 1]]


@pytest.mark.parametrize("dimensions", [4, 16, 128])
def test_replication_factor_matches_target_across_dimensions(dimensions):
    points = random_unit_vectors(4000, dimensions)
    centroids = balanced_centroids(points, 60)
    assignments = assign_lists(
        points, centroids, 4, boundary_ratio(points, centroids, 4, share=0.25)
    )
    assert (assignments[:, 0] >= 0).all()
    assert (assignments >= 0).sum() / len(points) == pytest.approx(1.25, abs=0.02)


def test_probes_duplicate_cluster_even_when_diffuse_clusters_are_closer():
    query = np.eye(3)[0]
    duplicate_centroid = [0.4, np.sqrt(1 - 0.4**2), 0.0]
    centroids = np.array([[0.1, 0.0, 0.2], [0.0, 0.0, -0.2], duplicate_centroid])
    assert CentroidGraph.of(centroids, np.full(3, 100)).select(
        query, 1.05, 20
    ).tolist() == [0, 2]


def test_graph_selects_posting_lists_within_distance_ratio():
    points = random_unit_vectors(2100, 6)
    graph = CentroidGraph.of(points[:2000], np.full(2000, 10))
    for point in points[2000:]:
        distances = np.linalg.norm(graph.centroids - point, axis=1)
        assert set(graph.select(point, 1.5, 1)) == set(
            np.flatnonzero(distances <= 1.5 * distances.min())
        )
        assert (
            graph.select(point, 1.0, 25).tolist() == np.argsort(distances)[:3].tolist()
        )
    assert len(graph.select(points[-1], float("inf"), 1)) == 2000
