"""The in-memory part of a vector index: balanced centroids and a proximity graph for nearest-centroid search."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BISECTION_ITERATIONS = 8
REFINEMENT_ITERATIONS = 6
GRAPH_NEIGHBOURS = 16
ENTRY_POINTS = 16
BEAM_WIDTH = 16
SAME_DIRECTION_THRESHOLD = 0.25
DISTANCE_BATCH_SIZE = 1 << 20
# Keeps distance ratios well defined when a point coincides with a centroid.
MIN_DISTANCE = 1e-6


def balanced_centroids(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Return the centroids of `num_clusters` similarly sized clusters, with nearby centroids mostly adjacent.

    Centroids are initialised by bisecting k-means with fixed split sizes. A few k-means iterations then refine the
    boundaries, using a per-cluster penalty that grows while the cluster is oversized.
    """
    centroids, penalties = np.array(_bisect_clusters(points, num_clusters)), np.zeros(
        num_clusters, np.float32
    )
    for _ in range(REFINEMENT_ITERATIONS):
        labels = np.concatenate(
            [
                (block + penalties).argmin(axis=1)
                for block in _distance_blocks(points, centroids)
            ]
        )
        sizes = np.bincount(labels, minlength=num_clusters)
        sums = np.stack(
            [np.bincount(labels, axis, num_clusters) for axis in points.T], axis=1
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        variance = np.maximum(1 - (centroids**2).sum(axis=1), 0) / points.shape[1]
        penalties += variance * np.log((sizes + 1) / (sizes.mean() + 1))
    return centroids


def nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of up to `k` nearest centroids for each point, nearest first."""
    k, results = min(k, len(centroids)), []
    for block in _distance_blocks(points, centroids):
        top_k = np.argpartition(block, k - 1, axis=1)[:, :k]
        top_k = np.take_along_axis(
            top_k, np.take_along_axis(block, top_k, 1).argsort(axis=1), 1
        )
        results.append(
            (top_k, np.sqrt(np.maximum(np.take_along_axis(block, top_k, 1), 0)))
        )
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def boundary_ratio(
    points: np.ndarray, centroids: np.ndarray, replicas: int, share: float
) -> float:
    """Estimate the distance ratio (at least 1) at which `assign_lists` adds about `share` replicas per distinct point.

    A fixed ratio would not work: as dimensionality grows, more centroids are nearly equidistant from any point.
    """
    _, distances = nearest_centroids(np.unique(points, axis=0), centroids, replicas)
    distances = np.maximum(distances, MIN_DISTANCE)
    ratios = np.sort(distances / distances[:, :1], axis=None)
    return float(ratios[: int((1 + share) * len(distances))][-1])


def assign_lists(
    points: np.ndarray, centroids: np.ndarray, replicas: int, ratio: float
) -> np.ndarray:
    """Return a row of posting list ids per point: its nearest centroid, then its replicas, with -1 in unused slots.

    A boundary point is replicated to the centroids within `ratio` times its nearest distance. A centroid is skipped
    if the point is already assigned to one in nearly the same direction, since queries that probe one of the two
    lists tend to probe both.
    """
    list_ids, distances = nearest_centroids(points, centroids, 2 * replicas)
    assigned = distances <= ratio * distances[:, :1]
    for rank in range(1, list_ids.shape[1]):
        for prev_rank in range(rank):
            separation = np.linalg.norm(
                centroids[list_ids[:, rank]] - centroids[list_ids[:, prev_rank]], axis=1
            )
            assigned[:, rank] &= ~assigned[:, prev_rank] | (
                separation > SAME_DIRECTION_THRESHOLD * distances[:, rank]
            )
        assigned[:, rank] &= assigned[:, :rank].sum(axis=1) < replicas
    return np.where(assigned, list_ids, -1)


@dataclass(frozen=True)
class CentroidGraph:
    """A proximity graph over `centroids`. `links` holds adjacency lists; `own_rows` counts rows by nearest centroid."""

    centroids: np.ndarray
    links: np.ndarray
    own_rows: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray, own_rows: np.ndarray) -> "CentroidGraph":
        """Link each centroid to its nearest neighbours and, to connect distant clusters, to offsets 1, 2, 4, etc."""
        near, _ = nearest_centroids(centroids, centroids, GRAPH_NEIGHBOURS + 1)
        far = (
            np.arange(len(centroids))[:, None]
            + (1 << np.arange(len(centroids).bit_length()))
        ) % len(centroids)
        return cls(centroids, np.hstack([near, far]), own_rows)

    def select(self, query: np.ndarray, ratio: float, min_rows: int) -> np.ndarray:
        """Select the posting lists within `ratio` times the nearest distance, plus more as needed to reach `min_rows`.

        Replicas do not count towards `min_rows`. A beam search starts at the entry points and expands each centroid
        that is currently selected or among the nearest found. Distances are computed only for visited centroids.

        The centroid of a tight cluster, such as a group of duplicates, has a larger norm than that of a loose one, so
        distance ranks it too low. The visited list with the highest mean inner product is therefore always included.
        """
        visited = np.zeros(len(self.centroids), bool)
        expanded = visited.copy()
        nodes = np.empty(0, np.int64)
        distances = np.empty(0)
        frontier = np.arange(
            0, len(self.centroids), max(len(self.centroids) // ENTRY_POINTS, 1)
        )
        while len(frontier):
            visited[frontier] = True
            distances = np.concatenate(
                [distances, np.linalg.norm(self.centroids[frontier] - query, axis=1)]
            )
            order = np.argsort(distances, kind="stable")
            nodes = np.concatenate([nodes, frontier])[order]
            distances = distances[order]
            num_in_range = np.searchsorted(
                distances, ratio * max(distances[0], MIN_DISTANCE), "right"
            )
            num_selected = max(
                num_in_range,
                np.searchsorted(np.cumsum(self.own_rows[nodes]), min_rows) + 1,
            )
            beam = nodes[: max(num_selected, BEAM_WIDTH)]
            neighbours = self.links[beam[~expanded[beam]]]
            expanded[beam] = True
            frontier = np.unique(neighbours[~visited[neighbours]])
        best = np.argmax(self.centroids[nodes] @ query)
        return (
            nodes[:num_selected]
            if best < num_selected
            else np.append(nodes[:num_selected], nodes[best])
        )


def _bisect_clusters(points: np.ndarray, k: int) -> list[np.ndarray]:
    if k == 1:
        return [points.mean(axis=0)]
    left_size = len(points) * (k // 2) // k
    direction = points[-1] - points[0]
    for _ in range(BISECTION_ITERATIONS):
        is_left = np.zeros(len(points), bool)
        is_left[np.argpartition(points @ direction, left_size)[:left_size]] = True
        direction = (
            np.where(is_left, -1 / left_size, 1 / (len(points) - left_size)).astype(
                points.dtype
            )
            @ points
        )
    return _bisect_clusters(points[is_left], k // 2) + _bisect_clusters(
        points[~is_left], k - k // 2
    )


def _distance_blocks(points: np.ndarray, centroids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the squared distances from each batch of points to all centroids."""
    batch_size = max(DISTANCE_BATCH_SIZE // len(centroids), 1)
    squared_norms = (centroids**2).sum(axis=1)
    for block in (
        points[start : start + batch_size]
        for start in range(0, len(points), batch_size)
    ):
        yield (block**2).sum(
            axis=1, keepdims=True
        ) - 2 * block @ centroids.T + squared_norms
