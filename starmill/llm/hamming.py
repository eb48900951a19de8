"""Find edges between 64-bit fingerprints within a Hamming radius, using exact tile-by-tile comparison.

The Hamming distance between two fingerprints is at least the difference between their popcounts. Each tile therefore
holds fingerprints with the same popcount, and tiles whose popcounts differ by more than the radius are never paired.

The same bound holds for the summed differences of per-segment popcounts. Larger inputs use more segments: one segment
prunes about half of all comparisons, four prune 96% and eight 99.9%. The number of segments affects which tiles are
compared, but never the result.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import comb, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from starmill.llm.tasks import Batches, long_array, map_batches
from starmill.operators.lookup import Lookup
from starmill.storage.scratch import checkpoint

FINGERPRINT_BITS = 64
MAX_SEGMENTS = 8
MAX_NEIGHBOURS = 1024
# A cell id encodes the per-segment popcounts as digits in this base.
CELL_BASE = 256
COMPARISON_BATCH_SIZE = 1 << 16
EDGES_SCHEMA = pa.schema({"fingerprint": pa.int64(), "other": pa.int64()})


def find_spanning_edges(
    fingerprints: DataFrame, num_fingerprints: int, radius: int, tile_rows: int
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within Hamming distance `radius`.

    `fingerprints` holds `num_fingerprints` distinct `fingerprint` values. Each cell is hash-partitioned into tiles of
    up to about `tile_rows` rows. A tile pair emits at most one edge per fingerprint, however many matches it has.
    """
    num_segments = _choose_segment_count(num_fingerprints, radius, tile_rows)
    with_cell = fingerprints.select(
        "fingerprint", _cell_id(col("fingerprint"), num_segments).alias("cell")
    )
    cells = Lookup(
        with_cell.groupBy("cell").agg(ceil(count("*") / tile_rows).alias("tiles")),
        "cell",
    )
    with_tile = cells.join(with_cell).withColumn(
        "tile", pmod(xxhash64("fingerprint"), "tiles")
    )
    tiles = checkpoint(
        with_tile.groupBy("cell", "tile").agg(
            collect_list("fingerprint").alias("members")
        )
    )

    offsets = long_array(
        offset for offset in _neighbour_offsets(num_segments, radius) if offset >= 0
    )
    source_tiles = tiles.toDF("home_cell", "home_tile", "visitors").withColumn(
        "step", explode(offsets)
    )
    probes = cells.join(
        source_tiles.withColumn("cell", col("home_cell") + col("step")), "inner"
    )
    first_tile = when(col("step") == 0, col("home_tile")).otherwise(0)
    pairs = probes.select(
        "visitors",
        "cell",
        explode(sequence(first_tile, col("tiles") - 1)).alias("tile"),
    )
    joined = pairs.join(tiles.hint("merge"), ["cell", "tile"]).select(
        "visitors", "members"
    )
    return map_batches(joined, partial(_compare_tiles, radius), EDGES_SCHEMA)


def _segment_bounds(num_segments: int) -> list[tuple[int, int]]:
    return list(
        pairwise(
            FINGERPRINT_BITS * index // num_segments
            for index in range(num_segments + 1)
        )
    )


def _choose_segment_count(num_fingerprints: int, radius: int, tile_rows: int) -> int:
    """Return the fewest segments for which the most likely cell fits in one tile, assuming random fingerprints."""
    for num_segments in range(1, MAX_SEGMENTS):
        max_prob = (
            prod(
                comb(stop - start, (stop - start) // 2)
                for start, stop in _segment_bounds(num_segments)
            )
            / 2**FINGERPRINT_BITS
        )
        if (
            num_fingerprints * max_prob <= tile_rows
            or _count_neighbour_cells(num_segments + 1, radius) > MAX_NEIGHBOURS
        ):
            return num_segments
    return MAX_SEGMENTS


def _count_neighbour_cells(num_segments: int, radius: int) -> int:
    return sum(
        2**k * comb(num_segments, k) * comb(radius, k) for k in range(num_segments + 1)
    )


def _cell_id(fingerprint: Column, num_segments: int) -> Column:
    popcounts = [
        bit_count(
            shiftrightunsigned(
                shiftleft(fingerprint, start), FINGERPRINT_BITS - (stop - start)
            )
        ).cast("long")
        for start, stop in _segment_bounds(num_segments)
    ]
    return sum(popcount * CELL_BASE**digit for digit, popcount in enumerate(popcounts))


def _neighbour_offsets(num_segments: int, radius: int) -> Iterator[int]:
    """Yield the id offsets between cells whose segment popcounts are within L1 distance `radius`."""
    if num_segments == 0:
        yield 0
        return
    for delta in range(-radius, radius + 1):
        yield from (
            delta + CELL_BASE * rest
            for rest in _neighbour_offsets(num_segments - 1, radius - abs(delta))
        )


def _compare_tiles(radius: int, batches: Batches) -> Batches:
    for batch in batches:
        for tile_pair in zip(batch["visitors"], batch["members"], strict=True):
            nodes, roots = _spanning_forest(
                *(tile.values.to_numpy().view(np.uint64) for tile in tile_pair), radius
            )
            if len(nodes):
                yield pa.record_batch(
                    [nodes.view(np.int64), roots.view(np.int64)], EDGES_SCHEMA
                )


def _spanning_forest(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find on the cross-tile pairs within `radius`, returning the non-root fingerprints and their roots."""
    nodes, node_ids = np.unique(np.concatenate([left, right]), return_inverse=True)
    parent = np.arange(len(nodes))
    batch_size = max(COMPARISON_BATCH_SIZE // len(right), 1)
    for start in range(0, len(left), batch_size):
        distances = np.bitwise_count(left[start : start + batch_size, None] ^ right)
        if distances.min() <= radius:
            row, column = np.divmod(np.flatnonzero(distances <= radius), len(right))
            _union_pairs(parent, node_ids[start + row], node_ids[len(left) + column])
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def _union_pairs(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair of nodes in place, compressing paths so that every node points directly to its root."""
    while (disjoint := parent[left] != parent[right]).any():
        left = parent[left[disjoint]]
        right = parent[right[disjoint]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent[:] = grandparent
