"""Top-k inner product search between blocks of queries and blocks of vectors, with results merged per query."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, posexplode

from starmill.llm.tasks import Batches, map_batches

# Far above the relative rounding error of any inner product.
ROUNDING_TOLERANCE = 1e-11
COMPONENT_BATCH_SIZE = 1 << 20
MATCHES_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.list_(pa.int64()),
        "score": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class Vectors:
    """A block of vectors: `ids` and a float64 `values` matrix with one row per id."""

    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table, dimensions: int) -> "Vectors":
        """Build from the `vec_id` and `embedding` columns, zero-padding or truncating to `dimensions`.

        Truncation is safe because the extra components would only be multiplied by zeros.
        """
        embeddings = pc.list_slice(batch["embedding"], 0, dimensions)
        values = np.zeros((len(batch), dimensions))
        has_value = (
            np.arange(dimensions) < pc.list_value_length(embeddings).to_numpy()[:, None]
        )
        values[has_value] = pc.list_flatten(embeddings).to_numpy()
        return cls(batch["vec_id"].to_numpy(), values)


@dataclass(frozen=True)
class Matches:
    """Parallel arrays of query ids, vector ids and their inner product scores."""

    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    @classmethod
    def between(cls, queries: Vectors, vectors: Vectors, count: int) -> "Matches":
        """Return the top `count` matches for each query, excluding its own id.

        Candidates are selected by matrix multiplication. Its rounding depends on a vector's position in the block, so
        they are rescored pairwise to ensure that identical vectors tie exactly, even across blocks.
        """
        approx_scores = queries.values @ vectors.values.T
        not_self = queries.ids[:, None] != vectors.ids
        approx_scores[~not_self] = -np.inf
        cutoff_idx = max(len(np.unique(vectors.ids)) - count, 0)
        tolerance = (
            ROUNDING_TOLERANCE
            * np.linalg.norm(queries.values, axis=1)
            * np.linalg.norm(vectors.values, axis=1).max()
        )
        query_idx, vec_idx = np.nonzero(
            not_self
            & (
                approx_scores
                >= (
                    np.partition(approx_scores, cutoff_idx, axis=1)[:, cutoff_idx]
                    - tolerance
                )[:, None]
            )
        )

        scores = np.empty(len(query_idx))
        batch_size = max(COMPONENT_BATCH_SIZE // queries.values.shape[1], 1)
        for pairs in (
            slice(start, start + batch_size)
            for start in range(0, len(query_idx), batch_size)
        ):
            scores[pairs] = (
                queries.values[query_idx[pairs]] * vectors.values[vec_idx[pairs]]
            ).sum(axis=1)
        return cls(queries.ids[query_idx], vectors.ids[vec_idx], scores).best(count)

    @classmethod
    def unpack(cls, *batches: pa.RecordBatch) -> "Matches":
        """Flatten batches produced by `pack` back into individual matches."""
        combined = pa.concat_batches([batch.cast(MATCHES_SCHEMA) for batch in batches])
        query_id = np.repeat(
            combined["query_id"].to_numpy(),
            combined["vec_id"].value_lengths().to_numpy(),
        )
        return cls(
            query_id,
            combined["vec_id"].flatten().to_numpy(),
            combined["score"].flatten().to_numpy(),
        )

    def best(self, count: int) -> "Matches":
        """Keep the top `count` distinct vector ids per query, ordered by descending score, then ascending id."""
        by_pair = self._take(np.lexsort((-self.score, self.vec_id, self.query_id)))
        distinct = by_pair._take(
            _change_mask(by_pair.query_id) | _change_mask(by_pair.vec_id)
        )
        ranked = distinct._take(np.lexsort((-distinct.score, distinct.query_id)))
        return ranked._take(
            np.arange(len(ranked.score))
            - np.searchsorted(ranked.query_id, ranked.query_id)
            < count
        )

    def pack(self) -> pa.RecordBatch:
        """Convert the output of `best` to a record batch with one row per query."""
        starts = np.flatnonzero(_change_mask(self.query_id))
        offsets = pa.array(np.append(starts, len(self.score)), pa.int32())
        list_columns = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (self.vec_id, self.score)
        ]
        return pa.record_batch([self.query_id[starts], *list_columns], MATCHES_SCHEMA)

    def _take(self, indexer: np.ndarray) -> "Matches":
        return Matches(
            self.query_id[indexer], self.vec_id[indexer], self.score[indexer]
        )


def merge_matches(packed_matches: DataFrame, count: int) -> DataFrame:
    """Merge packed rows into the top `count` matches per query, as `query_id`, `rank`, `vec_id` and `score`.

    Rows are streamed in `query_id` order, so memory use does not depend on the number of rows per query.
    """
    by_query = packed_matches.repartition("query_id").sortWithinPartitions("query_id")
    merged = map_batches(by_query, partial(_merge_top_k, count), MATCHES_SCHEMA)
    ranked = merged.select(
        "query_id", posexplode(arrays_zip("vec_id", "score")).alias("place", "match")
    )
    return ranked.select(
        "query_id", (col("place") + 1).alias("rank"), "match.vec_id", "match.score"
    )


def _merge_top_k(count: int, batches: Batches) -> Batches:
    carryover = []
    for batch in batches:
        merged = Matches.unpack(*carryover, batch).best(count).pack()
        carryover = [merged[-1:]]
        yield merged[:-1]
    yield from carryover


def _change_mask(values: np.ndarray) -> np.ndarray:
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed
