"""Pack documents into training sequences, in an order that keeps similar documents together.

Each document is embedded by a low-dimensional random projection of its hashed token counts. Documents are range-sorted
by the Hilbert index of that embedding and concatenated, and the token stream is split into sequences. The running
totals are global, so only the final sequence is padded.
"""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from starmill.llm.documents import text_or_empty
from starmill.llm.hilbert import INDEX_BITS, hilbert_index
from starmill.llm.runs import sort_into_runs
from starmill.llm.tasks import Batches, map_batches
from starmill.llm.tokens import encoder_of
from starmill.llm.words import extend_hashes, slice_by_bytes, span_indices
from starmill.storage.scratch import new_scratch_path

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_BITS_PER_DIMENSION = 16
TEXT_SLICE_BYTES = 1 << 22

ENCODED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "curve": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
PIECE_POSITION_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
)
PIECES_SCHEMA = pa.schema(
    {**dict.fromkeys(PIECE_POSITION_COLUMNS, pa.int64()), "ids": pa.binary()}
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 4096,
    dimensions: int = 4,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece. Each token is in exactly one piece.

    A piece has `doc_id`, its `start` in the document, its `length`, the document's `doc_tokens`, its `sequence_id`,
    its `offset` in that sequence, and its token `ids` as little-endian 32-bit integers. Each text is tokenized in full
    and followed by `end_id`, so a null or empty text yields only that token. Duplicate rows and rows with a null id
    are packed like any other. Ties on the Hilbert index are broken by `doc_id`. Other columns are ignored.

    `tokenizer_file` is read on the driver and broadcast. Texts are tokenized once, and token ids are shuffled once.
    """
    spark = docs.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    encoded_df = map_batches(
        texts_df, partial(_encode, tokenizer_bc, end_id, dimensions), ENCODED_SCHEMA
    )

    scratch_path = new_scratch_path(spark, "tokens")
    encoded_df.withColumn("row", monotonically_increasing_id()).write.parquet(
        scratch_path, compression="zstd"
    )
    staged_df = spark.read.parquet(scratch_path)
    sorted_df = sort_into_runs(
        staged_df, staged_df, ["curve", "doc_id", "row"], col("doc_tokens")
    )
    return map_batches(
        sorted_df.select("doc_id", "doc_tokens", "before", "ids"),
        partial(_split_at_sequence_boundaries, sequence_length),
        PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, unpadded `tokens` count, piece `doc_ids` and `offsets`, and `ids`.

    Token ids are padded to `sequence_length`, unless the token count is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_pieces.alias("pieces")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = rpad(
        token_ids,
        sequence_length * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences_df.select(
        "sequence_id",
        "tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        when(bit_count("tokens") == 1, token_ids).otherwise(padded_ids).alias("ids"),
    )


def _encode(
    definition: Broadcast, end_id: int, dimensions: int, batches: Batches
) -> Batches:
    encoder = encoder_of(definition.value)
    projection = _projection_matrix(
        max(encoder.vocabulary_size, end_id + 1), dimensions
    )
    for batch in batches:
        for docs in (
            batch[row_slice]
            for row_slice in slice_by_bytes(batch["text"], TEXT_SLICE_BYTES)
        ):
            token_ids, token_counts = encoder.encode(docs["text"])
            token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id)
            token_counts = token_counts + 1
            columns = [
                docs["doc_id"],
                _hilbert_positions(token_ids, token_counts, projection),
                token_counts,
                _split_token_ids(token_ids, token_counts),
            ]
            yield pa.record_batch(columns, ENCODED_SCHEMA)


def _split_token_ids(token_ids: np.ndarray, token_counts: np.ndarray) -> list[bytes]:
    return [
        chunk.tobytes() for chunk in np.split(token_ids, np.cumsum(token_counts)[:-1])
    ]


def _projection_matrix(vocabulary_size: int, dimensions: int) -> np.ndarray:
    """Build a random projection matrix by hashing each (dimension, token id) pair to a weight between -1 and 1."""
    token_ids = np.arange(vocabulary_size, dtype=np.uint64)
    axes = np.arange(dimensions, dtype=np.uint64)[:, None]
    hashes = extend_hashes(
        extend_hashes(extend_hashes(token_ids, np.uint64(1)), axes), axes
    )
    return hashes.view(np.int64) / 2.0**63


def _hilbert_positions(
    token_ids: np.ndarray, token_counts: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Return the Hilbert index of each document's embedding, L2-normalised so only its token distribution matters."""
    starts = np.cumsum(token_counts) - token_counts
    bits = min(INDEX_BITS // len(projection), MAX_BITS_PER_DIMENSION)
    points = np.stack(
        [np.add.reduceat(weights[token_ids], starts) for weights in projection], axis=1
    )
    points /= np.maximum(
        np.linalg.norm(points, axis=1, keepdims=True), np.finfo(float).tiny
    )
    return hilbert_index(np.rint((points + 1) / 2 * ((1 << bits) - 1)), bits)


def _split_at_sequence_boundaries(sequence_length: int, batches: Batches) -> Batches:
    """Split each document at sequence boundaries, using `before` as its offset in the global token stream."""
    for batch in batches:
        for docs in (batch[row_slice] for row_slice in slice_by_bytes(batch["ids"])):
            doc_starts = docs["before"].to_numpy()
            token_counts = docs["doc_tokens"].to_numpy()
            first_sequence_ids = doc_starts // sequence_length
            piece_counts = (
                (doc_starts + token_counts - 1) // sequence_length
                - first_sequence_ids
                + 1
            )
            doc_idx = np.repeat(np.arange(len(docs)), piece_counts)
            sequence_ids = span_indices(first_sequence_ids, piece_counts)
            piece_starts = np.maximum(
                doc_starts[doc_idx], sequence_ids * sequence_length
            )
            piece_lengths = (
                np.minimum(
                    (doc_starts + token_counts)[doc_idx],
                    (sequence_ids + 1) * sequence_length,
                )
                - piece_starts
            )

            bytes_per_token = (
                pc.sum(pc.binary_length(docs["ids"])).as_py() // token_counts.sum()
            )
            token_ids = np.frombuffer(
                b"".join(docs["ids"].to_pylist()), f"u{bytes_per_token}"
            ).astype(TOKEN_ID_DTYPE)
            position_columns = [
                piece_starts - doc_starts[doc_idx],
                piece_lengths,
                token_counts[doc_idx],
                sequence_ids,
                piece_starts % sequence_length,
            ]
            yield pa.record_batch(
                [
                    docs["doc_id"].take(doc_idx),
                    *position_columns,
                    _split_token_ids(token_ids, piece_lengths),
                ],
                PIECES_SCHEMA,
            )
