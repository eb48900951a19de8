"""Near-duplicate detection using SimHash fingerprints of word shingles.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002). Texts are read once. Identical
fingerprints are then aggregated into one row, so any number of copies costs no more to match than one document.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct
from xxhash import xxh64_intdigest

from starmill.llm.documents import (
    ROW_KEYS,
    select_distinct_documents,
    row_keys,
    text_or_empty,
    exclude_documents,
)
from starmill.llm.hamming import FINGERPRINT_BITS, find_spanning_edges
from starmill.llm.tasks import apply_text_udf
from starmill.operators.components import connected_components
from starmill.operators.lookup import Lookup
from starmill.storage.scratch import checkpoint, checkpoint_and_measure

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_ROWS = 8192
SHINGLE_BATCH_SIZE = np.iinfo(np.uint16).max


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return `doc_id`, the 64-bit `fingerprint` and `component_id` for every input row, including duplicates.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than `shingle_words` forms a
    single shingle. Null, empty and blank texts get fingerprint 0, which is matched like any other. Two fingerprints
    are connected if their Hamming distance is at most `max_distance`. `component_id` is the smallest id in the
    connected component, and is null only if all of its ids are null. Other columns are ignored, and `tile_rows` does
    not affect the result.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    grouped = _with_group_representative(
        fingerprints, col("doc_id"), max_distance, tile_rows
    )
    return grouped.select(
        "doc_id", "fingerprint", coalesce("leader", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by `near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the text, and
    arbitrarily among rows with the same id and text.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words, *row_keys())
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    members = _with_group_representative(
        fingerprints, sort_key, max_distance, tile_rows
    ).filter(col("leader").isNotNull())
    is_duplicated_leader = col("leads") & (col("count") > 1)
    key_counts, metrics = checkpoint_and_measure(
        members.groupBy(*ROW_KEYS, (sort_key == col("leader")).alias("leads")).count(),
        repeated_leaders=count_if(is_duplicated_leader),
    )
    deduplicated = exclude_documents(
        docs, key_counts.filter(~col("leads") | is_duplicated_leader)
    )
    return (
        deduplicated.union(
            select_distinct_documents(docs, key_counts.filter(is_duplicated_leader))
        )
        if metrics["repeated_leaders"]
        else deduplicated
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed integer. A bit is set if more than half of the shingle hashes have it set."""
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _fingerprint_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ],
        pa.int64(),
    )


def _fingerprint_documents(
    docs: DataFrame, shingle_words: int, *extra_columns: Column
) -> DataFrame:
    simhash = apply_text_udf(
        docs.sparkSession,
        text_or_empty(),
        partial(_fingerprint_batch, shingle_words),
        "long",
    )
    return checkpoint(
        docs.select("doc_id", simhash.alias("fingerprint"), *extra_columns)
    )


def _with_group_representative(
    fingerprints: DataFrame, sort_key: Column, max_distance: int, tile_rows: int
) -> DataFrame:
    """Add a `leader` column holding the minimum `sort_key` in the row's group, or null for single-row groups."""
    distinct, metrics = checkpoint_and_measure(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("rows")
        ),
        rows=count("*"),
    )
    components = connected_components(
        find_spanning_edges(distinct, metrics["rows"], max_distance, tile_rows)
    )
    joined = distinct.join(
        components.withColumnRenamed("node", "fingerprint").hint("merge"),
        "fingerprint",
        "left",
    )
    duplicates = checkpoint(
        joined.filter(col("component").isNotNull() | (col("rows") > 1)).select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    leaders = Lookup(
        duplicates.groupBy("component").agg(F.min("first").alias("leader")), "component"
    )
    return Lookup(
        leaders.join(duplicates).select("fingerprint", "leader"), "fingerprint"
    ).join(fingerprints)
