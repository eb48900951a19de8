"""Fold assignment and size-limited sampling for training classifiers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, crc32, lit, octet_length, xxhash64

from starmill.llm.documents import text_or_empty
from starmill.storage.scratch import checkpoint

MIN_TEXTS_IN_FULL_SAMPLE = 16


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


@dataclass(frozen=True)
class Examples:
    """Untruncated training texts and their binary labels (0 or 1)."""

    texts: pa.Array
    labels: np.ndarray


def sample_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> Examples:
    """Sample up to `max_rows` labelled documents and `max_bytes` of text, selected and ordered by hash.

    `labels` must have `doc_id` and `label`; rows with a null id or a label other than 0 or 1 are ignored. Rows are
    deduplicated, and a document with both labels yields one example per label. Texts larger than a sixteenth of
    `max_bytes` are skipped. The sample does not depend on how either table is partitioned.
    """
    valid_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .filter(col("label").isin(0, 1))
        .distinct()
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "label").limit(max_rows)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = checkpoint(
        texts.select(
            xxhash64("doc_id", "text", "label").alias("turn"),
            octet_length("text").alias("size"),
            "text",
            "label",
        ).filter(col("size") <= max_bytes // MIN_TEXTS_IN_FULL_SAMPLE)
    )

    sizes = (
        examples.select("turn", "size")
        .distinct()
        .orderBy("turn")
        .limit(max_rows)
        .toArrow()
    )
    selected_hashes = sizes["turn"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_bytes
    ]
    within_budget = (
        col("turn") <= int(selected_hashes[-1]) if len(selected_hashes) else lit(False)
    )
    sample = examples.filter(within_budget).distinct().toArrow().sort_by("turn")
    return Examples(sample["text"].combine_chunks(), sample["label"].to_numpy())
