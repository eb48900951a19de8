"""Helpers for document tables, which have a `doc_id`, a `text` and any other columns.

Ids may be null or duplicated, so rows are identified by a composite key of id and text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from starmill.operators.lookup import Lookup

ROW_KEYS = ("id_key", "text_key")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with the empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def row_keys() -> list[Column]:
    """Return the non-null hashes of `doc_id` and `text` that together identify a document."""
    return [
        xxhash64(column).alias(name)
        for name, column in zip(ROW_KEYS, ("doc_id", "text"), strict=True)
    ]


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose row keys are not in `keys`, preserving all columns."""
    return _join_on_row_keys(docs, keys, "left_anti").select("row.*")


def select_distinct_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose row keys are in `keys`, deduplicated on those keys and preserving all columns."""
    return (
        _join_on_row_keys(docs, keys, "left_semi")
        .dropDuplicates(list(ROW_KEYS))
        .select("row.*")
    )


def _join_on_row_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keyed_docs = docs.select(struct("*").alias("row"), *row_keys())
    return Lookup(keys.select(*ROW_KEYS), *ROW_KEYS).join_sparse(keyed_docs, how)
