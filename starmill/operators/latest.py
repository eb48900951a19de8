"""Deduplication to the latest record of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep each key's greatest row by `order`, then by the remaining columns; null is lowest.

    This is an aggregate rather than a window, so a hot key shrinks to one row per task before the shuffle, and
    it works on a stream too. The `order` columns have an aggregate of their own, so that a query that uses only
    them does not read the rest.
    """
    rest = [name for name in rows.columns if name not in keys and name not in order]
    latest = rows.groupBy(*keys).agg(
        F.max(struct(*order)).alias("_leading"),
        F.max(struct(*order, *rest)).alias("_whole"),
    )
    return latest.select(
        *keys, "_leading.*", *(f"_whole.{name}" for name in rest)
    ).select(*rows.columns)
