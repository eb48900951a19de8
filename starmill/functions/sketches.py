"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, when, xxhash64

# HyperLogLog with 2^14 registers: a standard error below 1%, in at most 16 KB per group.
HLL_LG_CONFIG_K = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into an HLL sketch. Values are hashed first to support any type and empty strings."""
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), HLL_LG_CONFIG_K
    )
