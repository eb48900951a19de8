"""Exact item co-occurrence counts that avoid generating all pairs for very large baskets.

Baskets of at most `block_size` rows are expanded into pairs directly, at a bounded cost per row. Larger ones use a
prefix filter (Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning", 2006): if two items
share s baskets, the smallest of those is not among the s - 1 largest baskets of either item. Each item is therefore
excluded from its s - 1 largest baskets during candidate generation. Every frequent pair still becomes a candidate
through another basket, and is then checked against the excluded baskets to complete its count. A single basket far
larger than all others generates no candidates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from starmill.operators.lookup import Lookup
from starmill.session import shuffle_partitions
from starmill.storage.scratch import checkpoint

BLOCK_SIZE = 256


def frequent_pairs(
    df: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return item pairs `a` < `b` that share at least `min_baskets` baskets, with their count `together` and `lift`.

    `df` must have the columns `basket` and `item`. Duplicate rows and rows with a null in either column are ignored.
    """
    df = df.select("basket", "item").dropna()
    basket_sizes = df.groupBy("basket").agg(count("*").alias("size"))
    basket_count, max_basket_size = basket_sizes.agg(count("*"), F.max("size")).first()

    if (max_basket_size or 0) <= block_size:
        pairs = _count_pairs(_pairs_within_blocks(_collect_blocks(df, "basket")))
    else:
        large_baskets = Lookup(basket_sizes.filter(col("size") > block_size), "basket")
        small_basket_pairs = _pairs_within_blocks(
            _collect_blocks(large_baskets.join(df, "left_anti"), "basket")
        )
        large_basket_items = checkpoint(large_baskets.join(df, "inner").distinct())
        pairs = _count_with_large_baskets(
            small_basket_pairs, large_basket_items, min_baskets, block_size
        )

    # Self-pairs provide each item's basket count in the same pass.
    frequent = checkpoint(pairs.filter(col("together") >= min_baskets))
    item_counts = Lookup(
        frequent.filter("a = b").select("a", "together").toDF("item", "baskets"), "item"
    )
    with_item_counts = _join_both_items(
        frequent.filter("a < b"), item_counts, "baskets"
    )
    lift = (
        col("together").cast("double")
        * basket_count
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    return with_item_counts.select("a", "b", "together", lift.alias("lift"))


def _count_with_large_baskets(
    small_basket_pairs: DataFrame,
    large_basket_items: DataFrame,
    min_baskets: int,
    block_size: int,
) -> DataFrame:
    size_rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("size"), "basket")
    )
    excluded = large_basket_items.withColumn("place", size_rank).filter(
        col("place") < min_baskets
    )
    remaining = large_basket_items.join(excluded, ["basket", "item"], "left_anti")

    block_counts = Lookup(
        remaining.groupBy("basket").agg(ceil(count("*") / block_size).alias("blocks")),
        "basket",
    )
    block_assignments = block_counts.join(remaining).withColumn(
        "block", pmod(xxhash64("item"), col("blocks"))
    )
    blocks = _collect_blocks(block_assignments, "basket", "block")
    candidates = checkpoint(
        _count_pairs(
            small_basket_pairs.union(_pairs_within_blocks(blocks)).union(
                _pairs_across_blocks(blocks)
            )
        )
    )

    excluded_baskets = Lookup(
        excluded.groupBy("item").agg(collect_list("basket").alias("held")), "item"
    )
    baskets_to_probe = array_union(
        *(coalesce(name, array()) for name in ("held_a", "held_b"))
    )
    probes = _join_both_items(candidates, excluded_baskets, "held").select(
        "a", "b", "together", explode_outer(baskets_to_probe).alias("basket")
    )
    membership = Lookup(
        large_basket_items.select("basket", "item", lit(True).alias("found")),
        "basket",
        "item",
    )
    probe_results = _join_both_items(probes, membership, "found")
    return probe_results.groupBy("a", "b").agg(
        (F.max("together") + count_if(col("found_a") & col("found_b"))).alias(
            "together"
        )
    )


def _collect_blocks(df: DataFrame, *keys: str) -> DataFrame:
    """Collect each block's distinct items into a sorted array. The explicit partition count stops AQE from coalescing
    the shuffle into a few tasks, as it is small relative to the pairs generated from it.
    """
    partitioned = df.repartition(shuffle_partitions(df.sparkSession), *keys)
    return partitioned.groupBy(*keys).agg(
        sort_array(collect_set("item")).alias("items")
    )


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select("items", posexplode("items").alias("place", "a"))
    return exploded.select(
        "a", explode(F.slice("items", col("place") + 1, size("items"))).alias("b")
    )


def block_pairs(blocks: DataFrame) -> DataFrame:
    """Pair each block with the items (`others`) of each earlier block in its basket, joining by block to avoid skew."""
    probes = blocks.filter("block > 0").withColumn(
        "other_block", explode(sequence(lit(0), col("block") - 1))
    )
    return probes.join(
        blocks.toDF("basket", "other_block", "others").hint("merge"),
        ["basket", "other_block"],
    )


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    partitioned = block_pairs(blocks).repartition(
        shuffle_partitions(blocks.sparkSession), "basket", "block", "other_block"
    )
    pairs = partitioned.select(explode("items").alias("item"), "others").select(
        "item", explode("others").alias("other")
    )
    return pairs.select(
        least("item", "other").alias("a"), greatest("item", "other").alias("b")
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(count("*").alias("together"))


def _join_both_items(pairs: DataFrame, lookup: Lookup, column: str) -> DataFrame:
    """Look up `column` for both items of each pair, adding `<column>_a` and `<column>_b`."""
    joined = pairs
    for side in ("a", "b"):
        item = col(side)
        joined = lookup.join(
            joined.withColumn("item", item), origin=pairs.withColumn("item", item)
        )
        joined = joined.withColumnRenamed(column, f"{column}_{side}")
    return joined.drop("item")
