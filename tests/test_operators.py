"""Tests for the generic operators: correctness against brute-force results and partition balance under key skew."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_distinct, grouping_id, lit

from starmill.operators.as_of import as_of_join
from starmill.operators.components import connected_components
from starmill.operators.cooccurrence import block_pairs, frequent_pairs
from starmill.operators.cube import exact_cube
from starmill.operators.lookup import Lookup, join_lookups
from starmill.operators.numbering import COPIES_PER_CHUNK, RowNumbering
from starmill.operators.ordering import filter_top_ranks, sort_skewed
from starmill.operators.validity import rebuild_validity
from starmill.session import BROADCAST_LIMIT_SETTING, SINGLE_TASK_ROW_LIMIT_SETTING
from tests.support import (
    NO_COALESCE_SETTINGS,
    to_multiset,
    largest_partition_share,
    get_physical_plan,
    collect_rows,
    settings,
    count_shuffled_rows,
)

FAST_HYPOTHESIS_SETTINGS = hypothesis_settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def nulls_first(row):
    return [(value is not None, value) for value in row]


@FAST_HYPOTHESIS_SETTINGS
@given(
    rows=strategies.lists(
        strategies.tuples(
            strategies.sampled_from([None, 1, 2]),
            strategies.none() | strategies.text("aB é", max_size=3),
        ),
        min_size=20,
        max_size=200,
    ),
    partitions=strategies.integers(1, 5),
    grouped=strategies.booleans(),
    descending=strategies.booleans(),
    cut_depth=strategies.sampled_from([None, 1]),
)
def test_range_partitioned_numbering_matches_sort_order(
    spark, rows, partitions, grouped, descending, cut_depth
):
    groups = defaultdict(list)
    for row in sorted(rows, key=nulls_first, reverse=descending):
        groups[row[0] if grouped else None].append(row)
    expected = [
        (number, *row)
        for group in groups.values()
        for number, row in enumerate(group, 1)
    ]

    partition_by, order_by = (("id",), ("name",)) if grouped else ((), ("id", "name"))
    df = spark.createDataFrame(rows, "id int, name string").repartition(partitions)
    with settings(spark, {SINGLE_TASK_ROW_LIMIT_SETTING: "0"}):
        numbered = RowNumbering(
            "number", ("id", "name"), order_by, partition_by, descending, cut_depth
        ).apply(df)
        assert to_multiset(numbered.collect()) == to_multiset(expected)


@pytest.mark.parametrize("value", ["id", "0"], ids=["distinct rows", "identical rows"])
def test_numbering_distributes_large_group_across_partitions(spark, as_if_large, value):
    size = 20 * COPIES_PER_CHUNK + 1
    df = spark.range(size).selectExpr("'hot' AS key", f"{value} AS value")
    with settings(spark, NO_COALESCE_SETTINGS):
        numbered = RowNumbering(
            "number", ("key", "value"), ("value",), within=("key",)
        ).apply(df)
        assert collect_rows(
            numbered.agg(F.min("number"), F.max("number"), count_distinct("number"))
        ) == [(1, size, size)]
        assert largest_partition_share(numbered) < 0.3


@FAST_HYPOTHESIS_SETTINGS
@given(
    strategies.lists(
        strategies.tuples(
            strategies.sampled_from([None, "a", "b"]),
            strategies.none()
            | strategies.integers(0, 12).map(
                lambda n: datetime(2020, 1, 1) + timedelta(hours=7 * n)
            ),
            strategies.sampled_from([None, 1, 2]),
        ),
        min_size=10,
        max_size=80,
    )
)
def test_each_version_ends_the_day_before_the_next(spark, rows):
    ordered = sorted(rows, key=nulls_first)
    expected = [
        (
            *row,
            (
                next_row[1].date() - timedelta(1)
                if next_row and next_row[0] == row[0] and next_row[1]
                else None
            ),
        )
        for row, next_row in zip(ordered, [*ordered[1:], None])
    ]
    df = spark.createDataFrame(
        rows, "key string, start timestamp_ntz, id int"
    ).repartition(3)
    assert to_multiset(
        rebuild_validity(df, "key", "start", ["id"], "end").collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how):
    df = spark.range(0, 6000, 1, 8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id % 40 END AS key"
    )
    lookup_df = spark.createDataFrame(
        [(5, "x"), (5, "y"), (7, "z"), (None, "n"), (99, "u")],
        "key bigint, label string",
    )
    joined = Lookup(lookup_df, "key").join(df, how)
    assert to_multiset(joined.collect()) == to_multiset(
        df.join(lookup_df, "key", how).select(joined.columns).collect()
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_sparse_lookup_matches_plain_join_without_shuffling_unmatched_rows(
    spark, as_if_large, how
):
    df = spark.range(0, 6000, 1, 8).selectExpr(
        "id", "CASE id % 60 WHEN 0 THEN 5 WHEN 1 THEN NULL ELSE id END AS key"
    )
    lookup_df = spark.createDataFrame(
        [(5, "x"), (5, "y"), (7, "z"), (None, "n"), (-9, "u")],
        "key bigint, label string",
    )
    joined = Lookup(lookup_df, "key").join_sparse(df, how)
    assert to_multiset(joined.collect()) == to_multiset(
        df.join(lookup_df, "key", how).select(joined.columns).collect()
    )
    assert 100 < count_shuffled_rows(joined) < 300


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_sparse_lookup_is_exact_despite_filter_false_positives(
    spark, as_if_large, monkeypatch, how
):
    monkeypatch.setattr("starmill.operators.lookup.FILTER_WORDS", 2)
    df = spark.range(2000).selectExpr("nullif(id, 3) AS key")
    lookup_df = spark.range(80).selectExpr("id AS key", "id")
    joined = Lookup(lookup_df, "key").join_sparse(df, how)
    assert to_multiset(joined.collect()) == to_multiset(
        df.join(lookup_df, "key", how).collect()
    )
    assert 500 < count_shuffled_rows(joined) < 2000


@pytest.mark.parametrize("hot", ["5", "NULL"])
def test_salted_lookup_distributes_hot_key_across_partitions(spark, as_if_large, hot):
    df = spark.range(0, 60_000, 1, 32).selectExpr(f"if(id % 2 = 0, {hot}, id) AS key")
    lookup_df = spark.range(60_000).selectExpr("id AS key", "-id AS label")
    with settings(spark, NO_COALESCE_SETTINGS):
        assert largest_partition_share(Lookup(lookup_df, "key").join(df)) < 0.3


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_with_hot_keys_on_both_sides_matches_plain_join(spark, as_if_large, how):
    df = spark.range(0, 3000, 1, 8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 900 WHEN 1 THEN id % 1000 END AS key"
    )
    lookup_df = spark.range(0, 1000, 1, 8).selectExpr(
        "if(id BETWEEN 300 AND 800, 5, id) AS key", "id AS label"
    )
    joined = Lookup(lookup_df, "key").join(df, how)
    assert to_multiset(joined.collect()) == to_multiset(
        df.join(lookup_df, "key", how).select(joined.columns).collect()
    )


def test_lookup_side_hot_key_is_distributed_across_partitions(spark, as_if_large):
    lookup_df = spark.range(0, 60_000, 1, 32).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id AS label"
    )
    with settings(spark, NO_COALESCE_SETTINGS):
        joined = Lookup(lookup_df, "key").join_totals(
            spark.range(60_000).selectExpr("id AS key")
        )
        assert collect_rows(joined.agg(count("*"), count_distinct("label"))) == [
            (89_999, 60_000)
        ]
        assert largest_partition_share(joined) < 0.25


def test_sparse_lookup_matches_join_keys_of_different_types(spark, as_if_large):
    lookup = Lookup(spark.range(3).selectExpr("int(id) AS id"), "id")
    assert sorted(collect_rows(lookup.join_sparse(spark.range(9), "left_semi"))) == [
        (0,),
        (1,),
        (2,),
    ]


def test_partial_broadcast_shuffles_only_broadcast_misses(spark):
    key_expr = "CASE id % 20 WHEN 0 THEN id WHEN 1 THEN NULL ELSE id % 7 END AS key"
    df = spark.range(0, 20_000, 1, 4).selectExpr(key_expr, "id")
    lookup_df = spark.range(1200).selectExpr("id % 1000 AS key", "id AS label")
    with settings(spark, {BROADCAST_LIMIT_SETTING: "5000"}):
        joined = join_lookups(df, [Lookup(lookup_df, "key")])
        assert to_multiset(joined.collect()) == to_multiset(
            df.join(lookup_df, "key", "left").collect()
        )
        assert 0 < count_shuffled_rows(joined) < 4000


def test_large_lookup_uses_bounded_hash_tables_without_sorting(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("starmill.operators.lookup.HASHED_BYTES", 25_000)
    joined = join_lookups(
        spark.range(19_999, 20_001),
        [Lookup(spark.range(20_000).selectExpr("id", "-id AS label"), "id")],
    )
    assert sorted(collect_rows(joined)) == [(19_999, -19_999), (20_000, None)]
    assert "Sort" not in get_physical_plan(joined)
    assert joined.rdd.getNumPartitions() == 20


def test_lookup_without_hot_keys_is_not_salted(spark, as_if_large):
    assert "_salt" not in get_physical_plan(
        Lookup(spark.range(100), "id").join(spark.range(60_000), "left_semi")
    )


def test_lookup_is_broadcast_only_within_size_limit(spark):
    narrow, wide = (
        spark.range(10).select("id", lit("x" * width).alias("text"))
        for width in (1, 500)
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert Lookup(narrow, "id").broadcast
        assert not Lookup(wide, "id").broadcast
        assert not Lookup(wide.withColumn("text", array("text")), "id").broadcast
        assert "SortMergeJoin" in get_physical_plan(
            Lookup(wide, "id").join(spark.range(60_000))
        )


@pytest.mark.parametrize("long_history", [1, 1000], ids=["by month", "by key"])
def test_as_of_join_selects_effective_version(spark, long_history):
    rng = random.Random(1)
    days = [None, *(date(2020, 1, 1) + timedelta(n) for n in range(0, 130, 3))]
    versions = [
        (
            rng.choice([None, "a", "a", "b"]),
            rng.choice(days[:-5]),
            rng.choice([None, 1, 2]),
        )
        for _ in range(40)
    ]
    rows = [(rng.choice([None, "a", "b", "c"]), rng.choice(days)) for _ in range(300)]

    def get_effective_version(key, day):
        history = [
            (start, id_)
            for version_key, start, id_ in versions
            if key and version_key == key and start
        ]
        candidates = [(start, id_) for start, id_ in history if day and start <= day]
        return max(candidates, key=nulls_first, default=(None, None))

    joined = as_of_join(
        spark.createDataFrame(rows, "key string, day date"),
        spark.createDataFrame(versions, "key string, start date, id int"),
        key="key",
        day="day",
        start="start",
        tie_breakers=["id"],
        long_history=long_history,
    )
    assert to_multiset(joined.collect()) == to_multiset(
        (*row, *get_effective_version(*row)) for row in rows
    )


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    chain = random.Random(2).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in range(900, 950)),
        (-1, 5),
        (5, 6),
        (6, -1),
        (6, 5),
        (8, 8),
    ]
    expected = {
        **dict.fromkeys(chain, 100),
        **dict.fromkeys([1000, *range(900, 950)], 900),
        -1: -1,
        5: -1,
        6: -1,
    }
    components = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert to_multiset(components.collect()) == to_multiset(expected.items())


@pytest.mark.parametrize(
    ("min_baskets", "block_size"), [(2, 1000), (1, 4), (2, 4), (3, 1)]
)
def test_frequent_pairs_are_exact_for_baskets_of_any_size(
    spark, min_baskets, block_size
):
    rng = random.Random(3)
    sizes = [1, 2, 2, 3, 3, 3, 4, 4, 5, 9, 9, 30, 30, 120]
    rows = [
        (f"b{number}", f"i{rng.randrange(25)}")
        for number, size in enumerate(sizes)
        for _ in range(size)
    ]
    baskets = [
        sorted({item for row_basket, item in rows if row_basket == basket})
        for basket in {basket for basket, _ in rows}
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    frequent = [(a, b, n) for (a, b), n in pair_counts.items() if n >= min_baskets]
    expected = [
        (a, b, n, n * len(baskets) / (item_counts[a] * item_counts[b]))
        for a, b, n in frequent
    ]

    df = spark.createDataFrame(
        [*rows, (None, "i1"), ("lone", None)], "basket string, item string"
    )
    assert to_multiset(
        frequent_pairs(df, min_baskets, block_size).collect()
    ) == to_multiset(expected)


def test_large_basket_does_not_cause_pair_explosion(spark):
    large_basket = spark.range(200_000).selectExpr("-1L AS basket", "id AS item")
    small_baskets = spark.range(100).selectExpr("id DIV 2 AS basket", "id AS item")
    pairs = frequent_pairs(large_basket.union(small_baskets), min_baskets=2).select(
        "a", "b", "together"
    )
    assert to_multiset(pairs.collect()) == to_multiset(
        (n, n + 1, 2) for n in range(0, 100, 2)
    )


def test_block_pairs_of_large_baskets_are_distributed_across_partitions(spark):
    blocks = spark.range(0, 120, 1, 8).selectExpr(
        "id % 2 AS basket", "id DIV 2 AS block", "array(id) AS items"
    )
    with settings(spark, NO_COALESCE_SETTINGS):
        assert block_pairs(blocks).count() == 60 * 59
        assert largest_partition_share(block_pairs(blocks)) < 0.25


def test_exact_cube_matches_builtin_cube(spark):
    rng = random.Random(4)
    rows = [
        tuple(rng.choice([None, *range(size)]) for size in (2, 3, 2, 9, 30, 6))
        for _ in range(300)
    ]
    df = spark.createDataFrame(rows, "x int, y int, z int, amount int, p int, q int")
    measures = F.sum("amount"), count_distinct("p"), count_distinct("q")
    expected = df.cube("x", "y", "z").agg(grouping_id(), *measures)
    cube = exact_cube(
        df,
        ("x", "y", "z"),
        "level",
        sums={"total": "amount"},
        counts={"ps": "p", "qs": "q"},
    )
    assert to_multiset(
        cube.select("x", "y", "z", "level", "total", "ps", "qs").collect()
    ) == to_multiset(expected.collect())


def test_top_ranks_keep_ties_and_sort_nulls_lowest(spark):
    df = spark.createDataFrame(
        [(value,) for value in (9, 8, 8, 6, 5, 5, 4, None, None)], "value int"
    )
    highest = filter_top_ranks(df, "value", 5, "rank", descending=True)
    assert to_multiset(highest.collect()) == to_multiset(
        [(9, 1), (8, 2), (8, 2), (6, 4), (5, 5), (5, 5)]
    )
    assert to_multiset(
        filter_top_ranks(df, "value", 3, "rank").collect()
    ) == to_multiset([(None, 1), (None, 1), (4, 3)])


def test_sort_skewed_distributes_duplicate_rows_across_partitions(spark):
    with settings(spark, NO_COALESCE_SETTINGS):
        assert (
            largest_partition_share(
                sort_skewed(
                    spark.range(0, 8000, 1, 16).selectExpr("id DIV 7000 AS n"), ["n"]
                )
            )
            < 0.3
        )
