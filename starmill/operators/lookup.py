"""Joins from a large, skewed table to a lookup table of any size."""

from collections.abc import Callable, Sequence
from functools import cache, cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    lit,
    log2,
    octet_length,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from starmill.operators.frames import union_all
from starmill.operators.salting import HotKeys, KeySample, find_hot_keys
from starmill.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, INT, TEXT, TIMESTAMP
from starmill.session import broadcast_limit, shuffle_partitions
from starmill.storage.scratch import checkpoint, checkpoint_and_measure

FIXED_WIDTH_TYPES = (BOOLEAN, INT, BIGINT, DOUBLE, DATE, TIMESTAMP)
BYTES_PER_FIELD = 8

# Size of the Bloom filter over the join keys, in 64-bit words, regardless of the lookup's size.
FILTER_WORDS = 1 << 21
# At this many keys, the Bloom filter's false positive rate is nearly one in three.
MAX_FILTERED_KEYS = 50_000_000

# Approximate maximum size of a lookup partition in a shuffle hash join, because the hash table cannot spill.
HASHED_BYTES = 32 * 1024 * 1024
# Keys of similar frequency are hashed into this many buckets, so that some can be broadcast when not all of them fit.
NUM_BUCKETS = 64

LEFT_SALT = "_left_salt"
RIGHT_SALT = "_right_salt"
MAY_MATCH = "_may_match"
RANK = "_rank"


class Lookup:
    """The right side of equi-joins, checkpointed and measured once.

    It is broadcast if its measured size is within the session's broadcast limit. Otherwise a shuffle join is used,
    with the hot keys of either side salted across several tasks.
    """

    def __init__(self, rows: DataFrame, *keys: str):
        self.keys = keys
        keyed_df = rows.dropna(subset=keys)
        self.rows, stats = checkpoint_and_measure(
            keyed_df, bytes=F.sum(_row_bytes(rows)), rows=count("*")
        )
        self.size = stats["bytes"] or 0
        self.broadcast = self.size <= broadcast_limit(rows.sparkSession)
        self._fits_filter = stats["rows"] <= MAX_FILTERED_KEYS

    def join(
        self,
        rows: DataFrame,
        how: str = "left",
        condition: Column | None = None,
        origin: DataFrame | KeySample | None = None,
    ) -> DataFrame:
        """Join `rows` to the lookup on the join keys, which have the same names in both, and an optional `condition`.

        `how` is "left", "inner", "left_semi" or "left_anti". Hot keys are detected in `origin`, which defaults
        to `rows`; pass the upstream table if that is cheaper to scan, or a sample shared between joins.
        """
        hot_keys = (
            None
            if self.broadcast
            else find_hot_keys(rows if origin is None else origin, self.keys)
        )
        return self._join(rows, hot_keys, how, condition)

    def join_sparse(
        self, rows: DataFrame, how: str, origin: DataFrame | None = None
    ) -> DataFrame:
        """Like `join`, but optimised for a low match rate: only rows that pass a Bloom filter are shuffled.

        The filter requires the same key types on both sides. To keep the remaining rows, "left" and "left_anti" scan
        `rows` again, so it must be deterministic.
        """
        key_types_match = all(
            rows.schema[key].dataType == self.rows.schema[key].dataType
            for key in self.keys
        )
        if self.broadcast or not self._fits_filter or not key_types_match:
            return self.join(rows, how, origin=origin)

        def prefilter(df: DataFrame, may_match: bool) -> DataFrame:
            return (
                self._screened(df).filter(col(MAY_MATCH) == may_match).drop(MAY_MATCH)
            )

        joined_df = self.join(
            prefilter(rows, True),
            how,
            origin=None if origin is None else prefilter(origin, True),
        )
        if how in ("inner", "left_semi"):
            return joined_df
        return joined_df.unionByName(prefilter(rows, False), allowMissingColumns=True)

    def join_totals(self, totals_df: DataFrame) -> DataFrame:
        """Left-join rows that are already aggregated per key, and so need no hot key detection."""
        return self._join(totals_df, None, "left", None)

    def blank_misses(self, rows: DataFrame) -> DataFrame:
        """Null out the join keys of nearly all unmatched rows, without a shuffle. Matching rows are unaffected.

        The unmatched rows can then be aggregated into a few rows before the join.
        """
        masked_keys = {key: when(col(MAY_MATCH), col(key)) for key in self.keys}
        return self._screened(rows).withColumns(masked_keys).drop(MAY_MATCH)

    def _screened(self, rows: DataFrame) -> DataFrame:
        """Flag the rows that pass the Bloom filter. There are no false negatives."""
        key_hash = xxhash64(*self.keys)
        word_index = pmod(key_hash, lit(FILTER_WORDS))
        mask = _bit_mask(shiftrightunsigned(key_hash, 58)).bitwiseOR(
            _bit_mask(shiftrightunsigned(key_hash, 52) % 64)
        )
        bloom_df = self.rows.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        joined_df = rows.join(broadcast(bloom_df), word_index == col("_word"), "left")
        return joined_df.withColumn(
            MAY_MATCH, col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        ).drop("_word", "_bits")

    def _divide(self, sample: KeySample) -> list["Lookup"]:
        """Split the lookup into the most frequently joined keys that fit the broadcast limit, and the remainder.

        The lookup is returned whole if all keys or none fit. Frequencies are ranked on a log2 scale, so there are few
        ranks at any size. All rows of a key have the same rank.
        """
        max_bytes = broadcast_limit(self.rows.sparkSession)
        if self.broadcast or max_bytes <= 0:
            return [self]
        key_freq = Lookup(
            sample.rows.groupBy(*self.keys).agg(ceil(log2(count("*") + 1)).alias(RANK)),
            *self.keys,
        )
        rank = coalesce(RANK, lit(0)) * NUM_BUCKETS + pmod(
            xxhash64(*self.keys), lit(NUM_BUCKETS)
        )
        ranked_df = checkpoint(key_freq.join(self.rows).withColumn(RANK, rank))
        rank_sizes = sorted(
            ranked_df.groupBy(RANK).agg(F.sum(_row_bytes(self.rows))).collect(),
            reverse=True,
        )
        num_broadcast_ranks = sum(
            total <= max_bytes for total in accumulate(size for _, size in rank_sizes)
        )
        if not num_broadcast_ranks:
            return [self]
        in_broadcast = col(RANK) >= rank_sizes[num_broadcast_ranks - 1][RANK]
        return [
            Lookup(ranked_df.filter(cond).drop(RANK), *self.keys)
            for cond in (in_broadcast, ~in_broadcast)
        ]

    @cached_property
    def _own_hot_keys(self) -> HotKeys | None:
        return None if self.broadcast else find_hot_keys(self.rows, self.keys)

    def _join(
        self,
        left: DataFrame,
        left_hot_keys: HotKeys | None,
        how: str,
        condition: Column | None,
        hashed: bool = False,
    ) -> DataFrame:
        """Join `left` to the lookup. The lookup's own hot keys are salted only if the join returns all key matches.

        With `hashed`, a shuffle hash join replaces the sort-merge join, unless those keys could overfill the hash table.
        """
        right, keys = self.rows, list(self.keys)
        right_hot_keys = (
            self._own_hot_keys
            if how in ("left", "inner") and condition is None
            else None
        )
        if left_hot_keys:
            left = left_hot_keys.split(left, LEFT_SALT)
            right = left_hot_keys.replicate(right, LEFT_SALT)
            keys.append(LEFT_SALT)
        if right_hot_keys:
            left = right_hot_keys.replicate(left, RIGHT_SALT)
            right = right_hot_keys.split(right, RIGHT_SALT)
            keys.append(RIGHT_SALT)

        strategy = (
            "broadcast"
            if self.broadcast
            else "shuffle_hash" if hashed and not right_hot_keys else "merge"
        )
        num_partitions = self.size // HASHED_BYTES + 1
        if strategy == "shuffle_hash" and num_partitions > shuffle_partitions(
            left.sparkSession
        ):
            left = left.repartition(num_partitions, *keys)
            right = right.repartition(num_partitions, *keys)

        key_aliases = {key: f"_lookup_{key}" for key in keys}
        right = right.withColumnsRenamed(key_aliases)
        join_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
        if condition is not None:
            join_conditions.append(condition)
        # The hint also prevents unwanted broadcasts, since Spark's size estimate can be far below the measured size.
        joined_df = left.join(right.hint(strategy), join_conditions, how)
        if right_hot_keys:
            # A hot key of the lookup always has matches, so drop the replicated rows that hit an empty salt bucket.
            joined_df = joined_df.filter(
                (col(RIGHT_SALT) == 0) | col(key_aliases[RIGHT_SALT]).isNotNull()
            )
        return joined_df.drop(LEFT_SALT, RIGHT_SALT, *key_aliases.values())


def join_lookups(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    after_each: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Left-join a large table to several lookups on its own columns, shuffling as few rows as possible.

    If a lookup is too large to broadcast, its most frequently joined keys are broadcast, and only the unmatched rows
    are joined to the remainder. Each such lookup doubles the scans of `rows`, which must be deterministic.
    Shuffle joins run first, while the rows are narrow, and prefer a hash join to avoid sorting.
    """
    sample = KeySample(
        rows, *dict.fromkeys(key for lookup in lookups for key in lookup.keys)
    )
    get_hot_keys = cache(lambda keys: find_hot_keys(sample, keys))

    def apply_joins(df: DataFrame, sides: Sequence[Lookup]) -> DataFrame:
        for side in sorted(
            sides, key=lambda side: (side.broadcast, len(side.rows.columns))
        ):
            hot_keys = None if side.broadcast else get_hot_keys(side.keys)
            df = after_each(side._join(df, hot_keys, "left", None, hashed=True))
        return df

    branches = [(rows, [])]
    for lookup in lookups:
        frequent, *remainder = lookup._divide(sample)
        unmatched = [
            (frequent.join(df, "left_anti"), [*sides, *remainder])
            for df, sides in branches
            if remainder
        ]
        matched = [
            (frequent.join(df, "left_semi") if remainder else df, [*sides, frequent])
            for df, sides in branches
        ]
        branches = matched + unmatched
    result_df = union_all(apply_joins(df, sides) for df, sides in branches)
    column_order = dict.fromkeys(
        [*rows.columns, *(name for lookup in lookups for name in lookup.rows.columns)]
    )
    return result_df.select(
        *(name for name in column_order if name in result_df.columns)
    )


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast(BIGINT), position.cast(INT))


def _row_bytes(rows: DataFrame) -> Column:
    """Estimate a row's in-memory size in bytes. Variable-width fields also add their length as strings."""
    var_width = [
        col(field.name).cast(TEXT)
        for field in rows.schema
        if field.dataType not in FIXED_WIDTH_TYPES
    ]
    fixed_bytes = lit(BYTES_PER_FIELD * (len(rows.columns) + 1)).cast(BIGINT)
    return sum(
        (coalesce(octet_length(column), lit(0)) for column in var_width), fixed_bytes
    )
