"""Hot key detection and salting for skewed joins."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from starmill.session import broadcast_limit, shuffle_partitions
from starmill.storage.scratch import checkpoint, checkpoint_and_measure

SAMPLE_FRACTION = 0.01
SALT_BUCKETS_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """Join keys with too many rows for one salt bucket, and the number of buckets that each needs.

    Key frequencies sum to 1, so there are fewer hot keys than buckets at any table size, and they are safe to
    broadcast. Hot keys get salts starting at 1; all other keys get salt 0.
    """

    keys: Sequence[str]
    pieces: DataFrame

    def split(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Distribute the rows of each hot key across its salt buckets, by input partition id.

        A retried task has the same partition id and the same rows, so it assigns the same salts.
        """
        salt = coalesce(spark_partition_id() % col("_pieces") + 1, lit(0))
        return self._with_pieces(rows).select(*rows.columns, salt.alias(salt_col))

    def replicate(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each hot key's rows on the other side of the join to all of its salt buckets."""
        salts = coalesce(sequence(lit(1), "_pieces"), array(lit(0)))
        return self._with_pieces(rows).select(
            *rows.columns, explode(salts).alias(salt_col)
        )

    def _with_pieces(self, rows: DataFrame) -> DataFrame:
        return rows.join(
            broadcast(self.pieces), struct(*self.keys) == col("_key"), "left"
        )


class KeySample:
    """A lazily computed sample of a table's key columns, shared between joins."""

    def __init__(self, rows: DataFrame, *columns: str):
        self._table, self._columns = rows, columns

    @cached_property
    def rows(self) -> DataFrame:
        """The checkpointed sample."""
        return checkpoint(_sample_columns(self._table, self._columns))


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether `rows` is estimated to fit the broadcast limit, in which case skew is harmless.

    Uses the optimiser's size estimate, so no Spark job is triggered.
    """
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= broadcast_limit(rows.sparkSession)


def find_hot_keys(rows: DataFrame | KeySample, keys: Sequence[str]) -> HotKeys | None:
    """Return the hot keys in a sample of `rows`, or None if there are none. Null can be a hot key.

    The sample affects only partitioning, never the join result. The hot keys are checkpointed, because both sides of
    the join must see the same ones.
    """
    sample_df = (
        rows.rows if isinstance(rows, KeySample) else _sample_columns(rows, keys)
    )
    num_buckets = (
        shuffle_partitions(sample_df.sparkSession) * SALT_BUCKETS_PER_PARTITION
    )
    counts_df = sample_df.groupBy(*keys).count()
    freq = col("count") / counts_df.agg(F.sum("count")).scalar()
    buckets_df = counts_df.select(
        struct(*keys).alias("_key"),
        ceil(freq * num_buckets).cast("int").alias("_pieces"),
    )
    hot_keys_df, stats = checkpoint_and_measure(
        buckets_df.filter(col("_pieces") > 1), keys=count("*")
    )
    return HotKeys(keys, hot_keys_df) if stats["keys"] else None


def _sample_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.select(*columns).sample(SAMPLE_FRACTION, seed=0)
