"""Gap-free row numbers, such as surrogate keys, without sorting a whole table or group in one task.

Rows are range-partitioned on sampled boundaries. Each range is numbered independently, then offset by the row count
of the preceding ranges. Duplicates are collapsed into one row with a count and exploded in the final step. Sampling
is hash-based and does not affect the row numbers, so task retries give the same result.

The plan is built as Spark SQL, because catalog views use the same numbering and can store only SQL text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starmill.functions.amounts import sum_or_zero
from starmill.operators.frames import COPIES, deduplicate_with_counts
from starmill.session import single_task_row_limit, shuffle_partitions
from starmill.storage.scratch import checkpoint_and_measure

SMALL_COPY_LIMIT = 16
COPIES_PER_CHUNK = 10_000
RANGES_PER_PARTITION = 16
MAX_RANGES = 1 << 16


@dataclass(frozen=True)
class RangePartitioner:
    """Splits rows into enough ranges of `cut_by` for `partitions` tasks, with boundaries sampled from `table`."""

    table: str
    cut_by: Sequence[str]
    partitions: int
    known_rows: int | None = None

    @property
    def count(self) -> int:
        """The number of ranges, some of which may be empty."""
        return min(self.partitions * RANGES_PER_PARTITION, MAX_RANGES)

    def assign(self, relation: str) -> str:
        """Return SQL that adds `row_range` to `relation`, using binary search over the sorted boundaries."""
        key = (
            self.cut_by[0]
            if len(self.cut_by) == 1
            else f"struct({', '.join(self.cut_by)})"
        )
        row_count = self.known_rows or f"(SELECT count(*) FROM {self.table})"
        steps = ", ".join(
            str(1 << bit) for bit in reversed(range((self.count - 1).bit_length()))
        )
        bounds_sql = f"""
            SELECT sort_array(collect_list(bound)) FROM (
                SELECT {key} AS bound FROM {self.table}
                WHERE pmod(xxhash64({key}), {row_count} DIV {self.count} + 1) = 0
                ORDER BY xxhash64(bound), bound LIMIT {self.count - 1}
            )
        """
        return f"""
            SELECT * EXCEPT (bounds),
                aggregate(
                    array({steps}), 0,
                    (found, step) -> if(try_element_at(bounds, found + step) <= {key}, found + step, found)
                ) AS row_range
            FROM (SELECT *, ({bounds_sql}) AS bounds FROM {relation})
        """


@dataclass(frozen=True)
class RowNumbering:
    """Assigns 1-based row numbers in column `name`, partitioned by `within` and ordered by `order`.

    Nulls sort lowest. Rows that tie on `within` and `order` must be equal in all of `columns`. Set `cut_depth` to
    range-partition on only that many leading sort columns, if they are enough to keep the ranges small.
    """

    name: str
    columns: tuple[str, ...]
    order: tuple[str, ...]
    within: tuple[str, ...] = ()
    descending: bool = False
    cut_depth: int | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the row number followed by `columns`. If `df` has `copies`, each row expands to that many rows.

        The input is measured first, to skip range partitioning if it is small and chunking if it has few duplicates.
        """
        spark = df.sparkSession
        partitions = shuffle_partitions(spark)
        deduped_df = (
            df if COPIES in df.columns else deduplicate_with_counts(df, self.columns)
        )
        bulk_copies = sum_or_zero(when(col(COPIES) > SMALL_COPY_LIMIT, col(COPIES)))
        checkpointed_df, stats = checkpoint_and_measure(
            deduped_df, rows=F.count("*"), copies_in_bulk=bulk_copies
        )
        if stats["rows"] <= single_task_row_limit(spark):
            checkpointed_df = checkpointed_df.coalesce(1)
            query = f"SELECT *, {self._running_count(self.within)} AS last_number FROM {{rows}}"
        else:
            query = self._count_by_ranges(
                "{rows}",
                RangePartitioner("{rows}", self._cut_by, partitions, stats["rows"]),
            )
        if stats["copies_in_bulk"] > COPIES_PER_CHUNK:
            query = self._spread_copies(query, partitions)
        return spark.sql(self._number_copies(query), rows=checkpointed_df)

    def view_sql(self, rows_sql: str, bounds_source_sql: str, partitions: int) -> str:
        """Return SQL that applies the same numbering to `rows_sql`, a query of any size with `columns` and `copies`.

        Range boundaries are sampled from `bounds_source_sql`, a cheaper query that needs only the first `cut_depth`
        sort columns. Spark prunes the numbering from queries that do not use the row number.
        """
        query = self._count_by_ranges(
            f"({rows_sql})",
            RangePartitioner(f"({bounds_source_sql})", self._cut_by, partitions),
        )
        return self._number_copies(self._spread_copies(query, partitions))

    @property
    def _cut_by(self) -> tuple[str, ...]:
        return (self.within + self.order)[: self.cut_depth]

    @property
    def _direction(self) -> str:
        return "DESC" if self.descending else "ASC"

    def _running_count(self, partition_cols: Sequence[str]) -> str:
        partition_clause = (
            f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
        )
        order_by = ", ".join(f"{column} {self._direction}" for column in self.order)
        return f"sum({COPIES}) OVER ({partition_clause} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"

    def _count_by_ranges(self, relation: str, partitioner: RangePartitioner) -> str:
        """Return SQL that adds `last_number`, the row number of each row's last copy.

        At most one group continues from earlier ranges into each range. `carried` holds that group and its row
        offset, in an array with one entry per range.
        """
        group_key = f"struct({', '.join(self.within)})" if self.within else "true"
        return f"""
            WITH ranged AS ({partitioner.assign(relation)}),
            parts AS (
                SELECT row_group, row_range,
                    sum(sum({COPIES})) OVER (PARTITION BY row_group ORDER BY row_range {self._direction})
                        - sum({COPIES}) AS rows_before
                FROM (SELECT *, {group_key} AS row_group FROM ranged)
                GROUP BY row_group, row_range
            ),
            carried AS (
                SELECT sort_array(collect_list(struct(id, row_group, rows_before)))
                FROM range(0, {partitioner.count}, 1, 1) LEFT JOIN parts ON id = row_range AND rows_before > 0
            )
            SELECT *,
                if(carry.row_group = {group_key}, carry.rows_before, 0)
                    + {self._running_count((*self.within, "row_range"))} AS last_number
            FROM (SELECT *, (SELECT * FROM carried)[row_range] AS carry FROM ranged)
        """

    def _spread_copies(self, query: str, partitions: int) -> str:
        """Return SQL that splits each row's copies into bounded chunks, repartitioned across `partitions` tasks."""
        return f"""
            SELECT {", ".join(self.columns)}, last_number - skipped AS last_number,
                least({COPIES} - skipped, {COPIES_PER_CHUNK}) AS {COPIES}
            FROM (
                SELECT /*+ REPARTITION({partitions}, {", ".join(self.within + self.order)}, skipped) */ *
                FROM ({query}) LATERAL VIEW explode(sequence(0, {COPIES} - 1, {COPIES_PER_CHUNK})) AS skipped
            )
        """

    def _number_copies(self, query: str) -> str:
        """Return SQL that explodes each row into its copies, each with its own row number."""
        return f"""
            SELECT last_number - copy AS {self.name}, {", ".join(self.columns)}
            FROM ({query}) LATERAL VIEW explode(sequence(0, {COPIES} - 1)) AS copy
        """
