"""Micro-batch stream processing with exactly-once semantics.

Spark's checkpoint tracks the files in each batch and replays the last batch after a failure. Each dataset tracks its
last committed batch and skips replays, making writes idempotent. Both are stored in the job's folder, so rerunning
a job with the same folder resumes it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from starmill.sources.tables import stream_table
from starmill.storage.dataset import Dataset, superseded
from starmill.storage.files import Folder
from starmill.storage.scratch import new_scratch_path


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's checkpoint and table location, rate limit and trigger.

    With an `interval`, such as "1 minute", the job keeps running. Otherwise it processes the available data and stops.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "StreamJob":
        """Create a job with no prior state in the shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "stream"))

    def dataset(self, name: str, table_schema: StructType) -> Dataset:
        """Return the named dataset in the job's folder."""
        return Dataset(self.spark, f"{self.folder}/{name}", table_schema)

    def superseded(self) -> list[str]:
        """List unreferenced folders from earlier or failed batches, which a retention policy may delete."""
        return superseded(
            self.spark,
            [
                f"{self.folder}/{name}"
                for name in Folder(self.spark, self.folder).names()
            ],
        )

    def reader(self) -> DataStreamReader:
        """Return a stream reader limited to `files_per_batch` files per trigger, if set."""
        reader = self.spark.readStream
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )

    def read(self, source: str, table: str, table_schema: StructType) -> DataFrame:
        """Read a table in the source folder as a streaming DataFrame."""
        return stream_table(self.reader(), source, table, table_schema)

    def run(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Call `write_batch` with each micro-batch and its ID, blocking until the query terminates."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", f"{self.folder}/_checkpoint"
        )
        writer.trigger(**trigger).foreachBatch(write_batch).start().awaitTermination()


def add_to_totals(
    totals: Dataset, increments_df: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Merge a batch's sums into the stored running totals. Totals never expire, so late data is always counted."""
    sum_exprs = [
        F.sum(name).alias(name) for name in totals.schema.names if name not in keys
    ]
    totals.replace(
        totals.read().unionByName(increments_df).groupBy(*keys).agg(*sum_exprs),
        batch_id=batch_id,
    )
