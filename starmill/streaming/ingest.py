"""Streaming ingestion of source file lines into the raw tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from starmill.operators.frames import prepend_labels, union_all
from starmill.schemas import EXTRACTS, Extract, schema
from starmill.session import run_in_parallel
from starmill.sources.delivery import (
    FILE_NAMES,
    LINES_SCHEMA,
    ORIGIN_SCHEMA,
    PACKED_TABLE,
    Delivery,
    is_packed,
    read_lines,
)
from starmill.sources.parsing import (
    HEADER,
    LOADED,
    REJECTED,
    REJECTS_SCHEMA,
    parse_lines,
    stage_by_outcome,
)
from starmill.storage.files import Folder, escape_glob
from starmill.streaming.runner import StreamJob

EXTRACT_FILES_GLOB = f"{{{','.join(FILE_NAMES)}}}"
FILES_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class HiddenDeliveryError(RuntimeError):
    """Raised when source files are in a hidden folder that Spark's streaming file source ignores."""


def stream_source_files(
    spark: SparkSession, source: str, job: StreamJob | None = None
) -> DataFrame:
    """Append incoming lines and their lineage to the raw or quarantine tables, and return row counts per file.

    `source` is a delivery folder; files must be moved into it atomically. Headers are stored in a separate table so
    that files with no data rows are still reported. Spark streams skip folders whose names start with an underscore
    or a dot, so a source file in such a folder fails the job with HiddenDeliveryError.
    """
    job = job or StreamJob.scratch(spark)
    raw_tables = {
        extract: job.dataset(extract.table, schema(extract.columns, ORIGIN_SCHEMA))
        for extract in EXTRACTS
    }
    shared_tables = {
        REJECTED: job.dataset("quarantine", REJECTS_SCHEMA),
        HEADER: job.dataset("headers", LINES_SCHEMA),
    }

    def ingest_extract(
        delivery: Delivery, batch_id: int, extract: Extract
    ) -> dict[str, list[str]]:
        if (lines_df := delivery.lines_named(extract.file_name)) is None:
            return {}
        segments = stage_by_outcome(
            parse_lines(lines_df, extract.columns), raw_tables[extract]
        )
        raw_tables[extract].add(segments[LOADED], batch_id)
        return segments

    def write_batch(delivery: Delivery, batch_id: int) -> None:
        staged = run_in_parallel(
            spark,
            (
                partial(ingest_extract, delivery, batch_id, extract)
                for extract in EXTRACTS
            ),
        )
        for outcome, table in shared_tables.items():
            table.add(
                [
                    segment
                    for segments in staged
                    for segment in segments.get(outcome, [])
                ],
                batch_id,
            )

    (_stream_packed_lines if is_packed(spark, source) else _stream_files)(
        job, source, write_batch
    )

    tables = [
        *((LOADED, table) for table in raw_tables.values()),
        *shared_tables.items(),
    ]
    outcomes_df = union_all(
        prepend_labels(table.read().select("folder", "file_name"), outcome=outcome)
        for outcome, table in tables
    )
    return outcomes_df.groupBy("folder", "file_name").agg(
        count_if(col("outcome") == LOADED).alias("rows_loaded"),
        count_if(col("outcome") == REJECTED).alias("rows_rejected"),
    )


def _stream_packed_lines(
    job: StreamJob, source: str, store: Callable[[Delivery, int], None]
) -> None:
    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        store(
            Delivery(lambda file_name: lines_df.filter(col("file_name") == file_name)),
            batch_id,
        )

    job.run(job.read(source, PACKED_TABLE, LINES_SCHEMA), process_batch)


def _stream_files(
    job: StreamJob, source: str, store: Callable[[Delivery, int], None]
) -> None:
    """Stream only the paths of new files, so that each extract reads only its own files."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        paths = [escape_glob(row.path) for row in batch_df.collect()]

        def read_matching_files(file_name: str) -> DataFrame | None:
            matching_paths = [path for path in paths if path.endswith(f"/{file_name}")]
            return (
                read_lines(job.spark, matching_paths, source)
                if matching_paths
                else None
            )

        _reject_hidden_files(job.spark, source)
        store(Delivery(read_matching_files), batch_id)

    _reject_hidden_files(job.spark, source)
    files_df = job.reader().load(
        source,
        "binaryFile",
        FILES_SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter=EXTRACT_FILES_GLOB,
    )
    job.run(files_df.select("path"), process_batch)


def _reject_hidden_files(spark: SparkSession, source: str) -> None:
    if hidden_paths := [
        path
        for path in Folder(spark, source).hidden_folders()
        if Folder(spark, path).find(EXTRACT_FILES_GLOB)
    ]:
        raise HiddenDeliveryError(
            f"Rename these folders, or load them in a batch: {', '.join(hidden_paths)}"
        )
