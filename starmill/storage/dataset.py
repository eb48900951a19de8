"""Versioned tables with atomic commits.

Overwriting plain Parquet deletes the old files first, so a job that fails midway loses the table. Instead, Spark
writes to new directories, called segments, and a small commit file then lists the segments that make up the table.
Until that file exists, readers and restarted jobs see the previous version. Segment paths are relative to the table,
so a warehouse can be copied, moved or accessed through a symlink. Nothing is ever deleted: `superseded` lists what a
retention policy may remove.
"""

import json
import posixpath
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from starmill.operators.lookup import Lookup
from starmill.storage.files import Folder

COMMITS_FOLDER = "_commits"
COMMIT_FILE_FORMAT = "{:010d}.json"
SEGMENT_COLUMN = "segment"
WRITE_FOLDER_PATTERN = r"v\d+-[0-9a-f]+"
SEGMENT_FOLDER_PATTERN = rf"{SEGMENT_COLUMN}=\w+"
MOST_APPENDED_SEGMENTS = 32

Reducer = Callable[[DataFrame], DataFrame]


class MissingSegmentError(FileNotFoundError):
    """Raised when a segment referenced by a table is not at its expected path."""


@dataclass(frozen=True)
class Version:
    """A committed version of a dataset. `batch_id` is the last micro-batch it includes."""

    number: int = 0
    segments: list[str] = field(default_factory=list)
    batch_id: int = -1


@dataclass(frozen=True)
class Dataset:
    """A directory-backed table with a declared schema. Designed for a single writer at a time."""

    spark: SparkSession
    folder: str
    schema: StructType
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def current(self) -> Version:
        """Return the latest committed version, or version 0 if there are no commits."""
        return _find_current_version(self.spark, self.folder)

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even if it has no rows."""
        return self.current().number > 0

    def locations(self) -> list[str]:
        """Return the current segment paths, or an empty placeholder directory if there are none."""
        return self._or_empty(self.current().segments)

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later commits do not affect the returned DataFrame."""
        return self.read_segments(self.current().segments)

    def read_segments(self, segments: list[str]) -> DataFrame:
        """Read the given segments, whether committed or only staged."""
        return self.spark.read.load(
            self._or_empty(segments), self.format, self.schema, **self.options
        )

    def replace(
        self,
        rows: DataFrame,
        split_by: Column | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Atomically overwrite the table with `rows`."""
        self.commit(self.stage(rows, split_by), batch_id)

    def fill_once(
        self, rows: Callable[[], DataFrame], split_by: Column | None = None
    ) -> None:
        """Initialize the table with the result of `rows()` if it does not exist yet."""
        if not self.exists():
            self.replace(rows(), split_by)

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        reduce: Reducer | None = None,
    ) -> None:
        """Append rows to the table. See `add` for compaction behavior."""
        self.add(self.stage(rows), batch_id, reduce)

    def upsert(
        self,
        rows: DataFrame,
        key: Column,
        delete_keys: Lookup,
        split_by: Column | None = None,
    ) -> None:
        """Delete existing rows whose `key` is in `delete_keys` and insert `rows` in a single commit.

        Only segments with a matching row are rewritten; for the rest, only the key is read. If the key set is too large
        to broadcast, it is used to pre-filter the existing rows before the shuffle.
        """
        (key_name,) = delete_keys.keys
        base = self.current()
        affected = self._holding(base.segments, key.alias(key_name), delete_keys)
        if affected:
            retained_df = delete_keys.join_sparse(
                self.read_segments(affected).withColumn(key_name, key), "left_anti"
            )
            rows = retained_df.select(*self.schema.names).unionByName(
                rows.select(*self.schema.names)
            )
        unaffected = [segment for segment in base.segments if segment not in affected]
        self.commit([*unaffected, *self.stage(rows, split_by)], base=base)

    def stage(self, rows: DataFrame, split_by: Column | None = None) -> list[str]:
        """Write one uncommitted segment, or one per `split_by` value, and return the segment paths.

        Partition values must contain only letters, digits and underscores.
        """
        target = self._folder(
            f"v{self.current().number + 1:06d}-{uuid.uuid4().hex[:8]}"
        )
        cast_exprs = [
            f"CAST(`{column.name}` AS {column.dataType.simpleString()})"
            for column in self.schema
        ]
        if split_by is None:
            rows.selectExpr(*cast_exprs).write.options(**self.options).save(
                target.path, self.format
            )
            return [target.path]
        output_df = rows.withColumn(SEGMENT_COLUMN, split_by).selectExpr(
            *cast_exprs, SEGMENT_COLUMN
        )
        output_df.write.options(**self.options).save(
            target.path, self.format, partitionBy=SEGMENT_COLUMN
        )
        return _list_matching_paths(self.spark, [target.path], SEGMENT_FOLDER_PATTERN)

    def add(
        self,
        segments: Iterable[str],
        batch_id: int | None = None,
        reduce: Reducer | None = None,
    ) -> None:
        """Append staged segments to the table.

        If the segment count then exceeds the limit, the smaller half is compacted into one segment, applying `reduce`
        if provided. Large segments are therefore rarely rewritten.
        """
        base = self.current()
        segments = [*base.segments, *segments]
        if len(segments) > MOST_APPENDED_SEGMENTS:
            segments.sort(key=lambda segment: -Folder(self.spark, segment).size())
            compaction_df = self.read_segments(segments[MOST_APPENDED_SEGMENTS // 2 :])
            segments[MOST_APPENDED_SEGMENTS // 2 :] = self.stage(
                reduce(compaction_df) if reduce else compaction_df
            )
        self.commit(segments, batch_id, base)

    def commit(
        self,
        segments: Iterable[str],
        batch_id: int | None = None,
        base: Version | None = None,
    ) -> None:
        """Commit `segments` as the new table version. Idempotent for replayed micro-batches.

        If the segments are based on version `base` and another writer has committed since, raises FileExistsError
        instead of overwriting that writer's change.
        """
        base = base or self.current()
        if batch_id is not None and batch_id <= base.batch_id:
            return
        table_path = Folder(self.spark, self.folder).path
        relative_paths = [
            posixpath.relpath(f"/{segment}", f"/{table_path}") for segment in segments
        ]
        version = Version(
            base.number + 1,
            relative_paths,
            base.batch_id if batch_id is None else batch_id,
        )
        self._folder(COMMITS_FOLDER).create_text(
            COMMIT_FILE_FORMAT.format(version.number),
            json.dumps(asdict(version), indent=1),
        )

    def _holding(self, segments: list[str], key: Column, listed: Lookup) -> list[str]:
        """Return the segments containing a key in `listed`, identified by their last two path components."""
        segment_suffix = substring_index(
            substring_index("_metadata.file_path", "/", -3), "/", 2
        ).alias("folders")
        matched_df = listed.join_sparse(
            self.read_segments(segments).select(key, segment_suffix), "left_semi"
        )
        suffixes = tuple(
            unquote(row.folders)
            for row in matched_df.select("folders").distinct().collect()
        )
        return [segment for segment in segments if segment.endswith(suffixes)]

    def _or_empty(self, segments: list[str]) -> list[str]:
        return segments or [self._folder("empty").make()]

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.folder}/{name}")


def superseded(spark: SparkSession, datasets: Sequence[str]) -> list[str]:
    """List data directories under `datasets` that no current version references. Call only while no job is writing.

    Raises MissingSegmentError if an active segment is not in the listing, since it could be one of the listed
    directories under a different path.
    """
    active = {
        segment
        for dataset in datasets
        for segment in _find_current_version(spark, dataset).segments
    }
    active_parents = {
        segment.rpartition(f"/{SEGMENT_COLUMN}=")[0] for segment in active
    }
    all_segments = []
    for path in _list_matching_paths(spark, datasets, WRITE_FOLDER_PATTERN):
        all_segments += (
            _list_matching_paths(spark, [path], SEGMENT_FOLDER_PATTERN)
            if path in active_parents
            else [path]
        )
    if missing := active.difference(all_segments):
        raise MissingSegmentError(
            f"Cannot tell what is unused: {min(missing)} is in use, but is not among these folders"
        )
    return [segment for segment in all_segments if segment not in active]


def _list_matching_paths(
    spark: SparkSession, paths: Sequence[str], pattern: str
) -> list[str]:
    folders = [Folder(spark, path) for path in paths]
    return [
        f"{folder.path}/{name}"
        for folder in folders
        for name in folder.names()
        if re.fullmatch(pattern, name)
    ]


def _find_current_version(spark: SparkSession, dataset: str) -> Version:
    """Find the latest commit. Commit numbers have no gaps, so binary search scales to long streaming histories."""
    commits_dir = Folder(spark, f"{dataset}/{COMMITS_FOLDER}")

    def is_missing(version_number: int) -> bool:
        return not commits_dir.holds(COMMIT_FILE_FORMAT.format(version_number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    latest = (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
    version = (
        Version(**json.loads(commits_dir.read_text(COMMIT_FILE_FORMAT.format(latest))))
        if latest
        else Version()
    )
    table_path = commits_dir.path.removesuffix(f"/{COMMITS_FOLDER}")
    return Version(
        version.number,
        [_resolve_segment_path(segment, table_path) for segment in version.segments],
        version.batch_id,
    )


def _resolve_segment_path(segment: str, dataset: str) -> str:
    if ":/" in segment:
        return segment
    return (
        f"{dataset.rsplit('/', segment.count('../'))[0]}/{segment.replace('../', '')}"
    )
