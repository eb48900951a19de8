"""Verify that table updates are atomic and scratch data is written to the shared folder."""

import json
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from starmill.operators.lookup import Lookup
from starmill.schemas import BIGINT, schema
from starmill.storage import dataset
from starmill.storage.dataset import Dataset, MissingSegmentError, Version, superseded
from starmill.storage.files import Folder
from starmill.storage.scratch import new_scratch_path, shared_folder
from starmill.storage.warehouse import CONTROL_NAMESPACE
from tests.support import collect_rows, count_shuffled_rows

ID_SCHEMA = schema(id=BIGINT)


@pytest.fixture
def numbers(spark, tmp_path):
    return Dataset(spark, str(tmp_path / "100% a+b é numbers"), ID_SCHEMA)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_dataset_starts_empty_and_reads_are_snapshot_isolated(spark, numbers):
    assert collect_rows(numbers.read()) == []
    numbers.replace(spark.range(2))
    snapshot_df = numbers.read()
    numbers.replace(spark.range(5, 7))
    assert (ids(snapshot_df), ids(numbers.read())) == ([0, 1], [5, 6])


def test_failed_write_preserves_existing_rows(spark, numbers):
    numbers.replace(spark.range(2))
    with pytest.raises(PySparkException):
        numbers.replace(
            spark.range(100).selectExpr("if(id = 99, raise_error('broken'), id) AS id")
        )
    assert ids(numbers.read()) == [0, 1]


def test_replayed_batch_is_ignored(spark, numbers):
    for batch_id in (0, 1, 1):
        numbers.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert ids(numbers.read()) == [0, 1]


def test_upsert_rewrites_only_affected_segments(spark, numbers):
    numbers.replace(spark.range(120), split_by=expr("id DIV 10"))
    original_segments = set(numbers.locations())
    numbers.upsert(spark.range(500, 501), col("id"), Lookup(spark.range(10, 21), "id"))
    assert ids(numbers.read()) == [*range(10), *range(21, 120), 500]
    assert {
        path.rpartition("=")[2] for path in original_segments - set(numbers.locations())
    } == {"1", "2"}
    assert set(superseded(spark, [numbers.folder])) == original_segments - set(
        numbers.locations()
    )


def test_upsert_does_not_shuffle_retained_rows_when_keys_are_not_broadcast(
    spark, numbers, as_if_large, monkeypatch
):
    numbers.replace(spark.range(5000))
    staged_dfs, original_stage = [], Dataset.stage
    monkeypatch.setattr(
        Dataset,
        "stage",
        lambda table, df, split_by: staged_dfs.append(df) or original_stage(table, df),
    )
    numbers.upsert(spark.range(9000, 9001), col("id"), Lookup(spark.range(10), "id"))
    assert ids(numbers.read()) == [*range(10, 5000), 9000]
    assert count_shuffled_rows(*staged_dfs) < 100


def test_upsert_handles_special_characters_in_path(spark, numbers):
    numbers.replace(spark.range(3))
    numbers.upsert(spark.range(7, 8), col("id"), Lookup(spark.range(1, 2), "id"))
    assert ids(numbers.read()) == [0, 2, 7]


def test_current_version_is_latest_commit(numbers):
    for version_number in range(1, 19):
        numbers.commit([], batch_id=version_number)
        assert numbers.current() == Version(version_number, [], batch_id=version_number)


def test_commit_rejects_stale_base_version(spark, numbers):
    stale_version = numbers.current()
    numbers.append(spark.range(2))
    with pytest.raises(FileExistsError):
        numbers.commit(numbers.stage(spark.range(5)), base=stale_version)
    assert ids(numbers.read()) == [0, 1]


def test_only_unreferenced_segments_are_superseded(spark, numbers):
    numbers.replace(spark.range(1))
    replaced_segments = numbers.locations()
    numbers.replace(spark.range(2), split_by=col("id"))
    numbers.append(spark.range(3))
    assert superseded(spark, [numbers.folder]) == replaced_segments


@pytest.mark.parametrize(
    "reach",
    [shutil.copytree, lambda src, dst: dst.symlink_to(src)],
    ids=["copy", "link"],
)
def test_copied_or_symlinked_table_reads_own_files_and_live_segments_are_not_superseded(
    spark, tmp_path, reach
):
    table, referencing_table = (
        Dataset(spark, str(tmp_path / "first" / name), ID_SCHEMA)
        for name in ("raw/table", "borrower")
    )
    table.replace(spark.range(1))
    own_segment, shared_segment = table.stage(spark.range(2), split_by=col("id"))
    table.commit([own_segment])
    referencing_table.commit([shared_segment])

    reach(tmp_path / "first", tmp_path / "second")
    replicas = [
        Dataset(spark, str(tmp_path / "second" / name), ID_SCHEMA)
        for name in ("raw/table", "borrower")
    ]
    assert [ids(replica.read()) for replica in replicas] == [[0], [1]]
    assert all(
        "/second/raw/table/v000002-" in file
        for replica in replicas
        for file in replica.read().inputFiles()
    )
    (superseded_segment,) = superseded(spark, [replica.folder for replica in replicas])
    assert "/second/raw/table/v000001-" in superseded_segment


def test_superseded_raises_when_live_segment_is_referenced_by_different_path(
    spark, tmp_path
):
    table = Dataset(spark, str(tmp_path / "table"), ID_SCHEMA)
    absolute_path_commit = json.dumps(
        {"number": 1, "segments": table.stage(spark.range(2))}
    )
    Folder(spark, f"{table.folder}/{dataset.COMMITS_FOLDER}").create_text(
        dataset.COMMIT_FILE_FORMAT.format(1), absolute_path_commit
    )
    assert (ids(table.read()), superseded(spark, [table.folder])) == ([0, 1], [])
    (tmp_path / "link").symlink_to(Path(table.folder))
    with pytest.raises(MissingSegmentError):
        superseded(spark, [str(tmp_path / "link")])


def test_append_compacts_only_small_segments(spark, numbers, monkeypatch):
    monkeypatch.setattr(dataset, "MOST_APPENDED_SEGMENTS", 4)
    numbers.append(spark.range(10, 5000))
    (large_segment,) = numbers.locations()
    for batch_id in range(10):
        numbers.append(spark.range(batch_id, batch_id + 1, 1, 1), batch_id=batch_id)
        assert large_segment in numbers.locations() and len(numbers.locations()) <= 4
    assert ids(numbers.read()) == list(range(5000))


def test_commit_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "second")
    assert folder.read_text("note") == "first"


def test_catalog_reflects_latest_commit(spark, warehouse):
    table = warehouse.table(CONTROL_NAMESPACE, "numbers", ID_SCHEMA)
    table.replace(spark.range(2))
    assert ids(spark.table(table.name)) == [0, 1]
    table.append(spark.range(1))
    assert ids(spark.table(table.name)) == [0, 0, 1]
    table.replace(spark.range(3), split_by=col("id"))
    assert (spark.table(table.name).schema, ids(spark.table(table.name))) == (
        ID_SCHEMA,
        [0, 1, 2],
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "work").startswith(
        spark.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
