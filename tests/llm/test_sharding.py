"""Tests for Hilbert indexing, global sorting and shard assignment, using an in-memory sort as the reference."""

import zlib
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from starmill.llm.hilbert import hilbert_index
from starmill.llm.queries import SHARD_DIMENSIONS, document_shards
from starmill.llm.runs import sort_into_runs
from starmill.llm.sharding import ShardedTable, assign_shards
from starmill.storage.scratch import checkpoint
from tests.llm.corpora import read_records
from tests.support import to_multiset, largest_partition_share


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (4, 3), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    indices = hilbert_index(cells, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(axis=1) == 1).all()


def test_hilbert_index_rejects_too_many_bits():
    with pytest.raises(ValueError, match="do not fit"):
        hilbert_index(np.zeros((1, 8)), 8)


def test_hot_key_is_split_across_runs_with_exact_running_totals(spark):
    df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, 50, id % 101) AS key", "id", "id % 7 + 1 AS weight"
    )
    sorted_df = sort_into_runs(df, df, ["key", "id"], col("weight"))
    rows = sorted(sorted_df.withColumn("task", spark_partition_id()).collect())
    assert [row.before for row in rows] == [0, *accumulate(row.weight for row in rows)][
        :-1
    ]
    assert [row.task for row in rows] == sorted(row.run for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 1.5 * 6000 / 8


@pytest.mark.parametrize("repeated", ["7", "NULL"])
def test_heavily_duplicated_row_does_not_skew_partitions(spark, repeated):
    ids_df = spark.range(0, 6000, 1, 3).selectExpr(
        f"if(id % 2 = 0, {repeated}, id) AS id"
    )
    df = ids_df.selectExpr("id", "id % 9 AS x")
    sharded_df = checkpoint(assign_shards(df, ["x"], 40, [col("id")]))
    assert largest_partition_share(sharded_df) < 1.5 / 8
    assert to_multiset(sharded_df.select("id", "x").collect()) == to_multiset(
        df.collect()
    )
    assert to_multiset(sharded_df.select("shard", "slot").collect()) == to_multiset(
        product(range(40), range(150))
    )


def nulls_first_key(value):
    return (value is not None, value)


@pytest.mark.parametrize("folder", ["larger_dir", "odd_corpus"])
def test_shards_match_reference_hilbert_sort(spark, request, folder):
    folder = request.getfixturevalue(folder)
    docs = read_records(folder, "documents")
    cells = []
    for column in SHARD_DIMENSIONS:
        values = sorted(nulls_first_key(doc[column]) for doc in docs)
        boundaries = [values[cell * len(docs) // 256] for cell in range(256)]
        cells.append(
            [
                sum(boundary <= nulls_first_key(doc[column]) for boundary in boundaries)
                - 1
                for doc in docs
            ]
        )
    texts = [(doc["text"] or "").encode() for doc in docs]
    indices = hilbert_index(np.array(cells).T, 8).tolist()
    expected = sorted(
        zip(
            indices,
            map(zlib.crc32, texts),
            (nulls_first_key(doc["doc_id"]) for doc in docs),
            map(len, texts),
        )
    )

    rows = sorted(
        document_shards(spark, folder).collect(), key=lambda row: (row.shard, row.slot)
    )
    assert [
        (row.curve, row.text_crc32, nulls_first_key(row.doc_id), row.size - 16)
        for row in rows
    ] == expected
    counts = [sum(row.shard == shard for row in rows) for shard in range(40)]
    assert max(counts) - min(counts) <= 1
    assert [row.slot for row in rows] == [
        slot for count in counts for slot in range(count)
    ]


def test_filter_on_any_dimension_prunes_most_files(spark, tmp_path):
    df = spark.range(4096).selectExpr(
        "id", "id % 64 AS x", "date'2024-01-01' + int(id DIV 64) AS day", "'' AS shard"
    )
    table = ShardedTable(spark, str(tmp_path / "with space"))
    table.write(assign_shards(df, ["x", "day"], 64, [col("id")]), ["x", "day"])
    assert table.read().columns == ["id", "x", "day", "curve", "shard", "slot"]

    start = date(2024, 1, 1)
    for column, low, high in [
        ("x", 10, 13),
        ("day", start + timedelta(40), start + timedelta(43)),
        ("x", 100, 200),
    ]:
        assert (
            len(table.files_between({column: (low, high)}))
            <= table.manifest().count() / 4
        )
        expected_df = df.filter(col(column).between(low, high)).select("id")
        assert to_multiset(
            table.read_between({column: (low, high)}).select("id").collect()
        ) == to_multiset(expected_df.collect())
