"""Tests common to all queries: empty tables, all-null rows, shuffle recovery and the CLI."""

import pytest

from starmill.llm import queries
from starmill.llm.__main__ import main
from tests.llm.corpora import EDGE_CASE_PAGES
from tests.support import to_multiset, collect_rows

EMPTY_DIGEST = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
SCORES_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
CASES = {
    queries.nearest_embeddings: (
        "query_id:bigint,rank:int,vec_id:bigint,score:double",
        [],
    ),
    queries.toxicity_scores: (SCORES_SCHEMA, [(None, False, 0.5, 0)] * 3),
    queries.simhash_groups: (
        "doc_id:bigint,fingerprint:string,component_id:bigint",
        [(None, "0" * 16, None)] * 3,
    ),
    queries.url_verdicts: (
        "page_id:bigint,host:string,path:string,rule:string,verdict:string,block_chance:double",
        [(None, "", "", None, "allow", 0.5)] * 3,
    ),
    queries.archived_pages: (
        "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to:bigint",
        [(None, 0, EMPTY_DIGEST, "response", None)] * 3,
    ),
    queries.quality_scores: (SCORES_SCHEMA, [(None, False, 0.0, 0)] * 3),
    queries.document_languages: (
        "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
        [(None, False, "und", 0.0)] * 3,
    ),
    queries.benchmark_leaks: (
        "doc_id:bigint,item_id:bigint,item_copies:bigint,shared_shingles:int,item_shingles:int,containment:double",
        [],
    ),
    queries.packed_pieces: (
        "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,sequence_id:bigint,offset:bigint",
        [(None, 0, 1, 2337085335, 1, 0, offset) for offset in range(3)],
    ),
    queries.document_shards: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int,curve:bigint",
        [(None, 16, 0, "rows", shard, 0, None, 11983725) for shard in (0, 13, 26)],
    ),
}


@pytest.mark.parametrize("query", CASES)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    result_df = query(spark, empty_corpus)
    assert result_df.schema.simpleString() == f"struct<{CASES[query][0]}>"
    assert collect_rows(result_df) == []


@pytest.mark.parametrize("query", CASES)
def test_handles_all_null_rows(spark, null_corpus, query):
    assert sorted(collect_rows(query(spark, null_corpus))) == CASES[query][1]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_embeddings,
        queries.simhash_groups,
        queries.archived_pages,
        queries.packed_pieces,
    ],
)
def test_lost_shuffle_output_is_recomputed_with_the_same_result(
    spark, odd_corpus, query
):
    result_df = query(spark, odd_corpus)
    expected = to_multiset(result_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert (
        spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    ), "nothing may live only on an executor"
    assert to_multiset(result_df.collect()) == expected


def test_cli_writes_result_and_archive_files(spark, odd_corpus, tmp_path):
    output_path = str(tmp_path / "result")
    archive_dir = tmp_path / "archive"
    main(
        [
            "archived_pages",
            "--corpus",
            odd_corpus,
            "--output",
            output_path,
            "--folder",
            str(archive_dir),
        ]
    )
    assert spark.read.parquet(output_path).count() == len(EDGE_CASE_PAGES)
    assert any(archive_dir.glob("records/*.warc.gz"))
