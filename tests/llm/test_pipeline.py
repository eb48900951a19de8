"""Tests that the pipeline drops injected bad documents, retains clean ones and packs all remaining documents."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starmill.llm.queries import read_corpus_table
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, read_records
from tests.support import to_multiset

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_injected_documents_are_dropped_at_expected_stage(spark, larger_dir, tmp_path):
    docs = pq.read_table(Path(larger_dir) / "documents.parquet")
    high_quality_ids = {
        row["doc_id"]
        for row in read_records(larger_dir, "labels")
        if row["quality"] == 1
    }
    texts = [
        row["text"]
        for row in docs.to_pylist()
        if row["doc_id"] in high_quality_ids and row["lang"] == "en"
    ]
    longest_text = max(texts, key=len)
    benchmark_text = read_records(larger_dir, "benchmark")[0]["text"]
    words = longest_text.split()
    # Synthetic cases built from the words of a high-quality document.
    injected_docs = {
        -1: " ".join(reversed(words[:200])),
        5001: "### ".join(words[:100]),
        5002: longest_text + " The.",
        5003: f"{' '.join(reversed(words[200:500]))} {benchmark_text}",
    }
    injected_table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in injected_docs.items()],
        docs.schema,
    )
    pq.write_table(
        pa.concat_tables([docs, injected_table]), tmp_path / "documents.parquet"
    )
    for name in ("labels", "benchmark"):
        shutil.copyfile(
            Path(larger_dir) / f"{name}.parquet", tmp_path / f"{name}.parquet"
        )

    corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))
    stage_outputs = [pq.read_table(tmp_path / "stages" / name) for name in STAGE_NAMES]
    ids_by_stage = [set(output["doc_id"].to_pylist()) for output in stage_outputs]
    assert [sorted(doc_ids & injected_docs.keys()) for doc_ids in ids_by_stage] == [
        [-1, 5002, 5003]
    ] * 2 + [[-1, 5003], [-1], [-1]]
    assert (
        ids_by_stage[0]
        >= ids_by_stage[1]
        > ids_by_stage[2]
        > ids_by_stage[3]
        == ids_by_stage[4]
    )
    assert len(high_quality_ids & ids_by_stage[1]) > 0.99 * len(high_quality_ids)
    assert all(
        output.column_names == docs.column_names for output in stage_outputs[:-1]
    )


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.filter_language, [31, 32, 33, 34, None]),
        (
            corpus_pipeline.remove_near_duplicates,
            [32, 33, None, 37, 37, 39, 26, 27, 28, 29, 30],
        ),
        (corpus_pipeline.remove_benchmark_leaks, [38]),
    ],
)
def test_stage_drops_expected_edge_case_rows(spark, odd_corpus, stage, dropped):
    docs_df = read_corpus_table(spark, odd_corpus, "documents")
    before = to_multiset(docs_df.collect())
    after = to_multiset(stage(spark, docs_df, odd_corpus).collect())
    assert after <= before
    assert to_multiset(row[:1] for row in (before - after).elements()) == to_multiset(
        zip(dropped)
    )


def test_handles_edge_cases_end_to_end(spark, odd_corpus):
    packed_doc_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, odd_corpus).collect()
    }
    assert (
        {*range(1, 25), 37, 38, None}
        <= packed_doc_ids
        <= {row[0] for row in EDGE_CASE_DOCUMENTS} - {*range(25, 35), 39}
    )


def test_all_null_rows_produce_empty_output(spark, null_corpus):
    assert corpus_pipeline.run(spark, null_corpus).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(
    spark, odd_corpus, tmp_path, monkeypatch
):
    started_stages = []

    def make_stage(name, condition):
        return name, lambda spark, docs_df, corpus: started_stages.append(
            name
        ) or docs_df.select("doc_id").filter(condition)

    def run_pipeline(condition, **options):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [make_stage("first", "doc_id > 0"), make_stage("second", condition)],
        )
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(
                spark, odd_corpus, str(tmp_path), **options
            ).collect()
        )

    with pytest.raises(Exception, match="broken off"):
        run_pipeline("raise_error('broken off') IS NULL")
    (tmp_path / "second").mkdir(exist_ok=True)
    pq.write_table(pa.table({"doc_id": [1]}), tmp_path / "second" / "left-over.parquet")

    with pytest.raises(FileExistsError):
        run_pipeline("doc_id < 4")
    assert (
        run_pipeline("doc_id < 4", resume=True)
        == run_pipeline("doc_id < 4", resume=True)
        == [1, 2, 3]
    )
    assert started_stages == ["first", "second", "second"]
