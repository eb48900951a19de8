"""Tests for the toxicity model on held-out documents and unseen misspellings."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from starmill.llm.queries import toxicity_scores
from starmill.llm.toxicity import fit_toxicity
from tests.llm.corpora import (
    EDGE_CASE_CORPUS,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_LABELS,
    create_corpus_df,
    random_text,
    read_records,
    write_corpus,
)
from tests.support import to_multiset

# Synthetic words that stand in for real insults.
INSULTS = ["zorklump", "snivwort", "plurnoxy"]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{random_text(doc_id, 80)} {INSULTS[doc_id % 3] if doc_id % 5 == 0 else ''}"
        for doc_id in range(300)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)],
        "doc_id long, label int",
    )
    return fit_toxicity(
        create_corpus_df(spark, "documents", list(enumerate(texts))), labels_df
    )


def test_classifies_held_out_documents(spark, larger_dir):
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_records(larger_dir, "labels")
    }
    rows = toxicity_scores(spark, larger_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    held_out = [
        (labels_by_id.get(row.doc_id), row.score) for row in rows if row.held_out
    ]
    clean_scores, toxic_scores = (
        np.array([score for label, score in held_out if label == target])
        for target in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.9
    assert (toxic_scores >= 0.7).mean() > 0.7 and (clean_scores >= 0.7).mean() < 0.02


@pytest.mark.parametrize(
    "word", ["zorklump", "ZORKLUMP!", "zorklumps", "snivw0rt", "pluurnoxy"]
)
def test_generalises_to_unseen_misspellings(model, word):
    clean_score, toxic_score = model.scores(
        pa.array([random_text("new", 20), f"{random_text('new', 20)} {word}"])
    ).to_pylist()
    assert clean_score < 0.1 and toxic_score > 0.7


def test_detects_toxicity_at_end_of_long_text(model):
    assert (
        model.scores(pa.array([random_text("long", 50_000) + " zorklump" * 1000]))[
            0
        ].as_py()
        > 0.7
    )


def test_scores_edge_cases_without_leaking_held_out_labels(spark, odd_corpus, tmp_path):
    rows = toxicity_scores(spark, odd_corpus).collect()
    assert to_multiset(row[:1] for row in rows) == to_multiset(
        row[:1] for row in EDGE_CASE_DOCUMENTS
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({row.score for row in rows if row.doc_id in (31, 32, 33)}) == 1

    held_out_ids = {row.doc_id for row in rows if row.held_out}
    labels = [
        (doc_id, quality, 1 if doc_id in held_out_ids else toxic)
        for doc_id, quality, toxic in EDGE_CASE_LABELS
    ]
    documents = [row[:2] for row in reversed(EDGE_CASE_DOCUMENTS)]
    modified_corpus = write_corpus(
        tmp_path, **{**EDGE_CASE_CORPUS, "labels": labels, "documents": documents}
    )
    assert to_multiset(
        toxicity_scores(spark, modified_corpus).collect()
    ) == to_multiset(rows)
