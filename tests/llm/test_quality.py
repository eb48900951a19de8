"""Tests for the conditional random field against exhaustive enumeration and the quality model on held-out labels."""

import zlib
from itertools import product

import numpy as np
import pytest

from starmill.llm.chain_crf import ChainCrf
from starmill.llm.quality import label_lines, score_quality
from starmill.llm.queries import read_corpus_table, quality_model, quality_scores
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


@pytest.mark.parametrize("lengths", [[1], [2], [7], [3, 1, 4], [1, 1, 6]])
def test_marginals_match_exhaustive_enumeration(lengths):
    rng = np.random.default_rng(sum(lengths))
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(sum(lengths), 3))
    start_mask = np.concatenate([np.arange(length) == 0 for length in lengths])

    labellings = np.array(list(product((0, 1), repeat=len(start_mask))))
    transition_scores = crf.transitions[np.roll(labellings, 1, axis=1), labellings][
        :, ~start_mask
    ].sum(axis=1)
    weights = np.exp(labellings @ features @ crf.weights + transition_scores)
    assert crf.marginals(features, start_mask) == pytest.approx(
        weights @ labellings / weights.sum()
    )


def test_crf_outperforms_pointwise_baseline_on_long_noisy_sequence():
    rng = np.random.default_rng(0)
    states = np.repeat(rng.integers(2, size=400), 25)
    features = (2 * states - 1 + rng.normal(0, 1.5, len(states)))[:, None]
    start_mask = np.arange(len(states)) == 0
    marginals = ChainCrf.fit(
        features[:5000], start_mask[:5000], states[:5000], penalty=1.0
    ).marginals(features, start_mask)
    assert (
        ((features[:, 0] > 0) == states).mean()
        < 0.8
        < 0.93
        < ((marginals > 0.5) == states)[5000:].mean()
    )


def test_accuracy_on_held_out_documents(spark, larger_dir):
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_records(larger_dir, "labels")
    }
    rows = quality_scores(spark, larger_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert (
        np.mean(
            [
                row.predicted == quality_by_id[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in quality_by_id
            ]
        )
        > 0.97
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, larger_dir):
    good_lines = [random_text(seed, 60).capitalize() + "." for seed in range(3)]
    # Synthetic low-quality lines.
    bad_lines = [random_text(seed, 14).replace(" ", "$$$ ") for seed in range(3)]
    docs_df = create_corpus_df(
        spark, "documents", [(1, "\n".join([*good_lines, "", *bad_lines]))]
    )
    model = quality_model(read_corpus_table(spark, larger_dir, "documents"), larger_dir)
    row = label_lines(score_quality(docs_df, model), model).first()
    assert [line.line for line in row.lines] == [1, 2, 3, 5, 6, 7]
    marginals = [line.good for line in row.lines]
    assert [marginal > 0.5 for marginal in marginals] == [True] * 3 + [False] * 3
    assert row.quality == pytest.approx(
        np.average(marginals, weights=list(map(len, good_lines + bad_lines)))
    )


def test_scores_edge_cases_without_label_leakage(spark, odd_corpus, tmp_path):
    rows = quality_scores(spark, odd_corpus).collect()
    assert to_multiset(row[:1] for row in rows) == to_multiset(
        row[:1] for row in EDGE_CASE_DOCUMENTS
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert {row.score for row in rows if row.doc_id in (31, 32, 33)} == {0.0}

    held_out_ids = {row.doc_id for row in rows if row.held_out}
    labels = [
        (doc_id, 0 if doc_id in held_out_ids else quality, toxic)
        for doc_id, quality, toxic in EDGE_CASE_LABELS
    ]
    documents = [row[:2] for row in reversed(EDGE_CASE_DOCUMENTS)]
    modified_corpus = write_corpus(
        tmp_path, **{**EDGE_CASE_CORPUS, "labels": labels, "documents": documents}
    )
    assert to_multiset(quality_scores(spark, modified_corpus).collect()) == to_multiset(
        rows
    )
