"""Tests for the sampling, optimisation and tokenisation utilities shared by the models."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmill.llm.fitting import minimise
from starmill.llm.training import sample_examples
from starmill.llm.words import Words, ngram_hashes, slice_by_bytes
from tests.llm.corpora import create_corpus_df


def test_sample_respects_limits_without_truncating_texts(spark):
    rows = (
        [(doc_id, f"{doc_id:0100}") for doc_id in range(200)]
        + [(0, f"{0:0100}")] * 100
        + [(200, "x" * 5000)]
    )
    docs_df = create_corpus_df(spark, "documents", rows)
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(5000)], "doc_id long, label int"
    )
    assert (
        len(
            set(
                sample_examples(
                    docs_df, labels_df, max_rows=50, max_bytes=1 << 20
                ).texts
            )
        )
        == 50
    )
    sample = sample_examples(docs_df, labels_df, max_rows=1000, max_bytes=3050)
    assert len(sample.texts) == 30
    assert [
        int(text) % 2 for text in sample.texts.to_pylist()
    ] == sample.labels.tolist()


def test_optimiser_converges_on_rosenbrock_function():
    def loss_and_gradient(point):
        x, y = point
        return (1 - x) ** 2 + 10 * (y - x * x) ** 2, np.array(
            [2 * (x - 1) - 40 * x * (y - x * x), 20 * (y - x * x)]
        )

    assert minimise(loss_and_gradient, np.array([-1.0, 1.0]), 500) == pytest.approx(
        [1, 1], abs=1e-4
    )


@given(st.lists(st.text(max_size=12), max_size=12), st.integers(1, 30))
def test_slices_cover_entire_batch(texts, slice_bytes):
    assert [
        text
        for part in slice_by_bytes(pa.array(texts, pa.string()), slice_bytes)
        for text in texts[part]
    ] == texts


@given(st.lists(st.text("aB é\n1", max_size=12), max_size=6))
def test_tokenises_sliced_batch(texts):
    words = Words.made_of(pa.array(["skipped", *texts])[1:], r"\pL")
    expected = [
        (i, word)
        for i, text in enumerate(texts)
        for word in text.lower().replace("1", " ").split()
    ]
    assert (
        list(zip(words.text, words.vocabulary.take(words.entry).to_pylist()))
        == expected
    )


@given(st.lists(st.text("ab\x00😀", max_size=6), max_size=5))
def test_ngram_hashes_are_consistent_and_collision_free(strings):
    pairs = set()
    for length, string_indices, hashes in ngram_hashes(strings, 4):
        starts = [
            (i, start)
            for i, text in enumerate(strings)
            for start in range(len(text) - length + 1)
        ]
        ngrams = [(i, strings[i][start : start + length]) for i, start in starts]
        assert string_indices.tolist() == [i for i, _ in ngrams]
        pairs |= set(zip((ngram for _, ngram in ngrams), hashes.tolist()))
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )
