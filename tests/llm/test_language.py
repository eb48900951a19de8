"""Tests for language identification against a reference backoff model and on held-out documents."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starmill.llm.language import UNSEEN_FREQUENCY, fit_languages, filter_by_language
from starmill.llm.queries import document_languages
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_corpus_df,
    random_text,
    read_records,
    write_corpus,
)
from tests.support import to_multiset

# Two synthetic languages that share half of their letters.
TRAINING_TEXTS = {
    "aa": random_text(1, 400, "abcdef"),
    "bb": random_text(2, 300, "defghi"),
}


@pytest.fixture(scope="module")
def examples(spark):
    return create_corpus_df(
        spark,
        "documents",
        [(1, text, lang) for lang, text in TRAINING_TEXTS.items()] + [(2, "xyz", None)],
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_languages(examples, longest_gram=3)


def char_ngrams(word, size):
    return (
        [f" {word} "[start : start + size] for start in range(len(word) + 3 - size)]
        if size
        else [word]
    )


def log_frequency(ngram, counts):
    return math.log(counts[ngram] / counts.total() or UNSEEN_FREQUENCY)


def log_frequencies(word):
    for size in (0, 3, 2, 1):
        counts_per_lang = [
            Counter(
                ngram for token in text.split() for ngram in char_ngrams(token, size)
            )
            for text in TRAINING_TEXTS.values()
        ]
        if known_ngrams := [
            ngram
            for ngram in char_ngrams(word, size)
            if any(ngram in counts for counts in counts_per_lang)
        ]:
            return [
                np.mean([log_frequency(ngram, counts) for ngram in known_ngrams])
                for counts in counts_per_lang
            ]


@pytest.mark.parametrize(
    "text",
    [
        "ed",
        "fed de",
        "deffed",
        "abig",
        "dxe",
        "fxxxf ed",
        random_text(3, 4, "def"),
        "ωω",
    ],
)
def test_scores_match_reference_backoff(model, text):
    scores = np.sum(
        [log_frequencies(word) for word in text.split()], axis=0
    ) / math.sqrt(len(text.split()))
    (prediction,) = model.predictions(pa.array([text.upper() + "!"])).to_pylist()
    assert prediction["lang"] == list(TRAINING_TEXTS)[scores.argmax()]
    assert prediction["score"] == pytest.approx(1 / np.exp(scores - scores.max()).sum())


def test_model_respects_max_entries(examples):
    assert (
        0
        < sum(
            len(table.gain)
            for table in fit_languages(examples, max_entries=300).by_size
        )
        <= 300
    )


def test_filter_keeps_only_requested_languages(spark, model):
    docs_df = create_corpus_df(
        spark, "documents", [(1, "abc cab"), (2, "ghi hig"), (3, "123"), (4, None)]
    )
    assert filter_by_language(docs_df, model, 0.5).collect() == docs_df.collect()[:2]
    assert (
        filter_by_language(docs_df, model, 0.5, ["bb"]).collect()
        == docs_df.collect()[1:2]
    )


def test_accuracy_on_held_out_documents(spark, larger_dir):
    lang_by_id = {
        row["doc_id"]: row["lang"] for row in read_records(larger_dir, "documents")
    }
    rows = document_languages(spark, larger_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == lang_by_id[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_classifies_edge_cases_without_label_leakage(spark, odd_corpus, tmp_path):
    rows = document_languages(spark, odd_corpus).collect()
    assert to_multiset(row[:1] for row in rows) == to_multiset(
        row[:1] for row in EDGE_CASE_DOCUMENTS
    )
    undetermined = {row.doc_id: row.score for row in rows if row.lang_pred == "und"}
    assert undetermined == dict.fromkeys((31, 32, 33, 34, None), 0)
    assert {row.lang_pred for row in rows} == {"aa", "zz", "und"}

    held_out_ids = {row.doc_id for row in rows if row.held_out}
    relabelled_docs = [
        (doc_id, text, "xx" if doc_id in held_out_ids else lang)
        for doc_id, text, lang, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert to_multiset(
        document_languages(
            spark, write_corpus(tmp_path, documents=relabelled_docs)
        ).collect()
    ) == to_multiset(rows)
