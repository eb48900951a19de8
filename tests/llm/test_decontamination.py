"""Tests for benchmark leak detection against a brute-force reference."""

import pytest
import regex

from starmill.llm import decontamination
from starmill.llm.decontamination import ContainmentRule, drop_leaks, find_leaks
from starmill.llm.queries import benchmark_leaks, read_corpus_table
from tests.llm.corpora import LEAKED_ITEM, create_corpus_df, random_text, read_records
from tests.support import (
    to_multiset,
    get_physical_plan,
    collect_rows,
    count_shuffled_rows,
)


def shingles(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force_overlaps(docs, items):
    docs, items = (
        [(row_id, shingles(text)) for row_id, text in rows] for rows in (docs, items)
    )
    pairs = (
        (doc_id, item_id, 1, len(doc & item), len(item))
        for doc_id, doc in docs
        for item_id, item in items
    )
    return to_multiset(
        (*ids, overlap, size, overlap / size)
        for *ids, overlap, size in pairs
        if 5 * overlap >= 4 * size
    )


def test_sample_leaks_match_brute_force(spark, larger_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_records(larger_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"]) for row in read_records(larger_dir, "benchmark")
    ]
    assert (
        to_multiset(benchmark_leaks(spark, larger_dir).collect())
        == brute_force_overlaps(docs, items)
        != {}
    )


@pytest.mark.parametrize("sizes", [(5, 9, 14, 24, 54), (104, 304)])
def test_near_threshold_overlaps_match_brute_force_across_document_sizes(spark, sizes):
    items = [(size, random_text(f"item {size}", size)) for size in sizes]
    passages = [
        " ".join(text.split()[: 4 + (size - 4) * 4 // 5 + offset])
        for size, text in items
        for offset in (-1, 0, 1, size)
    ]
    prefixes = [random_text(num_words, num_words) for num_words in (0, 50, 490, 8000)]
    texts = [
        f"{prefix}\n{passage}, {random_text('ending', 9)}"
        for passage in passages
        for prefix in prefixes
    ]
    docs = list(enumerate(texts))
    leaks_df = find_leaks(
        create_corpus_df(spark, "documents", docs),
        create_corpus_df(spark, "benchmark", items),
    )
    assert to_multiset(leaks_df.collect()) == brute_force_overlaps(docs, items) != {}


@pytest.mark.usefixtures("as_if_large")
def test_shared_template_causes_no_false_positives_or_negatives(spark):
    template = random_text("template", 12)
    items = [(i, f"{template} {random_text(i, 1 + i)}") for i in range(40)]
    docs = [(i, f"{random_text(-i, 40)} {template}") for i in range(1, 300)]
    docs += [
        (300 + i, f"{random_text(i, 20, 'xyz')} {items[i % 4 * 13][1].title()}")
        for i in range(200)
    ]
    leaks_df = find_leaks(
        create_corpus_df(spark, "documents", docs),
        create_corpus_df(spark, "benchmark", items),
    )
    assert to_multiset(leaks_df.collect()) == brute_force_overlaps(docs, items)


@pytest.mark.usefixtures("as_if_large")
def test_clean_documents_are_not_shuffled_when_benchmark_is_too_large_to_broadcast(
    spark, monkeypatch
):
    items = [(item_id, random_text(f"item {item_id}", 14)) for item_id in range(3)]
    clean_docs = [(doc_id, random_text(doc_id, 100)) for doc_id in range(2000)]
    docs_df = create_corpus_df(
        spark,
        "documents",
        [*clean_docs, (-1, f"{random_text('leak', 50)} {items[0][1]}")],
    )
    shuffled_row_counts = []
    original_checkpoint = decontamination.checkpoint

    def checkpoint_spy(df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return original_checkpoint(df)

    monkeypatch.setattr(decontamination, "checkpoint", checkpoint_spy)
    clean_df = drop_leaks(docs_df, create_corpus_df(spark, "benchmark", items)).select(
        "doc_id", "text"
    )
    assert to_multiset(clean_df.collect()) == to_multiset(clean_docs)
    assert (
        sum(shuffled_row_counts) + count_shuffled_rows(clean_df) < len(clean_docs) / 4
    )


def test_handles_edge_cases_without_python_udfs_or_cross_joins(
    spark, odd_corpus, monkeypatch
):
    plans = []
    original_checkpoint = decontamination.checkpoint
    monkeypatch.setattr(
        decontamination,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    assert collect_rows(benchmark_leaks(spark, odd_corpus)) == [(38, 2, 2, 26, 26, 1.0)]

    docs_df = read_corpus_table(spark, odd_corpus, "documents")
    clean_df = drop_leaks(docs_df, read_corpus_table(spark, odd_corpus, "benchmark"))
    assert to_multiset(clean_df.collect()) == to_multiset(
        row for row in docs_df.collect() if LEAKED_ITEM not in (row.text or "")
    )
    assert not regex.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        "".join(plans) + get_physical_plan(clean_df),
    )


def test_shorter_items_need_longer_signatures():
    assert (
        ContainmentRule().spare_bits(1)
        > ContainmentRule().spare_bits(10)
        > 0
        > ContainmentRule().spare_bits(100)
    )
