"""Tests for SimHash fingerprints and near-duplicate groups against brute-force reference implementations."""

import random
import re

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from starmill.llm.hamming import find_spanning_edges
from starmill.llm.queries import simhash_groups
from starmill.llm.simhash import drop_near_duplicates, fingerprint
from tests.llm.corpora import create_corpus_df, random_text, read_records
from tests.support import to_multiset, collect_rows

ALL_BITS = (1 << 64) - 1


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hash_bits = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(hash_bits)))
            for column in zip(*hash_bits)
        ),
        2,
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src].update(components[dst])
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def find_hamming_pairs(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) & ALL_BITS).bit_count() <= radius
    ]


@given(st.text("aAbÉ \t\n\x0b\x0c\r\x1c\x85 😀", max_size=40))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode(), 3) & ALL_BITS == reference_simhash(text)


@pytest.mark.parametrize("folder", ["larger_dir", "odd_corpus"])
def test_groups_match_brute_force(spark, request, folder):
    folder = request.getfixturevalue(folder)
    docs = [
        (row["doc_id"], reference_simhash(row["text"]))
        for row in read_records(folder, "documents")
    ]
    fingerprints = {fp for _, fp in docs}
    components = reference_components(fingerprints, find_hamming_pairs(fingerprints, 3))
    docs_with_id = [(doc_id, fp) for doc_id, fp in docs if doc_id is not None]
    expected = [
        (
            doc_id,
            f"{fp:016x}",
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_id
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in docs
    ]
    assert to_multiset(simhash_groups(spark, folder).collect()) == to_multiset(expected)


@pytest.mark.parametrize(
    ("radius", "tile_rows", "claimed"),
    [(3, 20, 1), (3, 5, 800), (3, 50, 10**12), (0, 9, 800), (7, 30, 10**6)],
)
def test_components_are_independent_of_tile_size_and_segments(
    spark, radius, tile_rows, claimed
):
    rng = random.Random(radius)
    fingerprints = {0, ALL_BITS, *(1 << bit for bit in range(64))}
    for _ in range(40):
        fp = rng.getrandbits(64)
        for _ in range(20):
            fp ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
            fingerprints.add(fp)
    fingerprints = {fp - (fp >> 63 << 64) for fp in fingerprints}

    df = spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long")
    edges = collect_rows(find_spanning_edges(df, claimed, radius, tile_rows))
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_hamming_pairs(fingerprints, radius)
    )


def test_dense_cluster_yields_spanning_tree_instead_of_all_pairs(spark):
    df = spark.createDataFrame([(1 << bit,) for bit in range(63)], "fingerprint long")
    assert find_spanning_edges(df, 63, 3, 100).count() == 62


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text("original", 3000)
    expected = [
        (2, text),
        (7, random_text(7, 50)),
        (7, random_text(8, 50)),
        (None, random_text(9, 50)),
        (10, random_text(10, 50)),
    ]
    expected.append((100, "hot copy"))
    duplicates = [
        (3, text + " end"),
        (None, text.upper()),
        (10, random_text(10, 50)),
        (None, random_text(9, 50)),
    ]
    duplicates += [(doc_id, "Hot  copy") for doc_id in range(101, 600)]
    deduplicated_df = drop_near_duplicates(
        create_corpus_df(spark, "documents", duplicates + expected)
    )
    assert to_multiset(deduplicated_df.collect()) == to_multiset(
        create_corpus_df(spark, "documents", expected).collect()
    )
