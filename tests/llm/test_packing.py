"""Round-trip tests for sequence packing against the reference tokenizer's token IDs."""

import os
import zlib
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmill.llm import tokens
from starmill.llm.packing import assemble_sequences, pack_documents
from starmill.llm.queries import TOKENIZER_NAME, read_corpus_table, training_pieces
from tests.llm.corpora import create_corpus_df, random_text, read_records
from tests.support import to_multiset

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_FILE = str(TOKENIZER_DIR / TOKENIZER_NAME)
FRAGMENTS = [*"aZİJßΣ.,!#)'1 \n\x0b\x1c\x85 ́̌क़😀", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[TOKENIZER_NAME, "byte_bpe_50k.json"])
def encoders(request):
    path = TOKENIZER_DIR / request.param
    return tokens.Encoder(path.read_text(encoding="utf-8")), Tokenizer.from_file(
        str(path)
    )


def assert_same_ids(encoders, texts):
    encoder, tokenizer = encoders
    ids, counts = encoder.encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@settings(max_examples=500, deadline=None)
@example(text="İ. क़, J̌. it's.")
@given(
    text=st.one_of(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        st.text(max_size=20),
    )
)
def test_cached_encoding_matches_tokenizer(encoders, text):
    assert_same_ids(encoders, [text, "", text[::-1]])


def test_simple_letter_encoding_matches_tokenizer(encoders):
    pairs = zip(tokens.SIMPLE_LETTERS, reversed(tokens.SIMPLE_LETTERS))
    assert_same_ids(
        encoders,
        [
            f"{first} {first}. {second}{first}, {first}{second}"
            for first, second in pairs
        ],
    )


def test_full_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 10)
    assert_same_ids(encoders, [random_text(1, 500).replace("a ", "a, ")])


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_each_token_is_packed_once_and_only_last_sequence_is_partial(
    spark, request, folder
):
    folder, tokenizer = request.getfixturevalue(folder), Tokenizer.from_file(
        TOKENIZER_FILE
    )
    pieces = training_pieces(read_corpus_table(spark, folder, "documents")).collect()
    position, docs = 0, []
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, 4096)
        assert (
            0 < piece.length == len(unpack_token_ids(piece.ids)) <= 4096 - piece.offset
        )
        assert piece.ids_crc32 == zlib.crc32(piece.ids)
        if piece.start == 0:
            docs.append([piece.doc_id, piece.doc_tokens])
        assert [piece.doc_id, piece.doc_tokens, piece.start] == [
            *docs[-1][:2],
            len(docs[-1]) - 2,
        ]
        docs[-1] += unpack_token_ids(piece.ids)
        position += piece.length

    texts = [
        (row["doc_id"], row["text"] or "") for row in read_records(folder, "documents")
    ]
    encoded = [
        (doc_id, [*tokenizer.encode(text, add_special_tokens=False).ids, 2])
        for doc_id, text in texts
    ]
    assert to_multiset(docs) == to_multiset(
        [doc_id, len(ids), *ids] for doc_id, ids in encoded
    )


def test_similar_documents_are_packed_together(spark):
    alphabets = ["ab", "mn", "xy"]
    docs_df = create_corpus_df(
        spark,
        "documents",
        [
            (doc_id, random_text(doc_id, 500, alphabets[doc_id % 3]))
            for doc_id in range(150)
        ],
    )
    pieces_df = (
        pack_documents(docs_df, TOKENIZER_FILE, end_id=2)
        .filter("start = 0")
        .select("sequence_id", "offset", "doc_id")
    )
    assert (
        len(list(groupby(piece.doc_id % 3 for piece in sorted(pieces_df.collect()))))
        < 30
    )


@pytest.mark.parametrize(
    ("words", "last"), [(11, [320, 320, 320, 2]), (10, [320, 320, 2, 9, 9, 9, 9, 9])]
)
def test_sequences_are_padded_unless_length_is_power_of_two(spark, words, last):
    pieces_df = pack_documents(
        create_corpus_df(spark, "documents", [(1, "a " * words)]),
        TOKENIZER_FILE,
        end_id=2,
        sequence_length=8,
    )
    sequences = sorted(
        assemble_sequences(pieces_df, pad_id=9, sequence_length=8).collect()
    )
    assert [unpack_token_ids(sequence.ids) for sequence in sequences] == [
        [320] * 8,
        last,
    ]
