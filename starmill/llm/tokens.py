"""Encodes texts as token ids using a vocabulary file from the `tokenizers` library."""

import os
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starmill.llm.words import Words, as_list

REMEMBERED_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 40
# Latin, Greek and Cyrillic. Unicode normalisation never merges two of these letters.
SIMPLE_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
TRAILING_PUNCTUATION = '.,:;!?)]}"#$%&*'
# Covers the cases where a tokenizer could encode a word or letter differently in isolation than in context.
PROBE_TEXT = f"The cat's  hat,\n\t{''.join(SIMPLE_LETTERS)}. Café, ÜBER ΟΔΟΣ iPad x1, 2024. it's... (so) end{TRAILING_PUNCTUATION}"


class Encoder:
    """Encodes texts as token ids without adding special tokens. Ids are uint16 if they fit, otherwise uint32.

    If the tokenizer ignores whitespace, each distinct word is encoded once, and frequent words are cached.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype(
            np.uint16 if self.vocabulary_size <= 1 << 16 else np.uint32
        )

        letter_pieces = {
            letter: self._pieces(f"a{letter}a") for letter in SIMPLE_LETTERS
        }
        self._spelling = {
            ord(letter): pieces[0][1:-1]
            for letter, pieces in letter_pieces.items()
            if len(pieces) == 1
        }
        self._letters = frozenset(map(chr, self._spelling))
        self._words = _BoundedCache(self._encode_word)
        self._word_by_word = b"".join(
            map(self._encode_word, PROBE_TEXT.split())
        ) == self._encode_whole(PROBE_TEXT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._word_by_word:
            words = Words.between_spaces(texts)
            encoded = pa.array(
                list(map(self._words.__getitem__, as_list(words.vocabulary))),
                pa.large_binary(),
            )
            text_idx = words.text
            chunks = encoded.take(words.entry)
        else:
            text_idx = np.arange(len(texts))
            chunks = pa.array(map(self._encode_whole, texts.to_pylist()), pa.binary())
        counts = (
            np.bincount(text_idx, pc.binary_length(chunks), len(texts)).astype(np.int64)
            // self.id_type.itemsize
        )
        return np.frombuffer(chunks.buffers()[2], self.id_type, counts.sum()), counts

    def _encode_word(self, word: str) -> bytes:
        """Encode a single word.

        Normalisation and pre-tokenization cost more than the model itself, so words made of `SIMPLE_LETTERS` use a
        precomputed translation table instead.
        """
        if self._letters.issuperset(word):
            return self._packed(
                [
                    token.id
                    for token in self._model.tokenize(word.translate(self._spelling))
                ]
            )
        if (stem := word.rstrip(TRAILING_PUNCTUATION)) and self._letters.issuperset(
            stem
        ):
            return self._words[stem] + self._words[word.removeprefix(stem)]
        return self._encode_whole(word)

    def _encode_whole(self, text: str) -> bytes:
        return self._packed(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )

    def _pieces(self, text: str) -> list[str]:
        """Normalise and pre-tokenize `text` into the pieces passed to the model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _packed(self, ids: list[int]) -> bytes:
        return array(self.id_type.char, ids).tobytes()


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> Encoder:
    """Return the encoder for a vocabulary file's contents. The encoder and its word cache are reused across tasks."""
    return Encoder(definition)


class _BoundedCache(dict):
    """Word cache that evicts the newest half of its entries when full, since frequent words tend to be seen first."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self._compute = compute

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            for _ in range(REMEMBERED_WORDS // 2):
                self.popitem()
        ids = self._compute(word)
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids
