"""Words and character n-grams of a batch of texts, as arrays, for use inside tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

SLICE_BYTES = 1 << 21
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Cuts a batch between texts into parts of about `size` bytes, which bounds the arrays made from each."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    )
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    return [
        slice(start, stop) for start, stop in pairwise([0, *cuts.tolist(), len(texts)])
    ]


@dataclass(frozen=True)
class Words:
    """The words of some texts in reading order: the `text` that each is in, and its `entry` in `vocabulary`."""

    text: np.ndarray
    entry: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Words as they are written, with their case and punctuation."""
        lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = lists.flatten()
        filled = pc.greater(pc.binary_length(words), 0)
        encoded = words.filter(filled).dictionary_encode()
        text = pc.list_parent_indices(lists).filter(filled)
        return cls(text.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary)

    @classmethod
    def made_of(cls, texts: pa.Array, characters: str) -> "Words":
        """Lower-cased runs of `characters`, which is the inside of a regular expression's character class."""
        return cls.between_spaces(
            pc.replace_substring_regex(pc.utf8_lower(texts), f"[^{characters} ]+", " ")
        )

    def counted(self, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each distinct pair of a word's `group` and its entry, in order, and how often it occurs."""
        size = max(len(self.vocabulary), 1)
        pairs, counts = np.unique(
            group.astype(np.int64) * size + self.entry, return_counts=True
        )
        return pairs // size, pairs % size, counts


def as_list(strings: pa.Array) -> list[str]:
    """The same as `to_pylist`, which is several times slower on short strings."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def code_points(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all strings as numbers, and the index of the string that each belongs to."""
    codes = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    return codes, np.repeat(np.arange(len(strings), dtype=np.int32), lengths)


def word_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each whole word."""
    return np.fromiter(
        map(xxh64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )


def extend_hashes(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The 64-bit hashes of some strings after one more character each."""
    mixed = (hashes + codes) * HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def ngram_hashes(
    strings: list[str], longest: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length from 1 to `longest`: the length, and the string and 64-bit hash of every substring that long."""
    codes, owner = code_points(strings)
    hashes = np.ones(len(codes) + 1, np.uint64)
    for length in range(1, longest + 1):
        hashes = extend_hashes(hashes[:-1], codes[length - 1 :])
        first = owner[: len(hashes)]
        inside = first == owner[length - 1 :]
        yield length, first[inside], hashes[inside]


def pad_words(words: Iterable[str]) -> list[str]:
    """The words between spaces, so that their n-grams tell beginnings and endings from middles."""
    return [f" {word} " for word in words]


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all the given spans, one span after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
