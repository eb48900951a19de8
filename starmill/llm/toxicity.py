"""Bag-of-subwords toxicity classifier: subword embeddings are averaged and fed to a linear softmax layer.

Each word is represented by itself and its character n-grams, so an unseen misspelling still shares most of its
embeddings with the original word. See Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016).

A few words can make a long text toxic, and averaging with thousands of harmless ones would dilute their signal. Only
subwords associated with the toxic class are therefore trained; all others keep a zero embedding.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmill.llm.documents import text_or_empty
from starmill.llm.fitting import minimise, softmax
from starmill.llm.tasks import apply_text_udf
from starmill.llm.training import Examples, sample_examples
from starmill.llm.words import (
    Words,
    ngram_hashes,
    pad_words,
    slice_by_bytes,
    span_indices,
    word_hashes,
)

WORD_CHARACTERS = r"\pL\pM\pN"
SHORTEST_GRAM, LONGEST_GRAM = 3, 6
BUCKETS = 1 << 22
UNTRAINED_INDEX = -1

# Feature selection thresholds: toxic document count, log ratio of toxic to non-toxic frequency, and G statistic.
FEWEST_TOXIC_TEXTS = 2
SMALLEST_LEAN = 1.0
SMALLEST_EVIDENCE = 6.0
# Prior scale of an embedding per unit of log ratio. Large because each subword is averaged with thousands of others.
VECTOR_SPREAD = 1500.0
BIAS_PENALTY = 0.1
TRAINING_STEPS = 150
TRAINING_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class Bags:
    """Sparse document-term matrix in COO format: `share` is the relative frequency of `subword` in `text`."""

    text: np.ndarray
    subword: np.ndarray
    share: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, bucket_to_row: np.ndarray | None = None) -> "Bags":
        """Build the matrix for `texts`, indexing subwords by hash bucket.

        If `bucket_to_row` is given, index them by embedding row instead and drop untrained subwords.
        """
        words = Words.made_of(texts, WORD_CHARACTERS)
        word_idx, subwords = _hash_subwords(words.vocabulary.to_pylist())
        text_idx, vocab_idx, counts = words.counted(words.text)
        weights = (
            counts
            / np.bincount(
                text_idx, counts * np.bincount(word_idx)[vocab_idx], len(texts)
            )[text_idx]
        )
        if bucket_to_row is not None:
            subwords = bucket_to_row[subwords]
            word_idx = word_idx[subwords != UNTRAINED_INDEX]
            subwords = subwords[subwords != UNTRAINED_INDEX]
        subword_counts = np.bincount(word_idx, minlength=len(words.vocabulary))
        positions = span_indices(
            (np.cumsum(subword_counts) - subword_counts)[vocab_idx],
            subword_counts[vocab_idx],
        )
        by_word = subwords[np.argsort(word_idx, kind="stable")]
        return cls(
            np.repeat(text_idx, subword_counts[vocab_idx]),
            by_word[positions],
            np.repeat(weights, subword_counts[vocab_idx]),
        )

    def average(self, vectors: np.ndarray, num_texts: int) -> np.ndarray:
        """Return the mean of the subword `vectors` for each text."""
        return np.stack(
            [
                np.bincount(self.text, self.share * column[self.subword], num_texts)
                for column in vectors.T
            ],
            1,
        )

    def transposed(self) -> "Bags":
        """Return the transpose, used to backpropagate gradients from texts to subwords."""
        return Bags(self.subword, self.text, self.share)


@dataclass(frozen=True)
class ToxicityModel:
    """Subword embeddings and a softmax layer, with size bounded by `BUCKETS`.

    `numbers` maps each hash bucket to its row in `vectors`.
    """

    numbers: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        hidden = Bags.of(texts, self.numbers).average(self.vectors, len(texts))
        return pa.array(softmax(hidden @ self.output + self.bias)[:, 1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    dimensions: int = 8,
    max_rows: int = 20_000,
    max_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Fit on a sample of at most `max_rows` labelled documents and `max_bytes` of text; see `sample_examples`.

    Label 1 means toxic. With no examples, every text scores 0.5. With only one class, every text gets the same score,
    close to that class's label.
    """
    return _train(sample_examples(docs, labels, max_rows, max_bytes), dimensions)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add or replace `output_col` with the probability that each row's full `text` is toxic.

    Null and empty texts score the same as a text with no trained subwords. Requires no shuffle.
    """
    return docs.withColumn(
        output_col,
        apply_text_udf(docs.sparkSession, text_or_empty(), model.scores, "double"),
    )


def _hash_subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every subword."""
    parts = [(np.arange(len(words), dtype=np.int32), word_hashes(words))]
    parts += [
        part
        for length, *part in ngram_hashes(pad_words(words), LONGEST_GRAM)
        if length >= SHORTEST_GRAM
    ]
    word_idx, hashes = map(np.concatenate, zip(*parts, strict=True))
    return word_idx, (hashes & np.uint64(BUCKETS - 1)).astype(np.int32)


def _iter_bag_slices(
    texts: pa.Array, bucket_to_row: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, ...]]:
    for chunk in slice_by_bytes(texts, TRAINING_SLICE_BYTES):
        bags = Bags.of(texts[chunk], bucket_to_row)
        yield bags.text + chunk.start, bags.subword, bags.share


def _select_discriminative_buckets(examples: Examples) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets to train and their log ratios of toxic to non-toxic document frequency."""
    class_sizes = np.bincount(examples.labels, minlength=2)[:, None]
    if not class_sizes.all():
        return np.empty(0, np.int64), np.empty(0)
    doc_counts = np.zeros(2 * BUCKETS, np.int32)
    for text_idx, bucket, _ in _iter_bag_slices(examples.texts):
        pairs = np.sort(text_idx * BUCKETS + bucket)
        text_idx, bucket = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], BUCKETS)
        np.add.at(doc_counts, examples.labels[text_idx] * BUCKETS + bucket, np.int32(1))

    buckets = np.flatnonzero(doc_counts[BUCKETS:] >= FEWEST_TOXIC_TEXTS)
    counts = doc_counts.reshape(2, BUCKETS)[:, buckets]
    log_nontoxic, log_toxic = np.log(counts / class_sizes + 1 / class_sizes.sum())
    g_statistic = 2 * (
        _log_likelihood(counts, class_sizes).sum(axis=0)
        - _log_likelihood(counts.sum(axis=0), class_sizes.sum())
    )
    is_selected = (log_toxic - log_nontoxic > SMALLEST_LEAN) & (
        g_statistic > SMALLEST_EVIDENCE
    )
    return buckets[is_selected], (log_toxic - log_nontoxic)[is_selected]


def _log_likelihood(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    return sum(
        count * np.log(np.maximum(count, 1) / trials)
        for count in (successes, trials - successes)
    )


def _train(examples: Examples, dimensions: int) -> ToxicityModel:
    """Jointly fit the embeddings and softmax layer by minimising L2-regularised cross-entropy."""
    buckets, log_ratios = _select_discriminative_buckets(examples)
    bucket_to_row = np.full(BUCKETS, UNTRAINED_INDEX, np.int32)
    bucket_to_row[buckets] = np.arange(len(buckets))
    bags = Bags(
        *map(
            np.concatenate,
            zip(*_iter_bag_slices(examples.texts, bucket_to_row), strict=True),
        )
    )
    prior_scale = VECTOR_SPREAD * log_ratios[:, None]
    targets = np.eye(2)[examples.labels]

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bias, weights, vectors = np.split(params, [2, 2 + 2 * dimensions])
        return (
            bias,
            weights.reshape(dimensions, 2),
            vectors.reshape(len(buckets), dimensions),
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, weights, vectors = unpack(params)
        logits = bags.average(prior_scale * vectors @ weights, len(targets)) + bias
        errors = softmax(logits) - targets
        subword_grad = prior_scale * bags.transposed().average(errors, len(buckets))
        l2_grad = np.concatenate([BIAS_PENALTY * bias, params[2:]])
        loss = (
            np.logaddexp(*logits.T).sum()
            - (logits * targets).sum()
            + params @ l2_grad / 2
        )
        return (
            loss,
            np.concatenate(
                [
                    errors.sum(axis=0),
                    vectors.T @ subword_grad,
                    subword_grad @ weights.T,
                ],
                axis=None,
            )
            + l2_grad,
        )

    initial_params = np.zeros(2 + (2 + len(buckets)) * dimensions)
    initial_params[2 : 2 + 2 * dimensions] = np.random.default_rng(0).normal(
        0, dimensions**-0.5, 2 * dimensions
    )
    bias, weights, vectors = unpack(minimise(objective, initial_params, TRAINING_STEPS))
    return ToxicityModel(bucket_to_row, prior_scale * vectors, weights, bias)
