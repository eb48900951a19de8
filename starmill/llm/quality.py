"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad.

Each line is represented by its own language-independent features and those of the previous and next lines. A document's
quality is the length-weighted mean of its lines' marginal probabilities of being good.

Labels exist only at document level, so each line inherits its document's label. Training concatenates documents in
pairs so that the CRF sees transitions between good and bad text.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starmill.llm.chain_crf import ChainCrf
from starmill.llm.documents import text_or_empty
from starmill.llm.tasks import apply_text_udf
from starmill.llm.training import Examples, sample_examples
from starmill.llm.words import Words, code_points, slice_by_bytes

CHARACTER_CLASSES = LETTER, CAPITAL, DIGIT, SPACE, SENTENCE_END, PAUSE, SYMBOL = range(
    7
)
SENTENCE_ENDS = ".!?…。！？؟।"
PAUSE_PUNCTUATION = ",;:'\"()-–—‘’“”«»、，"

REGULARISATION_STRENGTH = 10.0
MAX_Z_SCORE = 8.0
MIN_FEATURE_SCALE = 0.02
TRAINING_SLICE_BYTES = 1 << 19
LINE_LABELS_SCHEMA = "array<struct<line: int, length: int, good: double>>"


@dataclass(frozen=True)
class Lines:
    """The non-blank lines of a batch, each with its source `text` index, `number`, `length` and `shape` features."""

    text: np.ndarray
    number: np.ndarray
    length: np.ndarray
    shape: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Split texts on line feeds, trim each line and extract features from the non-blank ones."""
        lines_per_text = pc.split_pattern(texts, "\n")
        lines = pc.utf8_trim_whitespace(lines_per_text.flatten())
        lengths = pc.utf8_length(lines).to_numpy()
        text_idx = pc.list_parent_indices(lines_per_text).to_numpy()
        line_numbers = (
            np.arange(len(text_idx)) - np.searchsorted(text_idx, text_idx) + 1
        )
        non_blank = lengths > 0
        return cls(
            text_idx[non_blank],
            line_numbers[non_blank],
            lengths[non_blank],
            _line_features(lines.filter(non_blank), text_idx[non_blank]),
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF, with the mean (`centre`) and scale (`spread`) used to standardise line features."""

    centre: np.ndarray
    spread: np.ndarray
    field: ChainCrf

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the expected fraction of each text's characters that belong to good lines."""
        lines, good_probs = self._marginals(texts)
        lengths = np.maximum(np.bincount(lines.text, lines.length, len(texts)), 1.0)
        return pa.array(
            np.bincount(lines.text, good_probs * lines.length, len(texts)) / lengths
        )

    def line_labels(self, texts: pa.Array) -> pa.Array:
        """Return the line numbers, line lengths and probabilities of being good for each text's lines."""
        lines, good_probs = self._marginals(texts)
        labels = pa.StructArray.from_arrays(
            [lines.number.astype(np.int32), lines.length.astype(np.int32), good_probs],
            ["line", "length", "good"],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(lines.text, np.arange(len(texts) + 1)), labels
        )

    def _marginals(self, texts: pa.Array) -> tuple[Lines, np.ndarray]:
        lines = Lines.of(texts)
        is_start = _is_chain_start(lines.text)
        return lines, self.field.marginals(
            _context_features((lines.shape - self.centre) / self.spread, is_start),
            is_start,
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 5_000, max_bytes: int = 16 << 20
) -> QualityModel:
    """Fit on a sample of at most `max_rows` labelled documents and `max_bytes` of text; see `sample_examples`.

    Label 1 means good. With no examples every line scores 0.5; with a single class, scores are close to that label.
    """
    return _train(sample_examples(docs, labels, max_rows, max_bytes))


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "quality"
) -> DataFrame:
    """Add or replace `output_col` with the quality score, from 0 to 1, of each row's full `text`.

    Null, empty or blank text has no good lines and scores 0. No shuffle is required.
    """
    return docs.withColumn(
        output_col,
        apply_text_udf(docs.sparkSession, text_or_empty(), model.scores, "double"),
    )


def label_lines(
    docs: DataFrame, model: QualityModel, output_col: str = "lines"
) -> DataFrame:
    """Add `output_col` with each non-blank line's 1-based number, length and probability of being good."""
    return docs.withColumn(
        output_col,
        apply_text_udf(
            docs.sparkSession, text_or_empty(), model.line_labels, LINE_LABELS_SCHEMA
        ),
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows whose quality score is at least `threshold`, unchanged."""
    return docs.filter(
        apply_text_udf(docs.sparkSession, text_or_empty(), model.scores, "double")
        >= threshold
    )


def _train(examples: Examples) -> QualityModel:
    chunks = [
        (row_slice.start, Lines.of(examples.texts[row_slice]))
        for row_slice in slice_by_bytes(examples.texts, TRAINING_SLICE_BYTES)
    ]
    text_idx = np.concatenate([start + lines.text for start, lines in chunks])
    features = np.concatenate([lines.shape for _, lines in chunks])
    scaling_sample = features if len(features) else np.zeros((1, features.shape[1]))
    mean = scaling_sample.mean(axis=0)
    scale = np.maximum(scaling_sample.std(axis=0), MIN_FEATURE_SCALE)
    # Leave binary features unscaled: a rare one, such as a missing full stop, would otherwise dominate the rest.
    scale[np.isin(scaling_sample, (0, 1)).all(axis=0)] = 1.0
    is_start = _is_chain_start(text_idx // 2)
    crf = ChainCrf.fit(
        _context_features((features - mean) / scale, is_start),
        is_start,
        examples.labels[text_idx],
        REGULARISATION_STRENGTH,
    )
    return QualityModel(mean, scale, crf)


def _is_chain_start(chain_ids: np.ndarray) -> np.ndarray:
    return np.diff(chain_ids, prepend=-1) != 0


def _context_features(z_scores: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Stack a bias term with the current, previous and next line's features, reusing the current line at chain ends."""
    clipped = z_scores.clip(-MAX_Z_SCORE, MAX_Z_SCORE)
    line_idx = np.arange(len(is_start))
    return np.column_stack(
        [
            np.ones(len(clipped)),
            clipped,
            clipped[line_idx - ~is_start],
            clipped[line_idx + ~np.roll(is_start, -1)],
        ]
    )


def _line_features(lines: pa.Array, text_idx: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            *_character_features(lines),
            *_word_features(lines),
            *_repetition_features(lines, text_idx),
        ]
    )


def _character_features(lines: pa.Array) -> list[np.ndarray]:
    """Compute log length, character class fractions, and flags for a leading capital and terminal punctuation."""
    codes, line_idx = code_points(lines.to_pylist())
    distinct_codes = np.flatnonzero(np.bincount(codes))
    class_by_code = np.zeros(codes.max(initial=0) + 1, np.uint8)
    class_by_code[distinct_codes] = [
        _classify_character(chr(code)) for code in distinct_codes
    ]
    char_classes = class_by_code[codes]
    counts = np.bincount(
        line_idx * len(CHARACTER_CLASSES) + char_classes,
        minlength=len(lines) * len(CHARACTER_CLASSES),
    ).reshape(-1, len(CHARACTER_CLASSES))
    lengths = counts.sum(axis=1)
    ends = np.cumsum(lengths)
    fractions = counts / lengths[:, None]
    return [
        np.log(lengths),
        fractions,
        np.sqrt(fractions),
        char_classes[ends - lengths] == CAPITAL,
        char_classes[ends - 1] == SENTENCE_END,
    ]


def _classify_character(character: str) -> int:
    if character in SENTENCE_ENDS:
        return SENTENCE_END
    if character in PAUSE_PUNCTUATION:
        return PAUSE
    if character.isspace():
        return SPACE
    if character.isupper():
        return CAPITAL
    return {"L": LETTER, "M": LETTER, "N": DIGIT}.get(
        unicodedata.category(character)[0], SYMBOL
    )


def _word_features(lines: pa.Array) -> list[np.ndarray]:
    """Compute log word count, the fraction of distinct words, and the probability that two words are equal."""
    words = Words.between_spaces(lines)
    line_idx, _, frequencies = words.counted(words.text)
    word_counts = np.bincount(words.text, minlength=len(lines))
    collision_probs = np.bincount(
        line_idx, frequencies * (frequencies - 1), len(lines)
    ) / np.maximum(word_counts * (word_counts - 1), 1)
    return [
        np.log(word_counts),
        np.bincount(line_idx, minlength=len(lines)) / word_counts,
        collision_probs,
    ]


def _repetition_features(lines: pa.Array, text_idx: np.ndarray) -> list[np.ndarray]:
    """Compute each line's log frequency within its text, and whether it duplicates the previous line."""
    line_keys = text_idx * len(lines) + lines.dictionary_encode().indices.to_numpy()
    _, inverse, counts = np.unique(line_keys, return_inverse=True, return_counts=True)
    return [np.log(counts[inverse]), ~_is_chain_start(line_keys)]
