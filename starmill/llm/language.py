"""Word-based language identification with backoff to progressively shorter character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word gets the
mean score of its longest known n-grams. Languages that lack the word or n-gram use a fixed low frequency. See
Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016).
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from starmill.llm.documents import text_or_empty
from starmill.llm.fitting import softmax
from starmill.llm.tasks import Batches, map_batches, apply_text_udf
from starmill.llm.words import (
    Words,
    as_list,
    ngram_hashes,
    pad_words,
    slice_by_bytes,
    span_indices,
    word_hashes,
)
from starmill.operators.lookup import Lookup
from starmill.storage.scratch import checkpoint

UNDETERMINED = "und"
WORD_CHARACTERS = r"\pL\pM"
WHOLE_WORD_GRAM_SIZE = 0
UNSEEN_FREQUENCY = 1e-7
MAX_LANGUAGES = 10_000

TEXT_SLICE_BYTES = 1 << 22
WORD_SLICE_BYTES = 1 << 19
WORD_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "word": pa.string(), "count": pa.int64()}
)
FEATURE_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "size": pa.int32(), "key": pa.int64(), "count": pa.int64()}
)
PREDICTION_SCHEMA = "struct<lang: string, score: double>"


@dataclass(frozen=True)
class Frequencies:
    """A sparse frequency table for words or for n-grams of one size. Each key maps to a span of entries, each holding
    a `language` and a `gain`: the log ratio of the feature's frequency in that language to `UNSEEN_FREQUENCY`.
    """

    keys: pd.Index
    starts: np.ndarray
    lengths: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table, languages: list[str]) -> "Frequencies":
        """Build the table from rows of `lang`, `key` and `frequency`."""
        entries = entries.sort_by("key")
        keys, starts, lengths = np.unique(
            entries["key"].to_numpy(), return_index=True, return_counts=True
        )
        lang_ids = pc.index_in(
            entries["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        gain = np.log(entries["frequency"].to_numpy() / UNSEEN_FREQUENCY)
        return cls(pd.Index(keys), starts, lengths, lang_ids, gain)

    def settle(
        self,
        word_ids: np.ndarray,
        hashes: np.ndarray,
        gains: np.ndarray,
        unscored: np.ndarray,
    ) -> None:
        """Score unscored words by the per-language mean gain of any known features, updating `gains` and `unscored`."""
        pending = unscored[word_ids]
        key_ids = self.keys.get_indexer(hashes[pending].view(np.int64))
        word_ids = word_ids[pending][key_ids >= 0]
        key_ids = key_ids[key_ids >= 0]
        match_counts = np.bincount(word_ids, minlength=len(gains))
        entries = span_indices(self.starts[key_ids], self.lengths[key_ids])
        word_ids = np.repeat(word_ids, self.lengths[key_ids])
        flat_indices = (
            word_ids.astype(np.int64) * gains.shape[1] + self.language[entries]
        )
        gains += np.bincount(
            flat_indices, self.gain[entries] / match_counts[word_ids], gains.size
        ).reshape(gains.shape)
        unscored &= match_counts == 0


@dataclass(frozen=True)
class LanguageModel:
    """Frequency tables for words and each n-gram size, with `languages` sorted by descending training word count."""

    languages: list[str]
    by_size: list[Frequencies]

    def predictions(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language and its confidence score for each text."""
        words = Words.made_of(texts, WORD_CHARACTERS)
        labels = self.languages or [UNDETERMINED]
        gains = self._word_gains(as_list(words.vocabulary), len(labels))
        totals = np.stack(
            [
                np.bincount(words.text, gain[words.entry], len(texts))
                for gain in gains.T
            ],
            axis=1,
        )
        # Words within a text are not independent, so confidence grows only with the square root of the word count.
        probs = softmax(
            totals
            / np.sqrt(np.maximum(np.bincount(words.text, minlength=len(texts)), 1))[
                :, None
            ]
        )
        classifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self.languages)
        lang = pa.array([*labels, UNDETERMINED]).take(
            np.where(classifiable, probs.argmax(axis=1), len(labels))
        )
        return pa.StructArray.from_arrays(
            [lang, pa.array(probs.max(axis=1) * classifiable)], ["lang", "score"]
        )

    def _word_gains(self, words: list[str], num_languages: int) -> np.ndarray:
        gains = np.zeros((len(words), num_languages))
        unscored = np.ones(len(words), bool)
        self.by_size[WHOLE_WORD_GRAM_SIZE].settle(
            np.arange(len(words)), word_hashes(words), gains, unscored
        )
        oov_ids = np.flatnonzero(unscored)
        ngrams = ngram_hashes(
            pad_words(words[index] for index in oov_ids), len(self.by_size) - 1
        )
        for size, oov_positions, hashes in reversed(list(ngrams)):
            self.by_size[size].settle(oov_ids[oov_positions], hashes, gains, unscored)
        return gains


def fit_languages(
    examples: DataFrame, longest_gram: int = 5, max_entries: int = 4_000_000
) -> LanguageModel:
    """Fit word and n-gram frequencies on the full `text` of every row with a non-null `lang`, including duplicates.

    Word counts are pre-aggregated before the shuffle, and n-grams are generated once per distinct word. Features that
    are rare in their language are pruned to cap the model at `max_entries`, so it is safe to broadcast.
    Raises `ValueError` for more than 10,000 languages, which suggests incorrect labels.
    """
    texts = examples.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna(subset="lang")
    word_counts = _sum_counts(map_batches(texts, _count_words, WORD_COUNTS_SCHEMA))
    features = checkpoint(
        _sum_counts(
            map_batches(
                word_counts,
                partial(_count_features, longest_gram),
                FEATURE_COUNTS_SCHEMA,
            )
        )
    )
    totals = Lookup(
        features.groupBy("lang", "size").agg(F.sum("count").alias("total")),
        "lang",
        "size",
    )

    ranked_languages = totals.rows.where(col("size") == WHOLE_WORD_GRAM_SIZE).orderBy(
        desc("total"), "lang"
    )
    languages = [
        row.lang for row in ranked_languages.limit(MAX_LANGUAGES + 1).collect()
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    min_frequency = max(
        len(languages) * (longest_gram + 1) / max_entries, UNSEEN_FREQUENCY
    )
    frequency = (col("count") / col("total")).alias("frequency")
    frequencies = totals.join(features).select("lang", "size", "key", frequency)
    entries = frequencies.where(col("frequency") >= min_frequency).toArrow()
    by_size = [
        Frequencies.of(entries.filter(pc.field("size") == size), languages)
        for size in range(longest_gram + 1)
    ]
    return LanguageModel(languages, by_size)


def identify_language(
    docs: DataFrame, model: LanguageModel, output_col: str = "language"
) -> DataFrame:
    """Add or replace the struct column `output_col`, holding the `lang` predicted from each row's full `text` and a
    `score` from 0 to 1.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no languages.
    Ties, such as for an unknown script, go to the language with the most training words. No shuffle is required.
    """
    return docs.withColumn(output_col, _predict_language(docs, model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep the rows classified as one of `languages` (default: any in the model) with at least `min_score`."""
    predictions = docs.select(
        struct("*").alias("row"), _predict_language(docs, model).alias("language")
    )
    is_allowed = col("language.lang").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions.where(is_allowed & (col("language.score") >= min_score)).select(
        "row.*"
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    return apply_text_udf(
        docs.sparkSession, text_or_empty(), model.predictions, PREDICTION_SCHEMA
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*counts.columns[:-1]).agg(F.sum("count").alias("count"))


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], TEXT_SLICE_BYTES):
            lang = batch["lang"][chunk].dictionary_encode()
            words = Words.made_of(batch["text"][chunk], WORD_CHARACTERS)
            lang_ids, word_ids, counts = words.counted(
                lang.indices.to_numpy()[words.text]
            )
            yield pa.record_batch(
                [
                    lang.dictionary.take(lang_ids),
                    words.vocabulary.take(word_ids),
                    counts,
                ],
                WORD_COUNTS_SCHEMA,
            )


def _count_features(longest_gram: int, batches: Batches) -> Batches:
    for batch in batches:
        for rows in (
            batch[chunk] for chunk in slice_by_bytes(batch["word"], WORD_SLICE_BYTES)
        ):
            lang = rows["lang"].dictionary_encode()
            words = as_list(rows["word"])
            word_features = (
                WHOLE_WORD_GRAM_SIZE,
                np.arange(len(words)),
                word_hashes(words),
            )
            for size, word_ids, hashes in (
                word_features,
                *ngram_hashes(pad_words(words), longest_gram),
            ):
                counts = rows["count"].take(word_ids)
                features = {
                    "lang": lang.indices.take(word_ids),
                    "key": hashes.view(np.int64),
                    "count": counts,
                }
                sums = (
                    pa.table(features)
                    .group_by(["lang", "key"], use_threads=False)
                    .aggregate([("count", "sum")])
                )
                columns = [
                    lang.dictionary.take(sums["lang"]),
                    np.full(len(sums), size),
                    sums["key"],
                    sums["count_sum"],
                ]
                yield from pa.table(columns, schema=FEATURE_COUNTS_SCHEMA).to_batches()
