"""Classifies URLs as accepted or rejected using the likelihood ratio of two character-level language models.

Each is a variable-order Markov model with Witten-Bell smoothing: a context predicts only the characters that follow it
often enough, and backs off to the next shorter context for the rest. See Ron et al., "The Power of Amnesia" (1996).
Hosts are heavily repeated across URLs, so lower orders use continuation counts: the number of distinct highest-order
n-grams with a given suffix. Otherwise a known word with a new suffix would be penalised at every order, and score as
less likely than an unseen word.

The per-character log-likelihood ratio is converted to a probability by Platt scaling on held-out URLs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_replace,
    when,
    xxhash64,
)

from starmill.llm.documents import text_or_empty
from starmill.llm.fitting import minimise, sigmoid
from starmill.llm.tasks import Batches, map_batches, apply_text_udf
from starmill.llm.words import code_points, extend_hashes, slice_by_bytes, span_indices
from starmill.storage.scratch import checkpoint_and_measure

START, END = "\x02", "\x03"
UNSEEN_PROBABILITY = 1 / 256
CALIBRATION_FOLDS = 5
CALIBRATION_DIGITS = 3
CALIBRATION_STEPS = 100
SLICE_BYTES = 1 << 18

NGRAM_COUNTS_SCHEMA = pa.schema(
    {
        "rejected": pa.bool_(),
        "held_out": pa.bool_(),
        "context": pa.list_(pa.int64()),
        "gram": pa.list_(pa.int64()),
        "count": pa.int64(),
    }
)


@dataclass(frozen=True)
class MarkovModel:
    """Discounted n-gram probabilities (`own_chance`) and context backoff weights (`passed_on`), indexed by hash."""

    own_chance: pd.Series
    passed_on: pd.Series

    @classmethod
    def of(cls, ngrams: pa.Table) -> "MarkovModel":
        """Build from a table with `context`, `gram` and `chance` columns."""
        ngrams_pdf = ngrams.sort_by("gram").to_pandas()
        return cls(
            ngrams_pdf.set_index("gram")["chance"],
            1 - ngrams_pdf.groupby("context")["chance"].sum(),
        )

    def refine(
        self, lower_order_probs: np.ndarray, context: np.ndarray, ngram: np.ndarray
    ) -> np.ndarray:
        """Return character probabilities given `context`, interpolated with those of the next lower order."""
        backoff_weights = self.passed_on.reindex(context, fill_value=1.0).to_numpy()
        return (
            self.own_chance.reindex(ngram, fill_value=0.0).to_numpy()
            + backoff_weights * lower_order_probs
        )


@dataclass(frozen=True)
class UrlModel:
    """Two language models and the Platt coefficients that map their log-likelihood ratio to log odds of rejection."""

    order: int
    accepted: MarkovModel
    rejected: MarkovModel
    slope: float = 1.0
    intercept: float = 0.0

    def differences(self, urls: pa.Array) -> pa.Array:
        """Return each normalised URL's log-likelihood ratio of rejected to accepted, in nats per character."""
        url_idx, hashes = _hash_ngrams(urls, self.order)
        accepted_probs = rejected_probs = np.full(len(url_idx), UNSEEN_PROBABILITY)
        for context, ngram in hashes:
            accepted_probs = self.accepted.refine(accepted_probs, context, ngram)
            rejected_probs = self.rejected.refine(rejected_probs, context, ngram)
        return pa.array(
            np.bincount(url_idx, np.log(rejected_probs / accepted_probs))
            / np.bincount(url_idx)
        )

    def chances(self, urls: pa.Array) -> pa.Array:
        """Return the probability that each normalised URL should be rejected."""
        return pa.array(
            sigmoid(self.slope * self.differences(urls).to_numpy() + self.intercept)
        )


def normalise_url(column: str) -> Column:
    """Prepare a URL for the models by stripping its scheme and fragment and lowercasing it. Null becomes empty."""
    return lower(regexp_replace(text_or_empty(column), r"(?s)^[^/?#]*://|#.*", ""))


def fit_url_model(
    examples: DataFrame, order: int = 5, min_share: float = 2e-5
) -> UrlModel:
    """Fit on every `url` with a non-null boolean `rejected` label, deduplicated by normalised URL and label.

    Counts cover all URLs and are pre-aggregated in each task before the shuffle. Each model keeps only n-grams whose
    count is at least `min_share` of its character count, so it has at most (`order` + 1) / `min_share` entries and is
    safe to broadcast. A second pair of models holds out a fifth of the URLs, whose scores calibrate the first pair. If
    the holdout set is empty, the raw log-likelihood ratio is used as the log odds, so with no examples every URL has
    probability 0.5.
    """
    labelled = (
        examples.select(normalise_url("url").alias("address"), "rejected")
        .dropna()
        .distinct()
    )
    num_chars = F.length("address") + 1
    urls, char_totals = checkpoint_and_measure(
        labelled.withColumn(
            "held_out", pmod(xxhash64("address"), lit(CALIBRATION_FOLDS)) == 0
        ),
        rejected=F.sum(when(col("rejected"), num_chars)),
        accepted=F.sum(when(~col("rejected"), num_chars)),
    )

    class_total = when(col("rejected"), char_totals["rejected"] or 0).otherwise(
        char_totals["accepted"] or 0
    )
    ngrams = (
        _smoothed_ngram_probabilities(urls, order)
        .where(col("count") >= class_total * min_share)
        .drop("count")
        .toArrow()
    )

    def build_models(trial: bool) -> list[MarkovModel]:
        model_ngrams = ngrams.filter(pc.field("trial") == trial)
        return [
            MarkovModel.of(model_ngrams.filter(pc.field("rejected") == label))
            for label in (False, True)
        ]

    coefficients = _calibrate(
        urls.where("held_out"), UrlModel(order, *build_models(trial=True))
    )
    return UrlModel(order, *build_models(trial=False), *coefficients)


def _smoothed_ngram_probabilities(urls: DataFrame, order: int) -> DataFrame:
    """Compute the `count` and discounted probability (`chance`) of every n-gram in all four models.

    The `trial` models are used for calibration and exclude the held-out URLs.
    """
    counts = map_batches(urls, partial(_count_ngrams, order), NGRAM_COUNTS_SCHEMA)
    trial_flags = when(col("held_out"), lit([False])).otherwise(lit([False, True]))
    model_keys = ["trial", "rejected"]
    highest_order = counts.withColumn("trial", explode(trial_flags)).groupBy(
        *model_keys, "context", "gram"
    )
    suffixes = highest_order.agg(F.sum("count").alias("count")).select(
        *model_keys,
        "count",
        posexplode(arrays_zip("context", "gram")).alias("length", "ending")
    )
    adjusted_count = when(col("length") == order, col("count")).otherwise(1)
    ngrams = suffixes.groupBy(*model_keys, "ending.context", "ending.gram").agg(
        F.sum("count").alias("count"), F.sum(adjusted_count).alias("votes")
    )
    probability = col("votes") / F.sum(col("votes") + 1).over(
        Window.partitionBy(*model_keys, "context")
    )
    return ngrams.withColumn("chance", probability).drop("votes")


def _calibrate(urls: DataFrame, model: UrlModel) -> list[float]:
    """Fit the slope and intercept to a histogram of log-likelihood ratios, using Platt's smoothed targets."""
    log_ratio = apply_text_udf(
        urls.sparkSession, col("address"), model.differences, "double"
    )
    scored = urls.select(
        F.round(log_ratio, CALIBRATION_DIGITS).alias("difference"), "rejected"
    )
    bins = (
        scored.groupBy("difference", "rejected")
        .count()
        .toArrow()
        .to_pandas()
        .sort_values(scored.columns)
    )
    rejected = bins["rejected"].to_numpy()
    count = bins["count"].to_numpy()
    target = np.where(
        rejected, 1 - 1 / (count[rejected].sum() + 2), 1 / (count[~rejected].sum() + 2)
    )
    features = np.column_stack([bins["difference"], np.ones(len(bins))])

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ coefficients
        return (
            count @ (np.logaddexp(0, log_odds) - target * log_odds),
            (count * (sigmoid(log_odds) - target)) @ features,
        )

    return minimise(
        objective, np.array([model.slope, model.intercept]), CALIBRATION_STEPS
    ).tolist()


def _hash_ngrams(
    urls: pa.Array, order: int
) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Return the URL index of every character, including the end marker, and an iterator over the characters'
    (context hashes, n-gram hashes) for each context length from 0 to `order`."""
    codes, url_idx = code_points(
        [START * order + url + END for url in urls.to_pylist()]
    )
    lengths = np.bincount(url_idx)
    positions = span_indices(np.cumsum(lengths) - lengths + order, lengths - order)

    def iter_hashes() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        context = np.ones(len(positions), np.uint64)
        for length in range(order + 1):
            yield context.view(np.int64), extend_hashes(
                ~context, codes[positions]
            ).view(np.int64)
            context = extend_hashes(context, codes[positions - length - 1])

    return url_idx[positions], iter_hashes()


def _count_ngrams(order: int, batches: Batches) -> Batches:
    """Count the highest-order n-grams, emitting each with the hashes of all its suffixes."""
    for batch in batches:
        for rows in (
            batch[chunk] for chunk in slice_by_bytes(batch["address"], SLICE_BYTES)
        ):
            url_idx, hashes = _hash_ngrams(rows["address"], order)
            contexts, ngrams = (
                np.stack(by_order, axis=1) for by_order in zip(*hashes, strict=True)
            )
            labels = [
                rows[name].to_numpy(zero_copy_only=False)[url_idx]
                for name in ("rejected", "held_out")
            ]
            _, first_idx, count = np.unique(
                4 * ngrams[:, -1] + 2 * labels[0] + labels[1], True, return_counts=True
            )
            offsets = np.arange(len(first_idx) + 1) * (order + 1)
            list_columns = [
                pa.ListArray.from_arrays(offsets, by_order[first_idx].ravel())
                for by_order in (contexts, ngrams)
            ]
            yield pa.record_batch(
                [*(label[first_idx] for label in labels), *list_columns, count],
                NGRAM_COUNTS_SCHEMA,
            )
