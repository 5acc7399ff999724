"""Keep or reject documents using fixed thresholds on basic counts and a calibrated probability.

The probability comes from a logistic regression over hashed word and character n-grams. It is
fitted on a bounded sample; scoring is one pass over the corpus in Arrow batches, with no shuffle.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.arrays import (
    list_offsets,
    to_list_array,
    sigmoid,
    segment_sums,
    value_counts,
    window_hashes,
)
from rollcall.llm.labels import sampling_order, sample_labelled_documents
from rollcall.llm.statistics import compute_basic_counts
from rollcall.llm.texts import Columns, TextBatch, prepare_documents, make_text_udf

WORD_NGRAMS = (1, 2)
CHAR_NGRAMS = (2, 3)
# A bucket index and a text's index within its slice, which is below 2**14, pack into 32 bits.
BUCKET_BITS = 18

_NUM_FOLDS = 3
_NUM_EPOCHS = 5
_INITIAL_LEARNING_RATE = 4.0
_DECAY_PER_EPOCH = 0.3

_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SCORE_SCHEMA = pa.schema(
    {**dict.fromkeys(_COUNT_COLUMNS, pa.int64()), "probability": pa.float64()}
)
_FEATURE_SCHEMA = pa.schema(
    {"buckets": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds that a document must meet to be kept. All thresholds are inclusive."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


class _SparseRows(NamedTuple):
    """Hashed n-gram features in compressed sparse row (CSR) format, with one row per text."""

    buckets: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(
            weights[self.buckets] * self.values, self.offsets, np.float64
        )


@dataclass(frozen=True)
class NgramModel:
    """A logistic regression with one weight per hash bucket, scaled to give calibrated log odds."""

    weights: np.ndarray
    bias: float

    def probabilities(self, texts: TextBatch) -> np.ndarray:
        """Predict the probability that each text is of good quality."""
        return sigmoid(_extract_features(texts).times(self.weights) + self.bias)


def fit_ngram_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 4000, max_chars: int = 8_000_000
) -> NgramModel:
    """Fit and calibrate a model on a sample of the documents that have a ``quality`` in ``labels``.

    The sample is limited to ``max_rows`` documents and ``max_chars`` characters, and excludes
    documents longer than 5% of ``max_chars``. The model averages three cross-validation models and
    is calibrated by Platt scaling on their out-of-fold margins. With no labels every probability
    is 0.5.
    """
    cumulative_chars = F.sum(F.length("text")).over(Window.orderBy(*sampling_order()))
    sample = (
        sample_labelled_documents(docs, labels, max_rows)
        .filter(F.length("text") <= max_chars // 20)
        .withColumn("chars", cumulative_chars)
        .filter(F.col("chars") <= max_chars)
        .select(
            "quality",
            make_text_udf(_extract_feature_lists, _FEATURE_SCHEMA)("text").alias(
                "features"
            ),
        )
        .select("quality", "features.*")
        .toArrow()
    )
    buckets, values = (sample[name].combine_chunks() for name in _FEATURE_SCHEMA.names)
    features = _SparseRows(
        buckets.flatten().to_numpy(), values.flatten().to_numpy(), list_offsets(buckets)
    )
    return _fit_calibrated(features, sample["quality"].to_numpy())


def apply_quality_rules(
    docs: DataFrame, model: NgramModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return each document's counts, ``base_failed`` and ``kept`` flags, and ``probability``.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words in word trigrams that occur more than once. A document is ``base_failed`` if it is too
    short or too repetitive; this includes null and empty texts, whose counts are all 0. Any other
    document is kept if its probability meets the threshold.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(texts: TextBatch) -> Columns:
        probability = NgramModel(**broadcast_params.value).probabilities(texts)
        return {**compute_basic_counts(texts), "probability": probability}

    word_count = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * word_count
    )
    base_failed = (word_count < thresholds.min_words) | is_repetitive
    is_kept = ~base_failed & (F.col("probability") >= thresholds.min_probability)
    return (
        prepare_documents(docs)
        .select(
            "doc_id",
            make_text_udf(score_batch, _SCORE_SCHEMA)("text").alias("measured"),
        )
        .select("doc_id", "measured.*")
        .select(
            "doc_id",
            *_COUNT_COLUMNS,
            base_failed.alias("base_failed"),
            is_kept.alias("kept"),
            "probability",
        )
    )


def _extract_features(texts: TextBatch) -> _SparseRows:
    """Build hashed n-gram features for each text.

    Each value is the square root of its bucket's relative frequency, so rows have unit L2 norm.
    """
    sequences = [
        (texts.word_hashes, texts.word_offsets, WORD_NGRAMS),
        (texts.chars.astype(np.uint64), texts.char_offsets, CHAR_NGRAMS),
    ]
    row_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << BUCKET_BITS
    packed_keys = []
    for values, offsets, widths in sequences:
        prefixes = np.repeat(row_prefixes[:-1], np.diff(offsets))
        for width in widths:
            buckets = (window_hashes(values, width) >> (64 - BUCKET_BITS)).astype(
                np.uint32
            )
            start_prefixes = prefixes[: len(buckets)]
            end_prefixes = prefixes[width - 1 :]
            packed_keys.append(
                (start_prefixes | buckets)[start_prefixes == end_prefixes]
            )
    unique_keys, counts = value_counts(np.concatenate(packed_keys))
    offsets = np.searchsorted(unique_keys, row_prefixes)
    freqs = counts / np.repeat(segment_sums(counts, offsets), np.diff(offsets))
    return _SparseRows(
        unique_keys & (2**BUCKET_BITS - 1), np.sqrt(freqs, dtype=np.float32), offsets
    )


def _extract_feature_lists(texts: TextBatch) -> Columns:
    buckets, values, offsets = _extract_features(texts)
    return {
        "buckets": to_list_array(buckets, offsets),
        "values": to_list_array(values, offsets),
    }


def _fit_calibrated(features: _SparseRows, labels: np.ndarray) -> NgramModel:
    # Stratify the folds by assigning rows round-robin in label order.
    folds = np.argsort(np.argsort(labels, kind="stable")) % _NUM_FOLDS
    mean_weights = np.zeros(2**BUCKET_BITS)
    margins = np.zeros(len(labels))
    for fold in range(_NUM_FOLDS):
        weights = _fit_sgd(features, labels, np.flatnonzero(folds != fold))
        margins[folds == fold] = features.times(weights)[folds == fold]
        mean_weights += weights / _NUM_FOLDS
    slope, bias = _platt_scaling(margins, labels)
    return NgramModel((slope * mean_weights).astype(np.float32), bias)


def _fit_sgd(
    features: _SparseRows, labels: np.ndarray, train_idx: np.ndarray
) -> np.ndarray:
    """Fit weights by stochastic gradient descent on the logistic loss, with weight decay.

    The learning rate decays to zero so that the models of all folds converge to comparable margins.
    """
    weights = np.zeros(2**BUCKET_BITS)
    rng = np.random.default_rng(0)
    for epoch in range(_NUM_EPOCHS):
        remaining = (
            1
            - np.linspace(epoch, epoch + 1, len(train_idx), endpoint=False)
            / _NUM_EPOCHS
        )
        for row, learning_rate in zip(
            rng.permutation(train_idx), _INITIAL_LEARNING_RATE * remaining**2
        ):
            row_slice = slice(features.offsets[row], features.offsets[row + 1])
            buckets = features.buckets[row_slice].astype(np.intp)
            values = features.values[row_slice]
            row_weights = weights[buckets]
            error = labels[row] - sigmoid((row_weights * values).sum())
            weights[buckets] = row_weights + learning_rate * error * values
        weights *= 1 - _DECAY_PER_EPOCH
    return weights


def _platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and bias that map margins to log odds by iteratively reweighted least squares.

    Platt's smoothed targets keep both finite when the margins perfectly separate the classes.
    """
    num_pos = labels.sum()
    targets = np.where(
        labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (len(labels) - num_pos + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(design @ coefs)
        hessian = (
            design.T * probabilities * (1 - probabilities)
        ) @ design + 1e-3 * np.eye(2)
        coefs += np.linalg.solve(
            hessian, design.T @ (targets - probabilities) - 1e-3 * coefs
        )
    return float(coefs[0]), float(coefs[1])
