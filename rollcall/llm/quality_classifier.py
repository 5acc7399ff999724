"""Score document quality using a generalised additive model with pairwise interactions.

The log odds are an intercept plus one lookup table per style feature and per selected feature
pair, so every score can be explained from the tables. They are fitted by cyclic boosting of shallow
trees (Lou, Caruana, Gehrke and Hooker, 2013) on a bounded sample. Scoring needs no shuffle.
"""

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import sigmoid
from rollcall.llm.labels import sample_labelled_documents
from rollcall.llm.statistics import style_features, style_schema
from rollcall.llm.texts import (
    Columns,
    TextBatch,
    prepare_documents,
    make_text_udf,
    text_column,
)

# L2 penalty added to each leaf's Hessian, which shrinks leaves with few rows towards zero.
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for cyclic gradient boosting.

    Attributes:
        bins: Maximum number of quantile bins for a main effect.
        pair_bins: Maximum number of bins per axis for an interaction term.
        pairs: Number of pairwise interaction terms.
        rounds: Number of boosting rounds. Each round adds one tree to each term in turn.
        depth: Maximum tree depth.
        rate: Learning rate applied to each tree.
    """

    bins: int = 256
    pair_bins: int = 16
    pairs: int = 6
    rounds: int = 60
    depth: int = 2
    rate: float = 0.05


@dataclass(frozen=True)
class Term:
    """A lookup table of log odds with one axis per feature, binned by ``edges``."""

    edges: dict[str, np.ndarray]
    table: np.ndarray

    def cells(self, features: Columns) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, features[name]) for name, edges in self.edges.items()
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A model whose log odds are an intercept plus the sum of its terms."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, features: Columns) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        contributions = (term.table.take(term.cells(features)) for term in self.terms)
        return sigmoid(self.intercept + sum(contributions))


def fit_additive_model(
    features: Columns, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a main effect per feature, then the interactions that best explain the residuals."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    main_effects = [_init_term(features, [name], config.bins) for name in features]
    margins = _boost(
        main_effects, features, labels, np.full(len(labels), intercept), config
    )

    def estimate_gain(term: Term) -> float:
        gradients, hessians = _compute_gradient_histograms(
            term, term.cells(features), labels, margins
        )
        return float((gradients * _fit_tree(gradients, hessians, config.depth)).sum())

    candidates = (
        _init_term(features, p, config.pair_bins) for p in combinations(features, 2)
    )
    interactions = sorted(candidates, key=estimate_gain, reverse=True)[: config.pairs]
    _boost(interactions, features, labels, margins, config)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit the classifier on at most ``max_rows`` documents that have a ``quality`` in ``labels``.

    Only a few numbers per sampled document are collected to the driver. With no labels every score
    is 0.5, and with single-class labels every document is assigned to that class.
    """
    schema = style_schema()
    sample = (
        sample_labelled_documents(docs, labels, max_rows)
        .select(
            "doc_id",
            "quality",
            make_text_udf(style_features, schema)("text").alias("features"),
        )
        .select("doc_id", "quality", "features.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features = {name: sample[name].to_numpy() for name in schema.names}
    return fit_additive_model(features, sample["quality"].to_numpy(), config)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Compute each document's quality ``score``, from 0 to 1, using only its text.

    Null and empty texts are also scored, with all features set to 0.
    """
    return prepare_documents(docs).select(
        "doc_id", _score_column(F.col("text"), model).alias("score")
    )


def keep_good_documents(
    docs: DataFrame, model: AdditiveModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose quality score is at least ``min_score``."""
    return docs.filter(_score_column(text_column(), model) >= min_score)


def _score_column(text: Column, model: AdditiveModel) -> Column:
    def score_batch(texts: TextBatch) -> Columns:
        return {"score": model.probabilities(style_features(texts))}

    return make_text_udf(score_batch, pa.schema({"score": pa.float64()}))(text)["score"]


def _init_term(features: Columns, feature_names: list[str], max_bins: int) -> Term:
    edges = {name: _quantile_edges(features[name], max_bins) for name in feature_names}
    return Term(edges, np.zeros([len(bin_edges) + 1 for bin_edges in edges.values()]))


def _quantile_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return bin edges halfway between each quantile and the next larger value."""
    sorted_values = np.sort(values)
    quantiles = np.unique(sorted_values[:: len(sorted_values) // max_bins + 1])
    next_idx = np.searchsorted(sorted_values, quantiles, "right")
    in_bounds = next_idx < len(sorted_values)
    return (quantiles[in_bounds] + sorted_values[next_idx[in_bounds]]) / 2


def _boost(
    terms: list[Term],
    features: Columns,
    labels: np.ndarray,
    margins: np.ndarray,
    config: BoostingConfig,
) -> np.ndarray:
    """Run cyclic boosting, updating each term's table in place, and return the new margins."""
    cells_by_term = [term.cells(features) for term in terms]
    for _ in range(config.rounds):
        for term, cells in zip(terms, cells_by_term):
            step = config.rate * _fit_tree(
                *_compute_gradient_histograms(term, cells, labels, margins),
                config.depth,
            )
            term.table[...] += step
            margins = margins + step.take(cells)
    return margins


def _compute_gradient_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, margins: np.ndarray
) -> list[np.ndarray]:
    """Sum the negative gradients and the Hessians of the log loss for each table cell."""
    probabilities = sigmoid(margins)
    return [
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in (labels - probabilities, probabilities * (1 - probabilities))
    ]


def _fit_tree(gradients: np.ndarray, hessians: np.ndarray, depth: int) -> np.ndarray:
    """Fit a regression tree over a table's cells and return the Newton step of each cell's leaf.

    Both axes of a pair are split jointly, since an interaction may not show along either alone.
    """
    steps = np.full(gradients.shape, gradients.sum() / (hessians.sum() + _LEAF_PENALTY))
    if depth > 0 and gradients.size > 1:
        gains = (
            _compute_split_sums(gradients) ** 2
            / (_compute_split_sums(hessians) + _LEAF_PENALTY)
        ).sum(axis=0)
        best_split = np.unravel_index(gains.argmax(), gains.shape)
        for child in product(
            *((slice(idx + 1), slice(idx + 1, None)) for idx in best_split)
        ):
            steps[child] = _fit_tree(
                gradients[child], hessians[child], depth - gradients.ndim
            )
    return steps


def _compute_split_sums(histogram: np.ndarray) -> np.ndarray:
    """Return the sums of the two halves or four quadrants for a split after each cell."""
    region_sums = [histogram]
    for axis in range(histogram.ndim):
        left_sums = [sums.cumsum(axis) for sums in region_sums]
        region_sums = left_sums + [sums.take([-1], axis) - sums for sums in left_sums]
    return np.array(region_sums)
