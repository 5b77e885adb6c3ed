"""Shared classifier utilities: labelled sampling, holdout split and sparse logistic regression."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, tanh, xxhash64

from feedtide.operators.relational import disable_broadcast
from feedtide.runtime import materialize

# Maximum number of labelled documents used to train a classifier.
MAX_EXAMPLES = 50_000

FOLDS = 5

_MAX_SWEEPS = 200
_TOLERANCE = 1e-5

# A sparse feature column: the row indices and values of its non-zero entries.
Feature = tuple[np.ndarray, np.ndarray]


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set used to measure accuracy."""
    return crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for labelled documents with the lowest id hashes.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and conflicting
    labels resolve to the maximum. The sample is selected on ids alone and then broadcast, so no
    text is shuffled. Duplicate document rows are preserved.
    """
    valid_labels = labels.filter(col("label").cast("int").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.max(col("label").cast("int")).alias("label"))
    matched = valid_labels.join(
        disable_broadcast(documents.select("doc_id")), "doc_id", "left_semi"
    )
    sampled = matched.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    sampled = materialize(sampled, "examples")
    return documents.select("doc_id", "text").join(broadcast(sampled), "doc_id")


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def probability(margin: Column) -> Column:
    """Compute `sigmoid` as a column expression."""
    return 0.5 + 0.5 * tanh(0.5 * margin)


def prior_margin(labels: np.ndarray) -> float:
    """Return the smoothed log-odds of label 1, or 0 if there are no labels."""
    return math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))


def fit_logistic(
    features: Sequence[Feature],
    labels: np.ndarray,
    lasso: float,
    ridge: float = 0.0,
    lowest: float = -math.inf,
    lowest_intercept: float = -math.inf,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the regularised sum of logistic losses.

    Uses coordinate descent with soft thresholding and a trust region (Genkin et al., "Large-scale
    Bayesian logistic regression for text categorization", 2007). ``lowest`` and
    ``lowest_intercept`` are lower bounds on the weights and the intercept. With fewer than two
    classes, the result is the prior log-odds and zero weights.
    """
    weights = np.array([prior_margin(labels)] + [0.0] * len(features))
    if len(np.unique(labels)) < 2:
        return float(weights[0]), weights[1:]
    margins = np.full(len(labels), weights[0])
    coordinates = [
        (np.arange(len(labels)), np.ones(len(labels)), 0.0, 0.0, lowest_intercept)
    ]
    coordinates += [(rows, values, lasso, ridge, lowest) for rows, values in features]
    for _ in range(_MAX_SWEEPS):
        improvement = 0.0
        for index, (rows, values, l1, l2, lower_bound) in enumerate(coordinates):
            predicted = sigmoid(margins[rows])
            weight = weights[index]
            gradient = values @ (predicted - labels[rows]) + l2 * weight
            if not weight and abs(gradient) <= l1:
                continue
            curvature = (values * values) @ (predicted * (1 - predicted)) + l2 + 1e-9
            newton = weight - gradient / curvature
            thresholded = math.copysign(max(abs(newton) - l1 / curvature, 0.0), newton)
            trust_radius = 1 / np.abs(values).max()
            step = min(
                max(max(thresholded, lower_bound) - weight, -trust_radius), trust_radius
            )
            weights[index] += step
            margins[rows] += step * values
            improvement += curvature * step * step
        if improvement < _TOLERANCE:
            break
    return float(weights[0]), weights[1:]
