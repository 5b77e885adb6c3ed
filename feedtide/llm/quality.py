"""An interpretable quality classifier built from a few weighted rules over text statistics.

Every path in a set of shallow boosted trees is a candidate rule, and lasso logistic regression
selects among them (Friedman and Popescu, "Predictive learning via rule ensembles", 2008). The
rules compile into a column expression, so scoring is a single scan without a shuffle.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from feedtide.llm import training
from feedtide.llm.text_statistics import Statistics, text_statistics

# Minimum score for a document to pass the quality filter.
MIN_SCORE = 0.3

_THRESHOLDS_PER_STATISTIC = 127
_MIN_LEAF = 3
_MIN_GAIN = 0.5
_LEARNING_RATE = 0.3


class Condition(NamedTuple):
    """The predicate ``statistic > threshold`` if ``above``, else ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the condition on either a struct column or a dictionary of arrays."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Path = tuple[Condition, ...]


class Rule(NamedTuple):
    """Adds ``weight`` to the log-odds of a text that meets all ``conditions``."""

    weight: float
    conditions: Path

    def __str__(self) -> str:
        return f"{self.weight:+.2f} if {' and '.join(map(str, self.conditions))}"


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    rules: tuple[Rule, ...]

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality, or 0 if it is null or blank."""
        return self.compile(text_statistics(text))

    def compile(self, statistics: Column) -> Column:
        """Build the score expression over a struct of statistics, using only built-in functions."""
        terms = [
            when(_matches_path(rule.conditions, statistics), rule.weight).otherwise(0.0)
            for rule in self.rules
        ]
        margin = sum(terms, lit(self.intercept))
        return when(statistics["words"] > 0, training.probability(margin)).otherwise(
            0.0
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        data = json.loads(text)
        rules = [
            Rule(weight, tuple(map(Condition._make, path)))
            for weight, path in data["rules"]
        ]
        return cls(data["intercept"], tuple(rules))


def fit_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = training.MAX_EXAMPLES,
    num_trees: int = 24,
    max_depth: int = 3,
    l1_penalty: float = 0.02,
) -> RuleEnsemble:
    """Fit a rule ensemble on documents (``doc_id``, ``text``) and labels (``doc_id``, ``label``).

    Label 1 means high quality. Statistics for at most ``max_examples`` labelled documents,
    deduplicated by id, are collected to the driver. ``l1_penalty`` is scaled by the square root of
    the example count. Null ids, null labels and other columns are ignored. Unless both classes are
    present, the model has no rules and predicts the positive rate, or 0.5 if there are no examples.
    """
    texts = training.sample_labelled_texts(documents, labels, max_examples)
    examples = texts.select(
        "doc_id", "label", text_statistics("text").alias("statistics")
    )
    examples = examples.groupBy("doc_id", "label").agg(
        F.max("statistics").alias("statistics")
    )
    table = (
        examples.select("doc_id", "label", "statistics.*").toArrow().sort_by("doc_id")
    )
    y = table["label"].to_numpy().astype(float)
    statistics = {name: table[name].to_numpy() for name in Statistics._fields}

    paths = _tree_paths(statistics, y, num_trees, max_depth) if len(y) else []
    path_by_support = {}
    for path in sorted(set(paths), key=lambda path: (len(path), path)):
        path_by_support.setdefault(
            np.packbits(_matches_path(path, statistics)).tobytes(), path
        )
    paths = list(path_by_support.values())
    supports = [np.flatnonzero(_matches_path(path, statistics)) for path in paths]
    features = [(rows, np.broadcast_to(1.0, len(rows))) for rows in supports]
    intercept, weights = training.fit_logistic(
        features, y, l1_penalty * np.sqrt(len(y))
    )
    rules = [
        Rule(weight, path) for weight, path in zip(weights.tolist(), paths) if weight
    ]
    return RuleEnsemble(
        intercept, tuple(sorted(rules, key=lambda rule: -abs(rule.weight)))
    )


def _matches_path(path: Path, statistics):
    return reduce(and_, [condition.holds(statistics) for condition in path])


def _tree_paths(
    statistics: dict[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int,
    max_depth: int,
) -> Iterator[Path]:
    """Yield the node paths of gradient-boosted trees, each grown on half of the statistics."""
    quantiles = np.linspace(0, 1, _THRESHOLDS_PER_STATISTIC + 2)[1:-1]
    bins = {
        name: np.searchsorted(np.unique(np.quantile(values, quantiles)), values)
        for name, values in statistics.items()
    }
    margins = np.full(len(labels), training.prior_margin(labels))
    rng = np.random.default_rng(0)
    for _ in range(num_trees):
        predicted = training.sigmoid(margins)
        residuals = labels - predicted
        hessians = predicted * (1 - predicted)
        sampled_features = rng.permutation(list(bins))[: (len(bins) + 1) // 2].tolist()
        nodes = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            grad_stats = residuals[rows], hessians[rows]
            names = sampled_features if len(path) < max_depth else []
            splits = [
                (*_find_best_split(bins[name][rows], *grad_stats), name)
                for name in names
            ]
            gain, split_bin, name = max(splits, default=(0.0, 0, ""))
            if gain < _MIN_GAIN:
                margins[rows] += (
                    _LEARNING_RATE * grad_stats[0].sum() / (grad_stats[1].sum() + 1)
                )
                continue
            above, values = bins[name][rows] > split_bin, statistics[name][rows]
            threshold = float(values[~above].max() + values[above].min()) / 2
            for side in (False, True):
                nodes.append(
                    ((*path, Condition(name, side, threshold)), rows[above == side])
                )
                yield nodes[-1][0]


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the best split's gain (second-order loss reduction) and its left child's last bin."""
    counts, residual, hessian = (
        np.bincount(bins, w).cumsum() for w in (None, residuals, hessians)
    )
    left = residual**2 / (hessian + 1)
    right = (residual[-1] - residual) ** 2 / (hessian[-1] - hessian + 1)
    gains = np.where(
        np.minimum(counts, counts[-1] - counts) >= _MIN_LEAF, left + right - left[-1], 0
    )
    return float(gains.max()), int(gains.argmax())
