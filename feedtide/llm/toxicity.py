"""Toxicity scoring with a weighted lexicon, matched by an Aho-Corasick automaton on folded text.

One pass over a text finds all terms and exception phrases, however many there are. A lexicon can be
written by hand or learned from labelled documents.
"""

import json
import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate, product

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log

from feedtide.llm.batches import make_row_udf, split_batches
from feedtide.llm.folding import FoldingTable
from feedtide.llm.training import (
    MAX_EXAMPLES,
    fit_logistic,
    sample_labelled_texts,
    sigmoid,
)

# Documents scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.5

# Allowlist of benign English phrases that contain an abusive term.
EXCEPTION_PHRASES = (
    "class clown",
    "clown fish",
    "dumb waiter",
    "garbage collect*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "trash bag*",
    "trash can",
    "trash cans",
)

# Match counts are normalised per this many words. It is also added to every text's length as
# smoothing, which bounds the influence of a single word in a short text.
_PIVOT_WORDS = 100

# Default intercept: the log-odds of a text with no matches. Fitting can only lower it.
_CLEAN_MARGIN = -2.0

# Intercept floor. On separable data it would otherwise drop until no single term could flag a text.
_MIN_CLEAN_MARGIN = -4.0

# Adding a ridge penalty to the lasso (elastic net) lets strongly correlated terms all be selected.
_RIDGE_PER_LASSO = 0.3
_FINAL_RIDGE = 0.003

_STEM_LENGTHS = range(4, 8)
_MAX_TERM_LENGTH = 40
_MIN_TOXIC_DOCUMENTS = 3
_MIN_ODDS_RATIO = 5
_AMBIGUOUS_LETTERS = 5
_BATCH_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Lexicon:
    """Toxic terms and their ``weights``, in log-odds per match per 100 words.

    A term or exception is a word or phrase. It matches whole words, or word prefixes if it ends in
    ``*``. Matches contained in one of the ``exceptions`` are ignored. Each term's contribution
    saturates at its weight, so repeating a mild word does not make a text toxic.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    intercept: float = _CLEAN_MARGIN

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the toxicity ``score``, from 0 to 1, and the sorted matched ``terms``.

        The full text is searched. Null or blank text scores the same as text with no matches.
        """
        terms = list(self.weights)
        weights = list(self.weights.values())
        matcher = _Matcher(terms, self.exceptions)
        intercept = self.intercept

        def assess(text: str | None) -> tuple[float, list[str]]:
            matches = matcher.densities(text)
            margin = intercept + sum(
                weights[term_id] * density for term_id, density in matches
            )
            return float(sigmoid(margin)), sorted(
                terms[term_id] for term_id, _ in matches
            )

        return make_row_udf(assess, "struct<score: double, terms: array<string>>")(text)

    def score(self, text: Column | str) -> Column:
        return self.assess(text)["score"]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Lexicon":
        data = json.loads(text)
        return cls(data["weights"], tuple(data["exceptions"]), data["intercept"])


def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = 5_000,
    lasso: float = 0.05,
) -> Lexicon:
    """Fit a lexicon to documents (``doc_id``, ``text``) and labels (``doc_id``, ``label``).

    Candidates are the ``max_terms`` words and stems most associated with label 1 (toxic) in at most
    ``max_examples`` labelled documents. Non-negative logistic regression, penalised by ``lasso``
    times the square root of the number of toxic examples, drops those that merely co-occur with
    toxic terms. The rest are refitted without that penalty (Meinshausen, "Relaxed lasso", 2007).

    Null ids, null labels and other columns are ignored, and duplicate documents count as one
    example in the fit. Unless both classes are present, the lexicon flags nothing.
    """
    texts = sample_labelled_texts(documents, labels, max_examples)
    terms = _select_candidate_terms(texts, max_terms)
    densities_udf = make_row_udf(
        _Matcher(terms, exceptions).densities,
        "array<struct<term: int, density: double>>",
    )
    examples = texts.select("doc_id", "label", densities_udf("text").alias("found"))
    examples = examples.groupBy("doc_id", "label").agg(F.max("found").alias("found"))
    table = examples.toArrow().sort_by("doc_id")

    matches = table["found"].combine_chunks()
    term_ids, densities = (field.to_numpy() for field in matches.flatten().flatten())
    rows = matches.value_parent_indices().to_numpy()
    ends = np.bincount(term_ids, minlength=len(terms)).cumsum()
    indices_by_term = np.split(np.argsort(term_ids, kind="stable"), ends)[:-1]
    features = [(rows[indices], densities[indices]) for indices in indices_by_term]
    targets = table["label"].to_numpy().astype(float)
    penalty = lasso * math.sqrt(targets.sum())
    _, weights = fit_logistic(
        features, targets, penalty, _RIDGE_PER_LASSO * penalty, lowest=0.0
    )
    selected_ids = np.flatnonzero(weights)
    lower_bounds = {"lowest": 0.0, "lowest_intercept": _MIN_CLEAN_MARGIN}
    features = [features[i] for i in selected_ids]
    intercept, weights = fit_logistic(
        features, targets, 0.0, _FINAL_RIDGE, **lower_bounds
    )
    term_weights = {
        terms[i]: weight for i, weight in zip(selected_ids, weights.tolist()) if weight
    }
    return Lexicon(term_weights, tuple(exceptions), min(intercept, _CLEAN_MARGIN))


def _select_candidate_terms(texts: DataFrame, max_terms: int) -> list[str]:
    """Return terms that are far more frequent in toxic documents, strongest evidence first."""
    class_sizes = dict(texts.groupBy("label").count().collect())
    if len(class_sizes) < 2:
        return []
    counts = texts.select("text", "label").mapInArrow(
        _count_terms, "term string, label int, documents long"
    )
    toxic_count = col("toxic")
    label = col("label")
    counts = counts.groupBy("term").agg(
        F.sum(label * col("documents")).alias("toxic"),
        F.sum((1 - label) * col("documents")).alias("clean"),
    )
    ratio = (toxic_count / class_sizes[1]) / ((col("clean") + 0.5) / class_sizes[0])
    candidates = counts.filter(
        (toxic_count >= _MIN_TOXIC_DOCUMENTS) & (ratio >= _MIN_ODDS_RATIO)
    )
    top_terms = candidates.orderBy(desc(toxic_count * log(ratio)), "term").limit(
        max_terms
    )
    return _drop_redundant_stems(dict(top_terms.select("term", "toxic").collect()))


def _drop_redundant_stems(toxic_counts: Mapping[str, int]) -> list[str]:
    """Drop stems that match no more toxic documents than a longer term does.

    For example, if ``path*`` only matches "pathetic", it adds nothing and would flag every "path".
    """
    redundant_stems = {
        stem
        for term, doc_count in toxic_counts.items()
        for size in _STEM_LENGTHS
        if (stem := f"{term[:size]}*") != term and toxic_counts.get(stem) == doc_count
    }
    return [term for term in toxic_counts if term not in redundant_stems]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    folding = FoldingTable()
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        by_label = [Counter(), Counter()]
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            words = set(folding.words(text))
            by_label[label].update(
                [word for word in words if len(word) <= _MAX_TERM_LENGTH]
            )
            for size in _STEM_LENGTHS:
                by_label[label].update(
                    {f"{word[:size]}*" for word in words if len(word) >= size}
                )
        for label, counts in enumerate(by_label):
            columns = {
                "term": pa.array(counts.keys(), pa.string()),
                "label": np.full(len(counts), label, np.int32),
                "documents": pa.array(counts.values(), pa.int64()),
            }
            yield pa.record_batch(columns)


class _Matcher:
    """An Aho-Corasick matcher over folded terms and exceptions, with spaces as word boundaries."""

    _EXCEPTION = -1

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]) -> None:
        self._folding = FoldingTable()
        self._automaton = ahocorasick.Automaton()
        entries = [
            *enumerate(terms),
            *((self._EXCEPTION, phrase) for phrase in exceptions),
        ]
        for term_id, phrase in entries:
            for key in self._spellings(phrase):
                self._automaton.add_word(
                    key, [*self._automaton.get(key, []), (term_id, len(key))]
                )
        self._automaton.make_automaton()

    def _spellings(self, phrase: str) -> Iterator[str]:
        """Yield the folded variants of a phrase, since an "l" obfuscated as "1" folds to "i"."""
        if words := self._folding.words(phrase):
            key = " " + " ".join(words) + ("" if phrase.endswith("*") else " ")
            *heads, tail = key.split("l", _AMBIGUOUS_LETTERS)
            for spelling in product(*[(head + "l", head + "i") for head in heads]):
                yield "".join(spelling) + tail

    def densities(self, text: str | None) -> list[tuple[int, float]]:
        """Return each matched term's id and its matches per 100 words, saturated with tanh."""
        if not len(self._automaton):
            return []
        words = self._folding.words(text)
        matches = sorted(
            (end - length, end, term_id)
            for end, entries in self._automaton.iter(f" {' '.join(words)} ")
            for term_id, length in entries
        )
        exception_matches = [match for match in matches if match[2] == self._EXCEPTION]
        starts = [start for start, _, _ in exception_matches]
        max_ends = list(
            accumulate((end for _, end, _ in exception_matches), max, initial=-1)
        )
        counts = Counter(
            term_id
            for start, end, term_id in matches
            if max_ends[bisect_right(starts, start)] < end
        )
        scale = _PIVOT_WORDS / (len(words) + _PIVOT_WORDS)
        return [
            (term_id, math.tanh(count * scale))
            for term_id, count in sorted(counts.items())
        ]
