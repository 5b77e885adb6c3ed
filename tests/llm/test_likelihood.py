import math
import re
from random import Random

import numpy as np
import pytest

from feedtide.llm.likelihood import MaskedLanguageModel, fit_language_model
from feedtide.llm.window_network import NUM_SYMBOLS, WindowNetwork
from tests.llm import texts
from tests.support.compare import assert_same_rows

WORDS = sorted(set(re.findall(r"\w+", texts.generate_text(0, 80).lower())))


def make_ordered_text(rng):
    """Generate a word sequence by stepping cyclically through ``WORDS``, one or two at a time."""
    index = rng.randrange(len(WORDS))
    return [
        WORDS[(index := index + rng.randint(1, 2)) % len(WORDS)] for _ in range(200)
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(0)
    return texts.documents(
        spark, [(n, " ".join(make_ordered_text(rng))) for n in range(2_000)]
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_language_model(corpus, rounds=2, tokens_per_shard=100_000)


def test_held_out_text_has_much_lower_perplexity_than_shuffled_text(spark, model):
    rng = Random(1)
    ordered = [make_ordered_text(rng) for _ in range(20)]
    shuffled = [rng.sample(words, len(words)) for words in ordered]
    scores = model.score(
        texts.documents(spark, enumerate(map(" ".join, ordered + shuffled)))
    )
    perplexities = [row.pseudo_perplexity for row in sorted(scores.collect())]
    assert max(perplexities[:20]) < len(WORDS) / 8 and min(perplexities[20:]) > len(
        WORDS
    )


def test_model_is_independent_of_partitioning(corpus):
    baseline_model, repartitioned_model = (
        fit_language_model(df, rounds=1, tokens_per_shard=20_000)
        for df in (corpus, corpus.repartition(5))
    )
    assert np.array_equal(
        baseline_model.network.parameters, repartitioned_model.network.parameters
    )


def test_reloaded_model_scores_edge_case_documents(
    spark, model, odd_documents, tmp_path
):
    model.save(spark, str(tmp_path / "model"))
    scores = (
        MaskedLanguageModel.load(spark, str(tmp_path / "model"))
        .score(odd_documents)
        .collect()
    )
    assert_same_rows(model.score(odd_documents), scores)
    token_pattern = r"[!-/:-@\[-`{-~]+|[^\x00-/:-@\[-`{-~]+"
    expected = [
        (doc_id, len(re.findall(token_pattern, text or "")))
        for doc_id, text in texts.EDGE_CASE_ROWS
    ]
    assert_same_rows([row[:2] for row in scores], expected)
    for row in scores:
        if row.tokens:
            assert row.pseudo_perplexity == pytest.approx(
                math.exp(-row[2] / row.tokens)
            )
            assert -math.inf < row.log_likelihood < 0
        else:
            assert (row.log_likelihood, row.pseudo_perplexity) == (0, None)


def test_fits_on_edge_case_and_empty_corpora(odd_documents, no_documents):
    for documents in (odd_documents, no_documents):
        model = fit_language_model(documents, rounds=2)
        assert all(
            math.isfinite(row[2]) for row in model.score(odd_documents).collect()
        )
    assert model.score(no_documents).isEmpty()


@pytest.mark.parametrize("side", [0, 1])
def test_predictions_are_normalised_and_use_bidirectional_context(side):
    pairs = np.random.default_rng(0).choice(np.arange(8) * 2_000, 100_000)[:, None] + [
        0,
        1,
    ]
    frequencies = np.bincount(pairs.ravel(), minlength=NUM_SYMBOLS) + 0.01
    network = WindowNetwork.untrained(frequencies, 0).trained_on(
        pairs.ravel(), [2] * 100_000, 0
    )
    candidates = np.tile([4_000, 4_001], (NUM_SYMBOLS, 1))
    candidates[:, side] = np.arange(NUM_SYMBOLS)
    probs = np.exp(network.log_probabilities(candidates.ravel(), [2] * NUM_SYMBOLS))[
        side::2
    ]
    assert probs.sum() == pytest.approx(1, abs=1e-4)
    assert probs[4_000 + side] > 0.9
