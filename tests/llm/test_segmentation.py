import math
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from feedtide.llm.plans import SENTENCE_PIECE_MODEL
from feedtide.llm.segmentation import PieceModel, sample_segmentations
from feedtide.llm.tokens import vocabulary_file
from tests.llm import texts
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(vocabulary_file(SENTENCE_PIECE_MODEL))


def enumerate_segmentations(model, text, inverse_temperature):
    """Return the probability of each segmentation of ``text``, keyed by its tuple of token IDs."""
    piece_to_id = {model.surfaces[token_id]: token_id for token_id in model.text_ids}

    def segment(suffix):
        piece_ends = [
            end for end in range(1, len(suffix) + 1) if suffix[:end] in piece_to_id
        ]
        return [
            (piece_to_id[suffix[:end]], *tail)
            for end in piece_ends
            for tail in segment(suffix[end:])
        ] or [()]

    weights = {
        path: math.exp(inverse_temperature * model.log_probs[list(path)].sum())
        for path in segment(f" {text}".encode())
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def group_by_document(samples):
    grouped = defaultdict(list)
    for row in sorted(samples.collect(), key=lambda row: row["sample"]):
        grouped[row.doc_id].append(row)
    return grouped


def test_edge_case_documents_round_trip(odd_documents, model):
    samples = sample_segmentations(odd_documents, model)
    actual = group_by_document(
        samples.withColumn("decoded", model.decode("ids")).distinct()
    )
    reference_tokenizer = SentencePieceProcessor(
        model_file=str(vocabulary_file(SENTENCE_PIECE_MODEL))
    )
    segmentation_counts = {"": 1, "a": 2, " \t\n": 2}
    assert actual.keys() == dict(texts.EDGE_CASE_ROWS).keys()
    for doc_id, rows in actual.items():
        text = dict(texts.EDGE_CASE_ROWS)[doc_id] or ""
        assert (
            len({tuple(row.ids) for row in rows})
            == len(rows)
            == segmentation_counts.get(text, 3)
        )
        assert all(
            row.decoded == reference_tokenizer.decode(row.ids) == text for row in rows
        )
        assert sorted(rows, key=lambda row: -row.perturbed) == rows
        assert all(
            row.round_trips and -math.inf < row.log_inclusion <= 0 for row in rows
        )


def test_large_sample_size_returns_all_segmentations(spark, model):
    expected = enumerate_segmentations(model, "then it", 0.5)
    samples = sample_segmentations(
        texts.documents(spark, [(1, "then it")]), model, samples=500
    )
    actual = [
        (tuple(r.ids), math.exp(r.log_prob), r.log_inclusion) for r in samples.collect()
    ]
    assert len(expected) > 50
    assert_same_rows(actual, [(*item, 0.0) for item in expected.items()])


def test_distribution_matches_sampling_without_replacement(spark, model):
    probs = enumerate_segmentations(model, "the a", 0.1)
    trials = 20_000
    documents = spark.range(trials).selectExpr("id AS doc_id", "'the a' AS text")
    trial_samples = group_by_document(
        sample_segmentations(documents, model, 3, inverse_temperature=0.1)
    ).values()

    def compute_rank_probs(rank, drawn=()):
        remaining_mass = 1 - sum(probs[path] for path in drawn)
        conditional_probs = Counter(
            {path: p / remaining_mass for path, p in probs.items() if path not in drawn}
        )
        if not rank:
            return conditional_probs
        marginal_probs = Counter()
        for path, p in conditional_probs.items():
            for other_path, q in compute_rank_probs(rank - 1, (*drawn, path)).items():
                marginal_probs[other_path] += p * q
        return marginal_probs

    for rank in range(3):
        observed_counts = Counter(tuple(rows[rank].ids) for rows in trial_samples)
        for path, prob in compute_rank_probs(rank).items():
            assert abs(observed_counts[path] - trials * prob) <= 4.5 * math.sqrt(
                trials * prob
            )

    weighted_lengths = [
        math.exp(r.log_prob - r.log_inclusion) * len(r.ids)
        for rows in trial_samples
        for r in rows
    ]
    mean_length = sum(prob * len(path) for path, prob in probs.items())
    assert sum(weighted_lengths) / trials == pytest.approx(mean_length, rel=0.015)


def test_samples_are_deterministic_per_key_and_seed(spark, model):
    documents = texts.documents(
        spark, [(n, texts.generate_text(n % 10, 40)) for n in range(40)]
    )
    samples = sample_segmentations(documents, model).collect()
    assert_same_rows(sample_segmentations(documents.repartition(7), model), samples)
    reseeded = sample_segmentations(documents, model, seed=1).collect()
    assert len({tuple(row.ids) for row in samples + reseeded}) == 240


def test_handles_invalid_token_ids_and_empty_input(spark, model, no_documents):
    lead_byte_id = int(model.byte_ids[0xC3])
    letter_id = model.surfaces.index(b" a")
    rows = [(None,), ([],), ([1, letter_id, None, -1, 10**6, lead_byte_id, 2],)]
    decoded = spark.createDataFrame(rows, "ids array<int>").select(model.decode("ids"))
    assert_same_rows(decoded, [(None,), ("",), ("a�",)])
    assert sample_segmentations(no_documents, model).isEmpty()
