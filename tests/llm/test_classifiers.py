from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from feedtide.llm import quality, toxicity, training
from feedtide.llm.folding import FoldingTable
from feedtide.llm.text_statistics import Statistics, text_statistics
from tests.llm import texts

# These insults and text corruptions are synthetic test data.
INSULTS = ["snarglet", "snargwit", "blorpish", "wozzock"]
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[::8] for _ in range(8)),
    lambda text: "\n".join(text.splitlines()[:2] * 6),
]


def insert_insults(text, rng, words=INSULTS):
    parts = text.split(" ")
    for _ in range(2 + len(parts) // 60):
        parts.insert(rng.randrange(len(parts)), rng.choice(words))
    return " ".join(parts)


def make_corpus(spark, transform, altered_label):
    """Build 600 documents, altering every fifth, with labels for the first 400 plus edge cases."""
    clean_texts = [
        texts.generate_text(doc_id, 30 + doc_id % 7 * 60) for doc_id in range(600)
    ]
    rows = [
        (n, transform(text) if n % 5 == 0 else text)
        for n, text in enumerate(clean_texts)
    ]
    true_labels = [int((doc_id % 5 == 0) == altered_label) for doc_id in range(600)]
    labels = [
        *enumerate(true_labels[:400]),
        (1, true_labels[1]),
        (None, 1),
        (500, None),
        (501, 7),
        (9_999, 0),
    ]
    documents = texts.with_clashing_columns(texts.documents(spark, [*rows, rows[0]]))
    return documents, texts.make_labels_df(spark, labels), true_labels


def collect_scores(documents, model):
    return dict(documents.select("doc_id", model.score("text")).collect())


@pytest.fixture(scope="module")
def junk_corpus(spark):
    rng = Random(0)
    return make_corpus(
        spark, lambda text: rng.choice(TEXT_CORRUPTIONS)(text), altered_label=0
    )


@pytest.fixture(scope="module")
def rules(junk_corpus):
    return quality.fit_rules(*junk_corpus[:2])


def test_small_rule_ensemble_classifies_held_out_documents(junk_corpus, rules):
    documents, labels, true_labels = junk_corpus
    scores = collect_scores(documents, rules)
    assert [
        int(scores[n] >= quality.MIN_SCORE) for n in range(400, 600)
    ] == true_labels[400:]
    assert 0 < len(rules.rules) < 30
    assert quality.RuleEnsemble.from_json(rules.to_json()) == rules
    assert quality.fit_rules(documents.repartition(5), labels) == rules


def test_compiled_rules_match_python_evaluation(odd_documents, rules):
    scored = odd_documents.select(text_statistics("text"), rules.score("text"))
    assert (
        scored._jdf.queryExecution().executedPlan().toString().count("EvalPython") == 1
    )
    rows = scored.collect()
    assert len(rows) == len(texts.EDGE_CASE_ROWS)
    for statistics, score in rows:
        matched_weights = [
            r.weight
            for r in rules.rules
            if all(c.holds(statistics) for c in r.conditions)
        ]
        expected = (
            1 / (1 + np.exp(-rules.intercept - sum(matched_weights)))
            if statistics.words
            else 0
        )
        assert score == pytest.approx(expected)


def test_computes_statistics_for_short_text(spark):
    text = lit("Él va va.\n\nno 42 $\nno 42 $")
    (actual,) = spark.range(1).select(text_statistics(text)).first()
    expected = Statistics(
        26, 9, 3, 17 / 9, 3, 1, 6 / 9, 0, 10 / 17, 0.1, 4 / 17, 1 / 17, 2 / 17
    )
    expected = expected._replace(repeated_line_share=1 / 3, finished_line_share=1 / 3)
    assert tuple(actual) == pytest.approx(tuple(expected))


def test_lasso_fit_is_optimal_and_sparse():
    rng = np.random.default_rng(0)
    matrix = (rng.random((2_000, 12)) < 0.3).astype(float)
    labels = (
        rng.random(2_000) < training.sigmoid(2 * matrix[:, 0] - matrix[:, 1])
    ) * 1.0
    features = [(np.flatnonzero(column), column[column > 0]) for column in matrix.T]
    intercept, weights = training.fit_logistic(features, labels, lasso=30)
    gradient = matrix.T @ (training.sigmoid(intercept + matrix @ weights) - labels)
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([-30, 30], abs=0.1)
        and np.abs(gradient[2:]).max() <= 30
    )


def test_training_sample_size_is_bounded(junk_corpus):
    assert (
        training.sample_labelled_texts(*junk_corpus[:2], 50)
        .select("doc_id")
        .distinct()
        .count()
        == 50
    )


@pytest.fixture(scope="module")
def abusive_corpus(spark):
    rng = Random(0)
    return make_corpus(spark, lambda text: insert_insults(text, rng), altered_label=1)


@pytest.fixture(scope="module")
def lexicon(abusive_corpus):
    return toxicity.fit_lexicon(*abusive_corpus[:2])


def test_fitted_lexicon_flags_held_out_and_obfuscated_abuse(
    spark, abusive_corpus, lexicon, odd_documents
):
    rng, (documents, _, true_labels) = Random(0), abusive_corpus
    scores = collect_scores(documents, lexicon)
    assert [
        int(scores[n] >= toxicity.TOXICITY_THRESHOLD) for n in range(400, 600)
    ] == true_labels[400:]
    assert toxicity.Lexicon.from_json(lexicon.to_json()) == lexicon

    obfuscated = ["$n4rg13t", "B10RP!SH", "wоzzосk", "ｗｏｚ​ｚöｃｋ"]
    rows = enumerate(
        insert_insults(texts.generate_text(7), rng, [word]) for word in obfuscated
    )
    assert min(collect_scores(texts.documents(spark, rows), lexicon).values()) > 0.5
    assert max(collect_scores(odd_documents, lexicon).values()) < 0.1


def test_words_sharing_a_prefix_with_insults_are_not_flagged(spark, lexicon):
    assert set(lexicon.weights) <= {*INSULTS, "snarg*"}
    harmless = ["blor", "blorpers", "wozzle", "snare"]
    rows = enumerate(
        insert_insults(texts.generate_text(7), Random(0), [word]) for word in harmless
    )
    assert max(collect_scores(texts.documents(spark, rows), lexicon).values()) < 0.1


@pytest.mark.parametrize(
    "text, words",
    [
        (None, ""),
        ("ÜnḯCÖDE, Straße", "unicode strasse"),
        ("w0zz0ck b4d 7r45h", "wozzock bad trash"),
        ("b@d $ad w!t", "bad sad wit"),
        ("@name wow! cash$ a_b", "name wow cash a b"),
        ("ТrаЅh 𝐛𝐚𝐝 ﬁ­ne", "trash bad fine"),
    ],
)
def test_character_folding_normalises_words(text, words):
    assert FoldingTable().words(text) == words.split()


def test_lexicon_applies_terms_exceptions_and_length_normalisation(spark):
    weights = {"wozzock": 3.0, "snarg*": 2.0, "you lot": 1.0}
    lexicon = toxicity.Lexicon(weights, ["wozzock pie", "sweet snarg*"], intercept=-1.0)
    cases = {
        "wozzock": {"wozzock": 1},
        "WOZZOCK,wozzock!": {"wozzock": 2},
        "wozzocks unwozzock unsnarg": {},
        "you\n  1ot of snarglets": {"snarg*": 1, "you lot": 1},
        "wozzock pie and sweet snargberries": {},
        "wozzock wozzock pie wozzock pies": {"wozzock": 2},
        "so " * 50_000 + "wozzock": {"wozzock": 1},
        "you lot " * 500: {"you lot": 500},
    }
    scored = texts.documents(spark, enumerate(cases)).select(
        "text", lexicon.assess("text")
    )
    for text, (score, terms) in scored.collect():
        scale = 100 / (100 + len(FoldingTable().words(text)))
        margin = (
            sum(weights[term] * np.tanh(n * scale) for term, n in cases[text].items())
            - 1
        )
        assert (score, terms) == (
            pytest.approx(1 / (1 + np.exp(-margin))),
            list(cases[text]),
        )


@pytest.mark.parametrize("labels", [[], [(0, 1), (10, 1)]])
def test_models_fitted_without_both_classes_do_not_reject_text(
    spark, odd_documents, no_documents, labels
):
    training_data = odd_documents if labels else no_documents, texts.make_labels_df(
        spark, labels
    )
    rules = quality.fit_rules(*training_data)
    lexicon = toxicity.fit_lexicon(*training_data)
    assert (
        collect_scores(odd_documents, rules)[10]
        >= 0.5
        > collect_scores(odd_documents, lexicon)[10]
    )
    assert not collect_scores(no_documents, rules) and not collect_scores(
        no_documents, lexicon
    )
