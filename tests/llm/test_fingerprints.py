from os.path import commonprefix
from random import Random

from pyspark.sql.functions import col

from feedtide.llm import fingerprints
from tests.llm import texts
from tests.support.compare import assert_same_rows


def reference_fingerprint(text):
    digest = f"{len(text):08x}"
    for base, prime in zip(fingerprints.BASES, fingerprints.MODULI):
        value = 0
        for character in reversed(text):
            value = (value * base + ord(character) + 1) % prime
        digest += f"{value:08x}"
    return digest


def make_random_text(rng):
    return "".join(rng.choices("aaaaab\0\U0010ffff", k=rng.randint(0, 30)))


def test_edge_case_fingerprints_match_reference(odd_documents, no_documents):
    expected = [
        (doc_id, reference_fingerprint(text or ""))
        for doc_id, text in texts.EDGE_CASE_ROWS
    ]
    assert_same_rows(
        odd_documents.select("doc_id", fingerprints.fingerprint("text")), expected
    )
    assert no_documents.select(fingerprints.fingerprint("text")).collect() == []


def test_span_fingerprints_and_common_extensions_match_reference(spark):
    rng = Random(0)
    queries = [
        (None, 0),
        *[(rng.randint(-1, 20), rng.randint(-1, 20)) for _ in range(50)],
    ]
    rows = [(make_random_text(rng), make_random_text(rng), queries) for _ in range(100)]
    schema = "a string, b string, places array<struct<x: int, y: int>>"
    actual = spark.createDataFrame([*rows, (None, None, None)], schema).select(
        "*",
        fingerprints.span_fingerprints("a", col("places")),
        fingerprints.longest_common_extensions("a", "b", col("places")),
    )
    for a, b, queries, spans, extensions in actual.collect():
        for (x, y), span, extension in zip(
            queries or [], spans, extensions, strict=True
        ):
            in_bounds = x is not None and 0 <= x <= len(a) and y >= 0
            assert span == (
                reference_fingerprint(a[x:][:y])
                if in_bounds and x + y <= len(a)
                else None
            )
            prefix_length = len(commonprefix([a[x:], b[y:]]))
            assert extension == (prefix_length if in_bounds and y <= len(b) else None)


def test_similarity_is_common_prefix_and_suffix_fraction(spark):
    long_text = texts.generate_text(0, 30_000)
    cases = [
        (None, "", 0, 0, 1.0),
        ("same", "same", 4, 0, 1.0),
        ("abcd", None, 0, 0, 0.0),
        ("abcd", "abXd", 2, 1, 0.75),
        ("aaaa", "aa", 2, 0, 0.5),
        ("🙂tail", "tail", 0, 4, 0.8),
        (
            long_text,
            f"{long_text[:99_999]}#{long_text[100_000:]}",
            99_999,
            len(long_text) - 100_000,
            1 - 1 / len(long_text),
        ),
    ]
    pairs = spark.createDataFrame([case[:2] for case in cases], "a string, b string")
    comparisons = pairs.select(fingerprints.compare("a", "b")).collect()
    for (a, b, *expected), (actual,) in zip(cases, comparisons, strict=True):
        assert actual[:2] == (len(a or ""), reference_fingerprint(a or ""))
        assert actual.others == [(reference_fingerprint(b or ""), *expected)]
