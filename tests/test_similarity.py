from itertools import combinations
from random import Random

import pytest

from feedtide.operators import similarity
from feedtide.operators.similarity import cluster_similar_items, find_similar_pairs
from tests.support import brute_force

ITEM_SCHEMA = "id long, at long, block int, side boolean, words array<string>"
TIME_WINDOW = 100


def generate_near_threshold_sets(random, count, size, vocab_size):
    """Yield sets whose pairwise similarities fall above and below the threshold."""
    base_words = random.sample(range(vocab_size), size)
    for _ in range(count):
        sampled_words = random.sample(base_words, random.randint(size * 3 // 5, size))
        yield set(
            sampled_words
            + random.sample(range(vocab_size), random.randint(2, 2 + size // 4))
        )


def make_items(spark, random, word_sets, span):
    rows = [
        (
            item_id,
            random.randrange(span),
            random.choice([0, 0, 0, 1, item_id]),
            item_id % 2 == 1,
            [*map(str, words)],
        )
        for item_id, words in enumerate(word_sets)
    ]
    return rows, spark.createDataFrame(rows, ITEM_SCHEMA)


def find_components(items_df):
    members = (
        cluster_similar_items(items_df, TIME_WINDOW).select("component", "id").collect()
    )
    return {
        frozenset(row.id for row in members if row.component == label)
        for label, _ in members
    }


def mixed_sizes(random):
    sizes = (2, 3, 4, 5, 8, 13, 22, 26, 30, 38, 44, 70)
    return [
        words
        for size in sizes * 2
        for words in generate_near_threshold_sets(random, 14, size, 3 * size + 6)
    ]


def tiny_vocabulary(random):
    """Generate mostly dissimilar sets in which every word is frequent, producing large buckets."""
    return [
        set(random.sample(range(60), random.randint(14, 20))) for _ in range(700)
    ] + [
        words
        for _ in range(60)
        for words in generate_near_threshold_sets(random, 3, 28, 90)
    ]


@pytest.mark.parametrize(
    "make_sets, span",
    [(mixed_sizes, 4 * TIME_WINDOW), (tiny_vocabulary, TIME_WINDOW + 20)],
)
def test_groups_agree_with_comparing_everything(spark, make_sets, span):
    random = Random(1)
    rows, items_df = make_items(spark, random, make_sets(random), span)
    edges = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if abs(a[1] - b[1]) <= TIME_WINDOW and brute_force.are_similar(a[4], b[4])
    ]
    assert find_components(items_df) == brute_force.groups(range(len(rows)), edges)


def test_finds_edges_missed_by_large_bucket_representatives(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_CROWD_SIZE", 1)
    monkeypatch.setattr(similarity, "_CROWD_DELEGATES", 1)
    test_groups_agree_with_comparing_everything(spark, mixed_sizes, 2 * TIME_WINDOW)


def test_similar_pairs_match_brute_force(spark):
    random = Random(2)
    rows, items_df = make_items(spark, random, mixed_sizes(random), span=1)
    expected = [
        (a[0], b[0])
        for a in rows
        for b in rows
        if a[2] == b[2] and a[3] < b[3] and brute_force.are_similar(a[4], b[4])
    ]
    assert (
        sorted(
            row[:2] for row in find_similar_pairs(items_df, ["block"], "side").collect()
        )
        == expected
    )


def test_similarity_threshold_and_time_window_are_inclusive(spark):
    timed_word_sets = [
        (0, "abcd"),
        (TIME_WINDOW, "abce"),
        (2 * TIME_WINDOW + 1, "abcf"),
        (0, "abxy"),
    ]
    rows = [
        (item_id, time, 0, True, list(words))
        for item_id, (time, words) in enumerate(timed_word_sets)
    ]
    assert find_components(spark.createDataFrame(rows, ITEM_SCHEMA)) == set(
        map(frozenset, [{0, 1}, {2}, {3}])
    )


def test_clusters_many_near_duplicates_without_comparing_all_pairs(spark):
    near_duplicates_df = spark.range(50_000).selectExpr(
        "id",
        f"id % {3 * TIME_WINDOW} AS at",
        "split(concat('live from the big match minute ', id), ' ') AS words",
    )
    assert (
        cluster_similar_items(near_duplicates_df, TIME_WINDOW)
        .select("component")
        .distinct()
        .count()
        == 1
    )
