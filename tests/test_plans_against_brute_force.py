"""Compare plans that have no reference SQL query against brute-force Python implementations."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from feedtide.plans import audits, engagement, extract, news, streams, transform
from tests.support import awkward, brute_force
from tests.support.compare import assert_same_rows, run_named_query, read_table_rows


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def distinct(values):
    return len(set(values) - {None})


@pytest.fixture(scope="session")
def pages(dataset):
    return brute_force.parse_pages(dataset)


@pytest.fixture(scope="session")
def served_pages(pages):
    return [page for page in pages if page["http_status"] == 200]


@pytest.fixture(scope="session")
def traced_titles(pages):
    return [
        (
            page["capture_id"],
            position,
            fetched_at.date(),
            f"{fetched_at:%H:%M:%S}",
            page["site"],
            title,
        )
        for page in pages
        for fetched_at in [page["fetched_at"]]
        for position, title in enumerate(page["titles"], 1)
    ]


@pytest.fixture(scope="session")
def extracted(dataset, traced_titles):
    """Return (table name, date, time, source, value) for each row the extract job appends."""
    posts = [
        list(row.values())[:4]
        for row in run_named_query(dataset, "post_ingest").to_pylist()
    ]
    return [("post_observations", *row) for row in posts] + [
        ("scraped_titles", *row[2:]) for row in traced_titles
    ]


def test_selector_matches(spark, dataset, pages):
    expected = [
        (page["capture_id"], rule_pos, match_pos, page["site"], text)
        for page in pages
        for rule_pos, texts in enumerate(page["matches"], 1)
        for match_pos, text in enumerate(texts, 1)
    ]
    assert_same_rows(extract.selector_matches(spark, dataset), expected)


def test_page_titles(spark, dataset, traced_titles):
    assert_same_rows(extract.page_titles(spark, dataset), traced_titles)


def test_headline_ingest(spark, dataset, traced_titles):
    assert_same_rows(
        extract.headline_ingest(spark, dataset), [row[2:] for row in traced_titles]
    )


def test_stream_headline_ingest(spark, dataset, traced_titles):
    assert_same_rows(streams.stream_headline_ingest(spark, dataset), traced_titles)


def test_extract_run(spark, dataset, extracted):
    existing_rows = [
        (table, *list(row.values())[:4])
        for table in ("post_observations", "scraped_titles")
        for row in read_table_rows(dataset, table)
    ]
    existing, added = [
        group_by_key((row[:2], row[3]) for row in rows)
        for rows in (existing_rows, extracted)
    ]
    expected = [
        (*key, len(existing[key]), len(added[key]), len(combined), distinct(combined))
        for key in {*existing, *added}
        for combined in [existing[key] + added[key]]
    ]
    assert_same_rows(extract.extract_run(spark, dataset), expected)


def test_extract_restart(spark, dataset, extracted):
    values_by_hour = group_by_key(
        ((table, day, int(time[:2])), value) for table, day, time, _, value in extracted
    )
    expected = [
        (*key, len(values), distinct(values)) for key, values in values_by_hour.items()
    ]
    assert_same_rows(extract.extract_restart(spark, dataset), expected)


def test_trial_run(spark, dataset, traced_titles, tmp_path):
    community = min(
        run_named_query(dataset, "watched_names")["subreddit"].to_pylist(), default=None
    )
    rules = run_named_query(dataset, "site_rules").sort_by(
        [("list_id", "ascending"), ("site_pos", "ascending")]
    )
    titles = [row for row in traced_titles if row[4] == rules["site"][0].as_py()]
    captures = read_table_rows(dataset, "listing_captures")
    capture_ids = {
        row["capture_id"] for row in captures if row["requested_subreddit"] == community
    }
    posts = [
        row
        for row in run_named_query(dataset, "traced_posts").to_pylist()
        if row["capture_id"] in capture_ids
    ]
    trial_dir = awkward.write_dataset(tmp_path, post_observations=posts)

    def get_snapshot_hours(query_name):
        return [
            (row["snapshotted_on"], row["snapshotted_hour"])
            for row in run_named_query(trial_dir, query_name).to_pylist()
        ]

    hours_by_table = {
        "test_post_observations": [
            (row["apicall_date"], row["apicall_time"][:2]) for row in posts
        ],
        "test_scraped_titles": [(row[2], row[3][:2]) for row in titles],
        "test_post_snapshots": get_snapshot_hours("recent_facts"),
        "test_subreddit_metrics": get_snapshot_hours("metrics_of_new_store"),
    }
    expected = [
        (table, len(hours), distinct(hours)) for table, hours in hours_by_table.items()
    ]
    assert_same_rows(transform.trial_run(spark, dataset), expected)


def test_selector_health(spark, dataset, served_pages):
    counts_by_rule_day = group_by_key(
        ((page["site"], rule_pos, page["fetched_at"].date()), len(texts))
        for page in served_pages
        for rule_pos, texts in enumerate(page["matches"], 1)
    )
    expected, matched_rules = [], set()
    for key, match_counts in sorted(counts_by_rule_day.items()):
        is_broken = not any(match_counts) and key[:2] in matched_rules
        expected.append(
            (
                *key,
                len(match_counts),
                sum(map(bool, match_counts)),
                sum(match_counts),
                is_broken,
            )
        )
        if any(match_counts):
            matched_rules.add(key[:2])
    assert_same_rows(audits.selector_health(spark, dataset), expected)


@pytest.fixture(scope="session")
def suggestions(dataset, served_pages):
    known_titles = group_by_key(
        (row["site"], row["title"])
        for row in read_table_rows(dataset, "scraped_titles")
    )
    candidates = group_by_key(
        ((page["site"], element.tag, css_class), brute_force.cleaned(element.text))
        for page in served_pages
        if not any(page["matches"])
        for element in page["elements"]
        for css_class in element.classes
        if brute_force.cleaned(element.text)
    )
    scores_by_site = group_by_key(
        (
            site,
            (
                -distinct(set(texts).intersection(known_titles[site])),
                distinct(texts),
                tag,
                css_class,
            ),
        )
        for (site, tag, css_class), texts in candidates.items()
    )
    return [
        (site, position, tag, css_class, -negated_hits, text_count)
        for site, scores in scores_by_site.items()
        for position, (negated_hits, text_count, tag, css_class) in enumerate(
            sorted(scores)[:3], 1
        )
        if negated_hits
    ]


def test_selector_suggestions(spark, dataset, suggestions):
    assert_same_rows(audits.selector_suggestions(spark, dataset), suggestions)


def test_headline_recovery(spark, dataset, pages, suggestions):
    best_rules = {
        row[0]: (row[2], {"class": row[3]}) for row in suggestions if row[1] == 1
    }
    expected = [
        (
            page["fetched_at"].date(),
            f"{page['fetched_at']:%H:%M:%S}",
            page["site"],
            title,
        )
        for page in pages
        if page["site"] in best_rules
        for matched_texts in [
            [e.text for e in page["elements"] if e.matches(best_rules[page["site"]])]
        ]
        for title in set(map(brute_force.cleaned, matched_texts)) - set(page["titles"])
    ]
    assert_same_rows(extract.headline_recovery(spark, dataset), expected)


def test_story_groups(spark, dataset):
    titles = run_named_query(dataset, "timed_titles").to_pylist()
    rows_by_wording = group_by_key(
        (row["wording"], row) for row in titles if distinct(row["words"]) >= 4
    )
    first_seen_by_wording = {
        wording: min(row["seen"] for row in rows)
        for wording, rows in rows_by_wording.items()
    }
    token_sets = {
        wording: frozenset(wording.split()) for wording in first_seen_by_wording
    }
    max_gap = timedelta(hours=48)
    edges = [
        (left, right)
        for left, right in combinations(first_seen_by_wording, 2)
        if abs(first_seen_by_wording[left] - first_seen_by_wording[right]) <= max_gap
        and brute_force.are_similar(token_sets[left], token_sets[right])
    ]
    expected = []
    for story in brute_force.groups(first_seen_by_wording, edges):
        rows = [row for wording in story for row in rows_by_wording[wording]]
        first_seen, first_wording = min((row["seen"], row["wording"]) for row in rows)
        site_count = distinct(row["site"] for row in rows)
        last_seen = max(row["seen"] for row in rows)
        expected.append((first_wording, len(story), site_count, first_seen, last_seen))
    assert_same_rows(news.story_groups(spark, dataset), expected)


def test_site_influence_rank(spark, dataset):
    sites = sorted({row["site"] for row in read_table_rows(dataset, "scraped_titles")})
    syndicated_rows = run_named_query(dataset, "headline_syndication").to_pylist()
    weights = Counter(
        (row["site"], row["first_site"])
        for row in syndicated_rows
        if row["lag_seconds"]
    )
    expected = [
        (
            site,
            sum(weights[s, site] for s in sites),
            sum(weights[site, s] for s in sites),
            score,
        )
        for site, score in brute_force.compute_page_rank(sites, weights).items()
    ]
    assert_same_rows(news.site_influence_rank(spark, dataset), expected)


def test_approx_distinct_posts(spark, dataset):
    daily_post_ids = group_by_key(
        ((row["subreddit"], row["apicall_date"]), row["name"])
        for row in read_table_rows(dataset, "post_observations")
        if row["name"] is not None
    )
    estimates = engagement.approx_distinct_posts(spark, dataset).collect()
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*key, len(post_ids)) for key, post_ids in daily_post_ids.items()],
    )
    for community, day, _, posts_day, posts_7d in estimates:
        post_ids_7d = [
            post_id
            for days_ago in range(7)
            for post_id in daily_post_ids.get(
                (community, day - timedelta(days_ago)), []
            )
        ]
        assert posts_day == pytest.approx(
            distinct(daily_post_ids[community, day]), rel=0.04
        )
        assert posts_7d == pytest.approx(distinct(post_ids_7d), rel=0.04)


def test_approx_gain_quantiles(spark, dataset):
    gains = group_by_key(
        (group, row["upvotes"])
        for row in run_named_query(dataset, "one_hour_pairs")
        .sort_by("upvotes")
        .to_pylist()
        for group in ((False, row["subreddit"]), (True, None))
        if row["upvotes"] is not None
    )
    estimates = engagement.approx_gain_quantiles(spark, dataset).collect()
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*key, len(group_gains)) for key, group_gains in gains.items()],
    )
    for is_total, community, count, *quantiles in estimates:
        values = gains[is_total, community]
        rank_tolerance = 0.001 * count + 1
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= probability * count
                <= max_rank + rank_tolerance
            )
