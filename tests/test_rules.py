"""Tests for selector rules. All rules and pages, including malformed ones, are synthetic."""

import pytest

from feedtide.jobs.extract import StrictLoadError, ingest_headlines, recover_headlines
from feedtide.operators import pages
from feedtide.schemas import PAGE_CAPTURE_SCHEMA, SITE_LIST_SCHEMA
from feedtide.sources.store import TITLES
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.faults import stopping_before_commit
from tests.support.rows import make_df, make_page_capture, site_list

HTML = b'<p>Menu</p><h2>Rain</h2><h2 class="a">Snow</h2><b class="a">Hail</b><b class="a"></b>'


def make_site_list_df(spark, rules_json):
    sites_json = f'[{{"name": "s", "rules": {rules_json}}}]'
    return make_df(spark, SITE_LIST_SCHEMA, [{"list_id": 1, "sites_json": sites_json}])


def titles(df):
    return [title for (title,) in to_sorted_tuples(df.select("title"))]


def test_only_numeric_zero_is_wildcard(spark):
    rules_json = r'[["0", 0], [0, {"id": "x", "rel": "}[\"", "id": "0"}], [0, 0]]'
    rules_df = pages.parse_selector_rules(make_site_list_df(spark, rules_json)).select(
        "tag", "attributes"
    )
    assert rules_df.collect() == [
        ("0", None),
        (None, {"rel": '}["', "id": "0"}),
        (None, None),
    ]


def test_malformed_rules_select_nothing_and_are_reported(spark, store):
    malformed_rules = [
        '"h2"',
        "0",
        "null",
        '[["h1","h2"],0]',
        '["h2"]',
        '["h2","0"]',
        '[0,{"a":[]}]',
    ]
    site_lists_df = make_site_list_df(
        spark, f'[{",".join(malformed_rules)}, ["h2", {{"class":"a","class":"a"}}]]'
    )
    captures_df = make_df(spark, PAGE_CAPTURE_SCHEMA, [make_page_capture(1, HTML)])
    assert titles(
        pages.extract_page_titles(
            captures_df, pages.parse_selector_rules(site_lists_df)
        )
    ) == ["Snow"]
    assert pages.find_malformed_rules(site_lists_df).count() == len(malformed_rules)
    with pytest.raises(StrictLoadError, match="malformed rule"):
        ingest_headlines(store, captures_df, site_lists_df, strict=True)


def test_recovery_backfills_missed_titles_exactly_once(spark, store):
    captures_df = make_df(
        spark,
        PAGE_CAPTURE_SCHEMA,
        [
            make_page_capture(1, HTML),
            make_page_capture(2, HTML),
            make_page_capture(3, HTML, site="t"),
        ],
    )
    old_sites_df = make_df(
        spark, SITE_LIST_SCHEMA, [site_list(s=[["h2", 0]], t=[["h2", 0]])]
    )
    new_sites_df = make_df(
        spark, SITE_LIST_SCHEMA, [site_list(2, s=[[0, {"class": "a"}]])]
    )
    ingest_headlines(store, captures_df, old_sites_df)

    def recover():
        return recover_headlines(
            store, captures_df, old_sites_df, pages.parse_selector_rules(new_sites_df)
        ).read()

    with stopping_before_commit(TITLES.name):
        recover()
    assert titles(recover()) == ["", "", "Hail", "Hail"]
    assert titles(recover()) == []
    expected_df = pages.extract_page_titles(
        captures_df, pages.parse_selector_rules(old_sites_df.union(new_sites_df))
    )
    assert_same_rows(
        store.table(TITLES).read(), expected_df.select(*TITLES.schema.names)
    )
