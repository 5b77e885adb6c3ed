"""Tests that parser memory scales with page size, not batch size. All pages are synthetic."""

import tracemalloc

import pyarrow as pa

from feedtide.functions import markup
from feedtide.operators.pages import extract_recovered_titles, parse_selector_rules
from feedtide.reports.selectors import suggest_rules
from feedtide.schemas import PAGE_CAPTURE_SCHEMA, SITE_LIST_SCHEMA, TITLE_SCHEMA
from tests.support.faults import get_executed_plan
from tests.support.rows import (
    make_scraped_titles,
    make_df,
    make_page_capture,
    site_list,
)

MAX_BYTES = 2**19


def parse_with_peak_memory(
    parse, pages: list[str], rules_json: str
) -> tuple[list, int]:
    """Parse one batch and return the result and the peak Python memory usage in bytes."""
    columns = pa.array(pages, pa.binary()), pa.array(
        [rules_json] * len(pages), pa.string()
    )
    tracemalloc.start()
    try:
        result = parse(*columns)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    return result.to_pylist(), peak_bytes


def test_pages_and_links_are_released_after_parsing():
    def make_page_with_links(page_id: int) -> str:
        links = "".join(
            f'<a href="/{page_id}/{link_id:0100}"></a>' for link_id in range(100)
        )
        return f"{links}<h2>{page_id}</h2>"

    texts, peak_bytes = parse_with_peak_memory(
        markup._select_batch,
        list(map(make_page_with_links, range(200))),
        '[{"tag": "h2"}]',
    )
    assert texts == [[[str(page_id)]] for page_id in range(200)]
    assert peak_bytes < MAX_BYTES


def test_selected_texts_do_not_accumulate_in_python_memory():
    stories = [f"{i} {'x' * 10_000}" for i in range(200)]
    pages = [f"<p><p>{story}" for story in stories]
    texts, peak_bytes = parse_with_peak_memory(
        markup._select_batch, pages, '[{"tag": "p"}, {"tag": "h2"}]'
    )
    assert texts == [[[story, story], []] for story in stories]
    assert peak_bytes < MAX_BYTES


def test_large_page_is_parsed_without_materializing_all_tags():
    texts, peak_bytes = parse_with_peak_memory(
        markup._select_batch, ["<i>a</i>" * 10_000 + "<p>end"], '[{"tag": "p"}]'
    )
    assert texts == [[["end"]]]
    assert peak_bytes < MAX_BYTES


def test_empty_batch_returns_empty_result():
    assert parse_with_peak_memory(markup._select_batch, [], "[]")[0] == []


def make_tag_rules(spark, *tags: str):
    return parse_selector_rules(
        make_df(spark, SITE_LIST_SCHEMA, [site_list(s=[[tag, 0] for tag in tags])])
    )


def test_title_recovery_uses_one_python_worker_per_task(spark):
    html = b"<h1>a</h1><h2> b </h2><p>b</p><p>c</p><i>a</i><i>d</i><b>c</b>"
    captures_df = make_df(
        spark,
        PAGE_CAPTURE_SCHEMA,
        [
            make_page_capture(1, html),
            make_page_capture(2, b"<h1>c</h1>"),
            make_page_capture(3, None),
        ],
    )
    recovered_df = extract_recovered_titles(
        captures_df,
        make_tag_rules(spark, "h1", "h2"),
        make_tag_rules(spark, "i", "p", "b"),
    )
    actual = [
        (row.capture_id, row.title_pos, row.title) for row in recovered_df.collect()
    ]
    assert actual == [(1, 1, "d"), (1, 2, "c")]
    assert get_executed_plan(recovered_df).count("ArrowEvalPython") == 1


def test_rule_suggestions_use_one_python_worker_per_task(spark):
    redesigned_html = b"<p class=lede>known</p>"
    matching_html = b"<h2></h2><p class=aside>known</p>"
    captures_df = make_df(
        spark,
        PAGE_CAPTURE_SCHEMA,
        [
            make_page_capture(1, redesigned_html),
            make_page_capture(2, matching_html),
            make_page_capture(3, None),
        ],
    )
    known_titles_df = make_df(
        spark, TITLE_SCHEMA, make_scraped_titles("03-01", "known")
    )
    suggestions_df = suggest_rules(
        captures_df, make_tag_rules(spark, "h1", "h2"), known_titles_df
    )
    assert list(map(tuple, suggestions_df.collect())) == [("s", 1, "p", "lede", 1, 1)]
    assert get_executed_plan(suggestions_df).count("ArrowEvalPython") == 1
