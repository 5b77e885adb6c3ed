"""Extract titles from stored front pages using each site's selector rules.

A site list is a JSON array of ``{"name", "link", "rules"}``. A rule is ``[tag, attributes]``, with
the number 0 as a wildcard: ``["h2", 0]``, ``[0, {"class": "lede"}]``, ``["a", {"rel": "story"}]``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    flatten,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    map_from_entries,
    posexplode,
    reverse,
    row_number,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType

from feedtide.functions import clock, markup, strict_json
from feedtide.functions.text import clean_title
from feedtide.operators.relational import with_expensive_column
from feedtide.schemas import TEXT, TITLE_SCHEMA, build_schema
from feedtide.session import limit_arrow_batches

# A Python worker holds several copies of each batch. A page above this limit is still sent whole.
BATCH_BYTES = 4 * 2**20

_SITE_ENTRY_SCHEMA = build_schema(name=TEXT, link=TEXT, rules=ArrayType(TEXT))

# A valid rule is a JSON array of a string or 0, followed by a flat object or 0.
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FLAT_OBJECT_PATTERN = rf'\{{(?:{_JSON_STRING_PATTERN}|[^"{{}}\[]++)*+}}'
_VALID_RULE_PATTERN = (
    rf"\A\[\s*(?:0|{_JSON_STRING_PATTERN})\s*,\s*(?:0|{_FLAT_OBJECT_PATTERN})\s*]\z"
)
_ANY_TAG_PATTERN = r"\A\[\s*0"


def parse_site_entries(site_lists: DataFrame) -> DataFrame:
    """Return each named entry of a valid list, with its 1-based position and unparsed rules."""
    parse_result = strict_json.try_parse(col("sites_json"), ArrayType(TEXT))
    documents = with_expensive_column(site_lists, "outcome", parse_result)
    raw_entries = documents.select(
        "list_id", posexplode(strict_json.parsed_value(col("outcome")))
    )
    entries = with_expensive_column(
        raw_entries, "entry", from_json("col", _SITE_ENTRY_SCHEMA)
    )
    return entries.filter(col("entry.name").isNotNull()).select(
        "list_id",
        (col("pos") + 1).alias("site_pos"),
        col("entry.name").alias("site"),
        "entry.link",
        "entry.rules",
    )


def filter_listed_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Keep the pages of sites that have selector rules."""
    return pages.join(rules, "site", "left_semi")


def parse_selector_rules(site_lists: DataFrame) -> DataFrame:
    """Return one row per valid rule, with ``rule_pos`` numbered across all entries for its site.

    A null ``tag`` or ``attributes`` is a wildcard. Duplicate attributes keep their last value.
    `find_malformed_rules` returns the excluded rules.
    """
    site_window = Window.partitionBy("site").orderBy("list_id", "site_pos", "pos")
    parts = from_json("rule", ArrayType(TEXT))
    attributes = from_json(get(parts, 1), MapType(TEXT, TEXT))
    rules = _explode_raw_rules(site_lists).filter(
        col("rule").rlike(_VALID_RULE_PATTERN)
    )
    rules = with_expensive_column(rules, "named", reverse(map_entries(attributes)))
    deduplicated = F.filter(
        "named", lambda entry, i: array_position("named.key", entry["key"]) == i + 1
    )
    return rules.select(
        "site",
        row_number().over(site_window).alias("rule_pos"),
        when(~col("rule").rlike(_ANY_TAG_PATTERN), get(parts, 0)).alias("tag"),
        map_from_entries(reverse(deduplicated)).alias("attributes"),
        "list_id",
        "site_pos",
        "link",
    )


def find_malformed_rules(site_lists: DataFrame) -> DataFrame:
    """Return the raw JSON of each malformed ``rule``. These rules select nothing."""
    is_malformed = ~coalesce("rule", lit("")).rlike(_VALID_RULE_PATTERN)
    return (
        _explode_raw_rules(site_lists)
        .filter(is_malformed)
        .select("list_id", "site_pos", "site", "rule")
    )


def _explode_raw_rules(site_lists: DataFrame) -> DataFrame:
    return parse_site_entries(site_lists).select(
        "*", posexplode("rules").alias("pos", "rule")
    )


def flatten_rules(rules: DataFrame) -> DataFrame:
    """Explode rules into one row per attribute, or one row with nulls if a rule has none."""
    attribute = explode_outer("attributes").alias("attr_name", "attr_value")
    return rules.select(
        "site", "rule_pos", attribute, "tag", "list_id", "site_pos", "link"
    )


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``matches`` to the pages of listed sites: the texts each rule selects, in rule order.

    Each page is joined to all its site's rules in one row, so it is parsed once. While the rules
    are below Spark's broadcast threshold, they are broadcast and the pages are not shuffled.
    The session's Arrow batch size is lowered to `BATCH_BYTES` to bound the parser's memory use.
    """
    return _with_matches(_with_rules(pages, rules), col("rules")).drop("rules")


def extract_unmatched_elements(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``site`` and elements with a class for listed sites' pages that no rule matches.

    `markup.extract_elements_with_class` checks the rules and extracts the elements in one Python
    step, because each step needs its own worker per task.
    """
    elements = markup.extract_elements_with_class(col("html"), unless=to_json("rules"))
    return _with_rules(pages, rules).select("site", inline(elements))


def _with_rules(
    pages: DataFrame, rules: DataFrame, output_col: str = "rules"
) -> DataFrame:
    """Join each page to its site's ordered rules and limit the Arrow batch size for parsing."""
    limit_arrow_batches(pages.sparkSession, BATCH_BYTES)
    rule = struct("rule_pos", "tag", "attributes")
    sorted_rules = array_sort(
        collect_list(rule), lambda a, b: a["rule_pos"] - b["rule_pos"]
    )
    rules_by_site = rules.groupBy("site").agg(sorted_rules.alias(output_col))
    return pages.filter(col("html").isNotNull()).join(rules_by_site, "site")


def _with_matches(pages: DataFrame, rules: Column) -> DataFrame:
    matches = markup.extract_texts_by_rule(col("html"), to_json(rules))
    return with_expensive_column(pages, "matches", matches)


def extract_element_texts(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per page, rule and selected element, with the element's raw text."""
    rule_matches = apply_rules(pages, rules).select(
        "capture_id", "site", posexplode("matches").alias("rule", "texts")
    )
    return rule_matches.select(
        "*", posexplode("texts").alias("match", "element_text")
    ).select(
        "capture_id",
        (col("rule") + 1).alias("rule_pos"),
        (col("match") + 1).alias("match_pos"),
        "site",
        "element_text",
    )


def extract_page_titles(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each page's distinct cleaned titles, numbered by rule order, then document order."""
    return _explode_titles(
        apply_rules(pages, rules), _clean_distinct_titles(col("matches"))
    )


def extract_recovered_titles(
    pages: DataFrame, old_rules: DataFrame, new_rules: DataFrame
) -> DataFrame:
    """Return the titles that ``new_rules`` find and ``old_rules`` miss on the same page.

    A page is parsed once for both sets of rules, so a task needs only one Python worker.
    """
    pages_with_rules = _with_rules(
        _with_rules(pages, new_rules, "new_rules"), old_rules, "old_rules"
    )
    parsed = _with_matches(pages_with_rules, concat("new_rules", "old_rules"))
    new_matches = F.slice("matches", 1, size("new_rules"))
    old_matches = F.slice("matches", size("new_rules") + 1, size("old_rules"))
    return _explode_titles(
        parsed,
        array_except(
            _clean_distinct_titles(new_matches), _clean_distinct_titles(old_matches)
        ),
    )


def _clean_distinct_titles(matches: Column) -> Column:
    return array_distinct(transform(flatten(matches), clean_title))


def _explode_titles(pages: DataFrame, titles: Column) -> DataFrame:
    timestamped = pages.withColumns(
        {
            "scrape_date": col("fetched_at").cast("date"),
            "scrape_time": clock.time_text(col("fetched_at")),
        }
    )
    exploded = timestamped.select("*", posexplode(titles).alias("index", "title"))
    return exploded.select(
        "capture_id", (col("index") + 1).alias("title_pos"), *TITLE_SCHEMA.names
    )
