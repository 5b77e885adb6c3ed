"""Detect selector rules broken by a site redesign and suggest replacements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    posexplode,
    row_number,
    sha2,
    size,
    transform,
    unhex,
)

from feedtide.operators.pages import apply_rules, extract_unmatched_elements
from feedtide.operators.relational import disable_broadcast
from feedtide.schemas import HTTP_OK


def _filter_successful_pages(pages: DataFrame) -> DataFrame:
    """Keep HTTP 200 pages. Error pages also match no rules, but do not indicate a redesign."""
    return pages.filter(col("http_status") == HTTP_OK)


def compute_rule_health(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Count matches per rule and day. A rule is ``broken`` if it once matched but now does not."""
    match_counts = transform("matches", lambda texts: size(texts))
    page_matches = apply_rules(_filter_successful_pages(pages), rules).select(
        "site",
        col("fetched_at").cast("date").alias("day"),
        posexplode(match_counts).alias("rule", "found"),
    )
    daily_stats = page_matches.groupBy(
        "site", (col("rule") + 1).alias("rule_pos"), "day"
    ).agg(
        count("*").alias("pages"),
        count_if(col("found") > 0).alias("pages_matched"),
        F.sum("found").alias("matches"),
    )
    running_max = F.max("matches").over(
        Window.partitionBy("site", "rule_pos").orderBy("day")
    )
    return daily_stats.withColumn("broken", (col("matches") == 0) & (running_max > 0))


def suggest_rules(
    pages: DataFrame, rules: DataFrame, titles: DataFrame, max_per_site: int = 3
) -> DataFrame:
    """Suggest tags and classes that contain a site's known titles on pages that no rule matches.

    Candidates are ranked by most known titles, then by fewest other texts.
    """
    element_texts = (
        extract_unmatched_elements(_filter_successful_pages(pages), rules)
        .select("site", "tag", explode("class_tokens").alias("class_token"), "digest")
        .distinct()
    )
    known_titles = titles.select("site", "title").distinct()
    known_titles = known_titles.select("site", unhex(sha2("title", 256)), lit(True))
    known_titles = known_titles.toDF("site", "digest", "known")
    rank_window = Window.partitionBy("site").orderBy(
        desc("known_titles"), "texts", "tag", "class_token"
    )
    return (
        element_texts.join(disable_broadcast(known_titles), ["site", "digest"], "left")
        .groupBy("site", "tag", "class_token")
        .agg(count("known").alias("known_titles"), count("*").alias("texts"))
        .filter(col("known_titles") > 0)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= max_per_site)
        .select("site", "position", "tag", "class_token", "known_titles", "texts")
    )


def select_best_rules(suggestions: DataFrame) -> DataFrame:
    """Convert each site's top-ranked suggestion to a selector rule."""
    attributes = create_map(lit("class"), "class_token").alias("attributes")
    return suggestions.filter(col("position") == 1).select("site", "tag", attributes)
