"""Reports on changes to each site's front page between fetches."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_distinct,
    create_map,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from feedtide.functions import clock, text
from feedtide.operators.graph import find_roots
from feedtide.operators.relational import disable_broadcast, with_expensive_column
from feedtide.operators.similarity import find_similar_pairs
from feedtide.operators.titles import (
    get_distinct_fetches,
    get_distinct_sightings,
    sessionize_titles,
)
from feedtide.operators.turnover import compute_turnover
from feedtide.runtime import materialize

BOILERPLATE_MIN_SHARE = Fraction(4, 5)
BOILERPLATE_MIN_DAYS = 3


def compute_headline_sessions(titles: DataFrame) -> DataFrame:
    """Return each title's sessions on the page, starting a new ``spell`` whenever it reappears."""
    return sessionize_titles(titles).select(
        "site",
        "title",
        "spell",
        clock.from_epoch_seconds("first_second").alias("first_seen"),
        clock.from_epoch_seconds("last_second").alias("last_seen"),
        "fetches",
        col("gone_second").isNull().alias("still_up"),
    )


def compute_title_churn(titles: DataFrame) -> DataFrame:
    """Count the non-empty titles kept, added, removed and first seen in each fetch.

    A fetch containing only the empty title must still appear. Every fetch is therefore padded with
    an empty title as a sentinel, which is always kept and is subtracted from that count.
    """
    padded = titles.withColumn("title", explode(array("title", lit(""))))
    return compute_turnover(
        get_distinct_sightings(padded), "site", "title", "second"
    ).select(
        "site",
        clock.from_epoch_seconds("second").alias("scraped_at"),
        col("gap").alias("gap_seconds"),
        (col("stayed") - 1).alias("kept"),
        (col("entered") + col("returned")).alias("added"),
        col("departed").alias("removed"),
        col("entered").alias("first_time"),
    )


def find_boilerplate_titles(titles: DataFrame) -> DataFrame:
    """Find titles present in nearly all of a site's fetches, which are labels, not headlines."""
    day = floor(col("second") / clock.DAY_SECONDS)
    candidates = (
        get_distinct_sightings(titles)
        .groupBy("site", "title")
        .agg(
            F.count("*").alias("fetches"), count_distinct(day).cast("int").alias("days")
        )
        .filter(col("days") >= BOILERPLATE_MIN_DAYS)
    )
    site_totals = (
        get_distinct_fetches(titles)
        .groupBy("site")
        .agg(F.count("*").alias("site_fetches"))
    )
    count = col("fetches")
    total = col("site_fetches")
    return (
        candidates.join(site_totals, "site")
        .filter(
            count * BOILERPLATE_MIN_SHARE.denominator
            >= total * BOILERPLATE_MIN_SHARE.numerator
        )
        .select(
            "site",
            "title",
            "fetches",
            "site_fetches",
            "days",
            (count / total).alias("share"),
        )
    )


def find_rewrites(titles: DataFrame) -> DataFrame:
    """Find titles removed from a page in the same fetch that added a similar title."""
    pairs = _find_replacement_pairs(sessionize_titles(titles)).withColumn(
        "scraped_at", clock.from_epoch_seconds("second")
    )
    return pairs.select("site", "scraped_at", "old_title", "new_title", "similarity")


def build_rewrite_chains(titles: DataFrame) -> DataFrame:
    """Return each rewritten title's most similar predecessor, original title and edit count.

    Only a title's first appearance counts as an edit, so a parent is always older than its child
    and the graph is acyclic.
    """
    best_match = F.min(struct(-col("similarity"), "old_title"))["old_title"]
    edits = _find_replacement_pairs(sessionize_titles(titles), first_arrivals_only=True)
    parents = edits.groupBy("site", "new_title").agg(best_match.alias("old_title"))
    forest = parents.select(
        struct("site", col("new_title").alias("title")).alias("node"),
        struct("site", col("old_title").alias("title")).alias("parent"),
    )
    return find_roots(forest).select(
        "node.site",
        "node.title",
        col("parent.title").alias("parent_title"),
        col("root.title").alias("original_title"),
        col("depth").alias("edits"),
    )


def _find_replacement_pairs(
    sessions: DataFrame, first_arrivals_only: bool = False
) -> DataFrame:
    """Pair similar titles where one's session ends at the same ``second`` the other's starts."""
    session_start = col("first_second")
    if first_arrivals_only:
        session_start = when(col("spell") == 1, session_start)
    boundaries = create_map(lit(False), col("gone_second"), lit(True), session_start)
    changes = (
        with_expensive_column(sessions, "words", array_distinct(text.words("title")))
        .filter(size("words") >= text.MIN_WORDS)
        .select(
            "site", "title", "words", explode(boundaries).alias("arrives", "second")
        )
        .filter(col("second").isNotNull())
        .withColumn("id", monotonically_increasing_id())
    )
    changes = materialize(changes, "title-changes")
    old_titles = changes.select("id", "site", "second", col("title").alias("old_title"))
    new_titles = changes.select(
        col("id").alias("other_id"), col("title").alias("new_title")
    )
    pairs = find_similar_pairs(changes, block=["site", "second"], side="arrives")
    return pairs.join(disable_broadcast(old_titles), "id").join(
        disable_broadcast(new_titles), "other_id"
    )
