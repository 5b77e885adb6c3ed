"""Reports on headline syndication, story clusters and trending terms across sites."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    split,
    struct,
    unix_date,
)

from feedtide.functions import clock, text
from feedtide.operators.graph import page_rank
from feedtide.operators.relational import disable_broadcast
from feedtide.operators.similarity import cluster_similar_items
from feedtide.operators.titles import compute_wording_spans
from feedtide.runtime import materialize

STORY_WINDOW_HOURS = 48

TREND_DAYS = 7
TREND_MIN_HEADLINES = 3


def compute_syndication(titles: DataFrame) -> DataFrame:
    """Return the first publisher and each site's lag for wordings published on multiple sites."""
    spans = compute_wording_spans(titles).select("wording", "site", "first_second")
    syndicated = (
        spans.groupBy("wording")
        .agg(
            count("*").cast("int").alias("sites"),
            F.min(struct("first_second", "site")).alias("leader"),
        )
        .filter(col("sites") > 1)
    )
    return spans.join(disable_broadcast(syndicated), "wording").select(
        "wording",
        "site",
        clock.from_epoch_seconds("first_second").alias("first_seen"),
        "sites",
        col("leader.site").alias("first_site"),
        (col("first_second") - col("leader.first_second")).alias("lag_seconds"),
    )


def compute_site_influence(titles: DataFrame) -> DataFrame:
    """Compute site PageRank, with edges from a wording's later publishers to its first publisher."""
    edges = (
        compute_syndication(titles)
        .filter(col("lag_seconds") > 0)
        .groupBy(col("site").alias("source"), col("first_site").alias("target"))
        .agg(count("*").alias("weight"))
    )
    edges = materialize(edges, "follows")
    scores = page_rank(titles.select(col("site").alias("node")).distinct(), edges)
    for node_col, total_col in (("target", "weight_in"), ("source", "weight_out")):
        weights = edges.groupBy(col(node_col).alias("node")).agg(
            F.sum("weight").alias(total_col)
        )
        scores = scores.join(weights, "node", "left").fillna(0, [total_col])
    return scores.select(col("node").alias("site"), "weight_in", "weight_out", "score")


def cluster_stories(titles: DataFrame) -> DataFrame:
    """Return one row per story: a connected component of similar wordings first seen close in time."""
    spans = materialize(compute_wording_spans(titles), "wording-spans")
    wordings = (
        spans.groupBy("wording")
        .agg(F.min("first_second").alias("at"))
        .withColumn("words", array_distinct(split("wording", " ")))
        .filter(size("words") >= text.MIN_WORDS)
    )
    wordings = materialize(
        wordings.withColumn("id", monotonically_increasing_id()), "wordings"
    )
    clusters = cluster_similar_items(
        wordings, reach=STORY_WINDOW_HOURS * clock.HOUR_SECONDS
    )
    by_story = spans.join(disable_broadcast(clusters), "wording").groupBy("component")
    return by_story.agg(
        F.min(struct("first_second", "wording"))["wording"].alias("lead_wording"),
        count_distinct("id").alias("wordings"),
        count_distinct("site").alias("sites"),
        clock.from_epoch_seconds(F.min("first_second")).alias("first_seen"),
        clock.from_epoch_seconds(F.max("last_second")).alias("last_seen"),
    ).drop("component")


def find_trending_terms(titles: DataFrame, top_n: int = 20) -> DataFrame:
    """Find each day's terms with the largest rise in new headlines relative to the prior week.

    ``lift`` divides by the prior daily mean plus one. With this smoothing, an unseen term needs
    several headlines to outrank a common term whose count has doubled.
    """
    first_seen = titles.groupBy("site", "title").agg(F.min("scrape_date").alias("day"))
    terms = first_seen.select(
        "day", explode(array_distinct(text.words("title"))).alias("term")
    )
    term_window = Window.partitionBy("term").orderBy(unix_date("day"))
    prior_week = term_window.rangeBetween(-TREND_DAYS, -1)
    lift = TREND_DAYS * col("headlines") / (col("prior_headlines") + TREND_DAYS)
    rank_window = Window.partitionBy("day").orderBy(
        desc("lift"), desc("headlines"), "term"
    )
    return (
        terms.groupBy("day", "term")
        .agg(count("*").alias("headlines"))
        .withColumn(
            "prior_headlines", coalesce(F.sum("headlines").over(prior_week), lit(0))
        )
        .filter(col("headlines") >= TREND_MIN_HEADLINES)
        .withColumn("lift", lift)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select("day", "position", "term", "headlines", "prior_headlines", "lift")
    )
