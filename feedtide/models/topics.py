"""Topic modelling of headlines, and daily topic distributions per site.

Uses spherical k-means (Dhillon and Modha, "Concept decompositions for large sparse text data",
2001). Each headline is a unit vector of terms weighted by inverse document frequency (IDF). Feature
hashing bounds the model size without dropping any terms. Every iteration processes all headlines
and sums integers, so the result does not depend on partitioning.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from feedtide.models import kernels
from feedtide.operators.relational import with_expensive_column
from feedtide.runtime import materialize

NUM_TOPICS = 8
TERMS_PER_LABEL = 6
NUM_BUCKETS = 2**18

# Stop training once an iteration improves total cosine similarity by less than this fraction.
_MIN_IMPROVEMENT = 0.002

# A term is a run of letters and numbers, or one character of a script written without spaces.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
_TERM = rf"[{_UNSPACED_SCRIPTS}]|[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]+"


@dataclass(frozen=True)
class TopicModel:
    """The sorted ``buckets`` in use, their IDF (``rarity``), and a unit centroid per topic."""

    buckets: np.ndarray
    rarity: np.ndarray
    centres: np.ndarray

    def topic_of(self, terms: Column | str) -> Column:
        """Return the nearest topic for an array of terms, or null if the array is empty."""
        if not len(self.buckets):
            return lit(None).cast("int")
        find_nearest = partial(
            kernels.nearest_topics, self.buckets, self.rarity, self.centres
        )

        def assign_topics(headlines: pa.Array) -> pa.Array:
            return pa.array(find_nearest(headlines)[0], pa.int32())

        return when(
            size(terms) > 0, arrow_udf(assign_topics, "int")(_hash_terms(terms))
        )


def extract_terms(title: Column | str) -> Column:
    """Return the distinct terms of a title, lower-cased and sorted."""
    return sort_array(array_distinct(regexp_extract_all(lower(title), lit(_TERM), 0)))


def _hash_terms(terms: Column | str) -> Column:
    return array_distinct(
        transform(terms, lambda term: pmod(F.hash(term), lit(NUM_BUCKETS)))
    )


def documents(titles: DataFrame) -> DataFrame:
    """Build the training corpus, with one row per distinct set of ``terms``.

    Deduplication stops long-running or syndicated headlines from biasing the topics.
    """
    tokenised = with_expensive_column(
        titles.select("title").distinct(), "terms", extract_terms("title")
    )
    corpus = tokenised.filter(size("terms") > 0).select("terms").distinct()
    return materialize(corpus.withColumn("buckets", _hash_terms("terms")), "corpus")


def train(corpus: DataFrame, topics: int = NUM_TOPICS, seed: int = 0) -> TopicModel:
    """Fit topic centroids to a corpus from `documents`, iterating until convergence."""
    bucket_counts = (
        corpus.select(explode("buckets").alias("bucket")).groupBy("bucket").count()
    )
    buckets, doc_freqs = (
        column.to_numpy()
        for column in bucket_counts.toArrow().sort_by("bucket").columns
    )
    idf = np.log((corpus.count() + 1) / doc_freqs)
    centres = np.random.default_rng(seed).normal(size=(topics, len(buckets)))
    objective = 0.0
    while len(buckets):
        kernel = partial(kernels.topic_sums, buckets, idf, centres)
        partial_sums = corpus.select("buckets").mapInArrow(
            kernel, "cell long, value long"
        )
        sums = kernels.total(partial_sums, centres.shape)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = sums / np.maximum(norms, 1)
        previous_objective = objective
        objective = norms.sum()
        if objective < previous_objective * (1 + _MIN_IMPROVEMENT):
            break
    return TopicModel(buckets, idf, centres)


def topic_labels(corpus: DataFrame, model: TopicModel) -> DataFrame:
    """Label each ``topic`` with its most over-represented terms, as ``top_terms``."""
    assigned = corpus.select("terms", model.topic_of("terms").alias("topic"))
    term_counts = (
        assigned.withColumn("term", explode("terms")).groupBy("term", "topic").count()
    )
    term_counts = materialize(term_counts, "terms")
    topic_totals = dict(term_counts.groupBy("topic").sum("count").collect())
    total = max(sum(topic_totals.values()), 1)
    shares = [topic_totals.get(topic, 0) / total for topic in range(len(model.centres))]
    expected_count = F.sum("count").over(Window.partitionBy("term")) * get(
        lit(shares), "topic"
    )
    term_score = col("count") * log(col("count") / expected_count)
    rank = row_number().over(
        Window.partitionBy("topic").orderBy(desc("telling"), "term")
    )
    ranked = term_counts.withColumn("telling", term_score).withColumn("place", rank)
    sorted_terms = sort_array(collect_list(struct("place", "term")))["term"]
    top_terms = ranked.filter(col("place") <= TERMS_PER_LABEL)
    return top_terms.groupBy("topic").agg(
        array_join(sorted_terms, " ").alias("top_terms")
    )


def daily_topic_shares(
    titles: DataFrame, corpus: DataFrame, model: TopicModel
) -> DataFrame:
    """Count ``headlines`` per site, day and topic, with their ``share`` of the site's daily total.

    Each distinct non-empty title counts once. Titles with no letters or numbers get a null topic.
    """
    headlines = titles.filter(col("title") != "")
    headlines = headlines.select(
        "site", col("scrape_date").alias("day"), "title"
    ).distinct()
    assigned = with_expensive_column(headlines, "terms", extract_terms("title"))
    assigned = assigned.withColumn("topic", model.topic_of("terms"))
    counts = assigned.groupBy("site", "day", "topic").agg(count("*").alias("headlines"))
    share = col("headlines") / F.sum("headlines").over(
        Window.partitionBy("site", "day")
    )
    labelled = counts.join(broadcast(topic_labels(corpus, model)), "topic", "left")
    return labelled.select(
        "site", "day", "topic", "top_terms", "headlines", share.alias("share")
    )
