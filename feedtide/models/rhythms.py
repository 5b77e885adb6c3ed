"""Cluster communities by their hourly posting activity.

Runs k-means over 24-hour profiles. Since k-means is sensitive to initialisation, many trials are
seeded and refined on all profiles, sharing the same passes over the data. The best trial is then
iterated until its centroids converge.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    floor,
    get,
    lit,
    max_by,
    min_by,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from feedtide.functions import clock
from feedtide.models import kernels
from feedtide.runtime import materialize

NUM_CLUSTERS = 4
MIN_POSTS = 24

_NUM_TRIALS = 64

# Stop a trial once an iteration reduces its sum of squared distances by less than this fraction.
_MIN_IMPROVEMENT = 0.005
_CONVERGENCE_TOLERANCE = 1e-4


def build_hourly_profiles(observations: DataFrame) -> DataFrame:
    """Compute each community's ``profile``: the fraction of its posts created in each UTC hour.

    Communities with fewer than `MIN_POSTS` posts are excluded.
    """
    posts = (
        observations.dropna(subset=["subreddit", "name", "created_utc"])
        .groupBy("subreddit", "name")
        .agg(
            clock.hour_of_day(floor(F.min("created_utc") / clock.HOUR_SECONDS)).alias(
                "hour"
            )
        )
    )
    hourly_counts = array(
        *[count_if(col("hour") == hour) for hour in range(clock.DAY_HOURS)]
    )
    histograms = posts.groupBy("subreddit").agg(
        F.count("*").alias("posts"), hourly_counts.alias("counts")
    )
    return histograms.filter(col("posts") >= MIN_POSTS).select(
        "subreddit",
        "posts",
        (array_position("counts", array_max("counts")) - 1)
        .cast("int")
        .alias("peak_hour"),
        transform("counts", lambda count: count / col("posts")).alias("profile"),
    )


def rhythm_clusters(
    observations: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each community's ``cluster_id`` and its profile's ``distance`` to the centroid."""
    points = materialize(build_hourly_profiles(observations), "profiles")
    centres = new_centres = _select_initial_centroids(points, num_clusters)
    while len(centres):
        new_centres = _update_centroids(points, centres)
        if (
            np.linalg.norm(new_centres - centres, axis=1).max()
            <= _CONVERGENCE_TOLERANCE
        ):
            break
        centres = new_centres
    assigned = points.withColumn("cluster_id", _nearest_centroid(centres))
    distance = _distance(get(_centroids_literal(new_centres), "cluster_id"))
    return assigned.withColumn("distance", distance).drop("profile")


def _centroids_literal(centres: np.ndarray) -> Column:
    return lit(centres.tolist()).cast("array<array<double>>")


def _distance(centre: Column) -> Column:
    squared_diffs = zip_with("profile", centre, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _nearest_centroid(centres: np.ndarray) -> Column:
    distances = transform(
        _centroids_literal(centres),
        lambda centre, i: struct(_distance(centre), i.alias("id")),
    )
    return array_min(distances)["id"]


def _update_centroids(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Run one k-means iteration, reseeding the first empty cluster with the farthest profile."""
    mean = array(*[avg(col("profile")[hour]) for hour in range(clock.DAY_HOURS)])
    cluster_means = dict(
        points.withColumn("id", _nearest_centroid(centres))
        .groupBy("id")
        .agg(mean)
        .collect()
    )
    new_centres = np.array(
        [cluster_means.get(index, centre) for index, centre in enumerate(centres)]
    )
    if empty_clusters := set(range(len(centres))) - set(cluster_means):
        min_distance = array_min(transform(_centroids_literal(new_centres), _distance))
        new_centres[min(empty_clusters)] = points.agg(
            max_by("profile", min_distance)
        ).first()[0]
    return new_centres


def _select_initial_centroids(points: DataFrame, num_clusters: int) -> np.ndarray:
    """Return the centroids of the trial with the lowest final sum of squared distances."""
    trials = _seed_centroids(points, num_clusters)
    if trials.shape[1] < num_clusters:
        return trials[0]
    costs = np.full(len(trials), np.inf)
    active_ids = np.arange(len(trials))
    while len(active_ids):
        kernel = partial(kernels.cluster_sums, trials[active_ids])
        partial_sums = points.select("profile").mapInArrow(
            kernel, "cell long, value double"
        )
        sums = kernels.total(
            partial_sums, (len(active_ids), num_clusters, clock.DAY_HOURS + 2)
        )
        sizes = sums[..., -2:-1]
        new_costs = sums[..., -1].sum(axis=1)
        trials[active_ids] = np.where(
            sizes, sums[..., :-2] / np.maximum(sizes, 1), trials[active_ids]
        )
        improved = new_costs < costs[active_ids] * (1 - _MIN_IMPROVEMENT)
        costs[active_ids], active_ids = new_costs, active_ids[improved]
    return trials[costs.argmin()]


def _seed_centroids(points: DataFrame, num_clusters: int) -> np.ndarray:
    """Sample k-means++ centroids for every trial, capped at the number of distinct profiles."""
    hashed_points = points.select("profile", xxhash64("subreddit").alias("ticket"))
    trials = np.empty((_NUM_TRIALS, 0, clock.DAY_HOURS))
    for _ in range(num_clusters):
        candidates = hashed_points.mapInArrow(
            partial(kernels.seed_offers, trials),
            "trial long, lot double, profile array<double>",
        )
        sampled = (
            candidates.filter(col("lot") < np.inf)
            .groupBy("trial")
            .agg(min_by("profile", "lot"))
        )
        if not (sampled_rows := sorted(sampled.collect())):
            break
        trials = np.append(trials, [[profile] for _, profile in sampled_rows], axis=1)
    return trials
