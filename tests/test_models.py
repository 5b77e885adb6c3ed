import math
from collections import Counter
from datetime import timedelta
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, isnull, when

from feedtide.models import post_forecast, rhythms, topics
from feedtide.models.linear import load_correction
from feedtide.plans import learning
from feedtide.plans.learning import HOLDOUT_START_DATE
from feedtide.schemas import OBSERVATION_SCHEMA, TITLE_SCHEMA
from feedtide.sources.dataset import Dataset
from feedtide.sources.store import TITLES
from tests.support import awkward
from tests.support.compare import (
    assert_same_rows,
    run_named_query,
    read_table_rows,
    to_sorted_tuples,
)
from tests.support.rows import make_scraped_titles, make_df, make_observation


@pytest.fixture(scope="module")
def sample(sample_data):
    return str(sample_data / "sf0.01")


@pytest.mark.parametrize(
    "plan, outcomes",
    [
        (learning.post_upvote_forecast, "held_out_post_outcomes"),
        (learning.community_gain_forecast, "held_out_hourly_gains"),
    ],
)
def test_every_holdout_row_has_finite_forecast(spark, dataset, plan, outcomes):
    forecasts = to_sorted_tuples(plan(spark, dataset))
    assert_same_rows(
        [row[:-1] for row in forecasts], run_named_query(dataset, outcomes)
    )
    assert all(math.isfinite(row[-1]) for row in forecasts)


def test_saved_post_model_outperforms_naive_baselines(spark, sample, tmp_path):
    model_path = str(tmp_path / "model")
    forecasts_df = learning.post_upvote_forecast(spark, sample, model_path=model_path)
    initial, actual, predicted = np.log1p([row[2:] for row in forecasts_df.collect()]).T
    model_error, persistence_error, mean_baseline_error = [
        np.linalg.norm(estimate - actual)
        for estimate in (predicted, initial, actual.mean())
    ]
    assert model_error < 0.6 * min(persistence_error, mean_baseline_error)

    posts_df = post_forecast.examples(Dataset(spark, sample).observations())
    rescored_df = post_forecast.predict(posts_df, load_correction(model_path)).join(
        forecasts_df, "post_id", "left_semi"
    )
    assert_same_rows(rescored_df.select(*forecasts_df.columns), forecasts_df)


def test_gain_model_outperforms_community_mean_baseline(spark, sample):
    gains_pdf = run_named_query(sample, "hourly_upvote_gains").to_pandas()
    train_pdf = gains_pdf[gains_pdf.snapshotted_on < HOLDOUT_START_DATE]
    forecasts_pdf = learning.community_gain_forecast(spark, sample).toPandas()
    community_means = forecasts_pdf.subreddit.map(
        train_pdf.groupby("subreddit").upvotes.mean()
    )
    baseline_mae = (
        (community_means.fillna(train_pdf.upvotes.mean()) - forecasts_pdf.upvotes)
        .abs()
        .mean()
    )
    assert (
        forecasts_pdf.predicted_upvotes - forecasts_pdf.upvotes
    ).abs().mean() < 0.6 * baseline_mae


def test_saved_models_score_unlabeled_rows(spark, sample):
    scores_pdf = learning.forecast_scoring(spark, sample).toPandas()
    keys = scores_pdf.astype({"target_time": str}).values[:, :3]
    assert_same_rows(keys, run_named_query(sample, "due_forecasts"))
    assert np.isfinite(scores_pdf.predicted_upvotes).all()
    backtest_pdf = learning.post_upvote_forecast(spark, sample).toPandas()
    joined_pdf = backtest_pdf.merge(
        scores_pdf[scores_pdf.model == "post"], left_on="post_id", right_on="subject"
    )
    assert len(joined_pdf) == len(backtest_pdf) < (scores_pdf.model == "post").sum()
    assert np.allclose(joined_pdf.predicted_upvotes_x, joined_pdf.predicted_upvotes_y)


def test_forecasts_do_not_leak_future_data(spark, sample, tmp_path):
    """Scaling upvote counts from a cutoff date onward must not change earlier forecasts."""
    cutoff_date = HOLDOUT_START_DATE + timedelta(days=2)
    rows = read_table_rows(sample, "post_observations")
    for row in rows:
        if row["apicall_date"] >= cutoff_date and row["ups"]:
            row["ups"] *= 7
    modified_dir = awkward.write_dataset(tmp_path, post_observations=rows)
    pre_cutoff_filters = {
        learning.post_upvote_forecast: f"date(first_seen) < '{cutoff_date}'",
        learning.community_gain_forecast: (
            f"snapshotted_on + int(snapshotted_hour > 0) <= '{cutoff_date}'"
        ),
    }
    for plan, condition in pre_cutoff_filters.items():
        forecast_dfs = [
            plan(spark, data_dir).where(condition).drop("later_upvotes", "upvotes")
            for data_dir in (sample, modified_dir)
        ]
        assert not forecast_dfs[0].isEmpty()
        assert_same_rows(*forecast_dfs)


@pytest.mark.parametrize("training_posts", [0, 1])
def test_forecasts_handle_little_or_no_training_data(spark, tmp_path, training_posts):
    days = ["03-30"] + ["03-01"] * training_posts
    readings = [(0, -5), (1, 3), (6, 9)]
    rows = [
        make_observation(f"{day} 0{hour}:00", day, ups)
        for day in days
        for hour, ups in readings
    ]
    data_dir = awkward.write_dataset(tmp_path, post_observations=rows)
    for plan in (learning.post_upvote_forecast, learning.community_gain_forecast):
        (forecast,) = plan(spark, data_dir).collect()
        assert 0 <= forecast.predicted_upvotes < 100


def make_hourly_observations_df(spark, hours_by_community):
    rows = [
        make_observation("03-30", f"p{i}", 1, community, created_utc=hour * 3600.0)
        for community, hours in hours_by_community.items()
        for i, hour in enumerate(hours)
    ]
    return make_df(spark, OBSERVATION_SCHEMA, rows * 2)


def test_rhythm_clusters_converge_to_optimal_assignment(spark):
    rng = Random(3)
    hours = {
        f"c{n}": [int(rng.gauss(n * 3, 3)) % 24 for _ in range(40)] for n in range(8)
    }
    result = to_sorted_tuples(
        rhythms.rhythm_clusters(
            make_hourly_observations_df(spark, hours | {"too small": [1] * 23})
        )
    )
    profiles = np.array(
        [np.bincount(post_hours, minlength=24) / 40 for post_hours in hours.values()]
    )
    assert [row[:3] for row in result] == list(
        zip(hours, [40] * 8, profiles.argmax(axis=1))
    )

    def compute_centroid_distances(labels):
        centroids = np.array(
            [profiles[np.equal(labels, cluster)].mean(axis=0) for cluster in range(4)]
        )
        distance_matrix = np.linalg.norm(profiles[:, None] - centroids, axis=2)
        return distance_matrix[range(8), labels], distance_matrix.min(axis=1)

    assigned_distances, nearest_distances = compute_centroid_distances(
        [row[3] for row in result]
    )
    assert [row[4] for row in result] == pytest.approx(assigned_distances)
    assert assigned_distances == pytest.approx(nearest_distances, abs=1e-3)
    assignments = [
        (0, *rest) for rest in product(range(4), repeat=7) if set(rest) >= {1, 2, 3}
    ]
    min_inertia = min(
        (compute_centroid_distances(labels)[0] ** 2).sum() for labels in assignments
    )
    assert (assigned_distances**2).sum() == pytest.approx(min_inertia)


def test_rhythm_clusters_isolate_rare_profiles_in_large_input(spark):
    """The only near-optimal assignment puts each of the two outliers in its own cluster."""
    community_id = col("id") % 2_402
    hour = when(community_id < 2, 10 + community_id).when(
        col("id") < 2_402, 1 + (community_id % 3 > 0).cast("int")
    )
    posts_df = spark.range(2_402 * 100).select(
        community_id.cast("string").alias("subreddit"),
        col("id").cast("string").alias("name"),
        (hour.otherwise(0) * 3600.0).alias("created_utc"),
    )
    clusters_pdf = rhythms.rhythm_clusters(posts_df).toPandas()
    assert sorted(clusters_pdf.cluster_id.value_counts()) == [1, 1, 800, 1_600]
    assert (clusters_pdf.distance**2).sum() == pytest.approx(0)


@pytest.mark.parametrize("peaks, clusters", [([], 0), ([5], 1), ([5, 5, 17], 2)])
def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark, peaks, clusters):
    hours = {f"c{i}": [peak] * 24 for i, peak in enumerate(peaks)}
    result = rhythms.rhythm_clusters(
        make_hourly_observations_df(spark, hours)
    ).collect()
    assert {row.cluster_id for row in result} == set(range(clusters))
    assert [row.distance for row in result] == [0] * len(peaks)


def test_topics_separate_sites_with_distinct_vocabularies(spark):
    rng, rows = Random(0), []
    for site in ("sport", "money"):
        vocabulary = [f"{site}{i}" for i in range(80)]
        rows += make_scraped_titles(
            "03-30",
            *[" ".join(["the", *rng.sample(vocabulary, 6)]) for _ in range(400)],
            site=site,
        )
    titles_df = make_df(spark, TITLE_SCHEMA, rows)
    corpus_df = topics.documents(titles_df)
    model = topics.train(corpus_df, topics=2)
    assert np.array_equal(
        model.centres, topics.train(corpus_df.repartition(3), topics=2).centres
    )
    dominant_topics = (
        topics.daily_topic_shares(titles_df, corpus_df, model)
        .where(col("share") > 0.8)
        .collect()
    )
    assert len({row.topic for row in dominant_topics}) == 2
    for row in dominant_topics:
        assert row.headlines == 400
        assert all(term.startswith(row.site) for term in row.top_terms.split())


def test_topic_shares_count_every_distinct_daily_headline(spark, dataset):
    topic_shares_df = learning.headline_topics(spark, dataset)
    totals_df = topic_shares_df.groupBy("site", "day").sum("headlines", "share")
    distinct_titles = {
        (r["site"], r["scrape_date"], r["title"])
        for r in read_table_rows(dataset, TITLES.name)
    }
    counts = Counter((site, day) for site, day, title in distinct_titles if title)
    assert_same_rows(totals_df, [(*key, count, 1.0) for key, count in counts.items()])


def test_topics_handle_short_unspaced_and_tokenless_headlines(spark, tmp_path):
    titles = make_scraped_titles("03-30", "Menu", "\u677e\u6811\u6797", "?!", "")
    topic_shares_df = learning.headline_topics(
        spark, awkward.write_dataset(tmp_path, scraped_titles=titles)
    )
    assert_same_rows(
        topic_shares_df.groupBy(isnull("topic")).sum("headlines"),
        [(False, 2), (True, 1)],
    )
