"""Per-partition NumPy kernels for a single clustering iteration."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# Term weights are summed as fixed-point integers so that totals are order-independent.
WEIGHT_SCALE = 2**20


def seed_offers(trials: np.ndarray, batches: Batches) -> Batches:
    """Yield one k-means++ candidate profile and its sampling key per trial and batch.

    The key (``lot``) is an exponential variate divided by the profile's squared distance to the
    trial's nearest centroid, so the minimum across batches is a weighted sample of all profiles.
    """
    for batch in filter(len, batches):
        profiles = _to_profile_matrix(batch)
        hashes = batch["ticket"].to_numpy().view(np.uint64)
        multipliers = (
            np.random.default_rng(trials.shape[1]).integers(2**63, size=len(trials)) | 1
        )
        candidates = []
        for trial_id, (centres, multiplier) in enumerate(
            zip(trials, multipliers.view(np.uint64))
        ):
            weights = _squared_distances(profiles, centres).min(axis=0, initial=2.0)
            with np.errstate(divide="ignore"):
                keys = (
                    -np.log(((hashes * multiplier >> np.uint64(12)) + 0.5) / 2**52)
                    / weights
                )
            candidates.append(
                {
                    "trial": trial_id,
                    "lot": keys.min(),
                    "profile": profiles[keys.argmin()],
                }
            )
        yield pa.RecordBatch.from_pylist(candidates)


def cluster_sums(trials: np.ndarray, batches: Batches) -> Batches:
    """Yield the profile sum, profile count and sum of squared distances per trial and cluster."""
    sums = np.zeros((*trials.shape[:2], trials.shape[2] + 2))
    for batch in filter(len, batches):
        profiles = _to_profile_matrix(batch)
        for centres, trial_sums in zip(trials, sums):
            distances = _squared_distances(profiles, centres)
            membership = np.eye(len(centres))[:, distances.argmin(axis=0)]
            trial_sums += (
                membership
                @ np.c_[profiles, np.ones(len(profiles)), distances.min(axis=0)]
            )
    yield _to_sparse_batch(sums)


def _to_profile_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["profile"].flatten().to_numpy().reshape(len(batch), -1)


def _squared_distances(profiles: np.ndarray, centres: np.ndarray) -> np.ndarray:
    diffs = profiles - centres[:, None]
    return np.einsum("cph,cph->cp", diffs, diffs)


def topic_sums(
    buckets: np.ndarray, rarity: np.ndarray, centres: np.ndarray, batches: Batches
) -> Batches:
    """Assign headlines to their nearest topic and sum their unit vectors per topic and bucket."""
    sums = np.zeros(centres.shape, np.int64)
    for batch in batches:
        topics, rows, columns, weights = nearest_topics(
            buckets, rarity, centres, batch["buckets"]
        )
        np.add.at(
            sums,
            (topics[rows], columns),
            np.rint(weights * WEIGHT_SCALE).astype(np.int64),
        )
    yield _to_sparse_batch(sums)


def nearest_topics(
    buckets: np.ndarray, rarity: np.ndarray, centres: np.ndarray, headlines: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return each headline's nearest topic, and the unit vectors as COO rows, columns, weights."""
    term_buckets, rows = (
        headlines.flatten().to_numpy(),
        headlines.value_parent_indices().to_numpy(),
    )
    columns = np.minimum(buckets.searchsorted(term_buckets), len(buckets) - 1)
    in_vocabulary = buckets[columns] == term_buckets
    rows, columns = rows[in_vocabulary], columns[in_vocabulary]
    weights = rarity[columns] / np.sqrt(np.bincount(rows, rarity[columns] ** 2))[rows]
    similarities = [
        np.bincount(rows, weights * centre[columns], len(headlines))
        for centre in centres
    ]
    return np.argmax(similarities, axis=0), rows, columns, weights


def total(partial_sums: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Aggregate partial sums, as ``cell`` (flat index) and ``value`` rows, into a dense array."""
    aggregated = partial_sums.groupBy("cell").sum("value").toArrow()
    sums = np.zeros(shape)
    sums.flat[aggregated[0].to_numpy()] = aggregated[1].to_numpy()
    return sums


def _to_sparse_batch(sums: np.ndarray) -> pa.RecordBatch:
    flat_indices = np.flatnonzero(sums)
    return pa.record_batch({"cell": flat_indices, "value": sums.ravel()[flat_indices]})
