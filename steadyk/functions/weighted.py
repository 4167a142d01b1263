"""Weighted k-means with k-means++ initialisation, for a small weighted summary of a table."""

import math

import numpy as np

from steadyk.functions.geometry import unique_row_indices, squared_distances
from steadyk.functions.lloyd import Block, Runs, StoppingCriteria, fit_block

_STOPPING_CRITERIA = StoppingCriteria(0.0, max_passes=30)


def fit_weighted_kmeans(
    vectors: np.ndarray, weights: np.ndarray, k: int, seed: int, n_init: int = 3
) -> np.ndarray:
    """Return ``k`` distinct centres from the best of ``n_init`` k-means runs.

    Requires at least ``k`` distinct vectors. Each vector counts as many times as its integer
    weight. If the best run has duplicate centres, the first run's initial centres are returned.
    """
    rng = np.random.default_rng([seed % 2**64, k])
    block = Block(
        vectors, np.array([0]), np.array([0, len(vectors)]), weights.astype(float)
    )
    initial_centres = [
        vectors[_kmeans_plus_plus(vectors, weights, k, rng)] for _ in range(n_init)
    ]
    fits = [
        fit_block(block, Runs.single(init), _STOPPING_CRITERIA)
        for init in initial_centres
    ]
    centres = min(fits, key=lambda fit: fit.totals.sse.sum()).runs.centres
    return centres if len(unique_row_indices(centres)) == k else initial_centres[0]


def _kmeans_plus_plus(
    vectors: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> list[int]:
    """Return initial centre indices using greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each step samples a few candidates and selects the one with the lowest cost.
    """
    selected, min_dist2 = [], np.full(len(vectors), np.inf)
    for _ in range(k):
        with np.errstate(divide="ignore"):
            sort_keys = rng.exponential(size=len(vectors)) / (
                weights * min_dist2 if selected else weights
            )
        sort_keys[selected] = np.nan
        candidates = np.argsort(sort_keys)[
            : min(2 + int(math.log(k)), len(vectors) - len(selected))
        ]
        candidate_dist2 = [
            np.minimum(min_dist2, squared_distances(vectors, vectors[i]))
            for i in candidates
        ]
        best = np.argmin([weights @ dist2 for dist2 in candidate_dist2])
        selected.append(candidates[best])
        min_dist2 = candidate_dist2[best]
    return selected
