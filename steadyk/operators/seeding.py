"""Choose well-separated initial centres in a few passes using k-means|| (Bahmani et al., 2012).

Uniform initialisation tends to miss small clusters, however distant. Instead, each pass samples
many candidates at once, with probability proportional to the squared distance from the nearest
existing candidate. A final pass weights each candidate by the number of points nearest to it, and
the weighted candidates are reduced to K centres.

Weighted sampling uses exponential keys: each point gets an exponential variate derived from a hash
of its id, divided by its squared distance, and the smallest keys are selected. This needs no
normalising total, draws a fixed number per pass, and is independent of row order and partitioning.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steadyk.functions.batches import table_to_batch, to_matrix, to_vectors
from steadyk.functions.geometry import NearestCentreSearch, unique_row_indices
from steadyk.functions.weighted import fit_weighted_kmeans
from steadyk.operators.centres import Centres
from steadyk.operators.kmeans import validate_k
from steadyk.operators.partitioning import map_partitions, spread
from steadyk.operators.passes import compute_cluster_totals
from steadyk.operators.sampling import DEFAULT_SEED, ticket


def spread_starts(
    points: DataFrame,
    dim: int,
    k: int,
    oversampling: int = 4,
    n_rounds: int = 5,
    seed: int = DEFAULT_SEED,
) -> Centres:
    """Choose ``k`` distinct initial centres, or none if there are fewer distinct vectors than that.

    Each of the ``n_rounds`` samples ``oversampling * k`` candidates. Only candidates are collected
    and sent to the tasks, so their size is bounded by the arguments rather than the table size.
    """
    validate_k(k)
    if min(oversampling, n_rounds) < 1:
        raise ValueError("oversampling and the number of rounds must be at least 1")
    points = spread(points.select("point_id", "features"))
    candidates = np.empty((0, dim))
    for round_no in range(n_rounds):
        point_hash = ticket(seed, "spread", F.lit(round_no), "point_id")
        sampled = _weighted_sample_distinct(
            points, candidates, point_hash, oversampling * k
        )
        candidates = np.vstack([candidates, sampled])
        if len(sampled) < oversampling * k:
            break
    if len(candidates) < k:
        return Centres.from_vectors(points.sparkSession, candidates[:0])
    weights = compute_cluster_totals(points, candidates).size
    return Centres.from_vectors(
        points.sparkSession, fit_weighted_kmeans(candidates, weights, k, seed)
    )


def _weighted_sample_distinct(
    points: DataFrame, candidates: np.ndarray, point_hash: Column, size: int
) -> np.ndarray:
    """Return the ``size`` distinct vectors with the smallest keys, excluding ``candidates``."""
    dim = candidates.shape[1]

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        vectors = np.empty((0, dim))
        sort_keys = np.empty(0)
        for batch in batches:
            features = to_matrix(batch["features"], dim)
            dist2 = (
                NearestCentreSearch(features).label(candidates)[1]
                if len(candidates)
                else np.ones(len(features))
            )
            is_eligible = dist2 > 0
            vectors = np.vstack([vectors, features[is_eligible]])
            sort_keys = np.append(
                sort_keys, batch["wait"].to_numpy()[is_eligible] / dist2[is_eligible]
            )
            order = np.argsort(sort_keys)
            order = order[unique_row_indices(vectors[order])[:size]]
            vectors = vectors[order]
            sort_keys = sort_keys[order]
        yield [to_vectors(vectors), sort_keys]

    exp_variate = -F.ln((F.shiftrightunsigned(point_hash, 12) + 0.5) / 2.0**52)
    keyed_points = points.select("features", exp_variate.alias("wait"))
    partition_samples = map_partitions(
        keyed_points, sample_partition, "features array<double>, wait double"
    )
    deduplicated = partition_samples.groupBy("features").agg(
        F.min("wait").alias("wait")
    )
    sampled = table_to_batch(
        deduplicated.orderBy("wait", "features").limit(size).toArrow()
    )
    return to_matrix(sampled["features"], dim)
