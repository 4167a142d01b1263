"""K-means (Lloyd, 1982) on a whole table of points.

A fit is a table with one row per centre: the keys of its set, ``cluster_no``, the final
``centroid``, the ``size`` and ``sse`` of the points assigned to it, and its set's ``n_passes``
and ``converged``.
"""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steadyk.functions.batches import (
    group_indices,
    table_to_batch,
    to_matrix,
    to_vectors,
)
from steadyk.functions.geometry import unique_row_indices
from steadyk.functions.lloyd import RELATIVE_NOISE, Runs, StoppingCriteria, run_lloyd
from steadyk.functions.vectors import aggregate_elementwise
from steadyk.operators.assignment import assign_nearest
from steadyk.operators.centres import Centres, cluster_means, move_centres
from steadyk.operators.partitioning import (
    skew_aware_join,
    map_batches,
    spread,
    union_all,
)
from steadyk.operators.passes import PackedPoints, cluster_totals
from steadyk.operators.sampling import DEFAULT_SEED, ticket
from steadyk.sources.workspace import checkpoint

# Above this many centres, the per-point cost of a pass justifies repartitioning across all cores.
_MANY_CENTRES_THRESHOLD = 32

# Enough hash buckets to make collisions rare when there are only a few distinct vectors.
_BUCKETS_PER_START = 64


def fit_centres(
    points: DataFrame, initial_centres: Centres, rule: StoppingCriteria
) -> DataFrame:
    """Run k-means on all points for every set in ``initial_centres``.

    The sets share each pass over the data and stop independently, so the number of Spark jobs
    depends on the slowest set rather than on the number of sets.
    """
    arrays = initial_centres.arrays
    if arrays is None:
        return _fit_distributed(points, initial_centres, rule)

    vectors = points.select("features")
    if len(arrays.vectors) > _MANY_CENTRES_THRESHOLD:
        vectors = spread(vectors)
    with PackedPoints(vectors, initial_centres.dim) as packed:
        fit = run_lloyd(
            packed.measure, Runs.ungrouped(arrays.vectors, arrays.bounds), rule
        )

    set_indices = group_indices(arrays.bounds)
    columns = {name: arrays.names[name] for name in initial_centres.names} | {
        "centroid": to_vectors(fit.runs.centres),
        "size": fit.totals.size,
        "sse": fit.totals.sse,
        "n_passes": fit.n_passes[set_indices],
        "converged": fit.converged[set_indices],
    }
    return points.sparkSession.createDataFrame(pa.table(columns))


def random_starts(
    points: DataFrame, dim: int, k: int, seed: int = DEFAULT_SEED
) -> Centres:
    """Sample ``k`` distinct vectors as initial centres, or none if there are fewer than ``k`` points.

    Vectors are hashed into buckets and each bucket keeps the one with the lowest hash. This needs
    no ids, and heavily duplicated vectors add no extra cost. If too few distinct vectors are
    sampled, they are repeated.
    """
    validate_k(k)
    sampled = table_to_batch(
        points.withColumn("ticket", ticket(seed, "start", "features"))
        .groupBy(F.pmod("ticket", F.lit(_BUCKETS_PER_START * k)))
        .agg(
            F.min("ticket").alias("lowest"),
            aggregate_elementwise("min_by", "features", dim, "ticket").alias(
                "features"
            ),
            F.count("*").alias("n_points"),
        )
        .orderBy("lowest")
        .limit(k)
        .toArrow()
    )
    n_centres = k if sampled["n_points"].to_numpy().sum() >= k else 0
    vectors = np.resize(to_matrix(sampled["features"], dim), (n_centres, dim))
    return Centres.from_vectors(points.sparkSession, vectors)


def init_first_k(points: DataFrame, dim: int, k: int) -> Centres:
    """Return the first ``k`` numerically distinct vectors by ``point_id``, or none if too few exist."""
    vectors = _first_distinct_vectors(points, dim, k)
    return Centres.from_vectors(
        points.sparkSession, vectors if len(vectors) == k else vectors[:0]
    )


def init_first_k_sets(points: DataFrame, dim: int, ks: Sequence[int]) -> Centres:
    """Compute ``init_first_k`` for several K values in one scan, as sets keyed by ``k``."""
    vectors = _first_distinct_vectors(points, dim, max(ks))
    feasible_ks = F.lit([k for k in ks if k <= len(vectors)]).cast("array<int>")
    table = Centres.from_vectors(points.sparkSession, vectors).table
    return Centres(
        table.withColumn("k", F.explode(feasible_ks)).filter("cluster_no < k"),
        dim,
        ["k"],
    )


def _first_distinct_vectors(points: DataFrame, dim: int, k: int) -> np.ndarray:
    """Return the first ``k`` distinct vectors, pre-filtering each batch to minimise the shuffle."""
    validate_k(k)

    def select_candidates(batch: pa.RecordBatch) -> Iterator[list]:
        batch = batch.sort_by("point_id")
        yield batch.take(
            unique_row_indices(to_matrix(batch["features"], dim))[:k]
        ).columns

    schema = "point_id bigint, features array<double>"
    candidates = map_batches(
        points.select("point_id", "features"), select_candidates, schema
    )
    distinct = candidates.groupBy("features").agg(F.min("point_id").alias("first"))
    return to_matrix(
        table_to_batch(distinct.orderBy("first").limit(k).toArrow())["features"], dim
    )


def validate_k(k: int) -> None:
    """Raise ``ValueError`` if the number of clusters is less than 1."""
    if k < 1:
        raise ValueError(f"K must be at least 1: {k}")


def summarise_restarts(fit: DataFrame, rel_tol: float = 0.001) -> DataFrame:
    """Summarise each restart ``(k, h)``, flagging the first within ``rel_tol`` of its K's best SSE.

    The tolerance prevents floating-point noise from ranking restarts that found the same optimum.
    """
    restarts = fit.groupBy("k", "h", "n_passes", "converged").agg(
        F.sum("sse").alias("sse"), F.count_if(F.col("size") > 0).alias("n_clusters")
    )
    k_window = Window.partitionBy("k")
    return (
        restarts.filter(F.col("n_clusters") > 0)
        .withColumn(
            "is_best", F.col("sse") <= (1 + rel_tol) * F.min("sse").over(k_window)
        )
        .withColumn(
            "is_best",
            F.col("h") == F.min(F.expr("IF(is_best, h, NULL)")).over(k_window),
        )
    )


def _fit_distributed(
    points: DataFrame, initial_centres: Centres, rule: StoppingCriteria
) -> DataFrame:
    """Run ``fit_centres`` when there are too many centres to collect to the driver."""
    # Add a constant join key, since a single set has no keys of its own.
    dim = initial_centres.dim
    keys = [*initial_centres.keys, "_set"]
    active = initial_centres.table.select(
        *initial_centres.names, "centroid", F.lit(0).alias("_set")
    )
    finished = []
    farthest = F.max(F.struct("dist2", "features")).alias("farthest")
    converged = (F.sum("move") <= rule.converge_dist).alias("converged")
    for n_passes in count(1):
        labelled = assign_nearest(points, Centres(active, dim, keys), ["features"])
        means = cluster_means(labelled, keys, dim, farthest)
        updated = checkpoint(move_centres(active, means, keys, dim))
        if rule.settle:
            updated = checkpoint(_reseed_empty_clusters(updated, keys))
        status = (
            updated.groupBy(*keys)
            .agg(converged)
            .withColumn("n_passes", F.lit(n_passes))
        )
        updated = updated.select(active.columns)
        finished.append(
            skew_aware_join(
                active if rule.settle else updated, status.filter("converged"), keys
            )
        )
        unfinished = skew_aware_join(updated, status.filter("NOT converged"), keys)
        active = unfinished.select(active.columns)
        if active.isEmpty() or rule.is_spent(n_passes):
            break
    final_centres = checkpoint(union_all([*finished, unfinished]))
    totals = cluster_totals(points, Centres(final_centres, dim, keys)).drop("centroid")
    return (
        final_centres.join(totals, [*keys, "cluster_no"], "left")
        .fillna(0, ["size", "sse"])
        .select(
            *initial_centres.names, "centroid", "size", "sse", "n_passes", "converged"
        )
    )


def _reseed_empty_clusters(centres: DataFrame, keys: list[str]) -> DataFrame:
    """Reseed empty clusters at other clusters' farthest points; a reseeded set is not converged."""
    set_window = Window.partitionBy(*keys)
    noise_floor = f"{RELATIVE_NOISE}d * aggregate(farthest.features, 0d, (total, x) -> total + x * x)"
    candidates = centres.filter(f"farthest.dist2 > {noise_floor}").select(
        *keys,
        F.row_number()
        .over(set_window.orderBy(F.desc("farthest.dist2"), "cluster_no"))
        .alias("turn"),
        F.col("farthest.features").alias("refill"),
    )
    is_empty = F.col("size") == 0
    empty_rank = F.when(
        is_empty, F.count_if(is_empty).over(set_window.orderBy("cluster_no"))
    )
    return (
        centres.withColumn("turn", empty_rank)
        .join(candidates, [*keys, "turn"], "left")
        .withColumn("move", F.expr("IF(refill IS NULL, move, double('inf'))"))
        .withColumn("centroid", F.coalesce("refill", "centroid"))
    )
