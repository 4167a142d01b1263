"""Exact all-pairs consensus over a full table, in time linear in the number of points.

An *ensemble* is a group of centre sets that share all keys but the last, such as all ``h`` for one
``k``. A point's *signature* lists its nearest centre in each set. The consensus of two points is
the fraction of positions at which their signatures agree, so sums over all pairs can be derived
from label counts and contingency tables without materialising any pairs.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steadyk.functions.batches import group_bounds, to_lists, to_matrix
from steadyk.functions.geometry import NearestCentreSearch
from steadyk.functions.scores import ambiguity, decimal_pair_count
from steadyk.operators.assignment import assign_in_groups, assign_nearest
from steadyk.operators.centres import CentreArrays, Centres
from steadyk.operators.partitioning import (
    broadcast_join_if_small,
    skew_aware_join,
    map_batches,
    map_groups,
    build_schema,
)
from steadyk.operators.sampling import DEFAULT_SEED, subsample, ticket
from steadyk.sources.workspace import checkpoint

_CONTINGENCY_KEYS = ["place_a", "place_b", "label_a", "label_b"]

# Fast path: most votes are unanimous and do not need to be counted.
_MAJORITY_VOTE_EXPR = """
IF(array_min(signature) = array_max(signature),
   struct(0 AS against, signature[0] AS cluster_no),
   array_min(transform(array_distinct(signature), vote ->
     struct(size(array_remove(signature, vote)) AS against, vote AS cluster_no))))
"""


def signatures(
    points: DataFrame, centres: Centres, label_col: str = "cluster_no"
) -> DataFrame:
    """Return a ``signature`` per ensemble and ``point_id``: its nearest centres' ``label_col``."""
    arrays = centres.arrays
    *group_keys, member_key = centres.keys
    dim = centres.dim
    if arrays is None:
        labels = centres.table.select(*centres.names, F.col(label_col).alias("label"))
        ordered_labels = F.sort_array(F.collect_list(F.struct(member_key, "label")))[
            "label"
        ]
        labelled = skew_aware_join(
            assign_nearest(points, centres, ["point_id"]), labels, centres.names
        )
        return labelled.groupBy(*group_keys, "point_id").agg(
            ordered_labels.alias("signature")
        )

    def compute_signatures(batch: pa.RecordBatch) -> Iterator[list]:
        for centre_idx in _nearest_centre_indices(
            to_matrix(batch["features"], dim), arrays, group_keys
        ):
            yield [
                *_describe(centre_idx, arrays, group_keys, label_col),
                batch["point_id"],
            ]

    schema = f"{_signature_schema(centres, label_col)}, point_id bigint"
    return map_batches(
        points.select("point_id", "features"), compute_signatures, schema
    )


def signature_counts(
    points: DataFrame, centres: Centres, label_col: str = "cluster_no"
) -> DataFrame:
    """Return the point count ``size`` and the ``first_point_id`` per ensemble and signature."""
    return (
        _partial_signature_counts(points, centres, label_col)
        .groupBy(*centres.keys[:-1], "signature")
        .agg(F.sum("size").alias("size"), F.min("point_id").alias("first_point_id"))
    )


def core_groups(points: DataFrame, centres: Centres) -> DataFrame:
    """Return the groups of points that an ensemble always co-clusters, with their ``share`` of all."""
    group_keys = centres.keys[:-1]
    counts = checkpoint(signature_counts(points, centres))
    totals = counts.groupBy(*group_keys).agg(F.sum("size").alias("_total"))
    return skew_aware_join(counts, totals, group_keys).selectExpr(
        "* EXCEPT (_total)", "size / _total AS share"
    )


def all_pairs_consensus(points: DataFrame, centres: Centres) -> DataFrame:
    """Compute ``n_sets``, ``n_pairs``, ``mean_consensus`` and ``ambiguity`` for each ensemble.

    The sum of ``m`` follows from the pairs co-clustered by each set, and the sum of ``m * m`` from
    those co-clustered by each two sets. Counts are exact decimals because they overflow a bigint
    on large tables.
    """
    group_keys = centres.keys[:-1]
    is_same_set = F.expr("place_a = place_b")
    pair_count = decimal_pair_count("n")
    sums = (
        _build_contingency_tables(
            _partial_signature_counts(points, centres), group_keys
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("max(place_b) + 1L AS n_sets"),
            F.expr("sum(IF(place_b = 0, n, 0)) AS n_points"),
            F.sum(F.when(is_same_set, pair_count)).alias("by_one"),
            F.sum(F.when(is_same_set, pair_count).otherwise(2 * pair_count)).alias(
                "by_two"
            ),
        )
        .filter("n_points >= 2")
        .withColumn("n_pairs", decimal_pair_count("n_points"))
    )
    mean = F.expr("double(by_one) / double(n_sets * n_pairs)")
    mean_variance = F.expr(
        "double(n_sets * by_one - by_two) / double(n_sets * n_sets * n_pairs)"
    )
    scores = mean.alias("mean_consensus"), ambiguity(mean_variance, mean).alias(
        "ambiguity"
    )
    return sums.select(*group_keys, "n_sets", "n_pairs", *scores)


def point_stability(points: DataFrame, centres: Centres) -> DataFrame:
    """Compute each point's ``mean_mates`` (the sum of its ``m``) and ``stability``.

    Stability is ``sum(m * m) / sum(m)``, which is 1 if the point always shares its cluster with
    the same points.
    """
    group_keys = centres.keys[:-1]
    counts = checkpoint(signature_counts(points, centres))
    linear_sum = "sum(IF(place_a = place_b, n - 1, 0))"
    squared_sum = "sum(IF(place_a = place_b, 1, 2) * (n - 1))"
    per_signature = (
        skew_aware_join(
            _explode_label_pairs(counts),
            _build_contingency_tables(counts, group_keys),
            [*group_keys, *_CONTINGENCY_KEYS],
        )
        .groupBy(*group_keys, "signature")
        .agg(
            F.expr(f"{linear_sum} / size(signature) AS mean_mates"),
            F.expr(
                f"try_divide({squared_sum}, {linear_sum} * size(signature)) AS stability"
            ),
        )
    )
    return broadcast_join_if_small(
        signatures(points, centres), per_signature, [*group_keys, "signature"]
    ).drop("signature")


def approximate_distribution(
    points: DataFrame,
    centres: Centres,
    max_error: float = 0.01,
    failure_prob: float = 1e-6,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each ensemble's ``cdf``, the fraction of pairs with consensus at most ``tenth / 10``.

    Enough random pairs are sampled to keep an ensemble's whole CDF within ``max_error`` with
    probability at least ``1 - failure_prob`` (the Dvoretzky-Kiefer-Wolfowitz inequality). The
    sample size is independent of the table and the ensemble, and only sampled points are labelled.
    """
    group_keys = centres.keys[:-1]
    n_points = points.count()
    n_pairs = (
        math.ceil(math.log(2 / failure_prob) / (2 * max_error**2))
        if n_points > 1
        else 0
    )
    # Sample pairs of indices, then map each distinct index to a randomly sampled point.
    rng = np.random.default_rng(seed % 2**64)
    first = rng.integers(n_points, size=n_pairs)
    second = (first + rng.integers(1, max(n_points, 2), size=n_pairs)) % n_points
    distinct_idx, pair_idx = np.unique(np.stack([first, second]), return_inverse=True)

    def compute_cdf(batch: pa.RecordBatch) -> Iterator[list]:
        tenths = np.arange(11)
        for start, stop in pairwise(group_bounds(batch, group_keys)):
            labels_by_set = (
                batch["signature"][start:stop]
                .flatten()
                .to_numpy()
                .reshape(stop - start, -1)
                .T
            )
            together = sum(
                labels[pair_idx[0]] == labels[pair_idx[1]] for labels in labels_by_set
            )
            cdf = (10 * together <= len(labels_by_set) * tenths[:, None]).mean(axis=1)
            yield [
                *batch.select(group_keys).take([start] * len(tenths)).columns,
                tenths,
                cdf,
            ]

    sample = subsample(
        points.select("point_id", "features"), n_points, len(distinct_idx), seed=seed
    )
    sample_signatures = signatures(sample, centres).withColumn(
        "turn", ticket(seed, "pair", "point_id")
    )
    return map_groups(
        sample_signatures,
        group_keys,
        ["turn"],
        compute_cdf,
        build_schema(sample_signatures, group_keys, "tenth int, cdf double"),
    )


def majority_vote(points: DataFrame, centres: Centres) -> DataFrame:
    """Return the majority ``cluster_no`` per ensemble and point, with ``votes`` and ``vote_share``.

    Cluster numbers are not comparable across sets, so each centre is first aligned to its nearest
    centre in the ensemble's first set. Ties go to the lowest cluster number.
    """
    *group_keys, member_key = centres.keys
    first_sets = centres.table.groupBy(*group_keys).agg(
        F.min(member_key).alias(member_key)
    )
    reference_centres = centres.table.join(first_sets, centres.keys)
    centres_as_points = centres.table.selectExpr(
        *centres.keys, "cluster_no AS own", "centroid AS features"
    )
    aligned = assign_in_groups(
        centres_as_points, reference_centres, group_keys, centres.dim
    ).selectExpr(
        *centres.keys, "own AS cluster_no", "features AS centroid", "cluster_no AS vote"
    )
    return (
        signatures(points, Centres(aligned, centres.dim, centres.keys), "vote")
        .withColumn("winner", F.expr(_MAJORITY_VOTE_EXPR))
        .selectExpr(
            *group_keys,
            "point_id",
            "winner.cluster_no",
            "bigint(size(signature) - winner.against) AS votes",
            "votes / size(signature) AS vote_share",
        )
    )


def cluster_transitions(points: DataFrame, centres: Centres) -> DataFrame:
    """Count how the points of each cluster at ``k`` are distributed over the clusters at ``k + 1``.

    Only sets that match on all other keys are compared.
    """
    group_keys = [key for key in centres.keys if key != "k"]
    labelled_centres = centres.table.withColumn("step", F.struct("k", "cluster_no"))
    source_keys = ["k", *group_keys, "from_cluster"]
    return (
        signature_counts(
            points, Centres(labelled_centres, centres.dim, [*group_keys, "k"]), "step"
        )
        .selectExpr("*", "posexplode(signature) AS (place, low)")
        .withColumn("high", F.expr("get(signature, place + 1)"))
        .filter("high.k = low.k + 1L")
        .selectExpr(
            "*",
            "low.k",
            "low.cluster_no AS from_cluster",
            "high.cluster_no AS to_cluster",
        )
        .groupBy(*source_keys, "to_cluster")
        .agg(F.sum("size").alias("n_points"))
        .withColumn(
            "share",
            F.col("n_points") / F.sum("n_points").over(Window.partitionBy(source_keys)),
        )
    )


def _partial_signature_counts(
    points: DataFrame, centres: Centres, label_col: str = "cluster_no"
) -> DataFrame:
    """Pre-aggregate signatures map-side into a partial ``size`` and minimum ``point_id``."""
    arrays = centres.arrays
    group_keys = centres.keys[:-1]
    dim = centres.dim

    def count_signatures(batch: pa.RecordBatch) -> Iterator[list]:
        for centre_idx in _nearest_centre_indices(
            to_matrix(batch["features"], dim), arrays, group_keys
        ):
            set_cols = [str(position) for position in range(len(centre_idx))]
            counts = (
                pa.table([*centre_idx, batch["point_id"]], names=[*set_cols, "id"])
                .group_by(set_cols, use_threads=False)
                .aggregate([("id", "min"), ("id", "count")])
            )
            distinct_idx = np.array([counts[name].to_numpy() for name in set_cols])
            aggregates = [counts[name].to_numpy() for name in ("id_min", "id_count")]
            yield [*_describe(distinct_idx, arrays, group_keys, label_col), *aggregates]

    if arrays is None:
        return signatures(points, centres, label_col).withColumn("size", F.lit(1))
    schema = f"{_signature_schema(centres, label_col)}, point_id bigint, size bigint"
    return map_batches(points.select("point_id", "features"), count_signatures, schema)


def _explode_label_pairs(counts: DataFrame) -> DataFrame:
    """Explode each signature into one row per pair of positions with ``place_a <= place_b``."""
    exploded = counts.selectExpr("*", "posexplode(signature) AS (place_b, label_b)")
    prefix_expr = "slice(signature, 1, place_b + 1)"
    return exploded.selectExpr("*", f"posexplode({prefix_expr}) AS (place_a, label_a)")


def _build_contingency_tables(
    counts: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Count the points ``n`` per label pair, for every pair of sets in an ensemble."""
    return (
        _explode_label_pairs(counts)
        .groupBy(*group_keys, *_CONTINGENCY_KEYS)
        .agg(F.sum("size").alias("n"))
    )


def _signature_schema(centres: Centres, label_col: str) -> str:
    label_type = dict(centres.table.dtypes)[label_col]
    return build_schema(
        centres.table, centres.keys[:-1], f"signature array<{label_type}>"
    )


def _nearest_centre_indices(
    points: np.ndarray, arrays: CentreArrays, group_keys: Sequence[str]
) -> Iterator[np.ndarray]:
    """Yield, per ensemble, a (set, point) matrix of nearest-centre row indices into ``arrays``."""
    set_slices = arrays.sets()
    bounds = group_bounds(arrays.names.take(arrays.bounds[:-1]), group_keys)
    search = NearestCentreSearch(points)
    for start, end in zip(bounds, bounds[1:]):
        yield np.array(
            [
                rows.start + search.nearest(arrays.vectors[rows])
                for rows in set_slices[start:end]
            ]
        )


def _describe(
    centre_idx: np.ndarray,
    arrays: CentreArrays,
    group_keys: Sequence[str],
    label_col: str,
) -> list:
    labels = to_lists(
        arrays.names[label_col].take(centre_idx.T.ravel()), len(centre_idx)
    )
    return [*arrays.names.select(group_keys).take(centre_idx[0]).columns, labels]
