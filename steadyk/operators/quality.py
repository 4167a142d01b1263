"""Cluster quality metrics for given centres: compactness, separation and outliers."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steadyk.functions.batches import to_matrix
from steadyk.functions.geometry import NearestCentreSearch, squared_distances
from steadyk.functions.scores import zero_below
from steadyk.functions.vectors import squared_distance
from steadyk.operators.assignment import assign_nearest
from steadyk.operators.centres import Centres, move_centres
from steadyk.operators.partitioning import (
    broadcast_join_if_small,
    skew_aware_join,
    map_partitions,
    build_schema,
)
from steadyk.operators.passes import cluster_totals


def find_exemplars(
    labelled_df: DataFrame, cluster_keys: Sequence[str], n: int
) -> DataFrame:
    """Return the ``n`` points nearest each cluster's centre, ranked from 1 in ``place``.

    Spark pushes the rank limit down into each task, so at most ``n`` rows per cluster and task
    are shuffled.
    """
    rank = F.row_number().over(
        Window.partitionBy(*cluster_keys).orderBy("dist2", "point_id")
    )
    return labelled_df.withColumn("place", rank).filter(F.col("place") <= n)


def find_outliers(
    labelled_df: DataFrame, cluster_keys: Sequence[str], factor: float
) -> DataFrame:
    """Return the points whose ``dist2`` exceeds ``factor`` times their cluster's ``mean_dist2``."""
    mean_dist2_df = labelled_df.groupBy(*cluster_keys).agg(
        F.avg("dist2").alias("mean_dist2")
    )
    return broadcast_join_if_small(labelled_df, mean_dist2_df, cluster_keys).filter(
        F.col("dist2") > factor * F.col("mean_dist2")
    )


def cluster_moments(points: DataFrame, centres: Centres) -> DataFrame:
    """Return each non-empty cluster's input ``centroid``, ``size``, ``mean`` and ``scatter``.

    ``scatter`` is the sum of squares about the mean. One pass is enough, because it equals the sum
    of squares about the centre minus the size times the squared distance from centre to mean.
    """
    updated_df = move_centres(
        centres.table, cluster_totals(points, centres), centres.keys, centres.dim
    )
    return updated_df.filter("size > 0").selectExpr(
        *centres.names,
        "previous AS centroid",
        "size",
        "centroid AS mean",
        "IF(sse - size * move > 1e-12 * sse, sse - size * move, 0d) AS scatter",
    )


def separation(points: DataFrame, centres: Centres) -> DataFrame:
    """Compute each centre set's within- and between-cluster sums of squares and variance ratio.

    The ratio is the Calinski-Harabasz index (1974); higher is better.
    """
    set_window = Window.partitionBy(*centres.keys)
    overall_mean = (
        F.sum(F.expr(f"share * mean[{i}]")).over(set_window) for i in range(centres.dim)
    )
    between_ss = F.sum(F.col("size") * squared_distance("mean", "overall", centres.dim))
    return (
        cluster_moments(points, centres)
        .withColumn("share", F.col("size") / F.sum("size").over(set_window))
        .withColumn("overall", F.array(*overall_mean))
        .groupBy(*centres.keys)
        .agg(
            F.count("*").alias("n_clusters"),
            zero_below(F.sum("scatter"), 1e-6).alias("within_ss"),
            zero_below(between_ss, 1e-6).alias("between_ss"),
            F.sum("size").alias("_n"),
        )
        .selectExpr(
            "* EXCEPT (_n)",
            """try_divide(between_ss, n_clusters - 1) * try_divide(_n - n_clusters, within_ss)
               AS variance_ratio""",
        )
    )


def silhouette(points: DataFrame, centres: Centres) -> DataFrame:
    """Compute each cluster's exact mean silhouette (Rousseeuw, 1987) using squared distances.

    A point's mean squared distance to a cluster is its squared distance to the cluster's mean
    plus the cluster's variance, so two passes replace an all-pairs comparison. Appending each
    cluster's standard deviation to its mean as an extra coordinate turns the search for the
    nearest other cluster into an ordinary nearest-centre search.
    """
    moments_df = cluster_moments(points, centres).selectExpr(
        "* EXCEPT (mean, scatter)", "array_append(mean, sqrt(scatter / size)) AS lifted"
    )
    clusters = Centres(moments_df, centres.dim, centres.keys).computed()
    if clusters.arrays is None:
        partial_df = _silhouettes_by_join(points, clusters)
    else:
        partial_df = _silhouettes_by_broadcast(points, clusters)
    return partial_df.groupBy(*centres.names, "size").agg(
        F.expr("sum(silhouette) / size AS mean_silhouette")
    )


def _silhouettes_by_broadcast(points: DataFrame, clusters: Centres) -> DataFrame:
    """Sum silhouettes per task; ``a`` is the intra-cluster and ``b`` the nearest-cluster distance."""
    arrays = clusters.arrays
    group_cols = [*clusters.names, "size"]
    dim = clusters.dim

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        augmented_means = to_matrix(arrays.names["lifted"], dim + 1)
        sizes = arrays.names["size"].to_numpy()
        leave_one_out_factor = sizes / np.maximum(sizes - 1, 1)
        totals = np.zeros(len(sizes))
        for batch in batches:
            search = NearestCentreSearch(to_matrix(batch["features"], dim))
            padded_search = NearestCentreSearch(np.pad(search.points, [(0, 0), (0, 1)]))
            for set_slice in (s for s in arrays.sets() if s.stop - s.start > 1):
                means = augmented_means[set_slice]
                labels = search.nearest(arrays.vectors[set_slice])
                a = squared_distances(padded_search.points, means.take(labels, axis=0))
                a = a * leave_one_out_factor[set_slice][labels]
                b = padded_search.label(means, skip=labels)[1]
                scores = np.divide(
                    b - a, np.maximum(a, b), out=np.zeros(len(a)), where=a != b
                )
                totals[set_slice] += np.bincount(labels, scores, len(means))
        yield [
            *arrays.names.select(group_cols).columns,
            np.where(sizes > 1, totals, 0.0),
        ]

    schema = build_schema(clusters.table, group_cols, "silhouette double")
    return map_partitions(points.select("features"), aggregate_partition, schema)


def _silhouettes_by_join(points: DataFrame, clusters: Centres) -> DataFrame:
    """Compute per-point silhouettes with joins, when there are too many clusters to broadcast."""
    keys = clusters.keys
    cluster_keys = clusters.names
    dim = clusters.dim + 1
    points = points.select(
        "point_id", "features", F.array_append("features", 0.0).alias("padded")
    )
    augmented_means = Centres(
        clusters.table.selectExpr(*cluster_keys, "lifted AS centroid"), dim, keys
    )
    nearest_df = assign_nearest(
        points.selectExpr("point_id", "padded AS features"),
        augmented_means,
        ["point_id"],
        runner_up=True,
    )
    labelled_df = assign_nearest(points, clusters, ["point_id", "padded"]).drop("dist2")
    return (
        skew_aware_join(labelled_df, clusters.table.drop("centroid"), cluster_keys)
        .join(
            nearest_df.withColumnRenamed("cluster_no", "closest"), ["point_id", *keys]
        )
        .withColumn("a", squared_distance("padded", "lifted", dim))
        .withColumn("a", F.expr("a * try_divide(size, size - 1)"))
        .withColumn("b", F.expr("IF(closest = cluster_no, second_dist2, dist2)"))
        .selectExpr(
            *cluster_keys,
            "size",
            "coalesce(try_divide(b - a, greatest(a, b)), 0d) AS silhouette",
        )
    )
