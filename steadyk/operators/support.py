"""Measure how well an ensemble's runs support a partition, without materialising point pairs.

Two points are co-assigned once for each run that gives them the same label, and every point is
co-assigned with itself. A point's co-assignments within a cluster can therefore be derived from
that cluster's point count per label. These counts are small and are pre-aggregated before the
shuffle, so the cost is linear in the number of labels, regardless of run or cluster size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steadyk.operators.partitioning import broadcast_join_if_small, skew_aware_join
from steadyk.sources.workspace import write_temp_table


def point_support(
    labels: DataFrame, cluster_assignments: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute each point's ``support``, the fraction of its co-assignments within its own cluster.

    ``n_mates`` is the total co-assignment count and ``n_inside`` the within-cluster count.
    ``labels`` has ``h``, ``point_id`` and ``cluster_no``; it is deduplicated and null labels are
    dropped. ``cluster_assignments`` maps each point of a group to one ``cluster_id``. Points
    missing from either table are excluded.
    """
    point_keys = [*group_keys, "point_id"]
    label_keys = [*group_keys, "h", "cluster_no"]
    valid_labels = labels.select(*label_keys, "point_id").dropna().distinct()
    joined_labels = write_temp_table(
        skew_aware_join(
            valid_labels,
            cluster_assignments.select(*point_keys, "cluster_id"),
            point_keys,
        ),
        "placed",
    )
    label_counts = (
        joined_labels.groupBy(*label_keys, "cluster_id")
        .agg(F.count("*").alias("n_inside"))
        .withColumn("n_mates", F.sum("n_inside").over(Window.partitionBy(*label_keys)))
    )
    return (
        broadcast_join_if_small(
            joined_labels, label_counts, [*label_keys, "cluster_id"]
        )
        .groupBy(*point_keys, "cluster_id")
        .agg(F.sum("n_mates").alias("n_mates"), F.sum("n_inside").alias("n_inside"))
        .withColumn("support", F.expr("n_inside / n_mates"))
    )


def assortativity(support: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate each group's ``point_support`` into the ``assortativity`` of Newman (2003).

    This is the fraction of co-assignments that fall within a cluster, adjusted for chance. It is 1
    if no run co-assigns points from different clusters and about 0 if the runs are independent of
    the clusters. That holds for any number of clusters, so scores are comparable across K. It is
    null for a single cluster.
    """
    # Cast to double because sums over all points can overflow a long.
    cluster_totals = support.groupBy(*group_keys, "cluster_id").agg(
        F.expr("sum(double(n_mates)) AS mates"),
        F.expr("sum(double(n_inside)) AS inside"),
    )
    observed = F.expr("sum(inside) / sum(mates)")
    expected = F.sum(F.col("mates") ** 2)
    expected /= F.sum("mates") ** 2
    return cluster_totals.groupBy(*group_keys).agg(
        F.count("*").alias("n_clusters"),
        F.try_divide(observed - expected, 1 - expected).alias("assortativity"),
    )
