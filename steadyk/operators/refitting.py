"""Evaluate completed runs with one extra k-means iteration starting from their cluster means."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyk import limits
from steadyk.functions.batches import (
    bounds_from_keys,
    group_bounds,
    group_indices,
    to_matrix,
)
from steadyk.functions.geometry import squared_distances
from steadyk.functions.lloyd import Block, Runs
from steadyk.functions.vectors import aggregate_elementwise
from steadyk.operators.assignment import assign_in_groups
from steadyk.operators.centres import compute_centre_shift, cluster_means, move_centres
from steadyk.operators.partitioning import (
    count_table_values,
    skew_aware_join,
    map_groups,
    build_schema,
    split_by_size,
)

_METRIC_FIELDS = {
    "size": "bigint",
    "sse": "double",
    "move": "double",
    "n_unseen": "bigint",
    "unseen_sse": "double",
}


def remaining_shift(
    labels: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    dim: int,
    converge_dist: float,
) -> DataFrame:
    """Check each run's convergence using the total squared centre shift of one more iteration.

    Duplicate labels count once, and labels of points missing from ``points`` are ignored.
    """
    run_keys = [*keys, "h"]
    members = skew_aware_join(
        labels, points.select("point_id", "features"), ["point_id"]
    )
    return compute_centre_shift(
        _refit(members, labels.groupBy(run_keys).count(), run_keys, dim),
        run_keys,
        converge_dist,
    )


def holdout_cost(
    labels: DataFrame, points: DataFrame, keys: Sequence[str], dim: int
) -> DataFrame:
    """Compare the cost of the runs' cluster means on training points and on held-out points.

    A run's held-out points are those in the next run but not in the run itself. A large gap
    between the two costs indicates that K overfits.
    """
    run_keys = [*keys, "h"]
    members = skew_aware_join(
        labels, points.select("point_id", "features"), ["point_id"]
    )
    stack_expr = "stack(2, bigint(h), cluster_no, h - 1L, NULL) AS (h, cluster_no)"
    run_points = members.selectExpr(*keys, "point_id", "features", stack_expr)
    run_sizes = labels.selectExpr(*keys, stack_expr).groupBy(run_keys).count()
    return (
        _refit(run_points, run_sizes, run_keys, dim)
        .groupBy(*keys)
        .agg(
            F.sum("size").alias("n_own"),
            F.expr("sum(sse) / sum(size) AS own_cost"),
            F.sum("n_unseen").alias("n_held_out"),
            F.expr("try_divide(sum(unseen_sse), sum(n_unseen)) AS held_out_cost"),
        )
    )


def _refit(
    run_points: DataFrame, run_sizes: DataFrame, run_keys: list[str], dim: int
) -> DataFrame:
    """Compute one row of ``_METRIC_FIELDS`` per cluster mean, over the points nearest to it.

    Within a run, a point is a training point if it has a ``cluster_no``, and held out if all its
    labels are null.
    """
    run_points = run_points.select(*run_keys, "point_id", "cluster_no", "features")
    small_runs, large_runs = split_by_size(
        run_points, run_keys, limits.TASK_VALUES.of(run_points) // dim, run_sizes
    )
    schema = build_schema(
        run_points,
        run_keys,
        *(f"{name} {dtype}" for name, dtype in _METRIC_FIELDS.items()),
    )
    n_values = count_table_values(run_points, dim, run_sizes)
    metrics = map_groups(
        small_runs,
        run_keys,
        [],
        lambda batch: _refit_in_task(batch, run_keys, dim),
        schema,
        n_values,
    )
    return (
        metrics
        if large_runs is None
        else metrics.unionByName(_refit_by_joins(large_runs, run_keys, dim))
    )


def _refit_in_task(
    batch: pa.RecordBatch, run_keys: list[str], dim: int
) -> Iterator[list]:
    points = to_matrix(batch["features"], dim)
    group_ids = group_indices(group_bounds(batch, run_keys))
    point_ids = batch["point_id"].to_numpy()
    cluster_nos = batch["cluster_no"].fill_null(0).to_numpy()
    is_unlabelled = batch["cluster_no"].is_null().to_numpy(zero_copy_only=False)

    order = np.lexsort((is_unlabelled, point_ids, group_ids))
    distinct_idx = order[
        bounds_from_keys(len(order), [group_ids, point_ids[order]])[:-1]
    ]
    train_idx = distinct_idx[~is_unlabelled[distinct_idx]]
    holdout_idx = distinct_idx[is_unlabelled[distinct_idx]]
    train_idx = train_idx[np.lexsort((cluster_nos[train_idx], group_ids[train_idx]))]

    cluster_bounds = bounds_from_keys(
        len(train_idx), [group_ids[train_idx], cluster_nos[train_idx]]
    )
    means = (
        np.add.reduceat(points[train_idx], cluster_bounds[:-1])
        / np.diff(cluster_bounds)[:, None]
    )
    first_idx = train_idx[cluster_bounds[:-1]]
    run_bounds = bounds_from_keys(len(first_idx), [group_ids[first_idx]])
    runs = Runs(means, run_bounds, group_ids[first_idx[run_bounds[:-1]]])
    train, holdout = (
        Block.grouped(points[idx], group_ids[idx]).measure(runs)
        for idx in (train_idx, holdout_idx)
    )
    shift = squared_distances(train.means(means), means)
    yield [
        *batch.select(run_keys).take(first_idx).columns,
        train.size,
        train.sse,
        shift,
        holdout.size,
        holdout.sse,
    ]


def _refit_by_joins(run_points: DataFrame, run_keys: list[str], dim: int) -> DataFrame:
    run_points = run_points.groupBy(*run_keys, "point_id").agg(
        F.max("cluster_no").alias("cluster_no"),
        aggregate_elementwise("first", "features", dim).alias("features"),
    )
    run_points = run_points.withColumn("own", F.isnotnull("cluster_no"))
    is_train = F.col("own")
    means = cluster_means(run_points.filter(is_train), run_keys, dim)
    labelled = assign_in_groups(run_points.drop("cluster_no"), means, run_keys, dim)
    metric_aggs = (
        F.sum(F.when(is_train, F.col("dist2"))).alias("sse"),
        F.count_if(~is_train).alias("n_unseen"),
        F.sum(F.when(~is_train, F.col("dist2"))).alias("unseen_sse"),
    )
    labelled = labelled.withColumn("features", F.when(is_train, F.col("features")))
    updated_centres = move_centres(
        means, cluster_means(labelled, run_keys, dim, *metric_aggs), run_keys, dim
    )
    return updated_centres.select(
        *run_keys, *(F.zeroifnull(name).alias(name) for name in _METRIC_FIELDS)
    )
