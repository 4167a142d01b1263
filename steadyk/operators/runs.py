"""Clustering run statistics computed from counts alone, without materialising point pairs.

A ``labels`` DataFrame has the columns ``h``, ``point_id`` and a non-null ``cluster_no``, plus the
``keys`` that identify a group of runs. It has one row per run and point unless noted otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steadyk.functions.scores import pair_count
from steadyk.operators.partitioning import with_row_number


def group_members(
    labels: DataFrame, group_cols: Sequence[str], page_size: int | None = None
) -> DataFrame:
    """Return the ``size`` and sorted, distinct ``point_ids`` of each cluster or resample.

    One row per group works for up to a few million points. For larger groups, set ``page_size``
    to split each group into several rows, numbered by ``page`` and built in separate tasks.
    """
    if page_size is not None:
        numbered = with_row_number(
            labels.select(*group_cols, "point_id").distinct(),
            group_cols,
            ["point_id"],
            "page",
        )
        labels = numbered.withColumn("page", F.expr(f"page DIV {page_size}"))
        group_cols = [*group_cols, "page"]
    members = labels.groupBy(*group_cols).agg(
        F.sort_array(F.collect_set("point_id")).alias("point_ids")
    )
    return members.selectExpr(
        *group_cols, "bigint(size(point_ids)) AS size", "point_ids"
    )


def label_history(labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each point's ``n_runs`` and ``labels``, one entry per run. Duplicates count once."""
    history = F.sort_array(F.collect_set(F.struct("h", "cluster_no"))).alias("labels")
    histories = labels.groupBy(*keys, "point_id").agg(history)
    return histories.selectExpr(
        *keys, "point_id", "bigint(size(labels)) AS n_runs", "labels"
    )


def cluster_sizes(labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the points in each cluster of each run as ``n_points``."""
    return labels.groupBy(*keys, "h", "cluster_no").agg(F.count("*").alias("n_points"))


def connectivity_density(sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the mean true cells per row of each run's connectivity matrix, diagonal included."""
    n_points = F.sum("n_points")
    n_connected = F.sum(F.col("n_points") * F.col("n_points"))
    return sizes.groupBy(*keys, "h").agg(
        n_points.alias("n_points"),
        n_connected.alias("connected_cells"),
        (n_connected / n_points).alias("density"),
    )


def average_connectivity(
    sizes: DataFrame, keys: Sequence[str], totals: Sequence[str] = ()
) -> DataFrame:
    """Return the ratio of co-clustered pairs to co-sampled pairs, pooled over each group's runs.

    ``totals`` lists additional columns of ``sizes`` to sum per group.
    """
    extra_sums = [F.sum(name).alias(name) for name in totals]
    per_run = sizes.groupBy(*keys, "h").agg(
        F.sum(pair_count("n_points")).alias("connected"),
        F.sum("n_points").alias("drawn"),
        *extra_sums,
    )
    connected = F.sum("connected")
    cosampled = F.sum(pair_count("drawn"))
    return per_run.groupBy(*keys).agg(
        F.count("*").alias("n_runs"),
        connected.alias("connected_pairs"),
        cosampled.alias("cosampled_pairs"),
        F.try_divide(connected, cosampled).alias("avg_connectivity"),
        *extra_sums,
    )


def with_previous_run(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Pair each point's ``value`` in run ``h`` (``now``) with its value in run h-1 (``before``).

    Returns one row per ``h`` and point present in either run, with null for a missing side.
    Duplicates count once. Each row is emitted for both its own run and the next, which takes one
    shuffle and avoids the large partitions that a window over a point's runs would create.
    """
    stack_expr = (
        "stack(2, bigint(h), _value, NULL, h + 1L, NULL, _value) AS (h, now, before)"
    )
    return (
        df.withColumn("_value", value)
        .selectExpr(*keys, "point_id", stack_expr)
        .groupBy(*keys, "h", "point_id")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )


def run_agreement(labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the adjusted Rand index (Hubert and Arabie, 1985) between consecutive runs.

    Only points present in both runs are compared, and at least two are required. Duplicates count
    once.
    """
    run_keys = [*keys, "h"]
    shared_points = with_previous_run(labels, keys, F.col("cluster_no")).dropna(
        subset=["now", "before"]
    )
    scores = partition_agreement(shared_points, run_keys).filter("n_shared >= 2")
    return scores.withColumn("h", F.col("h").cast("int"))


def partition_agreement(
    df: DataFrame, keys: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Compute the adjusted Rand index between the labels ``before`` and ``now`` as ``agreement``.

    Each row counts as one of a group's ``n_shared`` points, or as ``weight_col`` points if given.
    """
    grouping_sets = [
        [*keys, *label_cols]
        for label_cols in ([], ["before"], ["now"], ["before", "now"])
    ]
    contingency_table = (
        df.groupBy(*grouping_sets[-1])
        .agg((F.sum(weight_col) if weight_col else F.count("*")).alias("count"))
        .groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(F.sum("count").alias("n"))
    )

    def sum_grouping_set(value: Column, before: bool, now: bool) -> Column:
        return F.sum(
            F.when(
                (F.isnotnull("before") == before) & (F.isnotnull("now") == now), value
            )
        )

    counts = contingency_table.groupBy(*keys).agg(
        sum_grouping_set(F.col("n"), before=False, now=False).alias("n_shared"),
        sum_grouping_set(pair_count("n"), before=True, now=False).alias(
            "joined_before"
        ),
        sum_grouping_set(pair_count("n"), before=False, now=True).alias("joined_now"),
        sum_grouping_set(pair_count("n"), before=True, now=True).alias("joined_both"),
    )
    # Use decimals: products of pair counts overflow a bigint, and rounding errors in doubles would
    # make an agreement of exactly 0 inexact.
    n_pairs, n_before, n_now, n_both = (
        count.cast("decimal(19, 0)")
        for count in (pair_count("n_shared"), *map(F.col, counts.columns[-3:]))
    )
    numerator = 2 * (n_pairs * n_both - n_before * n_now)
    denominator = n_pairs * (n_before + n_now) - 2 * n_before * n_now
    agreement = F.coalesce(
        F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(1.0)
    )
    return counts.withColumn("agreement", agreement)
