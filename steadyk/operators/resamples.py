"""Measure how well resamples cover the data, and convert stored resamples to points.

A ``draws`` DataFrame has the columns ``h``, ``draw_no`` and ``point_id`` plus the study ``keys``.
Duplicate rows always count once, whereas a point with two draw numbers was drawn twice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steadyk.functions.scores import coverage, pair_count
from steadyk.operators.pairs import consensus_matrix, pair_histogram
from steadyk.operators.partitioning import skew_aware_join, with_row_number
from steadyk.operators.runs import with_previous_run
from steadyk.sources.workspace import write_temp_table


def aggregate_draws(draws: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the draw count (``weight``) and first draw (``turn``) per resample and point."""
    return draws.groupBy(*keys, "h", "point_id").agg(
        F.countDistinct("draw_no").alias("weight"), F.min("draw_no").alias("turn")
    )


def inclusion_frequency(draws: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each drawn point's ``draws``, ``n_resamples`` containing it and draws per resample."""
    per_point = (
        aggregate_draws(draws, keys)
        .groupBy(*keys, "point_id")
        .agg(F.sum("weight").alias("draws"), F.count("*").alias("n_resamples"))
    )
    per_study = draws.groupBy(*keys).agg(F.countDistinct("h").alias("_total"))
    return skew_aware_join(per_point, per_study, keys).selectExpr(
        "* EXCEPT (_total)", "draws / _total AS frequency"
    )


def coverage_score(
    draws: DataFrame, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each study's sum of inclusion frequencies divided by its number of point pairs."""
    per_study = (
        draws.groupBy(*keys, "h")
        .agg(F.countDistinct("draw_no").alias("draws"))
        .groupBy(*keys)
        .agg(F.count("*").alias("n_resamples"), F.sum("draws").alias("draws"))
    )
    return (
        per_study.join(
            points.groupBy(*keys).agg(F.count("*").alias("n_points")), keys, "left"
        )
        .withColumn("n_points", F.zeroifnull("n_points"))
        .withColumn(
            "coverage", coverage(F.expr("draws / n_resamples"), F.col("n_points"))
        )
    )


def resample_overlap(draws: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the fraction of resample h-1 that is also in resample ``h``.

    The overlap is 1 for the first resample and null if resample h-1 is missing.
    """
    counts = (
        with_previous_run(draws, keys, F.lit(True))
        .groupBy(*keys, "h")
        .agg(
            F.count("now").alias("n_points"),
            F.count("before").alias("n_before"),
            F.count_if(F.col("now") & F.col("before")).alias("n_both"),
        )
    )
    return counts.filter("n_points > 0").selectExpr(
        *keys,
        "int(h) AS h",
        "n_points",
        "CASE WHEN h = 0 THEN n_points WHEN n_before > 0 THEN n_both END AS shared",
        "IF(h = 0, 1d, try_divide(n_both, n_before)) AS overlap",
    )


def cosample_counts(draws: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the resamples containing both points, for each pair co-sampled at least once."""
    matrix = consensus_matrix(_resamples_to_labels(draws, keys), keys)
    return matrix.select(*keys, "point_i", "point_j", "cosampled")


def pair_coverage(draws: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each study's histogram of drawn point pairs by the number of resamples they share.

    Pairs that were never co-sampled are counted by subtraction, since they can be nearly all pairs.
    """
    # Add each co-sampled pair to its own bin and subtract it from bin 0, which starts at all pairs.
    cosampled_pairs = pair_histogram(
        _resamples_to_labels(draws, keys), keys
    ).selectExpr(
        *keys, "stack(2, cosampled, n_pairs, 0L, -n_pairs) AS (cosampled, n_pairs)"
    )
    all_pairs = (
        draws.groupBy(*keys)
        .agg(F.countDistinct("point_id").alias("n"))
        .select(*keys, F.lit(0).alias("cosampled"), pair_count("n").alias("n_pairs"))
    )
    return (
        cosampled_pairs.unionByName(all_pairs)
        .groupBy(*keys, "cosampled")
        .agg(F.sum("n_pairs").alias("n_pairs"))
        .filter("n_pairs > 0")
        .withColumn(
            "share", F.col("n_pairs") / F.sum("n_pairs").over(Window.partitionBy(*keys))
        )
    )


def append_resamples(
    draws: DataFrame,
    new_resamples: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
) -> DataFrame:
    """Append separately drawn resamples with new ``h`` values, flagging their rows ``appended``.

    ``id_cols`` identify and order a study's resamples in ``new_resamples``. The distinct points
    of each resample become its draws, numbered by ascending id.
    """
    old_id_cols = [f"_old_{name}" for name in id_cols]
    new_resamples = new_resamples.withColumnsRenamed(dict(zip(id_cols, old_id_cols)))
    resample_keys = [*keys, *old_id_cols]
    sizes = write_temp_table(
        new_resamples.groupBy(*resample_keys).count(), "resample-sizes"
    )

    ranked = with_row_number(sizes.drop("count"), keys, old_id_cols, "_place")
    max_h = draws.groupBy(*keys).agg(F.max("h").alias("_last"))
    h_mapping = skew_aware_join(ranked, max_h, keys, "left").selectExpr(
        *resample_keys, "int(coalesce(_last, -1) + _place + 1) AS h"
    )
    members = new_resamples.select(*resample_keys, "point_id").distinct()
    members = with_row_number(members, resample_keys, ["point_id"], "draw_no", sizes)

    columns = [*keys, "h", "int(draw_no) AS draw_no", "point_id"]
    appended = skew_aware_join(members, h_mapping, resample_keys).selectExpr(
        *columns, "true AS appended"
    )
    return (
        draws.selectExpr(*columns, "false AS appended").distinct().unionByName(appended)
    )


def _resamples_to_labels(draws: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert draws to labels, treating each resample as a run with a single cluster."""
    return draws.select(*keys, "h", "point_id", F.lit(0).alias("cluster_no"))
