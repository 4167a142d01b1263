"""End-to-end queries that sweep the candidate Ks, select one and label the points."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyk.operators.runs import average_connectivity, cluster_sizes
from steadyk.plans.jobs import JobResult, cluster_table
from steadyk.plans.per_study import cluster_studies
from steadyk.plans.stored_resamples import resumable_sweep, score_resamples
from steadyk.plans.sweep import SweepArguments, sweep
from steadyk.queries import inputs
from steadyk.queries import sql_parts as sql
from steadyk.queries.fitting import FITTED_RESAMPLES_CTE
from steadyk.queries.inputs import (
    DIM,
    MATRIX_KEYS,
    DEFAULT_STOP_RULE,
    STORED_KS,
    WIDE_DIM,
)
from steadyk.sources.tables import read_table
from steadyk.sources.workspace import new_output_path

DEFAULT_SWEEP = SweepArguments(
    "2,...,6", sample_size=500, converge_dist=0.01, n_resamples=10
)

_WIDE_SWEEP = SweepArguments(
    "2,...,5", 200, converge_dist=0.01, n_resamples=10, bootstrap=True
)


def consensus_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every point using the K whose pairwise consensus values are closest to 0 or 1."""
    points = read_table(spark, data_dir, "points")
    return _labels(
        cluster_table(points, new_output_path(spark, "consensus"), DIM, DEFAULT_SWEEP)
    )


def consensus_cluster_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run consensus clustering on high-dimensional vectors, using bootstrap resamples."""
    points = read_table(spark, data_dir, "wide_points").withColumnRenamed(
        "wide_id", "point_id"
    )
    result = cluster_table(
        points, new_output_path(spark, "wide-consensus"), WIDE_DIM, _WIDE_SWEEP
    )
    return _labels(result).withColumnRenamed("point_id", "wide_id")


def consensus_cluster_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run consensus clustering for each valid study, using its own points and arguments."""
    studies = read_table(spark, data_dir, "studies")
    points = inputs.points(spark, data_dir)
    labels = cluster_studies(
        studies, points, new_output_path(spark, "studies"), DIM
    ).labels
    return labels.select(
        "point_id", "study_id", "cluster_no", "dist2", "best_k", "ambiguity"
    )


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every candidate K on new resamples of all points, without a final fit."""
    count_cols = ["k", "n_runs", "cosampled_pairs", "connected_pairs"]
    scores = sweep(inputs.points(spark, data_dir), DIM, DEFAULT_SWEEP).scores
    return scores.select(*count_cols, "avg_connectivity", "coverage", "mean_dist2")


def k_sweep_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each K's stability using a single pass per initialisation.

    Each resample keeps the first of five random initialisations whose sum of squared centre shifts
    is at most 200.
    """
    sweep_args = replace(DEFAULT_SWEEP, one_step=True, n_starts=5, converge_dist=200.0)
    return sweep(inputs.points(spark, data_dir), DIM, sweep_args, pairwise=True).scores


def k_sweep_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each study's stored resamples and return its consensus scores per K."""
    draws = read_table(spark, data_dir, "samples")
    points = inputs.points(spark, data_dir)
    return score_resamples(draws, points, DIM, STORED_KS, DEFAULT_STOP_RULE)


K_SWEEP_STORED_SQL = f"""
WITH RECURSIVE {FITTED_RESAMPLES_CTE}, {sql.PAIRS_FROM_LABELS_CTE}
SELECT * FROM (SELECT study_id, k, count(DISTINCT h) AS n_runs FROM labelled GROUP BY ALL)
JOIN measures USING (study_id, k)
"""


def k_sweep_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connectivity scores from a sweep that is stopped after its first K and resumed."""
    draws = read_table(spark, data_dir, "samples")
    points = inputs.points(spark, data_dir)
    job_args = (
        draws,
        points,
        DIM,
        STORED_KS,
        DEFAULT_STOP_RULE,
        new_output_path(spark, "sweep"),
    )
    resumable_sweep(*job_args, stop_after=1)
    return average_connectivity(
        cluster_sizes(resumable_sweep(*job_args), MATRIX_KEYS), MATRIX_KEYS
    )


K_SWEEP_RESUME_SQL = f"""
WITH RECURSIVE {FITTED_RESAMPLES_CTE}, {sql.PAIRS_FROM_LABELS_CTE}, {sql.CONNECTIVITY_FROM_LABELS_CTE}
SELECT * FROM connectivity
"""


def _labels(result: JobResult) -> DataFrame:
    return result.labels.select(
        "point_id",
        "cluster_no",
        "dist2",
        F.lit(result.clustering.best_k).cast("int").alias("best_k"),
        F.lit(result.clustering.score).cast("double").alias("ambiguity"),
    )
