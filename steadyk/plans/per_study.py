"""Consensus clustering of many studies at once, each with its own points and arguments.

The study is a grouping key, so the number of Spark jobs does not grow with the number of studies.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyk.functions.k_lists import find_invalid_tokens
from steadyk.functions.lloyd import StoppingCriteria
from steadyk.operators.consensus import MIN_COSAMPLED, measure
from steadyk.operators.grouped_kmeans import GroupFits, InitStrategy, fit_groups
from steadyk.operators.pairs import pair_histogram
from steadyk.operators.partitioning import broadcast_join_if_small, skew_aware_join
from steadyk.operators.sampling import DEFAULT_SEED, subsample_groups, ticket
from steadyk.operators.selection import validate_study_arguments, choose_k
from steadyk.sources.tables import write_table
from steadyk.sources.workspace import write_temp_table

log = logging.getLogger(__name__)

_MAX_LOGGED_TOKENS = 50
_STUDY_KEYS = ["study_id"]
_MATRIX_KEYS = [*_STUDY_KEYS, "k"]

# Longer K lists are split into chunks so that one study's arguments cannot overload a task.
_KS_PER_TASK = 8


@dataclass(frozen=True)
class StudyResults:
    """The output tables: ``skipped`` studies with their reasons, and results for the rest.

    ``warnings`` lists every K-list token that did not produce a K.
    """

    warnings: DataFrame
    skipped: DataFrame
    scores: DataFrame
    choices: DataFrame
    centres: DataFrame
    labels: DataFrame


def cluster_studies(
    studies: DataFrame,
    points: DataFrame,
    output_dir: str,
    dim: int,
    n_starts: int = 3,
    seed: int = DEFAULT_SEED,
) -> StudyResults:
    """Select each study's K by the lowest ambiguity across its resamples, and label its points.

    ``studies`` holds the arguments described in ``selection.validate_study_arguments``, and
    ``points`` the valid points with their ``study_id``. A study that cannot run is skipped with a
    reason and never fails the others. The final fit is initialised from the lowest-SSE resample.
    """
    points = points.select(*_STUDY_KEYS, "point_id", "features")
    validated_studies = write_table(
        validate_study_arguments(studies, points, _STUDY_KEYS), f"{output_dir}/studies"
    )
    study_args = validated_studies.filter("status = 'ok'").drop("k_values", "status")
    study_args = study_args.withColumn(
        "sample_size", F.least("sample_size", "n_points")
    )
    warnings = _report_ignored_tokens(validated_studies, f"{output_dir}/warnings")

    run_labels = _cluster_resamples(
        study_args, points, dim, InitStrategy(n_starts, wrap=True), seed
    )
    scores = measure(
        pair_histogram(run_labels, _MATRIX_KEYS, MIN_COSAMPLED), _MATRIX_KEYS
    )
    scores = write_table(scores, f"{output_dir}/scores")
    best_ks = choose_k(scores, _STUDY_KEYS, ["ambiguity"])
    best_ks = best_ks.selectExpr(*_STUDY_KEYS, "best_k", "score AS ambiguity")
    best_ks = write_table(best_ks, f"{output_dir}/choices")

    final_fit_args = best_ks.join(study_args, _STUDY_KEYS).select(
        *_STUDY_KEYS, "best_k", "converge_dist"
    )
    study_points = broadcast_join_if_small(
        points,
        final_fit_args.join(_init_from_best_runs(run_labels, best_ks), _STUDY_KEYS),
        _STUDY_KEYS,
    )
    # Seed points get negative ``turn`` values so they sort first. The rest serve as a fallback.
    fallback_order = F.shiftrightunsigned(ticket(seed, "final start", "point_id"), 1)
    init_order = F.coalesce(
        -F.nullifzero(F.array_position("starts", F.col("point_id"))), fallback_order
    )
    fits = fit_groups(
        study_points.withColumn("turn", init_order),
        _STUDY_KEYS,
        dim,
        F.array("best_k"),
        StoppingCriteria(0.0, settle=True),
        starts=InitStrategy(wrap=True),
        converge_dist=F.col("converge_dist"),
        sizes=study_args.selectExpr(*_STUDY_KEYS, "n_points AS count"),
    )
    fits = GroupFits(write_table(fits.table, f"{output_dir}/fits"))
    return StudyResults(
        warnings,
        validated_studies.filter("status != 'ok'").selectExpr(
            *_STUDY_KEYS, "status AS reason"
        ),
        scores,
        best_ks,
        write_table(fits.centres, f"{output_dir}/centres"),
        skew_aware_join(
            fits.labels.select("point_id", *_STUDY_KEYS, "cluster_no", "dist2"),
            best_ks,
            _STUDY_KEYS,
        ),
    )


def _report_ignored_tokens(studies: DataFrame, path: str) -> DataFrame:
    warnings = write_table(find_invalid_tokens(studies, _STUDY_KEYS, "k_values"), path)
    ignored_counts = warnings.filter("verdict = 'ignored'").groupBy("token").count()
    top_tokens = ignored_counts.orderBy(F.desc("count"), "token").take(
        _MAX_LOGGED_TOKENS + 1
    )
    for token, n_occurrences in top_tokens[:_MAX_LOGGED_TOKENS]:
        log.warning(
            "ignoring the token %r in K lists (%d times, see %s)",
            token,
            n_occurrences,
            path,
        )
    if len(top_tokens) > _MAX_LOGGED_TOKENS:
        log.warning("ignoring further tokens in K lists; all are listed in %s", path)
    return warnings


def _init_from_best_runs(run_labels: DataFrame, best_ks: DataFrame) -> DataFrame:
    """Return the points nearest to the centres of each study's lowest-SSE run for ``best_k``.

    Finding those points requires sorting the labels, so the run is selected first using only sums.
    """
    best_runs = (
        run_labels.groupBy(*_MATRIX_KEYS, "h")
        # Cast to single precision so that summation order does not break ties between equal runs.
        .agg(F.expr("float(sum(dist2)) AS cost"))
        .join(best_ks.selectExpr(*_STUDY_KEYS, "best_k AS k"), _MATRIX_KEYS)
        .groupBy(*_MATRIX_KEYS)
        .agg(F.min_by("h", F.struct("cost", "h")).alias("h"))
    )
    return (
        broadcast_join_if_small(
            run_labels, best_runs, [*_MATRIX_KEYS, "h"], "left_semi"
        )
        .groupBy(*_STUDY_KEYS, "cluster_no")
        .agg(F.min(F.struct("dist2", "point_id")).alias("nearest"))
        .groupBy(*_STUDY_KEYS)
        .agg(F.sort_array(F.collect_list("nearest.point_id")).alias("starts"))
    )


def _explode_k_chunks(df: DataFrame) -> DataFrame:
    """Explode each row into one row per chunk of its K list."""
    exploded_df = df.selectExpr(
        "*", f"explode(sequence(1, size(ks), {_KS_PER_TASK})) AS list_place"
    )
    return exploded_df.withColumn("ks", F.slice("ks", "list_place", _KS_PER_TASK))


def _cluster_resamples(
    study_args: DataFrame,
    points: DataFrame,
    dim: int,
    init_strategy: InitStrategy,
    seed: int,
) -> DataFrame:
    """Draw each study's resamples once, cluster them for each of its Ks and return the labels."""
    chunk_keys = [*_STUDY_KEYS, "list_place"]
    max_sample_size = study_args.agg(F.max("sample_size")).first()[0] or 0
    sampling_args = study_args.select(
        *_STUDY_KEYS, "n_points", "sample_size", "n_resamples"
    )
    sampled_ids = subsample_groups(
        broadcast_join_if_small(points.drop("features"), sampling_args, _STUDY_KEYS),
        _STUDY_KEYS,
        max_sample_size,
        seed,
    )
    sampled_points = skew_aware_join(
        sampled_ids.select("h", "point_id"), points, ["point_id"]
    )
    sampled_points = skew_aware_join(
        sampled_points,
        _explode_k_chunks(study_args.select(*_STUDY_KEYS, "ks", "converge_dist")),
        _STUDY_KEYS,
    )
    resample_sizes = _explode_k_chunks(study_args).selectExpr(
        *chunk_keys,
        "explode(sequence(0, n_resamples - 1)) AS h",
        "sample_size AS count",
    )
    labels = fit_groups(
        sampled_points.withColumn("turn", ticket(seed, "start", "h", "point_id")),
        [*chunk_keys, "h"],
        dim,
        F.col("ks"),
        StoppingCriteria(0.0),
        starts=init_strategy,
        converge_dist=F.col("converge_dist"),
        sizes=resample_sizes,
    ).labels
    labels = labels.select(*_MATRIX_KEYS, "h", "point_id", "cluster_no", "dist2")
    return write_temp_table(labels, "run-labels")
