"""Validate a sweep's arguments and select the number of clusters from its scores."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyk.functions.k_lists import EXPANDED_KS_SQL, with_k_ranges


class Criterion(NamedTuple):
    """The score column used to select K, and whether higher values are better."""

    column: str
    highest_wins: bool


CRITERIA = {
    # Prefers consensus closest to 0 or 1. The only criterion not biased towards the smallest K.
    "ambiguity": Criterion("ambiguity", highest_wins=False),
    "max_mean": Criterion("mean_consensus", highest_wins=True),
    "connectivity": Criterion("avg_connectivity", highest_wins=True),
    # Identical for all Ks that share resamples, since it scores the resampling, not the clusters.
    "coverage": Criterion("coverage", highest_wins=True),
}

_STATUS_EXPR = """
CASE
  WHEN k_values IS NULL OR sample_size IS NULL OR converge_dist IS NULL OR n_resamples IS NULL
    THEN 'missing'
  WHEN open_range THEN 'bad_range'
  WHEN min_k IS NULL OR min_k < 1 THEN 'bad_k'
  WHEN n_resamples < 1 OR NOT (converge_dist >= 0 AND converge_dist < double('inf'))
    THEN 'bad_limits'
  WHEN sample_size < max_k THEN 'small_sample'
  WHEN n_points < max_k THEN 'few_points'
  ELSE 'ok'
END
"""


def choose_k(
    scores: DataFrame, keys: Sequence[str], criteria: Sequence[str], slack: float = 0.0
) -> DataFrame:
    """Return each group's ``best_k`` and its ``score`` for each criterion.

    Selects the smallest K within ``slack`` of the best score. ``n_candidates`` counts the Ks with
    a non-null score; if there are none, the smallest K is returned with a null score.
    """
    criterion_structs = (
        f"struct('{name}' AS criterion, double({column}) AS score, {-1 if maximise else 1} AS sign)"
        for name, (column, maximise) in ((name, CRITERIA[name]) for name in criteria)
    )
    best_k_expr = (
        f"filter(_ks, entry -> _least IS NULL OR entry.cost <= _least + {slack}d)[0]"
    )
    return (
        scores.selectExpr(*keys, "k", f"inline(array({', '.join(criterion_structs)}))")
        .groupBy(*keys, "criterion")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(k, score, sign * score AS cost))) AS _ks"
            ),
            F.expr("min(sign * score) AS _least"),
            F.count("score").alias("n_candidates"),
        )
        .withColumn("_winner", F.expr(best_k_expr))
        .selectExpr(
            *keys, "criterion", "_winner.k AS best_k", "_winner.score", "n_candidates"
        )
    )


def validate_study_arguments(
    studies: DataFrame, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each study's ``n_points``, validation ``status`` and, if ``ok``, its sorted ``ks``.

    ``studies`` has ``k_values``, ``sample_size``, ``converge_dist`` and ``n_resamples``. The
    status identifies the first check that failed.
    """
    point_counts = points.groupBy(*keys).agg(F.count("*").alias("n_points"))
    return (
        with_k_ranges(studies, "k_values")
        .join(point_counts, list(keys), "left")
        .withColumn("n_points", F.zeroifnull("n_points"))
        .withColumn("status", F.expr(_STATUS_EXPR))
        .withColumn("ks", F.expr(f"CASE WHEN status = 'ok' THEN {EXPANDED_KS_SQL} END"))
        .select(*studies.columns, "n_points", "status", "ks")
    )
