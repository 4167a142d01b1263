"""K sweeps over previously stored resamples, for all studies at once."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyk.functions.lloyd import StoppingCriteria
from steadyk.operators.consensus import MIN_COSAMPLED, measure
from steadyk.operators.grouped_kmeans import GroupFits, InitStrategy, fit_groups
from steadyk.operators.pairs import pair_histogram
from steadyk.operators.partitioning import skew_aware_join
from steadyk.operators.resamples import aggregate_draws
from steadyk.sources.journal import Journal, content_digest
from steadyk.sources.workspace import write_temp_table

_RESAMPLE_KEYS = ["study_id", "h"]
_LABEL_COLUMNS = ["study_id", "k", "h", "point_id", "cluster_no"]

# Each K is committed as journal step K, which leaves step 0 free for the joined input.
_INPUT_STEP = 0


def fit_resamples(
    draws: DataFrame,
    points: DataFrame,
    dim: int,
    ks: Sequence[int],
    stop_rule: StoppingCriteria,
    init_strategy: InitStrategy = InitStrategy(),
) -> GroupFits:
    """Cluster every resample for every K, initialising from the first distinct vectors drawn.

    Points are weighted by their draw count. Draws with no match in ``points`` are dropped.
    """
    sampled_points = _join_draws_to_points(draws, points)
    resample_sizes = draws.groupBy(*_RESAMPLE_KEYS).count()
    return fit_groups(
        sampled_points,
        _RESAMPLE_KEYS,
        dim,
        ks,
        stop_rule,
        starts=init_strategy,
        sizes=resample_sizes,
    )


def score_resamples(
    draws: DataFrame,
    points: DataFrame,
    dim: int,
    ks: Sequence[int],
    stop_rule: StoppingCriteria,
) -> DataFrame:
    """Return ``n_runs`` and the consensus metrics for each study and K."""
    labels = fit_resamples(draws, points, dim, ks, stop_rule).labels
    labels = write_temp_table(labels.select(_LABEL_COLUMNS), "run-labels")
    matrix_keys = ["study_id", "k"]
    run_counts = labels.groupBy(*matrix_keys).agg(F.countDistinct("h").alias("n_runs"))
    return run_counts.join(
        measure(pair_histogram(labels, matrix_keys, MIN_COSAMPLED), matrix_keys),
        matrix_keys,
    )


def resumable_sweep(
    draws: DataFrame,
    points: DataFrame,
    dim: int,
    ks: Sequence[int],
    stop_rule: StoppingCriteria,
    checkpoint_dir: str,
    stop_after: int | None = None,
) -> DataFrame:
    """Fit the Ks not yet saved in ``checkpoint_dir``, and return the labels of all completed Ks.

    Each K is checkpointed on completion, so an interrupted job loses at most one K. ``stop_after``
    limits the number of new Ks in this call. A checkpoint saved with different arguments or input
    raises an error.
    """
    job_args = {"ks": sorted(set(ks)), "dim": dim, "rule": asdict(stop_rule)}
    journal = Journal(draws.sparkSession, checkpoint_dir)
    journal.bind(
        job_args | {"draws": content_digest(draws), "points": content_digest(points)}
    )
    committed_steps = journal.steps()
    if _INPUT_STEP not in committed_steps:
        journal.commit(
            _INPUT_STEP, journal.store(_join_draws_to_points(draws, points), "members")
        )
    sampled_points = journal.load([journal.read(_INPUT_STEP)])

    for k in sorted(set(ks).difference(committed_steps))[:stop_after]:
        labels = fit_groups(sampled_points, _RESAMPLE_KEYS, dim, [k], stop_rule).labels
        journal.commit(k, journal.store(labels.select(_LABEL_COLUMNS), f"labels-k{k}"))
    return journal.load([journal.read(k) for k in journal.steps() if k != _INPUT_STEP])


def _join_draws_to_points(draws: DataFrame, points: DataFrame) -> DataFrame:
    vectors = points.select("point_id", "features")
    return skew_aware_join(aggregate_draws(draws, ["study_id"]), vectors, ["point_id"])
