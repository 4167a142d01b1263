"""Consensus clustering of one table: score each K on resamples, select one and fit all points."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steadyk.functions.k_lists import k_ranges
from steadyk.functions.lloyd import StoppingCriteria
from steadyk.functions.scores import coverage
from steadyk.operators.centres import Centres
from steadyk.operators.ensembles import all_pairs_consensus
from steadyk.operators.grouped_kmeans import InitStrategy, fit_groups
from steadyk.operators.kmeans import fit_centres
from steadyk.operators.partitioning import broadcast_join_if_small
from steadyk.operators.runs import average_connectivity
from steadyk.operators.sampling import DEFAULT_SEED, bootstrap, subsample, ticket
from steadyk.operators.selection import CRITERIA, choose_k

# These scores require a full scan of the points, so they are computed only on request.
_PAIRWISE_SCORES = ("mean_consensus", "ambiguity")


@dataclass(frozen=True)
class SweepArguments:
    """Configuration for a K sweep, validated on construction before any data is read.

    Attributes:
        ks: candidate cluster counts, as integers or as a string such as ``"2,4,...,6"``.
        sample_size: points per resample, at least the largest K. Capped at the number of points.
        converge_dist: convergence threshold on the sum of squared centre shifts in one pass.
        n_resamples: number of resamples to draw, shared by all Ks.
        n_starts: random initialisations per resample and K, of which the best is kept.
        bootstrap: sample with replacement.
        one_step: run a single pass per initialisation, and keep the first that converges.
        seed: random seed for sampling and initialisation.
    """

    ks: Sequence[int] | str
    sample_size: int
    converge_dist: float
    n_resamples: int
    n_starts: int = 3
    bootstrap: bool = False
    one_step: bool = False
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        ranges = (
            k_ranges(self.ks) if isinstance(self.ks, str) else [(k,) for k in self.ks]
        )
        if not ranges or min(ks[0] for ks in ranges) < 1:
            raise ValueError(f"give at least one K, and none below 1: {self.ks!r}")
        if self.sample_size < max(ks[-1] for ks in ranges):
            raise ValueError(f"sample size {self.sample_size} is below the largest K")
        if self.n_resamples < 1 or self.n_starts < 1:
            raise ValueError("at least one resample and one start are needed")
        StoppingCriteria(self.converge_dist)
        object.__setattr__(self, "ks", tuple(sorted(set().union(*ranges))))


@dataclass(frozen=True)
class SweepResult:
    """The centres of every run ``(k, h)``, and one row of ``scores`` per K."""

    n_points: int
    runs: DataFrame
    scores: DataFrame


@dataclass(frozen=True)
class ClusteringResult:
    """The result of consensus clustering. ``centres`` is empty when ``best_k`` is None."""

    n_points: int
    scores: DataFrame
    best_k: int | None
    score: float | None
    centres: DataFrame


def sweep(
    points: DataFrame,
    dim: int,
    sweep_args: SweepArguments,
    pairwise: bool = False,
    n_points: int | None = None,
) -> SweepResult:
    """Resample the valid points, cluster each resample for every K, and score each K.

    With ``pairwise``, each run's centres also label all points, which gives the exact
    ``mean_consensus`` and ``ambiguity`` over all pairs. Resamples of a large table barely overlap,
    so within-resample pairs would be uninformative. No runs are produced if there are fewer points
    than the largest K. Pass ``n_points`` if known to avoid a count.
    """
    n_points = points.count() if n_points is None else n_points
    sample_size = (
        min(sweep_args.sample_size, n_points) if n_points >= max(sweep_args.ks) else 0
    )
    fitted_centres = _cluster_resamples(points, dim, sweep_args, n_points, sample_size)
    run_centres = Centres(fitted_centres, dim, ["k", "h"]).computed()

    connectivity = average_connectivity(
        run_centres.table, ["k"], totals=["size", "sse"]
    )
    scores = connectivity.withColumns(
        {
            "coverage": coverage(F.expr("size / n_runs"), F.lit(n_points)),
            "mean_dist2": F.expr("sse / size"),
        }
    ).drop("size", "sse")
    if pairwise:
        consensus = all_pairs_consensus(points, run_centres).select(
            "k", *_PAIRWISE_SCORES
        )
        # Safe to broadcast: the score table has one row per K, regardless of the input size.
        scores = F.broadcast(scores).join(consensus, "k")
    return SweepResult(n_points, run_centres.table, scores)


def consensus_cluster(
    points: DataFrame,
    dim: int,
    sweep_args: SweepArguments,
    criterion: str = "ambiguity",
    n_points: int | None = None,
) -> ClusteringResult:
    """Run a sweep, select K by one of ``selection.CRITERIA`` and fit K centres to all points.

    The final fit is initialised from the selected K's lowest-SSE run, so it needs few passes over
    the full table.
    """
    validate_criterion(criterion)
    sweep_result = sweep(
        points,
        dim,
        sweep_args,
        CRITERIA[criterion].column in _PAIRWISE_SCORES,
        n_points,
    )
    scores = points.sparkSession.createDataFrame(
        sweep_result.scores.toArrow()
    ).coalesce(1)
    best_row = choose_k(scores, [], [criterion]).filter("n_candidates > 0").first()
    best_k, score = (best_row.best_k, best_row.score) if best_row else (None, None)

    best_run_centres = (
        sweep_result.runs.filter(F.col("k") == best_k)
        .withColumn("cost", F.sum("sse").over(Window.partitionBy("h")))
        .orderBy("cost", "h")
        .limit(best_k or 0)
        .select("cluster_no", "centroid")
    )
    stop_rule = StoppingCriteria(sweep_args.converge_dist, settle=True)
    centres = fit_centres(points, Centres(best_run_centres, dim), stop_rule)
    return ClusteringResult(sweep_result.n_points, scores, best_k, score, centres)


def validate_criterion(criterion: str) -> None:
    """Raise ``ValueError`` if the criterion is unknown."""
    if criterion not in CRITERIA:
        raise ValueError(
            f"criterion must be one of {', '.join(CRITERIA)}: {criterion!r}"
        )


def _cluster_resamples(
    points: DataFrame,
    dim: int,
    sweep_args: SweepArguments,
    n_points: int,
    sample_size: int,
) -> DataFrame:
    points = points.select("point_id", "features")
    n_resamples = sweep_args.n_resamples
    if sweep_args.bootstrap:
        samples = bootstrap(points, n_points, sample_size, n_resamples, sweep_args.seed)
        samples = broadcast_join_if_small(
            points, samples.withColumnRenamed("times", "weight"), ["point_id"]
        )
    else:
        samples = subsample(points, n_points, sample_size, n_resamples, sweep_args.seed)

    if sweep_args.one_step:
        stop_rule = StoppingCriteria(sweep_args.converge_dist, max_passes=1)
        selection_policy = "first_converged"
    else:
        stop_rule = StoppingCriteria(sweep_args.converge_dist)
        selection_policy = "least_sse"
    return fit_groups(
        samples.withColumn("turn", ticket(sweep_args.seed, "start", "h", "point_id")),
        ["h"],
        dim,
        sweep_args.ks,
        stop_rule,
        starts=InitStrategy(sweep_args.n_starts, wrap=True, keep=selection_policy),
        labels=False,
        sizes=sample_size,
    ).centres
