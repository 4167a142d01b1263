"""Job entry points that read raw input and write all results to one output directory.

* ``parsed``: text input, with vectors in ``kind=points`` and malformed lines in ``kind=rejected``
* ``rejected``: input table rows without a valid vector, with the rejection reason
* ``scores``: one row per candidate K, with ``is_best``
* ``centres``: the final centres as text, one per line in cluster order
* ``mixture``: the weights, means and covariances of a Gaussian mixture
* ``labels``: the labelled points, partitioned by cluster

Rerunning a job with the same directory overwrites its results. In ``strict`` mode, a text job
raises ``MalformedLineError`` instead of quarantining malformed lines, and writes only ``parsed``.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from steadyk.functions.lloyd import StoppingCriteria
from steadyk.functions.vectors import is_valid_vector
from steadyk.operators.assignment import assign_nearest
from steadyk.operators.centres import Centres
from steadyk.operators.kmeans import validate_k, fit_centres, random_starts
from steadyk.operators.mixture import Mixture, MixtureFit, fit_mixture
from steadyk.operators.points import rejected, usable, with_rejection_reason
from steadyk.operators.sampling import DEFAULT_SEED
from steadyk.operators.seeding import spread_starts
from steadyk.plans.sweep import (
    ClusteringResult,
    SweepArguments,
    validate_criterion,
    consensus_cluster,
)
from steadyk.sources.files import Location
from steadyk.sources.tables import write_table
from steadyk.sources.vector_text import (
    MalformedLineError,
    TextLoadResult,
    load_points,
    write_centroids,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """The clustering result, the labelled points if requested, and the rejected row count."""

    clustering: ClusteringResult
    labels: DataFrame | None
    n_rejected: int


@dataclass(frozen=True)
class TextFit:
    """The fitted ``centres`` and the parsed input ``text``, including malformed lines."""

    centres: DataFrame
    text: TextLoadResult


def cluster_table(
    points: DataFrame,
    output_dir: str,
    dim: int,
    sweep_args: SweepArguments,
    criterion: str = "ambiguity",
    write_labels: bool = True,
) -> JobResult:
    """Select K and cluster a table with a unique ``point_id`` and a ``features`` column.

    The labels keep all input columns except ``features``, which can be joined back on ``point_id``.
    """
    validate_criterion(criterion)
    # Collect row counts in the same scan that writes the rejected rows.
    observation = Observation()
    flagged_points = points.withColumn("_usable", is_valid_vector("features", dim))
    metrics = F.count_if("_usable").alias("n_points"), F.count_if(
        ~F.col("_usable")
    ).alias("n_bad")
    observed_points = flagged_points.observe(observation, *metrics).drop("_usable")
    write_table(rejected(observed_points, dim), f"{output_dir}/rejected")
    points = usable(points, dim)
    clustering = consensus_cluster(
        points, dim, sweep_args, criterion, observation.get["n_points"]
    )
    _write_model(clustering, criterion, output_dir)
    passthrough_cols = points.drop("features").columns
    centres = Centres(clustering.centres, dim)
    labels = (
        write_labelled_points(points, centres, f"{output_dir}/labels", passthrough_cols)
        if write_labels
        else None
    )
    return JobResult(clustering, labels, observation.get["n_bad"])


def cluster_text(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    dim: int,
    sweep_args: SweepArguments,
    criterion: str = "ambiguity",
    write_labels: bool = True,
    strict: bool = False,
) -> JobResult:
    """Select K and cluster the vectors in the text files at ``input_path``."""
    validate_criterion(criterion)
    parsed = _load_text(spark, input_path, output_dir, dim, strict)
    clustering = consensus_cluster(
        parsed.points, dim, sweep_args, criterion, parsed.n_points
    )
    _write_model(clustering, criterion, output_dir)
    centres = Centres(clustering.centres, dim)
    labels = (
        write_labelled_points(parsed.points, centres, f"{output_dir}/labels")
        if write_labels
        else None
    )
    return JobResult(clustering, labels, parsed.n_rejected)


def kmeans_text(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    dim: int,
    k: int,
    converge_dist: float,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
    spread: bool = False,
) -> TextFit:
    """Fit k-means with a fixed K to the vectors in the text files at ``input_path``.

    Fewer than K vectors yield no centres. ``spread`` enables distance-weighted initialisation,
    which costs a few extra passes but also gives small, distant clusters a centre.
    """
    validate_k(k)
    stop_rule = StoppingCriteria(converge_dist, settle=True)
    parsed = _load_text(spark, input_path, output_dir, dim, strict)
    initial_centres = (spread_starts if spread else random_starts)(
        parsed.points, dim, k, seed=seed
    )
    centres = fit_centres(parsed.points, initial_centres, stop_rule)
    write_centroids(centres, f"{output_dir}/centres")
    return TextFit(centres, parsed)


def fit_mixture_from_kmeans(
    kmeans_fit: TextFit, output_dir: str, dim: int
) -> MixtureFit:
    """Fit a Gaussian mixture initialised from k-means, and write the model and soft assignments."""
    points = kmeans_fit.text.points
    mixture_fit = fit_mixture(points, Mixture.around(Centres(kmeans_fit.centres, dim)))
    mixture_fit.mixture.save(points.sparkSession, f"{output_dir}/mixture")
    write_table(
        mixture_fit.mixture.assign(points, points.columns),
        f"{output_dir}/labels",
        ("cluster_no",),
    )
    return mixture_fit


def audit_kmeans_text(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    dim: int,
    k: int,
    converge_dist: float,
    strict: bool = False,
) -> DataFrame:
    """Run ``kmeans_text`` and return a per-file report, even if malformed lines fail the job.

    ``status`` is ``failed``, ``few_points`` or ``done``, and ``n_clustered`` counts the file's
    labelled points. The other columns come from ``TextLoadResult.file_report``.
    """
    try:
        fit = kmeans_text(
            spark, input_path, output_dir, dim, k, converge_dist, strict=strict
        )
    except MalformedLineError as error:
        return error.text.file_report().selectExpr(
            "*", "0L AS n_clustered", "'failed' AS status"
        )
    points = fit.text.lines.filter("kind = 'points'")
    labelled_points = assign_nearest(points, Centres(fit.centres, dim), ["file_name"])
    file_counts = labelled_points.groupBy("file_name").agg(
        F.count("*").alias("n_clustered")
    )
    report = (
        fit.text.file_report()
        .join(file_counts, "file_name", "left")
        .fillna(0, "n_clustered")
    )
    return report.withColumn(
        "status", F.lit("done" if fit.text.n_points >= k else "few_points")
    )


def write_labelled_points(
    points: DataFrame,
    centres: Centres,
    path: str,
    passthrough_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Assign each point to its nearest centre and write the result partitioned by cluster."""
    labelled_points = assign_nearest(
        points, centres, passthrough_cols or points.columns
    )
    return write_table(labelled_points, path, partition_by=tuple(centres.names))


def split_valid_and_rejected(
    points: DataFrame, output_dir: str, dim: int
) -> tuple[DataFrame, DataFrame]:
    """Write ``points/kind=usable`` and ``points/kind=rejected`` in one scan, and return both."""
    kind = F.when(F.isnull("reason"), "usable").otherwise("rejected")
    validated_df = with_rejection_reason(points, dim).withColumn("kind", kind)
    written_df = write_table(
        validated_df, f"{output_dir}/points", partition_by=("kind",)
    )
    valid_df, rejected_df = (
        written_df.filter(F.col("kind") == name) for name in ("usable", "rejected")
    )
    return valid_df.select(points.columns), rejected_df.drop("kind")


def _load_text(
    spark: SparkSession, input_path: str, output_dir: str, dim: int, strict: bool
) -> TextLoadResult:
    source = Location(spark, input_path)
    for subdir in ("parsed", "scores", "centres", "mixture", "labels"):
        if Location(spark, f"{output_dir}/{subdir}").contains(source):
            raise ValueError(
                f"the input lies in {output_dir}/{subdir}, which the job would replace"
            )
    if source.contains(Location(spark, output_dir)):
        raise ValueError(
            f"the output lies in {input_path}, so a later run would read it as input"
        )
    return load_points(spark, input_path, dim, f"{output_dir}/parsed", strict)


def _write_model(clustering: ClusteringResult, criterion: str, output_dir: str) -> None:
    best_k = clustering.best_k
    score = clustering.score
    log.info(
        "%d points: best K is %s with %s %s",
        clustering.n_points,
        best_k,
        criterion,
        score,
    )
    scores = clustering.scores.withColumn("is_best", F.col("k").eqNullSafe(best_k))
    write_table(scores.sortWithinPartitions("k"), f"{output_dir}/scores")
    write_centroids(clustering.centres, f"{output_dir}/centres")
