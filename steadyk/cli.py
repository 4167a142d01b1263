"""Command-line interface for clustering a directory of vector text files."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from steadyk.functions.lloyd import StoppingCriteria
from steadyk.operators.kmeans import validate_k
from steadyk.operators.sampling import DEFAULT_SEED
from steadyk.operators.selection import CRITERIA
from steadyk.plans.jobs import cluster_text, kmeans_text, fit_mixture_from_kmeans
from steadyk.plans.sweep import SweepArguments
from steadyk.session import build_session
from steadyk.sources.vector_text import MalformedLineError, read_lines, infer_dimension


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Exit with 2 on invalid arguments; return 1 if the data yields no result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        return options.run(options)
    except MalformedLineError as error:
        print(error, file=sys.stderr)
        return 1
    except ValueError as error:
        parser.error(str(error))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.error(f"there is no input at {options.input}")


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("input", help="text file or folder with one vector per line")
    common.add_argument(
        "output", help="folder for the results; earlier ones are replaced"
    )
    common.add_argument(
        "--converge-dist",
        type=float,
        default=0.01,
        help="stop a fit once a pass's summed squared moves are at most this (default: 0.01)",
    )
    common.add_argument(
        "--dim", type=int, help="coordinates per vector (default: the most common)"
    )
    common.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="fixes all random choices"
    )
    common.add_argument(
        "--strict", action="store_true", help="fail on a line that is no vector"
    )
    common.add_argument(
        "--master", help="Spark master URL, unless spark-submit gives it"
    )

    parser = argparse.ArgumentParser(
        prog="steadyk", description="Consensus k-means on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    consensus = subparsers.add_parser(
        "consensus", parents=[common], help="choose K and partition"
    )
    consensus.add_argument(
        "--k-values", required=True, help="candidate Ks, such as 2,4,...,10"
    )
    consensus.add_argument(
        "--sample-size", type=int, required=True, help="points per resample"
    )
    consensus.add_argument(
        "--resamples", type=int, default=10, help="resamples to draw"
    )
    consensus.add_argument("--criterion", choices=CRITERIA, default="ambiguity")
    consensus.add_argument(
        "--starts", type=int, default=3, help="random starts per resample and K"
    )
    consensus.add_argument(
        "--bootstrap", action="store_true", help="draw with replacement"
    )
    consensus.add_argument(
        "--one-step", action="store_true", help="give each start a single pass"
    )
    consensus.add_argument(
        "--centres-only", action="store_true", help="do not label the points"
    )
    consensus.set_defaults(run=_run_consensus)

    kmeans = subparsers.add_parser("kmeans", parents=[common], help="fit a given K")
    kmeans.add_argument("--k", type=int, required=True, help="number of clusters")
    kmeans.add_argument(
        "--spread", action="store_true", help="draw the starts by distance"
    )
    kmeans.add_argument(
        "--soft", action="store_true", help="go on to a Gaussian mixture"
    )
    kmeans.set_defaults(run=_run_kmeans)
    return parser


def _run_consensus(options: argparse.Namespace) -> int:
    sweep_args = SweepArguments(
        options.k_values,
        options.sample_size,
        options.converge_dist,
        options.resamples,
        n_starts=options.starts,
        bootstrap=options.bootstrap,
        one_step=options.one_step,
        seed=options.seed,
    )
    label_points = not options.centres_only
    result = cluster_text(
        *_init_job(options), sweep_args, options.criterion, label_points, options.strict
    )
    clustering = result.clustering
    clustering.scores.orderBy("k").show(len(sweep_args.ks))
    if clustering.best_k is not None:
        print(f"best K: {clustering.best_k} ({options.criterion} {clustering.score})")
    return _print_centres(clustering.centres)


def _run_kmeans(options: argparse.Namespace) -> int:
    validate_k(options.k)
    StoppingCriteria(options.converge_dist)
    kmeans_args = (
        options.k,
        options.converge_dist,
        options.seed,
        options.strict,
        options.spread,
    )
    spark, input_path, output_path, dim = _init_job(options)
    fit = kmeans_text(spark, input_path, output_path, dim, *kmeans_args)
    exit_code = _print_centres(fit.centres)
    if options.soft and exit_code == 0:
        mixture = fit_mixture_from_kmeans(fit, output_path, dim).mixture
        for component_no, weight, mean in zip(
            mixture.numbers, mixture.weights, mixture.means
        ):
            print(f"component {component_no} (weight {weight:.4f}):", *mean)
    return exit_code


def _init_job(options: argparse.Namespace) -> tuple[SparkSession, str, str, int]:
    if options.dim is not None and options.dim < 1:
        raise ValueError(f"a vector has at least one coordinate: {options.dim}")
    spark = build_session(options.master)
    dim = options.dim or infer_dimension(read_lines(spark, options.input))
    return spark, options.input, options.output, dim


def _print_centres(centres_df: DataFrame) -> int:
    if centres_df.isEmpty():
        print(
            "no result: the input has too few different usable vectors", file=sys.stderr
        )
        return 1
    for centre in centres_df.orderBy("cluster_no").toLocalIterator():
        print(f"cluster {centre.cluster_no} ({centre.size} points):", *centre.centroid)
    return 0
