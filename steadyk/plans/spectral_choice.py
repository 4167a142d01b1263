"""Spectral K selection and labelling for studies whose logged runs are too large to enumerate pairs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyk.operators.partitioning import broadcast_join_if_small
from steadyk.operators.spectral import spectral_partition
from steadyk.operators.support import assortativity, point_support
from steadyk.sources.workspace import write_temp_table


class SpectralChoice(NamedTuple):
    """The ``scores`` for every study and K, and the ``labels`` for each study's best K."""

    scores: DataFrame
    labels: DataFrame


def choose_partition(labels: DataFrame, study_keys: Sequence[str]) -> SpectralChoice:
    """Cluster each study's points for every ``k``, and select the K with the highest assortativity.

    ``labels`` has the ``study_keys``, ``k``, ``h``, ``point_id`` and a zero-based ``cluster_no``.
    Scores are rounded to nine decimals and ties go to the smaller K. A single-cluster partition is
    selected only if there is no alternative. Each point in the selected K's runs gets a
    ``cluster_id`` and a ``support``, which is low when the runs disagree on that point.
    """
    matrix_keys = [*study_keys, "k"]
    cluster_assignments = spectral_partition(labels, matrix_keys, F.col("k"))
    support = write_temp_table(
        point_support(labels, cluster_assignments, matrix_keys), "support"
    )
    scores = write_temp_table(assortativity(support, matrix_keys), "scores")
    ranking_key = F.struct(F.round("assortativity", 9), -F.col("k"))
    best_ks = scores.groupBy(*study_keys).agg(
        F.max_by(F.struct("k", "assortativity"), ranking_key).alias("best")
    )
    best_labels = broadcast_join_if_small(
        support, best_ks.select(*study_keys, "best.*"), matrix_keys
    )
    output_cols = "point_id", "cluster_id", "support", "k AS best_k", "assortativity"
    return SpectralChoice(scores, best_labels.selectExpr(*study_keys, *output_cols))
