"""Alignment of arbitrary cluster labels across logged runs, without using feature vectors.

Each run is compared with its group's anchor run through a contingency table of their labels. The
counts are aggregated across tasks, so a run may be of any size, and only the K-by-K table is sent
to the task that solves the run's assignment problem.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steadyk.functions.batches import group_bounds
from steadyk.functions.matching import solve_assignment
from steadyk.operators.partitioning import (
    broadcast_join_if_small,
    skew_aware_join,
    map_groups,
    build_schema,
)
from steadyk.sources.workspace import write_temp_table

# Conventional thresholds for the Jaccard similarity between a cluster and its best match.
_RECOVERED, _DISSOLVED = 0.75, 0.5


def anchor_contingency_tables(labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the points (``n``) per run, ``cluster_no`` and ``anchor_no``.

    ``anchor_no`` is a point's label in the group's first run, the anchor. Points missing from the
    anchor produce a row with a null ``anchor_no`` and are not counted.
    """
    run_keys = [*keys, "h"]
    point_keys = [*keys, "point_id"]
    anchors = broadcast_join_if_small(
        labels, labels.groupBy(*keys).agg(F.min("h").alias("h")), run_keys
    )
    joined = skew_aware_join(
        labels,
        anchors.selectExpr(*point_keys, "cluster_no AS anchor_no"),
        point_keys,
        "left",
    )
    return joined.groupBy(*run_keys, "cluster_no", "anchor_no").agg(
        F.count("anchor_no").alias("n")
    )


def label_mappings(labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map each ``cluster_no`` of each run ``h`` to an ``aligned_no``, with the run's ``n_matched``.

    ``labels`` has one row per group, run and point, with zero-based cluster numbers. The anchor is
    the group's run with the lowest ``h``. Each run is relabelled one-to-one to maximize
    ``n_matched``, the number of points whose label agrees with the anchor. Ties are broken
    lexicographically: label 0 gets the lowest new number, then label 1, and so on, including unused
    labels. The anchor therefore keeps its labels, as does a run that shares no points with it.
    """
    run_keys = [*keys, "h"]

    def solve_mappings(batch: pa.RecordBatch) -> Iterator[list]:
        run_labels = batch["cluster_no"].to_numpy()
        counts = batch["n"].to_numpy()
        anchor_labels = batch["anchor_no"].fill_null(0).to_numpy()
        aligned = np.empty_like(run_labels)
        n_matched = np.empty_like(counts)
        for start, stop in pairwise(group_bounds(batch, run_keys)):
            cells = run_labels[start:stop], anchor_labels[start:stop]
            # Labels above the highest one in use would only map to themselves.
            contingency = np.zeros((np.max(cells) + 1,) * 2, np.int64)
            np.add.at(contingency, cells, counts[start:stop])
            mapping = solve_assignment(contingency)
            aligned[start:stop] = mapping[cells[0]]
            n_matched[start:stop] = contingency[
                np.arange(len(contingency)), mapping
            ].sum()
        cluster_starts = group_bounds(batch, [*run_keys, "cluster_no"])[:-1]
        clusters = batch.select([*run_keys, "cluster_no"]).take(cluster_starts)
        yield [*clusters.columns, aligned[cluster_starts], n_matched[cluster_starts]]

    schema = build_schema(
        labels, [*run_keys, "cluster_no"], "aligned_no int, n_matched bigint"
    )
    return map_groups(
        anchor_contingency_tables(labels, keys),
        run_keys,
        ["cluster_no"],
        solve_mappings,
        schema,
    )


def align_labels(labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate ``labels`` and relabel each run's points using ``label_mappings``.

    ``voted_no`` is the point's most frequent ``aligned_no`` in its group; ties go to the lowest.
    """
    run_keys = [*keys, "h"]
    point_keys = [*keys, "point_id"]
    labels = _deduplicate_labels(labels, keys)
    aligned = broadcast_join_if_small(
        labels, label_mappings(labels, keys), [*run_keys, "cluster_no"]
    )
    votes = aligned.groupBy(*point_keys).agg(
        F.mode("aligned_no", deterministic=True).alias("voted_no")
    )
    with_votes = skew_aware_join(aligned, votes, point_keys)
    return with_votes.select(
        *run_keys, "point_id", "aligned_no", "n_matched", "voted_no"
    )


def cluster_recovery_scores(labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Measure how well the other runs recover each anchor cluster (Hennig, 2007).

    A single score per K hides that some clusters may be stable and others spurious. Each run that
    contains any of a cluster's ``size`` points counts towards its ``n_runs``, and is scored by the
    Jaccard similarity of the run's best-matching cluster, over the points it shares with the
    anchor. The cluster counts as recovered above 0.75 and as dissolved at 0.5 or below.
    ``mean_jaccard`` and ``min_jaccard`` are null if there are no such runs. Input rows are
    deduplicated.
    """
    run_keys = [*keys, "h"]
    cluster_keys = [*keys, "anchor_no"]
    contingency = anchor_contingency_tables(
        _deduplicate_labels(labels, keys), keys
    ).filter("n > 0")
    cluster_size, anchor_size = (
        F.sum("n").over(Window.partitionBy(*run_keys, label_col))
        for label_col in ("cluster_no", "anchor_no")
    )
    best_matches = (
        contingency.repartition(*run_keys)
        .withColumn("jaccard", F.col("n") / (cluster_size + anchor_size - F.col("n")))
        .groupBy(*run_keys, "anchor_no")
        .agg(F.max("jaccard").alias("jaccard"), F.sum("n").alias("n_shared"))
    )
    # Only the anchor run is guaranteed to contain all of a cluster's points, and it is not scored.
    is_later_run = F.col("h") > F.min("h").over(Window.partitionBy(*cluster_keys))
    scored = best_matches.withColumn("jaccard", F.when(is_later_run, F.col("jaccard")))
    recovery = scored.groupBy(*cluster_keys).agg(
        F.max("n_shared").alias("size"),
        F.count("jaccard").alias("n_runs"),
        F.avg("jaccard").alias("mean_jaccard"),
        F.min("jaccard").alias("min_jaccard"),
        F.count_if(F.col("jaccard") > _RECOVERED).alias("n_recovered"),
        F.count_if(F.col("jaccard") <= _DISSOLVED).alias("n_dissolved"),
    )
    return recovery.withColumnRenamed("anchor_no", "cluster_no")


def _deduplicate_labels(labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    return write_temp_table(
        labels.select(*keys, "h", "point_id", "cluster_no").distinct(), "labels"
    )
