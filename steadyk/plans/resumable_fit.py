"""A resumable k-means fit that checkpoints its centres after every pass."""

import math
from collections.abc import Iterator
from dataclasses import asdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyk.functions.geometry import NearestCentreSearch, squared_distances
from steadyk.functions.lloyd import Block, Runs, StoppingCriteria, Totals
from steadyk.operators.assignment import assign_nearest
from steadyk.operators.centres import Centres, move_centres
from steadyk.operators.passes import PackedPoints, cluster_totals
from steadyk.sources.journal import Journal, content_digest
from steadyk.sources.vector_text import write_centroids
from steadyk.sources.workspace import checkpoint

_LOG_SCHEMA = pa.schema(
    {
        "pass_no": pa.int32(),
        "sse": pa.float64(),
        "n_changed": pa.int64(),
        "converged": pa.bool_(),
    }
)


def resumable_fit(
    points: DataFrame,
    initial_centres: Centres,
    stop_rule: StoppingCriteria,
    checkpoint_dir: str,
    stop_after: int | None = None,
) -> DataFrame:
    """Run or resume the fit in ``checkpoint_dir``, and return the log of all passes so far.

    Each log row has the ``sse`` before the centre update and the number of reassigned points. When
    the fit finishes, its centres are written as text to the ``centres`` subdirectory.
    ``stop_after`` limits the number of new passes in this call. A checkpoint saved with different
    arguments or input raises an error.
    """
    if stop_rule.settle:
        raise ValueError("a resumable fit keeps every move, so its rule cannot settle")
    spark = points.sparkSession
    initial_centres = initial_centres.only_set()
    points = points.select("features")
    job_args = {
        "starts": initial_centres.digest,
        "rule": asdict(stop_rule),
        "points": content_digest(points),
    }
    journal = Journal(spark, checkpoint_dir).bind(job_args)
    pass_log = [journal.read(step) for step in journal.steps()]

    def is_finished() -> bool:
        return bool(pass_log) and (
            pass_log[-1]["converged"] or stop_rule.is_spent(len(pass_log))
        )

    def load_centres(record: dict) -> Centres:
        return Centres(journal.load([record["centres"]]), initial_centres.dim)

    previous_centres, centres = [
        None,
        initial_centres,
        *map(load_centres, pass_log[-2:]),
    ][-2:]
    pass_limit = math.inf if stop_after is None else len(pass_log) + stop_after
    with PackedPoints(points, initial_centres.dim) as packed_points:
        while (
            initial_centres.count and len(pass_log) < pass_limit and not is_finished()
        ):
            if centres.arrays is None:
                result = _run_pass_distributed(points, centres, previous_centres)
            else:
                result = _run_pass_in_memory(packed_points, centres, previous_centres)
            if not result.n_points:
                break
            record = {
                "pass_no": len(pass_log) + 1,
                "sse": float(result.sse),
                "n_changed": int(result.n_changed),
                "converged": bool(result.shift <= stop_rule.converge_dist),
                "centres": journal.store(result.centres, "centres"),
            }
            journal.commit(record["pass_no"], record)
            pass_log.append(record)
            previous_centres, centres = centres, load_centres(record)
    if is_finished():
        write_centroids(centres.table, f"{checkpoint_dir}/centres")
    return spark.createDataFrame(pa.Table.from_pylist(pass_log, _LOG_SCHEMA))


class _PassResult(NamedTuple):
    """The updated centres and the metrics from one pass."""

    centres: DataFrame
    n_points: int
    sse: float
    shift: float
    n_changed: int


def _run_pass_in_memory(
    packed_points: PackedPoints, centres: Centres, previous_centres: Centres | None
) -> _PassResult:
    """Run one pass with in-memory centres. Previous labels are recomputed rather than stored."""
    centre_vectors = centres.arrays.vectors
    previous_vectors = previous_centres and previous_centres.arrays.vectors
    runs = Runs.single(centre_vectors)

    def aggregate_blocks(blocks: Iterator[Block]) -> Iterator[list]:
        totals = Totals(*centre_vectors.shape)
        reassigned_counts = np.zeros(len(centre_vectors), dtype=np.int64)
        for block in blocks:
            totals.add(block, runs)
            search = NearestCentreSearch(block.points)
            labels = search.nearest(centre_vectors)
            previous_labels = (
                -1 if previous_vectors is None else search.nearest(previous_vectors)
            )
            reassigned_counts += np.bincount(
                labels[labels != previous_labels], minlength=len(centre_vectors)
            )
        nonempty_slots = np.flatnonzero(totals.size)
        yield [
            nonempty_slots,
            *totals.columns(nonempty_slots),
            reassigned_counts[nonempty_slots],
        ]

    partial_totals = packed_points.gather(
        packed_points.map(
            aggregate_blocks, f"slot int, {Totals.FIELDS}, newcomers bigint"
        ),
        runs,
    )
    totals = Totals(*centre_vectors.shape).merge(
        partial_totals["slot"].to_numpy(), partial_totals
    )
    means = totals.means(centre_vectors)
    cluster_nos = centres.arrays.names["cluster_no"].to_pylist()
    return _PassResult(
        Centres.from_vectors(
            centres.table.sparkSession, means, cluster_nos
        ).table.coalesce(1),
        totals.size.sum(),
        totals.sse.sum(),
        squared_distances(means, centre_vectors).sum(),
        partial_totals["newcomers"].to_numpy().sum(),
    )


def _run_pass_distributed(
    points: DataFrame, centres: Centres, previous_centres: Centres | None
) -> _PassResult:
    """Run one pass when there are too many centres to collect to the driver."""
    totals = cluster_totals(points, centres)
    updated_centres = checkpoint(move_centres(centres.table, totals, [], centres.dim))
    n_points, sse, shift = updated_centres.agg(
        *map(F.sum, ("size", "sse", "move"))
    ).first()
    n_changed = n_points
    if previous_centres is not None:
        previous_labels = assign_nearest(
            points, previous_centres, ["features"]
        ).withColumnRenamed("cluster_no", "old")
        n_changed = (
            assign_nearest(previous_labels, centres, ["old"])
            .filter("old != cluster_no")
            .count()
        )
    return _PassResult(
        updated_centres.select("cluster_no", "centroid"),
        n_points,
        sse,
        shift,
        n_changed,
    )
