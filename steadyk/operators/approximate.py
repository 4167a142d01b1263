"""Sample-based k-means fitting and approximate nearest-centre search for large centre sets."""

import math
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyk import limits
from steadyk.functions.batches import table_to_batch, to_matrix, to_vectors
from steadyk.functions.geometry import NearestCentreSearch, squared_distances
from steadyk.functions.lloyd import (
    Block,
    MeasureFn,
    Runs,
    StoppingCriteria,
    fit_block,
    run_lloyd,
)
from steadyk.operators.assignment import assign_in_groups, assign_nearest
from steadyk.operators.centres import Centres, move_centres
from steadyk.operators.kmeans import fit_centres
from steadyk.operators.partitioning import map_batches, with_row_number, build_schema
from steadyk.operators.passes import PointBlocks, cluster_totals, compute_cluster_totals
from steadyk.operators.sampling import DEFAULT_SEED, ticket
from steadyk.sources.workspace import checkpoint, write_temp_table

# Pivots are sent to every task. Their count affects which centres are searched, so the cap is fixed.
_MAX_PIVOTS = 1024


def approximate_fit(
    points: DataFrame,
    n_rows: int,
    initial_centres: Centres,
    stopping: StoppingCriteria,
    max_excess_cost: float = 0.05,
    miss_chance: float = 0.01,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit one centre set on a random sample, then compute exact ``size`` and ``sse`` on all points.

    Estimating ``k`` cluster means from ``m`` sampled points raises the expected cost by a fraction
    ``k / m``. By Markov's inequality, a sample of ``k / (max_excess_cost * miss_chance)`` points
    keeps that fraction below ``max_excess_cost`` with probability at least ``1 - miss_chance``,
    regardless of table size. The evaluation pass also measures how much another centre update would
    reduce the cost. While that relative gain exceeds a tenth of ``max_excess_cost``, for example
    when the sample missed a distant cluster, the centres are updated and evaluated again.

    ``n_rows`` sets the sampling rate and may exceed the number of points, so the table's row count,
    which needs no scan, is sufficient.
    """
    initial_centres = initial_centres.only_set()
    sample_size = math.ceil(initial_centres.count / (max_excess_cost * miss_chance))
    sample = points.filter(
        F.pmod(ticket(seed, "fit", "point_id"), F.lit(max(1, n_rows))) < sample_size
    )
    if initial_centres.arrays is None:
        sample_centres = Centres(
            fit_centres(sample, initial_centres, stopping), initial_centres.dim
        )
        return _refine_distributed(
            points, sample_centres.computed(), stopping, max_excess_cost
        )

    max_rows = limits.TASK_VALUES.of(points) // initial_centres.dim
    rows = limits.collect_up_to(sample.select("features"), max_rows)
    if rows is None:
        vectors = Centres(
            fit_centres(sample, initial_centres, stopping), initial_centres.dim
        ).arrays.vectors
    else:
        block = Block.ungrouped(
            to_matrix(table_to_batch(rows)["features"], initial_centres.dim)
        )
        vectors = fit_block(
            block, Runs.single(initial_centres.arrays.vectors), stopping
        ).runs.centres

    for n_passes in count(1):
        totals = compute_cluster_totals(points, vectors)
        means = totals.means(vectors)
        gain = totals.size @ squared_distances(means, vectors)
        if gain <= max_excess_cost / 10 * totals.sse.sum() or stopping.is_spent(
            n_passes
        ):
            break
        vectors = means
    columns = [
        initial_centres.arrays.names["cluster_no"],
        to_vectors(vectors),
        totals.size,
        totals.sse,
    ]
    fit = pa.table(columns, names=["cluster_no", "centroid", "size", "sse"])
    return points.sparkSession.createDataFrame(fit)


def assign_approximately(
    points: DataFrame, centres: Centres, keep: Sequence[str], approx_factor: float = 1.5
) -> DataFrame:
    """Approximate ``assign_nearest`` for one large centre set by pruning the search.

    The centres are partitioned into Voronoi cells around pivots. Each point searches its own cell,
    and probes another only if that cell's boundary is ``approx_factor`` times closer than the best
    centre in its own. The assigned centre is therefore at most ``approx_factor`` times as far as
    the nearest one, and is almost always the nearest. ``dist2`` is the exact squared distance to
    it. A set that is too large to send to the tasks is joined to the points by cell instead, with
    the same result.
    """
    if centres.keys or not centres.count:
        return assign_nearest(points, centres, keep)
    points = points.select(*dict.fromkeys([*keep, "features"]))
    # Checking a pivot costs about as much as searching sixteen centres.
    stride = max(math.isqrt(16 * centres.count), math.ceil(centres.count / _MAX_PIVOTS))
    if centres.arrays is None:
        return _search_cells_by_join(points, centres, keep, stride, approx_factor)

    cluster_nos = centres.arrays.names["cluster_no"]
    vectors = centres.arrays.vectors
    pivots, _ = _pivots(Block.ungrouped(vectors).measure, vectors[::stride])
    cell_ids = NearestCentreSearch(vectors).nearest(pivots)
    cells = [np.flatnonzero(cell_ids == cell) for cell in range(len(pivots))]

    def assign_batch(batch: pa.RecordBatch) -> Iterator[list]:
        matrix = to_matrix(batch["features"], vectors.shape[1])
        nearest = np.zeros(len(matrix), dtype=np.int64)
        dist2 = np.full(len(matrix), np.inf)

        def probe_cells(probes: Iterator[tuple[int, np.ndarray]]) -> None:
            for cell, rows in probes:
                best, best_dist2 = NearestCentreSearch(matrix.take(rows, axis=0)).label(
                    vectors[cells[cell]]
                )
                best = cells[cell][best]
                is_better = (best_dist2 < dist2[rows]) | (
                    (best_dist2 == dist2[rows]) & (best < nearest[rows])
                )
                nearest[rows[is_better]], dist2[rows[is_better]] = (
                    best[is_better],
                    best_dist2[is_better],
                )

        routing = _CellRouting(matrix, pivots)
        probe_cells(routing.home())
        probe_cells(routing.abroad(np.sqrt(dist2) / approx_factor))
        yield [*batch.select(keep).columns, cluster_nos.take(nearest), dist2]

    schema = build_schema(
        points, keep, build_schema(centres.table, ["cluster_no"]), "dist2 double"
    )
    return map_batches(points, assign_batch, schema)


class _CellRouting:
    """Routes points to the Voronoi cells they need to search."""

    def __init__(self, points: np.ndarray, pivots: np.ndarray):
        column_major = np.asfortranarray(points)
        pivot_dist2 = np.array(
            [squared_distances(column_major, pivot) for pivot in pivots]
        )
        self._pivots = pivots
        self._homes = pivot_dist2.argmin(axis=0)
        self._beyond = pivot_dist2 - pivot_dist2.min(axis=0)

    def home(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of the points inside it."""
        return (
            (cell, np.flatnonzero(self._homes == cell))
            for cell in range(len(self._pivots))
        )

    def abroad(self, radius: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of the outside points within ``radius`` of its boundary."""
        for cell, pivot in enumerate(self._pivots):
            spacing = 2 * np.sqrt(squared_distances(self._pivots, pivot))
            yield cell, np.flatnonzero(
                self._beyond[cell] < spacing[self._homes] * radius
            )


def _pivots(
    measure: MeasureFn, initial_pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the centres themselves and return the pivots and sizes of the non-empty cells."""
    fit = run_lloyd(
        measure, Runs.single(initial_pivots), StoppingCriteria(0.0, max_passes=5)
    )
    return fit.runs.centres[fit.totals.size > 0], fit.totals.size[fit.totals.size > 0]


def _search_cells_by_join(
    points: DataFrame,
    centres: Centres,
    keep: Sequence[str],
    stride: int,
    approx_factor: float,
) -> DataFrame:
    """Join points to their own cell, then to nearby cells, splitting each cell to fit in a task."""
    dim = centres.dim
    table = centres.table.select("cluster_no", "centroid")
    numbered = with_row_number(table, [], ["cluster_no"], "place", centres.count)
    initial_pivots = numbered.filter(f"place % {stride} = 0").toArrow().sort_by("place")
    centre_blocks = PointBlocks(table.selectExpr("centroid AS features"), dim)
    pivots, sizes = _pivots(
        centre_blocks.measure,
        to_matrix(table_to_batch(initial_pivots)["centroid"], dim),
    )
    n_parts = F.lit((1 + sizes * dim // limits.TASK_VALUES.of(points)).tolist())[
        F.col("_cell")
    ]

    def assign_cells(batch: pa.RecordBatch) -> Iterator[list]:
        yield [
            *batch.columns,
            NearestCentreSearch(to_matrix(batch["centroid"], dim)).nearest(pivots),
        ]

    def route_points(batch: pa.RecordBatch) -> Iterator[list]:
        routing = _CellRouting(to_matrix(batch["features"], dim), pivots)
        is_first_pass = "dist2" not in batch.column_names
        probes = (
            routing.home()
            if is_first_pass
            else routing.abroad(np.sqrt(batch["dist2"]) / approx_factor)
        )
        for cell, indices in probes:
            yield [
                *batch.select(["_row", "features"]).take(indices).columns,
                np.full(len(indices), cell),
            ]

    def find_nearest(queries: DataFrame) -> DataFrame:
        routed = map_batches(
            queries, route_points, "_row bigint, features array<double>, _cell int"
        )
        routed = routed.withColumn(
            "_part", F.explode(F.sequence(F.lit(0), n_parts - 1))
        )
        candidates = assign_in_groups(routed, cells, ["_cell", "_part"], dim)
        return candidates.groupBy("_row").agg(
            F.min(F.struct("dist2", "cluster_no")).alias("_best")
        )

    cells = map_batches(
        table, assign_cells, build_schema(table, table.columns, "_cell int")
    )
    cells = write_temp_table(
        cells.withColumn("_part", F.pmod(F.hash("cluster_no"), n_parts)), "cells"
    )
    rows = write_temp_table(
        points.withColumn("_row", F.monotonically_increasing_id()), "points"
    )
    rows = rows.join(find_nearest(rows.select("_row", "features")), "_row")
    rows = write_temp_table(rows.withColumnRenamed("_best", "_at_home"), "points")
    neighbour_matches = find_nearest(rows.select("_row", "features", "_at_home.dist2"))
    merged = rows.join(neighbour_matches, "_row", "left").withColumn(
        "_best", F.least("_at_home", "_best")
    )
    return merged.select(*keep, "_best.cluster_no", "_best.dist2")


def _refine_distributed(
    points: DataFrame,
    centres: Centres,
    stopping: StoppingCriteria,
    max_excess_cost: float,
) -> DataFrame:
    """Run the refinement passes of ``approximate_fit`` for a centre set too large to collect."""
    for n_passes in count(1):
        totals = cluster_totals(points, centres)
        updated = checkpoint(
            move_centres(centres.table, totals, [], centres.dim).fillna(0, ["sse"])
        )
        gain, sse = updated.selectExpr("sum(size * move)", "sum(sse)").first()
        if gain <= max_excess_cost / 10 * sse or stopping.is_spent(n_passes):
            return updated.selectExpr(
                "cluster_no", "previous AS centroid", "size", "sse"
            )
        centres = Centres(updated, centres.dim)
