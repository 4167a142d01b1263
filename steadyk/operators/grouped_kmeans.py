"""Independent k-means fits for many groups, such as resamples or studies.

A group that fits in one task is shuffled once and fitted locally for every K and initialisation.
Larger groups stay distributed and are iterated together, one Spark job per pass. Both paths use
the same initialisation, stopping criteria and selection of the best attempt.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steadyk import limits
from steadyk.functions.batches import (
    bounds_from_counts,
    bounds_from_keys,
    group_bounds,
    group_indices,
    spans,
    table_to_batch,
    to_vectors,
)
from steadyk.functions.geometry import unique_row_indices
from steadyk.functions.lloyd import (
    Block,
    FitResult,
    MeasureFn,
    Runs,
    StoppingCriteria,
    run_lloyd,
    assign_block,
)
from steadyk.operators.kmeans import validate_k
from steadyk.operators.partitioning import (
    count_table_values,
    skew_aware_join,
    map_batches,
    map_groups,
    build_schema,
    split_by_size,
    union_all,
    with_exclusive_running_sum,
)
from steadyk.operators.passes import PackedPoints, batch_to_block
from steadyk.sources.workspace import checkpoint

_RUN_SCHEMA = "k int, attempt int, n_passes int, converged boolean, cluster_no int"
_CENTRE_FIELDS = {
    "centroid": "array<double>",
    "n_points": "bigint",
    "size": "bigint",
    "sse": "double",
}
_LABEL_FIELDS = {"point_id": "bigint", "dist2": "double"}

# Attempts whose scores differ by less than this are tied, and the earlier one is kept.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class InitStrategy:
    """Initialisation and attempt selection settings for each group and K.

    A group's numerically distinct vectors are ordered by ``turn``, and attempt ``a`` is initialised
    from entries ``a * k`` to ``a * k + k - 1``. An attempt with too few entries is skipped, unless
    ``wrap`` allows it to wrap around. ``keep`` selects either the attempt with the lowest SSE, or
    the first that converged, falling back to the one with the smallest centre shift.
    """

    attempts: int = 1
    wrap: bool = False
    keep: Literal["least_sse", "first_converged"] = "least_sse"


@dataclass(frozen=True)
class GroupFits:
    """Centres and labels in one table, so that a single write or checkpoint persists both.

    Every row has the group's keys, ``k``, ``attempt``, ``n_passes``, ``converged`` and
    ``cluster_no``.
    """

    table: DataFrame

    @property
    def centres(self) -> DataFrame:
        """Each final ``centroid``, with ``n_points`` and their weighted ``size`` and ``sse``."""
        return self.table.filter(F.isnotnull("size")).drop(*_LABEL_FIELDS)

    @property
    def labels(self) -> DataFrame:
        """Each ``point_id`` with its nearest final centre and squared distance ``dist2``."""
        return self.table.filter(F.isnull("size")).drop(*_CENTRE_FIELDS)


def fit_groups(
    points: DataFrame,
    keys: Sequence[str],
    dim: int,
    ks: Sequence[int] | Column,
    rule: StoppingCriteria,
    *,
    starts: InitStrategy = InitStrategy(),
    converge_dist: Column | None = None,
    labels: bool = True,
    sizes: DataFrame | int | None = None,
) -> GroupFits:
    """Cluster each group of points for each K.

    Args:
        points: the non-null ``keys``, ``point_id``, ``features``, ``turn`` (see ``InitStrategy``)
            and optionally an integer ``weight``, with one row per group and point.
        ks: the K values for all groups, or an array column of per-group values.
        converge_dist: a per-group convergence threshold that overrides the one in ``rule``.
        labels: whether to return point labels in addition to the centres.
        sizes: upper bounds on the group sizes, in the format ``split_by_size`` accepts. Useful
            when they are cheaper to compute than ``points`` itself.
    """
    if not isinstance(ks, Column):
        validate_k(min(ks))
        ks = F.lit(sorted(set(ks)))
    converge_dist = (
        F.lit(rule.converge_dist) if converge_dist is None else converge_dist
    )
    rows = points.select(
        *keys,
        *(
            name
            for name in ("point_id", "features", "turn", "weight")
            if name in points.columns
        ),
        ks.cast("array<int>").alias("ks"),
        converge_dist.cast("double").alias("converge_dist"),
    )
    fields = (
        f"{name} {data_type}"
        for name, data_type in (_CENTRE_FIELDS | _LABEL_FIELDS).items()
    )
    schema = build_schema(rows, keys, _RUN_SCHEMA, *fields)
    job = _FitJob(list(keys), dim, rule, starts, labels)

    small_groups, large_groups = split_by_size(
        rows, keys, limits.TASK_VALUES.of(rows) // dim, sizes
    )
    n_values = count_table_values(rows, dim, sizes)
    results = [
        map_groups(small_groups, keys, ["turn"], job.fit_in_task, schema, n_values)
    ]
    if large_groups is not None:
        results.extend(_fit_large_groups(large_groups, job, schema))
    return GroupFits(union_all(results))


class _FitResult(NamedTuple):
    """A completed fit; ``runs`` describes every attempt and ``kept`` marks the selected ones."""

    fit: FitResult
    runs: pa.RecordBatch
    kept: np.ndarray

    def centre_rows(self) -> list:
        centre_indices = np.flatnonzero(self.kept[group_indices(self.fit.runs.bounds)])
        totals = self.fit.totals
        metrics = [
            totals.n_points[centre_indices],
            totals.size[centre_indices],
            totals.sse[centre_indices],
        ]
        null_columns = [pa.nulls(len(centre_indices))] * len(_LABEL_FIELDS)
        centroids = to_vectors(self.fit.runs.centres[centre_indices])
        return [*self._describe(centre_indices), centroids, *metrics, *null_columns]

    def label_rows(self, block: Block, point_ids: np.ndarray) -> Iterator[list]:
        for rows, _, centre_indices, nearest, dist2 in assign_block(
            block, self.fit.runs, self.kept
        ):
            null_columns = [pa.nulls(len(nearest))] * len(_CENTRE_FIELDS)
            yield [
                *self._describe(centre_indices[nearest]),
                *null_columns,
                point_ids[rows],
                dist2,
            ]

    def _describe(self, centre_indices: np.ndarray) -> list:
        bounds = self.fit.runs.bounds
        run_indices = np.searchsorted(bounds, centre_indices, side="right") - 1
        return [
            *self.runs.take(run_indices).columns,
            centre_indices - bounds[run_indices],
        ]


@dataclass(frozen=True)
class _FitJob:
    """Fit parameters and the steps that process batches sorted by group and ``turn``."""

    keys: list[str]
    dim: int
    rule: StoppingCriteria
    starts: InitStrategy
    labels: bool

    def fit_in_task(self, batch: pa.RecordBatch) -> Iterator[list]:
        block = self._block(batch)
        result = self.fit(batch, block.measure)
        yield result.centre_rows()
        if self.labels:
            yield from result.label_rows(block, batch["point_id"].to_numpy())

    def possible_starts(self, batch: pa.RecordBatch) -> Iterator[list]:
        """Yield each group's first distinct vectors in the batch as candidate initial centres."""
        block = self._block(batch)
        distinct_rows, bounds = _find_distinct_vectors(block)
        n_required = self.starts.attempts * batch["ks"].flatten().to_numpy().max(
            initial=0
        )
        yield batch.take(
            distinct_rows[spans(bounds[:-1], np.minimum(np.diff(bounds), n_required))]
        ).columns

    def fit(self, batch: pa.RecordBatch, measure_fn: MeasureFn) -> _FitResult:
        """Initialise all attempts from the vectors in ``batch`` and fit them using ``measure_fn``."""
        block = self._block(batch)
        groups = batch.take(block.bounds[:-1])
        runs, attempt = self._start(block, groups["ks"])
        fit = run_lloyd(
            measure_fn, runs, self.rule, groups["converge_dist"].to_numpy()[runs.groups]
        )

        k = np.diff(runs.bounds)
        run_columns = {
            "k": k,
            "attempt": attempt,
            "n_passes": fit.n_passes,
            "converged": fit.converged,
        }
        key_columns = {key: groups[key].take(runs.groups) for key in self.keys}
        attempt_bounds = bounds_from_keys(len(k), [runs.groups, k])
        return _FitResult(
            fit,
            pa.record_batch(key_columns | run_columns),
            self._choose(fit, attempt_bounds),
        )

    def _start(self, block: Block, ks: pa.ListArray) -> tuple[Runs, np.ndarray]:
        """Return one run per group, K and feasible attempt, along with the attempt numbers."""
        attempts = self.starts.attempts
        group = ks.value_parent_indices().to_numpy().repeat(attempts)
        k = ks.flatten().to_numpy().repeat(attempts)
        attempt = np.arange(len(k)) % attempts

        distinct_rows, bounds = _find_distinct_vectors(block)
        n_distinct = np.diff(bounds)
        is_feasible = self.starts.wrap | ((attempt + 1) * k <= n_distinct[group])
        group = group[is_feasible]
        k = k[is_feasible]
        attempt = attempt[is_feasible]

        offsets = spans(attempt * k, k) % n_distinct[group].repeat(k)
        rows = distinct_rows[bounds[group].repeat(k) + offsets]
        return Runs(block.points[rows], bounds_from_counts(k), group), attempt

    def _choose(self, fit: FitResult, attempt_bounds: np.ndarray) -> np.ndarray:
        """Return a mask selecting the best attempt for each group and K."""
        if self.starts.keep == "least_sse":
            score = np.add.reduceat(fit.totals.sse, fit.runs.bounds[:-1])
        else:
            score = np.where(fit.converged, -1.0, fit.shift)
        best_score = np.minimum.reduceat(score, attempt_bounds[:-1])[
            group_indices(attempt_bounds)
        ]
        tied = np.flatnonzero(~(score > best_score + _TIE_TOLERANCE))
        is_selected = np.zeros(len(score), dtype=bool)
        is_selected[tied[np.searchsorted(tied, attempt_bounds[:-1])]] = True
        return is_selected

    def _block(self, batch: pa.RecordBatch) -> Block:
        bounds = group_bounds(batch, self.keys)
        groups = np.arange(len(bounds) - 1)
        return replace(batch_to_block(batch, self.dim), groups=groups, bounds=bounds)


def _find_distinct_vectors(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's first occurrence per group, and their group bounds."""
    rows = unique_row_indices(
        np.column_stack([group_indices(block.bounds), block.points])
    )
    return rows, np.searchsorted(rows, block.bounds)


def _fit_large_groups(
    rows: DataFrame, job: _FitJob, schema: str
) -> Iterator[DataFrame]:
    """Fit large groups in waves, each exceeding the broadcast limit by at most one K's centres."""
    keys, attempts = job.keys, job.starts.attempts
    sorted_rows = rows.sortWithinPartitions(*keys, "turn")
    candidates = map_batches(
        sorted_rows, job.possible_starts, build_schema(rows, rows.columns)
    )
    candidates = checkpoint(candidates)

    ks = (
        candidates.select(*keys, "ks")
        .distinct()
        .select(*keys, F.explode("ks").alias("k"))
    )
    n_centres, max_k = ks.agg(
        F.zeroifnull(F.sum("k")), F.zeroifnull(F.max("k"))
    ).first()
    top_candidates = (
        candidates.groupBy(*keys, "ks", "converge_dist", "features")
        .agg(F.min("turn").alias("turn"))
        .withColumn(
            "turn", F.row_number().over(Window.partitionBy(*keys).orderBy("turn"))
        )
        # A literal bound lets Spark apply the per-group limit before the window's shuffle.
        .filter(F.col("turn") <= attempts * max_k)
    )
    centres_per_wave = max(1, limits.BROADCAST_VALUES.of(rows) // (attempts * job.dim))
    for wave in (
        [top_candidates]
        if n_centres <= centres_per_wave
        else _split_into_waves(top_candidates, ks, centres_per_wave)
    ):
        initial_vectors = wave.filter(
            F.col("turn") <= attempts * F.array_max("ks")
        ).toArrow()
        if len(initial_vectors):
            initial_vectors = table_to_batch(
                initial_vectors.sort_by(
                    [(name, "ascending") for name in (*keys, "turn")]
                )
            )
            yield from _fit_wave(rows, initial_vectors, job, schema)


def _split_into_waves(
    candidates: DataFrame, ks: DataFrame, centres_per_wave: int
) -> Iterator[DataFrame]:
    """Split groups into waves by cumulative centre count; a long K list may span several waves."""
    keys = ks.columns[:-1]
    wave_assignments = checkpoint(
        with_exclusive_running_sum(ks, [], ks.columns, F.col("k"), "ahead")
        .groupBy(*keys, F.expr(f"ahead DIV {centres_per_wave} AS wave"))
        .agg(F.sort_array(F.collect_list("k")).alias("ks"))
    )
    candidates = checkpoint(
        skew_aware_join(candidates.drop("ks"), wave_assignments, keys)
    )
    for wave in wave_assignments.agg(F.collect_set("wave")).first()[0]:
        yield candidates.filter(F.col("wave") == wave)


def _fit_wave(
    rows: DataFrame, initial_vectors: pa.RecordBatch, job: _FitJob, schema: str
) -> Iterator[DataFrame]:
    """Fit the groups in ``initial_vectors`` and yield their centres and, optionally, labels."""
    spark, dim = rows.sparkSession, job.dim
    groups = pa.table(
        initial_vectors.select(job.keys).take(
            group_bounds(initial_vectors, job.keys)[:-1]
        )
    )
    groups = groups.append_column("group_no", pa.array(np.arange(len(groups))))
    wave_points = (
        rows.join(F.broadcast(spark.createDataFrame(groups)), job.keys)
        .drop(*job.keys, "turn", "ks", "converge_dist")
        .sortWithinPartitions("group_no")
    )
    with PackedPoints(wave_points.drop("point_id"), dim) as packed:
        result = job.fit(initial_vectors, packed.measure)

    labels = map_batches(
        wave_points,
        lambda batch: result.label_rows(
            batch_to_block(batch, dim), batch["point_id"].to_numpy()
        ),
        schema,
    )
    yield spark.createDataFrame(
        pa.table(result.centre_rows(), names=labels.columns), labels.schema
    )
    if job.labels:
        yield labels
