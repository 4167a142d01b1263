"""Lloyd's k-means algorithm and its stopping criteria, vectorized over many runs.

Each pass has an assignment step, ``Totals.add``, which tasks apply to their blocks of points, and
a centre update step, which needs only the totals. ``run_lloyd`` alternates the two, regardless of
whether the totals come from a single block or from a Spark job over a whole table.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from steadyk.functions.batches import (
    bounds_from_keys,
    group_indices,
    spans,
    to_matrix,
    to_vectors,
)
from steadyk.functions.geometry import NearestCentreSearch, squared_distances

# Runs whose cost (points * centres * dimensions) is below this are batched for assignment.
_SOLO_RUN_WORK = 30_000

# Coordinates per chunk in batched assignment; small enough to fit in the CPU cache.
_VALUES_PER_STEP = 1 << 16

# Up to this many centres, multiplying by the indicator matrix is the fastest way to sum points.
_INDICATOR_CENTRES = 24

# A squared distance this small relative to a vector's squared norm is floating-point noise.
RELATIVE_NOISE = 1e-24

# Safety limit when ``max_passes`` is unset; reaching it indicates overflow or a numerical cycle.
_HOPELESS_PASSES = 20_000


@dataclass(frozen=True)
class StoppingCriteria:
    """Stop a fit once the sum of squared centre shifts in a pass is at most ``converge_dist``.

    A fit can stop without converging only if ``max_passes`` is set. By default the last update is
    applied. With ``settle``, the fit keeps the centres from the start of the last pass, which
    guarantees that one more pass would stay within the tolerance. It also relocates empty centres
    to distant points, so no cluster stays empty as long as there are enough distinct vectors.
    """

    converge_dist: float
    max_passes: int | None = None
    settle: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.converge_dist < math.inf:
            raise ValueError(
                f"converge distance must be finite and >= 0: {self.converge_dist}"
            )
        if self.max_passes is not None and self.max_passes < 1:
            raise ValueError(f"a fit needs at least one pass: {self.max_passes}")

    def is_spent(self, n_passes: int) -> bool:
        """Return whether ``max_passes`` is reached. If it is unset, raise at the safety limit."""
        if self.max_passes is None and n_passes >= _HOPELESS_PASSES:
            raise ArithmeticError(f"a fit has not converged after {n_passes} passes")
        return n_passes == self.max_passes


@dataclass(frozen=True)
class Block:
    """Points sorted by group: rows ``bounds[i]:bounds[i + 1]`` belong to group ``groups[i]``."""

    points: np.ndarray
    groups: np.ndarray
    bounds: np.ndarray
    weights: np.ndarray | None = None

    @classmethod
    def ungrouped(cls, points: np.ndarray) -> "Block":
        return cls(points, np.array([0]), np.array([0, len(points)]))

    @classmethod
    def grouped(cls, points: np.ndarray, group_ids: np.ndarray) -> "Block":
        bounds = bounds_from_keys(len(points), [group_ids])
        return cls(points, group_ids[bounds[:-1]].astype(np.int64), bounds)

    @cached_property
    def by_coordinate(self) -> np.ndarray:
        """The transposed points, with one contiguous row per coordinate."""
        return np.ascontiguousarray(self.points.T)

    def measure(self, runs: "Runs", active: np.ndarray | None = None) -> "Totals":
        """Compute the per-centre totals for this block only."""
        return Totals(*runs.centres.shape).add(self, runs, active)


class Runs(NamedTuple):
    """Run ``r`` fits ``centres[bounds[r]:bounds[r + 1]]`` to ``groups[r]``; groups are sorted."""

    centres: np.ndarray
    bounds: np.ndarray
    groups: np.ndarray

    @classmethod
    def ungrouped(cls, centres: np.ndarray, bounds: np.ndarray) -> "Runs":
        return cls(centres, bounds, np.zeros(len(bounds) - 1, dtype=np.int64))

    @classmethod
    def single(cls, centres: np.ndarray) -> "Runs":
        return cls.ungrouped(centres, np.unique([0, len(centres)]))


class Assignments(NamedTuple):
    """Cluster assignments for some ``rows`` of a block; ``nearest`` indexes into ``slots``."""

    rows: slice | np.ndarray
    points: np.ndarray
    slots: np.ndarray
    nearest: np.ndarray
    dist2: np.ndarray


def assign_block(
    block: Block, runs: Runs, active: np.ndarray | None = None
) -> Iterator[Assignments]:
    """Assign each point in the block to its nearest centre in every active run of its group."""
    first_run = np.searchsorted(runs.groups, block.groups)
    n_runs = np.searchsorted(runs.groups, block.groups, side="right") - first_run
    run_idx = spans(first_run, n_runs)
    group_idx = np.repeat(np.arange(len(n_runs)), n_runs)
    if active is not None:
        run_idx, group_idx = run_idx[active[run_idx]], group_idx[active[run_idx]]
    first_row = block.bounds[group_idx]
    first_slot = runs.bounds[run_idx]
    n_rows = block.bounds[group_idx + 1] - first_row
    ks = runs.bounds[run_idx + 1] - first_slot
    is_large = n_rows * ks * block.points.shape[1] >= _SOLO_RUN_WORK

    for group in np.unique(group_idx[is_large]):
        rows = slice(*block.bounds[group : group + 2])
        search = NearestCentreSearch(block.points[rows])
        for i in np.flatnonzero(is_large & (group_idx == group)):
            slots = first_slot[i] + np.arange(ks[i])
            yield Assignments(
                rows, search.points, slots, *search.label(runs.centres[slots])
            )

    for k in np.unique(ks[~is_large]):
        small_runs = np.flatnonzero(~is_large & (ks == k))
        n_chunks = (
            1 + n_rows[small_runs].sum() * block.points.shape[1] // _VALUES_PER_STEP
        )
        for chunk in np.array_split(small_runs, n_chunks):
            slots = first_slot[chunk, None] + np.arange(k)
            yield _assign_batched(
                block, runs.centres, slots, first_row[chunk], n_rows[chunk]
            )


def _assign_batched(
    block: Block,
    centres: np.ndarray,
    slots: np.ndarray,
    first_row: np.ndarray,
    n_rows: np.ndarray,
) -> Assignments:
    """Assign points for many small runs with the same K at once; ``slots`` has one row per run."""
    rows = spans(first_row, n_rows)
    n_runs, k = slots.shape
    points = block.by_coordinate.take(rows, axis=1).T
    labels = np.zeros(len(rows), dtype=np.int16)
    min_dist2 = np.full(len(rows), np.inf)
    for j in np.arange(k, dtype=np.int16):
        dist2 = squared_distances(
            points, centres[slots[:, j]].T.repeat(n_rows, axis=1).T
        )
        labels = np.maximum(labels, j * (dist2 < min_dist2))
        min_dist2 = np.minimum(min_dist2, dist2)
    run_offsets = (k * np.arange(n_runs)).repeat(n_rows)
    return Assignments(rows, points, slots.ravel(), run_offsets + labels, min_dist2)


class Totals:
    """Per-centre aggregates accumulated during one pass.

    ``size``, ``sums`` and ``sse`` are weighted; ``n_points`` is not. The farthest point is tracked
    only for runs with an empty cluster, since it is needed only to relocate empty centres.
    """

    FIELDS = (
        "n_points bigint, size bigint, sse double, sums array<double>, "
        "far_dist2 double, far_point array<double>"
    )

    def __init__(self, n_centres: int, dim: int):
        self.n_points = np.zeros(n_centres, dtype=np.int64)
        self.size = np.zeros(n_centres, dtype=np.int64)
        self.sse = np.zeros(n_centres)
        self.sums = np.zeros((n_centres, dim))
        self.far_dist2 = np.zeros(n_centres)
        self.far_point = np.zeros((n_centres, dim))

    def add(
        self, block: Block, runs: Runs, active: np.ndarray | None = None
    ) -> "Totals":
        """Add the block's points to the totals of their nearest centres in the active runs."""
        for rows, points, slots, labels, dist2 in assign_block(block, runs, active):
            k = len(slots)
            counts = np.bincount(labels, minlength=k)
            self.n_points[slots] += counts
            if not counts.all():
                self._keep_farthest(slots[labels], dist2, points)
            if block.weights is not None:
                weights = block.weights[rows]
                counts = np.bincount(labels, weights, k).astype(np.int64)
                points = points * weights[:, None]
                dist2 = dist2 * weights
            self.size[slots] += counts
            self.sse[slots] += np.bincount(labels, dist2, k)
            if k <= _INDICATOR_CENTRES:
                self.sums[slots] += (labels == np.arange(k)[:, None]).astype(
                    np.float64
                ) @ points
            else:
                self.sums[slots] += np.array(
                    [np.bincount(labels, x, k) for x in points.T]
                ).T
        return self

    def columns(self, slots: np.ndarray) -> list:
        """Return the totals of the given centres as columns matching the ``FIELDS`` schema."""
        scalars = [self.n_points[slots], self.size[slots], self.sse[slots]]
        farthest = [self.far_dist2[slots], to_vectors(self.far_point[slots])]
        return [*scalars, to_vectors(self.sums[slots]), *farthest]

    def merge(self, slots: np.ndarray, rows: pa.RecordBatch) -> "Totals":
        """Merge partial aggregates that other tasks produced with ``columns``."""
        dim = self.sums.shape[1]
        np.add.at(self.n_points, slots, rows["n_points"].to_numpy())
        np.add.at(self.size, slots, rows["size"].to_numpy())
        np.add.at(self.sse, slots, rows["sse"].to_numpy())
        np.add.at(self.sums, slots, to_matrix(rows["sums"], dim))
        self._keep_farthest(
            slots, rows["far_dist2"].to_numpy(), to_matrix(rows["far_point"], dim)
        )
        return self

    def means(self, centres: np.ndarray) -> np.ndarray:
        """Return the mean of each cluster; empty clusters keep their current centre."""
        size = self.size[:, None]
        return np.divide(self.sums, size, out=centres.copy(), where=size > 0)

    def _keep_farthest(
        self, slots: np.ndarray, dist2: np.ndarray, points: np.ndarray
    ) -> None:
        np.maximum.at(self.far_dist2, slots, dist2)
        is_farthest = dist2 == self.far_dist2[slots]
        self.far_point[slots[is_farthest]] = points[is_farthest]


class FitResult(NamedTuple):
    """Final centres, the totals computed against them, and each run's convergence status."""

    runs: Runs
    totals: Totals
    n_passes: np.ndarray
    shift: np.ndarray
    converged: np.ndarray


MeasureFn = Callable[[Runs, np.ndarray], Totals]


def run_lloyd(
    measure_fn: MeasureFn,
    runs: Runs,
    rule: StoppingCriteria,
    converge_dist: np.ndarray | None = None,
) -> FitResult:
    """Iterate all runs together until each meets the stopping criteria, skipping finished runs.

    ``converge_dist`` overrides ``rule.converge_dist`` with a per-run tolerance.
    """
    tolerance = rule.converge_dist if converge_dist is None else converge_dist
    n_runs = len(runs.groups)
    run_idx = group_indices(runs.bounds)
    fit = FitResult(
        runs._replace(centres=runs.centres.copy()),
        Totals(*runs.centres.shape),
        n_passes=np.zeros(n_runs, dtype=np.int32),
        shift=np.zeros(n_runs),
        converged=np.zeros(n_runs, dtype=bool),
    )
    centres = fit.runs.centres
    iterating = needs_totals = np.ones(n_runs, dtype=bool)
    while needs_totals.any():
        totals = measure_fn(fit.runs, needs_totals)
        for name in ("n_points", "size", "sse"):
            np.copyto(
                getattr(fit.totals, name),
                getattr(totals, name),
                where=needs_totals[run_idx],
            )

        new_centres = totals.means(centres)
        centre_shifts = _zero_below_noise(
            squared_distances(new_centres, centres), centres
        )
        shift = np.bincount(run_idx, centre_shifts, n_runs)
        converged = shift <= tolerance
        if rule.settle:
            converged &= ~_relocate_empty_centres(
                new_centres, totals, runs.bounds, iterating
            )

        fit.n_passes[iterating] += 1
        fit.shift[iterating] = shift[iterating]
        fit.converged[iterating] = converged[iterating]
        needs_totals = iterating & ~(converged if rule.settle else shift == 0)
        np.copyto(centres, new_centres, where=needs_totals[run_idx, None])
        iterating = iterating & ~converged
        if iterating.any() and rule.is_spent(fit.n_passes.max()):
            iterating = np.zeros(n_runs, dtype=bool)
    return fit


def fit_block(block: Block, runs: Runs, rule: StoppingCriteria) -> FitResult:
    """Fit runs whose points are all in a single block."""
    return run_lloyd(block.measure, runs, rule)


def _zero_below_noise(dist2: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    noise_floor = RELATIVE_NOISE * np.einsum("ij,ij->i", vectors, vectors)
    return np.where(dist2 < noise_floor, 0.0, dist2)


def _relocate_empty_centres(
    new_centres: np.ndarray, totals: Totals, bounds: np.ndarray, iterating: np.ndarray
) -> np.ndarray:
    """Move empty centres to other clusters' farthest points; return a mask of affected runs."""
    far_dist2 = _zero_below_noise(totals.far_dist2, totals.far_point)
    has_empty = np.minimum.reduceat(totals.size, bounds[:-1]) == 0
    relocated = (
        iterating & has_empty & (np.maximum.reduceat(far_dist2, bounds[:-1]) > 0)
    )
    for run in np.flatnonzero(relocated):
        slots = np.arange(bounds[run], bounds[run + 1])
        donors = sorted(
            slots[far_dist2[slots] > 0], key=lambda donor: -far_dist2[donor]
        )
        for empty_slot, donor in zip(slots[totals.size[slots] == 0], donors):
            new_centres[empty_slot] = totals.far_point[donor]
    return relocated
