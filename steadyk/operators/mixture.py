"""Gaussian mixtures with full covariances, fitted by expectation-maximisation.

Unlike k-means, a mixture allows clusters of different sizes and shapes and gives each label a
probability. Each pass reduces every block of points to a few moments per component and merges them
with a tree reduction, so no points are shuffled. Moments are centred on their own means, which
preserves precision for narrow components far from the origin.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from steadyk.functions.batches import table_to_batch, to_lists, to_matrix, to_vectors
from steadyk.functions.lloyd import Block
from steadyk.operators.centres import CentreArrays, Centres
from steadyk.operators.partitioning import map_batches, build_schema
from steadyk.operators.passes import PackedPoints
from steadyk.sources.tables import write_table

_MIN_RESPONSIBILITY = 1e-9
_TIE_TOLERANCE = 1e-9


class _Moments(NamedTuple):
    """Per-component sufficient statistics: total responsibility, weighted mean and centred scatter."""

    mass: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray
    log_likelihood: float


@dataclass(frozen=True)
class Mixture:
    """A Gaussian mixture model whose components are identified by cluster number."""

    numbers: np.ndarray
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def around(cls, starts: Centres) -> "Mixture":
        """Initialise equal weights and identity covariances from one broadcastable set of centres."""
        mixtures = cls.around_each(starts)
        if len(mixtures) > 1:
            raise ValueError("a mixture starts from one set of centres")
        return mixtures[0] if mixtures else cls._round(starts.arrays, slice(0))

    @classmethod
    def around_each(cls, starts: Centres) -> list["Mixture"]:
        """Initialise one mixture per set of centres, as in ``around``, in key order."""
        if starts.arrays is None:
            raise ValueError("mixtures start from centres within the broadcast limit")
        return [cls._round(starts.arrays, rows) for rows in starts.arrays.sets()]

    @classmethod
    def _round(cls, centres: CentreArrays, rows: slice) -> "Mixture":
        numbers = centres.names["cluster_no"].to_numpy()[rows]
        means = centres.vectors[rows]
        k, dim = means.shape
        return cls(numbers, np.ones(k) / k, means, np.tile(np.eye(dim), (k, 1, 1)))

    @property
    def n_parameters(self) -> int:
        """The number of free parameters in the weights, means and covariances."""
        k, dim = self.means.shape
        return k * (1 + dim + dim * (dim + 1) // 2) - 1

    @classmethod
    def load(cls, spark: SparkSession, path: str, dim: int) -> "Mixture":
        """Load a mixture written by ``save``."""
        rows = table_to_batch(spark.read.parquet(path).toArrow().sort_by("cluster_no"))
        covariances = to_matrix(rows["covariance"].flatten(), dim).reshape(-1, dim, dim)
        scalars = rows["cluster_no"].to_numpy(), rows["weight"].to_numpy()
        return cls(*scalars, to_matrix(rows["centroid"], dim), covariances)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write each ``weight``, mean and ``covariance``; the table is also readable as ``Centres``."""
        dim = self.means.shape[1]
        columns = {
            "cluster_no": self.numbers,
            "weight": self.weights,
            "centroid": to_vectors(self.means),
            "covariance": to_lists(to_lists(self.covariances.ravel(), dim), dim),
        }
        write_table(spark.createDataFrame(pa.table(columns)).coalesce(1), path)

    def assign(
        self, points: DataFrame, keep_cols: Sequence[str] = ("point_id",)
    ) -> DataFrame:
        """Return each point's most likely ``cluster_no``, its ``probability`` and ``log_density``.

        Near ties go to the lowest cluster number. The result is empty if there are no components.
        """

        def assign_batch(batch: pa.RecordBatch) -> Iterator[list]:
            if len(self.numbers):
                matrix = to_matrix(batch["features"], self.means.shape[1])
                responsibilities, log_density = self.memberships(matrix)
                best = (
                    responsibilities >= responsibilities.max(axis=0) - _TIE_TOLERANCE
                ).argmax(axis=0)
                probability = responsibilities[best, np.arange(len(batch))]
                yield [
                    *batch.select(keep_cols).columns,
                    self.numbers[best],
                    probability,
                    log_density,
                ]

        schema = build_schema(
            points, keep_cols, "cluster_no int, probability double, log_density double"
        )
        return map_batches(
            points.select(*dict.fromkeys([*keep_cols, "features"])),
            assign_batch,
            schema,
        )

    def memberships(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the component responsibilities and the natural log density for each point."""
        log_probs = np.empty((len(self.means), len(points)))
        for component_log_probs, mean, whitening, log_peak in zip(
            log_probs, self.means, *self._shapes
        ):
            whitened = (points - mean) @ whitening
            component_log_probs[:] = (
                log_peak - np.einsum("ij,ij->i", whitened, whitened) / 2
            )
        log_probs = np.maximum(log_probs, np.finfo(float).min)
        max_log_prob = log_probs.max(axis=0)
        scaled_probs = np.exp(log_probs - max_log_prob)
        total = scaled_probs.sum(axis=0)
        return scaled_probs / total, max_log_prob + np.log(total)

    @cached_property
    def _shapes(self) -> tuple[np.ndarray, np.ndarray]:
        """Each component's whitening matrix and the log of its weighted peak density."""
        variances, eigenvectors = np.linalg.eigh(self.covariances)
        variances = np.maximum(variances, np.finfo(float).eps * variances[:, -1:])
        log_peaks = np.log(self.weights) - np.log(2 * np.pi * variances).sum(axis=1) / 2
        return eigenvectors / np.sqrt(variances)[:, None], log_peaks


class MixtureFit(NamedTuple):
    """The fitted model and the points' mean log density at initialisation and after each pass."""

    mixture: Mixture
    log_densities: list[float]
    n_points: int

    @property
    def n_passes(self) -> int:
        """The number of EM iterations performed."""
        return max(len(self.log_densities) - 1, 0)

    @property
    def bic(self) -> float:
        """The Bayesian information criterion (Schwarz, 1978); infinite if nothing was fitted."""
        if not self.n_points:
            return np.inf
        deviance = -2 * self.n_points * self.log_densities[-1]
        return deviance + self.mixture.n_parameters * np.log(self.n_points)


def fit_mixture(
    points: DataFrame, initial_mixture: Mixture, **kwargs: float
) -> MixtureFit:
    """Run ``fit_mixtures`` for a single initial mixture."""
    return fit_mixtures(points, [initial_mixture], **kwargs)[0]


def fit_mixtures(
    points: DataFrame,
    starts: Sequence[Mixture],
    tol: float = 0.001,
    max_passes: int = 20,
    ridge: float = 0.001,
) -> list[MixtureFit]:
    """Run EM on each mixture until a pass improves its mean log density by at most ``tol``.

    All active mixtures share each pass over the points. ``ridge`` is added to every variance so
    that duplicate vectors cannot collapse a component. Components with negligible responsibility
    are dropped. If there are no points, the initial mixtures are returned.
    """
    fits = [MixtureFit(start, [], 0) for start in starts]
    active = {i: start for i, start in enumerate(starts) if len(start.numbers)}
    if not active:
        return fits
    with PackedPoints(points.select("features"), starts[0].means.shape[1]) as packed:
        while active and (all_moments := _e_step(packed, list(active.values()))):
            for i, moments in zip(list(active), all_moments):
                mixture, n_points = active.pop(i), round(moments.mass.sum())
                history = [*fits[i].log_densities, moments.log_likelihood / n_points]
                fits[i] = MixtureFit(mixture, history, n_points)
                gain = np.diff(history[-2:]).min(initial=np.inf)
                if len(history) <= max_passes and gain > tol:
                    active[i] = _m_step(mixture, moments, ridge)
    return fits


def _m_step(mixture: Mixture, moments: _Moments, ridge: float) -> Mixture:
    has_mass = moments.mass >= _MIN_RESPONSIBILITY
    mass = moments.mass[has_mass]
    means = moments.mean[has_mass]
    covariances = moments.scatter[has_mass] / mass[:, None, None] + ridge * np.eye(
        means.shape[1]
    )
    return Mixture(
        mixture.numbers[has_mass], mass / moments.mass.sum(), means, covariances
    )


def _e_step(packed: PackedPoints, mixtures: list[Mixture]) -> list[_Moments]:
    """Compute each mixture's moments in one pass; return an empty list if there are no points."""

    def compute_moments(block: Block, mixture: Mixture) -> tuple:
        responsibilities, log_density = mixture.memberships(block.points)
        mass = responsibilities.sum(axis=1)
        means = (
            responsibilities
            @ block.points
            / np.maximum(mass, np.finfo(float).tiny)[:, None]
        )
        deviations = (block.points - mean for mean in means)
        scatters = [
            (weights * deviation.T) @ deviation
            for weights, deviation in zip(responsibilities, deviations)
        ]
        return mass, means, np.array(scatters), log_density.sum()

    def merge_moments(*partials: tuple) -> tuple:
        """Merge two sets of moments with the pairwise update of Chan, Golub and LeVeque (1979)."""
        a, b = map(_Moments._make, partials)
        mass, delta = a.mass + b.mass, b.mean - a.mean
        b_fraction = b.mass / np.maximum(mass, np.finfo(float).tiny)
        scatter = (
            a.scatter
            + b.scatter
            + np.einsum("k,ki,kj->kij", a.mass * b_fraction, delta, delta)
        )
        return (
            mass,
            a.mean + b_fraction[:, None] * delta,
            scatter,
            a.log_likelihood + b.log_likelihood,
        )

    totals = packed.reduce(
        lambda block: [compute_moments(block, mixture) for mixture in mixtures],
        lambda left, right: list(map(merge_moments, left, right)),
    )
    return [_Moments(*total) for total in totals or []]
