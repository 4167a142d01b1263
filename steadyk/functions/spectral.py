"""Numerical routines for spectral consensus: per-block partial aggregates and state updates.

Let ``B`` be the indicator matrix of points by (run, cluster) labels. ``B B^T`` counts the runs in
which two points share a cluster, and the degree matrix ``D`` holds its row sums. The leading
eigenvectors of ``D^-1/2 B B^T D^-1/2`` can be derived from those of ``B^T D^-1 B``, which has the
same eigenvalues and only one row per label. Multiplying by it takes one pass over the labels and
never materialises point pairs.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from steadyk.functions.batches import bounds_from_keys, group_indices
from steadyk.functions.geometry import NearestCentreSearch
from steadyk.functions.lloyd import Block, Runs

# A label is encoded as its run number, shifted left by this many bits, plus its cluster number.
RUN_SHIFT = 32

_MIN_EIGENVALUE = 1e-9
_RESIDUAL_TOLERANCE = 1e-9
_CONVERGE_DIST = 1e-4


@dataclass
class GroupState:
    """State of one group: its ``labels`` in ascending order, their ``sizes``, and the current fit.

    ``basis`` has one row per label. Each update method returns whether its phase is complete for
    this group.
    """

    k: int
    labels: np.ndarray
    sizes: np.ndarray
    basis: np.ndarray
    eigenvalues: np.ndarray | None = None
    converged: bool = False
    centres: np.ndarray | None = None

    @classmethod
    def starting(
        cls, k: int, labels: np.ndarray, sizes: np.ndarray, subspace_dim: int
    ) -> "GroupState":
        """Initialise with a random subspace. With one dimension per label, one pass is exact."""
        shape = len(labels), min(len(labels), max(subspace_dim, 2 * k))
        return cls(
            k,
            labels,
            sizes,
            np.linalg.qr(np.random.default_rng(0).normal(size=shape)).Q,
        )

    def refine_subspace(self, product: np.ndarray) -> bool:
        """Run one step of subspace iteration, ordering the basis vectors by Rayleigh-Ritz."""
        ritz_values, rotation = np.linalg.eigh(self.basis.T @ product)
        ritz_values = ritz_values[::-1]
        rotation = rotation[:, ::-1]
        ritz_vectors = self.basis @ rotation
        rotated_product = product @ rotation
        residuals = np.linalg.norm(rotated_product - ritz_vectors * ritz_values, axis=0)
        self.eigenvalues = ritz_values[ritz_values > _MIN_EIGENVALUE][: self.k]
        self.converged = bool(residuals[: self.k].max() <= _RESIDUAL_TOLERANCE)
        self.basis = ritz_vectors if self.converged else np.linalg.qr(rotated_product).Q
        return self.converged

    def take_label_means(self, sums: np.ndarray) -> bool:
        """Initialise one centre per cluster of each run, at the mean embedding of its points."""
        self.centres = sums / self.sizes[:, None]
        return True

    def keep_cheapest_run(self, costs: np.ndarray) -> bool:
        """Keep only the centres of the run with the lowest k-means cost."""
        self.centres = self.centres[self.runs()[costs.argmin()]]
        return True

    def move_centres(self, totals: np.ndarray) -> bool:
        """Apply one k-means centre update, which never increases the cost."""
        sizes = totals[:, :1]
        previous_centres = self.centres
        self.centres = np.divide(
            totals[:, 1:], sizes, out=previous_centres.copy(), where=sizes > 0
        )
        return bool(((self.centres - previous_centres) ** 2).sum() <= _CONVERGE_DIST)

    def runs(self) -> list[slice]:
        """Return the slice of ``labels`` for each run."""
        bounds = bounds_from_keys(len(self.labels), [self.labels >> RUN_SHIFT])
        return [slice(*run_bounds) for run_bounds in pairwise(bounds)]


class LabelBlock:
    """All labels for a subset of one group's points, sorted by point."""

    def __init__(self, point_ids: np.ndarray, labels: np.ndarray, state: GroupState):
        self._bounds = bounds_from_keys(len(point_ids), [point_ids])
        self._label_nos = np.searchsorted(state.labels, labels)
        self.state = state
        self.point_ids = point_ids[self._bounds[:-1]]
        self.degrees = self._per_point(state.sizes)

    def positions(self) -> np.ndarray:
        """Return each point's spectral embedding, scaled to unit length or zeroed if negligible."""
        eigenvalues = self.state.eigenvalues
        embeddings = self._per_point(
            self.state.basis[:, : len(eigenvalues)] / np.sqrt(eigenvalues)
        )
        norms = np.linalg.norm(embeddings, axis=1, keepdims=True)
        return np.divide(
            embeddings,
            norms,
            out=np.zeros_like(embeddings),
            where=norms > _RESIDUAL_TOLERANCE,
        )

    def product(self) -> np.ndarray:
        """Return this block's contribution to the product of ``B^T D^-1 B`` and the basis."""
        return self._per_label(
            self._per_point(self.state.basis) / self.degrees[:, None]
        )

    def label_sums(self) -> np.ndarray:
        """Sum the point embeddings by label."""
        return self._per_label(self.positions())

    def run_costs(self) -> np.ndarray:
        """Return each run's sum of squared distances from the embeddings to their nearest centre."""
        search = NearestCentreSearch(self.positions())
        return np.array(
            [search.label(self.state.centres[r])[1].sum() for r in self.state.runs()]
        )

    def cluster_totals(self) -> np.ndarray:
        """Return one row per centre: the count of its assigned embeddings, then their sum."""
        totals = Block.ungrouped(self.positions()).measure(
            Runs.single(self.state.centres)
        )
        return np.column_stack([totals.size, totals.sums])

    def _per_point(self, label_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(label_values[self._label_nos], self._bounds[:-1])

    def _per_label(self, point_values: np.ndarray) -> np.ndarray:
        point_indices = group_indices(self._bounds)
        n_labels = len(self.state.labels)
        sums = [
            np.bincount(self._label_nos, column[point_indices], n_labels)
            for column in point_values.T
        ]
        return np.column_stack(sums)
