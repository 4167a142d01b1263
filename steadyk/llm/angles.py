"""Inner product bounds derived from the angles between vectors and a few reference directions.

Angles satisfy the triangle inequality. If two vectors are at angles ``a`` and ``b`` to a reference
direction, the angle between them is at least ``|a - b|`` and at most ``min(a + b, 2 pi - a - b)``.
The tightest bounds across all directions give an interval for their cosine similarity, and scaling
by both norms gives an interval for their inner product score.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from steadyk.functions.batches import bounds_from_counts, group_indices, spans
from steadyk.functions.geometry import unique_row_indices
from steadyk.functions.lloyd import Block, Runs, StoppingCriteria, fit_block

MAX_SCORE = np.iinfo(np.int64).max

# arccos amplifies a rounding error of 1e-12 to 1e-6, and angles are stored in single precision.
# A cosine changes no faster than its angle, so this margin comfortably covers both errors.
_COSINE_MARGIN = 1e-4


class VectorBounds(NamedTuple):
    """Minimum and maximum norms and angles for groups of vectors, with one column per group."""

    low_norms: np.ndarray
    high_norms: np.ndarray
    low_angles: np.ndarray
    high_angles: np.ndarray

    def score_bounds(
        self, norm: float, angles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return integer-valued lower and upper bounds on a query vector's scores in each group."""
        query_angles = angles[:, None]
        min_angle = np.maximum(
            self.low_angles - query_angles, query_angles - self.high_angles
        ).max(axis=0, initial=0)
        max_angles = np.minimum(
            query_angles + self.high_angles, 2 * np.pi - query_angles - self.low_angles
        )
        lower = norm * (
            np.cos(max_angles.min(axis=0, initial=np.pi)) - _COSINE_MARGIN
        ).astype(float)
        upper = norm * (np.cos(min_angle) + _COSINE_MARGIN).astype(float)
        lower = np.floor(np.minimum(lower * self.low_norms, lower * self.high_norms))
        upper = np.ceil(np.maximum(upper * self.low_norms, upper * self.high_norms))
        return np.minimum(lower, MAX_SCORE), np.maximum(upper, -MAX_SCORE)


class Tile(NamedTuple):
    """Indexed vectors as matrix rows, sorted by label; ``angles`` has one column per vector."""

    ids: np.ndarray
    labels: np.ndarray
    norms: np.ndarray
    angles: np.ndarray
    vectors: np.ndarray

    def labelled(self, label: int) -> "Tile":
        """Return a view of the rows with the given label."""
        rows = slice(
            self.labels.searchsorted(label), self.labels.searchsorted(label, "right")
        )
        scalars = self.ids[rows], self.labels[rows], self.norms[rows]
        return Tile(*scalars, self.angles[:, rows], self.vectors[rows])

    def each(self, directions: np.ndarray | slice = slice(None)) -> VectorBounds:
        """Return per-vector bounds, using the selected reference directions (all by default)."""
        angles = self.angles[directions]
        return VectorBounds(self.norms, self.norms, angles, angles)

    def scores(self, rows: np.ndarray, query: np.ndarray, norm: float) -> np.ndarray:
        """Return exact inner products of the given rows with ``query``, clamped to the int64 range."""
        dim = min(len(query), self.vectors.shape[1])
        candidates = self.vectors.take(rows, axis=0)[:, :dim]
        query = query[:dim]
        # No partial sum exceeds the product of the norms, and narrower integer types are faster.
        upper_bound = norm * self.norms.max(initial=0)
        if upper_bound < MAX_SCORE / 2:
            dtype = np.int32 if upper_bound < 2**30 else np.int64
            return np.einsum(
                "ij,j->i", candidates.astype(dtype), query.astype(dtype)
            ).astype(np.int64)
        products = candidates.astype(object) @ query.astype(object)
        return np.clip(products, -MAX_SCORE, MAX_SCORE).astype(np.int64)


def compute_tile_bounds(tiles: list[Tile]) -> VectorBounds:
    """Return the minimum and maximum norms and angles of each tile."""
    extrema = [
        (t.norms.min(), t.norms.max(), t.angles.min(1), t.angles.max(1)) for t in tiles
    ]
    return VectorBounds(*(np.array(column).T for column in zip(*extrema)))


def split_into_tiles(batch: pa.RecordBatch, max_rows: int) -> Iterator[Tile]:
    """Split rows of ``id``, ``label``, ``vector``, ``norm`` and ``angles`` into tiles, in order.

    Each tile uses the smallest integer dtype that fits its values. Vector lengths within a tile
    differ by less than a factor of two, so one very long vector does not inflate the padding of
    the others.
    """
    lengths = batch["vector"].value_lengths().to_numpy()
    labels = batch["label"].to_numpy()
    _, length_buckets = np.frexp(lengths)
    for bucket in np.unique(length_buckets):
        bucket_indices = np.flatnonzero(length_buckets == bucket)
        for indices in np.split(
            bucket_indices, range(max_rows, len(bucket_indices), max_rows)
        ):
            tile_rows = batch.take(indices[labels[indices].argsort(stable=True)])
            vectors = padded(tile_rows["vector"], lengths[indices].max())
            max_magnitude = max(
                int(vectors.max(initial=0)), ~int(vectors.min(initial=0))
            )
            angles = (
                tile_rows["angles"].flatten().to_numpy().reshape(len(tile_rows), -1)
            )
            scalars = (tile_rows[name].to_numpy() for name in ("id", "label", "norm"))
            yield Tile(
                *scalars,
                angles.T.copy(),
                vectors.astype(np.min_scalar_type(~max_magnitude))
            )


def padded(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert integer vectors to a matrix, truncating or zero-padding each to ``dim`` elements."""
    lengths = vectors.value_lengths().to_numpy()
    truncated_lengths = np.minimum(lengths, dim)
    matrix = np.zeros((len(vectors), dim), np.int64)
    flat_indices = spans(bounds_from_counts(lengths)[:-1], truncated_lengths)
    matrix[np.arange(dim) < truncated_lengths[:, None]] = vectors.flatten().to_numpy()[
        flat_indices
    ]
    return matrix


def fit_directions(sample: pa.ListArray, max_directions: int) -> np.ndarray:
    """Fit between 1 and ``max_directions`` unit vectors by k-means on the normalised sample."""
    dim = int(np.median(sample.value_lengths())) if len(sample) else 0
    unit_vectors = _normalize_rows(padded(sample, dim).astype(float))
    if len(unit_vectors):
        init = Runs.single(
            unit_vectors[unique_row_indices(unit_vectors)[:max_directions]]
        )
        unit_vectors = _normalize_rows(
            fit_block(
                Block.ungrouped(unit_vectors), init, StoppingCriteria(0, 10)
            ).runs.centres
        )
    return unit_vectors if len(unit_vectors) else np.ones((1, 1))


def measure(
    vectors: pa.ListArray, directions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's untruncated norm and its angle to each direction.

    A zero vector is treated as orthogonal to every direction.
    """
    row_indices = group_indices(bounds_from_counts(vectors.value_lengths().to_numpy()))
    squares = vectors.flatten().to_numpy().astype(float) ** 2
    norms = np.sqrt(np.bincount(row_indices, squares, len(vectors)))
    cosines = (
        padded(vectors, directions.shape[1])
        @ directions.T
        / np.maximum(norms, 1)[:, None]
    )
    return norms, np.arccos(np.clip(cosines, -1, 1)).astype(np.float32)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1)
    return matrix[norms > 1e-9] / norms[norms > 1e-9, None]
