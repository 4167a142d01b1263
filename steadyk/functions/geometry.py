"""Nearest-centre search for a single batch of points."""

import numpy as np
import pyarrow as pa

from steadyk.functions.batches import bounds_from_keys

# Point-to-centre scores computed per chunk; small enough to fit in the CPU cache.
_SCORES_PER_CHUNK = 1 << 17

# NumPy is faster along the longer axis: vectorize over points up to this K, and centres above it.
_SMALL_K_THRESHOLD = 100


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance between corresponding rows."""
    difference = left - right
    return np.einsum("ij,ij->i", difference, difference)


class NearestCentreSearch:
    """A batch of points, preprocessed for repeated searches against different sets of centres.

    Centres are ranked with one float32 matrix product. When several centres fall within its error
    bound, their true distances are compared, so the result is exact.
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        n, dim = points.shape
        self._origin = (
            np.sort(points[:9], axis=0)[min(n, 9) // 2] if n else np.zeros(dim)
        )
        self._error = np.float32((dim + 4) * np.finfo(np.float32).eps)
        self._columns = np.ones((dim + 1, n), dtype=np.float32)
        shifted = self._columns[:dim]
        with np.errstate(all="ignore"):
            np.subtract(points.T, self._origin[:, None], out=shifted, order="C")
            self._scale = 12 * np.einsum("ij,ij->j", shifted, shifted) + np.float32(
                1e-30
            )

    def nearest(
        self, centres: np.ndarray, skip: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the index of each point's nearest centre, breaking ties by lowest index.

        ``skip`` gives one centre index per point to exclude, and requires at least two centres.
        """
        chunk_size = max(16, _SCORES_PER_CHUNK // len(centres))
        labels = np.empty(len(self.points), dtype=np.int64)
        with np.errstate(all="ignore"):
            # A score is the squared distance minus the point's squared norm.
            sq_norms = squared_distances(centres, self._origin)
            coeffs = np.column_stack([2 * (self._origin - centres), sq_norms]).astype(
                np.float32
            )
            for start in range(0, len(labels), chunk_size):
                rows = slice(start, start + chunk_size)
                is_candidate = self._candidates(
                    rows, coeffs, None if skip is None else skip[rows]
                )
                labels[rows] = _resolve_nearest(
                    self.points[rows], centres, is_candidate
                )
        return labels

    def label(
        self, centres: np.ndarray, skip: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices from ``nearest`` and the squared distances to those centres."""
        labels = self.nearest(centres, skip)
        difference = centres.take(labels, axis=0)
        difference -= self.points
        return labels, np.einsum("ij,ij->i", difference, difference)

    def _candidates(
        self, rows: slice, coeffs: np.ndarray, skip: np.ndarray | None
    ) -> np.ndarray:
        """Return a (centre, point) mask of the centres that could be nearest to each point."""
        columns = self._columns[:, rows]
        scores = (
            coeffs @ columns
            if len(coeffs) <= _SMALL_K_THRESHOLD
            else (columns.T @ coeffs.T).T
        )
        if skip is not None:
            scores[skip, np.arange(len(skip))] = np.inf
        min_score = scores.min(axis=0)
        # Negate the comparison so that NaN from an overflow keeps every centre as a candidate.
        mask = ~(
            scores
            > min_score + self._error * (3 * np.abs(min_score) + self._scale[rows])
        )
        if skip is not None:
            mask[skip, np.arange(len(skip))] = False
        return mask


def _resolve_nearest(
    points: np.ndarray, centres: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return each point's nearest candidate in ``mask``, using exact distances if it has several."""
    flags = mask.view(np.uint8)
    count_dtype = np.min_scalar_type(len(centres))
    if len(centres) <= _SMALL_K_THRESHOLD:
        labels = (flags * np.arange(len(centres), dtype=count_dtype)[:, None]).max(
            axis=0
        )
    else:
        labels = mask.argmax(axis=0)
    if np.count_nonzero(mask) > len(points):
        ambiguous = np.flatnonzero(flags.sum(axis=0, dtype=count_dtype) > 1)
        point, centre = np.nonzero(mask[:, ambiguous].T)
        order = np.lexsort(
            (squared_distances(points[ambiguous[point]], centres[centre]), point)
        )
        labels[ambiguous] = centre[order[bounds_from_keys(len(point), [point])[:-1]]]
    return labels


def unique_row_indices(rows: np.ndarray) -> np.ndarray:
    """Return the first index of each numerically distinct row, in ascending order."""
    # Adding zero normalizes -0.0 to 0.0, so equal rows have identical bytes.
    packed = np.ascontiguousarray(rows + 0.0)
    as_bytes = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(packed.shape[1] * packed.itemsize),
        len(packed),
        [None, pa.py_buffer(packed)],
    )
    return np.unique(
        as_bytes.dictionary_encode().indices.to_numpy(), return_index=True
    )[1]
