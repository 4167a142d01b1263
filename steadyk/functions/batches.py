"""Helpers for converting between Arrow batches and NumPy arrays inside a task.

Groups of consecutive rows are described by an array of offsets called *bounds*: group ``g`` covers
rows ``bounds[g]:bounds[g + 1]``.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """View a column of valid vectors as a matrix with one row per vector."""
    return (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(vectors), dim)
    )


def to_lists(values: pa.Array | np.ndarray, width: int) -> pa.ListArray:
    """Split a flat column into lists of length ``width``."""
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, width, dtype=np.int32), values
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a column of vectors."""
    return to_lists(matrix.ravel(), matrix.shape[1])


def table_to_batch(table: pa.Table) -> pa.RecordBatch:
    """Combine a possibly empty table into a single record batch."""
    return pa.record_batch(
        [column.combine_chunks() for column in table], schema=table.schema
    )


def bounds_from_counts(counts: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive groups with the given sizes."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def bounds_from_keys(n_rows: int, keys: Iterable[np.ndarray]) -> np.ndarray:
    """Return the bounds of groups of consecutive rows with equal keys."""
    is_boundary = np.zeros(n_rows + 1, dtype=bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the group bounds of a batch sorted by the non-null columns ``keys``."""
    return bounds_from_keys(
        len(batch), (batch[key].to_numpy(zero_copy_only=False) for key in keys)
    )


def group_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each row."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def spans(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` with the given lengths."""
    bounds = bounds_from_counts(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct keys in ascending order, followed by each column's sum per key."""
    if len(keys) and np.ptp(keys) < 4 * len(keys):
        min_key = keys.min()
        is_present = np.bincount(keys - min_key) > 0
        unique_keys = np.flatnonzero(is_present) + min_key
        inverse = (np.cumsum(is_present) - 1)[keys - min_key]
    else:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
    totals = [np.zeros(len(unique_keys), dtype=column.dtype) for column in values]
    for total, column in zip(totals, values):
        np.add.at(total, inverse, column)
    return unique_keys, *totals


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches to at least ``min_rows`` rows; the last may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group is split across batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if buffer and any(batch[key][-1] != buffer[-1][key][-1] for key in keys):
            last_group_start = group_bounds(batch, keys)[-2]
            yield pa.concat_batches([*buffer, batch.slice(0, last_group_start)])
            buffer, batch = [], batch.slice(last_group_start)
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)
