"""Pairwise co-sampling and co-clustering counts for one batch of cluster labels."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from steadyk.functions.batches import (
    bounds_from_keys,
    group_bounds,
    group_indices,
    spans,
)

# In a diagonal tile, all points pair with each other. In other tiles, row-side points pair with
# column-side points.
DIAGONAL, ROW_SIDE, COLUMN_SIDE = 0, 1, 2

# Cells processed per chunk; small enough to fit in the CPU cache.
_CHUNK_SIZE = 1 << 16

# Thresholds for counting a tile by dense matrix multiplication: the minimum number of
# co-occurrences and the maximum matrix size.
_DENSE_MIN_COOCCURRENCES = 10_000
_DENSE_MAX_ENTRIES = 1 << 25


class ConsensusCells(NamedTuple):
    """Entries of a consensus matrix; ``i`` and ``j`` are indices into ``TileBatch.points``."""

    i: np.ndarray
    j: np.ndarray
    together: np.ndarray
    cosampled: np.ndarray


class TileBatch:
    """A batch of labels for complete tiles, sorted by tile, ``side``, ``point_id`` and ``run``.

    Attributes:
        points: one row per tile and point, holding the label from the point's first run there.
        tile_of: the tile index of each point.
        tile_starts: the start offset of each tile in ``points``.
    """

    def __init__(
        self, labels: pa.RecordBatch, tile_keys: Sequence[str], min_cosampled: int
    ):
        labels = labels.take(group_bounds(labels, [*tile_keys, "point_id", "run"])[:-1])
        n_labels = len(labels)
        self._min_cosampled = min_cosampled
        self._tile_bounds = group_bounds(labels, tile_keys)
        self._side = labels["side"].to_numpy()
        self._cluster = labels["cluster_no"].to_numpy()
        self._counted = labels["counted"].to_numpy(zero_copy_only=False)
        tile = group_indices(self._tile_bounds)
        run = labels["run"].to_numpy()

        self._point_bounds = bounds_from_keys(
            n_labels, [tile, labels["point_id"].to_numpy()]
        )
        self._point = group_indices(self._point_bounds)
        self.points = labels.take(self._point_bounds[:-1])
        self.tile_of = tile[self._point_bounds[:-1]]
        self.tile_starts = self._point[self._tile_bounds[:-1]]

        # Once sorted by run, the labels that a given label pairs with form a suffix of its run.
        self._by_run = np.lexsort((run, tile))
        sorted_position = np.argsort(self._by_run)
        run_bounds = bounds_from_keys(n_labels, [tile, run[self._by_run]])
        self._run = group_indices(run_bounds)[sorted_position]
        self._run_end = run_bounds[self._run + 1]
        n_columns = np.bincount(
            self._run[self._side == COLUMN_SIDE], minlength=len(run_bounds)
        )
        n_following = self._run_end - sorted_position - 1
        self._n_partners = np.choose(self._side, [n_following, n_columns[self._run], 0])

    def cells(self) -> Iterator[ConsensusCells]:
        """Yield each pair that shares at least ``min_cosampled`` runs once, in bounded chunks.

        A point with ``weight`` above 1 represents that many points, so it also pairs with itself.
        """
        for chunk in self._all_cells():
            selected = np.flatnonzero(chunk.cosampled >= self._min_cosampled)
            if len(selected) < len(chunk.i):
                chunk = ConsensusCells(*(column[selected] for column in chunk))
            if len(selected):
                yield chunk

    def _all_cells(self) -> Iterator[ConsensusCells]:
        self_paired = (self.points["weight"].to_numpy() > 1) & (
            self.points["side"].to_numpy() == DIAGONAL
        )
        n_runs = np.diff(self._point_bounds)[self_paired]
        yield ConsensusCells(
            np.flatnonzero(self_paired), np.flatnonzero(self_paired), n_runs, n_runs
        )

        n_partners = self._n_partners.copy()
        for tile in self._dense_tiles():
            labels = slice(*self._tile_bounds[tile : tile + 2])
            n_partners[labels] = 0
            yield from self._multiply(labels)
        yield from self._enumerate(n_partners)

    def _dense_tiles(self) -> np.ndarray:
        """Return the tiles where a matrix product is faster than enumerating co-occurrences."""
        first = self._tile_bounds[:-1]
        last = self._tile_bounds[1:] - 1
        n_points = self._point[last] - self._point[first] + 1.0
        n_runs, n_clusters = (
            1.0
            + np.maximum.reduceat(values, first)
            - np.minimum.reduceat(values, first)
            for values in (self._run, self._cluster)
        )
        n_cooccurrences = np.add.reduceat(self._n_partners, first)
        is_dense = n_cooccurrences >= np.maximum(
            n_points**2 / 2, _DENSE_MIN_COOCCURRENCES
        )
        all_new = ~np.logical_or.reduceat(self._counted, first)
        return np.flatnonzero(
            is_dense & all_new & (n_points * n_runs * n_clusters <= _DENSE_MAX_ENTRIES)
        )

    def _multiply(self, labels: slice) -> Iterator[ConsensusCells]:
        offset = self._point[labels.start]
        point = self._point[labels] - offset
        run, cluster = (v[labels] - v[labels].min() for v in (self._run, self._cluster))
        in_cluster = np.zeros(
            (point[-1] + 1, run.max() + 1, cluster.max() + 1), dtype=np.float32
        )
        in_cluster[point, run, cluster] = 1
        in_run = in_cluster.sum(axis=2)
        in_cluster = in_cluster.reshape(len(in_cluster), -1)

        n_rows = point[self._side[labels] != COLUMN_SIDE][-1] + 1
        is_diagonal = self._side[labels.start] == DIAGONAL
        rows_per_chunk = max(1, _CHUNK_SIZE // len(in_run))
        for row_start in range(0, n_rows, rows_per_chunk):
            rows = slice(row_start, min(row_start + rows_per_chunk, n_rows))
            col_start = row_start if is_diagonal else n_rows
            cosampled = in_run[rows] @ in_run[col_start:].T
            coclustered = in_cluster[rows] @ in_cluster[col_start:].T
            pair_mask = np.triu(cosampled > 0, 1) if is_diagonal else cosampled > 0
            i, j = np.nonzero(pair_mask)
            counts = (
                matrix[pair_mask].astype(np.int64)
                for matrix in (coclustered, cosampled)
            )
            yield ConsensusCells(
                i + (offset + row_start), j + (offset + col_start), *counts
            )

    def _enumerate(self, n_partners: np.ndarray) -> Iterator[ConsensusCells]:
        points_by_run = self._point[self._by_run]
        clusters_by_run = self._cluster[self._by_run]
        chunk_ids = (np.cumsum(n_partners) - n_partners)[
            self._point_bounds[:-1]
        ] // _CHUNK_SIZE
        chunk_bounds = self._point_bounds[bounds_from_keys(len(chunk_ids), [chunk_ids])]
        for labels in map(slice, chunk_bounds, chunk_bounds[1:]):
            counts = n_partners[labels]
            partners = spans(self._run_end[labels] - counts, counts)
            same_cluster = (
                self._cluster[labels].repeat(counts) == clusters_by_run[partners]
            )
            # Pack each co-occurrence into one integer: 31 bits per point, then a same-cluster bit.
            packed = (
                (self._point[labels] << 32).repeat(counts)
                | points_by_run[partners] << 1
                | same_cluster
            )
            if self._counted[labels].any():
                already_counted = (
                    self._counted[labels].repeat(counts)
                    & self._counted[self._by_run[partners]]
                )
                packed = packed[~already_counted]
            packed.sort()
            bounds = bounds_from_keys(len(packed), [packed >> 1])
            pairs = packed[bounds[:-1]]
            coclustered = np.add.reduceat(packed & 1, bounds[:-1])
            yield ConsensusCells(
                pairs >> 32, (pairs & 0xFFFFFFFF) >> 1, coclustered, np.diff(bounds)
            )
