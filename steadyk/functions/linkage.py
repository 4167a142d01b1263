"""Average-linkage clustering on label counts, within one block of clusters.

The co-clustering count of two clusters is ``sum(n_a * n_b)`` over all runs and labels; their
co-sampling count is the same sum over per-run totals. Each cluster is therefore stored as its point
count per run and label, so memory scales with the number of labels rather than pairs.
"""

from typing import NamedTuple

import numpy as np

from steadyk.functions.batches import bounds_from_keys, group_indices, spans


class ClusterMatch(NamedTuple):
    """A merge candidate, ordered by co-clustering rate (``share``), then id. Higher is better."""

    share: float
    id: int


class Forest(NamedTuple):
    """Merge trees: each cluster's parent, similarity and size at merge, root and offset in it."""

    parent: np.ndarray
    share: np.ndarray
    size: np.ndarray
    root: np.ndarray
    offset: np.ndarray


class LabelCounts:
    """Sparse counts with one entry per cluster, run and label; clusters are indexed by sorted id.

    Each run's entries are contiguous, so a cluster is compared only with co-sampled clusters.
    A merged cluster reuses the *slot* of the child with more entries and takes the lower index.
    """

    def __init__(
        self, node: np.ndarray, run: np.ndarray, label: np.ndarray, counts: np.ndarray
    ):
        order = np.lexsort((label, run))
        self.ids, self._slot = np.unique(node[order], return_inverse=True)
        self._count = counts[order].astype(np.float64)
        run_bounds = bounds_from_keys(len(order), [run[order]])
        cell_bounds = bounds_from_keys(len(order), [run[order], label[order]])
        self._cell = group_indices(cell_bounds)
        self._run_of_cell = group_indices(run_bounds)[cell_bounds[:-1]]
        self._run_start = run_bounds[:-1]
        self._run_length = np.diff(run_bounds)
        self._number = np.arange(len(self.ids))
        self._entries: list[dict[int, int]] = [{} for _ in self.ids]
        for entry, (slot, cell) in enumerate(
            zip(self._slot.tolist(), self._cell.tolist())
        ):
            self._entries[slot][cell] = entry

    def best(
        self, slot: int, mask: np.ndarray | None = None
    ) -> tuple[ClusterMatch, int]:
        """Return a cluster's best match and that match's slot; share is 0 if never co-clustered."""
        entries = np.fromiter(self._entries[slot].values(), np.int64)
        cells = self._cell[entries]
        counts = self._count[entries]
        cell_counts = np.bincount(cells, counts, len(self._run_of_cell))
        run_counts = np.bincount(self._run_of_cell[cells], counts)
        runs = run_counts.nonzero()[0]
        lengths = self._run_length[runs]
        run_entries = spans(self._run_start[runs], lengths)

        slots = self._slot[run_entries]
        counts = self._count[run_entries]
        min_slot = slots.min()
        slots -= min_slot
        coclustered = np.bincount(slots, counts * cell_counts[self._cell[run_entries]])
        cosampled = np.bincount(slots, counts * run_counts[runs].repeat(lengths))
        shares = coclustered / np.maximum(cosampled, 1)
        shares[slot - min_slot] = 0
        if mask is not None:
            shares *= mask[min_slot : min_slot + len(shares)]
        tied_slots = min_slot + (shares == (max_share := shares.max())).nonzero()[0]
        neighbour = tied_slots[self._number[tied_slots].argmax()]
        return ClusterMatch(max_share, self.ids[self._number[neighbour]]), neighbour

    def agglomerate(
        self, sizes: np.ndarray, external_best: list[ClusterMatch]
    ) -> Forest:
        """Merge mutual best matches using nearest-neighbour chains until none remain.

        ``external_best`` holds each cluster's best match outside the block. A cluster is deferred
        if that match is better than any local one. Merging never improves a match, so the better
        external match of two children is an upper bound for the merged cluster.
        """
        n = len(self.ids)
        size = sizes.copy()
        external_best = list(external_best)
        parent = np.arange(n)
        share = np.zeros(n)
        offset = np.zeros(n, np.int64)
        deferred = [False] * n
        chain = []
        pending = list(range(n))
        while chain or pending:
            slot = chain.pop() if chain else pending.pop()
            if deferred[slot] or not self._entries[slot]:
                continue
            match, neighbour = self.best(slot)
            if not match.share or match < external_best[slot] or deferred[neighbour]:
                deferred[slot] = True
            elif not chain or chain[-1] != neighbour:
                chain += [slot, neighbour]
            else:
                first, second = sorted(self._number[[slot, chain.pop()]])
                parent[second], share[second], offset[second] = (
                    first,
                    match.share,
                    size[first],
                )
                size[first] += size[second]
                merged = self._pool(slot, neighbour)
                self._number[merged], external_best[merged] = first, max(
                    external_best[slot], external_best[neighbour]
                )
                pending.append(merged)

        root = parent
        while (root != root[root]).any():
            offset, root = offset + offset[root], root[root]
        return Forest(parent, share, size, root, offset)

    def _pool(self, *slots: int) -> int:
        """Merge the counts of two clusters into the one with more entries and return its slot."""
        source, target = sorted(slots, key=lambda slot: len(self._entries[slot]))
        while self._entries[source]:
            cell, entry = self._entries[source].popitem()
            self._slot[entry] = target
            if (existing := self._entries[target].setdefault(cell, entry)) != entry:
                self._count[existing] += self._count[entry]
                self._remove(entry, self._run_of_cell[cell])
        return target

    def _remove(self, entry: int, run: int) -> None:
        """Remove an entry by overwriting it with the last entry of its run."""
        self._run_length[run] -= 1
        last = self._run_start[run] + self._run_length[run]
        if last != entry:
            for column in (self._slot, self._cell, self._count):
                column[entry] = column[last]
            self._entries[self._slot[entry]][self._cell[entry]] = entry
