"""Summarise a table in one scan as a BIRCH-style clustering feature tree (Zhang et al., 1996).

Each node stores the count, mean and scatter (sum of squared distances from the mean) of its points.
These statistics can be merged exactly. A tree is built by splitting its highest-scatter leaves, and
two trees are merged by building a new one from the leaves of both. Each task therefore keeps one
tree of bounded size, the per-task trees are merged, and a stored tree can be updated incrementally
without rereading the old points. Leaf boundaries depend on the input order, but the totals and the
validity of the cost bounds do not.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from steadyk.functions.batches import table_to_batch, to_matrix, to_vectors
from steadyk.functions.geometry import (
    NearestCentreSearch,
    unique_row_indices,
    squared_distances,
)
from steadyk.functions.weighted import fit_weighted_kmeans
from steadyk.operators.passes import PointBlocks
from steadyk.operators.sampling import DEFAULT_SEED

# The (sizes, means, scatters) of disjoint groups of points.
ClusteringFeatures = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SummaryTree:
    """A clustering feature tree with parents stored before children. The root's parent is -1."""

    parents: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    scatters: np.ndarray

    @classmethod
    def of(cls, points: DataFrame, dim: int, max_leaves: int = 1024) -> "SummaryTree":
        """Build a tree that summarises all points. An empty table produces a tree with no nodes."""
        if max_leaves < 1:
            raise ValueError(f"a tree needs at least one leaf: {max_leaves}")

        def compress(*summaries: ClusteringFeatures) -> ClusteringFeatures:
            return _build_summary_tree(summaries, max_leaves).leaves()

        blocks = PointBlocks(points.select("features"), dim)
        leaves = blocks.reduce(
            lambda block: compress(_singleton_features(block.points)), compress
        )
        return _build_summary_tree(
            [leaves or _singleton_features(np.empty((0, dim)))], max_leaves
        )

    @classmethod
    def from_table(cls, nodes: DataFrame, dim: int) -> "SummaryTree":
        """Load a tree from the output of ``to_table``."""
        batch = table_to_batch(nodes.toArrow().sort_by("node_no"))
        parents = batch["parent_no"].fill_null(-1)
        means = to_matrix(batch["centroid"], dim)
        return cls(
            parents.to_numpy(), batch["size"].to_numpy(), means, batch["sse"].to_numpy()
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the tree to a DataFrame with one row per node.

        The columns are ``node_no``, ``parent_no``, ``is_leaf``, ``size``, ``centroid`` and ``sse``.
        """
        columns = {
            "node_no": np.arange(len(self.parents), dtype=np.int32),
            "parent_no": pa.array(self.parents, pa.int32(), mask=self.parents < 0),
            "is_leaf": self._is_leaf(),
            "size": self.sizes,
            "centroid": to_vectors(self.means),
            "sse": self.scatters,
        }
        return spark.createDataFrame(pa.table(columns))

    def leaves(self) -> ClusteringFeatures:
        """Return the clustering features of the leaves, which partition all the points."""
        is_leaf = self._is_leaf()
        return self.sizes[is_leaf], self.means[is_leaf], self.scatters[is_leaf]

    def merged(self, other: "SummaryTree", max_leaves: int = 1024) -> "SummaryTree":
        """Return a new tree that summarises the points of both trees."""
        return _build_summary_tree([self.leaves(), other.leaves()], max_leaves)

    def fit(self, ks: Sequence[int], seed: int = DEFAULT_SEED) -> Iterator[np.ndarray]:
        """Fit k-means centres for each K that does not exceed the number of distinct leaf means."""
        sizes, means, _ = self.leaves()
        max_k = len(unique_row_indices(means))
        return (
            fit_weighted_kmeans(means, sizes, k, seed) for k in ks if 0 < k <= max_k
        )

    def cost_bounds(self, centres: np.ndarray) -> tuple[float, float]:
        """Return lower and upper bounds on the points' k-means cost (SSE) for ``centres``.

        The upper bound is the exact cost of assigning each whole leaf to its nearest centre. The
        lower bound subtracts the maximum that reassigning points to other centres could save,
        given each leaf's scatter (Scarf, 1958).
        """
        sizes, means, scatters = self.leaves()
        nearest, dist2 = NearestCentreSearch(means).label(centres)
        leaf_costs = sizes * dist2 + scatters
        max_savings = np.zeros(len(sizes))
        for centre in centres:
            extra_cost = sizes * (squared_distances(means, centre) - dist2)
            max_deviation = 2 * np.sqrt(
                sizes * scatters * squared_distances(centres, centre)[nearest]
            )
            max_savings += (np.hypot(max_deviation, extra_cost) - extra_cost) / 2
        min_costs = np.maximum(np.sqrt(sizes * dist2) - np.sqrt(scatters), 0) ** 2
        return float(np.maximum(leaf_costs - max_savings, min_costs).sum()), float(
            leaf_costs.sum()
        )

    def _is_leaf(self) -> np.ndarray:
        return ~np.isin(np.arange(len(self.parents)), self.parents)


def _singleton_features(points: np.ndarray) -> ClusteringFeatures:
    return np.ones(len(points), np.int64), points, np.zeros(len(points))


def _build_summary_tree(
    summaries: Sequence[ClusteringFeatures], max_leaves: int
) -> SummaryTree:
    """Build a tree by repeatedly splitting the half of the leaves with the highest scatter.

    Each leaf is split at its mean along its highest-variance axis.
    """
    sizes, means, scatters = map(np.concatenate, zip(*summaries))
    max_nodes = max(2 * min(max_leaves, len(sizes)) - 1, 0)
    tree = SummaryTree(
        np.full(max_nodes, -1),
        *_singleton_features(np.zeros((max_nodes, means.shape[1]))),
    )
    node_ids, n_nodes = np.zeros(len(sizes), int), min(max_nodes, 1)
    while n_nodes:
        leaf_nodes, first_idx, leaf_idx = np.unique(
            node_ids, return_index=True, return_inverse=True
        )
        tree.sizes[leaf_nodes] = np.bincount(leaf_idx, sizes)
        # Use offsets from one member of the leaf so that the mean of identical vectors is exact.
        offsets = means - means[first_idx][leaf_idx]
        mean_offsets = (
            _sum_by_group(leaf_idx, sizes[:, None] * offsets)
            / tree.sizes[leaf_nodes, None]
        )
        offsets -= mean_offsets[leaf_idx]
        axis_scatters = _sum_by_group(leaf_idx, sizes[:, None] * offsets**2)
        tree.means[leaf_nodes] = means[first_idx] + mean_offsets
        tree.scatters[leaf_nodes] = np.bincount(leaf_idx, scatters) + axis_scatters.sum(
            axis=1
        )

        above_mean = (
            offsets[np.arange(len(sizes)), axis_scatters.argmax(axis=1)[leaf_idx]] > 0
        )
        splittable = np.flatnonzero(
            np.bincount(leaf_idx, above_mean) * np.bincount(leaf_idx, ~above_mean)
        )
        split_order = splittable[np.argsort(-axis_scatters[splittable].sum(axis=1))]
        to_split = split_order[
            : min((len(leaf_nodes) + 1) // 2, max_leaves - len(leaf_nodes))
        ]
        if not len(to_split):
            break
        first_child = np.zeros(len(leaf_nodes), int)
        first_child[to_split] = n_nodes + 2 * np.arange(len(to_split))
        tree.parents[n_nodes : n_nodes + 2 * len(to_split)] = leaf_nodes[
            to_split
        ].repeat(2)
        node_ids = np.where(
            first_child[leaf_idx] > 0, first_child[leaf_idx] + above_mean, node_ids
        )
        n_nodes += 2 * len(to_split)
    return SummaryTree(*(column[:n_nodes] for column in vars(tree).values()))


def _sum_by_group(group_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.column_stack([np.bincount(group_ids, column) for column in rows.T])
