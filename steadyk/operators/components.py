"""Clustering by connected components of the thresholded consensus matrix."""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyk import limits
from steadyk.functions.batches import bounds_from_keys, group_bounds, group_indices
from steadyk.functions.pair_counts import TileBatch
from steadyk.operators.consensus import MIN_COSAMPLED
from steadyk.operators.pairs import (
    LargeGroups,
    ReducerOutput,
    PairReducer,
    split_by_workload,
)
from steadyk.operators.partitioning import (
    skew_aware_join,
    map_groups,
    build_schema,
    split_by_size,
)
from steadyk.sources.workspace import checkpoint


def consensus_components(
    labels: DataFrame,
    keys: Sequence[str],
    min_consensus: Fraction = Fraction(4, 5),
    min_cosampled: int = MIN_COSAMPLED,
) -> DataFrame:
    """Return each labelled point with the lowest id and the size of its connected component.

    Components are first computed within each tile, which is sufficient for small groups. Large
    groups keep one edge per point and tile, and those edges are then merged across tiles.
    """

    def find_tile_components(tiles: TileBatch) -> ReducerOutput:
        ids = tiles.points["point_id"].to_numpy()
        root = np.arange(len(ids))
        for i, j, together, cosampled in tiles.cells():
            is_edge = (
                together * min_consensus.denominator
                >= cosampled * min_consensus.numerator
            )
            root = union_edges(root, i[is_edge], j[is_edge])
        yield root, [ids, ids[root], np.bincount(root)[root]]

    fields = "point_id bigint, component_id bigint, component_size bigint"
    reducer = PairReducer(find_tile_components, fields, min_cosampled)
    small, large = split_by_workload(labels, keys)
    small_components = reducer.on_small(small, keys)
    if large is None:
        return small_components

    groups = LargeGroups(large, keys, merge_twins=True)
    edges = reducer.on_large(groups).filter("point_id != component_id")
    edges = checkpoint(edges.selectExpr(*keys, "point_id AS a", "component_id AS b"))
    roots = connected_components(edges, keys)
    # Identically labelled points have consensus 1, so they are connected iff they share enough runs.
    members = groups.twins().selectExpr(
        *keys, "point_id", f"IF(n_runs >= {min_cosampled}, stand_in, point_id) AS node"
    )
    members = skew_aware_join(members, roots, [*keys, "node"], "left")
    members = checkpoint(
        members.selectExpr(*keys, "point_id", "coalesce(root, node) AS root")
    )
    components = members.groupBy(*keys, "root").agg(
        F.min("point_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return small_components.unionByName(
        skew_aware_join(members, components, [*keys, "root"]).drop("root")
    )


def _index_nodes(
    edges: pa.RecordBatch, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Index the endpoints ``a`` and ``b`` by group, then id. Edges must be sorted by ``keys``.

    Returns the node ids, each node's position in the concatenation of columns ``a`` and ``b``,
    and both columns encoded as node indices.
    """
    group_idx = np.tile(group_indices(group_bounds(edges, keys)), 2)
    ids = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    order = np.lexsort((ids, group_idx))
    bounds = bounds_from_keys(len(ids), [group_idx[order], ids[order]])
    node_idx = np.empty(len(ids), dtype=np.int64)
    node_idx[order] = group_indices(bounds)
    positions = order[bounds[:-1]]
    return ids[positions], positions, *np.split(node_idx, 2)


def _relabel_edges(
    edges: DataFrame, nodes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace the endpoints ``a`` and ``b`` with their nodes' ``target``, ordered so ``a < b``.

    Edges that become self-loops are dropped.
    """
    for endpoint in "ab":
        targets = nodes.selectExpr(
            *keys, f"node AS {endpoint}", f"target AS _{endpoint}"
        )
        edges = skew_aware_join(edges, targets, [*keys, endpoint])
    return edges.filter("_a != _b").selectExpr(
        "* EXCEPT (a, b, _a, _b)", "least(_a, _b) AS a", "greatest(_a, _b) AS b"
    )


def connected_components(
    edges: DataFrame, keys: Sequence[str], depth: int = 0
) -> DataFrame:
    """Map each ``node`` in the edge list to the ``root`` of its connected component.

    Groups with too many edges for one task are contracted recursively: every node is merged into
    the neighbour with the lowest random priority, which shortens even a long path by a constant
    factor (Lacki, Mirrokni and Wlodarczyk, 2018).
    """

    def find_roots(batch: pa.RecordBatch) -> Iterator[list]:
        ids, positions, a, b = _index_nodes(batch, keys)
        groups = batch.select(keys).take(positions % len(batch))
        yield [*groups.columns, ids, ids[union_edges(np.arange(len(ids)), a, b)]]

    small, large = split_by_size(edges, keys, limits.TASK_ROWS.of(edges))
    roots = map_groups(
        small,
        keys,
        [],
        find_roots,
        build_schema(edges, keys, "node bigint, root bigint"),
    )
    if large is None:
        return roots

    targets = checkpoint(
        large.selectExpr(
            *keys,
            "explode(array(a, b)) AS node",
            f"IF(xxhash64({depth}, a) < xxhash64({depth}, b), a, b) AS target",
        )
        .groupBy(*keys, "node")
        .agg(F.expr(f"min_by(target, xxhash64({depth}, target)) AS target"))
    )
    target_roots = connected_components(
        checkpoint(_relabel_edges(large, targets, keys).distinct()), keys, depth + 1
    )
    resolved = skew_aware_join(
        targets,
        target_roots.withColumnRenamed("node", "target"),
        [*keys, "target"],
        "left",
    )
    return roots.unionByName(
        resolved.selectExpr(*keys, "node", "coalesce(root, target) AS root")
    )


def union_edges(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest where each node points directly at its component's minimum."""
    while True:
        roots_differ = root[a] != root[b]
        if not roots_differ.any():
            return root
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
