"""Density-based clustering into connected regions of any shape (DBSCAN; Ester et al., 1996).

DBSCAN needs no K and labels outliers as noise, so it can cross-check a K chosen by consensus.

Most close pairs lie deep inside a cluster and do not affect the result. Each cell is therefore
first searched on its own, which identifies most core points and merges them into local components
(``patch``). One distance join then counts the neighbours of the remaining points and merges most
local components into larger ones (``group``). A second join compares only points that are not yet
in the same group. The result is identical to an all-pairs comparison.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyk.functions.batches import table_to_batch, to_matrix
from steadyk.functions.cells import Pairs, close_pairs
from steadyk.functions.geometry import squared_distances
from steadyk.functions.lloyd import Block
from steadyk.operators.components import connected_components, union_edges
from steadyk.operators.distance_join import DistanceJoin, distinct_vectors, read_groups
from steadyk.operators.neighbours import nearest_findings, search_tile, squared_reach
from steadyk.operators.partitioning import broadcast_join_if_small, skew_aware_join
from steadyk.operators.passes import PointBlocks
from steadyk.sources.workspace import write_temp_table

# Neighbours stored per vector to build local components, and the 1-in-N rate at which core points
# are sampled to merge them. Both affect only performance: the final join finds any missed edges.
_REMEMBERED, _CORES_PER_SCOUT = 8, 64

_MAX_ROUNDS = 16


def estimate_core_radius(
    points: DataFrame,
    dim: int,
    min_neighbours: int,
    core_fraction: float = 0.75,
    n_probes: int = 256,
) -> float:
    """Estimate the smallest radius at which ``core_fraction`` of the points are core points.

    A fixed radius would label a small table as all noise and merge a large one into one cluster.
    This radius shrinks as the table grows, which also keeps the number of close pairs linear in
    the number of points. It is exact for the ``n_probes`` points whose ids have the lowest MD5,
    which are compared with all points in one scan. A probe with too few neighbours uses its
    farthest one. Returns 0 for empty input.
    """
    if min_neighbours < 0 or n_probes < 1 or not 0 < core_fraction <= 1:
        raise ValueError(
            "needs at least 0 neighbours, a probe, and a share above 0 and up to 1"
        )
    sample = (
        points.orderBy(F.expr("md5(string(point_id))"))
        .limit(n_probes)
        .select("features")
    )
    probes = to_matrix(table_to_batch(sample.toArrow())["features"], dim)

    def keep_nearest(dist2: np.ndarray) -> np.ndarray:
        """Keep the ``min_neighbours + 1`` smallest distances, since each probe matches itself."""
        kth = min(min_neighbours, dist2.shape[-1] - 1)
        return np.partition(dist2, kth)[..., : kth + 1].copy()

    def search_block(block: Block) -> np.ndarray:
        # Use column-major order because NumPy is faster along the longer axis.
        column_major = np.asfortranarray(block.points)
        return np.array(
            [keep_nearest(squared_distances(column_major, probe)) for probe in probes]
        )

    blocks = PointBlocks(points.select("features"), dim)
    dist2 = blocks.reduce(
        search_block, lambda *partials: keep_nearest(np.hstack(partials))
    )
    if dist2 is None:
        return 0.0
    core_dist2 = dist2.max(axis=1, where=np.isfinite(dist2), initial=0)
    return math.sqrt(np.quantile(core_dist2, core_fraction, method="inverted_cdf"))


def density_clusters(
    points: DataFrame, dim: int, radius: float, min_neighbours: int
) -> DataFrame:
    """Run DBSCAN and return each ``point_id`` with ``role``, ``cluster_id`` and ``cluster_size``.

    A ``core`` point has at least ``min_neighbours`` other points within ``radius``, including
    duplicates of its vector. Core points connected through such neighbours form a cluster,
    identified by its lowest core point id. Any other point within ``radius`` of a core point is a
    ``border`` point in the nearest one's cluster. Ties go to the lowest id, so the result does not
    depend on row order. All remaining points are ``noise``, with a null cluster id and size.
    """
    if min_neighbours < 0:
        raise ValueError(
            f"the number of neighbours must be at least 0: {min_neighbours}"
        )
    radius2 = squared_reach(radius)
    vectors, members = distinct_vectors(points)
    local_components = DistanceJoin(
        vectors.selectExpr("*", "0L AS group"), dim, 0.0
    ).map_tiles(
        lambda _, candidates: _find_local_components(
            candidates, dim, radius2, min_neighbours
        ),
        "features array<double>, first_id bigint, n_copies bigint, patch bigint",
    )
    classified = _group_core_points(
        write_temp_table(local_components, "patches"), dim, radius2, min_neighbours
    )

    edges = DistanceJoin(classified, dim, radius2).map_tiles(
        lambda queries, candidates: _find_tile_edges(queries, candidates, dim, radius2),
        "first_id bigint, n bigint, id bigint, dist2 double",
    )
    edges = write_temp_table(edges, "links")
    cores = classified.filter("group IS NOT NULL").select("first_id", "group")
    cores = _merge_connected_groups(cores, edges.filter("n IS NULL"))
    cluster_ids = cores.groupBy("group").agg(F.min("first_id").alias("cluster_id"))
    cores = broadcast_join_if_small(cores, cluster_ids, ["group"]).drop("group")
    borders = nearest_findings(edges.filter("n IS NOT NULL")).select(
        "first_id", "nearest.id"
    )
    borders = skew_aware_join(
        borders, cores.withColumnRenamed("first_id", "id"), ["id"]
    ).drop("id")
    assigned = cores.withColumn("role", F.lit("core"))
    assigned = assigned.unionByName(borders.withColumn("role", F.lit("border")))

    labels = write_temp_table(
        skew_aware_join(members, assigned, ["first_id"], "left"), "density-labels"
    )
    sizes = labels.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return broadcast_join_if_small(labels, sizes, ["cluster_id"], "left").selectExpr(
        "point_id", "coalesce(role, 'noise') AS role", "cluster_id", "cluster_size"
    )


def _group_core_points(
    local_components: DataFrame, dim: int, radius2: float, min_neighbours: int
) -> DataFrame:
    """Return core points with their connected ``group``, and border candidates with a null one."""
    is_unsampled_core = (
        f"patch IS NOT NULL AND pmod(xxhash64(first_id), {_CORES_PER_SCOUT}) > 0"
    )
    join = DistanceJoin(
        local_components.selectExpr("*", f"IF({is_unsampled_core}, 0L, NULL) AS group"),
        dim,
        radius2,
    )
    results = join.map_tiles(
        lambda queries, candidates: _count_tile_neighbours(
            queries, candidates, dim, radius2
        ),
        "first_id bigint, n bigint, id bigint",
    )
    results = write_temp_table(results, "counts")
    counts = results.filter("n IS NOT NULL").groupBy("first_id")
    counts = counts.agg(F.sum("n").alias("n"), F.min("id").alias("id"))

    vector_cols = ["features", "first_id", "n_copies"]
    known_cores = local_components.filter("patch IS NOT NULL").selectExpr(
        *vector_cols, "patch AS group"
    )
    remaining = (
        local_components.filter("patch IS NULL")
        .join(counts, "first_id")
        .filter(f"n > least(n_copies, {min_neighbours})")
        .selectExpr(
            *vector_cols, f"IF(n > {min_neighbours}, nvl(id, first_id), NULL) AS group"
        )
    )
    return write_temp_table(
        _merge_connected_groups(
            known_cores.union(remaining), results.filter("n IS NULL")
        ),
        "cores",
    )


def _merge_connected_groups(vectors: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign one ``group`` id to all groups connected by edges from ``first_id`` to ``id``."""
    graph = edges.selectExpr("0 AS graph", "first_id AS a", "id AS b")
    roots = connected_components(graph, ["graph"]).selectExpr("node AS group", "root")
    with_roots = broadcast_join_if_small(vectors, roots, ["group"], "left")
    return with_roots.withColumn("group", F.nvl("root", "group")).select(
        vectors.columns
    )


def _find_local_components(
    batch: pa.RecordBatch, dim: int, radius2: float, min_neighbours: int
) -> list:
    """Add a local component id to vectors that are core points within this batch alone, else null."""
    nodes = np.arange(len(batch))
    n_copies = batch["n_copies"].to_numpy()
    counts = np.zeros_like(nodes)
    neighbours = nodes.repeat(_REMEMBERED)
    for dst, src, _ in _pairs(batch, batch, dim, radius2):
        np.add.at(counts, src, n_copies[dst])
        neighbours[src * _REMEMBERED + dst % _REMEMBERED] = dst
    is_core = counts > min_neighbours
    src = nodes.repeat(_REMEMBERED)
    is_core_edge = is_core[src] & is_core[neighbours]
    component_ids = batch["first_id"].to_numpy()[
        union_edges(nodes, src[is_core_edge], neighbours[is_core_edge])
    ]
    return [
        batch["features"],
        batch["first_id"],
        n_copies,
        pa.array(component_ids, mask=~is_core),
    ]


def _count_tile_neighbours(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, dim: int, radius2: float
) -> list:
    """Count the points within the radius of each query that has no local component yet.

    Counts include the query itself and come with the component id of any one core neighbour. Edges
    between the local components of the other queries and of the candidates are appended.
    """
    unassigned = queries.filter(queries["patch"].is_null())
    (component_ids, is_core), n_copies = (
        read_groups(candidates, "patch"),
        candidates["n_copies"].to_numpy(),
    )
    counts = np.zeros(len(unassigned), np.int64)
    core_idx = np.full(len(unassigned), -1)
    for query_idx, candidate_idx, _ in _pairs(unassigned, candidates, dim, radius2):
        np.add.at(counts, query_idx, n_copies[candidate_idx])
        core_idx[query_idx[is_core[candidate_idx]]] = candidate_idx[
            is_core[candidate_idx]
        ]
    matched = np.flatnonzero(counts)
    neighbour_components = pa.array(
        component_ids[core_idx[matched]], mask=core_idx[matched] < 0
    )
    results = {
        "first_id": unassigned["first_id"].take(matched),
        "n": counts[matched],
        "id": neighbour_components,
    }
    return _concat_results_and_edges(
        results, _build_spanning_forest(queries, candidates, "patch", dim, radius2)
    )


def _find_tile_edges(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, dim: int, radius2: float
) -> list:
    """Return each non-core query's nearest core candidates, followed by edges between groups."""
    non_cores = queries.filter(queries["group"].is_null())
    cores = candidates.drop_null()
    results = dict(
        zip(
            ["first_id", "n", "id", "dist2"],
            search_tile(non_cores, cores, dim, radius2),
        )
    )
    return _concat_results_and_edges(
        results, _build_spanning_forest(queries, cores, "group", dim, radius2)
    )


def _build_spanning_forest(
    queries: pa.RecordBatch,
    candidates: pa.RecordBatch,
    component_col: str,
    dim: int,
    radius2: float,
) -> dict:
    """Build a spanning forest over the components in ``component_col`` that are adjacent in a tile."""
    queries, candidates = (
        side.filter(side[component_col].is_valid()) for side in (queries, candidates)
    )
    component_ids, nodes = np.unique(
        np.append(queries[component_col], candidates[component_col]),
        return_inverse=True,
    )
    root, (query_nodes, candidate_nodes) = np.arange(len(component_ids)), np.split(
        nodes, [len(queries)]
    )
    # A component with many queries gets a separate round, which skips its own candidates.
    rounds = np.where(
        np.bincount(query_nodes)[query_nodes] > len(queries) // _MAX_ROUNDS,
        query_nodes,
        -1,
    )
    for round_id in np.unique(rounds):
        query_rows = np.flatnonzero(rounds == round_id)
        candidate_rows = np.flatnonzero(candidate_nodes != round_id)
        for i, j, _ in _pairs(
            queries.take(query_rows), candidates.take(candidate_rows), dim, radius2
        ):
            root = union_edges(
                root, query_nodes[query_rows[i]], candidate_nodes[candidate_rows[j]]
            )
    non_roots = np.flatnonzero(root != np.arange(len(component_ids)))
    return {"first_id": component_ids[non_roots], "id": component_ids[root[non_roots]]}


def _pairs(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, dim: int, radius2: float
) -> Pairs:
    return close_pairs(
        *(to_matrix(side["features"], dim) for side in (queries, candidates)), radius2
    )


def _concat_results_and_edges(results: dict, edges: dict) -> list:
    """Concatenate result rows and edge rows into one set of columns; edges have a null ``n``."""
    combined = pa.concat_tables(
        [pa.table(results), pa.table(edges)], promote_options="default"
    )
    return table_to_batch(combined).columns
