"""Point-to-centre distances and nearest-centre assignment.

Points are DataFrames with valid vectors in ``features``. Distances are squared Euclidean and ties
go to the lowest ``cluster_no``. The execution strategy depends on the size of the centre table:

* a single small set is inlined into the query as literals, so execution stays in the JVM;
* centres within the broadcast limit are sent to every task, which labels whole Arrow batches;
* otherwise, points and centres are partitioned into tiles and co-located by a shuffle.

Only the last strategy shuffles the points.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steadyk import limits
from steadyk.functions.batches import table_to_batch, to_matrix
from steadyk.functions.geometry import NearestCentreSearch, squared_distances
from steadyk.functions.vectors import (
    squared_distance,
    squared_distance_sql,
    summed_squares_sql,
)
from steadyk.operators.centres import CentreArrays, Centres
from steadyk.operators.partitioning import skew_aware_join, map_batches, build_schema
from steadyk.sources.workspace import checkpoint

_TILE_KEYS = ["_point_part", "_centre_part"]


def assign_nearest(
    points: DataFrame,
    centres: Centres,
    keep_cols: Sequence[str],
    runner_up: bool = False,
) -> DataFrame:
    """Assign each point to its nearest centre in every centre set.

    Returns one row per point and set with ``keep_cols``, the set keys, ``cluster_no`` and ``dist2``.
    ``runner_up`` adds ``second_cluster_no`` and ``second_dist2``, null for single-centre sets.
    """
    arrays = centres.arrays
    id_cols = centres.names
    dim = centres.dim
    if arrays is None:
        return _assign_in_tiles(points, centres, keep_cols, runner_up)
    if _can_inline_centres(centres) and not runner_up:
        return _assign_inline(points, centres, keep_cols)
    return map_batches(
        _select_with_features(points, keep_cols),
        lambda batch: _label_batch(batch, keep_cols, arrays, id_cols, dim, runner_up),
        _label_schema(points, centres, keep_cols, runner_up),
    )


def assign_in_groups(
    points: DataFrame, centres: DataFrame, keys: Sequence[str], dim: int
) -> DataFrame:
    """Add ``cluster_no`` and ``dist2`` for the nearest centre with the same keys as the point.

    Use this when each group has its own centre set: every set is aggregated into a single row and
    joined to its points.
    """
    centre_sets = centres.groupBy(*keys).agg(
        F.collect_list(F.struct("cluster_no", "centroid")).alias("_set")
    )
    dist2 = squared_distance_sql("features", "centre.centroid", dim)
    candidates = f"transform(_set, centre -> struct({dist2} AS dist2, centre.cluster_no AS cluster_no))"
    return skew_aware_join(points, centre_sets, keys).selectExpr(
        "* EXCEPT (_set)", f"inline(array(array_min({candidates})))"
    )


def point_distances(
    points: DataFrame, centres: Centres, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per point and centre, with Euclidean ``dist`` and its square ``dist2``."""
    arrays = centres.arrays
    id_cols = centres.names
    dim = centres.dim
    if arrays is None:
        point_tiles, centre_tiles = _tiles(points, centres, keep_cols)
        dist2 = squared_distance("features", "centroid", dim).alias("dist2")
        distances = point_tiles.join(centre_tiles, _TILE_KEYS).select(
            *keep_cols, *id_cols, dist2
        )
    elif _can_inline_centres(centres):
        with_distances, structs = _add_inline_distances(points, centres, keep_cols)
        distances = with_distances.selectExpr(
            *keep_cols, f"inline(array({', '.join(structs.values())}))"
        )
    else:

        def compute_distances(batch: pa.RecordBatch) -> Iterator[list]:
            matrix = to_matrix(batch["features"], dim)
            passthrough = batch.select(keep_cols).columns
            for centre_idx, centre in enumerate(arrays.vectors):
                centre_ids = arrays.names.select(id_cols).take(
                    np.full(len(batch), centre_idx)
                )
                yield [
                    *passthrough,
                    *centre_ids.columns,
                    squared_distances(matrix, centre),
                ]

        schema = _label_schema(points, centres, keep_cols, runner_up=False)
        distances = map_batches(
            _select_with_features(points, keep_cols), compute_distances, schema
        )
    return distances.withColumn("dist", F.sqrt("dist2"))


def _select_with_features(points: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    return points.select(*dict.fromkeys([*keep_cols, "features"]))


def _can_inline_centres(centres: Centres) -> bool:
    n_values = centres.arrays.vectors.size
    return not centres.keys and 0 < n_values <= limits.LITERAL_VALUES.of(centres.table)


def _add_inline_distances(
    points: DataFrame, centres: Centres, keep_cols: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Add one distance column per centre, and map each column name to its output struct SQL."""
    coord_cols = [f"_x{i}" for i in range(centres.dim)]
    cluster_no_type = dict(centres.table.dtypes)["cluster_no"]
    cluster_nos = centres.arrays.names["cluster_no"].to_pylist()
    dist_exprs, structs = [], {}
    for i, (cluster_no, centre) in enumerate(
        zip(cluster_nos, centres.arrays.vectors.tolist())
    ):
        dist_exprs.append(
            f"{summed_squares_sql(coord_cols, (f'({x!r}d)' for x in centre))} AS _d{i}"
        )
        structs[f"_d{i}"] = (
            f"struct(CAST({cluster_no} AS {cluster_no_type}) AS cluster_no, _d{i} AS dist2)"
        )
    # Valid vectors contain no nulls; coalesce marks them non-nullable so codegen omits null checks.
    coord_exprs = (
        f"coalesce(features[{i}], 0d) AS {name}" for i, name in enumerate(coord_cols)
    )
    return (
        points.selectExpr(*keep_cols, *coord_exprs).selectExpr(*keep_cols, *dist_exprs),
        structs,
    )


def _assign_inline(
    points: DataFrame, centres: Centres, keep_cols: Sequence[str]
) -> DataFrame:
    with_distances, structs = _add_inline_distances(points, centres, keep_cols)
    when_clauses = " ".join(
        f"WHEN {dist_col} THEN {struct}" for dist_col, struct in structs.items()
    )
    # Unpacking through a generator stops downstream filters from re-inlining the distances.
    return with_distances.selectExpr(
        "*", f"least({', '.join(structs)}, double('inf')) AS _least"
    ).selectExpr(*keep_cols, f"inline(array(CASE _least {when_clauses} END))")


def _label_schema(
    points: DataFrame, centres: Centres, keep_cols: Sequence[str], runner_up: bool
) -> str:
    fields = [build_schema(centres.table, centres.names), "dist2 double"]
    if runner_up:
        cluster_no_type = dict(centres.table.dtypes)["cluster_no"]
        fields += [f"second_cluster_no {cluster_no_type}", "second_dist2 double"]
    return build_schema(points, keep_cols, *fields)


def _label_batch(
    batch: pa.RecordBatch,
    keep_cols: Sequence[str],
    arrays: CentreArrays,
    id_cols: Sequence[str],
    dim: int,
    runner_up: bool,
) -> Iterator[list]:
    search = NearestCentreSearch(to_matrix(batch["features"], dim))
    passthrough = batch.select(keep_cols).columns
    for set_slice in arrays.sets():
        vectors = arrays.vectors[set_slice]
        centre_ids = arrays.names.select(id_cols)[set_slice]
        nearest_idx, dist2 = search.label(vectors)
        columns = [*passthrough, *centre_ids.take(nearest_idx).columns, dist2]
        if runner_up and len(vectors) > 1:
            second_idx, dist2 = search.label(vectors, skip=nearest_idx)
            columns += [centre_ids["cluster_no"].take(second_idx), dist2]
        elif runner_up:
            columns += [
                pa.nulls(len(batch), t)
                for t in (centre_ids["cluster_no"].type, pa.float64())
            ]
        yield columns


def _tiles(
    points: DataFrame, centres: Centres, keep_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition both sides into task-sized parts and replicate each part to all its tiles."""
    points = _select_with_features(points, keep_cols).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    points = checkpoint(points)
    rows_per_part = max(1, limits.TASK_VALUES.of(points) // centres.dim)
    n_point_parts, n_centre_parts = (
        max(1, math.ceil(df.count() / rows_per_part)) for df in (points, centres.table)
    )

    def hash_partition(columns: Sequence[str], n_parts: int) -> Column:
        return F.pmod(F.hash(*columns), F.lit(n_parts))

    def explode_partitions(n_parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1)))

    point_tiles = points.withColumn(
        "_point_part", hash_partition(["_row"], n_point_parts)
    )
    centre_tiles = centres.table.select(
        *centres.names,
        "centroid",
        hash_partition(centres.names, n_centre_parts).alias("_centre_part"),
    )
    return (
        point_tiles.withColumn("_centre_part", explode_partitions(n_centre_parts)),
        centre_tiles.withColumn("_point_part", explode_partitions(n_point_parts)),
    )


def _assign_in_tiles(
    points: DataFrame, centres: Centres, keep_cols: Sequence[str], runner_up: bool
) -> DataFrame:
    """Find each point's two nearest centres per tile, then rank these candidates across tiles."""
    point_tiles, centre_tiles = _tiles(points, centres, keep_cols)
    point_cols = [*keep_cols, "_row"]
    keys = centres.keys
    id_cols = centres.names
    dim = centres.dim
    runner_up_cols = ["second_cluster_no", "second_dist2"]
    output_cols = [*point_cols, *id_cols, "dist2", *runner_up_cols]

    def label_tile(tile_points: pa.Table, tile_centres: pa.Table) -> pa.Table:
        arrays = CentreArrays.from_arrow(tile_centres, keys, dim)
        results = _label_batch(
            table_to_batch(tile_points),
            point_cols,
            arrays,
            id_cols,
            dim,
            runner_up=True,
        )
        tables = [pa.table(result, names=output_cols) for result in results]
        return pa.concat_tables(tables) if tables else pa.table({})

    candidates = F.expr("""array_sort(flatten(collect_list(array(
             struct(dist2, cluster_no),
             struct(second_dist2 AS dist2, second_cluster_no AS cluster_no)))))""")
    ranked = (
        point_tiles.groupBy(*_TILE_KEYS)
        .cogroup(centre_tiles.groupBy(*_TILE_KEYS))
        .applyInArrow(
            label_tile, _label_schema(point_tiles, centres, point_cols, runner_up=True)
        )
        .groupBy("_row", *keys)
        .agg(
            *(F.first(name).alias(name) for name in keep_cols),
            F.filter(candidates, lambda candidate: candidate.dist2.isNotNull()).alias(
                "_ranked"
            ),
        )
        .selectExpr(
            *keep_cols,
            *keys,
            *(f"_ranked[0].{name} AS {name}" for name in ("cluster_no", "dist2")),
            *(
                f"get(_ranked, 1).{name} AS second_{name}"
                for name in ("cluster_no", "dist2")
            ),
        )
    )
    return ranked if runner_up else ranked.drop(*runner_up_cols)
