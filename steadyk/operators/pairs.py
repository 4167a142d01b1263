"""Pairwise consensus without a self-join.

A *labels* table has the columns ``h`` (the run), ``point_id`` and a non-null ``cluster_no``,
plus the ``keys`` that identify a group of runs, such as a study and a K. Duplicate rows count
once. For two points in a group, ``cosampled`` counts the runs that contain both and ``together``
the runs that assign both to the same cluster. Two more columns are optional: ``weight`` lets one
point represent several, and a run is skipped for a pair whose labels are both marked ``counted``.

Only labels are shuffled. Each pair is counted in exactly one task, which aggregates the counts
locally, so pairs are materialised as rows only when they are the requested output. A small group
is a single tile. In a large group, points with the same label history are deduplicated first, the
rest are split into blocks, and a tile holds the labels of two blocks in their shared runs.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyk import limits
from steadyk.functions.batches import sum_by_key
from steadyk.functions.pair_counts import COLUMN_SIDE, DIAGONAL, ROW_SIDE, TileBatch
from steadyk.operators.partitioning import (
    count_table_values,
    skew_aware_join,
    map_groups,
    scatter,
    build_schema,
    split_by_size,
    with_exclusive_running_sum,
)
from steadyk.sources.workspace import write_temp_table

PAIR_COUNT_SCHEMA = "point_i bigint, point_j bigint, together bigint, cosampled bigint"

# Minimum run width in workload estimates, so that limiting a group's cells also limits its labels.
_MIN_RUN_WIDTH = 100

# Minimum history length for block sizing, so that limiting a block's labels also limits its points.
_MIN_HISTORY_LENGTH = 16

# Indices into ``TileBatch.points``, which supply the output key columns, and the remaining columns.
ReducerOutput = Iterator[tuple[np.ndarray, list]]


@dataclass(frozen=True)
class PairReducer:
    """A per-task reduction over the pairs in each tile that share at least ``min_cosampled`` runs."""

    reduce: Callable[[TileBatch], ReducerOutput]
    fields: str
    min_cosampled: int = 1

    def on_all(
        self, labels: DataFrame, keys: Sequence[str], merge_twins: bool
    ) -> DataFrame:
        """Reduce every tile of every group."""
        small_df, large_df = split_by_workload(labels, keys)
        reduced_df = self.on_small(small_df, keys)
        if large_df is None:
            return reduced_df
        return reduced_df.unionByName(
            self.on_large(LargeGroups(large_df, keys, merge_twins))
        )

    def on_small(self, labels: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Reduce groups that fit in a single tile, so the reducer sees each group in full."""
        return self._apply(
            _normalize_label_columns(labels, keys).withColumn("side", F.lit(DIAGONAL)),
            keys,
            [],
        )

    def on_large(self, groups: "LargeGroups") -> DataFrame:
        """Reduce the tiles of large groups."""
        return self._apply(groups.tiles(), groups.keys, ["row_block", "column_block"])

    def _apply(
        self, tiles: DataFrame, keys: Sequence[str], block_cols: list[str]
    ) -> DataFrame:
        def reduce_batch(labels: pa.RecordBatch) -> Iterator[list]:
            batch = TileBatch(labels, [*keys, *block_cols], self.min_cosampled)
            for indices, columns in self.reduce(batch):
                yield [*batch.points.select(keys).take(indices).columns, *columns]

        sort_cols = ["side", "point_id", "run"]
        schema = build_schema(tiles, keys, self.fields)
        return map_groups(
            tiles,
            [*keys, *block_cols],
            sort_cols,
            reduce_batch,
            schema,
            count_table_values(tiles),
        )


def split_by_workload(
    labels: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split labels into groups whose pairs fit in one task and larger groups (None if absent)."""
    cell_count = F.expr(
        f"sum(double(count) * greatest(count, {_MIN_RUN_WIDTH})) AS count"
    )
    sizes = (
        labels.groupBy(*keys, F.col("h").alias("run"))
        .count()
        .groupBy(*keys)
        .agg(cell_count)
    )
    return split_by_size(labels, keys, limits.TASK_CELLS.of(labels), sizes)


class LargeGroups:
    """Labels partitioned into tiles of bounded size, with each pair of points in a single tile.

    Args:
        merge_twins: deduplicate points with the same label history into one weighted point.
        carry: extra columns to pass through to the reducer, constant per group and point.
    """

    def __init__(
        self,
        labels: DataFrame,
        keys: Sequence[str],
        merge_twins: bool,
        carry: Sequence[str] = (),
    ):
        self.keys = list(keys)
        self._carry = list(carry)
        history = F.expr(
            "sort_array(collect_set(struct(run, cluster_no, counted))) AS history"
        )
        by_point = _normalize_label_columns(labels, keys, carry).groupBy(
            *keys, "point_id", "weight", *carry
        )
        self._points = self._stand_ins = write_temp_table(
            by_point.agg(history), "histories"
        )
        if merge_twins:
            self._stand_ins = self._points.groupBy(*keys, "history", *carry).agg(
                F.min("point_id").alias("point_id"), F.sum("weight").alias("weight")
            )

    def tiles(self) -> DataFrame:
        """Replicate each label once for every block that has points in the same run."""
        keys, run_keys = self.keys, [*self.keys, "run"]
        # Order points by their first run, so that most runs span only a few blocks.
        points = self._stand_ins.withColumn("first_run", F.expr("history[0].run"))
        n_labels = F.greatest(F.size("history"), F.lit(_MIN_HISTORY_LENGTH))
        points = with_exclusive_running_sum(
            points, keys, ["first_run", "point_id"], n_labels, "offset"
        )
        n_values = count_table_values(
            points, sizes=points.select(n_labels.alias("count"))
        )
        points = scatter(points, [*keys, "point_id"], n_values)
        block_expr = f"offset DIV {limits.TILE_LABELS.of(points)} AS block"
        columns = [*keys, "point_id", "weight", *self._carry]
        labels = points.selectExpr(*columns, block_expr, "inline(history)")

        run_blocks_df = labels.select(
            *run_keys, F.col("block").alias("other")
        ).distinct()
        return skew_aware_join(labels, run_blocks_df, run_keys).selectExpr(
            "* EXCEPT (block, other)",
            "least(block, other) AS row_block",
            "greatest(block, other) AS column_block",
            f"IF(block = other, {DIAGONAL}, IF(block < other, {ROW_SIDE}, {COLUMN_SIDE})) AS side",
        )

    def twins(self) -> DataFrame:
        """Return each point with its ``n_runs`` and its representative in the tiles, ``stand_in``."""
        join_keys = [*self.keys, "history"]
        representatives_df = self._stand_ins.select(
            *join_keys, F.col("point_id").alias("stand_in")
        )
        return skew_aware_join(self._points, representatives_df, join_keys).select(
            *self.keys, "point_id", "stand_in", F.size("history").alias("n_runs")
        )


def list_cells(tiles: TileBatch) -> ReducerOutput:
    """Yield every cell without aggregation, as the columns of ``PAIR_COUNT_SCHEMA``."""
    point_ids = tiles.points["point_id"].to_numpy()
    for i, j, together, cosampled in tiles.cells():
        pair_ids = point_ids[i], point_ids[j]
        yield i, [np.minimum(*pair_ids), np.maximum(*pair_ids), together, cosampled]


def consensus_matrix(labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the counts and their ratio for each pair ``point_i < point_j`` that shares a run."""
    pair_counts_df = PairReducer(list_cells, PAIR_COUNT_SCHEMA).on_all(
        labels, keys, merge_twins=False
    )
    return pair_counts_df.withColumn(
        "consensus", F.col("together") / F.col("cosampled")
    )


def connectivity(labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per run and pair of its points, with ``connected`` true if they share a cluster."""
    run_keys = [*keys, "h"]
    return consensus_matrix(labels, run_keys).selectExpr(
        *run_keys, "point_i", "point_j", "together = 1 AS connected"
    )


def pair_histogram(
    labels: DataFrame, keys: Sequence[str], min_cosampled: int = 1
) -> DataFrame:
    """Count each group's pairs by ``cosampled`` and ``together``, as ``n_pairs``.

    The rows are partial counts that the caller must sum. Every group also gets a row of zeros, so
    that groups without pairs still appear in the output.
    """
    fields = "cosampled bigint, together bigint, n_pairs bigint"
    return PairReducer(_count_pairs, fields, min_cosampled).on_all(
        labels, keys, merge_twins=True
    )


def _count_pairs(tiles: TileBatch) -> ReducerOutput:
    weights = tiles.points["weight"].to_numpy()
    zeros = np.zeros_like(tiles.tile_starts)
    partial_counts = [(np.arange(len(zeros)), zeros, zeros, zeros)]
    is_weighted = (weights != 1).any()
    for i, j, together, cosampled in tiles.cells():
        n_pairs = weights[i]
        if is_weighted:
            n_pairs = np.where(
                i == j, n_pairs * (n_pairs - 1) // 2, n_pairs * weights[j]
            )
        radix = cosampled.max() + 1
        bins, n_pairs = sum_by_key(
            (tiles.tile_of[i] * radix + cosampled) * radix + together, n_pairs
        )
        partial_counts.append(
            (*np.unravel_index(bins, (len(zeros), radix, radix)), n_pairs)
        )
    tile_indices, *columns = map(np.concatenate, zip(*partial_counts))
    yield tiles.tile_starts[tile_indices], columns


def _normalize_label_columns(
    labels: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Select the columns that ``TileBatch`` reads, using defaults for missing optional ones."""
    defaults = {"weight": "1L", "counted": "false"}
    optional_exprs = (
        name if name in labels.columns else f"{value} AS {name}"
        for name, value in defaults.items()
    )
    return labels.selectExpr(
        *keys, "h AS run", "point_id", "cluster_no", *optional_exprs, *carry
    )
