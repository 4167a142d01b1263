"""Build a consensus partition from logged runs by spectral clustering of co-association counts.

Implements Ng, Jordan and Weiss (2002), with each pass linear in the number of labels. A group's
points are hash-partitioned into blocks once. Each pass joins every block to its group's state,
which has one short row per cluster of each run, and sums the block results by tree aggregation.
All groups are processed in the same passes but stop independently. States are stored in a table.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steadyk import limits
from steadyk.functions.batches import group_bounds, to_vectors
from steadyk.functions.geometry import NearestCentreSearch
from steadyk.functions.spectral import RUN_SHIFT, GroupState, LabelBlock
from steadyk.operators.partitioning import (
    broadcast_join_if_small,
    skew_aware_join,
    map_batches,
    map_groups,
    build_schema,
)
from steadyk.sources.workspace import checkpoint, write_temp_table

_FAN_IN = 32

# Each phase pairs a per-block partial aggregate with the state update applied to the group's sum.
_PHASES = [
    (LabelBlock.product, GroupState.refine_subspace),
    (LabelBlock.label_sums, GroupState.take_label_means),
    (LabelBlock.run_costs, GroupState.keep_cheapest_run),
    (LabelBlock.cluster_totals, GroupState.move_centres),
]


def spectral_partition(
    labels: DataFrame,
    keys: Sequence[str],
    k: Column,
    subspace_dim: int = 256,
    max_passes: int = 100,
) -> DataFrame:
    """Partition each group's points into at most ``k`` clusters, an expression over ``keys``.

    ``labels`` has ``h``, ``point_id`` and a zero-based ``cluster_no``; duplicate rows count once.
    A point's ``degree`` is the total size of its clusters over all runs, including the point
    itself. Its ``position`` is its unit-length embedding in up to ``k`` leading eigenvectors of the
    normalised co-association matrix. ``eigen_sum`` is the sum of their eigenvalues, which equals
    ``k`` if the runs agree on ``k`` clusters. The positions are clustered by k-means, initialised
    from the run that fits them best, so the result is at least as compact as every run.
    ``cluster_id`` is the lowest point id in the cluster.

    The eigenvectors are computed in a subspace of ``max(subspace_dim, 2 * k)`` dimensions. If the
    runs have no more clusters than that in total, one pass finds them exactly. Otherwise,
    ``converged`` indicates whether they converged within ``max_passes``.
    """
    block_store = _LabelBlockStore(labels, keys)
    states = block_store.starting_states(k, subspace_dim)
    for compute_partial, update_state in _PHASES:
        states = states.withColumn("ended", F.lit(False))
        for _ in range(max_passes):
            states = block_store.advance(states, compute_partial, update_state)
            if states.filter("NOT ended").isEmpty():
                break

    assignments = block_store.place(states)
    cluster_keys = [*keys, "centre_no"]
    cluster_ids = assignments.groupBy(*cluster_keys).agg(
        F.min("point_id").alias("cluster_id")
    )
    columns = ["point_id", "cluster_id", "degree", "eigen_sum", "position", "converged"]
    return broadcast_join_if_small(assignments, cluster_ids, cluster_keys).select(
        *keys, *columns
    )


class _LabelBlockStore:
    """Checkpointed labels of all groups, stored as one row per block of about ``TILE_LABELS``.

    A point's labels are never split across blocks.
    """

    def __init__(self, labels: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        n_blocks = F.ceil(F.count("*") / limits.TILE_LABELS.of(labels)).alias(
            "n_blocks"
        )
        block_counts = write_temp_table(labels.groupBy(*keys).agg(n_blocks), "sizes")
        self._most_blocks = block_counts.agg(F.max("n_blocks")).first()[0] or 1
        entry = F.expr(
            f"struct(point_id, (bigint(h) << {RUN_SHIFT}) + cluster_no AS label)"
        )
        blocks = (
            broadcast_join_if_small(labels, block_counts, keys)
            .groupBy(*keys, F.expr("pmod(xxhash64(point_id), n_blocks) AS block"))
            .agg(F.sort_array(F.collect_set(entry)).alias("entries"))
        )
        # Checkpoint, because a Parquet reader would decode thousands of these large rows at once.
        self._rows = checkpoint(blocks)
        self._state_schema = build_schema(labels, keys, "state binary, ended boolean")

    def starting_states(self, k: Column, subspace_dim: int) -> DataFrame:
        """Return each group's initial ``state``."""
        keys = self._keys

        def init_states(batch: pa.RecordBatch) -> Iterator[list]:
            for start, stop in pairwise(group_bounds(batch, keys)):
                group = batch[start:stop]
                labels_and_counts = group["label"].to_numpy(), group["count"].to_numpy()
                state = GroupState.starting(
                    group["n_clusters"][0].as_py(), *labels_and_counts, subspace_dim
                )
                yield [
                    *group[:1].select(keys).columns,
                    [_serialize_state(state)],
                    [False],
                ]

        label_counts = (
            self._rows.select(*keys, F.inline("entries"))
            .groupBy(*keys, "label")
            .count()
        )
        label_counts = label_counts.withColumn("n_clusters", k)
        states = map_groups(
            label_counts, keys, ["label"], init_states, self._state_schema
        )
        return write_temp_table(states, "states")

    def advance(
        self,
        states: DataFrame,
        compute_partial: Callable[[LabelBlock], np.ndarray],
        update_state: Callable[[GroupState, np.ndarray], bool],
    ) -> DataFrame:
        """Run one pass for the groups whose phase has not ``ended``, and return all states."""
        keys = self._keys
        block_keys = [*self._keys, "block"]

        def compute_partials(batch: pa.RecordBatch) -> Iterator[list]:
            partials = [
                pickle.dumps(compute_partial(block))
                for block in _deserialize_blocks(batch)
            ]
            yield [*batch.select(block_keys).columns, partials]

        def sum_partials(batch: pa.RecordBatch) -> Iterator[list]:
            for start, stop in pairwise(group_bounds(batch, block_keys)):
                group = batch[start:stop]
                yield [
                    *group[:1].select(block_keys).columns,
                    [pickle.dumps(_total(group))],
                ]

        def update_groups(batch: pa.RecordBatch) -> Iterator[list]:
            for start, stop in pairwise(group_bounds(batch, keys)):
                group = batch[start:stop]
                state = _unpack(group["state"][0])
                ended = len(group) == 1 or update_state(state, _total(group[1:]))
                yield [
                    *group[:1].select(keys).columns,
                    [_serialize_state(state)],
                    [ended],
                ]

        schema = build_schema(self._rows, block_keys, "total binary")
        blocks_with_state = skew_aware_join(
            self._rows, states.filter("NOT ended"), keys
        )
        partials, n_partials = (
            map_batches(blocks_with_state, compute_partials, schema),
            self._most_blocks,
        )
        while n_partials > _FAN_IN:
            regrouped = partials.withColumn("block", F.expr(f"block DIV {_FAN_IN}"))
            partials, n_partials = (
                map_groups(regrouped, block_keys, [], sum_partials, schema),
                n_partials / _FAN_IN,
            )
        # A state row has a null block, so it sorts before its group's partial aggregates.
        states_and_partials = states.unionByName(partials, allowMissingColumns=True)
        updated = map_groups(
            states_and_partials, keys, ["block"], update_groups, self._state_schema
        )
        return write_temp_table(updated, "states")

    def place(self, states: DataFrame) -> DataFrame:
        """Return every point with its spectral embedding (``position``) and nearest centre."""
        keys = self._keys

        def assign_points(batch: pa.RecordBatch) -> Iterator[list]:
            for row_idx, block in enumerate(_deserialize_blocks(batch)):
                positions, state = block.positions(), block.state
                yield [
                    *batch.select(keys).take(np.full(len(positions), row_idx)).columns,
                    block.point_ids,
                    NearestCentreSearch(positions).nearest(state.centres),
                    block.degrees,
                    to_vectors(positions),
                    np.full(len(positions), state.eigenvalues.sum()),
                    np.full(len(positions), state.converged),
                ]

        fields = """point_id bigint, centre_no int, degree bigint, position array<double>,
            eigen_sum double, converged boolean"""
        blocks_with_state = skew_aware_join(self._rows, states, keys)
        assignments = map_batches(
            blocks_with_state, assign_points, build_schema(states, keys, fields)
        )
        return write_temp_table(assignments, "positions")


def _serialize_state(state: GroupState) -> bytes:
    return pickle.dumps(vars(state))


def _unpack(serialized: pa.Scalar) -> GroupState:
    return GroupState(**pickle.loads(serialized.as_buffer()))


def _deserialize_blocks(batch: pa.RecordBatch) -> Iterator[LabelBlock]:
    for entries, state in zip(batch["entries"], batch["state"]):
        yield LabelBlock(
            *(field.to_numpy() for field in entries.values.flatten()), _unpack(state)
        )


def _total(batch: pa.RecordBatch) -> np.ndarray:
    return sum(pickle.loads(partial.as_buffer()) for partial in batch["total"])
