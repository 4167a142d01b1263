"""A single k-means pass over a table of any size.

Each task pre-aggregates its points into one row of totals per centre, so points are never shuffled
and a cluster that holds most of the points costs no more than any other.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyk import limits
from steadyk.functions.batches import table_to_batch, to_matrix
from steadyk.functions.lloyd import Block, Runs, Totals
from steadyk.functions.vectors import aggregate_elementwise
from steadyk.operators.assignment import assign_nearest
from steadyk.operators.centres import Centres
from steadyk.operators.partitioning import map_batches, map_partitions, build_schema

# Maximum number of summaries merged by one task, or by the driver in the final step.
_FAN_IN = 16


def cluster_totals(points: DataFrame, centres: Centres) -> DataFrame:
    """Compute the ``size``, mean ``centroid`` and ``sse`` of each non-empty cluster.

    ``sse`` is the sum of squared distances to the given centre, not to the cluster mean.
    """
    arrays = centres.arrays
    cluster_keys = centres.names
    dim = centres.dim
    if arrays is None:
        labelled_df = assign_nearest(points, centres, ["features"])
        partial_df = labelled_df.selectExpr(
            *cluster_keys, "1L AS size", "dist2 AS sse", "features AS sums"
        )
    else:

        def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            runs = Runs.ungrouped(arrays.vectors, arrays.bounds)
            totals = Totals(*arrays.vectors.shape)
            for batch in batches:
                totals.add(batch_to_block(batch, dim), runs)
            slots = np.flatnonzero(totals.size)
            yield [
                *arrays.names.select(cluster_keys).take(slots).columns,
                *totals.columns(slots),
            ]

        schema = build_schema(centres.table, cluster_keys, Totals.FIELDS)
        partial_df = map_partitions(
            points.select("features"), aggregate_partition, schema
        )
    return (
        partial_df.groupBy(*cluster_keys)
        .agg(
            F.sum("size").alias("size"),
            aggregate_elementwise("sum", "sums", dim).alias("centroid"),
            F.sum("sse").alias("sse"),
        )
        .withColumn("centroid", F.expr("transform(centroid, total -> total / size)"))
    )


def compute_cluster_totals(points: DataFrame, centre_vectors: np.ndarray) -> Totals:
    """Compute cluster totals in one pass, for a set of centres small enough to send to every task."""
    return PointBlocks(points.select("features"), centre_vectors.shape[1]).measure(
        Runs.single(centre_vectors)
    )


def batch_to_block(batch: pa.RecordBatch, dim: int) -> Block:
    """Convert a batch of ``features``, with optional sorted ``group_no`` and ``weight``, to a block."""
    block = Block.ungrouped(to_matrix(batch["features"], dim))
    if "group_no" in batch.column_names:
        block = Block.grouped(block.points, batch["group_no"].to_numpy())
    if "weight" in batch.column_names:
        block = replace(block, weights=batch["weight"].to_numpy().astype(np.float64))
    return block


class PointBlocks:
    """Batch-wise operations on points that have the columns expected by ``batch_to_block``."""

    def __init__(self, points: DataFrame, dim: int):
        self._blocks, self._dim = points, dim

    @cached_property
    def _n_tasks(self) -> int:
        return self._blocks.rdd.getNumPartitions()

    def map(
        self, func: Callable[[Iterator[Block]], Iterable[list]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each partition's blocks; it must yield column lists matching ``schema``."""
        dim, unpack = self._dim, self._unpack
        return map_partitions(
            self._blocks, lambda batches: func(unpack(batches, dim)), schema
        )

    def measure(self, runs: Runs, active: np.ndarray | None = None) -> Totals:
        """Compute the cluster totals of every active run in one Spark job."""

        def aggregate_partition(blocks: Iterator[Block]) -> Iterator[list]:
            totals = Totals(*runs.centres.shape)
            for block in blocks:
                totals.add(block, runs, active)
            slots = np.flatnonzero(totals.size)
            yield [slots, *totals.columns(slots)]

        totals_batch = self.gather(
            self.map(aggregate_partition, f"slot int, {Totals.FIELDS}"), runs
        )
        return Totals(*runs.centres.shape).merge(
            totals_batch["slot"].to_numpy(), totals_batch
        )

    def reduce[T](
        self, summarise: Callable[[Block], T], merge: Callable[[T, T], T]
    ) -> T | None:
        """Summarise each block and tree-reduce the results; return None if there are no points.

        A summary consists of arrays and tuples, and its size must not grow with the point count.
        """

        def merge_and_serialise(summaries: Iterator[T]) -> Iterator[list]:
            for first in summaries:
                yield [[pickle.dumps(reduce(merge, summaries, first))]]

        def deserialise(batches: Iterable[pa.RecordBatch]) -> Iterator[T]:
            return (
                pickle.loads(payload.as_buffer())
                for batch in batches
                for payload in batch[0]
            )

        schema = "summary binary"
        n_partitions = self._n_tasks
        summaries_df = self.map(
            lambda blocks: merge_and_serialise(map(summarise, blocks)), schema
        )
        while n_partitions > _FAN_IN:
            n_partitions = math.ceil(n_partitions / _FAN_IN)
            repartitioned_df = summaries_df.withColumn("task", F.spark_partition_id())
            repartitioned_df = repartitioned_df.repartitionById(n_partitions, "task")
            summaries_df = map_partitions(
                repartitioned_df,
                lambda batches: merge_and_serialise(deserialise(batches)),
                schema,
            )
        collected = [*deserialise(summaries_df.toArrow().to_batches())]
        return reduce(merge, collected) if collected else None

    def gather(self, partial_df: DataFrame, runs: Runs) -> pa.RecordBatch:
        """Collect partial totals per ``slot``, aggregating on the executors first if there are many."""
        if self._n_tasks * runs.centres.size > limits.BROADCAST_VALUES.of(partial_df):
            agg_exprs = {name: F.sum(name) for name in partial_df.columns[1:]} | {
                "sums": aggregate_elementwise("sum", "sums", self._dim),
                "far_dist2": F.max("far_dist2"),
                "far_point": F.max_by("far_point", "far_dist2"),
            }
            partial_df = partial_df.groupBy("slot").agg(
                *(expr.alias(name) for name, expr in agg_exprs.items())
            )
        return table_to_batch(partial_df.toArrow())

    @staticmethod
    def _unpack(batches: Iterator[pa.RecordBatch], dim: int) -> Iterator[Block]:
        return (batch_to_block(batch, dim) for batch in batches)


class PackedPoints(PointBlocks):
    """Context manager that caches points as dense binary blocks.

    Blocks load into NumPy without row-by-row conversion, which dominates the cost of a pass over
    plain rows. The cache keeps its lineage, so lost blocks are recomputed.
    """

    def __init__(self, points: DataFrame, dim: int):
        def pack_batch(batch: pa.RecordBatch) -> Iterator[list]:
            block = batch_to_block(batch, dim)
            arrays = (block.points, block.groups, block.bounds, block.weights)
            yield [
                pa.array([None if arr is None else arr.tobytes()], pa.binary())
                for arr in arrays
            ]

        schema = "points binary, groups binary, bounds binary, weights binary"
        super().__init__(map_batches(points, pack_batch, schema), dim)

    def __enter__(self) -> "PackedPoints":
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        return self

    def __exit__(self, *error: object) -> None:
        self._blocks.unpersist()

    @staticmethod
    def _unpack(batches: Iterator[pa.RecordBatch], dim: int) -> Iterator[Block]:
        for batch in batches:
            for points, groups, bounds, weights in zip(*batch.columns):
                # Binary values may be unaligned, and fast matrix multiplication needs aligned input.
                matrix = np.require(np.frombuffer(points.as_buffer()), requirements="A")
                yield Block(
                    matrix.reshape(-1, dim),
                    np.frombuffer(groups.as_buffer(), np.int64),
                    np.frombuffer(bounds.as_buffer(), np.int64),
                    np.frombuffer(weights.as_buffer()) if weights.is_valid else None,
                )
