"""Centre tables and the k-means iteration steps that operate on them."""

from collections.abc import Sequence
from copy import copy
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyk import limits
from steadyk.functions.batches import (
    group_bounds,
    table_to_batch,
    to_matrix,
    to_vectors,
)
from steadyk.functions.vectors import (
    aggregate_elementwise,
    is_valid_vector,
    squared_distance,
)
from steadyk.sources.journal import content_digest
from steadyk.sources.workspace import checkpoint


class CentreArrays(NamedTuple):
    """In-memory centres, sorted by set and cluster; ``names`` holds the non-vector columns."""

    names: pa.RecordBatch
    vectors: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(
        cls, table: pa.Table, keys: Sequence[str], dim: int
    ) -> "CentreArrays":
        batch = table_to_batch(
            table.sort_by([(name, "ascending") for name in (*keys, "cluster_no")])
        )
        vectors = to_matrix(batch["centroid"], dim)
        return cls(batch.drop_columns("centroid"), vectors, group_bounds(batch, keys))

    def sets(self) -> list[slice]:
        """Return the row slice of each centre set."""
        return [slice(start, end) for start, end in zip(self.bounds, self.bounds[1:])]


class Centres:
    """A table of ``cluster_no`` and ``centroid``, grouped into sets by the ``keys`` columns.

    Centres that do not have ``dim`` finite coordinates are filtered out.
    """

    def __init__(self, table: DataFrame, dim: int, keys: Sequence[str] = ()):
        self.table = table.filter(is_valid_vector("centroid", dim))
        self.dim = dim
        self.keys = list(keys)
        self.names = [*keys, "cluster_no"]

    @classmethod
    def from_vectors(
        cls,
        spark: SparkSession,
        vectors: np.ndarray,
        cluster_nos: Sequence[int] | None = None,
    ) -> "Centres":
        """Build one set from the rows of a matrix, numbered from 0 unless ``cluster_nos`` is given."""
        cluster_nos = pa.array(
            range(len(vectors)) if cluster_nos is None else cluster_nos, pa.int32()
        )
        table = pa.table({"cluster_no": cluster_nos, "centroid": to_vectors(vectors)})
        return cls(spark.createDataFrame(table), vectors.shape[1])

    @cached_property
    def arrays(self) -> CentreArrays | None:
        """The centres collected to the driver, or None if they exceed the broadcast limit."""
        rows = limits.collect_up_to(
            self.table, limits.BROADCAST_VALUES.of(self.table) // self.dim
        )
        return (
            None if rows is None else CentreArrays.from_arrow(rows, self.keys, self.dim)
        )

    def computed(self) -> "Centres":
        """Return a materialised copy: held in memory if it fits, otherwise checkpointed."""
        materialised = copy(self)
        materialised.arrays = self.arrays
        if self.arrays is None:
            materialised.table = checkpoint(self.table)
        elif not self.arrays.sets():
            materialised.table = self.table.limit(0)
        else:
            rows = self.arrays.names.append_column(
                "centroid", to_vectors(self.arrays.vectors)
            )
            materialised.table = self.table.sparkSession.createDataFrame(
                pa.table(rows)
            ).coalesce(1)
        return materialised

    @cached_property
    def digest(self) -> str:
        """A content hash that a job records so it cannot be resumed with different centres."""
        return content_digest(self.table.select(*self.names, "centroid"))

    @cached_property
    def count(self) -> int:
        """The total number of centres across all sets."""
        return self.table.count() if self.arrays is None else len(self.arrays.vectors)

    def only_set(self) -> "Centres":
        """Return the centres without key columns, for jobs that expect a single set of any size."""
        if not self.keys:
            return self
        if self.table.select(self.keys).distinct().count() > 1:
            raise ValueError("expected one set of centres")
        return Centres(self.table.drop(*self.keys), self.dim)


def cluster_means(
    labelled: DataFrame, keys: Sequence[str], dim: int, *extra_aggs: Column
) -> DataFrame:
    """Compute each cluster's ``size``, its mean vector as ``centroid``, and any ``extra_aggs``."""
    return labelled.groupBy(*keys, "cluster_no").agg(
        F.count("features").alias("size"),
        aggregate_elementwise("avg", "features", dim).alias("centroid"),
        *extra_aggs,
    )


def move_centres(
    old_centres: DataFrame, means: DataFrame, keys: Sequence[str], dim: int
) -> DataFrame:
    """Update each centre to the mean of its points; empty clusters keep their centroid.

    ``previous`` is the old centroid, and ``move`` is its squared distance to the new one.
    """
    join_keys = [*keys, "cluster_no"]
    return (
        old_centres.select(*join_keys, F.col("centroid").alias("previous"))
        .join(means, join_keys, "left")
        .withColumn("size", F.zeroifnull("size"))
        .withColumn("centroid", F.coalesce("centroid", "previous"))
        .withColumn("move", squared_distance("centroid", "previous", dim))
    )


def compute_centre_shift(
    updated_centres: DataFrame, keys: Sequence[str], converge_dist: float
) -> DataFrame:
    """Sum the squared centre shifts per set and check convergence against ``converge_dist``."""
    return updated_centres.groupBy(*keys).agg(
        F.count("*").alias("n_centres"),
        F.count_if(F.col("size") == 0).alias("n_empty"),
        F.sum("move").alias("shift"),
        (F.sum("move") <= converge_dist).alias("converged"),
    )
