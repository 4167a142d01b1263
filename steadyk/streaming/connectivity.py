"""Incrementally update each study's K scores and best K from a stream of run labels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steadyk.functions.scores import pair_count
from steadyk.operators.partitioning import filter_by_keys
from steadyk.sources.merged_table import MergedTable, sum_by_keys
from steadyk.streaming.batches import DeduplicatedMessageLog, StreamJob, cached

_MATRIX_KEYS = ["study_id", "k"]
_RUN_KEYS = [*_MATRIX_KEYS, "h"]
_CLUSTER_KEYS = [*_RUN_KEYS, "cluster_no"]


def new_labels(memberships: DataFrame) -> DataFrame:
    """Filter to rows with a cluster label. ``ConnectivityScoreJob`` deduplicates them."""
    return memberships.filter("cluster_no IS NOT NULL")


class ConnectivityScoreJob(StreamJob):
    """Updates a stored score table after each batch of ``new_labels``.

    The pair count of a cluster or run depends only on its size, so individual pairs are never
    stored. Each batch adds the pair count deltas of the clusters and runs it affects.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._labels = DeduplicatedMessageLog(
            spark, f"{folder}/labels", [*_RUN_KEYS, "point_id"], "logged_at"
        )
        self._sizes = MergedTable(spark, f"{folder}/sizes", sum_by_keys(_CLUSTER_KEYS))
        self._pairs = MergedTable(spark, f"{folder}/scores", sum_by_keys(_MATRIX_KEYS))

    def holds(self, batch_no: int) -> bool:
        return self._sizes.holds(batch_no)

    def process(self, batch: DataFrame, batch_no: int) -> None:
        deduped = self._labels.admit(batch, batch_no)
        with cached(
            deduped.groupBy(*_CLUSTER_KEYS).agg(F.count("*").alias("size"))
        ) as size_deltas:
            # Merge the scores first because they depend on the sizes from before this batch.
            self._pairs.merge(batch_no, self._new_pairs(size_deltas))
            self._sizes.merge(batch_no, size_deltas)

    def scores(self) -> DataFrame:
        """Return the pair counts, ``avg_connectivity`` and ``is_best`` flag per study and K."""
        ratio = F.try_divide("connected_pairs", "cosampled_pairs")
        rank = F.row_number().over(
            Window.partitionBy("study_id").orderBy(ratio.desc(), "k")
        )
        is_best = (rank == 1) & ratio.isNotNull()
        return self._pairs.read().withColumns(
            {"avg_connectivity": ratio, "is_best": is_best}
        )

    def _new_pairs(self, size_deltas: DataFrame) -> DataFrame:
        sizes = size_deltas.selectExpr(*_CLUSTER_KEYS, "0L AS before", "size AS after")
        if not self._sizes.is_empty:
            prior = filter_by_keys(self._sizes.read_parts(), size_deltas, _RUN_KEYS)
            sizes = sizes.union(
                prior.selectExpr(*_CLUSTER_KEYS, "size AS before", "size AS after")
            )

        pair_delta = F.sum(pair_count("after") - pair_count("before"))
        size_aggs = F.sum("before").alias("before"), F.sum("after").alias("after")
        return (
            # Each cluster has only a few rows here, so one shuffle by run serves both the
            # cluster-level and run-level aggregations.
            sizes.repartition(*_RUN_KEYS)
            .groupBy(*_CLUSTER_KEYS)
            .agg(*size_aggs)
            .groupBy(*_RUN_KEYS)
            .agg(pair_delta.alias("connected"), *size_aggs)
            .groupBy(*_MATRIX_KEYS)
            .agg(
                F.sum("connected").alias("connected_pairs"),
                pair_delta.alias("cosampled_pairs"),
            )
        )
