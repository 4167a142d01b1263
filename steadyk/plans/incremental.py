"""Result tables that are updated incrementally per batch, without a full recompute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyk.operators.assignment import assign_nearest
from steadyk.operators.centres import Centres
from steadyk.operators.pairs import consensus_matrix
from steadyk.operators.partitioning import (
    count_table_values,
    choose_num_partitions,
    filter_by_keys,
)
from steadyk.operators.points import usable
from steadyk.sources.journal import Journal
from steadyk.sources.merged_table import GroupIndexedTable, MergedTable, sum_by_keys
from steadyk.sources.workspace import write_temp_table

_MATRIX_KEYS = ["study_id", "k"]
_RUN_KEYS = [*_MATRIX_KEYS, "h"]
_PAIR_KEYS = [*_MATRIX_KEYS, "point_i", "point_j"]


def split_into_time_batches(
    df: DataFrame, timestamp_col: str, n_batches: int
) -> list[DataFrame]:
    """Split a table into equal time ranges on a non-null timestamp column, e.g. for a backfill."""
    min_micros, max_micros = df.agg(
        F.unix_micros(F.min(timestamp_col)), F.unix_micros(F.max(timestamp_col))
    ).first()
    min_micros, span_micros = min_micros or 0, (max_micros or 0) - (min_micros or 0) + 1
    boundaries = [
        F.timestamp_micros(F.lit(min_micros + span_micros * i // n_batches))
        for i in range(n_batches + 1)
    ]
    timestamp = F.col(timestamp_col)
    return [
        df.filter((timestamp >= start) & (timestamp < end))
        for start, end in zip(boundaries, boundaries[1:])
    ]


class LabelTable:
    """Each point's nearest centre, maintained incrementally under inserts, updates and deletes.

    Each row records the message that last updated it, and a delete leaves a tombstone, so a
    late-arriving older message can neither overwrite a newer one nor restore a deleted point.
    Opening a folder that was saved with different centres raises an error.
    """

    def __init__(self, spark: SparkSession, folder: str, centres: Centres):
        Journal(spark, folder).bind({"centres": centres.digest})
        self._table = MergedTable(spark, folder, self._newest)
        self._centres = centres

    def load(self, points: DataFrame) -> None:
        """Store the labels of the initial points as batch 0. Any message overrides them."""
        initial_rows = points.selectExpr(
            "*", "timestamp(NULL) AS measured_at", "bigint(NULL) AS feed_id"
        )
        self._table.load(self._label(initial_rows))

    def merge(self, batch_no: int, messages: DataFrame) -> None:
        """Apply a batch of feed messages. Batches are numbered from 1; replaying one is a no-op."""
        deletes = messages.filter("is_delete").select(
            "point_id", "measured_at", "feed_id"
        )
        changes = self._label(messages.filter("NOT is_delete"))
        changes = changes.unionByName(deletes, allowMissingColumns=True)
        self._table.merge(batch_no, self._newest(changes))

    def read(self) -> DataFrame:
        """Return the non-deleted points with ``cluster_no``, ``dist2`` and source ``feed_id``."""
        active_rows = self._table.read().filter("cluster_no IS NOT NULL")
        return active_rows.select("point_id", "cluster_no", "dist2", "feed_id")

    def _label(self, df: DataFrame) -> DataFrame:
        passthrough_cols = ["point_id", "measured_at", "feed_id"]
        return assign_nearest(
            usable(df, self._centres.dim), self._centres, passthrough_cols
        )

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        # Nulls sort first, so the order is: the initial row, messages without a timestamp, then
        # timestamped messages.
        latest_record = F.max(
            F.struct("measured_at", "feed_id", "cluster_no", "dist2")
        ).alias("newest")
        return df.groupBy("point_id").agg(latest_record).select("point_id", "newest.*")


class PairCountTable:
    """Each pair's ``together`` and ``cosampled`` counts, updated as run labels arrive.

    A run can span several batches, so previously seen labels are stored too. Each batch adds the
    pairs that its new labels form with each other and with earlier labels from the same run.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._labels = Journal(spark, f"{folder}/labels")
        self._counts = GroupIndexedTable(
            spark, f"{folder}/counts", self._add_up, _MATRIX_KEYS
        )

    def merge(self, batch_no: int, labels: DataFrame) -> None:
        """Merge a batch of labels into the counts, skipping labels already seen in any batch."""
        if self._counts.holds(batch_no):
            return
        labels = labels.select(*_RUN_KEYS, "point_id", "cluster_no")
        committed_steps = self._labels.steps()
        previous_batches = [
            self._labels.read(step) for step in committed_steps if step < batch_no
        ]
        existing_labels = labels.limit(0)
        if previous_batches:
            # Materialise these labels because sizing and counting the pairs reads them repeatedly.
            existing_labels = write_temp_table(
                filter_by_keys(self._labels.load(previous_batches), labels, _RUN_KEYS),
                "known",
            )
        if batch_no not in committed_steps:
            unseen_labels = labels.distinct().join(
                existing_labels, [*_RUN_KEYS, "point_id"], "left_anti"
            )
            self._labels.commit(
                batch_no, self._labels.store(unseen_labels, f"batch-{batch_no}")
            )

        new_labels = self._labels.load([self._labels.read(batch_no)]).withColumn(
            "counted", F.lit(False)
        )
        flagged_labels = new_labels.unionByName(
            existing_labels.withColumn("counted", F.lit(True))
        )
        self._counts.merge(batch_no, flagged_labels, self._count_pairs)

    def read(self) -> DataFrame:
        """Return one row per study, K and pair of points that share a run."""
        return self._counts.read()

    @staticmethod
    def _count_pairs(labels: DataFrame) -> DataFrame:
        return consensus_matrix(labels, _MATRIX_KEYS).drop("consensus")

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        """Repartition by pair key, with a size-based partition count, and sum each pair's counts.

        Pairs compress so well that one input split holds millions, with almost no duplicate keys.
        Map-side aggregation would keep them all in memory without reducing the shuffle.
        """
        # Double the size because each task holds both partial and final aggregates of its pairs.
        n_partitions = choose_num_partitions(counts, 2 * count_table_values(counts))
        return sum_by_keys(_PAIR_KEYS)(counts.repartition(n_partitions, *_PAIR_KEYS))
