"""Assign incoming vectors to stored centroids and monitor the clusters for drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steadyk.operators.assignment import assign_nearest
from steadyk.operators.centres import Centres
from steadyk.sources.merged_table import MergedTable, sum_by_keys
from steadyk.streaming.batches import VectorFeedJob


class MessageLabellingJob(VectorFeedJob):
    """Appends each message's nearest centroid to the ``labels`` table, partitioned by batch."""

    def __init__(self, spark: SparkSession, folder: str, centres: Centres):
        super().__init__(spark, folder, centres=centres.digest)
        self._centres = centres

    def process(self, batch: DataFrame, batch_no: int) -> None:
        deduped = self._messages.admit(batch, batch_no)
        labels = assign_nearest(deduped, self._centres, ["feed_id", "point_id"])
        labels.write.mode("overwrite").parquet(
            f"{self.folder}/labels/batch_no={batch_no}"
        )

    def labels(self) -> DataFrame:
        """Return all processed messages with their ``cluster_no`` and ``dist2``."""
        return self.spark.read.parquet(f"{self.folder}/labels").drop("batch_no")


class WindowedClusterStatsJob(VectorFeedJob):
    """Tracks each cluster's size, share and mean squared distance per ``measured_at`` window.

    Messages that arrive more than ``lateness`` after they were measured are counted separately.
    Totals are stored in a table rather than the streaming state store, so windows never close
    and late data is never dropped.
    """

    _KEYS = ["window_start", "cluster_no"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        centres: Centres,
        width: str = "6 hours",
        lateness: str = "1 hour",
    ):
        super().__init__(
            spark, folder, centres=centres.digest, width=width, lateness=lateness
        )
        self._centres = centres
        self._width = width
        self._lateness = lateness
        self._totals = MergedTable(spark, f"{folder}/totals", sum_by_keys(self._KEYS))

    def holds(self, batch_no: int) -> bool:
        return self._totals.holds(batch_no)

    def process(self, batch: DataFrame, batch_no: int) -> None:
        timestamped = self._messages.admit(batch, batch_no).filter(
            "measured_at IS NOT NULL"
        )
        is_late = F.expr(f"arrived_at > measured_at + INTERVAL {self._lateness}")
        totals = (
            assign_nearest(timestamped, self._centres, ["measured_at", "arrived_at"])
            .withColumn("window_start", F.window("measured_at", self._width).start)
            .groupBy(*self._KEYS)
            .agg(
                F.count_if(~is_late).alias("n_timely"),
                F.count_if(is_late).alias("n_late"),
                F.sum(F.when(~is_late, F.col("dist2"))).alias("sse"),
            )
        )
        self._totals.merge(batch_no, totals)

    def windows(self) -> DataFrame:
        """Return counts per window and cluster, plus on-time ``mean_dist2`` and ``share``."""
        window_total = F.sum("n_timely").over(Window.partitionBy("window_start"))
        return self._totals.read().select(
            *self._KEYS,
            "n_timely",
            "n_late",
            F.try_divide("sse", "n_timely").alias("mean_dist2"),
            F.try_divide("n_timely", window_total).alias("share"),
        )
