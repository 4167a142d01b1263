"""Streaming k-means: daily centroid updates with exponential decay to track a drifting feed."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyk.functions.batches import to_vectors
from steadyk.operators.centres import Centres
from steadyk.operators.passes import cluster_totals, compute_cluster_totals
from steadyk.sources.journal import Journal
from steadyk.sources.workspace import write_temp_table
from steadyk.streaming.batches import VectorFeedJob

_CENTROID_COLUMNS = ["cluster_no", "centroid", "weight", "n_assigned"]


@dataclass(frozen=True)
class _Day:
    """The centroids at the start of a day, with that day's running per-cluster totals."""

    numbers: np.ndarray
    centres: np.ndarray
    weights: np.ndarray
    n_assigned: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray

    @classmethod
    def starting_at(cls, cluster_nos: np.ndarray, centroids: np.ndarray) -> "_Day":
        zeros = np.zeros(len(centroids), dtype=np.int64)
        return cls(
            cluster_nos,
            centroids,
            np.zeros(len(centroids)),
            zeros,
            zeros,
            np.zeros_like(centroids),
        )

    def with_vectors(self, points: DataFrame) -> "_Day":
        totals = compute_cluster_totals(points, self.centres)
        return replace(
            self, sizes=self.sizes + totals.size, sums=self.sums + totals.sums
        )

    def following(self, decay: float) -> "_Day":
        """Decay the weights and update each centroid with new points to the weighted mean."""
        decayed = decay * self.weights
        weights = decayed + self.sizes
        centroids = self.centres.copy()
        mask = self.sizes > 0
        centroids[mask] = (
            decayed[mask, None] * centroids[mask] + self.sums[mask]
        ) / weights[mask, None]
        n_assigned = self.n_assigned + self.sizes
        next_state = _Day.starting_at(self.numbers, centroids)
        return replace(next_state, weights=weights, n_assigned=n_assigned)

    def to_table(self, spark: SparkSession) -> DataFrame:
        cluster_nos = self.numbers.astype(np.int32)
        columns = [cluster_nos, to_vectors(self.centres), self.weights, self.n_assigned]
        return spark.createDataFrame(pa.table(columns, names=_CENTROID_COLUMNS))

    def to_record(self, journal: Journal) -> dict:
        return {name: values.tolist() for name, values in vars(self).items()}


@dataclass(frozen=True)
class _LargeDay:
    """A DataFrame-backed ``_Day`` with ``size`` and ``sums``, for models too large to collect."""

    table: DataFrame
    dim: int

    @classmethod
    def starting_at(cls, centroids: DataFrame, dim: int) -> "_LargeDay":
        zero_totals = "0L AS size", f"array_repeat(0d, {dim}) AS sums"
        return cls(centroids.selectExpr(*_CENTROID_COLUMNS, *zero_totals), dim)

    def with_vectors(self, points: DataFrame) -> "_LargeDay":
        totals = cluster_totals(points, Centres(self.table, self.dim))
        totals = totals.selectExpr("cluster_no", "size AS n", "centroid AS mean")
        updated = self.table.join(totals, "cluster_no", "left").selectExpr(
            *_CENTROID_COLUMNS,
            "size + zeroifnull(n) AS size",
            "transform(sums, (total, i) -> total + zeroifnull(n * mean[i])) AS sums",
        )
        return _LargeDay(write_temp_table(updated, "day"), self.dim)

    def following(self, decay: float) -> "_LargeDay":
        weighted_mean = (
            "transform(centroid, (x, i) -> (faded * x + sums[i]) / (faded + size))"
        )
        centroids = self.table.withColumn("faded", decay * F.col("weight")).selectExpr(
            "cluster_no",
            f"IF(size > 0, {weighted_mean}, centroid) AS centroid",
            "faded + size AS weight",
            "n_assigned + size AS n_assigned",
        )
        return _LargeDay.starting_at(centroids, self.dim)

    def to_table(self, spark: SparkSession) -> DataFrame:
        return self.table.select(_CENTROID_COLUMNS)

    def to_record(self, journal: Journal) -> dict:
        return {"table": journal.store(self.table, "day")}


class CentroidUpdateJob(VectorFeedJob):
    """Updates centroids per UTC day of ``arrived_at``.

    Each day's vectors are assigned to the centroids as of the start of that day, and daily totals
    are persisted. A late message is added to its own day, and all later days are recomputed from
    the stored messages. The result is therefore independent of batch boundaries and delivery order.
    """

    def __init__(
        self, spark: SparkSession, folder: str, starts: Centres, decay: float = 0.5
    ):
        super().__init__(spark, folder, centres=starts.digest, decay=decay)
        self._starts = starts.only_set()
        self._decay = decay
        self._last_batch, record = self._journal.latest()
        self._saved_by = dict(record["saved_by"]) if record else {}

    def holds(self, batch_no: int) -> bool:
        return batch_no <= self._last_batch or not self._starts.count

    def process(self, batch: DataFrame, batch_no: int) -> None:
        deduped = self._messages.admit(batch, batch_no)
        min_day = deduped.agg(F.min("day")).first()[0]
        updated = {}
        if min_day is not None:
            state = (
                self._load(min_day)
                if min_day in self._saved_by
                else self._start_of(min_day)
            )
            state = updated[min_day] = state.with_vectors(
                deduped.filter(F.col("day") == min_day)
            )
            for day in sorted(day for day in self._messages.days() if day > min_day):
                state = state.following(self._decay).with_vectors(
                    self._messages.read([day])
                )
                updated[day] = state

        batch_by_day = self._saved_by | dict.fromkeys(updated, batch_no)
        day_records = {
            day: state.to_record(self._journal) for day, state in updated.items()
        }
        self._journal.commit(
            batch_no, {"saved_by": [*batch_by_day.items()], "days": day_records}
        )
        self._last_batch, self._saved_by = batch_no, batch_by_day

    def centres(self) -> DataFrame:
        """Return each ``centroid``, ``weight`` and ``n_assigned`` as if the current day ended."""
        return self._start_of(max(self._saved_by, default=0) + 1).to_table(self.spark)

    def _load(self, day: int) -> _Day | _LargeDay:
        record = self._journal.read(self._saved_by[day])["days"][str(day)]
        if "table" in record:
            return _LargeDay(self._journal.load([record["table"]]), self._starts.dim)
        return _Day(**{name: np.array(values) for name, values in record.items()})

    def _start_of(self, day: int) -> _Day | _LargeDay:
        if earlier_days := [
            saved_day for saved_day in self._saved_by if saved_day < day
        ]:
            return self._load(max(earlier_days)).following(self._decay)
        if arrays := self._starts.arrays:
            return _Day.starting_at(
                arrays.names["cluster_no"].to_numpy(), arrays.vectors
            )
        initial_centroids = self._starts.table.select("cluster_no", "centroid")
        initial_centroids = initial_centroids.selectExpr(
            "*", "0d AS weight", "0L AS n_assigned"
        )
        return _LargeDay.starting_at(initial_centroids, self._starts.dim)
