"""Maintain fixed-size uniform resamples as points are inserted, updated and deleted.

The stream keeps each point's latest message as keyed state and emits it for every point in a
batch. A resample consists of the live points with the lowest random sort keys (``ticket``), exactly
as in ``sampling.subsample``, so it depends only on the current live points and not on their
history. The job stores a candidate pool of the lowest sort keys, a few times the resample size.
Each batch reads only its own rows and that pool; a full scan is needed only when deletes have
depleted the pool.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyk.functions.vectors import is_valid_vector
from steadyk.operators.partitioning import with_row_number
from steadyk.operators.sampling import DEFAULT_SEED, ticket
from steadyk.sources.journal import Journal
from steadyk.sources.merged_table import MergedTable
from steadyk.streaming.batches import StreamJob


def get_latest_messages(feed: DataFrame, dim: int) -> DataFrame:
    """Return each point's latest message by ``measured_at`` (nulls oldest), then by ``feed_id``.

    ``features`` is null if that message is a delete. Upserts with an invalid vector are ignored.
    A duplicate never supersedes its original, so redelivery has no effect.
    """
    valid = feed.filter(F.col("is_delete") | is_valid_vector("features", dim))
    return _newest(
        valid.withColumn("features", F.expr("IF(is_delete, NULL, features)"))
    )


class ReservoirSamplingJob(StreamJob):
    """Maintains ``n_resamples`` samples of ``size`` live points from ``get_latest_messages``."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        size: int,
        n_resamples: int,
        seed: int = DEFAULT_SEED,
    ):
        if min(size, n_resamples) < 1:
            raise ValueError("the size and the number of resamples must be at least 1")
        super().__init__(spark, folder)
        self._size = size
        self._n_resamples = n_resamples
        self._seed = seed
        arguments = {"size": size, "n_resamples": n_resamples, "seed": seed}
        self._journal = Journal(spark, folder).bind(arguments)
        self._winners = MergedTable(spark, f"{folder}/winners", _newest)
        self._last_batch, self._record = self._journal.latest()

    def process(self, batch: DataFrame, batch_no: int) -> None:
        # Always consume the batch, even on replay, or Spark will not commit its streaming state.
        changes = self._journal.load(
            [self._journal.store(batch, f"changes-{batch_no}")]
        )
        self._winners.merge(batch_no, changes)
        if batch_no > self._last_batch:
            self._update(changes, batch_no)

    def resamples(self) -> DataFrame:
        """Return the vectors of each resample ``h``, numbered by ``draw_no`` in ``point_id`` order.

        If there are fewer than ``size`` live points, every resample contains all of them.
        """
        if self._record is None:
            raise LookupError("no batch has been handled yet")
        return self._journal.load([self._record["resamples"]])

    def live_points(self) -> DataFrame:
        """Return the points whose latest message is not a delete."""
        return self._winners.read().filter("features IS NOT NULL")

    def _update(self, changes: DataFrame, batch_no: int) -> None:
        """Apply the changes to the candidate pool and redraw the resamples.

        The pool contains every live point whose sort key is in the lowest ``fraction`` of the
        key range.
        """
        candidates, fraction = self._entries(changes), 1.0
        if self._record:
            unchanged = self._journal.load([self._record["pool"]]).join(
                changes, "point_id", "anti"
            )
            candidates = candidates.unionByName(unchanged)
            fraction = self._record["share"]

        target_pool_size = 2 * self._size + 50
        while True:
            pool = candidates.filter(F.col("ticket") / 2.0**64 + 0.5 <= fraction)
            counts = [row["count"] for row in pool.groupBy("h").count().collect()]
            min_count = min(counts) if len(counts) == self._n_resamples else 0
            if min_count < self._size and fraction < 1:
                candidates = self._entries(self._winners.read())
            elif min_count <= 2 * target_pool_size:
                break
            fraction = min(1.0, fraction * target_pool_size / max(min_count, 1))

        record = {
            "share": fraction,
            "pool": self._journal.store(pool, f"pool-{batch_no}"),
        }
        pool = self._journal.load([record["pool"]])
        sampled = with_row_number(
            pool, ["h"], ["ticket"], "rank", max(counts, default=0)
        )
        sampled = sampled.filter(F.col("rank") < self._size)
        resamples = with_row_number(
            sampled, ["h"], ["point_id"], "draw_no", self._size
        ).selectExpr("h", "int(draw_no) AS draw_no", "point_id", "feed_id", "features")
        record["resamples"] = self._journal.store(resamples, f"resamples-{batch_no}")
        self._journal.commit(batch_no, record)
        self._last_batch, self._record = batch_no, record

    def _entries(self, messages: DataFrame) -> DataFrame:
        """Return one row per live point and resample, with its random sort key in ``ticket``."""
        h = F.explode(F.sequence(F.lit(0), F.lit(self._n_resamples - 1))).alias("h")
        live = messages.filter("features IS NOT NULL").select(
            "point_id", "feed_id", "features", h
        )
        return live.withColumn(
            "ticket", ticket(self._seed, "subsample", "h", "point_id")
        )


def _newest(messages: DataFrame) -> DataFrame:
    latest = F.max(F.struct("measured_at", "feed_id", "features")).alias("newest")
    return messages.groupBy("point_id").agg(latest).select("point_id", "newest.*")
