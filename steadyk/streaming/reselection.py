"""Label a feed, reselecting K and retraining the centroids when drift is detected."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from steadyk.operators.assignment import assign_nearest
from steadyk.operators.centres import Centres
from steadyk.plans.sweep import SweepArguments, consensus_cluster
from steadyk.sources.tables import write_table
from steadyk.sources.vector_text import write_centroids
from steadyk.streaming.batches import VectorFeedJob


@dataclass(frozen=True)
class DriftRule:
    """Thresholds for drift detection.

    Fit is the mean squared distance (MSE) over a *period*: as many whole arrival days as it takes
    to reach ``min_messages``. A period has drifted if its MSE exceeds that of the best earlier
    period for the same centroids by more than the relative ``tolerance``.
    """

    tolerance: float = 0.05
    min_messages: int = 200


@dataclass(frozen=True)
class _State:
    """The active model's ``k`` stored centroids, its best MSE and the current period's totals."""

    model_no: int
    k: int
    centres: dict | None = None
    best_fit: float | None = None
    first_day: int | None = None
    last_day: int | None = None
    n_messages: int = 0
    sse: float = 0.0

    def with_day(self, row: Row) -> "_State":
        days = (
            (row.day,)
            if self.first_day is None
            else (self.first_day, self.last_day, row.day)
        )
        n_messages = self.n_messages + row.n_messages
        sse = self.sse + row.sse
        return replace(
            self, first_day=days[0], last_day=max(days), n_messages=n_messages, sse=sse
        )

    def next_period(self) -> "_State":
        mse = self.sse / self.n_messages
        best_mse = mse if self.best_fit is None else min(mse, self.best_fit)
        return _State(self.model_no, self.k, self.centres, best_mse)


class KReselectionJob(VectorFeedJob):
    """Labels the ``batches.new_vectors`` stream and retrains the centroids on drift.

    When a period drifts, consensus clustering runs on that period's vectors and the new centroids
    apply from the next day. Drift is evaluated only at day boundaries, so batch boundaries and
    restarts do not affect the result. Out-of-order messages are labelled by the model active when
    they are delivered. Each new model's centroids and K scores are written under ``models``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        starts: Centres,
        sweep_args: SweepArguments,
        rule: DriftRule = DriftRule(),
    ):
        super().__init__(
            spark, folder, centres=starts.digest, **asdict(sweep_args), **asdict(rule)
        )
        self._starts = starts.only_set()
        self._dim = starts.dim
        self._arguments = sweep_args
        self._rule = rule
        self._last_batch, record = self._journal.latest()
        self._state = _State(**record) if record else _State(0, self._starts.count)

    def holds(self, batch_no: int) -> bool:
        return batch_no <= self._last_batch

    def process(self, batch: DataFrame, batch_no: int) -> None:
        state = self._state
        passthrough_cols = ["feed_id", "point_id", "features", "day"]
        pending = self._messages.admit(batch, batch_no)
        while True:
            labelled = assign_nearest(pending, self._centres(state), passthrough_cols)
            state, cutover_day = self._watch(state, labelled)
            if cutover_day is None:
                break
            self._append(labelled.filter(F.col("day") < cutover_day), state, batch_no)
            state = self._reselect(state)
            pending = pending.filter(F.col("day") >= cutover_day)
        self._append(labelled, state, batch_no)
        self._journal.commit(batch_no, asdict(state))
        self._last_batch = batch_no
        self._state = state

    def labels(self) -> DataFrame:
        """Return each message with its ``day``, cluster and the ``model_no`` that labelled it."""
        return self.spark.read.parquet(f"{self.folder}/labels").drop("batch_no")

    def _centres(self, state: _State) -> Centres:
        if state.centres is None:
            return self._starts
        return Centres(self._journal.load([state.centres]), self._dim)

    def _watch(self, state: _State, labelled: DataFrame) -> tuple[_State, int | None]:
        """Return the updated state and the first day after a drifted period, or None if none."""
        daily_aggs = F.count("*").alias("n_messages"), F.sum("dist2").alias("sse")
        for row in sorted(labelled.groupBy("day").agg(*daily_aggs).collect()):
            if (
                state.n_messages >= max(1, self._rule.min_messages)
                and row.day > state.last_day
            ):
                next_state = state.next_period()
                if (
                    state.sse / state.n_messages
                    > (1 + self._rule.tolerance) * next_state.best_fit
                ):
                    return state, row.day
                state = next_state
            state = state.with_day(row)
        return state, None

    def _append(self, labelled: DataFrame, state: _State, batch_no: int) -> None:
        path = f"{self.folder}/labels/model_no={state.model_no}/batch_no={batch_no}"
        labelled.withColumn("k", F.lit(state.k)).write.mode("overwrite").parquet(path)

    def _reselect(self, state: _State) -> _State:
        """Train the next model. Keep the old centroids if the period is too uniform to select K."""
        recent = self.labels().filter(
            f"model_no = {state.model_no} AND day >= {state.first_day}"
        )
        points = recent.selectExpr("feed_id AS point_id", "features")
        model_no = state.model_no + 1
        result = consensus_cluster(points, self._dim, self._arguments)
        centroids = (
            Centres(result.centres, self._dim)
            if result.best_k
            else self._centres(state)
        )

        write_table(result.scores, f"{self.folder}/models/{model_no}/scores")
        write_centroids(centroids.table, f"{self.folder}/models/{model_no}/centres")
        table_ref = self._journal.store(
            centroids.table.select("cluster_no", "centroid"), "centres"
        )
        return _State(model_no, result.best_k or state.k, table_ref)
