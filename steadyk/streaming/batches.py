"""Stream readers for landing directories, and exactly-once micro-batch and message processing.

Each job stores all of its state, including the Spark checkpoint, under one directory. Restarting
the job on the same directory resumes where it stopped.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from steadyk.operators.points import usable
from steadyk.session import default_settings, get_shuffle_partitions
from steadyk.sources.journal import Journal
from steadyk.sources.tables import SCHEMAS


def build_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Build a recursive file stream reader limited to ``max_files`` per micro-batch."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    )


def read_table_stream(
    spark: SparkSession, folder: str, table_name: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files in ``folder`` using the declared schema of ``table_name``."""
    return (
        build_stream_reader(spark, max_files)
        .schema(SCHEMAS[table_name])
        .parquet(folder)
    )


def new_vectors(feed: DataFrame, dim: int) -> DataFrame:
    """Filter to non-delete messages with a valid vector. ``VectorFeedJob`` deduplicates them."""
    return usable(feed.filter("NOT is_delete"), dim)


def utc_epoch_day(timestamp_col: str) -> Column:
    """Return days since the Unix epoch in UTC, regardless of the session time zone."""
    return F.floor(F.unix_seconds(timestamp_col) / 86_400)


class DeduplicatedMessageLog:
    """Stores the first delivery of each stream row, with the ``day`` it was first received.

    Rows with equal ``keys`` are duplicates, and a duplicate keeps the original's ``received_col``
    timestamp. A batch is therefore compared only with stored batches that share a day with it and
    end at or after its earliest row. This bounds the work like a watermark, without dropping
    late data.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keys: Sequence[str], received_col: str
    ):
        self._journal = Journal(spark, folder)
        self._keys = list(keys)
        self._received = received_col
        self._parts = {step: self._journal.read(step) for step in self._journal.steps()}

    def admit(self, batch: DataFrame, batch_no: int) -> DataFrame:
        """Store and return rows not seen in earlier batches. A replay returns the same rows."""
        if batch_no not in self._parts:
            df = batch.withColumn("day", utc_epoch_day(self._received))
            ts = F.unix_micros(self._received)
            days, min_ts, max_ts = df.agg(
                F.collect_set("day"), F.min(ts), F.max(ts)
            ).first()
            deduped = df.dropDuplicates(self._keys)
            if overlapping := [
                part for part in self._holding(days) if part["last"] >= min_ts
            ]:
                existing = self._journal.load(overlapping).filter(ts >= min_ts)
                deduped = deduped.join(existing, self._keys, "left_anti").select(
                    df.columns
                )
            part = self._journal.store(deduped, f"batch-{batch_no}") | {
                "days": days,
                "last": max_ts,
            }
            self._journal.commit(batch_no, part)
            self._parts[batch_no] = part
        return self._journal.load([self._parts[batch_no]])

    def days(self) -> set[int]:
        """Return the days that have stored rows."""
        return {day for part in self._parts.values() for day in part["days"]}

    def read(self, days: Collection[int]) -> DataFrame:
        """Read the rows for ``days``. At least one of the days must have stored rows."""
        return self._journal.load(self._holding(days)).filter(F.col("day").isin(*days))

    def _holding(self, days: Collection[int]) -> list[dict]:
        return [part for part in self._parts.values() if set(part["days"]) & set(days)]


class StreamJob(ABC):
    """Base class for streaming jobs that store their output and checkpoint under ``folder``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def process(self, batch: DataFrame, batch_no: int) -> None:
        """Process a micro-batch. The same batch is replayed after a failure."""

    def holds(self, batch_no: int) -> bool:
        """Return whether the batch is fully processed. Idempotent jobs can always return False."""
        return False

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._process_once
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        conf = {
            "spark.sql.shuffle.partitions": str(
                get_shuffle_partitions(stream.sparkSession)
            )
        }
        # A query copies the session config on start, so the setting can be restored afterwards.
        with default_settings(stream.sparkSession, conf):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def _process_once(self, batch: DataFrame, batch_no: int) -> None:
        if not self.holds(batch_no):
            self.process(batch, batch_no)


class VectorFeedJob(StreamJob):
    """Base class for jobs on ``new_vectors``. Rejects state saved with different ``arguments``."""

    def __init__(self, spark: SparkSession, folder: str, **arguments: object):
        super().__init__(spark, folder)
        self._journal = Journal(spark, folder).bind(arguments)
        self._messages = DeduplicatedMessageLog(
            spark, f"{folder}/messages", ["feed_id"], "arrived_at"
        )


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block, then unpersist it."""
    try:
        yield table.persist()
    finally:
        table.unpersist()
