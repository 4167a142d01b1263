"""Persistent tables that merge numbered batches with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyk.operators.partitioning import broadcast_join_if_small
from steadyk.sources.journal import Journal


def sum_by_keys(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a combine function that groups by ``keys`` and sums all other columns."""

    def combine(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in df.columns if name not in keys)
        return df.groupBy(*keys).agg(*sums)

    return combine


class MergedTable:
    """A keyed Parquet table whose rows are merged by an associative ``combine`` function.

    To avoid rewriting a large table for every small batch, it uses LSM-style compaction: a new
    batch is compacted with the most recent part, repeatedly, while that part contains no more
    batches than have been accumulated so far. Each row is therefore rewritten O(log n) times over
    n batches, and a read combines O(log n) parts.

    ``combine`` reduces rows to one per key, for example by summing or keeping the latest record.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._journal = Journal(spark, folder)
        self._combine = combine
        self._last_batch, record = self._journal.latest()
        self._parts = record["parts"] if record else []

    def holds(self, batch_no: int) -> bool:
        """Return whether the batch is already merged. Batches must arrive in ascending order."""
        return batch_no <= self._last_batch

    def merge(self, batch_no: int, df: DataFrame) -> None:
        """Merge a batch with one row per key, skipping it if it is already merged.

        The merge is atomic: readers see the previous version until it commits, even on failure.
        """
        if self.holds(batch_no):
            return
        retained = list(self._parts)
        to_compact = []
        n_batches = 1
        while retained and retained[-1]["n_batches"] <= n_batches:
            to_compact.append(retained.pop())
            n_batches += to_compact[-1]["n_batches"]
        if to_compact:
            df = self._combine(self._journal.load(to_compact).unionByName(df))
        self._commit(batch_no, retained, df, n_batches)

    def load(self, df: DataFrame, n_batches: int = 64) -> None:
        """Bulk-load a table as batch 0, deferring its compaction for ``n_batches`` more batches."""
        if not self.holds(0):
            self._commit(0, [], df, n_batches)

    @property
    def is_empty(self) -> bool:
        """Whether no batch has been merged yet, in which case there is nothing to read."""
        return not self._parts

    def read(self) -> DataFrame:
        """Read the table with one row per key."""
        return (
            self._combine(self.read_parts())
            if len(self._parts) > 1
            else self.read_parts()
        )

    def read_parts(self) -> DataFrame:
        """Read the raw rows of all parts, so that callers can filter before combining."""
        if self.is_empty:
            raise LookupError("no batch has been merged into the table yet")
        return self._journal.load(self._parts)

    def _commit(
        self, batch_no: int, retained: list[dict], df: DataFrame, n_batches: int
    ) -> None:
        parts = [
            *retained,
            self._journal.store(df, f"part-{batch_no}") | {"n_batches": n_batches},
        ]
        self._journal.commit(batch_no, {"parts": parts})
        self._last_batch = batch_no
        self._parts = parts


class GroupIndexedTable:
    """A ``MergedTable`` variant for grouped rows, where each batch touches only a few groups.

    A narrow index table maps each group to the parts that contain it, and each group is compacted
    independently. A batch's rows are written once, and untouched groups are never rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        combine: Callable[[DataFrame], DataFrame],
        group_keys: Sequence[str],
    ):
        self._journal = Journal(spark, folder)
        self._combine = combine
        self._family = list(group_keys)
        self._last_batch, self._record = self._journal.latest()

    def holds(self, batch_no: int) -> bool:
        """Return whether the batch is already merged. Batches must arrive in ascending order."""
        return batch_no <= self._last_batch

    def merge(
        self,
        batch_no: int,
        source: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Merge the output of ``transform`` for each group in ``source``, unless already merged."""
        if self.holds(batch_no):
            return
        index_ref = self._journal.store(
            self._next_directory(source, batch_no), "directory"
        )
        groups_to_compact = self._journal.load([index_ref]).filter("size(absorbed) > 0")
        if self._record is None or groups_to_compact.isEmpty():
            df = transform(source)
        else:
            matched, unmatched = (
                broadcast_join_if_small(
                    source, groups_to_compact.select(self._family), self._family, how
                )
                for how in ("left_semi", "left_anti")
            )
            to_combine = self._stored(groups_to_compact, "absorbed").unionByName(
                transform(matched)
            )
            df = transform(unmatched).unionByName(self._combine(to_combine))
        part_ref = self._journal.store(
            df.withColumn("part", F.lit(batch_no)), f"part-{batch_no}"
        )
        self._journal.commit(
            batch_no, record := {"directory": index_ref, "part": part_ref}
        )
        self._last_batch, self._record = batch_no, record

    def read(self) -> DataFrame:
        """Read the table with one row per key, combining only groups that span multiple parts."""
        if self._record is None:
            raise LookupError("no batch has been merged into the table yet")
        index = self._journal.load([self._record["directory"]])
        single_part, multi_part = (
            self._stored(index.filter(f"size(parts) {op} 1"), "parts") for op in "=>"
        )
        return single_part.unionByName(self._combine(multi_part))

    def _next_directory(self, source: DataFrame, batch_no: int) -> DataFrame:
        """Build the updated index. A group seen in ``n`` batches spans ``bit_count(n)`` parts."""
        entries = source.select(self._family).distinct().withColumn("added", F.lit(1))
        if self._record is None:
            entries = entries.selectExpr(
                "*", "0 AS n_batches", "array_repeat(0, 0) AS parts"
            )
        else:
            previous = self._journal.load([self._record["directory"]])
            entries = previous.join(entries, self._family, "full").fillna(
                0, ["added", "n_batches"]
            )
        retained_parts = (
            "slice(coalesce(parts, array()), 1, bit_count(n_batches + 1) - 1)"
        )
        return entries.selectExpr(
            *self._family,
            "n_batches + added AS n_batches",
            f"IF(added = 1, array_append({retained_parts}, {batch_no}), parts) AS parts",
            f"IF(added = 1, array_except(parts, {retained_parts}), NULL) AS absorbed",
        )

    def _stored(self, entries: DataFrame, parts_column: str) -> DataFrame:
        """Read the rows of each group in ``entries`` from the parts listed in ``parts_column``."""
        group_parts = entries.select(
            *self._family, F.explode(parts_column).alias("part")
        )
        part_ids = group_parts.agg(F.collect_set("part")).first()[0] or [
            self._last_batch
        ]
        df = self._journal.load(
            [self._journal.read(part_id)["part"] for part_id in part_ids]
        )
        return broadcast_join_if_small(
            df, group_parts, group_parts.columns, "left_semi"
        ).drop("part")
