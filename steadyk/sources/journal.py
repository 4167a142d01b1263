"""Commit log for resumable jobs: numbered records stored alongside the tables they reference.

Each step writes its tables to unique paths and then commits a small JSON record that references
them. Commits are atomic, so partial output from an interrupted step is never read. Nothing is
overwritten or deleted. A journal supports one writer at a time.
"""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from steadyk.sources.files import Location

_ARGUMENTS_FILE = "arguments.json"


def content_digest(df: DataFrame) -> str:
    """Return an order-independent fingerprint of the rows, for use in ``Journal.bind`` arguments.

    This costs one scan but, unlike comparing file names, detects changed filters and rewritten
    files.
    """
    n_rows, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64("*").cast("decimal(20)"))
    ).first()
    return f"{n_rows}:{hash_sum}"


class Journal:
    """Checkpoint state for one job, stored in a directory on any Spark-accessible file system."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._records = Location(spark, f"{folder}/_records")

    def bind(self, arguments: dict) -> "Journal":
        """Record the job's arguments, or raise ``ValueError`` if they differ from saved ones."""
        serialised = json.dumps(arguments)
        if _ARGUMENTS_FILE not in self._records.names():
            self._records.publish_text(_ARGUMENTS_FILE, serialised)
            return self
        saved = json.loads(self._records.read_text(_ARGUMENTS_FILE))
        current = json.loads(serialised)
        changed = sorted(
            name for name in saved | current if saved.get(name) != current.get(name)
        )
        if changed:
            raise ValueError(
                f"{self._folder} was saved with other arguments: {', '.join(changed)}"
            )
        return self

    def steps(self) -> list[int]:
        """Return the committed step numbers in ascending order."""
        stems = (name.removesuffix(".json") for name in self._records.names())
        return sorted(int(stem) for stem in stems if stem.isdigit())

    def latest(self) -> tuple[int, dict | None]:
        """Return the latest committed step and its record, or ``(-1, None)`` if there is none."""
        steps = self.steps()
        return (steps[-1], self.read(steps[-1])) if steps else (-1, None)

    def read(self, step: int) -> dict:
        """Return the record of a committed step."""
        return json.loads(self._records.read_text(f"{step}.json"))

    def commit(self, step: int, record: dict) -> None:
        """Commit a step by atomically writing its record."""
        self._records.publish_text(f"{step}.json", json.dumps(record))

    def store(self, df: DataFrame, name: str) -> dict:
        """Write a table to a unique path and return a reference to include in a commit record."""
        folder = f"{name}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self._folder}/{folder}")
        return {"folder": folder, "schema": df.schema.jsonValue()}

    def load(self, table_refs: Sequence[dict]) -> DataFrame:
        """Read one or more stored tables with the same schema into a single DataFrame."""
        reader = self._spark.read.schema(StructType.fromJson(table_refs[0]["schema"]))
        return reader.parquet(
            *(f"{self._folder}/{ref['folder']}" for ref in table_refs)
        )
