"""Ingest vectors from incoming text files into a table, quarantining malformed lines."""

from pyspark.sql import DataFrame, SparkSession

from steadyk.functions.vectors import squared_distance_sql
from steadyk.sources.merged_table import sum_by_keys
from steadyk.sources.tables import read_output
from steadyk.sources.vector_text import classify_lines, select_line_columns
from steadyk.streaming.batches import StreamJob, cached, build_stream_reader


def read_line_stream(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Recursively stream the text files under ``folder`` as ``file_name`` and ``line_text``."""
    return select_line_columns(build_stream_reader(spark, max_files).text(folder))


class TextIngestJob(StreamJob):
    """Writes valid lines to the ``points`` table and malformed lines to ``quarantine``.

    Each batch overwrites its own partition in both tables, so replays are idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str, dim: int):
        super().__init__(spark, folder)
        self._dim = dim

    def process(self, batch: DataFrame, batch_no: int) -> None:
        lines = classify_lines(batch, self._dim).selectExpr(
            "file_name",
            "features",
            "IF(reason IS NULL, NULL, line_text) AS line_text",
            "reason",
        )
        with cached(lines):
            tables = {
                "points": lines.filter("reason IS NULL").select(
                    "file_name", "features"
                ),
                "quarantine": lines.filter("reason IS NOT NULL").drop("features"),
            }
            for name, df in tables.items():
                df.write.mode("overwrite").parquet(
                    f"{self.folder}/{name}/batch_no={batch_no}"
                )

    def points(self) -> DataFrame:
        """Return the ``file_name`` and ``features`` of all valid lines ingested so far."""
        return self._read("points", "file_name string, features array<double>")

    def quarantine(self) -> DataFrame:
        """Return all quarantined lines with their ``file_name`` and rejection ``reason``."""
        return self._read(
            "quarantine", "file_name string, line_text string, reason string"
        )

    def file_report(self) -> DataFrame:
        """Return valid and malformed line counts per file, with a sum-of-squares checksum."""
        squared_norm = squared_distance_sql(
            "features", f"array_repeat(0d, {self._dim})", self._dim
        )
        valid = self.points().selectExpr("file_name", "1", "0", squared_norm)
        invalid = self.quarantine().selectExpr("file_name", "0", "1", "0d")
        lines = valid.union(invalid).toDF("file_name", "n_good", "n_bad", "sum_squares")
        return sum_by_keys(["file_name"])(lines)

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return read_output(self.spark, f"{self.folder}/{table_name}", schema)
