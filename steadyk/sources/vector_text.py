"""Read and write vectors as text: one per line, single-space delimited, with no header."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from steadyk.functions.vectors import is_finite
from steadyk.sources.tables import write_table

log = logging.getLogger(__name__)

# A numeric token is a decimal with optional exponent and type suffix, NaN or Infinity.
# Possessive quantifiers prevent catastrophic backtracking on long or malicious lines.
_DECIMAL_PATTERN = r"(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+[fFdD]?+"
_NUMBER_PATTERN = rf"[+-]?+(?>{_DECIMAL_PATTERN}|NaN|Infinity)"
_VECTOR_LINE_PATTERN = rf"\A{_NUMBER_PATTERN}(?: {_NUMBER_PATTERN})*+\z"


class TextLoadResult(NamedTuple):
    """The parsed ``lines`` of a directory, with counts of valid and rejected lines."""

    lines: DataFrame
    n_points: int
    n_rejected: int

    @property
    def points(self) -> DataFrame:
        """The ``point_id`` and ``features`` of the valid lines."""
        return self.lines.filter("kind = 'points'").select("point_id", "features")

    @property
    def rejected(self) -> DataFrame:
        """Rejected lines: ``file_name``, 1-based ``line_no``, ``line_text`` and ``reason``."""
        # Files are read in splits, and IDs are consecutive within each split.
        cumulative_window = Window.partitionBy("file_name").orderBy("split")
        offsets = (
            self.lines.groupBy("file_name", "split")
            .agg(F.count("*").alias("n_lines"), F.max("point_id").alias("last_id"))
            .withColumn(
                "shift", F.sum("n_lines").over(cumulative_window) - F.col("last_id")
            )
        )
        invalid = self.lines.filter("kind = 'rejected'").join(
            offsets, ["file_name", "split"]
        )
        return invalid.selectExpr(
            "file_name", "point_id + shift AS line_no", "line_text", "reason"
        )

    def file_report(self) -> DataFrame:
        """Return ``n_lines``, ``n_bad`` and ``first_bad_line`` (or null) per non-empty file."""
        counts = self.lines.groupBy("file_name").agg(
            F.count("*").alias("n_lines"), F.count("reason").alias("n_bad")
        )
        first_bad = self.rejected.groupBy("file_name").agg(
            F.min("line_no").alias("first_bad_line")
        )
        return counts.join(first_bad, "file_name", "left")


class MalformedLineError(Exception):
    """Raised when a strict load finds malformed lines.

    The message reports the first one; ``text.rejected`` contains all of them.
    """

    def __init__(self, text: TextLoadResult):
        line = text.rejected.orderBy("file_name", "line_no").first()
        super().__init__(
            f"{line.file_name}:{line.line_no}: bad vector line ({line.reason}): "
            f"{line.line_text!r:.200}; bad lines in all: {text.n_rejected}"
        )
        self.text = text


def classify_lines(lines: DataFrame, dim: int) -> DataFrame:
    """Parse and validate ``line_text``, adding ``features``, ``n_tokens`` and ``reason``.

    Only trailing spaces are trimmed. ``reason`` is null for a valid vector. Otherwise
    ``features`` is null and ``reason`` is the first of ``empty``, ``bad_token``,
    ``not_finite`` and ``wrong_dimension`` that applies.
    """
    text = F.rtrim("line_text")
    parsed = F.when(
        text.rlike(_VECTOR_LINE_PATTERN), F.split(text, " ").cast("array<double>")
    )
    n_tokens = F.when(text == "", 0).otherwise(F.size(F.split(text, " ")))
    reason = (
        F.when(F.isnull("features"), F.when(text == "", "empty").otherwise("bad_token"))
        .when(~is_finite("features"), "not_finite")
        .when(F.size("features") != dim, "wrong_dimension")
    )
    return (
        # explode() blocks predicate pushdown, so downstream filters do not re-parse the line.
        lines.withColumn("features", F.explode(F.array(parsed)))
        .withColumns(
            {
                "n_tokens": F.coalesce(F.array_size("features"), n_tokens),
                "reason": reason,
            }
        )
        .withColumn("features", F.when(F.isnull("reason"), F.col("features")))
    )


def parse_lines(lines: DataFrame, dim: int, strict: bool = False) -> DataFrame:
    """Parse lines into ``features``. Malformed lines are dropped, or fail the job if ``strict``."""
    is_valid = F.isnull("reason")
    if strict:
        message = F.format_string("bad vector line (%s): %s", "reason", "line_text")
        is_valid = F.when(is_valid, True).otherwise(F.raise_error(message))
    return classify_lines(lines, dim).filter(is_valid).drop("reason", "n_tokens")


def _file_path() -> Column:
    """Return the URL-decoded path of each row's source file."""
    uri = F.col("_metadata.file_path")
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.when(uri.contains("%"), decoded).otherwise(uri)


def select_line_columns(text_df: DataFrame) -> DataFrame:
    """Select ``file_name`` and ``line_text`` from a batch or streaming text source."""
    return text_df.select(
        _file_path().alias("file_name"), F.col("value").alias("line_text")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the text files under ``path`` as ``file_name`` and ``line_text``."""
    return select_line_columns(
        spark.read.option("recursiveFileLookup", True).text(path)
    )


def infer_dimension(lines: DataFrame) -> int:
    """Infer the dimension as the most common number of coordinates among the vector lines."""
    vectors = classify_lines(lines, dim=0).filter("reason = 'wrong_dimension'")
    dim = vectors.agg(F.mode("n_tokens", deterministic=True)).first()[0]
    if dim is None:
        raise ValueError("the input holds no vector lines")
    return dim


def load_points(
    spark: SparkSession, path: str, dim: int, table_path: str, strict: bool = False
) -> TextLoadResult:
    """Parse text files into a table, quarantining malformed lines in a separate partition.

    The input is scanned once. Lines have no IDs, so each is assigned one from its position;
    writing the table keeps those IDs stable across later passes. Malformed lines are counted in
    a warning, or raise ``MalformedLineError`` if ``strict`` is set.
    """
    metrics = Observation()
    split_offset = F.col("_metadata.file_block_start")
    lines = (
        classify_lines(read_lines(spark, path).withColumn("split", split_offset), dim)
        .observe(
            metrics, F.count("features").alias("good"), F.count("reason").alias("bad")
        )
        .selectExpr(
            "monotonically_increasing_id() AS point_id",
            "features",
            "file_name",
            "split",
            "IF(reason IS NULL, NULL, line_text) AS line_text",
            "reason",
            "IF(reason IS NULL, 'points', 'rejected') AS kind",
        )
    )
    table = write_table(lines, table_path, partition_by=("kind",))
    result = TextLoadResult(table, metrics.get["good"], metrics.get["bad"])
    if result.n_rejected and strict:
        raise MalformedLineError(result)
    if result.n_rejected:
        log.warning(
            "set %d bad lines aside in %s/kind=rejected", result.n_rejected, table_path
        )
    return result


def write_centroids(centroids: DataFrame, path: str, keys: Sequence[str] = ()) -> None:
    """Write each centroid set as one text file in cluster order, overwriting existing output.

    Coordinates are written with enough precision to round-trip as doubles.
    """
    partitioned = centroids.repartition(*keys) if keys else centroids.coalesce(1)
    lines = partitioned.sortWithinPartitions(*keys, "cluster_no").select(
        *keys, F.array_join(F.col("centroid").cast("array<string>"), " ")
    )
    options = {"partitionOverwriteMode": "static", "maxRecordsPerFile": 0}
    lines.write.mode("overwrite").options(**options).partitionBy(*keys).text(path)


def read_centroids(
    spark: SparkSession, path: str, dim: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Read ``write_centroids`` output as the integer ``keys``, ``line_no`` and ``centroid``."""
    files = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    lines = files.select(
        *(
            F.regexp_extract(_file_path(), f".*/{k}=([^/]+)/", 1).cast("int").alias(k)
            for k in keys
        ),
        F.posexplode(F.split(F.btrim("value", F.lit("\n")), "\n")).alias(
            "line_no", "line_text"
        ),
    )
    return parse_lines(lines, dim, strict=True).selectExpr(
        *keys, "line_no", "features AS centroid"
    )
