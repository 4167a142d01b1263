"""Validation, profiling and scaling of point tables, which store vectors in ``features``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steadyk.functions.scores import pair_count
from steadyk.functions.vectors import (
    aggregate_elementwise,
    invalid_reason,
    is_valid_vector,
)
from steadyk.operators.partitioning import skew_aware_join

_PROFILE_AGGREGATES = {
    "min_coord": "min",
    "max_coord": "max",
    "mean_coord": "avg",
    "std_coord": "stddev_pop",
}


def usable(points: DataFrame, dim: int) -> DataFrame:
    """Return the points with exactly ``dim`` finite coordinates, cast to double precision."""
    valid_df = points.filter(is_valid_vector("features", dim))
    return valid_df.withColumn("features", F.col("features").cast("array<double>"))


def with_rejection_reason(points: DataFrame, dim: int) -> DataFrame:
    """Add the rejection ``reason`` (null for valid points) and the vector length ``n_dims``."""
    diagnostic_cols = {
        "reason": invalid_reason("features", dim),
        "n_dims": F.array_size("features"),
    }
    return points.withColumns(diagnostic_cols)


def rejected(points: DataFrame, dim: int) -> DataFrame:
    """Return the points that ``usable`` filters out, annotated by ``with_rejection_reason``."""
    return with_rejection_reason(points.filter(~is_valid_vector("features", dim)), dim)


def dataset_size(points: DataFrame, dim: int) -> DataFrame:
    """Return one row counting all rows (``n_rows``), valid points (``n_points``) and their ``n_pairs``."""
    counts_df = points.agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_valid_vector("features", dim)).alias("n_points"),
    )
    return counts_df.withColumn("n_pairs", pair_count("n_points"))


def coordinate_profile(points: DataFrame, dim: int) -> DataFrame:
    """Compute the min, max, mean and population standard deviation per coordinate of valid points."""
    agg_exprs = (
        aggregate_elementwise(agg_func, "features", dim).alias(name)
        for name, agg_func in _PROFILE_AGGREGATES.items()
    )
    return (
        points.agg(F.count("*").alias("n_points"), *agg_exprs)
        .filter("n_points > 0")
        .select(
            "n_points",
            F.posexplode(F.arrays_zip(*_PROFILE_AGGREGATES)).alias("dim", "values"),
        )
        .select("dim", "n_points", "values.*")
    )


def find_duplicate_vectors(points: DataFrame, dim: int, source_col: str) -> DataFrame:
    """Return the point ID range, ``n_points`` and ``n_sources`` of each duplicated vector.

    Pre-aggregating by source spreads a heavily duplicated vector across many tasks.
    """
    keyed_df, coord_cols = _with_coordinate_keys(
        points.select("point_id", source_col, "features"), dim
    )
    return (
        keyed_df.groupBy(*coord_cols, source_col)
        .agg(
            F.min("point_id").alias("low"),
            F.max("point_id").alias("high"),
            F.count("*").alias("n"),
        )
        .groupBy(*coord_cols)
        .agg(
            F.min("low").alias("first_point_id"),
            F.max("high").alias("last_point_id"),
            F.sum("n").alias("n_points"),
            F.count(source_col).alias("n_sources"),
        )
        .filter("n_points >= 2")
        .drop(*coord_cols)
    )


def anti_join_vectors(left: DataFrame, right: DataFrame, dim: int) -> DataFrame:
    """Return the rows of ``left`` whose vector is not in ``right``, including all duplicates."""
    left, coord_cols = _with_coordinate_keys(left, dim)
    right, _ = _with_coordinate_keys(right, dim)
    return skew_aware_join(
        left, right.select(coord_cols).distinct(), coord_cols, "left_anti"
    ).drop(*coord_cols)


def _with_coordinate_keys(points: DataFrame, dim: int) -> tuple[DataFrame, list[str]]:
    """Add the coordinates as scalar key columns, normalising -0.0 to 0.0."""
    coord_cols = [f"_x{i}" for i in range(dim)]
    coord_exprs = (f"features[{i}] + 0d AS {name}" for i, name in enumerate(coord_cols))
    return points.selectExpr("*", *coord_exprs), coord_cols


@dataclass(frozen=True)
class Scaling:
    """Per-coordinate z-score standardisation, so that features with large ranges do not dominate."""

    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, points: DataFrame, dim: int) -> "Scaling":
        profile = {row.dim: row for row in coordinate_profile(points, dim).collect()}
        if not profile:
            return cls([0.0] * dim, [0.0] * dim)
        rows = [profile[i] for i in range(dim)]
        # Floating-point error can give a constant column a non-zero standard deviation.
        stddevs = [
            0.0 if row.min_coord == row.max_coord else row.std_coord for row in rows
        ]
        return cls([row.mean_coord for row in rows], stddevs)

    def apply(self, vector_col: str) -> Column:
        """Convert a vector to z-scores; constant coordinates become 0."""
        return F.array(
            *(
                (F.col(vector_col)[i] - mean) / stddev if stddev else F.lit(0.0)
                for i, (mean, stddev) in enumerate(zip(self.means, self.deviations))
            )
        )

    def invert(self, vector_col: str) -> Column:
        """Convert a vector of z-scores back to the original units."""
        return F.array(
            *(
                F.col(vector_col)[i] * stddev + mean
                for i, (mean, stddev) in enumerate(zip(self.means, self.deviations))
            )
        )
