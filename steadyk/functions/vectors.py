"""Expressions for vectors stored as plain ``array<double>`` columns.

The functions take column names and avoid lambda expressions where possible, so that they remain
eligible for whole-stage code generation.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this many dimensions, an unrolled sum is too large for the JVM to JIT-compile.
_MAX_UNROLLED_DIMENSIONS = 32


def is_finite(vector_col: str) -> Column:
    """Return false if any element is NaN or infinite, else null if any is null, else true."""
    checks = (
        f"array_contains({vector_col}, float('{value}'))"
        for value in ("nan", "inf", "-inf")
    )
    return F.expr(f"NOT ({' OR '.join(checks)})")


def is_valid_vector(vector_col: str, dim: int) -> Column:
    """Return whether the vector has exactly ``dim`` finite, non-null coordinates. Never null."""
    return ((F.size(vector_col) == dim) & is_finite(vector_col)).eqNullSafe(True)


def invalid_reason(vector_col: str, dim: int) -> Column:
    """Return the reason the vector cannot be clustered, or null if it is valid."""
    return (
        F.when(is_valid_vector(vector_col, dim), None)
        .when(F.isnull(vector_col), "missing")
        .when(F.size(vector_col) == 0, "empty")
        .when(F.size(vector_col) != dim, "wrong_dimension")
        .when(F.sort_array(vector_col)[0].isNull(), "null_coordinate")
        .otherwise("not_finite")
    )


def coordinates(vector_col: str, dim: int) -> list[Column]:
    """Return the vector's elements as scalar columns ``x0``, ``x1`` and so on."""
    return [F.expr(f"{vector_col}[{i}] AS x{i}") for i in range(dim)]


def summed_squares_sql(left: Iterable[str], right: Iterable[str]) -> str:
    """Build SQL for the squared Euclidean distance between two lists of scalar SQL expressions."""
    return " + ".join(f"pow({a} - {b}, 2d)" for a, b in zip(left, right, strict=True))


def squared_distance_sql(left: str, right: str, dim: int) -> str:
    """Build SQL for the squared Euclidean distance between vectors, summed in coordinate order."""
    if dim > _MAX_UNROLLED_DIMENSIONS:
        squared_diffs = f"zip_with({left}, {right}, (a, b) -> pow(a - b, 2d))"
        return f"aggregate({squared_diffs}, 0d, (total, square) -> total + square)"
    return summed_squares_sql(
        (f"{left}[{i}]" for i in range(dim)), (f"{right}[{i}]" for i in range(dim))
    )


def squared_distance(left: str, right: str, dim: int) -> Column:
    """Return the squared Euclidean distance between two vectors."""
    return F.expr(squared_distance_sql(left, right, dim))


def aggregate_elementwise(
    agg_func: str, vector_col: str, dim: int, *extra_args: str
) -> Column:
    """Apply a SQL aggregate such as ``avg`` to each coordinate, passing along ``extra_args``.

    Scalar aggregation buffers allow a map-side combine, so only partial aggregates are shuffled.
    """
    agg_exprs = (
        f"{agg_func}({', '.join([f'{vector_col}[{i}]', *extra_args])})"
        for i in range(dim)
    )
    return F.expr(f"array({', '.join(agg_exprs)})")
