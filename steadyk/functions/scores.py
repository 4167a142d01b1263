"""Column expressions shared by the pair counts and the scores derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pair_count(n: str, integer_type: str = "bigint") -> Column:
    """Return the number of unordered pairs among ``n`` items.

    The even factor is halved first to avoid overflow: only the result has to fit ``integer_type``.
    """
    return F.expr(
        f"CAST({n} DIV 2 AS {integer_type}) * CAST({n} - 1 + {n} % 2 AS {integer_type})"
    )


def decimal_pair_count(n: str) -> Column:
    """Return ``pair_count`` as an exact decimal; a bigint overflows beyond about 4 billion items."""
    return pair_count(n, "decimal(16, 0)")


def coverage(mean_draws: Column, n_points: Column) -> Column:
    """Return draws per resample divided by the number of point pairs; null if ``n_points < 2``."""
    n = n_points.cast("double")
    return F.when(n >= 2, mean_draws / (n * (n - 1) / 2))


def ambiguity(mean_variance: Column, mean_consensus: Column) -> Column:
    """Score how far consensus values ``m`` are from 0 or 1, given the means of ``m(1-m)`` and ``m``.

    The score is 0 when every pair is always or never co-clustered, and 1 when all pairs have the
    same consensus value. The denominator corrects for a large K pushing every value towards 0.
    Returns null if ``mean_consensus`` is null, 0 or 1.
    """
    max_variance = mean_consensus * (1 - mean_consensus)
    return F.when(max_variance > 0, F.least(mean_variance / max_variance, F.lit(1.0)))


def zero_below(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace values of magnitude below ``tolerance`` with 0 to remove floating-point noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)
