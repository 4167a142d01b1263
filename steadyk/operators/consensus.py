"""Summary statistics for consensus matrices (Monti, Tamayo, Mesirov and Golub, 2003).

A pair's consensus ``m`` is the fraction of runs sampling both points that put them in the same
cluster. The statistics need only the pair-count *histogram* from ``pairs.pair_histogram``, which
has a few rows per group, so window partitions over a group are bounded in size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steadyk.functions.scores import ambiguity, zero_below

# A pair co-sampled only once always looks perfectly stable, so scores require at least two runs.
MIN_COSAMPLED = 2

_CONSENSUS_EXPR = "try_divide(together, cosampled)"


def _weighted_mean_sql(value_expr: str) -> str:
    return f"try_divide(sum(n_pairs * ({value_expr})), sum(n_pairs))"


def measure(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_pairs``, ``mean_consensus`` and ``ambiguity`` for each group."""
    mean = F.expr(_weighted_mean_sql(_CONSENSUS_EXPR))
    mean_variance = F.expr(
        _weighted_mean_sql(f"{_CONSENSUS_EXPR} * (1 - {_CONSENSUS_EXPR})")
    )
    return histogram.groupBy(*keys).agg(
        F.sum("n_pairs").alias("n_pairs"),
        mean.alias("mean_consensus"),
        ambiguity(mean_variance, mean).alias("ambiguity"),
    )


def cumulative_distribution(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count and fraction ``cdf`` of pairs with ``m <= tenth / 10``, for ``tenth`` 0-10."""
    cumulative_count = "sum(IF(10 * together <= tenth * cosampled, n_pairs, 0))"
    return (
        histogram.filter("n_pairs > 0")
        .withColumn("tenth", F.explode(F.sequence(F.lit(0), F.lit(10))))
        .groupBy(*keys, "tenth")
        .agg(
            F.expr(f"{cumulative_count} AS n_pairs"),
            F.expr(f"{cumulative_count} / sum(n_pairs) AS cdf"),
        )
    )


def area_gain(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the area under the CDF per group and ``k``, and its relative gain over the previous K.

    The gain plateaus once adding clusters stops helping. ``unclear_share`` is the proportion of
    ambiguous clustering (PAC): the fraction of pairs with ``m`` strictly between 0.1 and 0.9.
    """
    is_ambiguous = "int(10 * together > cosampled AND 10 * together < 9 * cosampled)"
    k_window = Window.partitionBy(*keys).orderBy("k")
    area = F.col("area")
    prev_area = F.lag("area").over(k_window)
    gain = F.when(prev_area.isNull(), area).otherwise(
        zero_below(F.try_divide(area - prev_area, prev_area))
    )
    return (
        histogram.filter("n_pairs > 0")
        .groupBy(*keys, "k")
        .agg(
            F.expr(_weighted_mean_sql(f"1 - {_CONSENSUS_EXPR}")).alias("area"),
            F.expr(_weighted_mean_sql(is_ambiguous)).alias("unclear_share"),
        )
        .withColumns({"previous_k": F.lag("k").over(k_window), "gain": gain})
    )
