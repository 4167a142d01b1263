"""Exact-size random samples that depend only on the seed and the point ids.

For each resample, every point gets a seeded 64-bit hash of its ``point_id`` (see ``ticket``). A
subsample consists of the points with the lowest hashes. Sampling is independent of row order and
partitioning, so a retried task draws the same rows.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steadyk import limits
from steadyk.functions.batches import group_bounds, table_to_batch
from steadyk.operators.partitioning import (
    broadcast_join_if_small,
    map_groups,
    filter_by_keys,
    build_schema,
)

DEFAULT_SEED = 42

# Target number of points per bootstrap bucket.
_BUCKET_POINTS = 4096

# Maximum number of quotas, one per bucket and resample, sent to every bootstrap task (32 MB). Not
# configurable, because the bucketing determines which rows a given seed draws.
_MAX_QUOTA_ROWS = 4_000_000


def ticket(seed: int, purpose: str, *columns: str | Column) -> Column:
    """Return a seeded, uniform 64-bit hash of ``columns``.

    Rows that differ only in a final bigint column never collide.
    """
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), *columns)


def small_sample(points: DataFrame, size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Draw the first resample of ``subsample`` in a single scan.

    ``size`` must be small enough for every task to send that many rows to a single task.
    """
    _validate_sampling_args(size, 1)
    return points.orderBy(ticket(seed, "subsample", F.lit(0), "point_id")).limit(size)


def collect_hash_sample(
    df: DataFrame, n_rows: int, size: int, *columns: str
) -> pa.RecordBatch:
    """Collect approximately ``size`` rows, and never more, selected by a hash of ``columns``.

    Unlike selecting the lowest hashes, this filter is evaluated locally, so unsampled rows never
    leave their task.
    """
    sampled = df.filter(
        F.pmod(ticket(0, "rough", *columns), F.lit(max(n_rows, 1))) < size
    )
    return table_to_batch(sampled.limit(size).toArrow())


def subsample(
    points: DataFrame,
    n_points: int,
    size: int,
    n_resamples: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw independent samples ``h`` of exactly ``min(size, n_points)`` distinct points each."""
    _validate_sampling_args(size, n_resamples)
    size = min(size, n_points)
    params = {"n_points": n_points, "sample_size": size, "n_resamples": n_resamples}
    points_with_params = points.withColumns(
        {name: F.lit(value) for name, value in params.items()}
    )
    return subsample_groups(points_with_params, [], size, seed).drop(*params)


def subsample_groups(
    points: DataFrame,
    keys: Sequence[str],
    max_sample_size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Subsample each group using its ``n_points``, ``sample_size`` and ``n_resamples`` columns.

    A hash value predicts its rank to within a few square roots of the sample size, so most points
    are filtered out during the scan. Samples that fit in one task are then ranked in full. For
    larger ones, only hashes near the cutoff are ranked, to avoid shuffling the sampled points.
    """
    resample_keys = [*keys, "h"]
    size = F.col("sample_size")
    expected_rank = (F.col("_ticket") / 2.0**64 + 0.5) * F.col("n_points")
    # A rank deviates by more than this margin with probability below 1e-21 (Chernoff bound).
    margin = 10 * F.sqrt(size) + 100
    candidates = (
        points.withColumn(
            "h", F.explode(F.sequence(F.lit(0), F.col("n_resamples") - 1))
        )
        .withColumn("_ticket", ticket(seed, "subsample", "h", "point_id"))
        .filter(expected_rank <= size + margin)
    )
    hash_window = Window.partitionBy(*resample_keys).orderBy("_ticket")
    if max_sample_size <= limits.TASK_ROWS.of(points) // 10:
        sampled = candidates.withColumn("_rank", F.row_number().over(hash_window))
        return sampled.filter(F.col("_rank") <= size).drop("_ticket", "_rank")

    near_cutoff = F.when(expected_rank >= size - margin, F.col("_ticket")).alias(
        "_ticket"
    )
    cutoffs = (
        candidates.groupBy(*resample_keys, "sample_size", near_cutoff)
        .count()
        .withColumn("_rank", F.sum("count").over(hash_window))
        .filter(F.col("_rank") == size)
        .select(*resample_keys, F.col("_ticket").alias("_cutoff"))
    )
    sampled = broadcast_join_if_small(candidates, cutoffs, resample_keys).filter(
        "_ticket <= _cutoff"
    )
    return sampled.select(*points.columns, "h")


def bootstrap(
    points: DataFrame,
    n_points: int,
    size: int,
    n_resamples: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Make exactly ``size`` draws with replacement per resample: ``h``, ``point_id``, ``times``.

    Ids are hashed into a bounded number of buckets. A multinomial draw allocates each resample's
    draws to the buckets, and tasks then sample within their buckets, so the result is exactly
    uniform. The ids are shuffled once regardless of the number of resamples.
    """
    _validate_sampling_args(size, n_resamples)
    n_buckets = max(
        1, min(math.ceil(n_points / _BUCKET_POINTS), _MAX_QUOTA_ROWS // n_resamples)
    )
    bucket = F.pmod(ticket(seed, "bootstrap", "point_id"), F.lit(n_buckets))
    ids = points.select(bucket.alias("bucket"), "point_id")

    bucket_counts = ids.groupBy("bucket").count().toArrow().sort_by("bucket")
    buckets = bucket_counts["bucket"].to_numpy()
    counts = bucket_counts["count"].to_numpy()
    quotas = np.zeros((n_resamples, 0), dtype=np.int64)
    if len(buckets):
        rng = np.random.default_rng([seed % 2**64, n_buckets])
        quotas = rng.multinomial(size, counts / counts.sum(), n_resamples)
    sampled_buckets = pa.table({"bucket": buckets[quotas.any(axis=0)]})
    if len(sampled_buckets) < len(buckets) / 2:
        ids = filter_by_keys(
            ids, points.sparkSession.createDataFrame(sampled_buckets), ["bucket"]
        )

    def sample_within_buckets(batch: pa.RecordBatch) -> Iterator[list]:
        bounds = group_bounds(batch, ["bucket"])
        for start, bucket_size in zip(bounds, np.diff(bounds)):
            bucket_id = batch["bucket"][start].as_py()
            rng = np.random.default_rng([seed % 2**64, bucket_id])
            for h, quota in enumerate(quotas[:, np.searchsorted(buckets, bucket_id)]):
                draw_counts = np.bincount(rng.integers(bucket_size, size=quota))
                sampled_idx = np.flatnonzero(draw_counts)
                yield [
                    np.full(len(sampled_idx), h),
                    batch["point_id"].take(start + sampled_idx),
                    draw_counts[sampled_idx],
                ]

    schema = f"h int, {build_schema(ids, ['point_id'])}, times bigint"
    return map_groups(ids, ["bucket"], ["point_id"], sample_within_buckets, schema)


def sample_initial_centres(
    members: DataFrame, keys: Sequence[str], ks: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """For each group and K, sample K distinct members in random order as ``cluster_no`` 0 to K-1.

    ``members`` has one row per group and ``point_id``. A group with fewer than K members produces
    no rows for that K.
    """
    run_window = Window.partitionBy(*keys, "k")
    rank = F.row_number().over(
        run_window.orderBy(ticket(seed, "start", *keys, "k", "point_id"))
    )
    return (
        members.withColumn("k", F.explode(F.lit(list(ks))))
        .withColumn("_place", rank)
        # A constant bound lets Spark keep only the top-ranked rows before the shuffle.
        .filter(F.col("_place") <= max(ks))
        .withColumn("_leaders", F.count("*").over(run_window))
        .filter("_place <= k AND k <= _leaders")
        .select(*keys, "k", (F.col("_place") - 1).alias("cluster_no"), "point_id")
    )


def _validate_sampling_args(size: int, n_resamples: int) -> None:
    if size < 0:
        raise ValueError(f"sample size must not be negative: {size}")
    if n_resamples < 1:
        raise ValueError(f"at least one resample is needed: {n_resamples}")
