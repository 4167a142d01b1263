"""Partitioning, join and window helpers for data with skewed keys."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from steadyk import limits
from steadyk.functions.batches import rebatch_by_group
from steadyk.session import get_shuffle_partitions
from steadyk.sources.workspace import checkpoint


def build_schema(df: DataFrame, columns: Sequence[str], *extra_fields: str) -> str:
    """Build a DDL schema from the given columns of ``df``, followed by ``extra_fields``."""
    dtypes = dict(df.dtypes)
    return ", ".join(
        [*(f"`{name}` {dtypes[name]}" for name in columns), *filter(None, extra_fields)]
    )


def union_all(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, skipping any that are None."""
    return reduce(DataFrame.unionByName, (df for df in dfs if df is not None))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions to use every core; otherwise return it unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def count_table_values(
    df: DataFrame, dim: int = 0, sizes: DataFrame | int | None = None
) -> int:
    """Count the values in ``df``, assuming ``dim`` coordinates per row in addition to its columns.

    Passing a ``sizes`` DataFrame, in the format ``split_by_size`` takes, avoids counting the rows.
    """
    n_rows = (
        sizes.agg(F.sum("count")).first()[0]
        if isinstance(sizes, DataFrame)
        else df.count()
    )
    return (n_rows or 0) * (len(df.columns) + dim)


def choose_num_partitions(df: DataFrame, n_values: int) -> int:
    """Return ``get_shuffle_partitions``, or more if a task would exceed ``PARTITION_VALUES``."""
    min_partitions = math.ceil(n_values / max(1, limits.PARTITION_VALUES.of(df)))
    return max(get_shuffle_partitions(df.sparkSession), min_partitions)


def scatter(df: DataFrame, keys: Sequence[str], n_values: int = 0) -> DataFrame:
    """Repartition by ``keys`` before a step that does far more work per byte than a scan.

    These partitions must not be coalesced by size, so the partition count is explicit and the keys
    are hashed to keep Spark from reusing an earlier shuffle on the same keys. The partition count
    scales with ``n_values``, the total number of values in ``df``, if the caller provides it.
    """
    return df.repartition(choose_num_partitions(df, n_values), F.xxhash64(*keys))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[list]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches; it must yield column lists matching ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if len(batch)):
            yield pa.record_batch(columns, names=arrow_schema.names).cast(arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[list]], schema: str
) -> DataFrame:
    """Like ``map_partitions``, but apply ``func`` to one batch at a time."""
    return map_partitions(
        df,
        lambda batches: (columns for batch in batches for columns in func(batch)),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[list]],
    schema: str,
    n_values: int = 0,
) -> DataFrame:
    """Apply ``func`` to sorted batches of complete groups. The caller must bound the group size.

    Unlike ``applyInArrow``, this passes hundreds of small groups per call, so Python call overhead
    does not grow with the number of groups. See ``scatter`` for ``n_values``.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in rebatch_by_group(batches, keys):
            yield from func(batch)

    sorted_df = scatter(df, keys, n_values).sortWithinPartitions(*keys, *sort_cols)
    return map_partitions(sorted_df, process_partition, schema)


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, allowing Spark to split hot keys.

    Adaptive query execution broadcasts ``lookup_df`` if its measured size allows. Otherwise it
    splits the skewed partitions of ``df``, but only if the join does not share its shuffles with
    an upstream or downstream aggregation. The extra hash key gives the join its own shuffles.
    """
    key_hash = F.xxhash64(*keys)
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup_df))
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def broadcast_join_if_small(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join a narrow, probably small ``lookup_df``, falling back to ``skew_aware_join``.

    The size is measured eagerly, because Spark would otherwise shuffle ``df`` before learning it.
    """
    broadcast_df = limits.try_broadcast(lookup_df)
    if broadcast_df is None:
        return skew_aware_join(df, checkpoint(lookup_df), keys, how)
    return df.join(broadcast_df, list(keys), how)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose keys occur in ``keys_df``, without shuffling them if there are few keys."""
    return broadcast_join_if_small(
        df, keys_df.select(*keys).distinct(), keys, "left_semi"
    )


def split_by_size(
    df: DataFrame, keys: Sequence[str], limit: int, sizes: DataFrame | int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups that fit in one task and larger groups (None if absent).

    Pass ``sizes`` to use in place of row counts: either a DataFrame of the keys and a ``count``, or
    a single size for all groups.
    """
    if isinstance(sizes, int):
        return (df, None) if sizes <= limit else (df.limit(0), df)
    sizes = df.groupBy(*keys).count() if sizes is None else sizes
    large_keys_df = sizes.where(F.col("count") > limit).select(*keys)
    broadcast_df = limits.try_broadcast(large_keys_df)
    if broadcast_df is not None and broadcast_df.isEmpty():
        return df, None
    large_keys_df = checkpoint(large_keys_df) if broadcast_df is None else broadcast_df
    return skew_aware_join(df, large_keys_df, keys, "left_anti"), skew_aware_join(
        df, large_keys_df, keys, "left_semi"
    )


def exclusive_running_sum(
    value: Column, keys: Sequence[str], sort_cols: Sequence[str]
) -> Column:
    """Sum ``value`` over the preceding rows of each group. Groups must be of bounded size."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value).over(window) - value


def with_exclusive_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``exclusive_running_sum`` as ``output_col``, for groups of any size.

    Groups are range-partitioned into evenly sized ranges. One window runs within each range, and
    another over the totals of a group's ranges.
    """
    # Range boundaries are sampled, so checkpoint to give both reads the same partitioning.
    ranged_df = df.repartitionByRange(*keys, *sort_cols).withColumn(
        "_range", F.spark_partition_id()
    )
    ranged_df = checkpoint(ranged_df)
    range_keys = [*keys, "_range"]
    offsets_df = (
        ranged_df.groupBy(*range_keys)
        .agg(F.sum(value).alias("_start"))
        .withColumn("_start", exclusive_running_sum(F.col("_start"), keys, ["_range"]))
    )
    return (
        ranged_df.join(offsets_df, range_keys)
        .withColumn(
            output_col,
            F.col("_start") + exclusive_running_sum(value, range_keys, sort_cols),
        )
        .drop("_range", "_start")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    output_col: str,
    sizes: DataFrame | None = None,
    step: Column | None = None,
) -> DataFrame:
    """Number each group's rows from 0, without sending a large group through a single task.

    The number increases after each row by that row's ``step``, which defaults to 1.
    """
    step = F.lit(1) if step is None else step
    small_df, large_df = split_by_size(df, keys, limits.TASK_ROWS.of(df), sizes)
    numbered_df = small_df.withColumn(
        output_col, exclusive_running_sum(step, keys, sort_cols)
    )
    if large_df is None:
        return numbered_df
    return numbered_df.unionByName(
        with_exclusive_running_sum(large_df, keys, sort_cols, step, output_col)
    )
