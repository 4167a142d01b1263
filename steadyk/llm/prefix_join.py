"""Sort-merge range join between strings and their prefixes.

In byte order, the strings that share a prefix form an interval, and any two such intervals are
either nested or disjoint. Both sides are therefore sorted together and merged in a single pass that
keeps a stack of open prefixes. The data is range-partitioned into roughly equal row counts. Each
prefix is replicated only to the ranges its interval overlaps, and hot keys are salted across all
the ranges they span. Neither side is broadcast, so both can be arbitrarily large.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyk.functions.batches import spans
from steadyk.llm.columns import pack_columns, unpack_columns
from steadyk.llm.texts import to_objects
from steadyk.operators.partitioning import map_batches, map_partitions, build_schema
from steadyk.operators.sampling import collect_hash_sample
from steadyk.session import get_shuffle_partitions

# Range partitioning truncates keys to this length to bound the sample. The merge uses full keys.
_SAMPLE_KEY_BYTES = 128
_SAMPLES_PER_RANGE = 20

# This byte never occurs in UTF-8, so appending it gives an upper bound for a prefix's interval.
_UPPER_SENTINEL = b"\xff"


def prefix_join(rows: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the ``rows`` whose ``key`` starts with a key in ``prefixes``, adding ``matches``.

    ``prefixes`` must have unique ``key`` values, each with a non-null ``match``. ``matches`` is
    ordered from the shortest prefix to the longest. All columns of ``rows`` except ``key`` are
    retained, and null keys never match. Both inputs are scanned more than once, so persist them if
    they are expensive to compute.
    """
    passthrough_cols = [name for name in rows.columns if name != "key"]
    combined_df = (
        rows.select("key", pack_columns(passthrough_cols))
        .unionByName(prefixes.select("key", "match"), allowMissingColumns=True)
        .filter("key IS NOT NULL")
        .withColumns(
            {"key": F.col("key").cast("binary"), "salt": F.xxhash64("key", "kept")}
        )
    )
    n_ranges = get_shuffle_partitions(rows.sparkSession)
    partitioned_df = _assign_ranges(
        combined_df, _sample_range_boundaries(combined_df, n_ranges)
    ).repartitionById(n_ranges, "range_no")
    sorted_df = partitioned_df.sortWithinPartitions("key", F.isnull("match")).select(
        "key", "match", "kept"
    )
    schema = build_schema(
        combined_df, ["kept"], f"matches array<{dict(combined_df.dtypes)['match']}>"
    )
    return unpack_columns(
        map_partitions(sorted_df, _merge_sorted_range, schema), "matches"
    )


def _sample_range_boundaries(combined_df: DataFrame, n_ranges: int) -> list[bytes]:
    """Return key quantiles from a bounded sample. They affect load balancing, not the result."""
    truncated_df = combined_df.select(
        "salt", F.substring("key", 1, _SAMPLE_KEY_BYTES).alias("head")
    )
    sample = collect_hash_sample(
        truncated_df, combined_df.count(), _SAMPLES_PER_RANGE * n_ranges, "salt"
    )
    sorted_keys = sorted(sample["head"].to_pylist())
    return [
        sorted_keys[len(sorted_keys) * i // n_ranges]
        for i in range(1, n_ranges)
        if sorted_keys
    ]


def _assign_ranges(combined_df: DataFrame, boundaries: list[bytes]) -> DataFrame:
    """Assign each row one ``range_no``, and replicate each prefix to every range it overlaps."""

    def assign_batch(batch: pa.RecordBatch) -> Iterator[list]:
        is_prefix = batch["match"].is_valid().to_numpy(zero_copy_only=False)
        truncated_keys = [key[:_SAMPLE_KEY_BYTES] for key in to_objects(batch["key"])]
        upper_bounds = (
            key + _UPPER_SENTINEL if is_prefix_key else key
            for key, is_prefix_key in zip(truncated_keys, is_prefix)
        )
        first_range = np.array([bisect_left(boundaries, key) for key in truncated_keys])
        n_overlapping = (
            np.array([bisect_right(boundaries, bound) for bound in upper_bounds])
            - first_range
            + 1
        )
        first_range += np.where(is_prefix, 0, batch["salt"].to_numpy() % n_overlapping)
        n_copies = np.where(is_prefix, n_overlapping, 1)
        yield [
            *batch.take(np.arange(len(batch)).repeat(n_copies)).columns,
            spans(first_range, n_copies),
        ]

    return map_batches(
        combined_df,
        assign_batch,
        build_schema(combined_df, combined_df.columns, "range_no int"),
    )


def _merge_sorted_range(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Match rows to prefixes in one sorted range. Prefixes must precede rows with the same key."""
    stack: list[tuple[bytes, object]] = []
    for batch in batches:
        matched_indices, matches = [], []
        entries = zip(to_objects(batch["key"]), batch["match"].to_pylist())
        for row_index, (key, match) in enumerate(entries):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if match is not None:
                stack.append((key, match))
            elif stack:
                matched_indices.append(row_index)
                matches.append([match for _, match in stack])
        if matched_indices:
            yield [
                batch["kept"].take(matched_indices),
                pa.array(matches, pa.list_(batch["match"].type)),
            ]
