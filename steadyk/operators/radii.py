"""Approximate percentiles of each cluster's distances to its centre, using quantile sketches.

A sketch keeps a fixed number of distances at evenly spaced ranks, each weighted by the number of
distances it represents. Each task sketches the points it labels, and sketches are merged in two
stages so that no single task receives them all. Each of the two compressions adds a rank error of
at most ``1 / accuracy`` of the cluster size. This avoids sending one row per point and centre set
back to the JVM for ``percentile_approx``, which takes several times as long as the labelling.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyk.functions.batches import bounds_from_counts, group_bounds, to_matrix
from steadyk.functions.geometry import NearestCentreSearch
from steadyk.operators.assignment import assign_nearest
from steadyk.operators.centres import Centres
from steadyk.operators.partitioning import map_groups, map_partitions, build_schema

_SKETCH_SCHEMA = "slot int, values array<double>, weights array<bigint>"

# A task buffers Arrow batches until their feature columns add up to this many, then sketches them.
_MAX_BUFFERED_COLUMNS = 400

# Number of salt buckets per cluster in the first merge stage.
_LANES = 1024


def approximate_radii(
    points: DataFrame,
    centres: Centres,
    percentiles: Sequence[int],
    accuracy: int = 1000,
) -> DataFrame:
    """Return each cluster's exact ``size`` and the ``radius`` covering about ``pct`` percent of it."""
    arrays = centres.arrays
    cluster_keys = centres.names
    dim = centres.dim
    if arrays is None:
        return _aggregate_radii(
            assign_nearest(points, centres, []), cluster_keys, percentiles, accuracy
        )

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        searches = (
            NearestCentreSearch(to_matrix(batch["features"], dim)) for batch in batches
        )
        while buffered := list(
            islice(searches, math.ceil(_MAX_BUFFERED_COLUMNS / dim))
        ):
            for set_slice in arrays.sets():
                cluster_distances = _distances_by_cluster(
                    buffered, arrays.vectors[set_slice]
                )
                yield _sketches_to_columns(
                    (
                        slot,
                        *_compress_sketch(
                            np.sort(dist2), np.arange(len(dist2)) + 1, accuracy
                        ),
                    )
                    for slot, dist2 in enumerate(cluster_distances, set_slice.start)
                    if len(dist2)
                )

    def merge_and_compress(batch: pa.RecordBatch) -> Iterator[list]:
        merged = _merge_sketches(batch, ["slot", "lane"])
        yield _sketches_to_columns(
            (slot, *_compress_sketch(values, ranks, accuracy))
            for slot, values, ranks in merged
        )

    def compute_radii(batch: pa.RecordBatch) -> Iterator[list]:
        for slot, values, ranks in _merge_sketches(batch, ["slot"]):
            radii = np.sqrt(
                values[np.searchsorted(100 * ranks, np.array(percentiles) * ranks[-1])]
            )
            key_rows = arrays.names.select(cluster_keys).take([slot] * len(percentiles))
            yield [
                *key_rows.columns,
                np.array(percentiles),
                np.full(len(percentiles), ranks[-1]),
                radii,
            ]

    sketches_df = map_partitions(
        points.select("features"), build_sketches, _SKETCH_SCHEMA
    )
    sketches_df = sketches_df.withColumn("lane", F.spark_partition_id() % _LANES)
    merged_df = map_groups(
        sketches_df, ["slot", "lane"], [], merge_and_compress, _SKETCH_SCHEMA
    )
    schema = build_schema(
        centres.table, cluster_keys, "pct int, size bigint, radius double"
    )
    return map_groups(merged_df, ["slot"], [], compute_radii, schema)


def _distances_by_cluster(
    searches: list[NearestCentreSearch], centres: np.ndarray
) -> list[np.ndarray]:
    labels, dist2 = map(
        np.concatenate, zip(*(search.label(centres) for search in searches))
    )
    # Downcast so that NumPy can use a linear-time radix sort.
    order = labels.astype(np.min_scalar_type(len(centres))).argsort(stable=True)
    return np.split(dist2[order], np.bincount(labels).cumsum())


def _compress_sketch(
    values: np.ndarray, ranks: np.ndarray, accuracy: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compress ascending values and their cumulative counts to at most ``accuracy`` weighted values."""
    scaled_target_ranks = np.arange(1, accuracy + 1) * ranks[-1]
    indices = np.unique(np.searchsorted(ranks, -(-scaled_target_ranks // accuracy)))
    return values[indices], np.diff(ranks[indices], prepend=0)


def _merge_sketches(
    batch: pa.RecordBatch, keys: list[str]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Merge each group's sketches, yielding its slot, its values in ascending order and their ranks."""
    bounds = group_bounds(batch, keys)
    for group in map(batch.slice, bounds, np.diff(bounds)):
        values, weights = (
            group[name].flatten().to_numpy() for name in ("values", "weights")
        )
        order = values.argsort()
        yield group["slot"][0].as_py(), values[order], weights[order].cumsum()


def _sketches_to_columns(
    sketches: Iterable[tuple[int, np.ndarray, np.ndarray]],
) -> list:
    slots, *list_columns = zip(*sketches)
    offsets = bounds_from_counts([len(values) for values in list_columns[0]]).astype(
        np.int32
    )
    return [
        np.array(slots),
        *(pa.ListArray.from_arrays(offsets, np.concatenate(x)) for x in list_columns),
    ]


def _aggregate_radii(
    labelled_df: DataFrame,
    cluster_keys: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int,
) -> DataFrame:
    quantiles = [pct / 100 for pct in percentiles]
    radii = F.percentile_approx(F.sqrt("dist2"), quantiles, accuracy).alias("radius")
    return (
        labelled_df.groupBy(*cluster_keys)
        .agg(F.count("*").alias("size"), radii, F.lit(list(percentiles)).alias("pct"))
        .select(*cluster_keys, "size", F.inline(F.arrays_zip("pct", "radius")))
        .select(*cluster_keys, "pct", "size", "radius")
    )
