"""All-pairs similarity within a family of texts, comparing each pair once in bounded-size tiles.

Pages generated from the same template share most of their shingles, so an index cannot isolate the
similar pairs. Each such family is hash-partitioned into blocks. Each pair of blocks (a tile) is
processed in one task, where a matrix product computes all shingle intersection sizes at once. The
task emits only the edges needed to preserve the connected components.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyk import limits
from steadyk.functions.batches import group_bounds
from steadyk.llm.minhash import JaccardSimilarity, shingle_sets
from steadyk.llm.texts import map_slices
from steadyk.operators.partitioning import skew_aware_join, map_groups
from steadyk.sources.workspace import write_temp_table

# Added to each text's shingle count when sizing blocks, to bound the number of texts per block.
_TEXT_OVERHEAD = 256
_SHINGLE_BATCH_SIZE = 2048
_TILE_KEYS = ["family", "low", "high"]


def find_links_within_families(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return edges (``a``, ``b``) giving the same components as all similar pairs in a ``family``.

    Input rows also have ``doc_id``, ``text`` and the ``component`` they are already known to belong
    to. Texts in a family's largest component are not compared with each other.
    """

    def compute_shingles(batch: pa.RecordBatch) -> list:
        sets = shingle_sets(batch["text"], similarity.width)
        return [
            [shingles.tobytes() for shingles in sets],
            [len(shingles) + _TEXT_OVERHEAD for shingles in sets],
        ]

    def compare_tiles(batch: pa.RecordBatch) -> Iterator[list]:
        for start, stop in pairwise(group_bounds(batch, _TILE_KEYS)):
            yield _compare_tile(batch[start:stop], similarity)

    keep = ["family", "component", "doc_id"]
    shingles_df = write_temp_table(
        map_slices(texts, compute_shingles, "shingles binary, weight long", keep),
        "sets",
    )
    block_capacity = max(1, limits.TASK_VALUES.of(texts) // 8)
    block_counts_df = (
        shingles_df.groupBy("family", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("family")
        .agg(
            F.max(F.struct("weight", "component")).component.alias("main"),
            F.ceil(F.max("weight") / block_capacity).alias("n_main"),
            F.ceil((F.sum("weight") - F.max("weight")) / block_capacity).alias(
                "n_other"
            ),
        )
    )
    block_expr = """IF(component = main, n_other + pmod(xxhash64(doc_id), n_main),
        pmod(xxhash64(doc_id), n_other)) AS block"""
    partner_expr = (
        "explode(sequence(0, n_other - 1 + IF(component = main, 0, n_main))) AS partner"
    )
    tiled_df = (
        skew_aware_join(shingles_df, block_counts_df.filter("n_other > 0"), ["family"])
        .selectExpr("family", "doc_id", "shingles", block_expr, partner_expr)
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
    )
    return write_temp_table(
        map_groups(tiled_df, _TILE_KEYS, ["block"], compare_tiles, "a long, b long"),
        "links",
    )


def _compare_tile(tile: pa.RecordBatch, similarity: JaccardSimilarity) -> list:
    """Union-find a tile's similar pairs and link each text to the first text in its component."""
    sets = [np.frombuffer(buffer, np.uint64) for buffer in tile["shingles"].to_pylist()]
    blocks = tile["block"].to_numpy()
    roots = np.arange(len(tile))
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    if len(left) and len(right):
        sizes = np.array([*map(len, sets)])
        overlaps = _intersection_sizes(
            [sets[i] for i in left], [sets[i] for i in right]
        )
        rows, columns = np.nonzero(
            similarity.holds(overlaps, sizes[left, None] + sizes[right])
        )
        a, b = left[rows], right[columns]
        while (unmerged := roots[a] != roots[b]).any():
            a, b = roots[a[unmerged]], roots[b[unmerged]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(tile)))
    return [tile["doc_id"].take(non_roots), tile["doc_id"].take(roots[non_roots])]


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size of every pair of left and right sets."""
    common_shingles = np.intersect1d(np.concatenate(left), np.concatenate(right))
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for a, b in zip(
        _iter_indicator_matrices(left, common_shingles),
        _iter_indicator_matrices(right, common_shingles),
    ):
        overlaps += (a @ b.T).astype(np.int64)
    return overlaps


def _iter_indicator_matrices(
    sets: list[np.ndarray], vocabulary: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a set-by-shingle indicator matrix for each batch of shingles in ``vocabulary``."""
    shingles = np.concatenate(sets)
    in_vocabulary = np.isin(shingles, vocabulary)
    rows = np.repeat(np.arange(len(sets)), [*map(len, sets)])[in_vocabulary]
    batch_ids, columns = np.divmod(
        np.searchsorted(vocabulary, shingles[in_vocabulary]), _SHINGLE_BATCH_SIZE
    )
    for batch_id in np.unique(batch_ids):
        matrix = np.zeros(
            (len(sets), min(len(vocabulary), _SHINGLE_BATCH_SIZE)), np.float32
        )
        matrix[rows[batch_ids == batch_id], columns[batch_ids == batch_id]] = 1
        yield matrix
