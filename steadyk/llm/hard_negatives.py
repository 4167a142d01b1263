"""Exact hard negative mining, with pruning based on the angular triangle inequality.

A hard negative has a different label from its anchor but scores nearly as high as a positive. One
that scores higher is probably mislabelled, so each positive defines a score window below its own
score. Every vector is stored with its norm and its angles to a few reference directions. These give
score bounds, first per tile and then per row, and only rows whose bounds overlap a window are
scored. A window narrows once it is full, so pruning improves as the search proceeds. Pruning is
data-dependent: it is effective for clustered vectors and saves little for uniformly spread ones.

Anchor blocks are cogrouped with index shards, so task size is bounded regardless of label skew.
Only the directions are broadcast, and each task emits only the top hits per window.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from steadyk import limits
from steadyk.functions.batches import group_bounds, table_to_batch, to_vectors
from steadyk.llm.angles import (
    MAX_SCORE,
    Tile,
    fit_directions,
    split_into_tiles,
    compute_tile_bounds,
    measure,
)
from steadyk.operators.partitioning import map_batches, map_groups, build_schema
from steadyk.operators.sampling import collect_hash_sample
from steadyk.session import get_shuffle_partitions
from steadyk.sources.workspace import write_temp_table

_TILE_ROWS = 4096

# Tile bounds use all directions; row bounds use only those most aligned with the anchor. The rest
# are nearly orthogonal to it, so checking them would cost more than the inner products they save.
_ROW_DIRECTIONS = 4

# Maximum number of vectors, and of dimensions, used to fit the reference directions.
_SAMPLE_ROWS, _SAMPLE_WIDTH = 1024, 4096

_JOIN_KEYS = ["block", "shard"]
_HIT_COLUMNS = ["anchor_id", "window_id", "id", "score"]


@dataclass(frozen=True)
class AngleIndex:
    """Vectors with their ``norm`` and ``angles``, stored both as ``rows`` and packed ``tiles``."""

    rows: DataFrame
    tiles: DataFrame
    n_shards: int


def quantize_labelled_vectors(embeddings: DataFrame, scale: float = 256) -> DataFrame:
    """Convert ``vec_id``, an integer ``label`` and ``embedding`` to ``id``, ``label`` and ``vector``.

    Each component ``x`` is quantized to the long ``floor(scale * x)``. Rows are dropped if their id,
    label or vector is null, or if any component is null, NaN or infinite.
    """
    df = embeddings.selectExpr(
        "bigint(vec_id) AS id",
        "bigint(label) AS label",
        "embedding::array<double> AS vector",
    )
    df = df.dropna().filter(F.forall("vector", lambda x: F.abs(x) < math.inf))
    return df.withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * float(scale)))
    )


def build_index(vectors: DataFrame, n_directions: int = 16) -> AngleIndex:
    """Index the output of ``quantize_labelled_vectors`` and write it to the shared workspace.

    Rows are deduplicated by id, keeping the smallest label and then the smallest vector. The
    directions are fitted on a bounded sample and affect search speed but not results.
    """
    deduplicated = vectors.groupBy("id").agg(
        F.min(F.struct("label", "vector")).alias("row")
    )
    deduplicated = deduplicated.select("id", "row.*")
    truncated = vectors.select(
        "id", F.slice("vector", 1, _SAMPLE_WIDTH).alias("vector")
    )
    sample = collect_hash_sample(truncated, vectors.count(), _SAMPLE_ROWS, "id")
    directions = fit_directions(sample["vector"], n_directions)

    def add_angles(batch: pa.RecordBatch) -> Iterator[list]:
        norms, angles = measure(batch["vector"], directions)
        yield [*batch.columns, norms, to_vectors(angles)]

    def pack_tiles(batch: pa.RecordBatch) -> Iterator[list]:
        for start, stop in pairwise(group_bounds(batch, ["shard"])):
            for tile in split_into_tiles(batch[start:stop], _TILE_ROWS):
                yield [batch["shard"][start : start + 1], [pickle.dumps(tuple(tile))]]

    schema = build_schema(
        deduplicated, deduplicated.columns, "norm double, angles array<float>"
    )
    rows = write_temp_table(map_batches(deduplicated, add_angles, schema), "angles")
    n_shards = _required_partitions(rows)
    # Sort by nearest direction so that similar vectors share a tile, which tightens its bounds.
    sharded = rows.selectExpr(
        "*",
        f"int(pmod(xxhash64(id), {n_shards})) AS shard",
        "array_position(angles, array_min(angles)) AS direction_no",
        "array_min(angles) AS angle",
    )
    tiles = map_groups(
        sharded,
        ["shard"],
        ["direction_no", "angle"],
        pack_tiles,
        "shard int, tile binary",
    )
    return AngleIndex(rows, write_temp_table(tiles, "tiles"), n_shards)


def mine_hard_negatives(
    index: AngleIndex,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    band: tuple[Fraction, Fraction] = (Fraction(50, 100), Fraction(95, 100)),
) -> DataFrame:
    """Mine training triplets for rows matching ``is_anchor``, a predicate on ``id`` and ``label``.

    Rows are ranked by descending inner product with the anchor, with ties broken by the smaller id.
    An anchor's positives are the top ``n_positives`` other rows with the same label. For each
    positive, the result has the top ``n_negatives`` rows with a different label whose scores lie
    within ``band`` times the positive's score, inclusive. The output columns are ``anchor_id``,
    ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and ``negative_score``.

    If fewer rows qualify, all of them are returned, so an anchor may have no triplets. A positive
    that scores below 0 yields none. Identical vectors with different ids are separate rows, shorter
    vectors are zero-padded, and scores are clamped to the range of a long. An empty index gives an
    empty result.
    """
    if min(n_positives, n_negatives) < 1 or not 0 <= band[0] < band[1] <= 1:
        raise ValueError(
            "needs at least one positive and negative, and a band within 0 to 1"
        )
    anchors = index.rows.filter(is_anchor)
    parallelism = anchors.sparkSession.sparkContext.defaultParallelism
    n_blocks = _required_partitions(anchors, at_least=parallelism / index.n_shards)

    full_range = F.expr(f"array(struct(id, {-MAX_SCORE} AS low, {MAX_SCORE} AS high))")
    unbounded = anchors.withColumn("windows", full_range)
    positives = _search_shards(index, unbounded, n_blocks, n_positives, same_label=True)
    positives = write_temp_table(positives, "positives")

    # Cast to a wide decimal to keep the products exact.
    (low_num, low_den), (high_num, high_den) = (
        Fraction(bound).as_integer_ratio() for bound in band
    )
    window = F.struct(
        "id",
        F.expr(
            f"(score::decimal(19) * {low_num} + {low_den - 1}) DIV {low_den} AS low"
        ),
        F.expr(f"score::decimal(19) * {high_num} DIV {high_den} AS high"),
    )
    windows = (
        positives.filter("score >= 0")
        .groupBy(F.col("anchor_id").alias("id"))
        .agg(F.collect_list(window).alias("windows"))
    )
    negatives = _search_shards(
        index, anchors.join(windows, "id"), n_blocks, n_negatives, same_label=False
    )
    scores = positives.selectExpr(
        "anchor_id", "id AS window_id", "score AS positive_score"
    )
    return negatives.join(scores, ["anchor_id", "window_id"]).selectExpr(
        "anchor_id",
        "window_id AS positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


class Shard:
    """A searchable subset of an index's tiles. ``n_scored`` counts the exact inner products."""

    def __init__(self, tiles: list[Tile]):
        self._tiles = tiles
        self._extent = compute_tile_bounds(tiles)
        self.n_scored = 0

    def search(self, anchor: dict, k: int, same_label: bool) -> Iterator[tuple]:
        """Return the top ``k`` other rows in each of the anchor's ``windows``, as ``_HIT_COLUMNS``."""
        vector = np.array(anchor["vector"], np.int64)
        norm = anchor["norm"]
        angles = np.array(anchor["angles"], np.float32)
        windows = [_TopKWindow(k, **window) for window in anchor["windows"]]
        aligned_directions = np.argsort(np.sin(angles))[:_ROW_DIRECTIONS]
        lows, highs = self._extent.score_bounds(norm, angles)
        for tile_idx in np.argsort(-(lows + highs)):
            if not (
                overlapping := [
                    w for w in windows if w.overlaps(lows[tile_idx], highs[tile_idx])
                ]
            ):
                continue
            tile = self._tiles[tile_idx]
            tile = tile.labelled(anchor["label"]) if same_label else tile
            bounds = tile.each(aligned_directions).score_bounds(
                norm, angles[aligned_directions]
            )
            eligible = (
                tile.ids != anchor["id"]
                if same_label
                else tile.labels != anchor["label"]
            )
            candidates = np.flatnonzero(
                eligible & np.any([w.overlaps(*bounds) for w in overlapping], axis=0)
            )
            scores = tile.scores(candidates, vector, norm)
            self.n_scored += len(candidates)
            above_min = np.flatnonzero(
                scores >= min(window.low for window in overlapping)
            )
            for window in overlapping:
                window.offer(tile.ids[candidates[above_min]], scores[above_min])
        return (
            (anchor["id"], w.id, *hit) for w in windows for hit in zip(w.ids, w.scores)
        )


class _TopKWindow:
    """Running top-k hits within a score range. Once full, the k-th score becomes the lower bound."""

    def __init__(self, k: int, id: int, low: int, high: int):
        self.id = id
        self._k = k
        self.low = low
        self._high = high
        self.ids = self.scores = np.empty(0, np.int64)

    def overlaps(self, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        return (highs >= self.low) & (lows <= self._high)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        in_range = np.flatnonzero(self.overlaps(scores, scores))
        if len(in_range) > self._k:
            in_range = in_range[
                scores[in_range] >= np.partition(scores[in_range], -self._k)[-self._k]
            ]
        if len(in_range):
            ids = np.append(self.ids, ids[in_range])
            scores = np.append(self.scores, scores[in_range])
            top_k = np.lexsort((ids, -scores))[: self._k]
            self.ids, self.scores = ids[top_k], scores[top_k]
            if len(top_k) == self._k:
                self.low = self.scores[-1]


def _search_shards(
    index: AngleIndex, anchors: DataFrame, n_blocks: int, k: int, same_label: bool
) -> DataFrame:
    """Return the top ``k`` hits per window across all shards, with their ``rank``."""

    def search_block(block: pa.Table, tiles: pa.Table) -> pa.Table:
        hits = []
        if len(tiles):
            shard = Shard(
                [Tile(*pickle.loads(tile.as_buffer())) for tile in tiles["tile"]]
            )
            for anchor in table_to_batch(block).to_struct_array():
                hits += shard.search(anchor.as_py(), k, same_label)
        return pa.table(
            [*np.array(hits, np.int64).reshape(-1, len(_HIT_COLUMNS)).T],
            names=_HIT_COLUMNS,
        )

    def replicate_and_group(df: DataFrame, key_col: str, n_copies: int) -> GroupedData:
        # The search is compute-heavy for its input size, so AQE must not coalesce these partitions.
        df = df.withColumn(
            key_col, F.explode(F.sequence(F.lit(0), F.lit(n_copies - 1)))
        )
        return df.repartition(
            get_shuffle_partitions(df.sparkSession), *_JOIN_KEYS
        ).groupBy(*_JOIN_KEYS)

    blocks = anchors.withColumn("block", F.expr(f"int(pmod(xxhash64(id), {n_blocks}))"))
    hits = (
        replicate_and_group(blocks, "shard", index.n_shards)
        .cogroup(replicate_and_group(index.tiles, "block", n_blocks))
        .applyInArrow(
            search_block, ", ".join(f"{name} bigint" for name in _HIT_COLUMNS)
        )
    )
    rank_window = Window.partitionBy("anchor_id", "window_id").orderBy(
        F.desc("score"), "id"
    )
    return hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _required_partitions(df: DataFrame, at_least: float = 1) -> int:
    """Return the number of partitions needed to keep indexed rows within the per-task size limit."""
    n_values = df.agg(F.sum(F.size("vector") + F.size("angles"))).first()[0] or 0
    return math.ceil(max(n_values / limits.TASK_VALUES.of(df), at_least))
