"""Exact top-k inner product search for any number of queries and candidates.

Queries are hash-partitioned into blocks and candidates into shards, and each (block, shard) pair
is processed in one task. The task computes matrix products tile by tile, keeping only each query's
top k. Per-shard results are merged by tree aggregation, so no task holds more than ``fan_in`` lists
per query. Nothing is broadcast, and scores outside the top k are discarded within their tile.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyk.functions.batches import bounds_from_counts, bounds_from_keys, group_bounds
from steadyk.llm.columns import named
from steadyk.llm.texts import to_list_array
from steadyk.operators.partitioning import map_groups

_TILE_QUERIES, _TILE_CANDIDATES = 256, 4096
_INT64_INFO = np.iinfo(np.int64)

# Ids in ascending order, and a matrix with one vector per row.
Tile = tuple[np.ndarray, np.ndarray]


def quantize(
    df: DataFrame,
    scale: float = 256,
    id_column: str = "vec_id",
    column: str = "embedding",
) -> DataFrame:
    """Return ``id`` and ``vector``, with each component quantized to ``floor(scale * x)`` as a long.

    Rows are dropped if the id or vector is null, or if any component is null, NaN or infinite.
    """
    vectors_df = df.select(
        named(id_column).cast("long").alias("id"),
        named(column).cast("array<double>").alias("vector"),
    )
    is_valid = F.col("id").isNotNull() & F.forall(
        "vector", lambda x: F.abs(x) < math.inf
    )
    quantized = F.transform("vector", lambda x: F.floor(x * float(scale)))
    return vectors_df.filter(is_valid).withColumn("vector", quantized)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_values: int = 1 << 22,
    fan_in: int = 64,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs must be in the format returned by ``quantize``. Each task holds about
    ``block_values`` vector components from each input. Ranks start at 1, with ties broken by the
    smaller id. A query never matches its own id, and gets all other candidates if there are fewer
    than ``k``. Duplicate ids are resolved by keeping the lexicographically smallest vector. Shorter
    vectors are zero-padded, and scores are clamped to the range of a long. The result is empty if
    either input is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    n_blocks = _count_blocks(queries, block_values)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_shards = max(_count_blocks(candidates, block_values), parallelism // n_blocks)

    def search_batch(batch: pa.RecordBatch) -> Iterator[list]:
        for start, stop in pairwise(group_bounds(batch, ["block", "shard"])):
            group = batch.slice(start, stop - start)
            n_candidates = group["is_query"].false_count
            if 0 < n_candidates < len(group):
                shard = [*_tiles(group.slice(0, n_candidates), _TILE_CANDIDATES)]
                for ids, vectors in _tiles(group.slice(n_candidates), _TILE_QUERIES):
                    hits = _search_shard(ids, vectors, shard, k)
                    yield [ids, pa.repeat(group["shard"][0], len(ids)), hits]

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        return df.selectExpr(
            "id",
            "vector",
            f"{bucket_col == 'block'} AS is_query",
            f"int(pmod(xxhash64(id), {n_buckets})) AS {bucket_col}",
            f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}",
        )

    replicated_df = bucket_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).unionByName(
        bucket_and_replicate(candidates, "shard", n_shards, "block", n_blocks)
    )
    schema = "query_id bigint, shard bigint, hits array<struct<loss: bigint, vec_id: bigint>>"
    hits_df = map_groups(
        replicated_df,
        ["block", "shard"],
        ["is_query", "id", "vector"],
        search_batch,
        schema,
    )
    while n_shards > 1:
        top_hits = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias(
            "hits"
        )
        hits_df = hits_df.groupBy(
            "query_id", F.expr(f"shard DIV {fan_in} AS shard")
        ).agg(top_hits)
        n_shards = math.ceil(n_shards / fan_in)
    return hits_df.selectExpr(
        "query_id", "posexplode(sort_array(hits)) AS (place, hit)"
    ).selectExpr("query_id", "place + 1 AS rank", "hit.vec_id", "-hit.loss AS score")


def _count_blocks(vectors_df: DataFrame, block_values: int) -> int:
    n_values = vectors_df.agg(F.sum(F.size("vector") + 1)).first()[0]
    return math.ceil((n_values or 1) / block_values)


def _tiles(batch: pa.RecordBatch, max_rows: int) -> Iterator[Tile]:
    """Split a batch sorted by id into tiles, keeping only the first row for each id.

    Vector lengths within a tile differ by less than a factor of two, so one very long vector does
    not inflate the padding of the others.
    """
    batch = batch.take(bounds_from_keys(len(batch), [batch["id"].to_numpy()])[:-1])
    lengths = batch["vector"].value_lengths().to_numpy()
    _, length_buckets = np.frexp(lengths)
    for bucket in np.unique(length_buckets):
        bucket_indices = np.flatnonzero(length_buckets == bucket)
        for tile_indices in np.split(
            bucket_indices, range(max_rows, len(bucket_indices), max_rows)
        ):
            tile = batch.take(tile_indices)
            value_mask = (
                np.arange(lengths[tile_indices].max()) < lengths[tile_indices, None]
            )
            matrix = np.zeros(value_mask.shape, np.int64)
            matrix[value_mask] = tile["vector"].flatten().to_numpy()
            yield tile["id"].to_numpy(), matrix


def _search_shard(
    query_ids: np.ndarray, queries: np.ndarray, shard: list[Tile], k: int
) -> pa.ListArray:
    """Return the top ``k`` hits in a shard for each query in a tile; ``loss`` is the negated score."""
    best_scores = best_ids = np.empty((len(queries), 0), np.int64)
    for ids, candidates in shard:
        n_dims = min(queries.shape[1], candidates.shape[1])
        scores = _exact_products(queries[:, :n_dims], candidates[:, :n_dims])
        scores[query_ids[:, None] == ids] = _INT64_INFO.min
        scores, top_ids = _select_top_k(scores, np.broadcast_to(ids, scores.shape), k)
        merged = np.hstack([best_scores, scores]), np.hstack([best_ids, top_ids])
        id_order = np.argsort(merged[1], axis=1)
        best_scores, best_ids = _select_top_k(
            *(np.take_along_axis(x, id_order, 1) for x in merged), k
        )
    is_valid = best_scores > _INT64_INFO.min
    hits = pa.StructArray.from_arrays(
        [-best_scores[is_valid], best_ids[is_valid]], ["loss", "vec_id"]
    )
    return to_list_array(hits, bounds_from_counts(is_valid.sum(axis=1)))


def _exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute all inner products, in float64 if every partial sum fits 53 bits, else Python ints."""
    a = left.astype(np.float64)
    b = right.astype(np.float64)
    if np.abs(a).sum(axis=1).max() * np.abs(b).max(initial=0) < 2.0**53:
        return (a @ b.T).astype(np.int64)
    products = left.astype(object) @ right.astype(object).T
    return np.clip(products, -_INT64_INFO.max, _INT64_INFO.max).astype(np.int64)


def _select_top_k(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select each row's top ``k`` scores in input order, without sorting; earlier entries win ties."""
    if scores.shape[1] <= k:
        return scores, ids
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    selected = is_above | (
        is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )
    return scores[selected].reshape(-1, k), ids[selected].reshape(-1, k)
