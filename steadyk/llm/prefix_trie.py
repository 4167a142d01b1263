"""Prefix trie of conversations, built by van Emde Boas recursion.

A trie is split at half its height, and each prefix that reaches the split gets a node id. The upper
half is a single trie of half the height, and the lower half is a forest of such tries attached to
those nodes. All subtries are stored in one table, so a single recursive call builds them in
parallel. As the recursion unwinds, each lower forest's totals are propagated to the nodes above
the split. The recursion depth is therefore logarithmic in the length of the longest conversation.

Each row represents one turn of one conversation and holds that conversation's contribution to its
node's totals. Very long conversations and very common prefixes are never collected into a single
task, and texts are replaced with 128-bit hashes on read.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steadyk import limits
from steadyk.functions.batches import group_bounds
from steadyk.llm.texts import to_list_array
from steadyk.operators.partitioning import (
    broadcast_join_if_small,
    skew_aware_join,
    map_batches,
    map_partitions,
    with_row_number,
)
from steadyk.sources.workspace import write_temp_table

_HASH_COLUMNS = ["hash_0", "hash_1"]
_TOTAL_COLUMNS = ["n_leaves", "saved_tokens"]


@dataclass(frozen=True)
class PrefixTrie:
    """The distinct conversation prefixes and the mapping from conversations to prefixes.

    ``nodes`` has one row per distinct prefix of ``depth`` turns, with the root at depth 0.
    ``n_convs`` counts the conversations that share the prefix, ``conv_id`` is their minimum id, and
    ``n_ends`` counts those that end at the node. ``node_id`` depends only on the turns, so it is
    comparable across corpora. ``parent_id`` and ``parent_conv_id`` are null for the root.
    ``n_children`` counts the distinct next turns. ``n_leaves`` and ``saved_tokens`` are totals over
    the node's subtree: the number of leaves, and the tokens saved by processing each node once.

    ``paths`` has one row per ``conv_id`` and ``depth``, with the ``node_id`` and ``is_end``.
    """

    nodes: DataFrame
    paths: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
) -> PrefixTrie:
    """Build a trie from ``turns``, with columns ``conv_id``, ``turn``, ``role`` and ``text``.

    ``conversations`` can supply additional ``conv_id`` values; those without turns end at the root.
    ``tokens`` is the size of a turn and defaults to the number of code points in its text.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and then text. A null role
    or text is treated as empty, duplicate rows count as separate turns, and rows with a null
    ``conv_id`` are dropped. Texts are hashed in full regardless of length. If there are no
    conversations, the trie has no nodes, not even a root.
    """
    steps = write_temp_table(_build_steps(turns, conversations, tokens), "turns")
    max_depth = steps.agg(F.max("depth")).first()[0] or 0
    # A trie's last level is never a split point, so reserve one level below the deepest turn.
    height = 1 << (max_depth + 1).bit_length()
    placeholder_cols = (
        "binary(NULL) AS node_id",
        "binary(NULL) AS parent_id",
        "false AS is_end",
    )
    trie, partial_totals = _build_subtries(
        steps.selectExpr("*", *placeholder_cols), height
    )

    totals = partial_totals.groupBy("node_id").agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )
    child_counts = trie.nodes.groupBy(F.col("parent_id").alias("node_id")).count()
    parents = trie.nodes.selectExpr("node_id AS parent_id", "conv_id AS parent_conv_id")
    nodes = trie.nodes.join(totals, "node_id").join(child_counts, "node_id", "left")
    nodes = skew_aware_join(nodes, parents, ["parent_id"], "left").selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "zeroifnull(count) AS n_children",
        *_TOTAL_COLUMNS,
        "n_ends",
        "node_id",
        "parent_id",
    )
    return PrefixTrie(nodes, trie.paths)


def with_turns(trie: PrefixTrie, turns: DataFrame) -> DataFrame:
    """Return the non-root nodes with the ``role`` and ``text`` of their last turn.

    ``turns`` must be the corpus the trie was built from. The result is that corpus with shared
    prefixes deduplicated.
    """
    valid_turns = (
        turns.select("conv_id", "turn", "role", "text")
        .dropna(subset="conv_id")
        .fillna("")
    )
    numbered_turns = with_row_number(
        valid_turns, ["conv_id"], ["turn", "role", "text"], "place"
    )
    last_turns = numbered_turns.selectExpr(
        "conv_id", "place + 1 AS depth", "role", "text"
    )
    return trie.nodes.join(last_turns, ["conv_id", "depth"])


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a checksum of the conversations ending at each node.

    The checksum is the SHA-256 of their comma-separated decimal ids in ascending order. Long id
    lists are sorted and serialised in evenly sized range partitions. Only the hashing is
    sequential, and it streams over the serialised chunks, so no list is held in memory in full.
    """

    def serialise_ids(batch: pa.RecordBatch) -> Iterator[list]:
        bounds = group_bounds(batch, ["node_id"])
        ids = to_list_array(batch["conv_id"].cast(pa.string()), bounds)
        yield [*batch.take(bounds[:-1]).columns, pc.binary_join(ids, ",")]

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, str]]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for node_id, chunks in groupby(rows, itemgetter("node_id")):
            digest = hashlib.sha256(next(chunks)["ids"])
            for chunk in chunks:
                digest.update(b"," + chunk["ids"])
            yield node_id, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            [*map(list, zip(*rows))] for rows in batched(iter_digests(batches), 4096)
        )

    ends = trie.paths.filter("is_end").select("node_id", "conv_id")
    ends = ends.repartitionByRange(*ends.columns).sortWithinPartitions(*ends.columns)
    id_chunks = map_batches(
        ends, serialise_ids, "node_id binary, first bigint, ids binary"
    )
    id_chunks = id_chunks.repartition("node_id").sortWithinPartitions(
        "node_id", "first"
    )
    digests = map_partitions(
        id_chunks, hash_partition, "node_id binary, ends_sha256 string"
    )
    return (
        trie.nodes.join(digests, "node_id", "left")
        .fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])
        .select(*trie.nodes.columns, "ends_sha256")
    )


def _build_steps(
    turns: DataFrame, conversations: DataFrame | None, tokens: Column | None
) -> DataFrame:
    """Return each turn's ``depth``, size and hash, plus an empty root step per conversation."""
    turns = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
        F.zeroifnull(F.length("text") if tokens is None else tokens)
        .cast("long")
        .alias("tokens"),
        F.xxhash64("conv_id", "turn").alias("slot"),
    ).filter("conv_id IS NOT NULL")
    # Shuffle a turn's text only when it is needed as a tie-breaker.
    duplicate_keys = turns.groupBy("slot").count().filter("count > 1")
    hashed_turns = broadcast_join_if_small(
        turns, duplicate_keys, ["slot"], "left"
    ).selectExpr(
        "conv_id",
        "turn",
        "IF(count > 1, struct(role, text), NULL) AS tie_break",
        "unhex(md5(concat(length(role), ':', role, text))) AS digest",
        "tokens",
    )
    turn_counts = turns.groupBy("conv_id").count()
    numbered_turns = with_row_number(
        hashed_turns, ["conv_id"], ["turn", "tie_break"], "place", turn_counts
    )

    conv_ids = turns.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(
            conversations.select(F.col("conv_id").cast("long")).dropna()
        )
    roots = conv_ids.distinct().selectExpr(
        "conv_id", "0L AS depth", "X'' AS digest", "0L AS tokens"
    )
    steps = roots.union(
        numbered_turns.selectExpr("conv_id", "place + 1", "digest", "tokens")
    )
    hash_exprs = (
        f"xxhash64({seed}, depth, digest) AS {name}"
        for seed, name in enumerate(_HASH_COLUMNS)
    )
    return steps.selectExpr("conv_id", "depth", "tokens", *hash_exprs)


def _build_subtries(steps: DataFrame, height: int) -> tuple[PrefixTrie, DataFrame]:
    """Build all subtries of the given height, each from the steps that share a ``parent_id``.

    Also returns each step's contribution to its node's totals within that subtrie.
    """
    if height == 1:
        return _build_single_node_tries(steps)
    trie, partial_totals = _build_subtries(
        _split_at_midpoint(steps, height), height // 2
    )
    return trie, _propagate_totals(partial_totals, height)


def _split_at_midpoint(steps: DataFrame, height: int) -> DataFrame:
    """Assign an id to the last node of each upper half and make it the lower half's parent."""
    local_depth = F.col("depth") % height
    half_height = height // 2
    upper_hashes = {
        f"upper_{name}": F.bit_xor(F.when(local_depth < half_height, F.col(name)))
        for name in _HASH_COLUMNS
    }
    aggregated = _with_aggregates(steps, height, deepest=F.max("depth"), **upper_hashes)
    split_node_id = F.unhex(F.md5(F.concat_ws(":", F.hex("parent_id"), *upper_hashes)))
    is_split_node = local_depth == half_height - 1
    updated_cols = {
        "node_id": F.when(is_split_node, split_node_id).otherwise(F.col("node_id")),
        "parent_id": F.when(local_depth >= half_height, split_node_id).otherwise(
            F.col("parent_id")
        ),
        "is_end": F.when(is_split_node, F.expr("depth = deepest")).otherwise(
            F.col("is_end")
        ),
    }
    return aggregated.withColumns(updated_cols).select(steps.columns)


def _build_single_node_tries(steps: DataFrame) -> tuple[PrefixTrie, DataFrame]:
    """Build the tries of height 1, attributing each node's totals to its minimum ``conv_id``."""
    steps = write_temp_table(steps.drop(*_HASH_COLUMNS), "paths")
    nodes = steps.groupBy("node_id", "parent_id", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if("is_end").alias("n_ends"),
        F.max("tokens").alias("tokens"),
    )
    nodes = write_temp_table(nodes, "nodes")
    node_totals = nodes.selectExpr(
        "conv_id",
        "depth",
        "bigint(n_ends = n_convs) AS n_leaves",
        "(n_convs - 1) * tokens AS saved_tokens",
    )
    paths = steps.select("conv_id", "depth", "node_id", "is_end")
    partial_totals = paths.join(node_totals, ["conv_id", "depth"], "left").fillna(
        0, _TOTAL_COLUMNS
    )
    return PrefixTrie(nodes, paths), partial_totals.drop("is_end")


def _propagate_totals(partial_totals: DataFrame, height: int) -> DataFrame:
    """Add the totals at the root of each lower subtrie to its ancestors in the upper half."""
    local_depth = F.col("depth") % height
    half_height = height // 2
    lower_totals = {
        f"lower_{name}": F.sum(F.when(local_depth == half_height, F.col(name)))
        for name in _TOTAL_COLUMNS
    }
    updated_totals = {
        name: F.col(name)
        + F.zeroifnull(F.when(local_depth < half_height, F.col(f"lower_{name}")))
        for name in _TOTAL_COLUMNS
    }
    return (
        _with_aggregates(partial_totals, height, **lower_totals)
        .withColumns(updated_totals)
        .select(partial_totals.columns)
    )


def _with_aggregates(steps: DataFrame, height: int, **aggregates: Column) -> DataFrame:
    """Add aggregates over each conversation's steps within a subtrie of the given height.

    Heights that fit in one task use window functions and share a single shuffle. Larger heights
    are aggregated separately and joined back.
    """
    task_height = 1 << (max(1, limits.TASK_ROWS.of(steps)).bit_length() - 1)
    steps = steps.withColumn("storey", F.expr(f"depth DIV {height}"))
    if height > task_height:
        steps = write_temp_table(steps, "steps")
        join_keys = ["conv_id", "storey"]
        agg_cols = (expr.alias(name) for name, expr in aggregates.items())
        return skew_aware_join(
            steps, steps.groupBy(join_keys).agg(*agg_cols), join_keys
        )
    depth_bucket = F.expr(f"depth DIV {task_height}")
    window = Window.partitionBy("conv_id", depth_bucket, "storey")
    agg_cols = {name: expr.over(window) for name, expr in aggregates.items()}
    return steps.repartition("conv_id", depth_bucket).withColumns(agg_cols)
