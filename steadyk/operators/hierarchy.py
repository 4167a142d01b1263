"""Agglomerative clustering of each consensus matrix, with the leaf order for its heat map.

The consensus between two clusters is pooled over their point pairs: the co-clustered count divided
by the co-sampled count. Points start as singletons, a cluster's id is its lowest point id, and the
two clusters with the highest consensus merge; ties go to the highest ids. The linkage is reducible
(pooling never improves a match), so merging reciprocal nearest neighbours in any order produces
the same tree.

Point pairs are never materialised. A group whose labels and workload fit in one task is processed
locally. Larger groups are split into blocks. Tiles (block pairs) find each cluster's best match in
other blocks, each block applies the merges those matches cannot invalidate, and the process repeats
on the pooled counts.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyk import limits
from steadyk.functions.batches import group_bounds
from steadyk.functions.linkage import LabelCounts, ClusterMatch
from steadyk.functions.scores import pair_count
from steadyk.operators.partitioning import (
    skew_aware_join,
    map_groups,
    with_row_number,
    build_schema,
    split_by_size,
    exclusive_running_sum,
    with_exclusive_running_sum,
)
from steadyk.sources.workspace import checkpoint, write_temp_table

# Distributed merge steps are expensive, so the per-task cell limit is far above that for pair counting.
_CELLS_FACTOR = 100

_COUNT_COLUMNS = ["node", "run", "cluster_no", "n"]
_TREE_COLUMNS = [
    "point_id",
    "parent_id",
    "merge_consensus",
    "size",
    "root_id",
    "offset",
]
_STEP_SCHEMA = (
    "point_id bigint, parent_id bigint, merge_consensus double, size bigint, root_id bigint, "
    "offset bigint, rival struct<share: double, id: bigint>"
)


def consensus_hierarchy(labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the merge tree, with one row per point and its ``position`` in the heat map.

    Each row records that the cluster of ``size`` points starting at this position was appended to
    cluster ``parent_id`` at exactly ``merge_consensus``. Clusters that were never co-clustered
    remain separate roots, ordered by id, with both columns null. Splitting the order before every
    row whose ``merge_consensus`` is null or below a threshold gives the flat clusters at that
    threshold.
    """
    counts = labels.selectExpr(
        *keys, "point_id AS node", "h AS run", "cluster_no", "1L AS n", "1L AS size"
    )
    small_groups, large_groups = _split_by_workload(counts, keys)
    order_cols = ["root_id", "offset"]
    single_block = small_groups.selectExpr(
        "*", "0 AS block", "struct(0d AS share, 0L AS id) AS rival"
    )
    trees = _merge_in_blocks(single_block, keys)
    trees = trees.withColumn(
        "position", exclusive_running_sum(F.lit(1), keys, order_cols)
    )
    if large_groups is not None:
        large_trees = with_exclusive_running_sum(
            _merge_large_groups(large_groups, keys),
            keys,
            order_cols,
            F.lit(1),
            "position",
        )
        trees = trees.select(large_trees.columns).union(large_trees)
    return trees.select(
        *keys, "point_id", "position", "parent_id", "merge_consensus", "size"
    )


def cut_hierarchy(
    tree: DataFrame, keys: Sequence[str], min_consensus: float
) -> DataFrame:
    """Cut the tree at ``min_consensus`` and assign each point its flat ``cluster_no``.

    Clusters are numbered from 0 in heat map order.
    """
    is_cluster_start = F.expr(
        f"int(merge_consensus IS NULL OR merge_consensus < {min_consensus}d)"
    )
    numbered = with_row_number(
        checkpoint(tree), keys, ["position"], "_opened", step=is_cluster_start
    )
    cluster_no = (
        (F.col("_opened") + is_cluster_start - 1).cast("int").alias("cluster_no")
    )
    return numbered.select(*keys, "point_id", cluster_no)


def heat_map(labels: DataFrame, keys: Sequence[str], n_bands: int = 32) -> DataFrame:
    """Sort each consensus matrix by leaf order and bin it into a grid of evenly sized bands.

    Returns one row per ``band_i <= band_j``, with the exact ``cosampled`` and ``together`` pair
    counts and their ratio ``consensus``. With fewer points than bands, each point gets its own band.
    """
    tree = write_temp_table(consensus_hierarchy(labels, keys), "tree")
    sizes = tree.groupBy(*keys).agg(
        F.count("*").alias("n_points"),
        F.expr(f"int(least(count(*), {n_bands})) AS n_bands"),
    )
    bands = skew_aware_join(tree, sizes, keys).selectExpr(
        *keys, "point_id", "int(position * n_bands DIV n_points) AS band", "n_bands"
    )
    distinct_labels = labels.select(*keys, "h", "point_id", "cluster_no").distinct()
    run_keys = [*keys, "n_bands", "h"]
    # Rows with a null label hold the totals for the whole run.
    band_counts = (
        skew_aware_join(distinct_labels, bands, [*keys, "point_id"])
        .withColumn("label", F.explode(F.array("cluster_no", F.lit(None))))
        .groupBy(*run_keys, "label", "band")
        .count()
        .groupBy(*run_keys, "label")
        .agg(F.map_from_entries(F.collect_list(F.struct("band", "count"))).alias("n"))
    )
    within_band_pairs = F.when(F.expr("band_i = band_j"), pair_count("n[band_i]"))
    n_pairs = F.zeroifnull(within_band_pairs.otherwise(F.expr("n[band_i] * n[band_j]")))
    return (
        band_counts.withColumn("band_i", F.expr("explode(sequence(0, n_bands - 1))"))
        .withColumn("band_j", F.expr("explode(sequence(band_i, n_bands - 1))"))
        .groupBy(*keys, "band_i", "band_j")
        .agg(
            F.sum(F.when(F.isnull("label"), n_pairs).otherwise(0)).alias("cosampled"),
            F.sum(F.when(F.isnotnull("label"), n_pairs).otherwise(0)).alias("together"),
        )
        .withColumn("consensus", F.try_divide("together", "cosampled"))
    )


def _read_label_counts(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, LabelCounts]]:
    """Deduplicate the batch, then yield each group's clusters (one row each) and label counts."""
    batch = batch.take(group_bounds(batch, [*keys, *_COUNT_COLUMNS])[:-1])
    for start, stop in pairwise(group_bounds(batch, keys)):
        rows = batch.slice(start, stop - start)
        counts = LabelCounts(*(rows[name].to_numpy() for name in _COUNT_COLUMNS))
        yield rows.take(group_bounds(rows, ["node"])[:-1]), counts


def _merge_in_blocks(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build each block's merge forest, keeping ``rival`` only where it is the best match."""
    block_keys = [*keys, "block"]

    def merge_blocks(batch: pa.RecordBatch) -> Iterator[list]:
        for nodes, label_counts in _read_label_counts(batch, block_keys):
            external_matches = [
                *map(
                    ClusterMatch,
                    *(field.to_numpy() for field in nodes["rival"].flatten()),
                )
            ]
            discard_match = [
                not m.share or m < label_counts.best(i)[0]
                for i, m in enumerate(external_matches)
            ]
            forest, ids = (
                label_counts.agglomerate(nodes["size"].to_numpy(), external_matches),
                label_counts.ids,
            )
            indices = np.arange(len(ids))
            is_root = forest.parent == indices
            merge_columns = (
                pa.array(c, mask=is_root) for c in (ids[forest.parent], forest.share)
            )
            match_column = nodes["rival"].take(
                pa.array(indices, mask=np.array(discard_match))
            )
            tree_columns = [
                ids,
                *merge_columns,
                forest.size,
                ids[forest.root],
                forest.offset,
            ]
            yield [*nodes.select(keys).columns, *tree_columns, match_column]

    return map_groups(
        counts,
        block_keys,
        _COUNT_COLUMNS,
        merge_blocks,
        build_schema(counts, keys, _STEP_SCHEMA),
    )


def _add_cross_block_matches(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each cluster's best match in other blocks, comparing blocks on their shared runs."""
    tile_keys = [*keys, "low", "high"]

    def find_best_matches(batch: pa.RecordBatch) -> Iterator[list]:
        for nodes, label_counts in _read_label_counts(batch, tile_keys):
            blocks = nodes["block"].to_numpy()
            other_block_masks = {block: blocks != block for block in set(blocks)}
            matches = (
                label_counts.best(i, other_block_masks[block])[0]
                for i, block in enumerate(blocks)
            )
            yield [
                *nodes.select([*keys, "node"]).columns,
                *map(np.array, zip(*matches)),
            ]

    run_blocks = counts.selectExpr(*keys, "run", "block AS other").distinct()
    tiles = (
        skew_aware_join(counts, run_blocks, [*keys, "run"])
        .filter("block != other")
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
    )
    schema = build_schema(counts, [*keys, "node"], "share double, id bigint")
    best_matches = (
        map_groups(tiles, tile_keys, _COUNT_COLUMNS, find_best_matches, schema)
        .groupBy(*keys, "node")
        .agg(F.max(F.struct("share", "id")).alias("rival"))
    )
    match_or_default = F.expr("coalesce(rival, struct(0d AS share, 0L AS id))")
    return skew_aware_join(counts, best_matches, [*keys, "node"], "left").withColumn(
        "rival", match_or_default
    )


def _run_merge_step(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the forest of within-block merges and reciprocal best matches across blocks."""
    # Ties are broken by descending id, so blocks are assigned in that order.
    row_counts = (
        counts.groupBy(*keys, "node").count().withColumn("turn", F.bitwise_not("node"))
    )
    blocks = with_exclusive_running_sum(
        row_counts, keys, ["turn"], F.col("count"), "ahead"
    ).selectExpr(
        *keys, "node", f"ahead DIV {max(1, limits.TASK_ROWS.of(counts))} AS block"
    )
    counts = write_temp_table(
        skew_aware_join(counts, blocks, [*keys, "node"]), "label-counts"
    )
    forest = write_temp_table(
        _merge_in_blocks(_add_cross_block_matches(counts, keys), keys), "merges"
    )

    reverse_matches = forest.filter("rival IS NOT NULL").selectExpr(
        *keys, "rival.id AS point_id", "point_id AS partner", "size AS partner_size"
    )
    paired = forest.withColumn("partner", F.col("rival.id"))
    is_child = "partner_size IS NOT NULL AND partner < point_id"
    return paired.join(
        reverse_matches, [*keys, "point_id", "partner"], "left"
    ).selectExpr(
        *keys,
        "point_id",
        f"IF({is_child}, partner, parent_id) AS parent_id",
        f"IF({is_child}, rival.share, merge_consensus) AS merge_consensus",
        f"IF({is_child}, size, size + coalesce(partner_size, 0)) AS size",
        f"IF({is_child}, partner, root_id) AS root_id",
        f"IF({is_child}, partner_size, offset) AS offset",
    )


def _merge_large_groups(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the full forest for large groups. Each step applies at least the best remaining merge."""
    counts, tree = counts.distinct(), None
    while True:
        step = write_temp_table(_run_merge_step(counts, keys), "merges")
        tree = (
            step
            if tree is None
            else write_temp_table(_extend_forest(tree, step, keys), "tree")
        )
        if step.filter("parent_id IS NOT NULL").isEmpty():
            return tree
        roots = step.filter("parent_id IS NULL").selectExpr(
            *keys, "root_id AS node", "size"
        )
        pooled_counts = (
            skew_aware_join(
                counts,
                step.selectExpr(*keys, "point_id AS node", "root_id"),
                [*keys, "node"],
            )
            .groupBy(*keys, F.col("root_id").alias("node"), "run", "cluster_no")
            .agg(F.sum("n").alias("n"))
        )
        counts = write_temp_table(
            skew_aware_join(pooled_counts, roots, [*keys, "node"]), "label-counts"
        )


def _extend_forest(tree: DataFrame, step: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Extend ``tree`` with the forest ``step``, whose leaves are the roots of ``tree``."""
    root_updates = step.select(
        *keys,
        F.col("point_id").alias("root_id"),
        F.struct(*_TREE_COLUMNS).alias("above"),
    )
    return skew_aware_join(tree, root_updates, [*keys, "root_id"]).selectExpr(
        *keys,
        "point_id",
        *(
            f"IF(point_id = root_id, above.{name}, {name}) AS {name}"
            for name in _TREE_COLUMNS[1:4]
        ),
        "above.root_id",
        "offset + above.offset AS offset",
    )


def _split_by_workload(
    counts: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split groups into small and large by memory (label count) and time (squared run sizes)."""
    max_labels = limits.TASK_ROWS.of(counts)
    max_cells = _CELLS_FACTOR * limits.TASK_CELLS.of(counts)
    exceeds_limits = (F.sum("count") > max_labels) | (
        F.sum(F.pow("count", 2)) > max_cells
    )
    groups = counts.groupBy(*keys, "run").count().groupBy(*keys)
    return split_by_size(
        counts, keys, 0, groups.agg(exceeds_limits.cast("int").alias("count"))
    )
