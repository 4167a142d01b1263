"""Consensus statistics relative to the clusters of each group's first run, its *anchor*.

Implements the cluster and item consensus of Monti, Tamayo, Mesirov and Golub (2003). When a group
fits in one task, that task derives the anchor from the group's labels. A large group is joined
with its anchor first, which also filters out the labels that are irrelevant to it.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyk.functions.batches import sum_by_key
from steadyk.functions.pair_counts import DIAGONAL, TileBatch
from steadyk.operators.pairs import (
    LargeGroups,
    ReducerOutput,
    PairReducer,
    split_by_workload,
)
from steadyk.operators.partitioning import (
    broadcast_join_if_small,
    skew_aware_join,
    filter_by_keys,
)
from steadyk.sources.workspace import checkpoint


def cluster_consensus(labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the size and the mean and minimum pairwise consensus of each anchor cluster."""
    fields = "cluster_no int, size bigint, summed double, least double"
    reducer = PairReducer(_aggregate_by_cluster, fields)
    small, large = split_by_workload(labels, keys)
    totals = reducer.on_small(small, keys)
    if large is not None:
        members = broadcast_join_if_small(
            large, _get_anchor_labels(large, keys), [*keys, "point_id"]
        )
        groups = LargeGroups(members, keys, merge_twins=True, carry=["anchor"])
        totals = totals.unionByName(reducer.on_large(groups))
    return totals.groupBy(*keys, "cluster_no").agg(
        F.sum("size").alias("size"),
        F.expr(
            "try_divide(sum(summed), sum(size) / 2 * (sum(size) - 1)) AS mean_consensus"
        ),
        F.min("least").alias("min_consensus"),
    )


def item_consensus(labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each point's mean consensus with the co-sampled members of each anchor cluster."""
    fields = "point_id bigint, cluster_no int, n_partners bigint, summed double"
    reducer = PairReducer(_aggregate_by_point, fields)
    small, large = split_by_workload(labels, keys)
    totals = reducer.on_small(small, keys)
    if large is not None:
        with_anchor = broadcast_join_if_small(
            large, _get_anchor_labels(large, keys), [*keys, "point_id"], "left"
        )
        overlapping_runs = filter_by_keys(
            with_anchor, with_anchor.filter("anchor IS NOT NULL"), [*keys, "h"]
        )
        groups = LargeGroups(overlapping_runs, keys, merge_twins=True, carry=["anchor"])
        by_representative = (
            reducer.on_large(groups)
            .groupBy(*keys, F.col("point_id").alias("stand_in"), "cluster_no")
            .agg(
                F.sum("n_partners").alias("n_partners"), F.sum("summed").alias("summed")
            )
        )
        by_point = skew_aware_join(
            groups.twins(), by_representative, [*keys, "stand_in"]
        )
        totals = totals.unionByName(by_point.select(totals.columns))
    return totals.selectExpr(
        "* EXCEPT (summed)", "summed / n_partners AS mean_consensus"
    )


def _get_anchor_labels(labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the points of each group's first run, with their cluster label as ``anchor``."""
    first_runs = labels.groupBy(*keys).agg(F.min("h").alias("h"))
    members = filter_by_keys(labels, first_runs, [*keys, "h"])
    return checkpoint(
        members.selectExpr(*keys, "point_id", "cluster_no AS anchor").distinct()
    )


def _encode_anchor_clusters(tiles: TileBatch) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode each point's anchor cluster as (codes, cluster numbers); -1 means none."""
    points = tiles.points
    if "anchor" in points.column_names:
        anchor = points["anchor"]
    else:
        run = points["run"].to_numpy()
        is_later_run = run > np.minimum.reduceat(run, tiles.tile_starts)[tiles.tile_of]
        anchor = pa.array(points["cluster_no"].to_numpy(), mask=is_later_run)
    encoded = anchor.dictionary_encode()
    return encoded.indices.fill_null(-1).to_numpy(), encoded.dictionary


def _aggregate_by_cluster(tiles: TileBatch) -> ReducerOutput:
    """Yield one row per anchor member, aggregating the within-cluster pairs where it comes first."""
    codes, cluster_nos = _encode_anchor_clusters(tiles)
    weight = tiles.points["weight"].to_numpy()
    consensus_sum = np.zeros(len(codes))
    min_consensus = np.full(len(codes), np.inf)
    for cells in tiles.cells():
        same_cluster = np.flatnonzero(
            (codes[cells.i] == codes[cells.j]) & (codes[cells.i] >= 0)
        )
        i, j, coclustered, cosampled = (column[same_cluster] for column in cells)
        n_partners = np.where(i == j, (weight[j] - 1) / 2, weight[j])
        np.add.at(consensus_sum, i, weight[i] * n_partners * (coclustered / cosampled))
        np.minimum.at(min_consensus, i, coclustered / cosampled)
    # A point appears in several tiles but on the diagonal of only one, so count it only there.
    size = weight * (tiles.points["side"].to_numpy() == DIAGONAL)
    members = np.flatnonzero(codes >= 0)
    min_consensus = pa.array(
        min_consensus[members], mask=np.isinf(min_consensus[members])
    )
    yield members, [
        cluster_nos.take(codes[members]),
        size[members],
        consensus_sum[members],
        min_consensus,
    ]


def _aggregate_by_point(tiles: TileBatch) -> ReducerOutput:
    codes, cluster_nos = _encode_anchor_clusters(tiles)
    weight = tiles.points["weight"].to_numpy()
    partial_sums = []
    for i, j, coclustered, cosampled in tiles.cells() if len(cluster_nos) else ():
        for point, partner, selected in (
            (i, j, codes[j] >= 0),
            (j, i, (codes[i] >= 0) & (i != j)),
        ):
            selected = np.flatnonzero(selected)
            point = point[selected]
            partner = partner[selected]
            consensus = coclustered[selected] / cosampled[selected]
            n = weight[partner] - (point == partner)
            partial_sums.append(
                sum_by_key(point * len(cluster_nos) + codes[partner], n, n * consensus)
            )
    if partial_sums:
        flat_keys, n_partners, consensus_sum = sum_by_key(
            *map(np.concatenate, zip(*partial_sums))
        )
        point, cluster = np.divmod(flat_keys, len(cluster_nos))
        point_ids = tiles.points["point_id"].take(point)
        yield point, [point_ids, cluster_nos.take(cluster), n_partners, consensus_sum]
