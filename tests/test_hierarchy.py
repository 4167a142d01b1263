from collections import Counter
from itertools import combinations_with_replacement

import pytest

from steadyk import limits
from steadyk.operators.hierarchy import consensus_hierarchy, cut_hierarchy
from steadyk.queries import logged_consensus
from tests.brute_force import (
    LABEL_SCHEMA,
    build_merge_tree,
    pair_counts,
    run_sql,
    table,
)
from tests.test_consensus import make_noisy_labels


def read_label_groups(input_dir):
    sql = """SELECT study_id, k, list([0, h, point_id, cluster_no]) AS labels
        FROM memberships WHERE cluster_no IS NOT NULL GROUP BY ALL"""
    return [tuple(row.values()) for row in run_sql(sql, input_dir).to_pylist()]


def with_duplicate_points(labels, group_id):
    duplicates = [(0, h, -1 - i, cluster) for _, h, i, cluster in labels if i % 2]
    return [(group_id, *row[1:]) for row in labels + duplicates]


def assert_trees_are_exact(spark, groups):
    rows = [row for labels in groups for row in labels]
    actual_df = consensus_hierarchy(table(spark, rows + rows[::7], LABEL_SCHEMA), ["g"])
    expected = [
        (labels[0][0], *node) for labels in groups for node in build_merge_tree(labels)
    ]
    assert sorted(actual_df.collect()) == sorted(expected)


def test_merge_order_and_heights_match_reference(spark):
    cases = [
        (40, 12, 0.7, 0.1),
        (41, 4, 0.5, 0.3),
        (42, 30, 0.1, 0.5),
        (9, 1, 1, 0),
        (1, 2, 1, 0),
    ]
    assert_trees_are_exact(
        spark,
        [with_duplicate_points(make_noisy_labels(*c), g) for g, c in enumerate(cases)],
    )


def test_distributed_trees_match_reference(spark, configure):
    configure({limits.TASK_ROWS: 40, "spark.sql.shuffle.partitions": 2})
    cases = [(20, 4, 0.7, 0.15), (21, 5, 0.4, 0.3), (22, 3, 1, 0.2), (5, 2, 1, 0)]
    assert_trees_are_exact(
        spark,
        [with_duplicate_points(make_noisy_labels(*c), g) for g, c in enumerate(cases)],
    )


def test_logged_run_trees_and_heatmaps_match_reference(spark, odd_dir):
    expected_nodes, expected_cells = [], []
    for study_id, k, labels in read_label_groups(odd_dir):
        tree = build_merge_tree(labels)
        expected_nodes += [(study_id, k, *node) for node in tree]
        n_bins = min(32, len(tree))
        bin_by_point = {
            point: position * n_bins // len(tree) for point, position, *_ in tree
        }
        n_coclustered, n_cosampled = Counter(), Counter()
        for (_, i, j), (coclustered, cosampled) in pair_counts(labels).items():
            cell = tuple(sorted((bin_by_point[i], bin_by_point[j])))
            n_coclustered[cell], n_cosampled[cell] = (
                n_coclustered[cell] + coclustered,
                n_cosampled[cell] + cosampled,
            )
        for cell in combinations_with_replacement(range(n_bins), 2):
            consensus = (
                n_coclustered[cell] / n_cosampled[cell] if n_cosampled[cell] else None
            )
            expected_cells.append(
                (study_id, k, *cell, n_cosampled[cell], n_coclustered[cell], consensus)
            )
    assert sorted(
        logged_consensus.consensus_hierarchy(spark, odd_dir).collect()
    ) == sorted(expected_nodes)
    assert sorted(
        logged_consensus.consensus_heatmap(spark, odd_dir).collect()
    ) == sorted(expected_cells)


def test_single_high_consensus_pair_does_not_chain_clusters(spark):
    rows = [(0, h, point, point) for h in range(20) for point in (1, 2)]
    rows += [(0, 20, 0, 0), (0, 20, 1, 0), (0, 21, 0, 0), (0, 21, 2, 0)]
    tree_df = consensus_hierarchy(table(spark, rows, LABEL_SCHEMA), ["g"])
    assert [row.merge_consensus for row in sorted(tree_df.collect())] == [
        None,
        1 / 21,
        1,
    ]
    assert sorted(cut_hierarchy(tree_df, ["g"], 0.5).collect()) == [
        (0, 0, 0),
        (0, 1, 1),
        (0, 2, 0),
    ]


@pytest.mark.parametrize("n_points", [60, 900])
def test_cut_hierarchy_recovers_stable_clusters(spark, n_points):
    labels = make_noisy_labels(n_points, 24, drawn_share=0.8, noise=0.05) + [
        (0, 99, -1, 0)
    ]
    tree_df = consensus_hierarchy(table(spark, labels, LABEL_SCHEMA), ["g"])
    clusters = (
        cut_hierarchy(tree_df, ["g"], 0.4)
        .toPandas()
        .groupby("cluster_no")
        .point_id.agg(set)
    )
    assert sorted(clusters, key=min) == [
        {-1},
        *(set(range(i, n_points, 3)) for i in range(3)),
    ]


def test_consensus_partition_recovers_clusters_for_most_stable_k(spark, tmp_path):
    noise_by_k = {2: 0.9, 3: 0.05, 4: 0.6}
    rows = [
        (k, *row)
        for k, noise in noise_by_k.items()
        for row in make_noisy_labels(30, 15, 0.8, noise)
    ]
    schema = "k int, study_id bigint, h int, point_id bigint, cluster_no int"
    table(spark, [*rows, (2, 1, 0, 5, 0)], schema).write.parquet(
        f"{tmp_path}/memberships.parquet"
    )
    actual = logged_consensus.consensus_partition(spark, str(tmp_path)).toPandas()
    assert set(zip(actual.study_id, actual.k)) == {(0, 3)}
    clusters = actual.groupby("cluster_no").point_id.agg(set)
    assert sorted(clusters, key=min) == [set(range(i, 30, 3)) for i in range(3)]
