import numpy as np
import pytest

from steadyk.operators.summaries import SummaryTree
from tests.brute_force import (
    make_blobs,
    squared_distances,
    lloyd,
    make_points_df,
    read_valid_vectors,
)


def assert_tree_totals_match(tree, vectors):
    """Assert that the root aggregates all vectors and each internal node its two children."""
    assert tree.sizes[0] == len(vectors) == tree.leaves()[0].sum()
    np.testing.assert_allclose(tree.means[0], vectors.mean(axis=0), atol=1e-9)
    np.testing.assert_allclose(
        tree.scatters[0], len(vectors) * vectors.var(axis=0).sum()
    )
    for node in set(tree.parents[1:]):
        sizes, means, scatters = (
            x[tree.parents == node] for x in [*vars(tree).values()][1:]
        )
        assert len(sizes) == 2 and sizes.min() > 0 and sizes.sum() == tree.sizes[node]
        np.testing.assert_allclose(
            sizes @ means / sizes.sum(), tree.means[node], atol=1e-9
        )
        between_scatter = sizes @ squared_distances(means, tree.means[[node]])
        np.testing.assert_allclose(
            scatters.sum() + between_scatter, tree.scatters[node]
        )


def test_totals_are_exact_and_costs_are_within_bounds(spark):
    vectors = np.vstack([make_blobs(3000, dim=3), np.zeros((1500, 3)), [[1e4, 0, 0]]])
    tree = SummaryTree.of(
        make_points_df(spark, vectors).repartition(18), 3, max_leaves=50
    )
    assert len(tree.parents) == 99
    assert_tree_totals_match(tree, vectors)

    (fitted_centres,) = tree.fit([4, 51])
    for centres in (fitted_centres, vectors[:30], vectors[:1]):
        lower, upper = tree.cost_bounds(centres)
        assert (
            lower
            <= squared_distances(vectors, centres).min(axis=1).sum()
            <= upper * (1 + 1e-12)
        )
    reference_centres, _ = lloyd(vectors, vectors[[0, 1, 2, -1]], 0, 50)
    assert (
        tree.cost_bounds(fitted_centres)[1]
        <= 1.01 * squared_distances(vectors, reference_centres).min(axis=1).sum()
    )


def test_stored_tree_merges_new_points(spark, tmp_path):
    old_vectors = make_blobs(500)
    new_vectors = make_blobs(300, seed=1) + 40
    SummaryTree.of(make_points_df(spark, old_vectors), 2, 20).to_table(
        spark
    ).write.parquet(f"{tmp_path}/tree")
    stored = SummaryTree.from_table(spark.read.parquet(f"{tmp_path}/tree"), 2)
    merged = stored.merged(
        SummaryTree.of(make_points_df(spark, new_vectors), 2, 20), max_leaves=20
    )
    assert len(merged.leaves()[0]) == 20
    assert_tree_totals_match(merged, np.vstack([old_vectors, new_vectors]))


@pytest.mark.parametrize("n", [0, 400])
def test_handles_empty_or_all_duplicate_input(spark, n):
    tree = SummaryTree.of(make_points_df(spark, np.full((n, 2), 0.1)), 2)
    assert tree.to_table(spark).collect() == [(0, None, True, n, [0.1, 0.1], 0)][:n]
    assert len([*tree.fit([1, 2])]) == min(n, 1)
