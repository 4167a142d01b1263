"""Check whole-table scores against brute-force pairwise reference implementations."""

import numpy as np
import pytest

from steadyk import limits
from steadyk.operators import ensembles, quality
from steadyk.operators.centres import Centres
from steadyk.operators.radii import approximate_radii
from steadyk.queries import ensembles as ensemble_queries
from steadyk.queries import inputs, labelling
from tests import brute_force
from tests.brute_force import (
    make_centroids_df,
    reference_consensus_matrix,
    squared_distances,
    make_points_df,
)


@pytest.fixture
def stored(spark, odd_dir):
    """Return the valid vectors and each centroid set's cluster numbers and centroids by ``(k, h)``."""
    centroids_pdf = (
        inputs.load_centre_sets(spark, odd_dir)
        .table.toPandas()
        .sort_values("cluster_no")
    )
    centroid_sets = {
        key: (list(rows.cluster_no), np.stack(rows.centroid))
        for key, rows in centroids_pdf.groupby(["k", "h"])
    }
    return brute_force.read_valid_vectors(odd_dir).to_numpy(), centroid_sets


@pytest.fixture(params=[4000, 0], ids=["broadcast", "tiles"])
def either_plan(request, configure):
    configure({limits.BROADCAST_VALUES: request.param})


def consensus_matrix_for_k(stored, k):
    vectors, centroid_sets = stored
    return reference_consensus_matrix(
        vectors, [s[1] for key, s in centroid_sets.items() if key[0] == k]
    )


def empirical_cdf(matrix):
    values = matrix[np.triu_indices(len(matrix), 1)]
    return [np.mean(values <= decile / 10 + 1e-12) for decile in range(11)]


def test_all_pairs_scores_match_reference(spark, odd_dir, stored, either_plan):
    scores = (
        ensemble_queries.all_pairs_consensus(spark, odd_dir).toPandas().set_index("k")
    )
    stability = ensemble_queries.all_pairs_point_stability(spark, odd_dir).toPandas()
    assert np.isnan(scores.ambiguity[1])
    for k in (2, 3, 6):
        matrix = consensus_matrix_for_k(stored, k)
        values = matrix[np.triu_indices(len(matrix), 1)]
        expected = (len(values), values.mean(), brute_force.ambiguity(values))
        assert tuple(scores.loc[k])[1:] == pytest.approx(expected)
        rows = stability[stability.k == k].sort_values("point_id").fillna(0)
        np.testing.assert_allclose(rows.mean_mates, matrix.sum(axis=1) - 1)
        np.testing.assert_allclose(
            rows.stability * rows.mean_mates, (matrix**2).sum(axis=1) - 1
        )


def test_approx_cdf_matches_reference_for_few_signatures(spark, odd_dir, stored):
    rows = (
        ensemble_queries.approx_consensus_cdf(spark, odd_dir)
        .toPandas()
        .sort_values("tenth")
    )
    assert set(rows.k) == {k for k, _ in stored[1]}
    for k, cdf in rows.groupby("k").cdf:
        np.testing.assert_allclose(
            cdf, empirical_cdf(consensus_matrix_for_k(stored, k)), atol=0.01
        )


def test_approx_cdf_is_within_tolerance_for_large_ensemble(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 8))
    centroid_sets = rng.normal(size=(24, 4, 8))
    vectors[:1000] = 0
    centroids = Centres(
        make_centroids_df(spark, {(4, h): s for h, s in enumerate(centroid_sets)}),
        8,
        ["k", "h"],
    )
    points_df = make_points_df(spark, vectors)
    cdf_df = ensembles.approximate_distribution(points_df, centroids)
    cdf = [row.cdf for row in sorted(cdf_df.collect())]
    exact_matrix = reference_consensus_matrix(vectors, centroid_sets)
    assert 0 < np.abs(np.subtract(cdf, empirical_cdf(exact_matrix))).max() < 0.01
    assert cdf == sorted(cdf) and cdf[-1] == 1


def test_silhouette_matches_pairwise_reference(spark, odd_dir, stored, either_plan):
    (vectors, centroid_sets), expected = stored, {}
    pairwise_sq_dists = squared_distances(vectors, vectors)
    for key, (cluster_nos, centroids) in centroid_sets.items():
        labels = squared_distances(vectors, centroids).argmin(axis=1)
        for cluster in set(labels):
            rows, size, score = (
                pairwise_sq_dists[labels == cluster],
                np.sum(labels == cluster),
                0.0,
            )
            if size > 1 and len(set(labels)) > 1:
                a = rows[:, labels == cluster].sum(axis=1) / (size - 1)
                b = np.min(
                    [
                        rows[:, labels == c].mean(axis=1)
                        for c in set(labels) - {cluster}
                    ],
                    axis=0,
                )
                score = np.mean((b - a) / np.maximum(a, b))
            expected[*key, cluster_nos[cluster], size] = score
    actual = {
        row[:4]: row[4]
        for row in labelling.cluster_silhouette(spark, odd_dir).collect()
    }
    assert actual == pytest.approx(expected)


def test_empty_input_returns_no_scores(spark):
    points_df = make_points_df(spark, [])
    centroids = Centres(make_centroids_df(spark, {(2, 0): np.eye(2)}), 2, ["k", "h"])
    for score_fn in (
        quality.silhouette,
        quality.separation,
        ensembles.all_pairs_consensus,
    ):
        assert score_fn(points_df, centroids).isEmpty()


def test_identical_points_have_zero_within_cluster_variance(spark):
    points_df = make_points_df(spark, [[1234.5678, 0.1]] * 500 + [[-4321.1, 0.7]] * 500)
    centroids = Centres.from_vectors(spark, np.array([[1e5, 0.0], [-1e5, 0.0]]))
    row = quality.separation(points_df, centroids).first()
    assert (row.within_ss, row.variance_ratio) == (0, None)


def assert_radii(rows, vectors, cluster_nos, centroids, error):
    sq_dists = squared_distances(vectors, centroids)
    assert len(rows) == 3 * len(set(sq_dists.argmin(axis=1)))
    for row in rows:
        member_dists = np.sqrt(
            sq_dists.min(axis=1)[
                sq_dists.argmin(axis=1) == cluster_nos.index(row.cluster_no)
            ]
        )
        assert row.size == len(member_dists)
        assert np.mean(member_dists <= row.radius + 1e-9) >= row.pct / 100 - error
        assert np.mean(member_dists < row.radius - 1e-9) <= row.pct / 100 + error


def test_radii_of_stored_clusters_are_within_error_bound(
    spark, odd_dir, stored, either_plan
):
    vectors, centroid_sets = stored
    rows = labelling.approx_distance_quantiles(spark, odd_dir).collect()
    for key, centroid_set in centroid_sets.items():
        assert_radii(
            [row for row in rows if row[:2] == key], vectors, *centroid_set, error=0.005
        )


def test_radii_error_bound_holds_after_merging_summaries(spark):
    vectors = np.sort(np.random.default_rng(0).exponential(size=(40_000, 2)), axis=0)
    vectors[::3], centroid_matrix = 0, np.array([[0.5, 0.5], [5.0, 5.0]])
    points_df = make_points_df(spark, vectors)
    centroids = Centres.from_vectors(spark, centroid_matrix)
    rows = approximate_radii(points_df, centroids, [50, 90, 99], accuracy=400).collect()
    assert_radii(rows, vectors, [0, 1], centroid_matrix, error=2 / 400)
