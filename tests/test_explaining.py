import numpy as np
import pytest

from steadyk.functions.lloyd import StoppingCriteria
from steadyk.operators import explaining
from steadyk.operators.centres import Centres
from steadyk.queries.explaining import cluster_markers
from tests import brute_force
from tests.brute_force import make_centroids_df, make_points_df


def test_markers_match_one_vs_rest_statistics(spark, odd_dir):
    profiles = brute_force.read_valid_vectors(odd_dir, "wide_points", 256)
    centroids, _ = brute_force.lloyd(
        profiles, profiles.drop_duplicates().to_numpy()[:3], 0.01, 20
    )
    labels = brute_force.squared_distances(profiles, centroids).argmin(axis=1)
    rows = cluster_markers(spark, odd_dir).toPandas().sort_values("dim")
    assert set(rows.cluster_no) == set(labels)
    for cluster_no, actual in rows.groupby("cluster_no"):
        inside = profiles[labels == cluster_no]
        outside = profiles[labels != cluster_no]
        signal = (inside.mean() - outside.mean()) / (
            inside.std(ddof=0) + outside.std(ddof=0)
        )
        assert set(actual["size"]) == {len(inside)}
        expected = np.transpose([inside.mean(), outside.mean(), signal])
        np.testing.assert_allclose(
            actual[["mean_inside", "mean_outside", "signal"]], expected
        )


@pytest.mark.parametrize(
    ("n_clusters", "signals"), [(1, [None] * 2), (2, [None, -1, None, 1])]
)
def test_signal_is_null_for_single_cluster_or_zero_variance(spark, n_clusters, signals):
    points_df = make_points_df(spark, [[0, 0], [9, 2], [0, 2], [9, 4]])
    labelled_df = points_df.selectExpr("*", f"point_id % {n_clusters} AS cluster_no")
    assert [
        row.signal for row in sorted(explaining.cluster_markers(labelled_df).collect())
    ] == signals


def test_clustered_data_scores_better_than_permuted_baseline(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(200, 4)) + 10 * rng.integers(2, size=(200, 1))
    centroid_sets = {(2, h): vectors[h::100] for h in range(4)}
    init_centroids = Centres(make_centroids_df(spark, centroid_sets), 4, ["k", "h"])

    def run_structure_check(input_vectors):
        points_df = make_points_df(spark, input_vectors)
        return sorted(
            explaining.structure_check(
                points_df, init_centroids, StoppingCriteria(0.01)
            ).collect()
        )

    observed, permuted = run_structure_check(vectors)
    assert (
        observed.ambiguity == 0 < permuted.ambiguity
        and 10 * observed.sse < permuted.sse
    )
    assert run_structure_check(vectors[:3]) == []
