import numpy as np
import pytest

from steadyk.functions.lloyd import StoppingCriteria
from steadyk.operators.kmeans import fit_centres, init_first_k
from steadyk.operators.principal import PrincipalComponents
from tests.brute_force import make_blobs, make_points_df, read_valid_vectors


def test_preserves_low_variance_component_with_large_mean_and_tree_aggregation(spark):
    samples = np.random.default_rng(0).normal(size=(900, 3)) * [1e4, 1e-3, 0]
    rotated = samples @ np.linalg.qr(np.arange(9.0).reshape(3, 3) ** 2).Q + 1e7
    model = PrincipalComponents.fit(
        make_points_df(spark, rotated).repartition(20), 3, 10
    )
    expected = (
        np.linalg.svd(samples - samples.mean(axis=0), compute_uv=False)[:2] ** 2 / 900
    )
    np.testing.assert_allclose(model.variances, expected, rtol=1e-4)
    np.testing.assert_allclose(model.mean, rotated.mean(axis=0))


def test_saved_model_projects_points_for_clustering(spark, tmp_path):
    points_df = make_points_df(spark, make_blobs(90, dim=20))
    PrincipalComponents.fit(points_df, 20, 2).save(spark, str(tmp_path))
    projected_df = PrincipalComponents.load(spark, str(tmp_path)).project(points_df)
    fit_df = fit_centres(
        projected_df, init_first_k(projected_df, 2, 3), StoppingCriteria(0.0)
    )
    assert [row.size for row in fit_df.collect()] == [30] * 3


@pytest.mark.parametrize("n", [0, 1, 5])
def test_zero_variance_input_has_no_components(spark, tmp_path, n):
    points_df = make_points_df(spark, np.full((n, 4), 0.1))
    model = PrincipalComponents.fit(points_df, 4, 2)
    model.save(spark, str(tmp_path))
    assert model.project(points_df).collect() == []
