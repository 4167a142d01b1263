import numpy as np
import pandas as pd
import pytest

from steadyk.operators.centres import Centres
from steadyk.operators.mixture import Mixture, fit_mixture, fit_mixtures
from tests.brute_force import make_blobs, make_points_df, read_valid_vectors


def reference_em(points, init_means):
    """Run EM and return per-point responsibilities by cluster number, log densities and the pass count."""
    identity = np.eye(points.shape[1])
    log_likelihoods = []
    model = {
        cluster_no: (1 / len(init_means), mean, identity)
        for cluster_no, mean in init_means.items()
    }
    for n_passes in range(21):
        weighted_log_probs = [
            np.log(weight / np.sqrt(np.linalg.det(2 * np.pi * cov)))
            - ((points - mean) @ np.linalg.inv(cov) * (points - mean)).sum(axis=1) / 2
            for weight, mean, cov in model.values()
        ]
        log_density = np.logaddexp.reduce(weighted_log_probs)
        responsibilities = dict(zip(model, np.exp(weighted_log_probs - log_density)))
        log_likelihoods.append(log_density.mean())
        if n_passes and log_likelihoods[-1] - log_likelihoods[-2] <= 0.001:
            break
        model = {
            cluster_no: (
                w.mean(),
                mean,
                (w * (points - mean).T) @ (points - mean) / w.sum(),
            )
            for cluster_no, w in responsibilities.items()
            if w.sum() >= 1e-9
            for mean in [w @ points / w.sum()]
        }
        model = {
            n: (w, mean, cov + identity / 1000) for n, (w, mean, cov) in model.items()
        }
    return pd.DataFrame(responsibilities), log_density, n_passes


def test_bic_selects_true_number_of_components(spark):
    vectors = make_blobs(600)
    init_models = [
        Mixture.around(Centres.from_vectors(spark, vectors[:k])) for k in range(7)
    ]
    assert (
        np.argmin(
            [
                fit.bic
                for fit in fit_mixtures(make_points_df(spark, vectors), init_models)
            ]
        )
        == 3
    )


def test_recovers_overlapping_gaussians_with_nondecreasing_likelihood(spark, tmp_path):
    noise = np.random.default_rng(0).normal(size=(2000, 2))
    vectors = np.vstack([noise[:1500] * [5, 0.2], noise[1500:] * [0.2, 3]]) + 1e8
    init_model = Mixture.around(
        Centres.from_vectors(spark, np.array([[1.0, 0], [0, 3]]) + 1e8, [4, 9])
    )
    fit = fit_mixture(make_points_df(spark, vectors), init_model)
    assert fit.n_passes > 3 and (np.diff(fit.log_densities) > -1e-9).all()

    fit.mixture.save(spark, str(tmp_path))
    loaded_model = Mixture.load(spark, str(tmp_path), 2)
    np.testing.assert_allclose(loaded_model.weights, [0.75, 0.25], atol=0.02)
    stddevs = np.sqrt(np.diagonal(loaded_model.covariances, axis1=1, axis2=2))
    np.testing.assert_allclose(stddevs, [[5, 0.2], [0.2, 3]], rtol=0.1)
    (outlier,) = loaded_model.assign(make_points_df(spark, [[1e8, 1e30]])).collect()
    assert outlier[1:3] == (9, 1) and np.isfinite(outlier.log_density)


@pytest.mark.parametrize(("n_points", "n_centres"), [(0, 2), (3, 0)])
def test_empty_points_or_centroids_return_no_rows(spark, tmp_path, n_points, n_centres):
    points_df = make_points_df(spark, np.ones((n_points, 2)))
    fit = fit_mixture(
        points_df, Mixture.around(Centres.from_vectors(spark, np.ones((n_centres, 2))))
    )
    fit.mixture.save(spark, str(tmp_path))
    assert fit.n_passes == 0 and fit.mixture.assign(points_df).collect() == []
