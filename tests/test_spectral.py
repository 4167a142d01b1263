import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from steadyk import limits
from steadyk.operators.spectral import spectral_partition
from steadyk.queries.combining import spectral_consensus
from tests.brute_force import LABEL_SCHEMA, squared_distances, table


def assert_matches_dense(actual, labels, k):
    """Check one group's result against a dense eigendecomposition of its affinity matrix."""
    actual, labels = actual.sort_values("point_id"), labels.drop_duplicates()
    membership = pd.crosstab(labels.point_id, [labels.h, labels.cluster_no])
    affinity = membership.to_numpy() @ membership.to_numpy().T
    degrees = affinity.sum(axis=1)
    eigenvalues, eigenvectors = np.linalg.eigh(
        affinity / np.sqrt(np.outer(degrees, degrees))
    )
    top_k = np.flatnonzero(eigenvalues > 1e-9)[-k:]
    embedding = eigenvectors[:, top_k] / np.linalg.norm(
        eigenvectors[:, top_k], axis=1, keepdims=True
    )

    assert list(actual.point_id) == list(membership.index) and list(
        actual.degree
    ) == list(degrees)
    np.testing.assert_allclose(actual.eigen_sum, eigenvalues[top_k].sum(), atol=1e-9)
    if "position" in actual:
        actual_embedding = np.stack(actual.position)
        np.testing.assert_allclose(
            actual_embedding @ actual_embedding.T, embedding @ embedding.T, atol=1e-6
        )

    def compute_centroids(indicators):
        return indicators.T @ embedding / indicators.sum(axis=0)[:, None]

    clusters = pd.get_dummies(actual.cluster_id).to_numpy()
    cost = ((embedding - clusters @ compute_centroids(clusters)) ** 2).sum()
    run_centroids = (compute_centroids(membership[h].to_numpy()) for h in set(labels.h))
    assert (
        cost
        <= min(
            squared_distances(embedding, centroids).min(axis=1).sum()
            for centroids in run_centroids
        )
        + 1e-6
    )
    assert clusters.shape[1] <= k
    assert (
        actual.groupby("cluster_id").point_id.transform("min") == actual.cluster_id
    ).all()


@pytest.mark.parametrize(
    ("width", "tile_labels"), [(256, 9999), (12, 20)], ids=["whole", "split"]
)
def test_subspace_matches_dense_eigendecomposition(
    spark, configure, width, tile_labels
):
    configure({limits.TILE_LABELS: tile_labels, "spark.sql.shuffle.partitions": 2})
    rng = np.random.default_rng(0)
    rows = [
        (0, h, point, int(point + h + (rng.random() < 0.04)) % 3)
        for h in range(-3, 5)
        for point in rng.choice(120, 95, replace=False).tolist()
    ]
    rows += (
        rows[::5]
        + [(1, 0, 7, 2)]
        + [(2, h, i, i % 2) for h in (0, 1) for i in range(6)]
    )
    labels = table(spark, rows, LABEL_SCHEMA)
    actual = spectral_partition(labels, ["g"], F.lit(3), width).toPandas()
    for group, group_labels in labels.toPandas().groupby("g"):
        assert_matches_dense(actual[actual.g == group], group_labels, 3)
    planted = actual[actual.g == 0]
    assert actual.converged.all() and (planted.cluster_id == planted.point_id % 3).all()


def test_handles_more_connected_components_than_k_and_empty_input(spark):
    labels = table(spark, [(0, i // 2, i, i % 2) for i in range(8)], LABEL_SCHEMA)
    actual = spectral_partition(labels, ["g"], F.lit(2)).toPandas()
    assert len(actual) == 8 and actual.cluster_id.nunique() <= 2
    np.testing.assert_allclose(actual.eigen_sum, 2)
    assert spectral_partition(labels.limit(0), ["g"], F.lit(2)).collect() == []


def test_spectral_consensus_matches_dense_reference(spark, data_dir):
    labels = pd.read_parquet(f"{data_dir}/large_memberships.parquet").query(
        "0 <= cluster_no < k"
    )
    actual = spectral_consensus(spark, data_dir).toPandas().groupby(["study_id", "k"])
    for (study, k), group_labels in labels.groupby(["study_id", "k"]):
        assert_matches_dense(actual.get_group((study, k)), group_labels, k)
