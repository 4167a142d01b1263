from collections import Counter

import numpy as np
import pytest

from steadyk import limits
from steadyk.operators.density import estimate_core_radius, density_clusters
from tests.brute_force import make_blobs, squared_distances, make_points_df

LOWERED_LIMITS = {
    limits.TASK_VALUES: 400,
    limits.BROADCAST_VALUES: 256,
    limits.TASK_ROWS: 500,
}


def reference_dbscan(vectors, radius, min_neighbours):
    dist2 = squared_distances(vectors, vectors)
    is_neighbour = dist2 <= radius**2 + 1e-9
    is_core = is_neighbour.sum(axis=1) > min_neighbours
    cluster_ids = {}
    for root in np.flatnonzero(is_core):
        stack = [root]
        while stack:
            if (point := stack.pop()) not in cluster_ids:
                cluster_ids[point] = root
                stack += list(np.flatnonzero(is_neighbour[point] & is_core))
    for point in np.flatnonzero(~is_core & is_neighbour[:, is_core].any(axis=1)):
        core_dist2 = np.where(is_core & is_neighbour[point], dist2[point], np.inf)
        cluster_ids[point] = cluster_ids[
            (core_dist2 <= core_dist2.min() + 1e-9).argmax()
        ]
    sizes = Counter(cluster_ids.values())
    for point in range(len(vectors)):
        role = (
            "core" if is_core[point] else "border" if point in cluster_ids else "noise"
        )
        yield point, role, cluster_ids.get(point), sizes.get(cluster_ids.get(point))


def make_ring(radius, n):
    angles = np.linspace(0, 2 * np.pi, n, endpoint=False)
    return radius * np.column_stack([np.cos(angles), np.sin(angles)])


@pytest.mark.parametrize(
    "bounds", [{}, LOWERED_LIMITS], ids=["within bounds", "beyond bounds"]
)
def test_clusters_match_brute_force_dbscan(spark, configure, bounds):
    configure(bounds)
    rng = np.random.default_rng(0)
    duplicates = rng.choice([0.0, -0.0], (450, 2))
    scattered = rng.uniform(30, 50, (400, 2))
    vectors = rng.permutation(
        np.vstack([make_ring(5, 150), make_ring(10, 300), duplicates, scattered])
    )
    rows = sorted(density_clusters(make_points_df(spark, vectors), 2, 1, 4).collect())
    assert rows == list(reference_dbscan(vectors, 1, 4))
    assert {150, 300, 450} < {row.cluster_size for row in rows}
    assert {row.role for row in rows} == {"core", "border", "noise"}


def test_estimated_radius_is_knn_distance_quantile_and_recovers_clusters(spark):
    vectors = make_blobs(900)
    points = make_points_df(spark, vectors)
    knn_dist2 = np.sort(np.sort(squared_distances(vectors, vectors))[:, 10])
    assert estimate_core_radius(points, 2, 10, n_probes=900) == pytest.approx(
        np.sqrt(knn_dist2[674])
    )

    radius = estimate_core_radius(points, 2, 10)
    assert radius == estimate_core_radius(points.repartition(20), 2, 10)
    core_points = (
        density_clusters(points, 2, radius, 10).where("role = 'core'").toPandas()
    )
    assert 0.65 < len(core_points) / len(vectors) < 0.85
    assert (core_points.cluster_id % 3 == core_points.point_id % 3).all()
    assert core_points[core_points.cluster_size > 200].cluster_id.nunique() == 3


def test_shared_border_point_is_assigned_to_one_cluster_without_merging(spark):
    vectors = [[x] for x in (0, 1, 1.2, 1.4, -1, -1.2, -1.4, 9)]
    assert sorted(
        density_clusters(make_points_df(spark, vectors), 1, 1, 3).collect()
    ) == [
        (0, "border", 1, 4),
        (1, "core", 1, 4),
        (2, "border", 1, 4),
        (3, "border", 1, 4),
        (4, "core", 4, 3),
        (5, "border", 4, 3),
        (6, "border", 4, 3),
        (7, "noise", None, None),
    ]


@pytest.mark.parametrize(("radius", "min_neighbours"), [(-1, 1), (np.nan, 1), (1, -1)])
def test_invalid_arguments_raise_value_error(spark, radius, min_neighbours):
    with pytest.raises(ValueError):
        density_clusters(make_points_df(spark, [[0]]), 1, radius, min_neighbours)
