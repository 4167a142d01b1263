import numpy as np
import pytest

from steadyk.functions.lloyd import StoppingCriteria
from steadyk.operators.kmeans import fit_centres
from steadyk.operators.seeding import spread_starts
from tests.brute_force import make_blobs, squared_distances, make_points_df


def test_seeding_covers_small_distant_cluster_regardless_of_partitioning(spark):
    points = make_points_df(
        spark, np.vstack([make_blobs(5000), [[4000, 4000], [4001, 4000]]])
    )
    initial_centres = spread_starts(points, 2, 4, n_rounds=3)
    sizes = [
        row.size
        for row in fit_centres(
            points, initial_centres, StoppingCriteria(0.0, 1)
        ).collect()
    ]
    assert sorted(sizes) == [2, 1666, 1667, 1667]

    repartitioned = points.repartition(13).sortWithinPartitions("features")
    same_seed, other_seed = (
        spread_starts(repartitioned, 2, 4, n_rounds=3, seed=seed) for seed in (42, 1)
    )
    assert (
        same_seed.table.collect()
        == initial_centres.table.collect()
        != other_seed.table.collect()
    )


@pytest.mark.parametrize(
    ("k", "expected"), [(3, [[0, 0], [1, 0], [1, 1e-200]]), (4, [])]
)
def test_seeding_returns_k_distinct_centres_or_empty_result(spark, k, expected):
    points = make_points_df(
        spark, [[0.0, 0.0], [-0.0, 0.0]] * 500 + [[1, 0], [1, 1e-200]]
    )
    assert sorted(spread_starts(points, 2, k).arrays.vectors.tolist()) == expected
    assert spread_starts(points.limit(0), 2, k).table.isEmpty()
