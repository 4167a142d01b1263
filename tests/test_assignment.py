import numpy as np
import pytest

from steadyk import limits
from steadyk.operators.approximate import assign_approximately
from steadyk.operators.assignment import (
    assign_in_groups,
    assign_nearest,
    point_distances,
)
from steadyk.operators.centres import Centres
from steadyk.queries import labelling
from tests.brute_force import (
    assert_same_rows,
    make_centroids_df,
    squared_distances,
    make_points_df,
    read_valid_vectors,
)

LIMITS_BY_PLAN = {
    "literals": {},
    "broadcast": {limits.LITERAL_VALUES: 0},
    "tiles": {limits.BROADCAST_VALUES: 0, limits.TASK_VALUES: 8},
}


@pytest.mark.parametrize("plan", LIMITS_BY_PLAN)
def test_every_plan_breaks_ties_by_lowest_cluster_no(spark, configure, plan):
    configure(LIMITS_BY_PLAN[plan])
    vectors = np.random.default_rng(0).integers(-2, 3, (30, 2)).astype(float)
    matrix = np.array([[1.0, 0], [-1, 0], [0, 1], [1, 0], [0, -1], [50, 50], [-2, -2]])
    points = make_points_df(spark, vectors)
    centres = Centres.from_vectors(spark, matrix)
    expected = squared_distances(vectors, matrix)
    ranked = expected.argsort(axis=1, stable=True)[:, :2]
    nearest_two = [
        (i, a, expected[i, a], b, expected[i, b]) for i, (a, b) in enumerate(ranked)
    ]

    assert sorted(assign_nearest(points, centres, ["point_id"]).collect()) == [
        row[:3] for row in nearest_two
    ]
    assert (
        sorted(assign_nearest(points, centres, ["point_id"], runner_up=True).collect())
        == nearest_two
    )
    all_distances = [
        (*pair, dist2, dist2**0.5) for pair, dist2 in np.ndenumerate(expected)
    ]
    assert (
        sorted(point_distances(points, centres, ["point_id"]).collect())
        == all_distances
    )


@pytest.mark.parametrize("plan", ["broadcast", "tiles"])
def test_runner_up_is_null_for_single_centre(spark, configure, plan):
    configure(LIMITS_BY_PLAN[plan])
    centres = Centres.from_vectors(spark, np.zeros((1, 2)))
    labelled = assign_nearest(
        make_points_df(spark, [[3, 4]]), centres, [], runner_up=True
    )
    assert labelled.collect() == [(0, 25.0, None, None)]


def test_labelling_queries_do_not_shuffle(spark, data_dir, capsys):
    for query in (
        labelling.assign_nearest,
        labelling.assign_codebook,
        labelling.membership_table,
    ):
        query(spark, data_dir).explain()
    plans = capsys.readouterr().out
    assert "Exchange" not in plans and "study_id" not in plans


@pytest.mark.parametrize(("dim", "k"), [(3, 2), (3, 30), (40, 3)])
def test_points_are_assigned_to_nearest_centre_within_group(spark, dim, k):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, dim))
    group_centres = rng.normal(size=(2, k, dim))
    points = make_points_df(spark, vectors).selectExpr("*", "int(point_id % 2) AS h")
    centres = make_centroids_df(spark, {(k, h): group_centres[h] for h in (0, 1)})
    labelled = assign_in_groups(points, centres, ["h"], dim).collect()
    assert len(labelled) == 40
    for row in labelled:
        expected = squared_distances([row.features], group_centres[row.h])[0]
        assert (row.cluster_no, row.dist2) == (
            expected.argmin(),
            pytest.approx(expected.min()),
        )


def assert_approx_nearest(exact_dist2, assignments, dist2):
    np.testing.assert_allclose(
        dist2, exact_dist2[np.arange(len(exact_dist2)), assignments], atol=1e-12
    )
    assert np.mean(dist2 <= exact_dist2.min(axis=1) + 1e-9) >= 0.97
    assert dist2.sum() <= 1.01 * exact_dist2.min(axis=1).sum()
    assert (dist2 <= 1.5**2 * exact_dist2.min(axis=1) + 1e-9).all()


@pytest.mark.parametrize("dim", [1, 2, 8, 30])
def test_approximate_search_has_high_recall(spark, dim):
    rng = np.random.default_rng(dim)
    vectors = np.tile(rng.normal(size=(600, dim)), (2, 1))
    codebook = rng.normal(size=(400, dim))
    points = make_points_df(spark, vectors)
    centres = Centres.from_vectors(spark, codebook)
    rows = (
        assign_approximately(points, centres, ["point_id"])
        .toPandas()
        .sort_values("point_id")
    )
    assert_approx_nearest(
        squared_distances(vectors, codebook), rows.cluster_no, rows.dist2.to_numpy()
    )
    assert list(rows.cluster_no[:600]) == list(rows.cluster_no[600:])


def test_approximate_search_gives_same_result_for_joined_and_broadcast_codebook(
    spark, configure
):
    vectors, codebook = np.split(
        np.random.default_rng(0).normal(size=(4400, 3)), [4000]
    )

    def run_search():
        centres = Centres.from_vectors(spark, np.vstack([codebook, codebook[:50]]))
        return assign_approximately(
            make_points_df(spark, vectors), centres, ["point_id"]
        ).toArrow()

    broadcast_result = run_search().sort_by("point_id")
    assert (
        broadcast_result["cluster_no"].to_numpy()
        != squared_distances(vectors, codebook).argmin(axis=1)
    ).any()
    configure({limits.BROADCAST_VALUES: 0, limits.TASK_VALUES: 100})
    assert_same_rows(run_search(), broadcast_result)


def test_approx_assign_codebook_is_accurate_on_stored_points(spark, data_dir):
    vectors = read_valid_vectors(data_dir)
    codebook = read_valid_vectors(data_dir, "codebook")
    rows = (
        labelling.approx_assign_codebook(spark, data_dir)
        .toPandas()
        .sort_values("point_id")
    )
    assignments = codebook.index.get_indexer(rows.code_id)
    assert_approx_nearest(
        squared_distances(vectors, codebook), assignments, rows.dist2.to_numpy()
    )
