import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from steadyk import limits
from steadyk.functions import lloyd
from steadyk.functions.lloyd import Runs, StoppingCriteria
from steadyk.operators.approximate import approximate_fit
from steadyk.operators.centres import Centres
from steadyk.operators.grouped_kmeans import InitStrategy, fit_groups
from steadyk.operators.kmeans import fit_centres, random_starts
from steadyk.operators.passes import PackedPoints
from steadyk.queries import fitting, inputs, logged_runs
from tests import brute_force
from tests.brute_force import (
    assert_same_rows,
    assert_converged,
    make_blobs,
    squared_distances,
    make_points_df,
)

SEVEN_POINTS = np.array(
    [[1, 1], [1.5, 2], [3, 4], [5, 7], [3.5, 5], [4.5, 5], [3.5, 4.5]]
)


def collect_fit(fit_df):
    rows = fit_df.toPandas().sort_values("cluster_no")
    return np.stack(rows.centroid), rows


@pytest.mark.parametrize(
    "broadcast_values", [1000, 4, 0], ids=["direct", "combined", "as tables"]
)
def test_fit_matches_hand_computed_result(spark, configure, broadcast_values):
    configure({limits.BROADCAST_VALUES: broadcast_values})
    init_centroids = Centres.from_vectors(spark, SEVEN_POINTS[[0, 3]])
    centroids, rows = collect_fit(
        fit_centres(
            make_points_df(spark, SEVEN_POINTS), init_centroids, StoppingCriteria(0.0)
        )
    )
    np.testing.assert_allclose(centroids, [[1.25, 1.5], [3.9, 5.1]])
    assert list(rows["size"]) == [2, 5] and rows.sse.sum() == pytest.approx(8.525)
    assert set(zip(rows.n_passes, rows.converged)) == {(3, True)}


def test_packed_blocks_are_recomputed_after_cache_is_cleared(spark):
    vectors = make_blobs(900)
    runs = Runs.single(vectors[:3])
    with PackedPoints(make_points_df(spark, vectors).repartition(3), 2) as packed:
        before = packed.measure(runs)
        spark.catalog.clearCache()
        after = packed.measure(runs)
    assert list(before.size) == list(after.size) == [300, 300, 300]
    np.testing.assert_allclose(after.sums, before.sums)


def test_empty_cluster_keeps_its_centroid(spark):
    points_df = make_points_df(spark, [[0, 0], [0, 0], [4, 0]])
    init_centroids = Centres.from_vectors(spark, np.zeros((2, 2)))
    centroids, rows = collect_fit(
        fit_centres(points_df, init_centroids, StoppingCriteria(0.0, max_passes=1))
    )
    np.testing.assert_allclose(centroids, [[4 / 3, 0], [0, 0]])
    assert list(rows["size"]) == [1, 2] and not rows.converged.any()


def test_settle_mode_reseeds_empty_clusters_with_and_without_broadcast(
    spark, configure
):
    vectors = make_blobs(90)
    criteria = StoppingCriteria(0.01, settle=True)
    fits = []
    for broadcast_values in (1000, 0):
        configure(
            {
                limits.BROADCAST_VALUES: broadcast_values,
                "spark.sql.shuffle.partitions": 2,
            }
        )
        init_centroids = Centres.from_vectors(spark, np.full((3, 2), 900.0))
        centroids, rows = collect_fit(
            fit_centres(make_points_df(spark, vectors), init_centroids, criteria)
        )
        assert_converged(vectors, centroids, rows["size"])
        fits.append(np.column_stack([centroids, rows.n_passes, rows.converged]))
    np.testing.assert_allclose(*fits)


def test_fit_without_max_passes_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(lloyd, "_HOPELESS_PASSES", 2)
    points_df = make_points_df(spark, SEVEN_POINTS)
    init_centroids = Centres.from_vectors(spark, SEVEN_POINTS[[0, 3]])
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_centres(points_df, init_centroids, StoppingCriteria(0.0))


def test_embeddings_are_labelled_without_a_shuffle(spark, odd_dir, capsys):
    fitting.kmeans_embeddings(spark, odd_dir).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_settle_mode_terminates_with_fewer_distinct_vectors_than_k(spark):
    points_df = make_points_df(spark, [[0.1, 0.7]] * 30 + [[0.3, 0.3]] * 7)
    _, rows = collect_fit(
        fit_centres(
            points_df,
            random_starts(points_df, 2, 4),
            StoppingCriteria(0.0, settle=True),
        )
    )
    assert sorted(rows["size"]) == [0, 0, 7, 30] and rows.converged.all()


def test_random_init_picks_distinct_points_and_is_deterministic_per_seed(spark):
    vectors = np.vstack([make_blobs(300), np.zeros((300, 2))])
    points_df = make_points_df(spark, vectors)

    def sample_centroids(df, seed):
        return list(map(tuple, random_starts(df, 2, 5, seed).arrays.vectors))

    assert len(set(sample_centroids(points_df, 1)) & set(map(tuple, vectors))) == 5
    assert (
        sample_centroids(points_df, 1)
        == sample_centroids(points_df.repartition(3), 1)
        != sample_centroids(points_df, 2)
    )
    assert sample_centroids(points_df.limit(4), 1) == []


@pytest.mark.parametrize(
    "arguments", [(-1.0,), (float("nan"),), (float("inf"),), (0.1, 0)]
)
def test_invalid_stopping_criteria_are_rejected(arguments):
    with pytest.raises(ValueError):
        StoppingCriteria(*arguments)


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {limits.TASK_VALUES: 100},
        {limits.TASK_VALUES: 10, limits.BROADCAST_VALUES: 30},
    ],
    ids=["in tasks", "one large group", "in waves"],
)
def test_groups_are_fitted_independently_with_per_group_parameters(
    spark, configure, settings
):
    configure(settings)
    vectors = make_blobs(150, seed=3)
    ids = np.arange(150)
    group_ids = np.minimum(ids % 5, 2)
    weights = ids % 4 + 1
    points_df = make_points_df(spark, vectors).selectExpr(
        "*",
        "least(point_id % 5, 2) AS g",
        "point_id % 4 + 1 AS weight",
        "point_id AS turn",
    )
    options = {"starts": InitStrategy(attempts=2), "converge_dist": F.col("g") * 0.1}
    fits = fit_groups(
        points_df,
        ["g"],
        2,
        F.expr("array(1, g + 2)"),
        StoppingCriteria(0.0, 4),
        **options,
    )
    rows = fits.table.toPandas().sort_values(["point_id", "cluster_no"])

    assert set(zip(rows.g, rows.k)) == {(g, k) for g in range(3) for k in (1, g + 2)}
    for (g, k), run in rows.groupby(["g", "k"]):
        group_vectors = vectors[group_ids == g]
        sample = group_vectors.repeat(weights[group_ids == g], axis=0)
        attempts = [
            brute_force.lloyd(sample, group_vectors[a * k : a * k + k], g * 0.1, 4)
            for a in (0, 1)
        ]
        costs = np.array(
            [
                squared_distances(sample, centroids).min(axis=1).sum()
                for centroids, _ in attempts
            ]
        )
        best_attempt = np.argmax(costs <= costs.min() + 1e-9)
        centroids, n_passes = attempts[best_attempt]
        assert set(zip(run.attempt, run.n_passes)) == {(best_attempt, n_passes)}
        np.testing.assert_allclose(np.stack(run.centroid.dropna()), centroids)
        assert (run["size"].sum(), run.n_points.sum()) == (
            len(sample),
            len(group_vectors),
        )
        labels = run.dropna(subset="point_id").cluster_no
        assert list(labels) == list(
            squared_distances(group_vectors, centroids).argmin(axis=1)
        )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (fitting.kmeans_ensemble, fitting.KMEANS_ENSEMBLE_SQL),
        (fitting.kmeans_ensemble_one_step, fitting.KMEANS_ENSEMBLE_ONE_STEP_SQL),
        (logged_runs.centroid_shift, logged_runs.CENTROID_SHIFT_SQL),
        (logged_runs.holdout_cost, logged_runs.HOLDOUT_COST_SQL),
    ],
    ids=["ensemble", "one step", "shift", "holdout"],
)
def test_runs_exceeding_task_limit_match_reference_sql(
    spark, configure, odd_dir, query, statement
):
    configure({limits.TASK_VALUES: 8 * 23})
    assert_same_rows(query(spark, odd_dir), brute_force.run_sql(statement, odd_dir))


def cost(vectors, centroids):
    return squared_distances(vectors, centroids).min(axis=1).sum()


def test_approximate_fit_handles_outlier_missed_by_sample(spark):
    vectors = np.vstack([make_blobs(3000), [[5000.0, 5000.0]]])
    init_vectors = np.vstack([vectors[:3], [[4000.0, 4000.0]]])
    points_df = make_points_df(spark, vectors)
    init_centroids = Centres.from_vectors(spark, init_vectors)
    fit_df = approximate_fit(
        points_df, len(vectors), init_centroids, StoppingCriteria(0.01), miss_chance=1
    )
    centroids, rows = collect_fit(fit_df)
    assert rows.sse.sum() == pytest.approx(cost(vectors, centroids))
    assert rows.sse.sum() <= 1.02 * cost(
        vectors, brute_force.lloyd(vectors, init_vectors, 0.01, 20)[0]
    )


@pytest.mark.parametrize(
    ("query", "read_starts", "number", "max_passes"),
    [
        (fitting.approx_kmeans, inputs.centre_set, "cluster_no", 20),
        (fitting.kmeans_large_k, inputs.codebook, "code_id", 5),
    ],
    ids=["sampled", "codebook"],
)
def test_fit_cost_is_within_tolerance_of_reference_lloyd(
    spark, data_dir, query, read_starts, number, max_passes
):
    vectors = brute_force.read_valid_vectors(data_dir)
    rows = query(spark, data_dir).toPandas()
    sq_dists = squared_distances(vectors, brute_force.to_centroid_matrix(rows, number))
    cluster_stats = rows[rows.dim == 0].sort_values(number)
    labels = sq_dists.argmin(axis=1)
    assert list(cluster_stats["size"]) == list(
        np.bincount(labels, minlength=len(cluster_stats))
    )
    sse = np.bincount(labels, sq_dists.min(axis=1), len(cluster_stats))
    np.testing.assert_allclose(cluster_stats.sse, sse, atol=1e-9)
    init_vectors = read_starts(spark, data_dir).arrays.vectors
    reference_centroids, _ = brute_force.lloyd(vectors, init_vectors, 0.01, max_passes)
    assert sse.sum() <= 1.02 * cost(vectors, reference_centroids)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_columns_are_scaled_before_clustering(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    columns = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    raw = pd.read_parquet(f"{input_dir}/lineitem.parquet", columns=columns).to_numpy()
    raw = raw[np.isfinite(raw).all(axis=1)]
    stddev = np.where(np.ptp(raw, axis=0) > 0, raw.std(axis=0), np.inf)

    rows = fitting.kmeans_scaled_columns(spark, input_dir).toPandas()
    centroids = brute_force.to_centroid_matrix(rows, value="scaled_coord")
    sizes = rows.groupby("cluster_no")["size"].first()
    assert_converged((raw - raw.mean(axis=0)) / stddev, centroids, sizes)
    unscaled_centroids = centroids * raw.std(axis=0) + raw.mean(axis=0)
    np.testing.assert_allclose(
        brute_force.to_centroid_matrix(rows), unscaled_centroids, atol=1e-9
    )
