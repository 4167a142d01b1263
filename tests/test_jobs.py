import numpy as np
import pandas as pd
import pytest

from steadyk import cli, limits
from steadyk.operators.centres import Centres
from steadyk.operators.pairs import pair_histogram
from steadyk.plans.jobs import (
    cluster_table,
    cluster_text,
    kmeans_text,
    write_labelled_points,
)
from steadyk.plans.per_study import cluster_studies
from steadyk.plans.sweep import SweepArguments, sweep
from steadyk.queries import choosing_k
from steadyk.queries.preparation import STUDY_ARGUMENT_CHECK_SQL
from steadyk.sources.tables import SCHEMAS
from steadyk.sources.vector_text import MalformedLineError
from tests import brute_force
from tests.brute_force import (
    assert_labels_converged,
    make_blobs,
    make_points_df,
    read_valid_vectors,
    table,
)

JOB_ARGUMENTS = {
    "ks": "2,...,5",
    "sample_size": 60,
    "converge_dist": 0.0,
    "n_resamples": 12,
}


def load_centroid_file(output_dir):
    (file,) = output_dir.glob("centres/*.txt")
    return np.loadtxt(file)


@pytest.mark.parametrize(
    "bad",
    [
        {"sample_size": 4},
        {"ks": "1,...,2147483647"},
        {"ks": "2,..."},
        {"ks": "x"},
        {"ks": [0, 2]},
        {"n_resamples": 0},
        {"n_starts": 0},
        {"converge_dist": float("nan")},
    ],
    ids=str,
)
def test_invalid_arguments_are_rejected_without_spark(bad):
    with pytest.raises(ValueError):
        SweepArguments(**JOB_ARGUMENTS | bad)


def test_ignored_k_tokens_are_logged_as_warnings(caplog):
    assert SweepArguments(**JOB_ARGUMENTS | {"ks": "2, 3,4,x,"}).ks == (2, 4)
    assert [record.args[0] for record in caplog.records] == [" 3", "x"]


def test_cluster_table_finds_three_clusters_and_writes_results(spark, tmp_path):
    vectors = make_blobs(150)
    rows = [
        *enumerate(vectors.tolist()),
        (900, None),
        (901, [1.0]),
        (902, [1.0, float("nan")]),
    ]
    points_df = table(spark, rows, "point_id bigint, features array<double>")
    result = cluster_table(
        points_df, str(tmp_path), 2, SweepArguments(**JOB_ARGUMENTS, n_starts=6)
    )

    assert (
        result.clustering.best_k,
        result.clustering.n_points,
        result.n_rejected,
    ) == (3, 150, 3)
    scores = pd.read_parquet(tmp_path / "scores")
    assert dict(zip(scores.k, scores.is_best)) == {
        2: False,
        3: True,
        4: False,
        5: False,
    }
    assert sorted(pd.read_parquet(tmp_path / "rejected").point_id) == [900, 901, 902]
    labels = result.labels.toPandas().sort_values("point_id")
    sq_dists = brute_force.squared_distances(vectors, load_centroid_file(tmp_path))
    assert list(labels.cluster_no) == list(sq_dists.argmin(axis=1))
    assert len(set(zip(labels.cluster_no, labels.point_id % 3))) == 3
    assert_labels_converged(vectors, labels, converge_dist=0.0)


@pytest.mark.parametrize(
    "vectors", [[], make_blobs(4), [[1, 2]] * 30], ids=["none", "few", "all equal"]
)
def test_cluster_table_returns_empty_result_for_too_few_distinct_points(
    spark, tmp_path, vectors
):
    points_df = make_points_df(spark, vectors)
    result = cluster_table(points_df, str(tmp_path), 2, SweepArguments(**JOB_ARGUMENTS))
    assert result.clustering.best_k is None and result.labels.isEmpty()


@pytest.mark.parametrize("mode", [{}, {"bootstrap": True}, {"one_step": True}], ids=str)
def test_sweep_scores_match_reference_computed_from_runs(spark, mode):
    vectors = np.random.default_rng(2).normal(size=(80, 2))
    sweep_args = SweepArguments([2, 4], 500, 0.001, n_resamples=4, **mode)
    result = sweep(make_points_df(spark, vectors), 2, sweep_args, pairwise=True)
    runs = result.runs.toPandas().sort_values("cluster_no")
    for score in result.scores.collect():
        centroid_sets = [
            np.stack(run.centroid) for _, run in runs[runs.k == score.k].groupby("h")
        ]
        values = brute_force.reference_consensus_matrix(vectors, centroid_sets)[
            np.triu_indices(80, 1)
        ]
        assert score.ambiguity == pytest.approx(brute_force.ambiguity(values))
        assert (score.n_runs, score.coverage) == (4, pytest.approx(80 / len(values)))
        if not sweep_args.bootstrap:
            assert score.avg_connectivity == pytest.approx(values.mean())
            costs = [
                brute_force.squared_distances(vectors, centroids).min(axis=1)
                for centroids in centroid_sets
            ]
            assert score.mean_dist2 == pytest.approx(np.mean(costs))


def test_k_sweep_is_deterministic(spark, data_dir):
    scores_df = choosing_k.k_sweep(spark, data_dir)
    n = len(read_valid_vectors(data_dir))
    brute_force.assert_same_rows(scores_df, choosing_k.k_sweep(spark, data_dir))
    for k, row in enumerate(sorted(scores_df.collect()), start=2):
        assert row[:3] == (k, 10, 10 * 500 * 499 // 2)
        assert (500 / k - 1) / 499 <= row.avg_connectivity <= 1
        assert row.coverage == pytest.approx(500 / (n * (n - 1) / 2))


def test_one_step_sweep_has_higher_cost_on_same_resamples(spark, data_dir):
    one_step_scores = (
        choosing_k.k_sweep_one_step(spark, data_dir).toPandas().sort_values("k")
    )
    full_scores = choosing_k.k_sweep(spark, data_dir).toPandas().sort_values("k")
    assert list(one_step_scores.cosampled_pairs) == list(full_scores.cosampled_pairs)
    assert one_step_scores.mean_dist2.sum() > full_scores.mean_dist2.sum()
    assert one_step_scores.ambiguity.between(0, 1).all()


@pytest.mark.parametrize(
    ("query", "name", "dim"),
    [
        (choosing_k.consensus_cluster, "points", 8),
        (choosing_k.consensus_cluster_wide, "wide_points", 256),
    ],
    ids=["narrow", "wide"],
)
def test_consensus_cluster_converges_and_labels_all_valid_points(
    spark, odd_dir, query, name, dim
):
    vectors = read_valid_vectors(odd_dir, name, dim)
    labels = query(spark, odd_dir).toPandas()
    labels = labels.set_index(labels.columns[0]).sort_index()
    assert list(labels.index) == list(vectors.index)
    assert set(labels.cluster_no) == set(range(labels.best_k.max()))
    assert labels.ambiguity.between(0, 1).all()
    assert_labels_converged(vectors, labels)


def test_selects_k_per_study_and_reports_invalid_studies(spark, tmp_path, caplog):
    points_df = make_points_df(spark, make_blobs(300)).selectExpr(
        "*", "point_id DIV 100 AS study_id"
    )
    points_df = points_df.where("study_id != 1 OR point_id % 3 > 0")
    study_k_lists = [
        (0, "2,...,12"),
        (1, "4,...,2"),
        (2, "1, 2"),
        (3, "2"),
        (4, "2,..."),
    ]
    studies_df = table(
        spark, [(*row, 50, 0.0, 12) for row in study_k_lists], SCHEMAS["studies"]
    )
    results = cluster_studies(studies_df, points_df, str(tmp_path), 2, n_starts=6)

    expected_warnings = [(2, 1, " 2", "ignored"), (4, 1, "...", "bad_range")]
    assert sorted(results.warnings.collect()) == expected_warnings
    assert "' 2'" in caplog.text
    assert dict(results.skipped.collect()) == {3: "few_points", 4: "bad_range"}
    assert sorted(results.choices.collect()) == [(0, 3, 0.0), (1, 2, 0.0), (2, 1, None)]
    assert (results.scores.count(), results.centres.count()) == (11 + 3 + 1, 3 + 2 + 1)
    assert results.labels.count() == points_df.count()


def test_lower_partition_limit_adds_tasks_without_changing_labels(
    spark, configure, tmp_path, monkeypatch
):
    points_df = make_points_df(spark, make_blobs(1200)).selectExpr(
        "*", "point_id DIV 30 AS study_id"
    )
    studies_df = table(
        spark,
        [(study_id, "2,3", 20, 0.0, 5) for study_id in range(40)],
        SCHEMAS["studies"],
    )
    task_counts, labels = [], []

    def pair_histogram_spy(runs_df, *args):
        histogram_df = pair_histogram(runs_df, *args)
        task_counts.append(
            (len(runs_df.inputFiles()), histogram_df.rdd.getNumPartitions())
        )
        return histogram_df

    monkeypatch.setattr("steadyk.plans.per_study.pair_histogram", pair_histogram_spy)
    for limit in (10**6, 4000):
        configure({"spark.sql.shuffle.partitions": 2, limits.PARTITION_VALUES: limit})
        labels.append(
            cluster_studies(
                studies_df, points_df, f"{tmp_path}/{limit}", 2
            ).labels.toArrow()
        )
    assert task_counts[0] == (2, 2) and min(task_counts[1]) >= 10
    assert len(labels[0]) == 1200
    brute_force.assert_same_rows(*labels)


def test_each_study_converges_to_its_own_tolerance(spark, data_dir):
    labels = choosing_k.consensus_cluster_per_study(spark, data_dir).toPandas()
    studies = pd.read_parquet(f"{data_dir}/studies.parquet").set_index("study_id")
    study_by_point = (
        pd.read_parquet(f"{data_dir}/points.parquet").set_index("point_id").study_id
    )
    vectors = read_valid_vectors(data_dir)
    validation = brute_force.run_sql(STUDY_ARGUMENT_CHECK_SQL, data_dir).to_pandas()
    valid_study_ids = set(validation.study_id[validation.status == "ok"])
    assert sorted(labels.point_id) == [
        i for i in vectors.index if study_by_point[i] in valid_study_ids
    ]
    for study_id, rows in labels.groupby("study_id"):
        assert set(rows.cluster_no) == set(range(rows.best_k.max()))
        assert_labels_converged(
            vectors.loc[rows.point_id], rows, studies.converge_dist[study_id]
        )


def test_overwrite_removes_stale_partitions_in_dynamic_mode(spark, configure, tmp_path):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    vectors = make_blobs(30)
    for k in (3, 2):
        centroids = Centres.from_vectors(spark, vectors[:k])
        written_df = write_labelled_points(
            make_points_df(spark, vectors), centroids, str(tmp_path)
        )
    assert written_df.count() == 30
    assert sorted(path.name for path in tmp_path.glob("*=*")) == [
        "cluster_no=0",
        "cluster_no=1",
    ]


def test_command_line_jobs(spark, configure, tmp_path, capsys):
    configure({"spark.sql.session.timeZone": "UTC"})
    vectors = make_blobs(90, dim=3)
    paths = [str(tmp_path / "in.txt"), str(tmp_path)]
    np.savetxt(tmp_path / "in.txt", vectors, header="made up for the test")

    assert (
        cli.main(["consensus", *paths, "--k-values", "4,...,2", "--sample-size", "60"])
        == 0
    )
    assert "best K: 3" in capsys.readouterr().out
    brute_force.assert_converged(vectors, load_centroid_file(tmp_path), [30, 30, 30])
    assert cli.main(["kmeans", *paths, "--k", "1", "--dim", "3"]) == 0
    np.testing.assert_allclose(load_centroid_file(tmp_path), vectors.mean(axis=0))
    assert cli.main(["kmeans", *paths, "--k", "3", "--spread", "--soft"]) == 0
    assert capsys.readouterr().out.count("(weight 0.3333)") == 3
    assert (
        spark.read.parquet(f"{tmp_path}/labels").where("probability > 0.99").count()
        == 90
    )
    assert cli.main(["kmeans", *paths, "--k", "91"]) == 1
    assert cli.main(["kmeans", *paths, "--k", "1", "--strict"]) == 1
    missing_input_args = [str(tmp_path / "missing"), str(tmp_path), "--k", "2"]
    for invalid_args in (
        [*paths, "--k", "0"],
        [*paths, "--k", "2", "--dim", "0"],
        missing_input_args,
    ):
        with pytest.raises(SystemExit, match="2"):
            cli.main(["kmeans", *invalid_args])


@pytest.mark.parametrize(
    ("source", "output"), [("out/labels/a.txt", "out"), ("in", "in/out")]
)
def test_overlapping_input_and_output_paths_are_rejected(
    spark, tmp_path, source, output
):
    with pytest.raises(ValueError, match="lies in"):
        kmeans_text(spark, f"{tmp_path}/{source}", f"{tmp_path}/{output}", 2, 2, 0.01)


def test_text_jobs_report_malformed_lines_or_raise_in_strict_mode(
    spark, tmp_path, caplog
):
    # The malformed line is synthetic test data.
    (tmp_path / "in.txt").write_text("1 2\n3 4\n5,6\n")
    job_args = spark, f"{tmp_path}/in.txt", f"{tmp_path}/out", 2
    with pytest.raises(MalformedLineError, match="in.txt:3: .*'5,6'"):
        kmeans_text(*job_args, 2, 0.01, strict=True)
    with pytest.raises(MalformedLineError):
        cluster_text(*job_args, SweepArguments(**JOB_ARGUMENTS), strict=True)
    assert not (tmp_path / "out/centres").exists()
    assert (
        kmeans_text(*job_args, 2, 0.01).text.n_rejected == 1
        and "1 bad lines" in caplog.text
    )
