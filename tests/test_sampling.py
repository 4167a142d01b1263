from itertools import combinations
from math import ceil, sqrt

import numpy as np
import pandas as pd
import pytest

from steadyk import limits
from steadyk.operators.sampling import (
    bootstrap,
    sample_initial_centres,
    subsample,
    ticket,
)
from steadyk.queries import resampling
from tests.brute_force import read_valid_vectors

N_POINTS = 20_000


@pytest.fixture
def ids(spark):
    return spark.range(N_POINTS).toDF("point_id")


def assert_uniform(sampled_ids, weights=None):
    """Assert that the empirical CDF of the sampled IDs is close to the uniform CDF."""
    counts = np.bincount(sampled_ids, weights, N_POINTS).cumsum()
    assert np.abs(
        counts / counts[-1] - np.arange(1, N_POINTS + 1) / N_POINTS
    ).max() < 2 / sqrt(counts[-1])


@pytest.mark.parametrize("task_rows", [10, 1_000_000], ids=["by cut-off", "by rank"])
@pytest.mark.parametrize("size", [2, 4000, N_POINTS, N_POINTS + 1])
def test_subsample_selects_rows_with_lowest_random_keys(
    ids, configure, size, task_rows
):
    configure({limits.TASK_ROWS: task_rows})
    sample = (
        subsample(ids.repartition(3), N_POINTS, size, 2, seed=7)
        .where("h = 1")
        .toPandas()
    )
    ordered_df = ids.selectExpr("*", "1 AS h").orderBy(
        ticket(7, "subsample", "h", "point_id")
    )
    assert sorted(sample.point_id) == sorted(ordered_df.limit(size).toPandas().point_id)


def test_subsamples_are_uniform_and_independent(ids):
    samples = [
        rows.point_id
        for seed in (42, 43)
        for _, rows in subsample(ids, N_POINTS, 4000, 3, seed).toPandas().groupby("h")
    ]
    for sample in samples:
        assert_uniform(sample)
    for left, right in combinations(samples, 2):
        assert abs(len(set(left) & set(right)) - 4000**2 / N_POINTS) < 2 * sqrt(4000)


def test_bootstrap_samples_have_exact_size_and_are_uniform_and_independent(ids):
    samples = [
        rows
        for _, rows in bootstrap(ids, N_POINTS, N_POINTS, 3).toPandas().groupby("h")
    ]
    inclusion_prob = 1 - (1 - 1 / N_POINTS) ** N_POINTS
    for rows in samples:
        assert rows.times.sum() == N_POINTS and rows.point_id.is_unique
        assert abs(len(rows) / N_POINTS - inclusion_prob) < 2 / sqrt(N_POINTS)
        assert_uniform(rows.point_id, rows.times)
    for left, right in combinations(samples, 2):
        assert abs(
            len(set(left.point_id) & set(right.point_id)) / N_POINTS - inclusion_prob**2
        ) < 2 / sqrt(N_POINTS)


@pytest.mark.parametrize("size", [1, 300])
def test_bootstrap_depends_on_seed_but_not_partitioning(ids, size):
    sampled_rows = sorted(bootstrap(ids, N_POINTS, size, 2).collect())
    assert sum(row.times for row in sampled_rows) == 2 * size
    assert sampled_rows == sorted(
        bootstrap(ids.repartition(5), N_POINTS, size, 2).collect()
    )
    assert sampled_rows != sorted(bootstrap(ids, N_POINTS, size, 2, seed=-1).collect())


def test_initial_centres_are_uniform_for_each_cluster_index(ids):
    members = ids.selectExpr("point_id DIV 10 AS h", "point_id")
    initial_centres = sample_initial_centres(members, ["h"], [2, 4, 11]).toPandas()
    assert len(initial_centres) == (2 + 4) * N_POINTS // 10
    for _, sampled_ids in initial_centres.groupby("cluster_no").point_id:
        assert abs(((sampled_ids % 10 + 0.5) / 10).mean() - 0.5) < 1 / sqrt(
            len(sampled_ids)
        )


def test_rejects_invalid_sizes(ids):
    with pytest.raises(ValueError):
        subsample(ids, N_POINTS, -1)
    with pytest.raises(ValueError):
        bootstrap(ids, N_POINTS, 5, n_resamples=0)


def test_resampling_queries_sample_only_valid_points(spark, odd_dir):
    valid_ids = set(read_valid_vectors(odd_dir).index)
    assert set(resampling.sample_exact(spark, odd_dir).toPandas().point_id) == valid_ids

    subsamples = resampling.resample(spark, odd_dir).toPandas()
    assert (
        list(subsamples.groupby("h").point_id.nunique())
        == [ceil(len(valid_ids) / 5)] * 10
    )
    bootstrap_samples = resampling.resample_bootstrap(spark, odd_dir).toPandas()
    assert list(bootstrap_samples.groupby("h").times.sum()) == [len(valid_ids)] * 5
    assert {*subsamples.point_id, *bootstrap_samples.point_id} <= valid_ids


def test_init_centroids_selects_distinct_valid_points_per_resample(spark, odd_dir):
    samples = pd.read_parquet(f"{odd_dir}/samples.parquet")
    valid_samples = samples[samples.point_id.isin(read_valid_vectors(odd_dir).index)]
    members = valid_samples.groupby(["study_id", "h"]).point_id.agg(set)
    initial_centres = (
        resampling.init_centroids(spark, odd_dir)
        .toPandas()
        .groupby(["study_id", "h", "k"])
    )
    expected = {
        (*key, k) for key, ids in members.items() for k in (2, 3, 4) if k <= len(ids)
    }
    assert set(initial_centres.groups) == expected
    for (study, h, k), rows in initial_centres:
        assert sorted(rows.cluster_no) == list(range(k))
        assert len(set(rows.point_id) & members[study, h]) == k
