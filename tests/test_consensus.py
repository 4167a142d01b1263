import numpy as np
import pytest
from pyspark.sql import functions as F

from steadyk import limits
from steadyk.operators import consensus, runs
from steadyk.operators.components import consensus_components
from steadyk.operators.pairs import consensus_matrix, pair_histogram
from steadyk.operators.selection import choose_k
from steadyk.queries import logged_consensus
from tests.brute_force import (
    LABEL_SCHEMA,
    assert_same_rows,
    pair_counts,
    run_sql,
    table,
)

TILED_LIMITS = {limits.TASK_CELLS: 0, limits.TILE_LABELS: 25}


def make_noisy_labels(n_points, n_runs, drawn_share, noise):
    """Return label rows that mostly cluster point ``i`` by ``i % 3``, rotating labels per run."""
    rng = np.random.default_rng(n_points)
    return [
        (0, h, i, (i + h) % 3 if rng.random() > noise else int(rng.integers(3)))
        for h in range(n_runs)
        for i in range(n_points)
        if rng.random() < drawn_share
    ]


def test_three_runs_match_hand_computed_values(spark):
    clusters = [(0, 0, 1), (0, 1, 1), (0, 1, 1)]
    rows = [(0, h, i, c) for h, run in enumerate(clusters) for i, c in enumerate(run)]
    labels = table(spark, rows, LABEL_SCHEMA)
    expected_matrix = [
        (0, 0, 1, 1, 3, 1 / 3),
        (0, 0, 2, 0, 3, 0),
        (0, 1, 2, 2, 3, 2 / 3),
    ]
    assert sorted(consensus_matrix(labels, ["g"]).collect()) == expected_matrix
    metrics = consensus.measure(pair_histogram(labels, ["g"]), ["g"]).first()
    assert tuple(metrics) == pytest.approx((0, 3, 1 / 3, 2 / 3))
    sizes = runs.cluster_sizes(labels, ["g"])
    assert runs.average_connectivity(sizes, ["g"]).first() == (0, 3, 3, 9, 1 / 3)
    assert {
        row.density for row in runs.connectivity_density(sizes, ["g"]).collect()
    } == {5 / 3}


@pytest.mark.parametrize("tile_labels", [None, 700], ids=["whole", "tiled"])
@pytest.mark.parametrize("drawn_share", [0.15, 0.9], ids=["sparse", "dense"])
def test_every_pair_is_counted_once(spark, configure, drawn_share, tile_labels):
    configure(
        {limits.TASK_CELLS: 0, limits.TILE_LABELS: tile_labels} if tile_labels else {}
    )
    rows = make_noisy_labels(400, 14, drawn_share, noise=0.3)
    matrix = consensus_matrix(table(spark, rows + rows[::5], LABEL_SCHEMA), ["g"])
    cells = sorted(
        matrix.drop("consensus").toPandas().itertuples(index=False, name=None)
    )
    assert cells == sorted(
        (*pair, *counts) for pair, counts in pair_counts(rows).items()
    )


def test_pair_histogram_scales_with_distinct_label_vectors(spark):
    n = 120_000
    labels = spark.range(2 * n).selectExpr(
        "0 AS g",
        "int(id % 2) AS h",
        "id DIV 2 AS point_id",
        "int(point_id % (2 + h)) AS cluster_no",
    )
    histogram = pair_histogram(labels, ["g"]).groupBy("together").agg(F.sum("n_pairs"))
    pairs_by_modulus = {
        mod: mod * (n // mod) * (n // mod - 1) // 2 for mod in (1, 2, 3, 6)
    }
    together_once = pairs_by_modulus[2] + pairs_by_modulus[3] - 2 * pairs_by_modulus[6]
    assert dict(histogram.collect()) == {
        2: pairs_by_modulus[6],
        1: together_once,
        0: pairs_by_modulus[1] - together_once - pairs_by_modulus[6],
    }


@pytest.mark.parametrize(
    "name",
    [
        "consensus_measure",
        "item_consensus",
        "cluster_consensus",
        "consensus_components",
    ],
)
def test_tiled_queries_match_reference_sql(spark, configure, odd_dir, name):
    configure(TILED_LIMITS)
    expected = run_sql(getattr(logged_consensus, f"{name.upper()}_SQL"), odd_dir)
    assert_same_rows(getattr(logged_consensus, name)(spark, odd_dir), expected)


def test_connected_components_handle_chain_exceeding_task_limit(spark, configure):
    configure(TILED_LIMITS | {limits.TASK_ROWS: 60})
    ids = np.random.default_rng(0).permutation(400).tolist()
    edge_starts = [i for i in range(399) if i != 149]
    rows = [
        (0, h, point, 0)
        for i in edge_starts
        for h in (2 * i, 2 * i + 1)
        for point in ids[i : i + 2]
    ]
    result = consensus_components(table(spark, rows, LABEL_SCHEMA), ["g"]).collect()
    expected = [
        (0, i, min(component), len(component))
        for component in (ids[:150], ids[150:])
        for i in component
    ]
    assert sorted(result) == sorted(expected)


def test_choose_k_picks_smallest_k_for_tied_or_null_scores(spark):
    rows = [(0, 2, None), (0, 3, 0.2 + 1e-12), (0, 4, 0.2), (1, 5, None), (1, 4, None)]
    scores = table(spark, rows, "g int, k int, ambiguity double")
    result = choose_k(scores, ["g"], ["ambiguity"], 1e-9)
    expected = [(0, "ambiguity", 3, 0.2 + 1e-12, 2), (1, "ambiguity", 4, None, 0)]
    assert sorted(result.collect()) == expected
