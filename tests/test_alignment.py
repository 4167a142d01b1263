from itertools import permutations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from steadyk import limits
from steadyk.functions.matching import solve_assignment
from steadyk.operators.alignment import align_labels, cluster_recovery_scores
from tests.brute_force import LABEL_SCHEMA, table

SQUARE_MATRICES = st.integers(1, 6).flatmap(
    lambda k: arrays(int, (k, k), elements=st.integers(0, 4))
)


@settings(deadline=None, max_examples=400)
@given(SQUARE_MATRICES)
def test_solve_assignment_returns_first_optimal_permutation(gains):
    rows = range(len(gains))
    assert tuple(solve_assignment(gains)) == max(
        permutations(rows), key=lambda p: gains[rows, p].sum()
    )


def test_solve_assignment_recovers_large_planted_permutation():
    rng = np.random.default_rng(0)
    expected = rng.permutation(300)
    gains = rng.integers(0, 3, (300, 300))
    gains[range(300), expected] += 3
    assert list(solve_assignment(gains)) == list(expected)


def test_align_labels_beats_greedy_matching_and_preserves_disjoint_runs(
    spark, configure
):
    configure({limits.BROADCAST_ROWS: 0})
    anchor = [(0, -2, i, int(i >= 9)) for i in range(13)]
    # The largest contingency cell (five points labelled 0 in both runs) is not in the optimal mapping.
    swapped = [(0, 5, i, int(5 <= i < 9)) for i in range(13)]
    disjoint = [(0, 7, 100, 2), (1, 0, 100, 1)]
    labels = table(spark, (anchor + swapped + disjoint) * 2, LABEL_SCHEMA)
    rows = sorted(align_labels(labels, ["g"]).collect())
    assert [row[:5] for row in rows] == [
        *((*row, 13) for row in anchor),
        *((*row[:3], 1 - row[3], 8) for row in swapped),
        (0, 7, 100, 2, 0),
        (1, 0, 100, 1, 1),
    ]
    assert [row.voted_no for row in rows[:13]] == [0] * 9 + [1] * 4
    assert align_labels(labels.limit(0), ["g"]).collect() == []


def test_recovery_scores_distinguish_stable_from_merged_clusters(spark):
    anchor = [(0, 1, i, i // 4) for i in range(12)] + [(0, 1, 50, 3)]
    merged = [(0, 2, i, 7 if i < 4 else 0) for i in range(12)]
    # Points missing from either the anchor or the run are excluded from the comparison.
    partial = [(0, 3, i, 1) for i in (0, 1, 90, 91)] + [
        (0, 3, i, i // 7 * 2) for i in range(4, 8)
    ]
    labels = table(
        spark, (anchor + merged + partial + [(1, 0, 0, 0)]) * 2, LABEL_SCHEMA
    )
    assert sorted(cluster_recovery_scores(labels, ["g"]).collect()) == [
        (0, 0, 4, 2, 1.0, 1.0, 2, 0),
        (0, 1, 4, 2, 0.625, 0.5, 0, 1),
        (0, 2, 4, 1, 0.5, 0.5, 0, 1),
        (0, 3, 1, 0, None, None, 0, 0),
        (1, 0, 1, 0, None, None, 0, 0),
    ]
