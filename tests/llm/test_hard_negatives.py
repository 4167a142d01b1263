import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from steadyk import limits
from steadyk.functions.batches import to_vectors
from steadyk.llm.angles import (
    MAX_SCORE,
    fit_directions,
    split_into_tiles,
    compute_tile_bounds,
    measure,
)
from steadyk.llm.hard_negatives import (
    Shard,
    build_index,
    quantize_labelled_vectors,
    mine_hard_negatives,
)
from tests.brute_force import table

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def product(a, b):
    return max(-MAX_SCORE, min(MAX_SCORE, sum(x * y for x, y in zip(a, b))))


def reference_triplets(rows):
    valid_rows = sorted(
        (vec_id, label, [math.floor(256 * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    )
    by_id = {vec_id: rest for vec_id, *rest in reversed(valid_rows)}
    for anchor, (label, vector) in by_id.items():
        if anchor % 10:
            continue
        ranked = sorted(
            (-product(vector, other), i, other_label)
            for i, (other_label, other) in by_id.items()
        )
        positives = [
            (i, -neg_score)
            for neg_score, i, other_label in ranked
            if other_label == label and i != anchor
        ]
        negatives = [
            (i, -neg_score)
            for neg_score, i, other_label in ranked
            if other_label != label
        ]
        for positive, positive_score in positives[:5]:
            in_window = [
                (i, score)
                for i, score in negatives
                if 50 * positive_score <= 100 * score <= 95 * positive_score
            ]
            for rank, (negative, score) in enumerate(in_window[:3], 1):
                yield anchor, positive, rank, negative, positive_score, score


def make_index_batch(vectors, labels, directions):
    vectors = pa.array(vectors, pa.list_(pa.int64()))
    norms, angles = measure(vectors, directions)
    columns = [np.arange(len(vectors)), labels, vectors, norms, to_vectors(angles)]
    return pa.record_batch(columns, names=["id", "label", "vector", "norm", "angles"])


@pytest.mark.parametrize(
    "task_values", [2_000_000, 1500], ids=["one shard", "many shards"]
)
def test_triplets_match_brute_force(spark, configure, task_values):
    configure({limits.TASK_VALUES: task_values})
    rng = np.random.default_rng(0)
    vectors = (rng.integers(-3, 4, (240, 4)) / 16).tolist() + [
        [0.1, 0.1, 0.0, 0.1]
    ] * 120
    vectors[10:90:10] = [
        [0.0] * 4,
        [],
        [0.5],
        [0.01] * 5000,
        None,
        [None],
        [math.nan],
        [-math.inf],
    ]
    vectors[100:104] = [[2.0**exponent] * 4 for exponent in (30, 30, 14.5, 14.3)]
    rows = [
        (i, vector, [1, 1, 0, 2, 1][i % 5] + i % 20 // 10)
        for i, vector in enumerate(vectors)
    ]
    rows += [rows[0], (1, [1.0] * 4, 7), (None, [1.0] * 4, 1), (400, [1.0] * 4, None)]
    rows += [(410, [0.1] * 4, 8), (-10, [0.1] * 4, 9), (-11, [-0.1] * 4, 9)]
    colliding_columns = dict.fromkeys(
        ["id", "vector", "norm", "shard", "windows"], F.lit("extra")
    )
    index = build_index(
        quantize_labelled_vectors(
            table(spark, rows, EMBEDDING_SCHEMA).withColumns(colliding_columns)
        )
    )
    triplets = sorted(mine_hard_negatives(index, F.col("id") % 10 == 0).collect())
    assert triplets == sorted(reference_triplets(rows)) and len(triplets) > 300
    assert (index.n_shards > 1) == (task_values == 1500)
    assert {0, MAX_SCORE} < {triplet.positive_score for triplet in triplets}


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(-(2**40), 2**40), max_size=4), min_size=1, max_size=6)
)
def test_score_bounds_contain_exact_score(vectors):
    vectors += [[3 * x for x in vectors[0]], [-x for x in vectors[0]]]
    directions = fit_directions(pa.array(vectors, pa.list_(pa.int64())), 3)
    batch = make_index_batch(vectors, [0] * len(vectors), directions)
    for anchor in batch.to_pylist():
        norm_and_angles = anchor["norm"], np.array(anchor["angles"], np.float32)
        for tile in split_into_tiles(batch, 3):
            scores = np.array([product(anchor["vector"], vectors[i]) for i in tile.ids])
            for bounds in (tile.each(), compute_tile_bounds([tile])):
                low, high = bounds.score_bounds(*norm_and_angles)
                assert (low <= scores).all() and (scores <= high).all()


@pytest.mark.parametrize(
    "size", [0, 1, 2**14, 23170, 23171, 2**15, 2**16, 2**30, 2**31, 2**40]
)
def test_scores_are_exact_at_integer_overflow_boundaries(size):
    vectors = [[size, size], [-size, -size], [size, -size], [0, 0]]
    batch = make_index_batch(vectors, [2, 1, 2, 1], np.eye(2))
    (tile,) = split_into_tiles(batch, 4)
    for anchor in batch.to_pylist():
        scores = tile.scores(np.arange(4), np.array(anchor["vector"]), anchor["norm"])
        assert list(scores) == [product(anchor["vector"], vectors[i]) for i in tile.ids]
    assert [list(tile.labelled(label).ids) for label in range(4)] == [
        [],
        [1, 3],
        [0, 2],
        [],
    ]


def test_search_prunes_most_clustered_vectors():
    rng = np.random.default_rng(0)
    cluster_ids = np.arange(8000) // 500
    vectors = (200 * np.eye(32)[cluster_ids] + rng.normal(0, 6, (8000, 32))).astype(int)
    sample = pa.array(
        vectors.reshape(16, 500, 32).swapaxes(0, 1)[:20].reshape(-1, 32).tolist()
    )
    batch = make_index_batch(
        vectors.tolist(), np.arange(8000) % 2, fit_directions(sample, 16)
    )
    shard = Shard([*split_into_tiles(batch, 1000)])
    scores = vectors @ vectors[0]
    anchor = batch.to_pylist()[0] | {
        "windows": [{"id": 0, "low": 20_000, "high": 40_000}]
    }
    top_scores = [hit[-1] for hit in shard.search(anchor, 3, same_label=False)]
    assert top_scores == sorted(scores[1::2][scores[1::2] <= 40_000])[:-4:-1]
    assert shard.n_scored <= 250


def test_empty_input_and_invalid_arguments(spark):
    index = build_index(quantize_labelled_vectors(table(spark, [], EMBEDDING_SCHEMA)))
    assert mine_hard_negatives(index, F.lit(True)).collect() == []
    with pytest.raises(ValueError):
        mine_hard_negatives(index, F.lit(True), n_negatives=0)
