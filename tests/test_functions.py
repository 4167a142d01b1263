import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from steadyk.functions.batches import sum_by_key, rebatch_by_group
from steadyk.functions.geometry import (
    NearestCentreSearch,
    unique_row_indices,
    squared_distances,
)
from steadyk.functions.k_lists import EXPANDED_KS_SQL, k_ranges, with_k_ranges
from steadyk.functions.scores import pair_count, decimal_pair_count
from tests.brute_force import table


@pytest.mark.parametrize("n_centres", [2, 7, 300])
@pytest.mark.parametrize(
    ("scale", "offset"), [(1, 0), (0.1, 0), (1, 1e9), (1e-25, 0), (1e19, 0), (1e200, 0)]
)
def test_nearest_search_is_exact_with_ties_offsets_and_overflow(
    n_centres, scale, offset
):
    rng = np.random.default_rng(n_centres)
    points, centroids = (
        rng.integers(-3, 4, (n, 4)) * float(scale) for n in (900, n_centres)
    )
    points, centroids = points + offset, centroids + offset
    with np.errstate(over="ignore"):
        sq_dists = np.array(
            [squared_distances(points, centroid) for centroid in centroids]
        )
    ranked = sq_dists.argsort(axis=0, stable=True)
    search = NearestCentreSearch(points)
    assert (search.nearest(centroids) == ranked[0]).all()
    assert (search.nearest(centroids, skip=ranked[0]) == ranked[1]).all()


def test_nearest_search_distinguishes_centroids_below_float32_precision():
    centroids = np.array([[1.0, 5.0], [1.0 + 1e-12, 5.0]])
    assert NearestCentreSearch(np.array([[9.0, 0.0], [-9.0, 0.0]])).nearest(
        centroids
    ).tolist() == [1, 0]


def test_unique_row_indices_treats_signed_zeros_as_equal():
    rows = np.array([[0.0, 1.0], [2.0, 1.0], [-0.0, 1.0], [3.0, 1.0], [2.0, 1.0]])
    assert unique_row_indices(rows).tolist() == [0, 1, 3]


@given(st.lists(st.integers(0, 6), min_size=1), st.integers(1, 5))
@settings(deadline=None, database=None)
def test_rebatch_splits_only_at_group_boundaries(keys, batch_size):
    batches = pa.table({"key": sorted(keys)}).to_batches(batch_size)
    batch_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"])
    ]
    assert sum(batch_keys, []) == sorted(keys)
    assert all(left[-1] != right[0] for left, right in zip(batch_keys, batch_keys[1:]))
    assert max(map(len, batch_keys)) <= max(map(keys.count, keys)) + 2 * batch_size


@given(st.lists(st.integers(-3, 40)))
@settings(deadline=None, database=None)
def test_sum_by_key_counts_each_key(keys):
    unique_keys, counts = sum_by_key(
        np.array(keys, dtype=np.int64), np.ones(len(keys), dtype=np.int64)
    )
    assert list(zip(unique_keys, counts)) == [
        (key, keys.count(key)) for key in sorted(set(keys))
    ]


def test_pair_counts_do_not_overflow_for_large_row_counts(spark):
    counts_df = spark.range(1).selectExpr("4294967295L AS n", "1000000000001L AS m")
    long_count, decimal_count = counts_df.select(
        pair_count("n"), decimal_pair_count("m")
    ).first()
    assert (long_count, decimal_count) == (
        4294967295 * 4294967294 // 2,
        1000000000001 * 10**12 // 2,
    )


def expand_k_ranges(text):
    try:
        return sorted(set().union(*k_ranges(text)))
    except ValueError:
        return None


@pytest.mark.parametrize(
    ("text", "ks"),
    [
        ("1,4,...,6,9,...,8", [1, 4, 5, 6, 8, 9]),
        ("5,...,3,x, 7,+2,,..", [2, 3, 4, 5]),
        ("3,x,...,4,99999999999", [3, 4]),
        ("", []),
        *((text, None) for text in ("...,3", "3,...", "3,...,x,5", "3,...,...,5")),
    ],
)
def test_k_list_is_expanded(text, ks):
    assert expand_k_ranges(text) == ks


def test_spark_and_python_k_list_parsers_agree(spark):
    tokens = [
        "2",
        "5",
        "+3",
        "-1",
        "07",
        "...",
        "...",
        "",
        "x",
        " 4",
        "2147483648",
        "1.0",
        "6\n",
    ]
    rng = np.random.default_rng(1)
    texts = [(",".join(rng.choice(tokens, rng.integers(1, 6))),) for _ in range(400)]
    parsed_df = with_k_ranges(table(spark, texts, "text string"), "text")
    for text, ks in parsed_df.selectExpr(
        "text", f"IF(open_range, NULL, {EXPANDED_KS_SQL})"
    ).collect():
        assert ks == expand_k_ranges(text), text
