import numpy as np
import pytest

from steadyk.llm import queries
from steadyk.llm.statements import TOP_MATCHES_SQL
from steadyk.llm.top_k import quantize, top_k
from tests.brute_force import assert_same_rows, table
from tests.llm.corpus import run_sql


def vectors(spark, rows):
    embeddings = table(spark, rows, "vec_id bigint, embedding array<double>")
    return quantize(
        embeddings.selectExpr("*", "0 AS id", "0 AS vector", "0 AS score"), scale=1
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_top_matches_match_reference_sql(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = run_sql(TOP_MATCHES_SQL, input_dir, "embeddings")
    assert_same_rows(queries.top_matches(spark, input_dir), expected)


@pytest.mark.parametrize(
    "block_values", [1 << 22, 700], ids=["large tiles", "deep tree"]
)
def test_ties_are_broken_by_smallest_id(spark, block_values):
    n = 5000 * spark.sparkContext.defaultParallelism if block_values > 700 else 1200
    matrix = np.random.default_rng(0).integers(-9, 10, (n, 3))
    candidates = vectors(spark, list(enumerate(matrix.astype(float).tolist())))
    result = top_k(candidates.filter("id < 300"), candidates, 9, block_values, fan_in=2)

    scores = matrix[:300] @ matrix.T
    np.fill_diagonal(scores, -1000)
    top_ids = np.argsort(-scores, axis=1, kind="stable")[:, :9]
    expected = [
        (q, rank + 1, i, scores[q, i]) for (q, rank), i in np.ndenumerate(top_ids)
    ]
    assert sorted(result.collect()) == expected


def test_single_shard_is_ranked_without_merge(spark):
    vectors_df = vectors(spark, [(i, [float(i)]) for i in range(1, 1000)])
    result = top_k(vectors_df, vectors_df.filter("id <= 3"), 2, block_values=6)
    assert sorted(result.filter("query_id = 7").collect()) == [
        (7, 1, 3, 21),
        (7, 2, 2, 14),
    ]


def test_handles_edge_case_vectors_and_empty_input(spark):
    rows = [(0, [2.0**40, -0.5])] * 2 + [(1, [2.0**20, 3.0]), (2, [2.0**40]), (3, [])]
    rows += [
        (1, [2.0**21]),
        (None, [1.0]),
        (4, None),
        (5, [None]),
        (6, [np.nan]),
        (7, [-np.inf]),
    ]
    vectors_df = vectors(spark, rows)
    result = sorted(top_k(vectors_df.filter("id = 0"), vectors_df, 5).collect())
    assert result == [(0, 1, 2, 2**63 - 1), (0, 2, 1, 2**60 - 3), (0, 3, 3, 0)]
    assert top_k(vectors_df.limit(0), vectors_df, 5).isEmpty()
    assert top_k(vectors_df, vectors_df.limit(0), 5).isEmpty()


def test_handles_mixed_lengths_with_one_oversized_vector(spark):
    n = 20_000
    matrix = np.random.default_rng(1).integers(-2, 3, (n, 9))
    lengths = np.arange(n) % 10
    matrix[np.arange(9) >= lengths[:, None]] = 0
    rows = [(i, matrix[i, : lengths[i]].astype(float).tolist()) for i in range(n)]
    rows[9] = (9, rows[9][1] + [0.0] * 1_000_000)
    vectors_df = vectors(spark, rows)
    result = top_k(vectors_df.filter("id < 30"), vectors_df, 7)

    scores = matrix[:30] @ matrix.T
    np.fill_diagonal(scores, -1000)
    top_ids = np.argsort(-scores, axis=1, kind="stable")[:, :7]
    expected = [
        (q, rank + 1, i, scores[q, i]) for (q, rank), i in np.ndenumerate(top_ids)
    ]
    assert sorted(result.collect()) == expected
