import random

import numpy as np
import pyarrow as pa
import pytest

from steadyk import limits
from steadyk.llm import queries
from steadyk.llm.components import connected_components
from steadyk.llm.minhash import CirculantMinHash, shingle_sets
from steadyk.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from steadyk.llm.statements import DUPLICATE_GROUPS_SQL
from tests.brute_force import assert_same_rows, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    run_sql,
    write_documents,
)


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.fixture(scope="module")
def hard_dir(tmp_path_factory):
    """Write a corpus of hard deduplication cases.

    Covers exact duplicates, a transitive chain of near-duplicates, shared passages, and
    edits on both sides of the similarity threshold.
    """
    rng = random.Random(0)
    passage = generate_text(0, 64)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two WORDS",
        "é",
        "É",
        "a b c d e",
        "a b c d",
    ]
    texts += [make_numbered_words(5 * i, 5 * i + 50) for i in range(40)]
    texts += [make_numbered_words(1000, 1079), make_numbered_words(1000, 1104)]
    texts += [make_numbered_words(2000, 2078), make_numbered_words(2000, 2104)]
    texts += [
        f"{passage} {generate_text(i, rng.randint(7, 40))}" for i in range(1, 150)
    ]
    for i in range(200):
        words = generate_text(f"original {i % 4}", 120).split()
        for position in rng.sample(range(120), rng.randint(1, 4)):
            words[position] = rng.choice("xyz")
        texts.append(" ".join(words))
    ids = rng.sample(range(-1000, 1000), len(texts))
    return write_documents(tmp_path_factory.mktemp("hard"), texts, ids=ids)


@pytest.mark.parametrize("tables", ["data_dir", "hard_dir"])
def test_duplicate_groups_match_brute_force(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    assert_same_rows(
        queries.duplicate_groups(spark, input_dir),
        run_sql(DUPLICATE_GROUPS_SQL, input_dir),
    )


def test_finds_all_duplicates_when_documents_share_one_bucket(
    spark, configure, hard_dir
):
    configure({limits.BROADCAST_ROWS: 0})
    degenerate_minhash = CirculantMinHash(bands=1, rows=1, bits=1)
    groups_df = find_near_duplicates(
        queries.read_documents(spark, hard_dir), minhash=degenerate_minhash
    )
    assert_same_rows(groups_df, run_sql(DUPLICATE_GROUPS_SQL, hard_dir))


def test_signatures_use_circular_shifts_and_estimate_jaccard_similarity():
    minhash = CirculantMinHash()
    permutations = minhash.permutations()
    texts = [
        make_numbered_words(start, start + 74)
        for start in range(20_000)
        if start % 100 in (0, 10)
    ]
    shingles = shingle_sets(pa.array(texts), 5)
    signatures = minhash.signatures(shingles, permutations)
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.75, abs=0.01)
    band_keys = minhash.band_keys(signatures)
    assert (band_keys[::2] == band_keys[1::2]).mean() == pytest.approx(
        0.75**4, abs=0.02
    )
    assert minhash.miss_probability(0.75) < 3e-7

    initial_perm, circulant_perm = permutations[:, : 1 << minhash.bits]
    indices = initial_perm[shingles[0] >> (64 - minhash.bits)]
    assert all(
        signatures[0, k] == np.roll(circulant_perm, -k)[indices].min()
        for k in (0, 1, 159)
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (900, 900),
    ]
    expected = [(i, 0) for i in range(1, 60)] + [
        (i, 100) for i in (*range(101, 400), 500)
    ]
    assert (
        sorted(
            connected_components(
                table(spark, edges * 2, "a bigint, b bigint")
            ).collect()
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    long_text = make_numbered_words(0, 150_000)
    texts = [
        long_text,
        f"{long_text} more",
        "the same id",
        "same row",
        "same row",
        "same row",
        None,
    ]
    docs = documents(spark, texts, ids=[4, 3, 5, 5, 5, None, 6])
    deduped_df = drop_near_duplicates(docs)
    expected = [(None, "same row"), (3, texts[1]), (5, "same row"), (6, None)]
    assert (
        deduped_df.columns == docs.columns
        and [row[:2] for row in collect_sorted_by_id(deduped_df)] == expected
    )


def test_empty_input_yields_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_templated_pages_match_brute_force(spark):
    fields = np.random.default_rng(0).integers(0, 24, (4000, 12))
    pages = np.tile(
        np.array(make_numbered_words(0, 250).split(), object), (len(fields), 1)
    )
    pages[:, 10:250:20] = fields.astype(str)
    # Each field that differs between two pages changes five of their 246 shingles.
    n_shared = 246 - 5 * sum(
        (column[:, None] != column).astype(np.int16) for column in fields.T
    )
    adjacency = 4 * n_shared >= 3 * (492 - n_shared)
    expected = np.arange(len(fields), dtype=np.int16)
    while (
        expected != (min_labels := np.where(adjacency, expected, 4000).min(axis=1))
    ).any():
        expected = min_labels

    groups = collect_sorted_by_id(
        find_near_duplicates(documents(spark, [*map(" ".join, pages)]))
    )
    assert [row.component_id for row in groups] == list(expected)
    assert 2000 < len(set(expected)) < 3900
