import numpy as np
import pytest

from steadyk import limits
from steadyk.llm import queries
from steadyk.llm.balancing import STRATUM_TOLERANCE
from steadyk.llm.mixing import mix_sources, explode_copies
from steadyk.llm.statements import SOURCE_TARGETS_SQL
from tests.brute_force import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    run_sql,
    write_documents,
)

PASSTHROUGH_COLUMNS = ["doc_id", "source", "lang"]


def test_targets_match_sql_and_are_met_within_half_a_document(
    spark, configure, tmp_path
):
    rng = np.random.default_rng(0)
    texts = (
        EDGE_CASE_TEXTS
        + ["w " * n for n in rng.integers(1, 60, 400)]
        + ["w " * 200_000]
    )
    source_names = ["hot", "hot", "hot", "a", "B", "é", "～", "😀", "", None]
    sources = (
        ["blank"] * 3
        + [source_names[i % 10] for i in range(len(texts) - 4)]
        + ["one long"]
    )
    langs = [("en", "de", None)[i % 3] for i in range(len(texts))]
    input_dir = write_documents(tmp_path, texts, sources=sources, langs=langs)

    mixed_df = queries.source_mix(spark, input_dir)
    expected = run_sql(SOURCE_TARGETS_SQL, input_dir)
    assert_same_rows(mixed_df.select(expected.column_names), expected)
    assert not any(
        operator in get_physical_plan(mixed_df)
        for operator in ("Python", "Arrow", "SortMergeJoin")
    )
    pdf = (
        mixed_df.toPandas()
        .sort_values("doc_id")
        .assign(source=list(map(repr, sources)))
    )
    assert pdf.copies.between(0, 2).all() and not pdf.copies[pdf["size"] == 0].any()
    for _, group in pdf.groupby("source"):
        assert (
            abs(group.taken.sum() - group.target.iloc[0])
            <= group["size"].max() / 2 + 1e-6
        )

    configure({limits.BROADCAST_ROWS: 9, "spark.sql.shuffle.partitions": 3})
    assert_same_rows(queries.source_mix(spark, input_dir), mixed_df)


def test_exponentially_tilted_rates_preserve_language_proportions(spark):
    doc_counts = {
        ("a", "en"): 240,
        ("a", "de"): 60,
        ("b", "en"): 100,
        ("b", "de"): 200,
        ("c", "de"): 80,
    }
    sources, langs = zip(*(key for key, n in doc_counts.items() for _ in range(n)))
    docs = documents(spark, ["w w"] * len(langs), sources=sources, langs=langs)
    mixed_df = mix_sources(
        docs,
        {"a": 3, "b": 1},
        max_repeats=9,
        hold="lang",
        keep=[*PASSTHROUGH_COLUMNS, "size"],
    )

    rate = mixed_df.toPandas().groupby(["source", "lang"]).rate.first()
    assert rate["c", "de"] == 0 and rate["a", "de"] > 2 * rate["a", "en"]
    assert rate["a", "de"] / rate["a", "en"] == pytest.approx(
        rate["b", "de"] / rate["b", "en"]
    )
    sampled = explode_copies(mixed_df).toPandas()
    assert dict(sampled.source.value_counts()) == {"a": 510, "b": 170}
    assert (sampled.lang == "en").mean() == pytest.approx(0.5, abs=0.03)
    assert not sampled.duplicated(["doc_id", "copy_no"]).any()


def test_source_targets_take_precedence_over_conflicting_strata(spark):
    names = ["x"] * 50 + ["y"] * 50
    ids = [None, 1, 1, *range(3, 100)]
    docs = documents(spark, ["w"] * 100, ids=ids, sources=names, langs=names)
    pdf = mix_sources(docs, (4, 1), hold="lang", keep=PASSTHROUGH_COLUMNS).toPandas()
    assert dict(pdf.groupby("source").rate.first()) == pytest.approx(
        {"x": 1.6, "y": 0.4}
    )
    assert len(pdf) == 100 and dict(pdf.groupby("source").copies.sum()) == {
        "x": 80,
        "y": 20,
    }


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_empty_input_yields_no_copies(spark, texts):
    rows = mix_sources(documents(spark, texts), (1,), hold="lang").collect()
    assert [(row.target, row.copies) for row in rows] == [(0, 0)] * len(texts)


def test_negative_weight_raises(spark):
    with pytest.raises(ValueError):
        mix_sources(documents(spark, []), {"a": -1})


def test_copies_are_rounded_per_document_when_ids_are_null(spark):
    docs = documents(spark, [f"text number {i}" for i in range(200)], ids=[None] * 200)
    copies = [row.copies for row in mix_sources(docs, [1], budget=1.5).collect()]
    assert sorted(copies) == [1] * 100 + [2] * 100


def test_source_with_duplicate_rows_meets_target(spark):
    docs = documents(spark, ["one row again"] * 200, ids=[7] * 200)
    copies = [row.copies for row in mix_sources(docs, [1], budget=1.3).collect()]
    assert sorted(copies) == [1] * 140 + [2] * 60


def reference_sampling_rates(word_counts, targets, max_repeats):
    """Compute sampling rates by alternating bisection on the source and stratum log factors."""

    def compute_rates(source_log_factors, stratum_log_factors):
        return np.minimum(
            np.exp(source_log_factors[:, None] + stratum_log_factors), max_repeats
        )

    def find_root(residual_fn, size):
        estimate = np.zeros(size)
        for step in 8 / 2.0 ** np.arange(40):
            estimate -= step * np.sign(residual_fn(estimate))
        return estimate

    stratum_targets = word_counts.sum(axis=0) * targets.sum() / word_counts.sum()
    slack, b = STRATUM_TOLERANCE * np.maximum(stratum_targets, 1), np.zeros(
        len(stratum_targets)
    )
    for _ in range(200):
        a = find_root(
            lambda x: (word_counts * compute_rates(x, b)).sum(axis=1) - targets,
            len(targets),
        )
        b = find_root(
            lambda x: (word_counts * compute_rates(a, x)).sum(axis=0)
            - stratum_targets
            + slack * x,
            len(stratum_targets),
        )
        b -= np.average(b, weights=slack)
    return compute_rates(a, b)


@pytest.mark.parametrize("broadcast_rows", [200_000, 0], ids=["collected", "as tables"])
def test_rates_match_reference_solver_with_many_languages(
    spark, configure, broadcast_rows
):
    configure(
        {limits.BROADCAST_ROWS: broadcast_rows, "spark.sql.shuffle.partitions": 2}
    )
    word_counts = np.random.default_rng(0).integers(1, 40, (3, 300))
    sources, langs = (
        [f"{n:03}" for n in axis.ravel()] for axis in np.indices(word_counts.shape)
    )
    docs = documents(
        spark, ["w " * n for n in word_counts.ravel()], sources=sources, langs=langs
    )
    rates = (
        mix_sources(docs, (3, 1, 2), hold="lang").toPandas().sort_values("doc_id").rate
    )
    expected = reference_sampling_rates(
        word_counts, word_counts.sum() * np.array([3, 1, 2]) / 6, 2
    )
    assert expected.max() == 2
    np.testing.assert_allclose(rates, expected.ravel(), atol=1e-4)
