import math
import re
from collections import Counter

import pandas as pd
import pytest

from steadyk import limits
from steadyk.llm import queries
from steadyk.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)

# Synthetic languages, each with its own vocabulary.
ALPHABETS = {"aa": "abcdefghi", "bb": "abcdeöüß", "cc": "абвгдежз"}
LANGS = [*ALPHABETS] * 40
TEXTS = [
    generate_text(i, 60, ALPHABETS[lang]).title() + ", 42 it's."
    for i, lang in enumerate(LANGS)
]


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [*TEXTS, None, "", "ignored"], langs=[*LANGS, "aa", "dd", None]
    )
    return fit_language_model(docs)


def grams(text):
    words = (f"    {word} " for word in re.findall(r"[^\W\d_]+", text.lower()))
    return [word[i : i + 5] for word in words for i in range(len(word) - 4)]


def cross_entropy(training_text, text):
    counts = {5: Counter(grams(training_text))}
    for order in (4, 3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram):
        if not ngram:
            return 2**-16
        ngram_counts = counts[len(ngram)]
        count_of_counts = Counter(ngram_counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        context_counts = [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        backoff = probability(ngram[1:])
        discounted = max(ngram_counts[ngram] - discount, 0)
        return (
            (discounted + discount * len(context_counts) * backoff)
            / sum(context_counts)
            if context_counts
            else backoff
        )

    return sum(-math.log2(probability(ngram)) for ngram in grams(text)) / len(
        grams(text)
    )


def test_cross_entropy_matches_reference_kneser_ney(spark, model):
    texts = [
        generate_text("new", 8, alphabet) + " x-y2z ä2b-c"
        for alphabet in ALPHABETS.values()
    ]
    texts += ["g9 h2i hig3 h264", "ö9 b2ü"]
    training_texts = {
        lang: " ".join(TEXTS[LANGS.index(lang) :: 3]) for lang in ALPHABETS
    }
    for row, text in zip(
        collect_sorted_by_id(identify_languages(documents(spark, texts), model)), texts
    ):
        bits, lang = min(
            (cross_entropy(training_texts[lang], text), lang) for lang in ALPHABETS
        )
        assert (row.bits_per_char, row.lang_pred) == (pytest.approx(bits), lang)


def test_rejects_only_unknown_languages(spark, model):
    known = [
        generate_text(f"new {n}", n, alphabet)
        for n in (1, 5, 150_000)
        for alphabet in ALPHABETS.values()
    ]
    unknown = [generate_text(0, 50, "αβγδεζ"), generate_text(0, 50, "aeimnopqrsuvw")]
    rows = collect_sorted_by_id(
        identify_languages(documents(spark, known + unknown), model)
    )
    assert [row.lang_pred for row in rows[:9]] == [*ALPHABETS] * 3
    assert [row.rejected for row in rows] == [False] * 9 + [True] * 2
    assert (
        rows[8].score > 0.9 and rows[9].score < 0.1 and rows[9].lang_pred in ALPHABETS
    )


def test_alphanumeric_words_are_scored_on_letters_only(spark, model):
    texts = [
        generate_text(0, 9, ALPHABETS["bb"]).replace(" ", "2 ") + "2",
        "x9 q2w mp3 z264 " * 5,
    ]
    known, unknown = collect_sorted_by_id(
        identify_languages(documents(spark, texts), model)
    )
    assert (known.lang_pred, known.rejected, unknown.rejected) == ("bb", False, True)


def test_results_are_independent_of_sharding_and_partitioning(spark, configure, model):
    docs = documents(spark, [*TEXTS[:9], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    expected = collect_sorted_by_id(identify_languages(docs, model))
    configure(
        {
            limits.BROADCAST_VALUES: model.chars.size // 2,
            "spark.sql.shuffle.partitions": 3,
        }
    )
    sharded_model = fit_language_model(
        documents(spark, TEXTS, langs=LANGS).repartition(5)
    )
    assert (
        collect_sorted_by_id(identify_languages(docs.repartition(4), sharded_model))
        == expected
    )


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, TEXTS[:1] * 2, langs=["zz", "mm"])
    model = fit_language_model(docs, order=2)
    assert {row.lang_pred for row in identify_languages(docs, model).collect()} == {
        "mm"
    }
    assert identify_languages(documents(spark, []), model).collect() == []


def test_texts_without_letters_are_undetermined(spark, model):
    texts = ["́", "12 + 3", "12 + 3", *EDGE_CASE_TEXTS]
    docs = documents(spark, texts, ids=[None, 0, *range(len(texts) - 2)])
    rows = collect_sorted_by_id(identify_languages(docs, model))
    assert [row[1:] for row in rows[:6]] == [("und", 0, True, None)] * 6
    assert all(row.lang_pred in ALPHABETS and 0 <= row.score <= 1 for row in rows[6:])
    assert (
        identify_languages(documents(spark, [None]), model).first().lang_pred == "und"
    )


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", True)), ("aa", ("aa", False))]
)
def test_fit_with_zero_or_one_labelled_document(spark, lang, expected):
    docs = documents(spark, TEXTS[:1], langs=[lang])
    row = identify_languages(docs, fit_language_model(docs)).first()
    assert (row.lang_pred, row.rejected) == expected


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    pdf = queries.language_labels(spark, data_dir).toPandas()
    pdf = pdf.merge(pd.read_parquet(f"{data_dir}/documents.parquet")).query("held_out")
    assert len(pdf) > 30 and (pdf.lang_pred == pdf.lang).mean() > 0.95
    assert not pdf.rejected.any()
