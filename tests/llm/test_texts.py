import pyarrow as pa

from steadyk.llm.columns import approx_top_by_weight
from steadyk.llm.texts import Words, map_slices
from steadyk.session import TEXT_SETTINGS, apply_text_settings
from tests.brute_force import table


def test_arrow_batch_size_is_bounded(spark):
    df = spark.range(0, 40, 1, 1).selectExpr("repeat('a', 1000000) AS text")
    sizes = map_slices(
        df, lambda batch: [[len(batch)]], "n long", cut=lambda batch: [batch]
    )
    sizes = [row.n for row in sizes.collect()]
    assert sum(sizes) == 40 and max(sizes) <= 8


def test_words_split_on_ascii_whitespace_only():
    words = Words.split(pa.array(["skipped", " a\x0bb ", None, "", "a\xa0b a"])[1:])
    assert words.vocabulary.take(words.codes).to_pylist() == ["a", "b", "a\xa0b", "a"]
    assert list(words.bounds) == [0, 2, 2, 2, 4]


def test_approx_top_by_weight_fills_limit_despite_ties(spark):
    df = table(spark, [*enumerate([9, 5, 5, 2, 2, 2])], "id int, weight int")
    assert sorted(
        row.weight for row in approx_top_by_weight(df, "weight", 5).collect()
    ) == [2, 2, 5, 5, 9]
    tied_df = spark.range(101).selectExpr("id", "7 AS weight")
    assert [
        approx_top_by_weight(tied_df, "weight", limit).count()
        for limit in (0, 100, 500)
    ] == [0, 100, 101]


def test_operators_do_not_modify_session_config(spark):
    session = spark.newSession()
    for key in TEXT_SETTINGS:
        session.conf.unset(key)
    map_slices(
        session.range(1).selectExpr("'a' AS text"), lambda batch: [[1]], "n long"
    )
    assert not any(session.conf.get(key, None) for key in TEXT_SETTINGS)
    apply_text_settings(session)
    assert {key: session.conf.get(key) for key in TEXT_SETTINGS} == TEXT_SETTINGS
