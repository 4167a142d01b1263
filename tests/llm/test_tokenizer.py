"""Test prefix token counts and lattice encoding against the sentencepiece library."""

import random
import struct

import pandas as pd
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from steadyk.llm import queries
from steadyk.llm.piece_encoding import decode, encode
from steadyk.llm.pieces import PieceModel, tokenizer_path
from steadyk.llm.token_counts import (
    count_tokens,
    prefix_counts,
    tokens_in_prefix,
    truncate,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    generate_text,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "The internationalization of tokenizers, unbelievably, works.\r\n",
    "a" + " " * 40 + "b ▁ c▁▁d \ufeff\ufffe\U0010ffff",
    "=" * 90 + "abracadabra" * 9 + "Достопримечательности" * 3,
]
LONG_TEXTS = ["a" * 300_000, generate_text(0, 60_000), "語" * 20_000]
LONG_WORDS = [generate_text(n, n).replace(" ", "") for n in (1500, 6000)] + [
    " " * 5000,
    "éa" * 4000,
]
LONG_WORDS += ["=" * n for n in range(44, 98)]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(queries.TOKENIZER))


@pytest.fixture(scope="module")
def model():
    return PieceModel(tokenizer_path(queries.TOKENIZER))


def test_lattice_matches_bpe_merges_on_concatenated_pieces(model, library):
    rng, pieces = random.Random(0), list(model.pieces)
    texts = ["".join(rng.choices(pieces, k=5)) for _ in range(5000)]
    for _ in range(500):
        texts.append(
            "".join(char * rng.randint(1, 35) for char in rng.sample(" a=.\n", 3))
        )
    assert [model.encode_word(f" {text}") for text in texts] == library.encode(texts)


def test_prefix_counts_match_encoding_each_prefix(spark, model, library):
    prefix_df = prefix_counts(documents(spark, TEXTS), model, keep=["doc_id", "text"])
    counts = F.col("prefix_tokens")
    derived_cols = truncate(F.col("text"), counts, 4), tokens_in_prefix(
        counts, F.lit(9)
    )
    summaries = collect_sorted_by_id(
        count_tokens(documents(spark, TEXTS), model, budget=4)
    )
    for row, summary, text in zip(
        collect_sorted_by_id(prefix_df.select("*", *derived_cols)), summaries, TEXTS
    ):
        full_text = text or ""
        expected = [
            len(library.encode(full_text[:n])) for n in range(len(full_text) + 1)
        ]
        fit_chars = max(n for n, count in enumerate(expected) if count <= 4)
        assert row[2:] == (expected, text and text[:fit_chars], expected[:10][-1])
        assert summary[1:4] == (len(full_text.encode()), expected[-1], expected[-1] > 4)
        assert (summary.fit_chars, summary.fit_tokens) == (
            fit_chars,
            expected[fit_chars],
        )


def test_count_tokens_handles_long_texts_and_duplicate_rows(spark, model, library):
    texts = [*LONG_TEXTS, LONG_TEXTS[-1]]
    rows = collect_sorted_by_id(
        count_tokens(documents(spark, texts, ids=[None, 0, 1, 1]), model, 4096)
    )
    assert [row.n_tokens for row in rows] == [*map(len, library.encode(texts))]


@pytest.mark.parametrize("max_common_words", [0, 50])
def test_encode_matches_sentencepiece_and_round_trips(
    spark, model, library, max_common_words
):
    texts = [
        *TEXTS,
        *LONG_TEXTS,
        *LONG_WORDS,
        "same row",
        "same row",
        "same id",
        "no id",
        "none",
    ]
    docs = documents(spark, texts, ids=[*range(len(texts) - 5), 99, 99, 99, None, None])
    encoded = encode(docs, model, max_common_words, keep=["text", "ids", "a.b"])
    rows = encoded.withColumn("decoded", decode(F.col("ids"), model)).collect()
    assert len(rows) == len(texts) and encoded.columns == ["text", "a.b", "ids"]
    for row in rows:
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "").replace("▁", " ")


def test_decode_handles_special_and_invalid_ids(spark, model, library):
    id_lists = [[1, *library.encode("Hi"), 2], [model.byte_ids[0xFF], 0], []]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [-1, None]]], "ids array<int>"
    )
    decoded = [row[0] for row in df.select(decode(F.col("ids"), model)).collect()]
    assert decoded == [*library.decode(id_lists), None, "⁇  ⁇ "]


def write_unigram_model(path, scores, lossless=True):
    """Write a unigram model with synthetic pieces in protobuf wire format and return its path."""

    def serialize_piece(text, score, piece_type):
        body = (
            bytes([10, len(text.encode())])
            + text.encode()
            + b"\x15"
            + struct.pack("<f", score)
        )
        return bytes([10, len(body) + 2]) + body + bytes([24, piece_type])

    pieces = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(text, score, 1) for text, score in scores.items()),
    ]
    pieces += [
        serialize_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * lossless)
    ]
    byte_fallback = bytes([18, 5, 24, 1, 152, 2, lossless])
    remove_extra_whitespaces = bytes([26, 2, 32, not lossless])
    path.write_bytes(b"".join([*pieces, byte_fallback, remove_extra_whitespaces]))
    return str(path)


@pytest.mark.parametrize("lossless", [True, False], ids=["lossless", "normalising"])
def test_unigram_model_picks_most_likely_segmentation(spark, tmp_path, lossless):
    rng = random.Random(0)
    pieces = [
        "▁",
        *"abc",
        *("".join(rng.choices("▁abc", k=2 + n % 3)) for n in range(60)),
    ]
    scores = {text: -rng.randint(9, 72) / 8 for text in pieces}
    path = write_unigram_model(tmp_path / "unigram.model", scores, lossless)
    texts = ["".join(rng.choices("aabbcc  éü", k=n)) for n in range(60)]
    texts += ["".join(rng.choices("abc", k=20_000)), "é", "é", "   "]
    library = SentencePieceProcessor(model_file=path)
    model = PieceModel(path)
    encoded = encode(documents(spark, texts), model)
    rows = collect_sorted_by_id(
        encoded.withColumn("decoded", decode(F.col("ids"), model))
    )
    assert [row.ids for row in rows] == library.encode(texts)
    assert [row.decoded for row in rows] == library.decode(library.encode(texts))
    if not lossless:
        with pytest.raises(ValueError, match="byte fallback"):
            count_tokens(documents(spark, texts), model, 1)


def test_stored_documents_match_sentencepiece(spark, data_dir, library):
    texts = pd.read_parquet(f"{data_dir}/documents.parquet").sort_values("doc_id").text
    expected = library.encode(list(texts))
    result = queries.piece_encoding(spark, data_dir)
    encoded = collect_sorted_by_id(result)
    plan = get_physical_plan(result).partition("Initial Plan")[0]
    assert (plan.count("Exchange hash"), plan.count("SortMergeJoin")) == (1, 0)
    assert [row.ids for row in encoded] == expected and all(
        row.round_trip for row in encoded
    )
    count_rows = collect_sorted_by_id(queries.token_counts(spark, data_dir))
    assert [row[2:4] for row in count_rows] == [
        (len(ids), len(ids) > 4096) for ids in expected
    ]


def test_budget_truncations_return_longest_prefix_within_budget(
    spark, data_dir, library
):
    texts = pd.read_parquet(f"{data_dir}/documents.parquet").set_index("doc_id").text
    rows = queries.budget_truncations(spark, data_dir).collect()
    assert len(rows) == 3 * len(texts)
    for doc_id, budget, n_tokens, fit_chars, fit_tokens in rows:
        text = texts[doc_id]
        lengths = range(fit_chars, min(fit_chars + 8, len(text)) + 1)
        full_count, fit_count, *longer_counts = map(
            len, library.encode([text, *(text[:n] for n in lengths)])
        )
        assert (full_count, fit_count) == (n_tokens, fit_tokens)
        assert fit_count <= budget < min(longer_counts, default=budget + 1)


def test_empty_input_returns_no_rows(spark, model):
    assert encode(documents(spark, []), model, verify=True).collect() == []
    assert count_tokens(documents(spark, []), model, 1).isEmpty()
