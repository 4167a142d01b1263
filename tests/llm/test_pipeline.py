from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from steadyk.llm.pieces import tokenizer_path
from steadyk.llm.queries import TOKENIZER
from steadyk.llm.secrets import MASK
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, write_documents

# Fake credential, used only in this test.
PASSWORD = "9f27c1d04be8a6357e"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {i: generate_text(i, 80) for i in range(60)} | {
        60: generate_text(60, 30_000)
    }
    dirty_texts = {
        100: generate_text(0, 80, "αβγδεζ"),
        101: clean_texts[1].upper(),
        102: f"{clean_texts[2]} {generate_text(0, 3)}",
        103: f"{generate_text(103, 80)} password={PASSWORD} {generate_text(104, 5)}",
    }
    rows = [
        *clean_texts.items(),
        *dirty_texts.items(),
        *enumerate(EDGE_CASE_TEXTS[:3], 200),
    ]
    ids, texts = zip(*rows, (5, clean_texts[5]), (None, generate_text(999, 80)))
    langs = [None if doc_id in (7, 100) else "en" for doc_id in ids]
    sources = [("a", "b", None)[i % 3] for i in range(len(ids))]
    docs = documents(spark, texts, ids=ids, langs=langs, sources=sources)

    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        previous_docs = docs
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == previous_docs.dtypes or name == "piece_encoding"
        outputs.append(docs.collect())
    filtered, deduped, masked, mixed, encoded = outputs

    assert Counter(row.doc_id for row in filtered) == Counter(
        [*clean_texts, 5, None, 101, 102, 103]
    )
    assert Counter(row.doc_id for row in deduped) == Counter([*clean_texts, None, 103])
    (masked_row,) = set(masked) - set(deduped)
    assert len(masked) == len(deduped) and masked_row.n_chars == len(masked_row.text)
    assert masked_row.text == dirty_texts[103].replace(PASSWORD, MASK)
    assert set(mixed) <= set(masked) and max(Counter(mixed).values()) == 2
    reference_tokenizer = SentencePieceProcessor(model_file=tokenizer_path(TOKENIZER))
    expected = Counter(
        (row.doc_id, *reference_tokenizer.encode(row.text)) for row in mixed
    )
    assert Counter((row.doc_id, *row.ids) for row in encoded) == expected
    assert all(row.round_trip for row in encoded)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_documents(tmp_path, []))
    assert result.columns == [
        "doc_id",
        "lang",
        "source",
        "ids",
        "n_tokens",
        "round_trip",
    ]
    assert result.isEmpty()
