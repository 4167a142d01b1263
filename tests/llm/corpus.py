"""Helpers for building small test corpora. All texts, labels and credentials are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names of the operators' output and intermediate columns, used to test for name collisions.
COLLIDING_COLUMNS = """
kept Score size ids words rate whole others path component_id rejected n_words secrets detections
failed_bits n_tokens copies toxic features id_key _key_hash a.b
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\twords \n",
    "non\xa0breaking spaces\x1fand\x00controls\x85",
    "İstanbul Kelvin ÄÖÜ straße 日本語のテキスト 😀😀 é",
    "<s> </s> <unk> <0x41> 12345 !!!",
]


def generate_text(seed, n_words, alphabet="abcdefghiklmnoprstu"):
    """Generate random text from a fixed synthetic vocabulary over ``alphabet``."""
    vocab_rng = random.Random(alphabet)
    text_rng = random.Random(seed)
    vocabulary = [
        "".join(vocab_rng.choices(alphabet, k=vocab_rng.randint(2, 8)))
        for _ in range(400)
    ]
    return " ".join(text_rng.choices(vocabulary, k=n_words))


def make_arrow_documents(texts, ids=None, langs=None, sources=None):
    columns = [
        range(len(texts)) if ids is None else ids,
        texts,
        langs or ["en"] * len(texts),
        sources or ["web"] * len(texts),
        [text and len(text) or None for text in texts],
    ]
    return pa.table(
        [pa.array(c, f.type) for c, f in zip(columns, DOCUMENT_SCHEMA)],
        schema=DOCUMENT_SCHEMA,
    )


def documents(spark, texts, **columns):
    """Create a documents DataFrame in up to two partitions, with ``COLLIDING_COLUMNS`` added."""
    docs = spark.createDataFrame(make_arrow_documents(texts, **columns)).coalesce(2)
    return docs.select("*", *(F.lit("extra").alias(name) for name in COLLIDING_COLUMNS))


def write_documents(output_dir, texts, **columns):
    pq.write_table(
        make_arrow_documents(texts, **columns), output_dir / "documents.parquet"
    )
    return str(output_dir)


def run_sql(statement, data_dir, table="documents"):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(statement).to_arrow_table()


def collect_sorted_by_id(df):
    """Collect the rows sorted by ``doc_id``, nulls first."""
    return sorted(
        df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id or 0)
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
