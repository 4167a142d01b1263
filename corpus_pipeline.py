"""Five-stage pipeline from raw documents to training tokens; each stage writes a Parquet table.

Each stage takes ``(spark, docs, sf_dir)``, derives any statistics it needs from its input
documents, and processes all of them. All stages except the last preserve the input columns. Empty
input produces empty output. See each operator's docstring for how it handles edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyk.llm.columns import pack_non_text_columns, restore_columns
from steadyk.llm.language_id import fit_language_model, identify_languages
from steadyk.llm.mixing import mix_sources, explode_copies
from steadyk.llm.near_duplicates import drop_near_duplicates
from steadyk.llm.piece_encoding import encode
from steadyk.llm.pieces import PieceModel, tokenizer_path
from steadyk.llm.queries import (
    MIX_CONFIG,
    TOKENIZER,
    read_documents,
    fit_default_secret_model,
)
from steadyk.llm.secrets import MASK, redact_secrets
from steadyk.session import apply_text_settings, release_driver_memory
from steadyk.sources.workspace import write_temp_table


def _init_stage(spark: SparkSession) -> None:
    """Configure the session so a stage can run standalone, and free the previous stage's memory."""
    apply_text_settings(spark)
    release_driver_memory(spark)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no labelled language, or whose text is null or has no letters."""
    _init_stage(spark)
    packed_df = docs.select("text", pack_non_text_columns(docs))
    classified_df = identify_languages(
        packed_df, fit_language_model(docs), keep=packed_df.columns
    )
    return restore_columns(docs, classified_df.filter("NOT rejected"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate, keeping the lowest id per near-duplicate group and one copy of repeated rows."""
    _init_stage(spark)
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. No documents are dropped."""
    _init_stage(spark)
    n_chars = F.when(F.col("text").contains(MASK), F.length("text")).otherwise(
        F.col("n_chars")
    )
    masked_df = redact_secrets(docs, fit_default_secret_model(spark), path="source")
    return masked_df.withColumn("n_chars", n_chars)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times. Copies keep the original id."""
    _init_stage(spark)
    packed_df = docs.select(
        "doc_id", "text", "source", "lang", F.struct("*").alias("whole")
    )
    return explode_copies(mix_sources(packed_df, **MIX_CONFIG, keep=["whole"])).select(
        "whole.*"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count, and whether decoding round-trips the text."""
    _init_stage(spark)
    model = PieceModel(tokenizer_path(TOKENIZER))
    return encode(docs, model, keep=["doc_id", "lang", "source"], verify=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_to_weights),
    ("piece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_temp_table(stage(spark, docs, sf_dir), name)
    return docs
