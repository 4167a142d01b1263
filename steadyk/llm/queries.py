"""Predefined jobs over a directory of Parquet tables. Each takes ``(spark, data_dir)``.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels``
(``doc_id``, ``toxic``), ``pages`` (``page_id``, ``url``) and ``embeddings`` (``vec_id``,
``embedding``). Where a job can be expressed in SQL, the equivalent query is in ``statements``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyk.llm import licenses, quality
from steadyk.llm.columns import in_fold
from steadyk.llm.language_id import fit_language_model, identify_languages
from steadyk.llm.mixing import mix_sources
from steadyk.llm.near_duplicates import find_near_duplicates
from steadyk.llm.piece_encoding import encode
from steadyk.llm.pieces import PieceModel, tokenizer_path, tokenizer_words
from steadyk.llm.secrets import SecretModel, fit_secret_model, scan_secrets
from steadyk.llm.token_counts import count_tokens, prefix_counts, compute_truncations
from steadyk.llm.top_k import quantize, top_k
from steadyk.llm.toxicity import fit_toxicity_model, score_toxicity
from steadyk.llm.url_filter import ALLOW, BLOCK, filter_urls, create_rules_table
from steadyk.operators.partitioning import union_all
from steadyk.session import apply_text_settings
from steadyk.sources.tables import read_table
from steadyk.sources.workspace import write_temp_table

MIX_CONFIG = {"weights": (3, 1, 2), "budget": 1.5, "max_repeats": 2, "hold": "lang"}
TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
TOXICITY_THRESHOLD = 0.7
URL_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configure the session for text processing and read all columns of the documents table."""
    apply_text_settings(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def fit_default_secret_model(spark: SparkSession) -> SecretModel:
    """Train the forest on synthetic findings, using the tokenizer's words as the dictionary."""
    return fit_secret_model(spark, tokenizer_words(tokenizer_path(TOKENIZER)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words ``taken`` per document in a 150% mix that preserves language proportions."""
    mixed_df = mix_sources(read_documents(spark, data_dir), **MIX_CONFIG)
    return mixed_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the ``held_out`` third's labels from training."""
    held_out = in_fold(3, 1)
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = fit_toxicity_model(
        docs, spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    )
    scored_df = score_toxicity(docs, model, keep=["doc_id", "held_out"])
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and how much fits in a 4,096-token context window."""
    model = PieceModel(tokenizer_path(TOKENIZER))
    return count_tokens(read_documents(spark, data_dir), model, CONTEXT_TOKENS)


def budget_truncations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute truncation points for three context sizes using only the persisted prefix counts."""
    model = PieceModel(tokenizer_path(TOKENIZER))
    prefix_counts_df = write_temp_table(
        prefix_counts(read_documents(spark, data_dir), model), "prefix-counts"
    )
    return compute_truncations(prefix_counts_df, [128, 1024, CONTEXT_TOKENS])


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as token ``ids`` and check that they round-trip to the original text."""
    model = PieceModel(tokenizer_path(TOKENIZER))
    return encode(read_documents(spark, data_dir), model, verify=True)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.75 on five-word shingles."""
    return find_near_duplicates(read_documents(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, base phrase positions and highest confidence."""
    reported_detections = licenses.filter_reported(F.col("detections"))
    base_detections = F.filter("detections", lambda detection: detection.is_base)
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections.start).cast("long").alias("first_word"),
        F.array_max(base_detections.start).cast("long").alias("last_word"),
        licenses.format_labels(base_detections).alias("base_labels"),
        licenses.format_labels(reported_detections).alias("labels"),
        F.coalesce(F.array_max(reported_detections.confidence), F.lit(0.0)).alias(
            "score"
        ),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate and secret counts, with the secrets' kinds and spans."""
    docs = read_documents(spark, data_dir)
    return scan_secrets(
        docs, fit_default_secret_model(spark), path="source"
    ).selectExpr(
        "doc_id",
        "n_candidates",
        "bigint(size(secrets)) AS n_secrets",
        "size(secrets) > 0 AS has_secret",
        "array_join(sort_array(array_distinct(secrets.kind)), ',') AS kinds",
        "secrets",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics and results under the minimal and standard policies."""
    metrics_df = quality.evaluate_rules(read_documents(spark, data_dir))
    return quality.apply_policy(metrics_df, quality.STANDARD).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (quality.MINIMAL.violations() != 0).alias("base_failed"),
        "kept",
        "failed_bits",
        "failed_rules",
        "policy",
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-rule ablations for each policy using only the persisted metrics table."""
    metrics_df = write_temp_table(
        quality.evaluate_rules(read_documents(spark, data_dir)), "ledger"
    )
    policies = (quality.MINIMAL, quality.STANDARD, quality.STRICT)
    return union_all(
        quality.compute_ablations(metrics_df, policy) for policy in policies
    )


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(4, 2))
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model, keep=["doc_id", "held_out"])


def top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five top-scoring other embeddings for each embedding whose id is divisible by 50."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k(vectors.filter("id % 50 = 0"), vectors, k=5)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and verdict."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return filter_urls(pages, create_rules_table(spark, URL_RULES))
