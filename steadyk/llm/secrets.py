"""Secret detection in text, using a random forest to filter out false positives.

High-recall patterns generate candidates and the forest scores them in the same pass, so there is
no shuffle and no secret value leaves its task. The forest is trained on labelled findings: reviewed
ones if available, otherwise a synthetic dataset. The dictionary is part of the model, so a text
gets the same result in any corpus and on any cluster.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyk.llm.columns import (
    pack_non_text_columns,
    pack_columns,
    named,
    unpack_columns,
    restore_columns,
)
from steadyk.llm.forest import Forest, train_forest
from steadyk.llm.secret_candidates import Candidate, find_candidates
from steadyk.llm.secret_examples import CODE_WORDS, generate_synthetic_findings
from steadyk.llm.secret_features import SecretFeatureExtractor
from steadyk.llm.texts import map_slices
from steadyk.operators.partitioning import spread
from steadyk.sources.workspace import write_temp_table

FINDING_COLUMNS = ["value", "before", "after", "path"]
MASK = "<SECRET>"

_MAX_DEPTH = 14
_CANDIDATE_BATCH_SIZE = 4096
_SECRET_TYPE = pa.struct(
    {"start": "int32", "stop": "int32", "kind": "string", "score": "float64"}
)


@dataclass(frozen=True)
class SecretModel:
    """A random forest and the feature extractor it was trained with."""

    features: SecretFeatureExtractor
    forest: Forest

    def find(
        self, batch: pa.RecordBatch, threshold: float
    ) -> tuple[np.ndarray, list[list[dict]]]:
        """Return the candidate count and detected secrets for each ``text``, ``path`` row."""
        n_candidates = np.zeros(len(batch), np.int64)
        secrets = [[] for _ in range(len(batch))]
        paths = batch["path"].to_pylist()
        for candidates in batched(
            find_candidates(batch["text"]), _CANDIDATE_BATCH_SIZE
        ):
            feature_rows = [
                [*self.features.of(*c[3:], paths[row]).values()]
                for row, c in candidates
            ]
            for (row, candidate), score in zip(
                candidates, self.forest.scores(np.array(feature_rows))
            ):
                n_candidates[row] += 1
                if score >= threshold:
                    _append_or_merge_secret(
                        secrets[row],
                        dict(zip(_SECRET_TYPE.names, (*candidate[:3], score))),
                    )
        return n_candidates, secrets


def list_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Return one row per candidate, to label with ``is_secret`` and pass to ``fit_secret_model``.

    The output has ``doc_id``, ``start``, ``stop``, ``kind`` and the ``FINDING_COLUMNS``, including
    the unredacted value.
    """

    def extract_candidates(batch: pa.RecordBatch) -> list:
        candidates = [*find_candidates(batch["text"])]
        source_rows = batch.drop_columns("text").take(
            pa.array([row for row, _ in candidates], pa.int64())
        )
        columns = (
            [candidate[i] for _, candidate in candidates]
            for i in range(len(Candidate._fields))
        )
        return [source_rows["doc_id"], *columns, source_rows["path"]]

    output_ddl = "doc_id long, start int, stop int, kind string, " + ", ".join(
        f"{name} string" for name in FINDING_COLUMNS
    )
    input_df = _with_path(docs, path, "doc_id")
    return map_slices(input_df, extract_candidates, output_ddl, reads=input_df.columns)


def fit_secret_model(
    spark: SparkSession,
    dictionary: Iterable[str],
    findings: DataFrame | None = None,
    max_findings: int = 200_000,
    n_trees: int = 40,
) -> SecretModel:
    """Train a secret classifier on ``findings``, or on synthetic data if none are given.

    ``findings`` must have the ``FINDING_COLUMNS`` and ``is_secret``. ``dictionary`` is any list of
    common lowercase words, such as ``pieces.tokenizer_words``. At most ``max_findings`` rows are
    used, sampled by hash. Unlabelled rows are skipped, and other nulls are treated as empty strings.
    Raises ``ValueError`` if the findings are empty or contain only one class.
    """
    dictionary = sorted({*CODE_WORDS, *dictionary})
    extractor = SecretFeatureExtractor(dictionary)
    if findings is None:
        columns = [*map(pa.array, zip(*generate_synthetic_findings(dictionary)))]
        findings = spark.createDataFrame(
            pa.table(columns, names=[*FINDING_COLUMNS, "is_secret"])
        )

    def extract_features(batch: pa.RecordBatch) -> list:
        columns = (batch[name].fill_null("").to_pylist() for name in FINDING_COLUMNS)
        return [[[*features.values()] for features in map(extractor.of, *columns)]]

    sampled_df = (
        findings.select(
            *FINDING_COLUMNS, F.col("is_secret").cast("double").alias("label")
        )
        .filter("label IS NOT NULL")
        .orderBy(F.xxhash64(*FINDING_COLUMNS, "label"))
        .limit(max_findings)
    )
    output_ddl = "features array<double>"
    input_columns = FINDING_COLUMNS
    features_df = map_slices(
        spread(sampled_df),
        extract_features,
        output_ddl,
        ["label"],
        input_columns,
        lambda b: [b],
    )
    training_df = write_temp_table(features_df, "findings")
    if training_df.select("label").distinct().count() < 2:
        raise ValueError("the findings must hold both secrets and false alarms")
    return SecretModel(
        extractor, Forest.of(spark, train_forest(training_df, n_trees, _MAX_DEPTH))
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: str | None = None,
    threshold: float = 0.5,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``n_candidates`` and the ``secrets`` that score at least ``threshold``.

    Each secret has zero-based ``start`` and ``stop`` character offsets, a ``kind`` and a ``score``.
    Secrets are sorted by offset, and overlapping ones are merged, keeping the kind and score of the
    longer one. ``path`` names the column holding each text's source path; null means unknown.

    Null and empty texts have no candidates. Long texts are scanned in full, in linear time. Rows
    are processed independently, even if their ids are duplicated. Empty input gives empty output.
    """

    def scan_batch(batch: pa.RecordBatch) -> list:
        n_candidates, secrets = model.find(batch, threshold)
        return [n_candidates, pa.array(secrets, pa.list_(_SECRET_TYPE))]

    output_ddl = """n_candidates long,
        secrets array<struct<start: int, stop: int, kind: string, score: double>>"""
    input_df = _with_path(docs, path, pack_columns(keep))
    return unpack_columns(
        map_slices(input_df, scan_batch, output_ddl, ["kept"], input_df.columns),
        "n_candidates",
        "secrets",
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: str | None = None,
    threshold: float = 0.5,
    mask: str = MASK,
) -> DataFrame:
    """Replace each secret that ``scan_secrets`` finds with ``mask``, keeping all rows and columns."""

    def redact_text(text: str, secrets: list[dict]) -> str:
        starts = [0, *(secret["stop"] for secret in secrets)]
        stops = [*(secret["start"] for secret in secrets), None]
        return mask.join(text[start:stop] for start, stop in zip(starts, stops))

    def redact_batch(batch: pa.RecordBatch) -> list:
        texts, (_, secrets) = batch["text"], model.find(batch, threshold)
        redacted = [
            redact_text(texts[row].as_py(), row_secrets)
            for row, row_secrets in enumerate(secrets)
            if row_secrets
        ]
        has_secrets = pa.array(map(bool, secrets), pa.bool_())
        return [
            pc.replace_with_mask(texts, has_secrets, pa.array(redacted, texts.type))
        ]

    input_df = _with_path(docs, path, pack_non_text_columns(docs))
    return restore_columns(
        docs,
        map_slices(input_df, redact_batch, "text string", ["others"], input_df.columns),
    )


def _with_path(docs: DataFrame, path: str | None, *columns: str | Column) -> DataFrame:
    path_col = F.coalesce(named(path).cast("string"), F.lit("")) if path else F.lit("")
    return docs.select(*columns, "text", path_col.alias("path"))


def _append_or_merge_secret(secrets: list[dict], new_secret: dict) -> None:
    """Append a secret, or merge it with the last one if they overlap. Assumes start offset order."""
    if secrets and new_secret["start"] < secrets[-1]["stop"]:
        last = secrets.pop()
        longer = max(
            last, new_secret, key=lambda secret: secret["stop"] - secret["start"]
        )
        new_secret = longer | {
            "start": last["start"],
            "stop": max(last["stop"], new_secret["stop"]),
        }
    secrets.append(new_secret)
