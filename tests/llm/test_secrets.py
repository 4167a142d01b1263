"""All credentials in these tests are synthetic."""

import math
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql import functions as F

from steadyk.llm import queries
from steadyk.llm.forest import Forest, train_forest
from steadyk.llm.secret_candidates import CueStrength, cue_of, find_candidates
from steadyk.llm.secret_examples import generate_synthetic_findings
from steadyk.llm.secret_features import SecretFeatureExtractor
from steadyk.llm.secrets import redact_secrets, scan_secrets
from tests.brute_force import table
from tests.llm.corpus import collect_sorted_by_id, documents


@pytest.fixture(scope="module")
def model(spark):
    # A session that has observed a metric can no longer be serialised along with a model.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    return queries.fit_default_secret_model(spark)


def fill_templates(templates, value=None):
    return [
        template.replace("§", value or default)
        for template, default in templates.items()
    ]


def redact_texts(spark, model, texts):
    return [
        row.text
        for row in collect_sorted_by_id(
            redact_secrets(documents(spark, texts), model, "source")
        )
    ]


def test_accuracy_on_held_out_synthetic_findings(spark, model):
    findings = list(
        generate_synthetic_findings(
            sorted(model.features.dictionary), repeats=10, seed=99
        )
    )
    texts = [before + value + after for value, before, after, _, _ in findings]
    docs = documents(spark, texts, sources=[finding[3] for finding in findings])
    rows = collect_sorted_by_id(scan_secrets(docs, model, path="source"))
    assert (
        np.mean(
            [bool(row.secrets) == finding[4] for row, finding in zip(rows, findings)]
        )
        > 0.96
    )
    assert sum(row.n_candidates > 0 and not row.secrets for row in rows) > 150


def test_features_match_hand_computed_values():
    features = SecretFeatureExtractor(["flow", "lower", "sun"]).of(
        "SunFlower12", 'a db_pass = "', '"', ".env"
    )
    counts = {"upper": 2, "digits": 2, "coverage": 6, "class_changes": 4, "runs": 1}
    assert {name: features[name] * 11 for name in counts} == pytest.approx(counts)
    assert (
        features["entropy"] == pytest.approx(math.log2(11))
        and features["pair_bits"] == 30 / 11
    )
    assert (features["length"], features["name_cue"]) == (11, CueStrength.PASSWORD)
    assert (
        features["quoted"]
        == features["by_assignment"]
        == features["path_1"]
        == 1 - features["path_0"]
        == 1
    )


def test_cues_match_only_whole_identifier_parts():
    assert not any(
        map(cue_of, ["passengers", "keywords", "monkey", "secretary", "author"])
    )
    assert [*map(cue_of, ["row_key", "APIKey", "PGPASSWORD"])] == [*CueStrength][1:]


def test_forest_scores_match_spark_ml_probabilities(spark):
    points = np.random.default_rng(0).integers(0, 9, (400, 3)).astype(float)
    rows = [(point.tolist(), float(point.sum() % 5 < 2)) for point in points[:300]]
    spark_model = train_forest(
        table(spark, rows, "features array<double>, label double"), 7, 4
    )
    expected = [
        spark_model.predictProbability(Vectors.dense(point))[1]
        for point in points[250:]
    ]
    np.testing.assert_allclose(
        Forest.of(spark, spark_model).scores(points[250:]), expected
    )


@pytest.mark.parametrize(
    "unit",
    [
        "key=",
        'key="',
        "key>",
        "key:",
        "a",
        "-----BEGIN PRIVATE KEY-----",
        "://a:",
        "mysql -p",
    ],
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    candidates = [*find_candidates(pa.array([unit * (400_000 // len(unit))]))]
    assert sum(len(candidate.value) for _, candidate in candidates) <= 1_200_000
    assert time.process_time() - start_time < 10


def test_secret_scan_counts_secrets_in_stored_documents(spark, data_dir):
    docs = queries.read_documents(spark, data_dir)
    for row in queries.secret_scan(spark, data_dir).join(docs, "doc_id").collect():
        assert row.n_secrets == row.text.lower().count('token = "')
