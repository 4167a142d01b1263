import math
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from steadyk.llm import queries
from steadyk.llm.texts import chain_hash
from steadyk.llm.toxicity import (
    FtrlParams,
    FeatureHasher,
    fit_toxicity_model,
    log_count_ratio,
    score_toxicity,
)
from tests.brute_force import assert_same_rows, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    write_documents,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_labelled_texts(n):
    """Return synthetic texts and labels; toxic texts have a made-up insult or an ordered word pair."""
    rng, texts = random.Random(0), []
    for i in range(n):
        filler = generate_text(i, rng.randint(0, 2))
        phrase = [
            "Grubnak!",
            f"you {filler} smell",
            f"smell {filler} you",
            "you",
            "smell",
        ][i % 5]
        texts.append(
            f"{generate_text(-i, rng.randint(4, 30))} {phrase} {generate_text(n + i, 10)}"
        )
    return texts, [int(i % 5 < 2) for i in range(n)]


def reference_features(text, bits=22):
    """Return a text's hashed features as an index-to-value dict, computed word by word."""
    cleaned = re.sub(f"[{re.escape(string.punctuation)}]", " ", text)
    words = [word.lower() for word in cleaned.split()]
    counts = Counter()
    hashes = [
        np.array([xxhash.xxh3_64_intdigest(word.encode())], np.uint64) for word in words
    ]
    for i, word in enumerate(words):
        for term in (word, word[:4], word[:6]):
            counts[1 + (xxhash.xxh3_64_intdigest(term.encode()) >> 64 - bits)] += 1
        for gap, next_hash in enumerate(hashes[i + 1 : i + 4], 1):
            counts[
                1
                + 2**bits
                + (chain_hash(hashes[i] + gap, next_hash).item() >> 64 - bits)
            ] += 1
    length_norm = (1 + len(words) / 100) ** -0.25
    return {0: 1.0} | {
        slot: min(count, 2) * length_norm for slot, count in counts.items()
    }


def reference_ftrl_weights(examples, params=FtrlParams()):
    """Fit weights with dict-based FTRL-Proximal, scaling features by their log-count ratio."""
    clean, toxic = (
        Counter(i for x, y in examples if y == label for i in x) for label in (0, 1)
    )
    toxic_fraction = toxic.total() / (clean + toxic).total()
    ratios = {
        i: (toxic[i] / toxic_fraction + 10) / (clean[i] / (1 - toxic_fraction) + 10)
        for i in clean + toxic
    }
    scale = {i: max(math.log(ratio), 0) for i, ratio in ratios.items()} | {0: 1}
    z, n = Counter(), Counter()

    def get_weight(i):
        thresholded_z = math.copysign(max(abs(z[i]) - params.l1, 0), z[i])
        return -thresholded_z / (
            (params.beta + math.sqrt(n[i])) / params.alpha + params.l2
        )

    for x, y in examples * params.epochs:
        error = 1 / (1 + math.exp(-sum(get_weight(i) * scale[i] * x[i] for i in x))) - y
        for i in x:
            g = error * scale[i] * x[i]
            z[i] += g - (
                math.sqrt(n[i] + g * g) - math.sqrt(n[i])
            ) / params.alpha * get_weight(i)
            n[i] += g * g
    return Counter({i: get_weight(i) * scale[i] for i in scale})


def test_scores_match_reference_ftrl_regardless_of_partitioning(spark, configure):
    texts, toxic = make_labelled_texts(400)
    docs = documents(spark, texts)
    labels = table(spark, [*enumerate(toxic[:300])], LABEL_SCHEMA)
    train_rows = (
        docs.where("doc_id < 300").orderBy(F.xxhash64("doc_id", "text")).collect()
    )
    weights = reference_ftrl_weights(
        [(reference_features(row.text), toxic[row.doc_id]) for row in train_rows]
    )
    margins = [
        sum(weights[i] * x for i, x in reference_features(text).items())
        for text in texts
    ]
    scored = collect_sorted_by_id(
        score_toxicity(docs, fit_toxicity_model(docs, labels))
    )
    expected = 1 / (1 + np.exp(-np.array(margins)))
    np.testing.assert_allclose([row.score for row in scored], expected, atol=1e-4)

    configure({"spark.sql.shuffle.partitions": 3})
    assert (
        collect_sorted_by_id(
            score_toxicity(docs, fit_toxicity_model(docs.repartition(11), labels))
        )
        == scored
    )


def test_log_count_ratio_keeps_only_toxic_correlated_features():
    clean, toxic, zeros = np.array([[20, 0, 20, 20, 0], [20, 20, 20, 0, 0], [0] * 5])
    np.testing.assert_allclose(
        log_count_ratio(clean, toxic), [1, np.log(5), 0, 0, 0], rtol=1e-6
    )
    for class_counts in ((zeros, zeros), (zeros, toxic), (clean, zeros)):
        assert list(log_count_ratio(*class_counts)) == [1, 0, 0, 0, 0]


def test_features_never_span_two_texts():
    hasher = FeatureHasher()
    texts = ["a b c", None, "d e"]
    rows, slots, _ = hasher.of(pa.array(texts))
    for row, text in enumerate(texts):
        assert list(slots[rows == row]) == list(
            hasher.of(pa.array([text], pa.string()))[1]
        )


def test_held_out_labels_are_predicted_without_leakage(spark, tmp_path):
    texts, toxic = make_labelled_texts(900)
    input_dir = write_documents(tmp_path, texts)
    labels = pd.DataFrame({"doc_id": range(900), "toxic": toxic})
    held_out = np.array([zlib.crc32(b"%d" % i) % 3 == 1 for i in range(900)])
    labels.to_parquet(tmp_path / "labels.parquet")
    scored = queries.toxicity_scores(spark, input_dir).toArrow()
    rows = scored.to_pandas().sort_values("doc_id")
    assert list(rows.held_out) == list(held_out)
    assert (rows.predicted == toxic)[held_out].mean() > 0.97

    labels.assign(toxic=labels.toxic ^ held_out).to_parquet(tmp_path / "labels.parquet")
    assert_same_rows(queries.toxicity_scores(spark, input_dir), scored)


def test_model_is_sparse_and_scores_edge_case_rows(spark):
    texts, toxic = make_labelled_texts(1500)
    labels = [*enumerate(toxic), (0, 0), (1500, 0), (1501, None), (None, 1), (9999, 1)]
    docs = documents(spark, [*texts, None, "unlabelled"])
    model = fit_toxicity_model(docs, table(spark, labels, LABEL_SCHEMA))
    assert len(model.slots) < 1000

    long_text = "calm " * 200_000
    test_texts = [
        "«GRUBNAK»",
        long_text,
        f"{long_text} grubnak",
        "",
        "",
        *EDGE_CASE_TEXTS,
    ]
    ids = [None, 0, 1, 2, 2, *range(3, 3 + len(EDGE_CASE_TEXTS))]
    scores = [
        row.score
        for row in collect_sorted_by_id(
            score_toxicity(documents(spark, test_texts, ids=ids), model)
        )
    ]
    assert scores[0] > 0.7 and scores[2] > scores[1]
    assert len(set(scores[3:8])) == 1 and all(0 < score < 0.7 for score in scores[3:])


def test_score_is_one_half_without_training_labels(spark):
    model = fit_toxicity_model(documents(spark, []), table(spark, [], LABEL_SCHEMA))
    assert score_toxicity(documents(spark, ["any"]), model).first().score == 0.5
    assert score_toxicity(documents(spark, []), model).isEmpty()
