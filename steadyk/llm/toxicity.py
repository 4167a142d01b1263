"""Toxicity scoring with sparse logistic regression trained by FTRL-proximal (McMahan et al., 2013).

Features are hashed words, word stems, bigrams and skip-grams, each scaled by its log-count ratio
(Wang and Manning, 2012). Feature counting and extraction run in parallel over a bounded sample of
the labelled texts. A single task then trains on that sample in a deterministic order, with
per-coordinate learning rates and L1 regularization that leaves few of the millions of weights
non-zero. The non-zero weights are broadcast, so scoring is a single scan without a shuffle.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyk.functions.batches import bounds_from_keys, group_indices, table_to_batch
from steadyk.llm.texts import (
    Words,
    chain_hash,
    from_bytes,
    hash_strings,
    map_slices,
    text_slices,
    to_bytes,
)
from steadyk.operators.partitioning import (
    broadcast_join_if_small,
    map_partitions,
    spread,
)
from steadyk.sources.workspace import write_temp_table

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_UNICODE_PUNCTUATION = "«»‹›“”„‘’‚…–—¡¿·。、，！？"
_BIAS_INDEX = 0

# Each task emits a dense vector of feature counts, so cap the number of tasks.
_COUNTING_TASKS = 16

# A sparse training example: (feature indices, feature values, label).
Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class FeatureHasher:
    """Extracts sparse text features using the hashing trick.

    Unigrams and word pairs get ``2 ** bits`` hash buckets each. Pairs are far more numerous, so in
    a shared range their hash collisions would add noise to the unigram weights.
    """

    bits: int = 22
    max_skip: int = 2
    stem_lengths: tuple[int, ...] = (4, 6)
    length_power: float = 0.25
    max_count: int = 2

    @property
    def size(self) -> int:
        """The dimension of the feature space, including the bias term."""
        return 1 + (2 << self.bits)

    def of(
        self, texts: pa.Array, feature_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, feature index and value of each feature present, sorted by row.

        If ``feature_mask`` is given, only those features and the bias are returned. Counts are
        capped at ``max_count`` and scaled down in long texts, where a feature is more likely to
        occur by chance.
        """
        data, offsets = to_bytes(texts)
        words = Words.split(
            from_bytes(np.frombuffer(_PUNCTUATION_TO_SPACE, np.uint8)[data], offsets)
        )
        flat_indices = [np.arange(len(texts)) * self.size + _BIAS_INDEX]
        for rows, hashes, first_index in self._families(words):
            indices = (hashes >> (64 - self.bits)).view(np.int64) + first_index
            selected = slice(None) if feature_mask is None else feature_mask[indices]
            flat_indices.append(rows[selected] * self.size + indices[selected])
        flat_indices = np.sort(np.concatenate(flat_indices))
        bounds = bounds_from_keys(len(flat_indices), [flat_indices])
        rows, indices = np.divmod(flat_indices[bounds[:-1]], self.size)
        counts = np.minimum(np.diff(bounds), self.max_count)
        scale = (1 + np.diff(words.bounds) / 100) ** -self.length_power
        return (
            rows,
            indices,
            np.where(indices == _BIAS_INDEX, 1.0, counts * scale[rows]),
        )

    def examples(
        self, batch: pa.RecordBatch, feature_mask: np.ndarray | None = None
    ) -> Iterator[Example]:
        """Convert a batch with ``text`` and ``toxic`` columns into sparse training examples."""
        for chunk in text_slices(batch, 1 << 20):
            rows, *columns = self.of(chunk["text"], feature_mask)
            splits = bounds_from_keys(len(rows), [rows])[1:-1]
            yield from zip(
                *(np.split(c, splits) for c in columns), chunk["toxic"].to_pylist()
            )

    def _families(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        tokens = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _UNICODE_PUNCTUATION)
        rows = group_indices(words.bounds)
        hashes = hash_strings(tokens)[words.codes]
        yield rows, hashes, 1
        for length in self.stem_lengths:
            stems = pc.utf8_slice_codeunits(tokens, 0, length).dictionary_encode()
            yield rows, hash_strings(stems.dictionary)[stems.indices][words.codes], 1
        for gap in range(1, self.max_skip + 2):
            same_row = rows[:-gap] == rows[gap:]
            pair_hashes = chain_hash(hashes[:-gap] + gap, hashes[gap:])
            yield rows[gap:][same_row], pair_hashes[same_row], 1 + (1 << self.bits)


@dataclass(frozen=True)
class FtrlParams:
    """FTRL-proximal hyperparameters, named as in the paper."""

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1
    epochs: int = 5

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights from the optimizer state; exactly 0 where ``abs(z) <= l1``."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, examples: Iterable[Example], state: np.ndarray) -> None:
        """Update ``state`` (one ``z, n`` row per feature) in place, one example at a time."""
        for indices, values, label in examples:
            z, n = state.take(indices, axis=0).T
            weights = self.weights(z, n)
            gradient = (_sigmoid((weights * values).sum()) - label) * values
            new_n = n + gradient**2
            state[indices, 0] = (
                z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
            )
            state[indices, 1] = new_n


def log_count_ratio(
    clean: np.ndarray, toxic: np.ndarray, smoothing: float = 10.0
) -> np.ndarray:
    """Compute each feature's log ratio of toxic to clean frequency, clipped below at 0.

    ``smoothing`` is a pseudocount added to both classes to dampen rare features. Features that are
    more frequent in clean texts get 0, so polite filler cannot outweigh an insult. The bias gets 1.
    """
    scale = np.zeros(len(toxic), np.float32)
    if clean.any() and toxic.any():
        seen = np.flatnonzero(toxic)
        toxic_share = toxic.sum() / (clean.sum() + toxic.sum())
        ratio = (toxic[seen] / toxic_share + smoothing) / (
            clean[seen] / (1 - toxic_share) + smoothing
        )
        scale[seen] = np.maximum(np.log(ratio), 0)
    scale[_BIAS_INDEX] = 1
    return scale


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model holding only the non-zero weights, at most ``features.size`` of them."""

    features: FeatureHasher
    slots: np.ndarray
    weights: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    hasher: FeatureHasher = FeatureHasher(),
    ftrl: FtrlParams = FtrlParams(),
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    At most ``max_examples`` labels are used, sampled by a hash of their ids. The model does not
    depend on partitioning or row order. Null ids and null labels are dropped, and an id with
    several labels is toxic if any of them is. With no examples, the model has no weights and
    scores every text 0.5.
    """
    sampled_labels = (
        labels.select(
            "doc_id", F.col("toxic").cast("boolean").cast("int").alias("toxic")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = broadcast_join_if_small(
        docs.select("doc_id", "text"), sampled_labels, ["doc_id"]
    )
    examples = spread(write_temp_table(examples, "toxicity-examples"))
    indices, scale = _select_toxic_features(examples, hasher)
    features = write_temp_table(
        _extract_sparse_features(examples, hasher, indices), "toxicity-features"
    )
    state = np.zeros((len(indices), 2), np.float32)
    for _ in range(ftrl.epochs):
        state = _train_epoch(features, ftrl, scale, state)
    weights = ftrl.weights(*state.T) * scale
    return ToxicityModel(hasher, indices[weights != 0], weights[weights != 0])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute a toxicity ``score`` from 0 to 1 for each row's full text.

    Null and empty texts are scored by the bias alone, and long texts are not truncated. Duplicate
    rows are preserved, and empty input gives an empty result.
    """
    hasher = model.features
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.slots, model.weights)
    )

    def score_batch(batch: pa.RecordBatch) -> list:
        model_indices, weights = model_broadcast.value
        mask = np.zeros(hasher.size, bool)
        mask[model_indices] = True
        rows, indices, values = hasher.of(batch["text"], mask)
        terms = (
            np.append(weights, 0)[np.searchsorted(model_indices, indices)]
            * values
            * mask[indices]
        )
        return [_sigmoid(np.bincount(rows, terms, len(batch)))]

    return map_slices(docs, score_batch, "score double", keep)


def _select_toxic_features(
    examples: DataFrame, hasher: FeatureHasher
) -> list[np.ndarray]:
    """Return the indices of the features with a positive ``log_count_ratio``, and their ratios."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros((2, hasher.size), np.int32)
        for batch in batches:
            for indices, _, label in hasher.examples(batch):
                counts[label, indices] += 1
        yield [
            [0, 1],
            [
                pa.compress(class_counts, "zstd", asbytes=True)
                for class_counts in counts
            ],
        ]

    def compute_ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros((2, hasher.size), np.int32)
        for label, compressed in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            decompressed = pa.decompress(
                compressed.as_buffer(), 4 * hasher.size, "zstd"
            )
            counts[label.as_py()] += np.frombuffer(decompressed, np.int32)
        scale = log_count_ratio(*counts)
        yield [np.flatnonzero(scale), scale[scale > 0]]

    partial_counts = map_partitions(
        examples.coalesce(_COUNTING_TASKS), count_features, "toxic int, counts binary"
    )
    selected = map_partitions(
        partial_counts.repartition(1), compute_ratios, "slot int, scale float"
    )
    return [column.to_numpy() for column in table_to_batch(selected.toArrow()).columns]


def _extract_sparse_features(
    examples: DataFrame, hasher: FeatureHasher, indices: np.ndarray
) -> DataFrame:
    """Encode each example as a sparse vector of ``places`` (positions in ``indices``) and ``values``."""
    indices_broadcast = examples.sparkSession.sparkContext.broadcast(indices)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        mask = np.zeros(hasher.size, bool)
        mask[indices_broadcast.value] = True
        index_to_position = np.cumsum(mask, dtype=np.int32) - 1
        for batch in batches:
            example_indices, values, _ = zip(*hasher.examples(batch, mask))
            positions = [index_to_position[row].tobytes() for row in example_indices]
            values = [row.astype(np.float32).tobytes() for row in values]
            yield [batch["turn"], batch["toxic"], positions, values]

    with_sort_key = examples.withColumn("turn", F.xxhash64("doc_id", "text"))
    return map_partitions(
        with_sort_key,
        extract_features,
        "turn long, toxic int, places binary, values binary",
    )


def _train_epoch(
    examples: DataFrame, ftrl: FtrlParams, scale: np.ndarray, state: np.ndarray
) -> np.ndarray:
    """Train one epoch over the extracted examples in a single task and return the new state."""
    state_broadcast = examples.sparkSession.sparkContext.broadcast((scale, state))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        factors = state_broadcast.value[0]
        local_state = state_broadcast.value[1].copy()

        def decode_example(row: dict) -> Example:
            positions = np.frombuffer(row["places"], np.int32)
            return (
                positions,
                np.frombuffer(row["values"], np.float32) * factors[positions],
                row["toxic"],
            )

        for batch in batches:
            ftrl.learn(map(decode_example, batch.to_pylist()), local_state)
        yield [*local_state.T]

    ordered = examples.coalesce(1).sortWithinPartitions("turn")
    new_state = table_to_batch(
        map_partitions(ordered, train_partition, "z float, n float").toArrow()
    )
    state_broadcast.destroy()
    return np.column_stack(new_state.columns) if len(new_state) else state


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
