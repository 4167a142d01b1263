"""Interpolated Kneser-Ney character models (Chen and Goodman, 1999), stored as sorted hash arrays.

Spark counts the within-word character n-grams of all labelled texts, and derives continuation
counts, discounts and probabilities from those counts. No n-grams are pruned.

Each longer context scales a character's probability by two factors: the context's backoff weight
and the n-gram's own contribution. These are additive in log space, so the cost of a text in bits is
the sum of one stored value per n-gram and context, and the values can be sharded arbitrarily.
Models that fit in one shard need a single scan of the texts; larger ones need one scan per shard.
Costs are stored as fixed-point integers, so the total does not depend on the sharding.
"""

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steadyk import limits
from steadyk.functions.vectors import aggregate_elementwise
from steadyk.llm.texts import (
    Words,
    chain_hash,
    code_points,
    map_slices,
    to_list_array,
    release_memory,
    text_slices,
    to_objects,
)
from steadyk.operators.partitioning import skew_aware_join, map_batches, union_all
from steadyk.sources.workspace import write_temp_table

# Cost per character under the uniform distribution, the base case of the interpolation.
UNSEEN_BITS = 16.0

_UNITS_PER_BIT = 1 << 20
_SPACE = ord(" ")
_MODEL_KEYS = ["is_final", "lang"]


class SortedHashTable(NamedTuple):
    """Lookup table backed by a sorted array of 64-bit keys."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 if the key is missing."""
        indices = np.searchsorted(self.keys, keys) % len(self.keys)
        return np.where(self.keys[indices] == keys, self.values[indices], 0)


class CharNgrams:
    """The distinct character n-grams of a vocabulary, with a word-to-n-gram mapping.

    Letters and combining marks are lowercased; any other character is a word boundary. The last
    character of an n-gram is the prediction target: a letter, or the space that ends a word.
    N-grams at the start of a word are left-padded with spaces.
    """

    def __init__(self, vocabulary: pa.Array, order: int):
        lowercased = pc.utf8_lower(vocabulary)
        padding = " " * (order - 1)
        chars = code_points(padding.join(["", *to_objects(lowercased), " "]))
        char_map = np.full(chars.max() + 1, _SPACE, np.uint32)
        for code in np.flatnonzero(np.bincount(chars)):
            if unicodedata.category(chr(code))[0] in "LM":
                char_map[code] = code
        windows = sliding_window_view(char_map[chars], order)
        scored = np.flatnonzero((windows[:, -1] != _SPACE) | (windows[:, -2] != _SPACE))
        spans = pc.utf8_length(lowercased).to_numpy() + len(padding)
        self.word_nos = np.repeat(np.arange(len(spans), dtype=np.int32), spans)[scored]

        buffers = [None, pa.py_buffer(windows[scored])]
        encoded = pa.Array.from_buffers(
            pa.binary(4 * order), len(scored), buffers
        ).dictionary_encode()
        self.gram_nos = encoded.indices.to_numpy()
        self.chars = np.zeros((len(encoded.dictionary), order), np.uint32)
        self.chars.flat = np.frombuffer(
            encoded.dictionary.buffers()[1], np.uint32, self.chars.size
        )
        for column in range(order - 3, -1, -1):
            self.chars[self.chars[:, column + 1] == _SPACE, column] = _SPACE

    def strings(self) -> pa.Array:
        """Return the n-grams as strings."""
        return pa.array(
            self.chars.view(f"U{self.chars.shape[1]}").ravel().tolist(), pa.string()
        )


@dataclass(frozen=True)
class CharModels:
    """One model per language, stored as ``size`` rows of ``lang``, ``key`` and ``cost``."""

    order: int
    languages: list[str]
    entries: DataFrame
    size: int

    def measure(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return each text's scored character count (``n_chars``) and ``bits`` per language."""
        n_shards = math.ceil(self.size / limits.BROADCAST_VALUES.of(df))
        if n_shards <= 1:
            return self._scan(df, keep, self._share(0, 1), UNSEEN_BITS)

        df = df.withColumn("digest", F.unhex(F.md5(F.coalesce("text", F.lit("")))))
        partials = []
        for shard_id in range(1, n_shards):
            shard = self._share(shard_id, n_shards)
            partials.append(
                write_temp_table(self._scan(df, ["digest"], shard).distinct(), "bits")
            )
            shard.destroy()
        total = aggregate_elementwise("sum", "bits", len(self.languages)).alias(
            "other_bits"
        )
        base_df = self._scan(
            df, [*keep, "digest"], self._share(0, n_shards), UNSEEN_BITS
        )
        joined = skew_aware_join(
            base_df, union_all(partials).groupBy("digest").agg(total), ["digest"]
        )
        bits = F.zip_with("bits", "other_bits", lambda a, b: a + b).alias("bits")
        return joined.select(*keep, "n_chars", bits)

    def _share(self, shard_id: int, n_shards: int) -> Broadcast:
        """Broadcast one shard as sorted key and cost arrays for each language it contains."""
        shard = self.entries.filter(F.pmod(F.hash("key"), F.lit(n_shards)) == shard_id)
        table, arrays = shard.toArrow(), {}
        for lang in table["lang"].unique().to_pylist():
            entries = (
                table.drop_columns("lang")
                .filter(pc.equal(table["lang"], lang))
                .sort_by("key")
            )
            arrays[lang] = entries["key"].to_numpy(), entries["cost"].to_numpy()
        return shard.sparkSession.sparkContext.broadcast(arrays)

    def _scan(
        self,
        df: DataFrame,
        keep: Sequence[str],
        shard: Broadcast,
        bits_per_char: float = 0,
    ) -> DataFrame:
        """Score the texts against one shard, adding its costs to a base of ``bits_per_char``."""
        order, languages = self.order, self.languages
        release_memory()

        def score_batch(batch: pa.RecordBatch) -> list:
            words = Words.split(batch["text"])
            ngrams = CharNgrams(words.vocabulary, order)
            sum_by_word = partial(
                np.bincount, ngrams.word_nos, minlength=len(words.vocabulary)
            )
            n_chars = words.totals(sum_by_word())
            keys, key_indices = _factorize_sorted(np.vstack(_keys(ngrams.chars)))
            bits = np.repeat(
                n_chars[:, None] * float(bits_per_char), len(languages), axis=1
            )
            for lang, arrays in shard.value.items():
                costs = (
                    SortedHashTable(*arrays).get(keys)[key_indices].sum(axis=0)
                    / _UNITS_PER_BIT
                )
                bits[:, languages.index(lang)] += words.totals(
                    sum_by_word(costs[ngrams.gram_nos])
                )
            return [
                n_chars,
                to_list_array(bits.ravel(), len(languages) * np.arange(len(batch) + 1)),
            ]

        return map_slices(df, score_batch, "n_chars long, bits array<double>", keep)


def fit_char_models(df: DataFrame, order: int) -> tuple[CharModels, CharModels]:
    """Fit per-``lang`` models on ``text``, returning one set without ``held_out`` rows and one with."""
    if order < 2:
        raise ValueError("the order must be at least 2")

    def hash_ngrams(batch: pa.RecordBatch) -> Iterator[list]:
        padded = pc.utf8_lpad(batch["gram"], order, "\0")
        keys, context_keys = _keys(
            code_points("".join(to_objects(padded))).reshape(-1, order)
        )
        yield [*batch.select(_MODEL_KEYS).columns, keys[-1], batch["cost"]]
        indices = np.flatnonzero(batch["context_cost"].is_valid())
        contexts = batch.take(indices)
        yield [
            *contexts.select(_MODEL_KEYS).columns,
            context_keys[-1, indices],
            contexts["context_cost"],
        ]

    costs = _compute_costs(
        _discount_counts(write_temp_table(_count_ngrams(df, order), "grams"), order),
        order,
    )
    schema = "is_final boolean, lang string, key long, cost int"
    entries = write_temp_table(map_batches(costs, hash_ngrams, schema), "char-models")
    sizes = entries.groupBy(_MODEL_KEYS).count().collect()

    def build_models(is_final: bool) -> CharModels:
        size_by_lang = {lang: size for final, lang, size in sizes if final == is_final}
        table = entries.filter(F.col("is_final") == is_final).drop("is_final")
        return CharModels(
            order, sorted(size_by_lang), table, sum(size_by_lang.values())
        )

    return build_models(False), build_models(True)


def _keys(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every n-gram suffix and its context, returning arrays indexed by length and n-gram.

    Characters are weighted by their distance from the end, so leading zeros do not affect the hash.
    """
    factors = (
        chain_hash(np.arange(1, chars.shape[1] + 1, dtype=np.uint64), 0).view(np.int64)
        | 1
    )
    keys = np.cumsum(chars.T[::-1] * factors[:, None], axis=0)
    return keys, keys - keys[0]


def _factorize_sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``np.unique(values, return_inverse=True)``, but sorts only the distinct values."""
    encoded = pa.array(values.ravel()).dictionary_encode()
    distinct, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, ranks[encoded.indices.to_numpy()].reshape(values.shape)


def _count_ngrams(df: DataFrame, order: int) -> DataFrame:
    """Count each n-gram as ``n``, both with (``is_final``) and without the held-out texts."""

    def split_by_group(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        group_ids = 2 * batch["lang"].dictionary_encode().indices.to_numpy()
        group_ids += batch["held_out"].to_numpy(zero_copy_only=False)
        for group_id in np.unique(group_ids):
            yield from text_slices(batch.filter(group_ids == group_id), 3 << 20)

    def count_batch(batch: pa.RecordBatch) -> list:
        words = Words.split(batch["text"])
        ngrams = CharNgrams(words.vocabulary, order)
        counts = np.bincount(ngrams.gram_nos, np.bincount(words.codes)[ngrams.word_nos])
        group_columns = (
            pa.repeat(batch[name][0], len(counts)) for name in ("lang", "held_out")
        )
        return [*group_columns, ngrams.strings(), counts]

    schema = "lang string, held_out boolean, gram string, uses long"
    return (
        map_slices(
            df,
            count_batch,
            schema,
            reads=["text", "lang", "held_out"],
            cut=split_by_group,
        )
        .groupBy("lang", "gram")
        .agg(
            F.expr("sum(uses) AS uses"),
            F.expr("sum(IF(held_out, 0, uses)) AS trial_uses"),
        )
        .selectExpr(
            "lang", "gram", "stack(2, true, uses, false, trial_uses) AS (is_final, n)"
        )
        .filter("n > 0")
    )


def _discount_counts(counts: DataFrame, order: int) -> DataFrame:
    """Compute the discounted ``mass`` and context backoff weight (``left``) for all n-gram orders.

    Lower orders use continuation counts: the number of distinct characters preceding the n-gram.
    Each order's discount is Ney's estimate, based on the number of n-grams with counts 1 and 2.
    """
    levels = [counts]
    for _ in range(order - 1):
        by_suffix = levels[-1].groupBy(
            *_MODEL_KEYS, F.expr("substring(gram, 2) AS gram")
        )
        levels.append(by_suffix.agg(F.count("*").alias("n")))
    ngrams = write_temp_table(
        union_all(levels).withColumn("length", F.length("gram")), "grams"
    )
    discounts = ngrams.groupBy(*_MODEL_KEYS, "length").agg(
        F.expr(
            "(count_if(n = 1) + 1) / (count_if(n = 1) + 2 * count_if(n = 2) + 2) AS discount"
        )
    )
    # Window partitions are bounded: a context has at most one row per character in the alphabet.
    context_window = Window.partitionBy(*_MODEL_KEYS, F.expr("left(gram, length - 1)"))
    masses = skew_aware_join(ngrams, discounts, [*_MODEL_KEYS, "length"]).select(
        *_MODEL_KEYS,
        "gram",
        "length",
        (F.expr("n - discount") / F.sum("n").over(context_window)).alias("mass"),
        (F.col("discount") / F.avg("n").over(context_window)).alias("left"),
        (F.col("gram") == F.min("gram").over(context_window)).alias("leads_context"),
    )
    return write_temp_table(masses, "grams")


def _compute_costs(masses: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's ``cost``, and set ``context_cost`` on one n-gram per context."""
    levels = [masses.filter("length = 1").withColumn("lower", F.lit(2**-UNSEEN_BITS))]
    for length in range(2, order + 1):
        lower_order = levels[-1].selectExpr(
            *_MODEL_KEYS, "gram AS suffix", "mass + left * lower AS lower"
        )
        higher_order = masses.filter(F.col("length") == length)
        higher_order = higher_order.withColumn("suffix", F.expr("substring(gram, 2)"))
        levels.append(
            higher_order.join(lower_order, [*_MODEL_KEYS, "suffix"]).drop("suffix")
        )
    cost_template = f"int(round({-_UNITS_PER_BIT} * log2(%s)))"
    return union_all(levels).selectExpr(
        *_MODEL_KEYS,
        "gram",
        f"{cost_template % '1 + mass / (left * lower)'} AS cost",
        f"IF(leads_context, {cost_template % 'left'}, NULL) AS context_cost",
    )
