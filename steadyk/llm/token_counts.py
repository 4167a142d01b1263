"""Exact token counts for every prefix of a text, computed with dynamic programming.

A prefix has one more token than the prefix that ends before its last token. A single left-to-right
pass therefore gives the count at every character, turning budget and truncation queries into
lookups. Slicing a token list is not equivalent: a text truncated mid-token is tokenized
differently, and a longer prefix may even need fewer tokens than a shorter one.

The pass runs once per distinct word in each slice of texts and requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steadyk.functions.batches import bounds_from_counts
from steadyk.llm.columns import pack_columns, unpack_columns, exclude_names
from steadyk.llm.pieces import PieceModel
from steadyk.llm.texts import (
    byte_lengths,
    code_points,
    map_slices,
    to_list_array,
    text_slices,
    to_objects,
)

_LARGE_SLICES = partial(text_slices, limit=6 << 20)
_TRUNCATION_COLUMNS = ["budget", "n_tokens", "fit_chars", "fit_tokens"]


def count_tokens(
    docs: DataFrame, model: PieceModel, budget: int, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``n_bytes``, ``n_tokens`` and how much of it fits a token ``budget``.

    ``over_limit`` is true if the text exceeds the budget. The longest prefix within the budget has
    ``fit_chars`` characters and ``fit_tokens`` tokens. BOS and EOS tokens are not counted, and
    special token names are treated as plain text. A null text is treated as empty (zero tokens).
    Long texts are counted in full, in linear time and memory. Duplicate rows are counted
    independently, and empty input gives empty output. The model must be lossless, otherwise its
    prefixes would not match those of the original text.
    """
    _require_lossless(model)
    if budget < 0:
        raise ValueError("the budget must be at least 0")

    def count_batch(batch: pa.RecordBatch) -> list:
        results = [
            _fit_to_budget(counts, budget)
            for counts in _iter_prefix_counts(batch["text"], model)
        ]
        n_tokens, *fit_columns = np.array(results, np.int64).T
        return [byte_lengths(batch["text"]), n_tokens, n_tokens > budget, *fit_columns]

    output_ddl = "n_bytes long, n_tokens long, over_limit boolean, fit_chars long, fit_tokens long"
    return map_slices(docs, count_batch, output_ddl, keep, cut=_LARGE_SLICES)


def prefix_counts(
    docs: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``prefix_tokens``, where entry ``i`` is the token count of the first ``i`` characters.

    Once stored, it supports ``tokens_in_prefix`` and ``truncate`` for any budget without the
    tokenizer. Null and empty texts give ``[0]``; other behaviour matches ``count_tokens``.
    """
    _require_lossless(model)

    def count_prefixes(batch: pa.RecordBatch) -> list:
        return [
            pa.array(_iter_prefix_counts(batch["text"], model), pa.list_(pa.int32()))
        ]

    return map_slices(docs, count_prefixes, "prefix_tokens array<int>", keep)


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column) -> Column:
    """Return the token count of the first ``n_chars`` characters, or of the whole text if shorter."""
    return F.get(prefix_tokens, F.least(n_chars, F.size(prefix_tokens) - 1))


def truncate(text: Column, prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the longest prefix that encodes to at most ``budget`` tokens, or null for null text."""
    valid_lengths = F.transform(
        prefix_tokens, lambda n_tokens, n_chars: F.when(n_tokens <= budget, n_chars)
    )
    return F.left(text, F.array_max(valid_lengths))


def compute_truncations(
    prefix_counts_df: DataFrame, budgets: Sequence[int]
) -> DataFrame:
    """Find each text's longest prefix within each ``budget``, given ``prefix_counts`` output.

    The prefix has ``fit_chars`` characters and ``fit_tokens`` tokens; the full text has
    ``n_tokens``. Returns one row per input row and budget, preserving the other columns.
    """
    if min(budgets) < 0:
        raise ValueError("a budget must be at least 0")
    other_columns = exclude_names(prefix_counts_df.columns, ["prefix_tokens"])

    def fit_to_budgets(counts: np.ndarray) -> list[dict]:
        return [
            dict(zip(_TRUNCATION_COLUMNS, (budget, *_fit_to_budget(counts, budget))))
            for budget in budgets
        ]

    def fit_batch(batch: pa.RecordBatch) -> list:
        return [
            [
                fit_to_budgets(counts.values.to_numpy())
                for counts in batch["prefix_tokens"]
            ]
        ]

    input_df = prefix_counts_df.select(pack_columns(other_columns), "prefix_tokens")
    output_ddl = f"cuts array<struct<{', '.join(f'{name}: long' for name in _TRUNCATION_COLUMNS)}>>"
    truncations_df = map_slices(
        input_df,
        fit_batch,
        output_ddl,
        ["kept"],
        ["prefix_tokens"],
        lambda batch: [batch],
    )
    return unpack_columns(
        truncations_df.select("kept", F.inline("cuts")), *_TRUNCATION_COLUMNS
    )


def _fit_to_budget(counts: np.ndarray, budget: int) -> tuple[int, int, int]:
    """Return the total tokens, and the length and tokens of the longest prefix within the budget."""
    fit_chars = (
        np.flatnonzero(counts <= budget)[-1] if counts[-1] > budget else len(counts) - 1
    )
    return counts[-1], fit_chars, counts[fit_chars]


def _require_lossless(model: PieceModel) -> None:
    if not model.is_lossless:
        raise ValueError(
            "prefixes need a model with byte fallback that does not normalise text"
        )


def _iter_prefix_counts(texts: pa.Array, model: PieceModel) -> Iterator[np.ndarray]:
    """Yield each text's prefix token counts. The empty prefix replaces the leading space's entry."""
    words = model.split(texts)
    word_deltas = _word_count_deltas(words.vocabulary, model)
    for start, stop in pairwise(words.bounds):
        text_deltas = word_deltas.take(words.codes[start:stop]).values.to_numpy()
        yield np.append(np.int32(0), np.cumsum(text_deltas, dtype=np.int32)[1:])


def _word_count_deltas(vocabulary: pa.Array, model: PieceModel) -> pa.ListArray:
    """Return the change in token count at each character of each word."""
    joined = model.separator.join(["", *to_objects(vocabulary)])
    lengths = pc.utf8_length(vocabulary).to_numpy()
    separator_offsets = bounds_from_counts(lengths + 1)[:-1]

    last_token_sizes = model.last_sizes(joined)
    utf8_sizes = np.digitize(code_points(joined), [0, 0x80, 0x800, 0x10000])
    counts = np.where(last_token_sizes > 0, 1, utf8_sizes).astype(np.int32)
    predecessors = np.arange(len(joined)) - np.maximum(last_token_sizes, 1)
    counts[separator_offsets], predecessors[separator_offsets] = 0, separator_offsets
    # Pointer jumping: sum along each prefix's chain of last tokens, doubling the distance each step.
    while (predecessor_counts := counts[predecessors]).any():
        counts = counts + predecessor_counts
        predecessors = predecessors[predecessors]
    deltas = np.delete(np.diff(counts, prepend=np.int32(0)), separator_offsets)
    return to_list_array(deltas, bounds_from_counts(lengths))
