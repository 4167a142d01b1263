"""Lattice-based SentencePiece encoding and decoding of full texts.

A small set of words accounts for most of any corpus. The first scan finds these common words,
segments each one once with the lattice, and broadcasts their token ids, up to a fixed number of
short words. The second scan packs each text into compressed indices of its common words plus a list
of its rare words, at about half the original size. The packed rows are shuffled once, after which
the rare words are segmented and the token ids are assembled. Texts are never joined on words, so
frequent words cannot cause skew.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steadyk.functions.batches import bounds_from_counts, table_to_batch
from steadyk.llm.columns import pack_columns, approx_top_by_weight, unpack_columns
from steadyk.llm.piece_lattice import MAX_WORD_BYTES, Lattice
from steadyk.llm.pieces import PieceModel, PreTokenizer
from steadyk.llm.texts import (
    byte_lengths,
    hash_strings,
    map_slices,
    to_list_array,
    release_memory,
    slice_batch,
    text_slices,
)
from steadyk.operators.partitioning import map_partitions
from steadyk.session import get_shuffle_partitions

MAX_COMMON_WORDS = 500_000

_MAX_COMMON_BYTES = 64
_SLICES_PER_COUNT_BATCH = 16
_RARE = 0

# Partition count multiplier for the lattice: a word's edges use far more memory than its bytes.
_FINER = 3


def encode(
    docs: DataFrame,
    model: PieceModel,
    max_common_words: int = MAX_COMMON_WORDS,
    keep: Sequence[str] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Encode each row's full text as token ``ids``, without BOS or EOS tokens.

    ``verify`` adds ``n_tokens`` and ``round_trip``, which is true if decoding reproduces the text.
    ``max_common_words`` limits the broadcast size and does not affect the result.

    Null and empty texts produce no ids, and empty input produces empty output. Duplicate rows and
    rows with null or duplicate document ids are encoded independently. Texts and words are never
    truncated.
    """
    lattice = Lattice(docs.sparkSession, model)
    pre_tokenize = model.split
    decoder = model.decode
    collapse_id = None if model.byte_ids else model.unknown_id
    common_words = _share(
        _find_common_words(docs, pre_tokenize, max_common_words), lattice
    )
    release_memory()

    def pack_texts(batch: pa.RecordBatch) -> list:
        words = pre_tokenize(batch["text"], MAX_WORD_BYTES)
        vocab_indices = (
            pc.index_in(common_words.value["word"], words.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        word_indices = np.full(len(words.vocabulary), _RARE, "<u4")
        word_indices[vocab_indices[vocab_indices >= 0]] = 1 + np.flatnonzero(
            vocab_indices >= 0
        )
        word_indices = word_indices[words.codes]
        rare_positions = np.flatnonzero(word_indices == _RARE)
        return [
            np.diff(words.bounds),
            [
                _compress(word_indices[start:stop])
                for start, stop in pairwise(words.bounds)
            ],
            _hash_texts(batch["text"]),
            to_list_array(
                words.vocabulary.take(words.codes[rare_positions]),
                np.searchsorted(rare_positions, words.bounds),
            ),
        ]

    def slice_by_word_count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return slice_batch(batch, batch["n_words"].to_numpy(), 1 << 18)

    def assemble_ids(batch: pa.RecordBatch) -> list:
        n_words = batch["n_words"].to_numpy()
        common_ids = common_words.value["ids"]
        word_indices = np.concatenate(
            [*map(_decompress, batch["numbers"].to_pylist(), n_words)]
        )
        is_rare = word_indices == _RARE
        word_indices[is_rare] = 1 + len(common_ids) + np.arange(is_rare.sum())
        rare_ids = batch["rare_ids"].flatten().cast(common_ids.type)
        ids_by_word = pa.concat_arrays([common_ids, rare_ids]).take(word_indices - 1)
        ids = to_list_array(
            ids_by_word.values,
            ids_by_word.offsets.to_numpy()[bounds_from_counts(n_words)],
        )
        if collapse_id is not None:
            ids = _collapse_unknown_runs(ids, collapse_id)
        if not verify:
            return [ids]
        return [
            ids,
            ids.value_lengths(),
            _hash_texts(decoder(ids)) == batch["digest"].to_numpy(),
        ]

    schema = "n_words long, numbers binary, digest long, rare array<string>"
    input_df = docs.select(pack_columns(keep), "doc_id", "text")
    segmented_df = _encode_rare_words(
        map_slices(input_df, pack_texts, schema, ["kept", "doc_id"]), lattice
    )
    schema = (
        "ids array<int>, n_tokens long, round_trip boolean"
        if verify
        else "ids array<int>"
    )
    encoded_df = map_slices(
        segmented_df,
        assemble_ids,
        schema,
        ["kept"],
        segmented_df.columns,
        slice_by_word_count,
    )
    return unpack_columns(encoded_df, *encoded_df.columns[1:])


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text. Null stays null, and an empty array becomes "".

    A lossless model reproduces the original text exactly, except that the space marker decodes to
    a space. Control tokens are dropped, null or unknown ids decode to the unknown token's surface
    form, and invalid UTF-8 bytes decode to U+FFFD.
    """
    decoder = model.decode

    @F.arrow_udf("string")
    def decoded(id_lists: pa.Array) -> pa.Array:
        return decoder(id_lists)

    return decoded(ids)


def _find_common_words(
    docs: DataFrame, pre_tokenize: PreTokenizer, max_words: int
) -> DataFrame:
    """Return up to ``max_words`` of the most frequent short words.

    ``recurrences`` counts a word's occurrences after the first within each group of slices. Words
    in the long tail of the vocabulary have none, so they are filtered out before the shuffle.
    """

    def count_words(text_slice: pa.RecordBatch) -> pa.Table:
        words = pre_tokenize(text_slice["text"].unique())
        word_counts = pa.table(
            {"word": words.vocabulary, "uses": np.bincount(words.codes)}
        )
        return word_counts.filter(byte_lengths(words.vocabulary) <= _MAX_COMMON_BYTES)

    def count_recurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        slice_counts = (
            count_words(text_slice)
            for batch in batches
            for text_slice in text_slices(batch)
        )
        for group_counts in map(
            pa.concat_tables, batched(slice_counts, _SLICES_PER_COUNT_BATCH)
        ):
            dict_array = group_counts["word"].combine_chunks().dictionary_encode()
            recurrences = np.bincount(dict_array.indices, group_counts["uses"]) - 1
            yield [
                dict_array.dictionary.filter(recurrences > 0),
                recurrences[recurrences > 0],
            ]
        release_memory()

    counts_df = map_partitions(
        docs.select("text"), count_recurrences, "word string, recurrences bigint"
    )
    totals_df = counts_df.groupBy("word").agg(F.sum("recurrences").alias("recurrences"))
    return approx_top_by_weight(totals_df, "recurrences", max_words)


def _share(common_df: DataFrame, lattice: Lattice) -> Broadcast:
    """Broadcast each common ``word`` with its token ``ids``, in descending order of frequency."""
    common_df = common_df.repartition(
        get_shuffle_partitions(common_df.sparkSession), "word"
    )
    lookup_table = (
        lattice.segment(common_df, ["word"])
        .toArrow()
        .sort_by([("recurrences", "descending")])
    )
    return common_df.sparkSession.sparkContext.broadcast(
        table_to_batch(lookup_table.select(["word", "ids"]))
    )


def _encode_rare_words(packed: DataFrame, lattice: Lattice) -> DataFrame:
    """Replace each row's ``rare`` words with their ``rare_ids``, using a single shuffle.

    Row ids are assigned after the shuffle, so a retried task stays self-consistent. The remaining
    columns pass through the lattice on a placeholder word, which avoids joining them back.
    """
    passthrough = F.struct("kept", "n_words", "numbers", "digest")
    words_df = (
        packed.withColumn("lot", F.xxhash64("doc_id", "digest"))
        .repartition(_FINER * get_shuffle_partitions(packed.sparkSession), "lot")
        .withColumn("row_no", F.monotonically_increasing_id())
        .selectExpr("*", "posexplode(array_prepend(rare, ' ')) AS (slot, word)")
        .select(
            "row_no",
            "slot",
            "lot",
            "word",
            F.when(F.col("slot") == 0, passthrough).alias("rest"),
        )
    )
    sorted_words = F.sort_array(
        F.collect_list(F.expr("IF(slot > 0, struct(slot, ids), NULL)"))
    )
    return (
        lattice.segment(words_df, ["row_no", "slot", "lot"])
        .groupBy("row_no", "lot")
        .agg(
            F.first("rest", ignorenulls=True).alias("rest"),
            sorted_words.ids.alias("rare_ids"),
        )
        .select("rest.*", "rare_ids")
    )


def _collapse_unknown_runs(id_lists: pa.ListArray, unknown_id: int) -> pa.ListArray:
    """Collapse consecutive unknown ids into one token, as models without byte fallback do."""
    ids = id_lists.values.to_numpy()
    bounds = id_lists.offsets.to_numpy()
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != unknown_id) | (ids[:-1] != unknown_id)
    keep_mask[bounds] = True
    return to_list_array(ids[keep_mask[:-1]], bounds_from_counts(keep_mask)[bounds])


def _hash_texts(texts: pa.Array) -> np.ndarray:
    return hash_strings(texts.fill_null("")).view(np.int64)


def _compress(word_indices: np.ndarray) -> bytes:
    """Compress word indices with zstd. Most are small, so byte-plane order compresses well."""
    return pa.compress(
        word_indices.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True
    )


def _decompress(packed: bytes, count: int) -> np.ndarray:
    byte_planes = np.frombuffer(pa.decompress(packed, 4 * count, "zstd"), np.uint8)
    return byte_planes.reshape(4, count).T.ravel().view("<u4")
