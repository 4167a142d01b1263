"""Utilities for processing text with NumPy in size-bounded slices and splitting it into words."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from steadyk.functions.batches import bounds_from_counts, bounds_from_keys
from steadyk.llm.columns import named, exclude_names

SLICE_BYTES = 2 << 20


def release_memory() -> None:
    """Release unused Arrow memory to the OS so long-lived processes do not stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slice_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into contiguous slices whose total size exceeds ``limit`` by at most one row."""
    bounds = bounds_from_keys(len(batch), [bounds_from_counts(sizes + 1)[:-1] // limit])
    return (batch.slice(start, stop - start) for start, stop in pairwise(bounds))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def text_slices(
    batch: pa.RecordBatch, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Apply ``slice_batch`` using the byte length of the ``text`` column. Texts are never split."""
    return slice_batch(batch, byte_lengths(batch["text"]), limit)


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], list],
    output_ddl: str,
    keep: Sequence[str] = (),
    reads: Sequence[str] = ("text",),
    cut: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]] = text_slices,
) -> DataFrame:
    """Apply ``kernel`` to each slice of the ``reads`` columns to produce the ``output_ddl`` columns.

    If ``keep`` lists passthrough columns, the kernel must return one output row per input row.
    """
    kernel_schema = StructType.fromDDL(output_ddl)
    keep = exclude_names(keep, kernel_schema.names)
    df = df.select(*map(named, dict.fromkeys([*keep, *reads])))
    schema = StructType([*(df.schema[name] for name in keep), *kernel_schema])
    arrow_schema = to_arrow_schema(kernel_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for batch_slice in cut(batch):
                result = pa.record_batch(
                    kernel(batch_slice), names=arrow_schema.names
                ).cast(arrow_schema)
                yield pa.record_batch(
                    [*batch_slice.select(keep).columns, *result.columns], schema.names
                )
            release_memory()

    return df.mapInArrow(process_batches, schema)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating null as empty."""
    _, offsets, data = (texts := texts.fill_null("").cast(pa.large_string())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Invert ``to_bytes``. The offsets in ``bounds`` must fall on character boundaries."""
    offsets = pa.py_buffer(bounds.astype(np.int64, copy=False))
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, offsets, pa.py_buffer(data)
    )


def to_objects(values: pa.Array) -> np.ndarray:
    """Convert strings or bytes to Python objects, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and their offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    encoded = to_objects(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def chain_hash(prefix_hashes: np.ndarray, value: np.ndarray | int) -> np.ndarray:
    """Update each sequence's running hash with its next value."""
    mixed = (prefix_hashes ^ (prefix_hashes >> 31)) * np.uint64(
        0x9E3779B97F4A7C15
    ) + value
    return (mixed ^ (mixed >> 29)) * np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a set of texts, so each distinct word is processed once."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. A null text has no words."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = word_lists.flatten()
        non_empty = byte_lengths(words) > 0
        encoded = words.dictionary_encode()
        bounds = bounds_from_counts(non_empty)[word_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy()[non_empty], bounds)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one entry per vocabulary word, over each text's words."""
        sums = np.add.reduceat(np.append(word_values[self.codes], 0), self.bounds[:-1])
        return np.where(np.diff(self.bounds) > 0, sums, 0)
