"""Shingle sets and their circulant MinHash signatures (Li and Li, 2022)."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from steadyk.llm.texts import Words, chain_hash, hash_strings

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class JaccardSimilarity:
    """A Jaccard similarity threshold for linking texts by their ``width``-word shingle sets."""

    threshold: Fraction = Fraction(3, 4)
    width: int = 5

    def holds(
        self, intersection_size: np.ndarray | int, summed_sizes: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets meet the threshold, using exact integer arithmetic."""
        num, denom = self.threshold.as_integer_ratio()
        return (intersection_size * (num + denom) >= num * summed_sizes) & (
            summed_sizes > 0
        )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    ASCII case is ignored. A text with fewer than ``width`` words produces a single shingle, and a
    text that is null or has no words produces none.
    """
    words = Words.split(texts)
    word_hashes = hash_strings(pc.ascii_lower(words.vocabulary))[words.codes]
    # ``ngram_hashes[n][i]`` is the hash of the ``n + 1`` words starting at word ``i``.
    ngram_hashes = [word_hashes]
    for offset in range(1, width):
        ngram_hashes.append(chain_hash(ngram_hashes[-1][:-1], word_hashes[offset:]))

    sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        max_offset = max(min(width, stop - start) - 1, 0)
        shingles = np.sort(ngram_hashes[max_offset][start : stop - max_offset])
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return sets


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash signatures of length ``bands * rows`` from two permutations of ``2 ** bits`` slots.

    The first permutation maps a set's shingles to random slots. Coordinate ``k`` is the set's
    minimum under the second permutation, circularly shifted by ``k``. A shingle's values therefore
    form one contiguous window of a lookup table, which avoids computing a hash per coordinate.
    """

    bands: int = 40
    rows: int = 4
    bits: int = 21
    seed: int = 0

    def miss_probability(self, similarity: float) -> float:
        """Estimate the probability that two sets with this Jaccard similarity match in no band."""
        return (1 - similarity**self.rows) ** self.bands

    def permutations(self) -> np.ndarray:
        """Generate the two permutations, each circularly padded by the signature length."""
        rng = np.random.default_rng(self.seed)
        tables = [
            rng.permutation(np.arange(1 << self.bits, dtype=np.uint32))
            for _ in range(2)
        ]
        return np.pad(tables, [(0, 0), (0, self.bands * self.rows)], "wrap")

    def signatures(
        self, sets: list[np.ndarray], permutations: np.ndarray
    ) -> np.ndarray:
        """Compute the signature matrix, with one row per set of shingle hashes."""
        initial_perm, circulant_perm = permutations
        windows = sliding_window_view(circulant_perm, self.bands * self.rows)
        min_hashes = np.full((len(sets), windows.shape[1]), 1 << self.bits, np.uint32)
        for signature, shingles in zip(min_hashes, sets):
            slots = initial_perm[shingles >> (64 - self.bits)]
            for start in range(0, len(slots), _SHINGLE_BATCH_SIZE):
                values = windows[slots[start : start + _SHINGLE_BATCH_SIZE]]
                np.minimum(signature, values.min(axis=0), out=signature)
        return min_hashes

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to a 64-bit LSH bucket key."""
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for coordinates in np.split(signatures, self.rows, axis=1):
            keys = chain_hash(keys, coordinates)
        return keys.view(np.int64)
