"""SentencePiece models represented as lattice edges whose best path matches the model's encoding.

In a unigram model, each piece is an edge weighted by its log-probability. A BPE model encodes by
applying merges, which no fixed weights can reproduce. However, a prefix that ends at a token
boundary always encodes to the tokens before that boundary, so BPE can also be evaluated from left
to right. A piece that merges ``left`` and ``right`` forms at the end of a prefix if and only if the
prefix before ``right`` ends in ``left``, or in a piece that absorbs ``left`` only in a later merge.
Making each piece a child of its ``right`` part, later merges first, and numbering the pieces in
depth-first order puts the qualifying pieces in one contiguous range. A BPE edge therefore has
weight 0 if it passes that range check, and negative infinity otherwise.
"""

import math
import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from steadyk.functions.batches import bounds_from_counts
from steadyk.llm.texts import Words, from_bytes, to_list_array, to_bytes, to_objects

SPACE_MARK = "▁"
NO_PIECE = -1


class Piece(NamedTuple):
    """A lattice edge spanning ``size`` characters, with index ``node`` among the model's pieces.

    The piece can end a prefix if the prefix ``tail`` characters shorter ends in a node between
    ``low`` and ``high``, inclusive.
    """

    id: int
    node: int
    size: int
    tail: int
    low: int
    high: int
    score: float


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenizer_words(path: str) -> list[str]:
    """Return the lowercased words of three or more letters in a model's vocabulary."""
    processor = SentencePieceProcessor(model_file=path)
    pieces = map(processor.id_to_piece, range(len(processor)))
    words = {piece[1:].lower() for piece in pieces if piece.startswith(SPACE_MARK)}
    return sorted(word for word in words if word.isalpha() and len(word) >= 3)


@dataclass(frozen=True)
class PreTokenizer:
    """Splits normalised texts into words at boundaries that no piece can span.

    Each word encodes to the same tokens in isolation as it does in context. Null and empty texts
    produce no words. ``normalises`` is true if the model's normaliser does more than prepend a
    space.
    """

    joinable: np.ndarray
    model_file: bytes
    normalises: bool

    def __call__(self, texts: pa.Array, max_bytes: float = math.inf) -> Words:
        """Split texts into words, chunking long ones at token boundaries to about ``max_bytes``."""
        if self.normalises:
            processor = SentencePieceProcessor(model_proto=self.model_file)
            texts = pa.array(
                map(processor.normalize, to_objects(texts.fill_null(""))), pa.string()
            )
        data, bounds = to_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        if not self.normalises:
            non_empty = np.diff(bounds) > 0
            data = np.insert(data, bounds[:-1][non_empty], ord(" "))
            bounds = bounds + bounds_from_counts(non_empty)

        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        if len(oversized := np.flatnonzero(np.diff(word_bounds) > max_bytes)):
            for start, stop in zip(word_bounds[oversized], word_bounds[oversized + 1]):
                token_starts = self._token_starts(data[start:stop])
                is_boundary[
                    start
                    + token_starts[
                        np.unique(token_starts // max_bytes, return_index=True)[1]
                    ]
                ] = True
            word_bounds = np.flatnonzero(is_boundary)
        dict_array = from_bytes(data, word_bounds).dictionary_encode()
        return Words(
            dict_array.dictionary,
            dict_array.indices.to_numpy(),
            np.searchsorted(word_bounds, bounds),
        )

    @cached_property
    def _model(self) -> "PieceModel":
        return PieceModel(self.model_file)

    def _token_starts(self, word: np.ndarray) -> np.ndarray:
        """Return the byte offset at which each of a word's tokens starts."""
        sizes = self._model.last_sizes(word.tobytes().decode()).tolist()
        positions = [len(sizes)]
        while positions[-1]:
            positions.append(positions[-1] - (sizes[positions[-1] - 1] or 1))
        return np.flatnonzero(word & 0xC0 != 0x80)[positions[:0:-1]]


@dataclass(frozen=True)
class Decoder:
    """Decodes lists of token ids to text using each id's surface bytes."""

    surfaces: pa.Array
    unknown_id: int
    leading_space: str

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        bounds = bounds_from_counts(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = to_objects(
            pc.binary_join(to_list_array(self.surfaces.take(ids), bounds), b"")
        )
        texts = [
            data.decode(errors="replace").removeprefix(self.leading_space)
            for data in joined
        ]
        return pa.array(texts, pa.string(), mask=to_objects(id_lists.is_null()))


class PieceModel:
    """A SentencePiece model loaded on the driver. Only the parts tasks need are serialised.

    Pieces are stored with the space marker replaced by a plain space. ``byte_ids`` is None if the
    model has no byte fallback. ``is_lossless`` is true if it has byte fallback and does not
    normalise text.
    """

    def __init__(self, path_or_content: str | bytes):
        is_content = isinstance(path_or_content, bytes)
        content = path_or_content if is_content else Path(path_or_content).read_bytes()
        processor = SentencePieceProcessor(model_proto=content)
        self.unknown_id = processor.unk_id()
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.byte_ids = None if self.unknown_id in byte_ids else byte_ids
        special_token_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        ids = {
            processor.id_to_piece(token_id).replace(SPACE_MARK, " "): token_id
            for token_id in range(len(processor))
            if not any(check(token_id) for check in special_token_checks)
        }
        scores = {text: processor.get_score(token_id) for text, token_id in ids.items()}
        scores_are_ranks = all(score.is_integer() for score in scores.values())
        self.pieces = dict(
            (_bpe_edges if scores_are_ranks else _unigram_edges)(ids, scores)
        )
        self.longest = max(map(len, self.pieces))
        self.separator = next(chr(code) for code in count(1) if chr(code) not in ids)
        self._sizes = np.array([*map(len, self.pieces), 0], np.int32)

        unnormalised_text = " Ａ  Be\u0301\tc\n\x01 "
        normalises = (
            processor.normalize(unnormalised_text).replace(SPACE_MARK, " ")
            != f" {unnormalised_text}"
        )
        self.is_lossless = bool(self.byte_ids) and not normalises
        self.split = PreTokenizer(_joinable_bytes(self.pieces), content, normalises)
        self.decode = _build_decoder(processor, ids, self.byte_ids or [])

        sample_text = "".join(list(ids)[:500])
        lattice_ids = self.encode_word(
            processor.normalize(sample_text).replace(SPACE_MARK, " ")
        )
        if sorted(lattice_ids) != sorted(processor.encode(sample_text)):
            raise ValueError(
                "the model has settings or pieces that its lattice cannot reproduce"
            )

    def __getstate__(self) -> dict:
        """Pickle only the attributes that tasks need for splitting and matching."""
        return {
            name: getattr(self, name)
            for name in ("split", "separator", "_sizes", "_matcher")
        }

    @cached_property
    def _matcher(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton that finds the pieces ending at each position, longest first."""
        matcher = ahocorasick.Automaton()
        for text, piece in self.pieces.items():
            matcher.add_word(text, tuple(piece[1:]))
        matcher.make_automaton()
        return matcher

    def last_sizes(self, text: str) -> np.ndarray:
        """Return the character length of each prefix's last token, or 0 for byte fallback."""
        # The extra trailing entry represents the empty prefix, at index -1.
        nodes = [NO_PIECE] * (len(text) + 1)
        best_scores = [0.0] * (len(text) + 1)
        last_matched_end = -1
        for end, (node, size, tail, low, high, score) in self._matcher.iter(text):
            if (score or end != last_matched_end) and low <= nodes[end - tail] <= high:
                path_score = best_scores[end - size] + score
                if end != last_matched_end or path_score > best_scores[end]:
                    nodes[end], best_scores[end], last_matched_end = (
                        node,
                        path_score,
                        end,
                    )
        return self._sizes[nodes[:-1]]

    def encode_word(self, word: str) -> list[int]:
        """Encode one word with a reference Viterbi search, used to validate the model's edges."""
        paths = [(0.0, NO_PIECE, [])]
        for stop, last_char in enumerate(word, 1):
            candidates = []
            for start in range(max(stop - self.longest, 0), stop):
                piece, (path_score, _, ids) = (
                    self.pieces.get(word[start:stop]),
                    paths[start],
                )
                if piece and piece.low <= paths[stop - piece.tail][1] <= piece.high:
                    candidates.append(
                        (path_score + piece.score, piece.node, [*ids, piece.id])
                    )
            fallback_ids = (
                [self.byte_ids[byte] for byte in last_char.encode()]
                if self.byte_ids
                else None
            )
            fallback_path = (
                path_score,
                NO_PIECE,
                ids + (fallback_ids or [self.unknown_id]),
            )
            paths.append(
                max(candidates, key=lambda path: path[0], default=fallback_path)
            )
        return paths[-1][2]


def _build_decoder(
    processor: SentencePieceProcessor, ids: dict[str, int], byte_ids: list[int]
) -> Decoder:
    surfaces = [b""] * len(processor)
    surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
    for byte, token_id in enumerate(byte_ids):
        surfaces[token_id] = bytes([byte])
    for text, token_id in ids.items():
        surfaces[token_id] = text.encode()
    leading_space = " " if processor.normalize("a").startswith(SPACE_MARK) else ""
    return Decoder(pa.array(surfaces), processor.unk_id(), leading_space)


def _unigram_edges(
    ids: dict[str, int], scores: dict[str, float]
) -> Iterator[tuple[str, Piece]]:
    for node, (text, token_id) in enumerate(ids.items()):
        yield text, Piece(
            token_id, node, len(text), len(text), NO_PIECE, len(ids), scores[text]
        )


def _bpe_edges(
    ids: dict[str, int], scores: dict[str, float]
) -> Iterator[tuple[str, Piece]]:
    """Yield the pieces reachable through BPE merges, in node order."""
    merges = {
        text: parts for text in ids if len(parts := _last_merge(text, scores)) == 2
    }
    children = defaultdict(list)
    for text in sorted(merges, key=scores.get):
        children[merges[text][1]].append(text)

    subtree_start: dict[str, int] = {}
    subtree_end: dict[str, int] = {}

    def number_subtree(text: str) -> None:
        subtree_start[text] = len(subtree_start)
        for child in children[text]:
            number_subtree(child)
        subtree_end[text] = len(subtree_start) - 1

    for text in ids:
        if len(text) == 1:
            number_subtree(text)
    for text, node in subtree_start.items():
        tail, low, high = 1, NO_PIECE, len(subtree_start)
        if text in merges:
            left, right = merges[text]
            later_merge_ends = (
                subtree_end[child]
                for child in children[left]
                if scores[child] < scores[text]
            )
            tail = len(right)
            low = subtree_start[left]
            high = max(later_merge_ends, default=subtree_start[left])
        yield text, Piece(ids[text], node, len(text), tail, low, high, 0.0)


def _last_merge(text: str, scores: dict[str, float]) -> list[str]:
    """Return the two parts of a piece's final BPE merge, or more parts if merging stops early."""
    parts = list(text)
    while len(parts) > 2:
        candidates = [
            i for i in range(len(parts) - 1) if parts[i] + parts[i + 1] in scores
        ]
        if not candidates:
            break
        best = max(candidates, key=lambda i: scores[parts[i] + parts[i + 1]])
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    return parts


def _joinable_bytes(pieces: dict[str, Piece]) -> np.ndarray:
    """Build a lookup table of the byte pairs that can occur within a piece or UTF-8 character."""
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    data = np.frombuffer(b"\xff".join(text.encode() for text in pieces), np.uint8)
    joinable[data[:-1], data[1:]] = True
    return joinable.ravel()
