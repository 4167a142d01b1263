"""SentencePiece word segmentation using a relational lattice and built-in Spark functions.

Each word's substrings, up to the maximum piece length, are joined to the piece table. The matching
edges are grouped by word, and the Viterbi recurrence is folded over them. Edges come from
``PieceModel``, so the token ids match the SentencePiece library for both BPE and unigram models.

Long words are processed in blocks. Each block overlaps the previous one by the maximum piece
length, and the fold carries the paths that end in the overlap into the next block.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyk.llm.columns import bind, exclude_names
from steadyk.llm.pieces import NO_PIECE, Piece, PieceModel
from steadyk.sources.workspace import write_temp_table

# All edges of a word are collected into one row, which uses kilobytes of memory per character.
# Callers should split words longer than this many bytes.
MAX_WORD_BYTES = 8192

# Characters per block, including the overlap, so that a position in a block fits in six bits.
_BLOCK_CHARS = 63

# Spark copies the accumulator at every step of a fold, so each path is packed into one integer.
# From low to high bits: the last edge's id, 63 minus its start, and the state later edges need.
_ID_BITS = 24
_SCORE_SHIFT = _ID_BITS + 6
_SCORE_MASK_SQL = f"{-1 << _SCORE_SHIFT}L"
_LAST_EDGE_SQL = f"((63L - start) << {_ID_BITS}) + id"
_LAST_START_SQL = f"int(63 - (shiftright(%s, {_ID_BITS}) & 63))"

# An out-of-vocabulary character uses this id plus its code point until byte fallback is applied.
_FIRST_CHARACTER_ID = 1 << (_ID_BITS - 1)


class _ViterbiRecurrence(NamedTuple):
    """SQL for the Viterbi recurrence, where ``best[i]`` is the best path up to position ``i``.

    ``step`` consumes an edge ``e`` with the given ``fields``. Edges are ordered by end position,
    longest first. ``carry`` maps a ``path`` from the previous block's paths (``before``) into the
    next block.
    """

    fields: str
    step: str
    carry: str


# The high bits hold the score in millionths. A larger value is a better path, and ties go to the
# longer last edge. Scores are rebased to 0 in each block to prevent overflow.
_EXTENDED_PATH_SQL = f"(best[e.start] & {_SCORE_MASK_SQL}) + e.gain"
_UNIGRAM_RECURRENCE = _ViterbiRecurrence(
    fields=f"start, (bigint(score * 1e6) << {_SCORE_SHIFT}) + {_LAST_EDGE_SQL} AS gain",
    step=f"""IF(e.stop = size(best), array_append(best, {_EXTENDED_PATH_SQL}),
        IF({_EXTENDED_PATH_SQL} > best[e.stop], array_append(slice(best, 1, e.stop), {_EXTENDED_PATH_SQL}), best))""",
    carry=f"path - (element_at(before, -1) & {_SCORE_MASK_SQL})",
)

# BPE edges have weight 0 or negative infinity, so the first edge to pass its range check is chosen.
# The high bits hold the node index used by later range checks.
_BPE_RECURRENCE = _ViterbiRecurrence(
    fields=f"""stop - tail AS seam,
        (low + 1L) << {_SCORE_SHIFT} AS low,
        (high + 2L) << {_SCORE_SHIFT} AS beyond,
        ((node + 1L) << {_SCORE_SHIFT}) + {_LAST_EDGE_SQL} AS path""",
    step="""IF(e.stop = size(best) AND best[e.seam] >= e.low AND best[e.seam] < e.beyond,
        array_append(best, e.path), best)""",
    carry="path",
)

_BLOCK_ENDS_SQL = """filter(sequence(1, size(edges)),
    i -> NOT edges[i - 1].place DIV 4096 <=> get(edges, i).place DIV 4096)"""
_PREVIOUS_STATE_SQL = "element_at(states, -1)"


class Lattice:
    """Segments words using a model's pieces, stored in a vocabulary-sized table."""

    def __init__(self, spark: SparkSession, model: PieceModel):
        if 2 * model.longest > _BLOCK_CHARS:
            raise ValueError(f"pieces may have at most {_BLOCK_CHARS // 2} characters")
        columns = dict(zip(Piece._fields, zip(*model.pieces.values())))
        pieces_df = spark.createDataFrame(
            pa.table({"piece": list(model.pieces), **columns}),
            "piece string, id int, node int, size int, tail int, low int, high int, score double",
        )
        self._model = model
        self._pieces = write_temp_table(pieces_df.coalesce(1), "pieces")
        self._recurrence = (
            _UNIGRAM_RECURRENCE if any(columns["score"]) else _BPE_RECURRENCE
        )

    def segment(self, words: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replace each row's non-empty ``word`` with its token ``ids``.

        ``keys`` must uniquely identify each row and may include ``word`` if the words are short.
        If the input is already partitioned by one of the keys, no substrings or edges are shuffled.
        """
        passthrough_cols = exclude_names(words.columns, [*keys, "word"])
        edges_by_word = self._edges(words).groupBy(*keys)
        lattices_df = edges_by_word.agg(
            F.sort_array(F.collect_list("edge")).alias("edges"),
            *(F.first(name).alias(name) for name in passthrough_cols),
        )
        best_paths_df = bind(lattices_df, bests=F.expr(self._forward()))
        ids = F.flatten(F.transform(F.expr(self._backward()), self._spelled))
        return best_paths_df.select(*keys, *passthrough_cols, ids.alias("ids"))

    def _edges(self, words: DataFrame) -> DataFrame:
        """Return one ``edge`` row per matching piece or out-of-vocabulary character in a word."""
        overlap = self._model.longest
        stride = _BLOCK_CHARS - overlap
        split_sql = f"regexp_extract_all(word, '(?s).{{1,{stride}}}', 0)"
        overlap_sql = f"transform(parts, (p, b) -> concat_ws('', right(get(parts, b - 1), {overlap}), p))"
        blocks_sql = f"IF(length(word) > {stride}, {_let('parts', split_sql, overlap_sql)}, array(word))"
        stops_sql = f"sequence(IF(block = 0, 1, {overlap + 1}), length(stretch))"
        matched_df = (
            words.selectExpr("*", f"posexplode({blocks_sql}) AS (block, stretch)")
            .selectExpr("*", f"explode({stops_sql}) AS stop")
            .selectExpr(
                "*",
                f"explode(sequence(greatest(stop - {overlap}, 0), stop - 1)) AS start",
            )
            .selectExpr("*", "substring(stretch, start + 1, stop - start) AS piece")
            .join(F.broadcast(self._pieces), "piece", "left")
            .filter("id IS NOT NULL OR stop - start = 1")
            .withColumn("id", F.coalesce("id", F.ascii("piece") + _FIRST_CHARACTER_ID))
            .fillna(
                dict(
                    node=NO_PIECE,
                    tail=1,
                    low=NO_PIECE,
                    high=_FIRST_CHARACTER_ID,
                    score=0,
                )
            )
        )
        sort_key_sql = "(block * 64L + stop) * 64 + start AS place"
        return bind(
            matched_df,
            edge=F.expr(f"struct({sort_key_sql}, stop, {self._recurrence.fields})"),
        )

    def _forward(self) -> str:
        """Build the forward pass SQL for ``bests``, the best path per block and position."""
        overlap, (_, step, carry) = self._model.longest, self._recurrence
        # Avoid ``slice`` here: inside a lambda it would copy all edges for each block.
        block_edges_sql = "transform(sequence(coalesce(get(ends, b - 1), 0), last - 1), i -> edges[i])"
        blocks_sql = _let(
            "ends", _BLOCK_ENDS_SQL, f"transform(ends, (last, b) -> {block_edges_sql})"
        )
        carry_over_sql = f"""IF(size(before) = 1, before,
            transform(slice(before, {-overlap - 1}, {overlap + 1}), path -> {carry}))"""
        block_step_sql = f"aggregate(item, {_let('before', _PREVIOUS_STATE_SQL, carry_over_sql)}, (best, e) -> {step})"
        return f"""IF(element_at(edges, -1).place < 4096,
            array(aggregate(edges, array(0L), (best, e) -> {step})),
            {_scan(blocks_sql, "array(0L)", block_step_sql)})"""

    def _backward(self) -> str:
        """Build the SQL that backtracks through ``bests``, returning one packed path per token."""
        overlap = self._model.longest

        def backtrack(best_sql: str, end_sql: str, first_sql: str) -> str:
            step_sql = f"IF({_LAST_START_SQL % 'stops[0]'} = i, array_prepend(stops, {best_sql}[i]), stops)"
            positions_sql = f"sequence(size({best_sql}) - 1, {first_sql})"
            return f"aggregate({positions_sql}, array({best_sql}[{end_sql}]), (stops, i) -> {step_sql})"

        blocks_sql = (
            "transform(bests, (best, b) -> struct(best AS best, least(b, 1) AS led))"
        )
        resume_position_sql = f"size(item.best) - {overlap + 1} + {_LAST_START_SQL % f'{_PREVIOUS_STATE_SQL}[0]'}"
        end_sentinel_sql = f"array({(63 - overlap) << _ID_BITS}L)"
        block_step_sql = backtrack(
            "item.best", resume_position_sql, f"item.led * {overlap} + 1"
        )
        return f"""IF(size(bests) = 1,
            {_let("best", "bests[0]", backtrack("best", "size(best) - 1", "1"))},
            flatten(reverse({_scan(f"reverse({blocks_sql})", end_sentinel_sql, block_step_sql)})))"""

    def _spelled(self, path: Column) -> Column:
        """Return the ids for a path's last edge: its piece id, byte fallback ids or unknown id."""
        edge_id = path.bitwiseAND((1 << _ID_BITS) - 1).cast("int")
        fallback_ids = F.array(F.lit(self._model.unknown_id))
        if self._model.byte_ids:
            ids_by_hex = {
                f"{byte:02X}": token_id
                for byte, token_id in enumerate(self._model.byte_ids)
            }
            byte_id_map = F.from_json(F.lit(json.dumps(ids_by_hex)), "map<string, int>")
            code_unit = F.unhex(F.lpad(F.hex(edge_id - _FIRST_CHARACTER_ID), 8, "0"))
            character = F.decode(
                F.concat(F.lit("\ufeff".encode("utf-32-be")), code_unit), "UTF-32"
            )
            hex_bytes = F.regexp_extract_all(F.hex(character), F.lit(".."), 0)
            fallback_ids = F.transform(
                hex_bytes, lambda hex_byte: byte_id_map[hex_byte]
            )
        return F.when(edge_id < _FIRST_CHARACTER_ID, F.array(edge_id)).otherwise(
            fallback_ids
        )


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _scan(items: str, initial: str, step: str) -> str:
    """Build SQL for a fold over ``items`` that returns the result of every step.

    ``step`` can reference the current ``item`` and the previous result, ``_PREVIOUS_STATE_SQL``.
    """
    return f"""aggregate({items}, array({initial}), (states, item) -> array_append(states, {step}),
        states -> slice(states, 2, size(states)))"""
