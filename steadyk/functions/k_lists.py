"""Lists of candidate cluster counts written as text, such as ``2,4,...,6``.

Tokens are separated by commas and never trimmed. A token that is a 32-bit integer is a K, and
``...`` fills in the integers, up or down, between the last K so far and the token after it.
Anything else is ignored, with a warning.
"""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_INTEGER = "[+-]?[0-9]+"
_ELLIPSIS = "..."

# One entry per integer token, noting whether a fill leads up to it.
_ENTRIES_SQL = rf"""
filter(
  transform(_tokens, (token, i) -> named_struct(
    'k', CASE WHEN token RLIKE r'\A{_INTEGER}\z' THEN try_cast(token AS int) END,
    'filled', get(_tokens, i - 1) <=> '{_ELLIPSIS}')),
  entry -> entry.k IS NOT NULL)
"""

_OPEN_RANGE_SQL = f"""
size(filter(_tokens, token -> token = '{_ELLIPSIS}'))
  != size(filter(_entries, (entry, i) -> entry.filled AND i > 0))
"""

_RANGES_SQL = """
transform(_entries, (entry, i) -> named_struct(
  'start', IF(entry.filled AND i > 0, _entries[i - 1].k, entry.k), 'stop', entry.k))
"""

EXPANDED_KS_SQL = """
sort_array(array_distinct(flatten(
  transform(array_distinct(k_ranges), span -> sequence(span.start, span.stop)))))
"""


def with_k_ranges(table: DataFrame, text: str) -> DataFrame:
    """Describe a column of K lists without expanding them.

    Adds ``k_ranges``, ``min_k``, ``max_k`` and ``open_range`` (a fill lacks one of its ends).
    Evaluate ``EXPANDED_KS`` only on rows whose extremes have been checked, since a short text
    can describe billions of values.
    """
    return (
        table.withColumn("_tokens", F.split(text, ","))
        .withColumn("_entries", F.expr(_ENTRIES_SQL))
        .selectExpr(
            "* EXCEPT (_tokens, _entries)",
            f"{_RANGES_SQL} AS k_ranges",
            "array_min(_entries.k) AS min_k",
            "array_max(_entries.k) AS max_k",
            f"{_OPEN_RANGE_SQL} AS open_range",
        )
    )


def find_invalid_tokens(table: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
    """The tokens of each K list that give no K, with their ``token_no`` from 0 and a ``verdict``.

    That is ``ignored``, or ``bad_range`` for a fill that lacks an end, after which nothing is read.
    Commas at the end of a list add no token.
    """
    is_k = rf"token RLIKE r'\A{_INTEGER}\z' AND try_cast(token AS int) IS NOT NULL"
    verdict = f"""CASE WHEN is_k[i] THEN NULL WHEN token != '{_ELLIPSIS}' THEN 'ignored'
        WHEN first_k BETWEEN 1 AND i AND get(is_k, i + 1) THEN NULL ELSE 'bad_range' END"""
    trimmed = F.rtrim(text, F.lit(","))
    tokens = F.when((trimmed != "") | (F.col(text) == ""), F.split(trimmed, ","))
    return (
        table.select(*keys, tokens.alias("tokens"))
        .withColumn("is_k", F.expr(f"transform(tokens, token -> {is_k})"))
        # Behind a generator the position is found once, and not again for every token.
        .withColumn("first_k", F.expr("explode(array(array_position(is_k, true)))"))
        .withColumn("verdicts", F.expr(f"transform(tokens, (token, i) -> {verdict})"))
        .withColumn("stop", F.expr("array_position(verdicts, 'bad_range')"))
        .selectExpr(
            *keys,
            "stop",
            "posexplode(arrays_zip(tokens, verdicts)) AS (token_no, entry)",
        )
        .filter("entry.verdicts IS NOT NULL AND (stop = 0 OR token_no < stop)")
        .selectExpr(
            *keys, "token_no", "entry.tokens AS token", "entry.verdicts AS verdict"
        )
    )


def k_ranges(text: str) -> list[range]:
    """The ascending ranges that one K list names, for checking a job's own arguments."""
    tokens = text.rstrip(",").split(",")
    integers = {
        i: int(token) for i, token in enumerate(tokens) if re.fullmatch(_INTEGER, token)
    }
    ks = {i: k for i, k in integers.items() if -(2**31) <= k < 2**31}
    for i, token in enumerate(tokens):
        if i not in ks and token != _ELLIPSIS:
            log.warning("ignoring the token %r in the K list %r", token, text)
    earlier = dict(zip(list(ks)[1:], ks.values()))
    filled = [i + 1 for i, token in enumerate(tokens) if token == _ELLIPSIS]
    if any(i not in earlier for i in filled):
        raise ValueError(
            f"'{_ELLIPSIS}' needs a K before it and a K right after it: {text!r}"
        )
    ends = [(k, k) for k in ks.values()] + [sorted((earlier[i], ks[i])) for i in filled]
    return [range(low, high + 1) for low, high in ends]
