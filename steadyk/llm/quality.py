"""Rule-based quality filtering: compute text metrics once, then apply policies to a bitmask.

The metrics table holds each document's metrics and one failure bit per rule. Once it is persisted,
applying another policy or running a rule ablation does not rescan the text. The rules follow those
published for Gopher (Rae et al., 2021) and C4 (Raffel et al., 2020). Only built-in Spark functions
are used, and computing the metrics requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steadyk.llm.columns import (
    WORD_PATTERN,
    bind,
    pack_columns,
    positions,
    unpack_columns,
)

REPEAT_WINDOW = 8

# Failure condition for each rule. A rule's bit index is its position in this dict, so append new
# rules (including threshold changes) at the end to stay compatible with persisted metrics tables.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND 5 * dup_line_chars > word_chars",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "few_letters": "10 * n_letters < 6 * word_chars",
    "shouting": "2 * n_capitals > n_letters",
    "bullet_lines": "10 * n_bullet_lines > 9 * n_lines",
    "ellipsis_lines": "10 * n_ellipsis_lines > 3 * n_lines",
    "broken_encoding": "100 * n_broken_chars > word_chars",
    "filler_text": "has_filler",
    "few_distinct_words": "n_distinct_words * n_distinct_words < n_words",
    "too_long": "n_words > 100000",
    "under_50_words": "n_words < 50",
}


@dataclass(frozen=True)
class Policy:
    """An immutable, versioned set of rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """Bitmask of the policy's rules."""
        return sum(1 << list(RULES).index(rule) for rule in set(self.rules))

    def extended(self, version: str, *rules: str) -> "Policy":
        """Return a new policy version with additional rules."""
        return Policy(version, self.rules + rules)

    def violations(self) -> Column:
        """Return the bitmask of this policy's rules that a row fails, or 0 if it passes."""
        return F.col("failed_bits").bitwiseAND(self.mask)


MINIMAL = Policy("minimal-1", ("too_short", "repeated_passages"))
STANDARD = MINIMAL.extended(
    "standard-1",
    "symbols",
    "repeated_lines",
    "short_words",
    "long_words",
    "few_letters",
    "shouting",
    "bullet_lines",
    "ellipsis_lines",
    "broken_encoding",
    "filler_text",
    "few_distinct_words",
)
STRICT = STANDARD.extended("strict-1", "too_long", "under_50_words")


def evaluate_rules(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Compute each row's quality metrics and ``failed_bits``, with one bit per rule in ``RULES``.

    Words are split on ASCII whitespace, and only lines containing a word are counted.
    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by any eight-word window that occurs more than once. Null text is treated as empty: all
    counts are 0 and it fails ``too_short``. Duplicate rows are evaluated independently, and the
    cost for a long text is dominated by sorting its windows. Empty input gives an empty result.
    """
    df = docs.select(pack_columns(keep), F.coalesce("text", F.lit("")).alias("text"))
    df = bind(
        df,
        words=F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        # Prose is mostly lowercase letters and spaces; strip them so the counts below scan less.
        rest=F.regexp_replace("text", r"[a-z ]+", ""),
    )
    df = bind(df, windows=_word_windows(F.col("words")))
    has_repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    indexed_windows = F.arrays_zip(
        "windows", positions(F.size("windows")).alias("start")
    )
    df = bind(df, ranked=F.when(has_repeats, F.sort_array(indexed_windows)))
    df = bind(df, repeats=_repeated_window_starts(F.col("ranked")))

    metrics = _metric_columns()
    df = bind(df, **metrics)
    rule_bits = (
        F.shiftleft(F.expr(condition).cast("long"), bit)
        for bit, condition in enumerate(RULES.values())
    )
    return unpack_columns(
        df,
        *metrics,
        reduce(lambda a, b: a.bitwiseOR(b), rule_bits).alias("failed_bits"),
    )


def apply_policy(metrics_df: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``policy`` version, a ``kept`` flag and the comma-separated ``failed_rules``."""
    failed_rules = (
        F.when(F.getbit(policy.violations(), F.lit(bit)) == 1, rule)
        for bit, rule in enumerate(RULES)
    )
    return metrics_df.withColumns(
        {
            "policy": F.lit(policy.version),
            "kept": policy.violations() == 0,
            "failed_rules": F.concat_ws(",", *failed_rules),
        }
    )


def compute_ablations(metrics_df: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Compute ablation statistics for each rule in a policy. Empty input gives no rows.

    ``n_failed`` counts the documents that fail the rule. ``n_rescued`` and ``rescued_words`` count
    the documents that fail only this rule and their words. ``n_kept_without`` counts the documents
    that would pass if the rule were removed. ``always_with`` and ``ever_with`` are bitmasks of the
    other rules that fail on all of this rule's failing documents and on at least one, respectively.
    """
    bitmask_counts_df = metrics_df.groupBy(policy.violations().alias("bits")).agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rule_structs = (
        F.struct(F.lit(rule).alias("rule"), F.lit(1 << bit).cast("long").alias("own"))
        for bit, rule in enumerate(RULES)
        if rule in policy.rules
    )
    return (
        bitmask_counts_df.select("*", F.inline(F.array(*rule_structs)))
        .groupBy(F.lit(policy.version).alias("policy"), "rule")
        .agg(
            F.expr("sum(IF(bits & own != 0, docs, 0)) AS n_failed"),
            F.expr("sum(IF(bits = own, docs, 0)) AS n_rescued"),
            F.expr("sum(IF(bits = own, words, 0)) AS rescued_words"),
            F.expr("sum(IF(bits & ~own = 0, docs, 0)) AS n_kept_without"),
            F.expr(
                "zeroifnull(bit_and(IF(bits & own != 0, bits ^ own, NULL))) AS always_with"
            ),
            F.expr("bit_or(IF(bits & own != 0, bits ^ own, 0)) AS ever_with"),
        )
    )


def _word_windows(words: Column) -> Column:
    # Avoid ``slice``: inside a lambda it would copy the whole array for each window.
    def build_window(start: Column) -> Column:
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )

    return F.transform(positions(F.size(words) - (REPEAT_WINDOW - 1)), build_window)


def _repeated_window_starts(sorted_windows: Column) -> Column:
    """Return the start positions of all duplicated windows, in ascending order."""

    def is_duplicate(entry: Column, index: Column) -> Column:
        prev_window, next_window = (
            F.get(sorted_windows, index + offset).windows for offset in (-1, 1)
        )
        return (entry.windows == prev_window) | (entry.windows == next_window)

    return F.sort_array(F.filter(sorted_windows, is_duplicate).start)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by at least one window. ``starts`` must be in ascending order."""
    new_word_counts = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.coalesce(
        F.aggregate(new_word_counts, F.lit(0), lambda total, n: total + n), F.lit(0)
    )


def _metric_columns() -> dict[str, Column]:
    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace("rest", f"[^{char_class}]+", ""))

    def count_lines(pattern: str) -> Column:
        return F.size(F.filter("lines", lambda line: line.rlike(pattern)))

    def total_length(strings: Column | str) -> Column:
        return F.length(F.array_join(strings, ""))

    word_chars = total_length("words")
    counts = {
        "n_words": F.size("words"),
        "word_chars": word_chars,
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(F.col("repeats")),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_letters": word_chars
        - F.length(F.regexp_replace("rest", r"[\p{L}\p{M}\x09-\x0D]+", "")),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_broken_chars": count_chars(r"\x00-\x08\x0E-\x1F\x7F-\x9F�"),
        "n_lines": F.size("lines"),
        "dup_line_chars": total_length("lines")
        - total_length(F.array_distinct("lines")),
        "n_bullet_lines": count_lines(r"^\s*+[-*•‣◦▪●]\s"),
        "n_ellipsis_lines": F.size(
            F.filter(
                F.transform("lines", lambda line: F.rtrim(line, F.lit(" \t\r"))),
                lambda line: line.endswith("...") | line.endswith("…"),
            )
        ),
    }
    has_filler = F.contains("text", F.lit("orem ipsum")) | F.contains(
        "text", F.lit("orem Ipsum")
    )
    return {name: count.cast("long") for name, count in counts.items()} | {
        "has_filler": has_filler
    }
