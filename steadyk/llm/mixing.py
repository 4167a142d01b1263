"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Documents are upsampled or downsampled so that each source reaches its target word count while the
proportions of strata, such as languages, are preserved. Of all such mixes, the one with the lowest
KL divergence from the corpus is chosen. ``balancing`` computes the exponentially tilted sampling
rates, which are then rounded to copy counts. This scales to millions of sources and strata, and
processes the data with built-in Spark functions only.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steadyk import limits
from steadyk.llm.balancing import compute_sampling_rates
from steadyk.llm.columns import (
    WORD_PATTERN,
    pack_columns,
    named,
    positions,
    unpack_columns,
)
from steadyk.operators.partitioning import skew_aware_join, with_exclusive_running_sum
from steadyk.sources.workspace import checkpoint, write_temp_table


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float = 1.0,
    max_repeats: int = 2,
    hold: str | None = None,
    seed: int = 0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute the number of ``copies`` of each document to include in the mix.

    A document's ``size`` is its word count. A total of ``budget`` times the corpus word count is
    allocated across ``source`` values by weight. ``weights`` is either a mapping from source to
    weight (default 0) or a sequence assigned round-robin to the sources in code point order, nulls
    last. Each ``target`` is capped at ``max_repeats`` times its ``source_size``, and the excess is
    redistributed to the other sources. ``hold`` names the stratification column, whose values keep
    their proportions of the word count as far as the targets allow.

    Each document's ``rate`` is rounded up or down so that its source ends within half a document of
    its target. Rounding is deterministic given the seed and the document's size and id (or text, if
    the id is null). Duplicate rows are separate documents and may round differently. Null is a
    valid source and stratum. Texts that are null or have no words get zero copies, long texts are
    not truncated, and empty input produces an empty result.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or budget < 0 or max_repeats < 1:
        raise ValueError(
            "needs weights and a budget of at least 0, and max_repeats of at least 1"
        )

    fallback_id = F.when(F.col("doc_id").isNull(), F.col("text"))
    rows = docs.select(
        pack_columns(keep),
        F.xxhash64(F.lit(seed), "doc_id", fallback_id).alias("id_hash"),
        _nulls_last_key(F.col("source")).alias("source"),
        _nulls_last_key(named(hold) if hold else F.lit(None)).alias("stratum"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size"),
        F.xxhash64("text").alias("text_hash"),
    )
    sizes = write_temp_table(rows.drop("kept", "text_hash"), "sizes")
    sources = compute_sampling_rates(
        _with_targets(_sources(sizes, weights), budget, max_repeats), max_repeats
    )
    shortfall_expr = "aggregate(cells, target, (due, c) -> due - floor(round(c.rate, 9)) * c.words) AS due"
    rates = checkpoint(
        sources.selectExpr("source", "source_size", "target", "cells", shortfall_expr)
        .selectExpr("* EXCEPT (cells)", "inline(cells)")
        .withColumn("rate", F.round("rate", 9))
    )
    can_broadcast = rates.count() <= limits.BROADCAST_ROWS.of(docs)

    def join_rates(df: DataFrame, cell_rates: DataFrame) -> DataFrame:
        joined = skew_aware_join(
            df,
            F.broadcast(cell_rates) if can_broadcast else cell_rates,
            ["source", "stratum"],
        )
        uniform_draw = F.shiftrightunsigned(F.xxhash64("id_hash", "size"), 11) / 2.0**53
        return joined.withColumn("turn", F.try_divide(uniform_draw, F.col("rate") % 1))

    rates_with_cutoffs = checkpoint(
        rates.join(_with_sampling_cutoffs(join_rates(sizes, rates)), "source", "left")
    )
    sampled = join_rates(rows, rates_with_cutoffs).withColumn(
        "rounds_up", F.expr("turn <= last.turn")
    )
    if not rates_with_cutoffs.filter("last.n_up < last.n_rows").isEmpty():
        sampled = _break_cutoff_ties(sampled)
    copies = F.expr("int(IF(size > 0, floor(rate) + IF(rounds_up, 1, 0), 0)) AS copies")
    return unpack_columns(sampled, "size", "source_size", "target", "rate", copies)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy_no``."""
    return mixed.withColumn("copy_no", F.explode(positions(F.col("copies"))))


def _nulls_last_key(value: Column) -> Column:
    """Build a non-null key that sorts by the value's string form, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), value.cast("string")), F.lit("1"))


def _sources(
    sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    """Aggregate to one row per source, with its ``weight`` and word counts by stratum (``cells``)."""
    sources = checkpoint(
        sizes.groupBy("source", "stratum")
        .agg(F.sum("size").alias("words"))
        .groupBy("source")
        .agg(
            F.sum("words").alias("source_size"),
            F.sort_array(F.collect_list(F.struct("stratum", "words"))).alias("cells"),
        )
    )
    if isinstance(weights, Mapping):
        source_keys = F.array(*(_nulls_last_key(F.lit(name)) for name in weights))
        weight_map = F.map_from_arrays(
            source_keys, F.lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", F.coalesce(weight_map[F.col("source")], F.lit(0.0))
        )
    weight_array = F.lit([float(weight) for weight in weights])
    ranked = with_exclusive_running_sum(sources, [], ["source"], F.lit(1), "place")
    weight = weight_array[(F.col("place") % len(weights)).cast("int")]
    return checkpoint(ranked.withColumn("weight", weight))


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until no new cap is hit."""
    cap = F.col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        is_capped = (F.col("weight") > 0) & (F.col("weight") * level >= cap)
        sum_cols = (
            "source_size",
            F.when(is_capped, cap),
            F.when(~is_capped, F.col("weight")),
        )
        total_words, capped_words, uncapped_weight = sources.agg(
            *map(F.sum, sum_cols)
        ).first()
        next_level = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(F.col("weight") * level, cap))
        level = next_level


def _with_sampling_cutoffs(docs_with_rates: DataFrame) -> DataFrame:
    """Compute each source's cutoff (``last``) for sequential Poisson sampling.

    Rows round up in order of the sort key ``turn`` until the source's word shortfall (``due``) is
    covered. Duplicate rows share a sort key: of the ``n_rows`` tied at the cutoff, ``n_up`` round up.
    """
    candidates = docs_with_rates.filter("size > 0 AND turn IS NOT NULL").groupBy(
        "source", "turn", "size", "due"
    )
    candidates = candidates.agg(F.count("*").alias("n_rows"))
    return (
        with_exclusive_running_sum(
            candidates, ["source"], ["turn"], F.expr("size * n_rows"), "ahead"
        )
        .withColumn("n_up", F.expr("least(floor((due - ahead) / size + 0.5), n_rows)"))
        .filter("n_up > 0")
        .groupBy("source")
        .agg(F.max(F.struct("turn", "n_up", "n_rows")).alias("last"))
    )


def _break_cutoff_ties(sampled: DataFrame) -> DataFrame:
    """Round up only ``n_up`` of the duplicate rows tied at each source's cutoff."""
    needs_tiebreak = F.expr("turn <=> last.turn AND (last.n_up < last.n_rows) IS TRUE")
    ties = sampled.filter(needs_tiebreak).withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    ties = write_temp_table(ties, "repeats")
    ties = with_exclusive_running_sum(
        ties, ["source"], ["text_hash", "row_no"], F.lit(1), "place"
    )
    ties = ties.withColumn("rounds_up", F.expr("place < last.n_up")).select(
        sampled.columns
    )
    return sampled.filter(~needs_tiebreak).union(ties)
