"""Language identification using character models, with calibrated rejection.

Each text is assigned the language whose model in ``char_models`` gives the fewest bits per
character. Rejection is calibrated on a 10% holdout, scored by models trained without it. A held-out
text's cost under its own language is a positive example (a true match), and its cost under the
runner-up is a negative example that simulates a language absent from the training data.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steadyk.llm.char_models import UNSEEN_BITS, CharModels, fit_char_models
from steadyk.llm.columns import bind, pack_columns, unpack_columns
from steadyk.operators.partitioning import union_all
from steadyk.sources.workspace import write_temp_table

UNDETERMINED = "und"

# Text length, in characters, at which excess bits are shrunk by half.
_SHRINKAGE_CHARS = 20
# A text is never rejected if its odds of a true match exceed this value.
_REJECTION_ODDS = 1 / 9


@dataclass(frozen=True)
class LanguageModel:
    """Character models and their calibration parameters.

    A text's excess bits (``surplus``) are its bits per character above its language's
    ``typical_bits``. The log-odds of a true match are linear in this value, and texts that exceed
    ``max_surplus`` are rejected.
    """

    chars: CharModels
    typical_bits: dict[str, float]
    intercept: float
    slope: float
    max_surplus: float


def fit_language_model(
    docs: DataFrame, order: int = 5, false_rejection_rate: float = 0.001
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null value or no letters.

    N-grams are not pruned and rows are not deduplicated. Empty input gives a model with no
    languages. The threshold is calibrated to reject at most ``false_rejection_rate`` of the texts
    in known languages.
    """
    df = docs.select("text", "lang").dropna()
    # Split on the text hash so that duplicates cannot leak between the training and holdout sets.
    df = df.withColumn("held_out", F.pmod(F.xxhash64("text"), F.lit(10)) == 0)
    calibration_models, final_models = fit_char_models(df, order)

    ranked = _rank(df.filter("held_out"), calibration_models, ["lang"]).filter(
        "best = lang AND n_chars > 0"
    )
    ranked = write_temp_table(ranked, "calibration")
    means = ranked.groupBy("lang").agg(F.round(F.avg("best_bits"), 6))
    typical_bits = dict(sorted(means.collect()))
    default_bits = (
        np.mean([*typical_bits.values()]).item() if typical_bits else UNSEEN_BITS / 4
    )
    typical_bits = {
        lang: typical_bits.get(lang, default_bits) for lang in final_models.languages
    }

    examples = union_all(
        ranked.filter(F.col(lang_col).isNotNull()).select(
            F.round(_excess_bits(lang_col, typical_bits), 2).alias("surplus"),
            F.lit(label).alias("true"),
        )
        for lang_col, label in (("best", 1), ("second", 0))
    )
    histogram = sorted(examples.groupBy("surplus", "true").count().collect())
    return LanguageModel(
        final_models, typical_bits, *_fit_calibration(histogram, false_rejection_rate)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict the language of each full text as ``lang_pred``, with a ``score`` and ``rejected`` flag.

    ``bits_per_char`` is the cross-entropy, and ties are broken by language name. The score, from 0
    to 1, is the probability that the text is in a known language times the probability of the
    predicted language over the runner-up. Rejected texts still report their closest language. Null
    texts and texts without letters are labelled ``und``, score 0 and are rejected, as are all texts
    if the model has no languages. All letters are scored, including those next to digits, and run
    time is linear in text length. Duplicate rows are preserved, and empty input gives empty output.
    """
    has_letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias(
        "lettered"
    )
    ranked = _rank(
        docs.select(pack_columns(keep), "text", has_letters),
        model.chars,
        ["kept", "lettered"],
    )
    has_prediction = F.col("lettered") & F.col("best").isNotNull()
    excess_bits = _excess_bits("best", model.typical_bits)
    margin = (F.col("second_bits") - F.col("best_bits")) * F.greatest(
        "n_chars", F.lit(1)
    )
    score = (
        1
        / (1 + F.exp(-model.intercept - model.slope * excess_bits))
        / (1 + F.pow(2, -margin))
    )
    return unpack_columns(
        ranked,
        F.when(has_prediction, F.col("best"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(has_prediction, score).otherwise(0.0).alias("score"),
        (~has_prediction | (excess_bits > model.max_surplus)).alias("rejected"),
        F.when(has_prediction, F.col("best_bits")).alias("bits_per_char"),
    )


def _rank(df: DataFrame, models: CharModels, keep: Sequence[str]) -> DataFrame:
    """Return each text's ``best`` and ``second`` language, their cross-entropies and ``n_chars``."""
    languages = F.lit(models.languages).cast("array<string>").alias("name")
    ranked = bind(
        models.measure(df, keep), ranking=F.sort_array(F.arrays_zip("bits", languages))
    )
    columns = []
    for rank, lang_col in enumerate(("best", "second")):
        entry = F.get("ranking", rank)
        bits = F.coalesce(
            entry["bits"] / F.greatest("n_chars", F.lit(1)), F.lit(math.inf)
        )
        columns += [entry["name"].alias(lang_col), bits.alias(f"{lang_col}_bits")]
    return ranked.select(*keep, "n_chars", *columns)


def _excess_bits(lang_col: str, typical_bits: dict[str, float]) -> Column:
    """Return bits per character above the language baseline, shrunk for short, noisier texts."""
    entries = (F.lit(item) for entry in typical_bits.items() for item in entry)
    baseline = F.create_map(*entries).cast("map<string, double>")[F.col(lang_col)]
    weight = F.col("n_chars") / (F.col("n_chars") + _SHRINKAGE_CHARS)
    return (F.col(f"{lang_col}_bits") - baseline) * weight


def _fit_calibration(
    histogram: list[tuple], false_rejection_rate: float
) -> tuple[float, float, float]:
    """Fit the Platt scaling intercept and slope, and the rejection threshold.

    ``histogram`` holds (excess bits, label, count) rows. Two pseudo-observations and a weak prior
    of even odds at 4 bits regularize the fit on small samples.
    """
    prior = np.array([4.0, -1.0])
    excess_bits, labels, counts = np.array(
        [(0, 1, 1), (UNSEEN_BITS, 0, 1), *histogram], float
    ).T
    design = np.column_stack([np.ones(len(excess_bits)), excess_bits])
    coefs = np.zeros(2)
    step = np.ones(2)
    while np.abs(step).max() > 1e-8:
        probs = np.exp(-np.logaddexp(0, -design @ coefs))
        gradient = design.T @ (counts * (probs - labels)) + coefs - prior
        hessian = design.T * (counts * probs * (1 - probs)) @ design + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1, np.abs(step).max())

    order = np.argsort(excess_bits)
    n_accepted = np.cumsum((counts * labels)[order])
    quantile = excess_bits[order][
        np.searchsorted(n_accepted, (1 - false_rejection_rate) * n_accepted[-1])
    ]
    intercept, slope = coefs.tolist()
    odds_threshold = (math.log(_REJECTION_ODDS) - intercept) / slope if slope < 0 else 0
    return intercept, slope, max(quantile.item(), odds_threshold)
