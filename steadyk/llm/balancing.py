"""Entropy balancing (Hainmueller, 2012), solved by minimising its convex dual with Newton's method.

A cell holds the word count of one (source, stratum) pair. Its sampling rate is exponentially
tilted:

    rate = min(max_repeats, exp(source tilt + stratum tilt))

For fixed stratum tilts the dual is separable by source, so each source's tilt is solved by Newton
iterations within its row. The outer Newton iterations, over the strata, aggregate the gradient and
Hessian across those rows. A small Hessian is collected to the driver. Otherwise the tilts stay in a
DataFrame and each step is solved by conjugate gradients using Hessian-vector products. Both
approaches converge to the same minimum.
"""

import math
from abc import ABC, abstractmethod

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steadyk import limits
from steadyk.llm.columns import bind
from steadyk.operators.partitioning import skew_aware_join
from steadyk.sources.workspace import write_temp_table

# Allowed relative deviation from a stratum's target word count, per unit of tilt. Source targets
# are hard constraints, so this slack keeps the problem feasible when the two conflict.
STRATUM_TOLERANCE = 0.01

_TOLERANCE = 1e-12
_STEP_TOLERANCE = 1e-4


def compute_sampling_rates(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Add a sampling ``rate`` to the ``cells`` (``stratum``, ``words``) of each ``source``.

    Every source meets its ``target``; stratum proportions are preserved as far as that allows.
    """
    total_words, total_target = sources.agg(
        F.sum("source_size"), F.sum("target")
    ).first()
    stratum_target = F.sum("words") * (
        total_target / total_words if total_words else 0.0
    )
    strata = (
        sources.select(F.inline("cells"))
        .groupBy("stratum")
        .agg(stratum_target.alias("wanted"))
    )
    strata = strata.withColumn(
        "ridge", STRATUM_TOLERANCE * F.greatest("wanted", F.lit(1))
    )
    max_local_strata = math.isqrt(limits.BROADCAST_ROWS.of(sources))
    if len(strata_rows := strata.take(max_local_strata + 1)) <= max_local_strata:
        dual = _LocalDual(sources, max_repeats, sorted(strata_rows))
    else:
        dual = _DistributedDual(sources, max_repeats, strata)
    return dual.tilted(
        dual.minimum(_TOLERANCE * total_target) if total_target else dual.start
    )


class _DualProblem[Tilts, Slope](ABC):
    """The dual objective as a function of the stratum tilts, initialised to 0 in ``start``."""

    start: Tilts

    def __init__(self, sources: DataFrame, max_repeats: int):
        self._sources = sources
        self._max_repeats = max_repeats

    def minimum(self, tolerance: float) -> Tilts:
        """Minimise the dual using Newton's method with a backtracking line search."""
        tilts, step_size = self.start, 1.0
        objective, derivatives = self._evaluate(tilts)
        while True:
            step, expected_decrease = self._newton_step(derivatives)
            while step_size * expected_decrease > tolerance:
                new_tilts = self._moved(tilts, step, step_size)
                new_objective, derivatives = self._evaluate(new_tilts)
                if new_objective <= objective - step_size * expected_decrease / 10:
                    break
                step_size /= 2
            else:
                return tilts
            tilts = new_tilts
            objective = new_objective
            step_size = min(1.0, 4 * step_size)

    def tilted(self, tilts: Tilts) -> DataFrame:
        """Compute each cell's ``rate`` for the given stratum tilts, meeting every source target.

        A source's sampled word count is concave and piecewise linear in ``scale``, the multiplier
        that represents its own tilt. Newton's method starting from 0 is therefore exact after at
        most one step per cell.
        """
        max_rate = self._max_repeats
        df = self._with_tilts(tilts)
        factor_sql = "exp(greatest(c.tilt - top, -200))"
        is_capped_sql = f"x[0] * {factor_sql} >= {max_rate}"
        step_sql = f"""try_divide(
            target - aggregate(cells, 0D, (sum, c) -> sum + IF({is_capped_sql}, c.words * {max_rate}, 0)),
            aggregate(cells, 0D, (sum, c) -> sum + IF({is_capped_sql}, 0, c.words * {factor_sql})))"""
        scale_sql = f"""aggregate(cells, array(0D, -1D),
            (x, unused) -> IF(x[0] > x[1], array(greatest(x[0], {step_sql}), x[0]), x))[0]"""
        df = bind(bind(df, top=F.array_max("cells.tilt")), scale=F.expr(scale_sql))
        cell_sql = f"struct(c.stratum, c.words, c.tilt, least(scale * {factor_sql}, {max_rate}) AS rate)"
        return df.withColumn("cells", F.expr(f"transform(cells, c -> {cell_sql})"))

    def _terms(self, tilts: Tilts) -> DataFrame:
        """Compute each cell's contribution to the dual and its derivatives.

        ``taken`` is the sampled word count, ``free`` is that count for cells below the rate cap
        (otherwise 0), and ``value`` is the cell's term in the objective.
        """
        terms_sql = f"""transform(cells, c -> struct(
            c.stratum,
            c.words * c.rate AS taken,
            IF(c.rate < {self._max_repeats} - 1e-9, c.words * c.rate, 0) AS free,
            zeroifnull(c.words * c.rate * (1 - ln(c.rate) + c.tilt)) AS value))"""
        return bind(self.tilted(tilts), terms=F.expr(terms_sql)).select(
            "source", "terms"
        )

    @abstractmethod
    def _with_tilts(self, tilts: Tilts) -> DataFrame:
        """Return the sources with a ``tilt`` field added to each cell."""

    @abstractmethod
    def _evaluate(self, tilts: Tilts) -> tuple[float, Slope]:
        """Return the dual objective value and its gradient and Hessian information."""

    @abstractmethod
    def _newton_step(self, derivatives: Slope) -> tuple[Tilts, float]:
        """Return the Newton step and the decrease in the objective predicted by the gradient."""

    @abstractmethod
    def _moved(self, tilts: Tilts, step: Tilts, step_size: float) -> Tilts:
        """Return the tilts after applying ``step`` scaled by ``step_size``."""


class _LocalDual(_DualProblem):
    """Solver that stores tilts in a NumPy array, for a Hessian small enough to collect."""

    def __init__(self, sources: DataFrame, max_repeats: int, strata: list[tuple]):
        super().__init__(sources, max_repeats)
        self._numbers = {row[0]: index for index, row in enumerate(strata)}
        self._wanted, self._ridge = (
            np.array([row[1:] for row in strata]).reshape(-1, 2).T
        )
        self.start = np.zeros(len(strata))

    def _with_tilts(self, tilts: np.ndarray) -> DataFrame:
        keys = F.lit([*self._numbers])
        values = F.lit(np.round(tilts, 9).tolist())
        tilt_map = F.map_from_arrays(keys, values).cast("map<string, double>")
        cells = F.transform(
            "cells", lambda cell: cell.withField("tilt", tilt_map[cell.stratum])
        )
        return self._sources.withColumn("cells", cells)

    def _evaluate(self, tilts: np.ndarray) -> tuple[float, tuple]:
        total_uncapped_sql = (
            "aggregate(terms.free, 0D, (sum, free) -> sum + free) AS all_free"
        )
        coefficient_sql = (
            "IF(stratum = other.stratum, 1, 0) - try_divide(other.free, all_free)"
        )
        totals = (
            self._terms(tilts)
            .selectExpr("terms", total_uncapped_sql)
            .selectExpr("*", "explode(terms) AS other")
            .selectExpr("all_free", "other", "inline(terms)")
            .groupBy("stratum", "other.stratum")
            .agg(
                F.sum("taken"),
                F.sum("value"),
                F.expr(f"zeroifnull(sum(free * ({coefficient_sql})))"),
            )
        )
        objective = (self._ridge * tilts / 2 - self._wanted) @ tilts
        gradient = self._ridge * tilts - self._wanted
        hessian = np.diag(self._ridge)
        for stratum, other_stratum, sampled_words, objective_term, curvature in sorted(
            totals.collect()
        ):
            hessian[self._numbers[stratum], self._numbers[other_stratum]] += curvature
            if stratum == other_stratum:
                gradient[self._numbers[stratum]] += sampled_words
                objective += objective_term
        return objective, (gradient, hessian)

    def _newton_step(self, derivatives: tuple) -> tuple[np.ndarray, float]:
        gradient, hessian = derivatives
        step = -np.linalg.solve(hessian, gradient)
        return step, -gradient @ step

    def _moved(
        self, tilts: np.ndarray, step: np.ndarray, step_size: float
    ) -> np.ndarray:
        return tilts + step_size * step


class _DistributedDual(_DualProblem):
    """Solver that stores tilts in a column of the strata DataFrame and collects only aggregates."""

    def __init__(self, sources: DataFrame, max_repeats: int, strata: DataFrame):
        super().__init__(sources, max_repeats)
        self.start = write_temp_table(strata.withColumn("tilt", F.lit(0.0)), "strata")

    def _with_tilts(self, tilts: DataFrame) -> DataFrame:
        source_cols = [name for name in self._sources.columns if name != "cells"]
        cells = skew_aware_join(
            self._sources.select(*source_cols, F.inline("cells")), tilts, ["stratum"]
        )
        cell = F.struct("stratum", "words", F.round("tilt", 9).alias("tilt"))
        return cells.groupBy(source_cols).agg(
            F.sort_array(F.collect_list(cell)).alias("cells")
        )

    def _evaluate(self, tilts: DataFrame) -> tuple[float, tuple]:
        cells = write_temp_table(
            self._terms(tilts).select("source", F.inline("terms")), "cells"
        )
        sums = (F.sum(name).alias(name) for name in ("taken", "free", "value"))
        strata = write_temp_table(
            cells.groupBy("stratum").agg(*sums).join(tilts, "stratum"), "strata"
        )
        (objective,) = strata.selectExpr(
            "sum(value + (ridge * tilt / 2 - wanted) * tilt)"
        ).first()
        return objective, (strata, cells)

    def _newton_step(self, derivatives: tuple) -> tuple[DataFrame, float]:
        """Solve by conjugate gradients, preconditioned by each stratum's uncapped word count."""
        strata, cells = derivatives
        residual = F.col("residual")
        direction = F.col("direction")
        neg_gradient = F.expr("wanted - taken - ridge * tilt")
        preconditioned = residual / F.expr("free + ridge")
        state = strata.withColumns({"step": F.lit(0.0), "residual": neg_gradient})
        state = state.withColumn("direction", preconditioned)
        initial_error = error = state.agg(F.sum(residual * preconditioned)).first()[0]
        expected_decrease = 0.0
        while error > _STEP_TOLERANCE * initial_error:
            state = write_temp_table(self._with_product(state, cells), "strata")
            alpha = error / state.agg(F.sum(direction * F.col("product"))).first()[0]
            step = F.col("step") + alpha * direction
            new_residual = residual - alpha * F.col("product")
            state = state.withColumns({"step": step, "residual": new_residual}).drop(
                "product"
            )
            expected_decrease += alpha * error
            previous_error = error
            error = state.agg(F.sum(residual * preconditioned)).first()[0]
            state = state.withColumn(
                "direction", preconditioned + error / previous_error * direction
            )
        return state, expected_decrease

    def _moved(self, tilts: DataFrame, step: DataFrame, step_size: float) -> DataFrame:
        return step.withColumn(
            "tilt", F.col("tilt") + step_size * F.col("step")
        ).select(tilts.columns)

    @staticmethod
    def _with_product(state: DataFrame, cells: DataFrame) -> DataFrame:
        """Add the Hessian-vector ``product`` for ``direction`` without materialising the Hessian."""
        uncapped = F.col("free")
        direction = F.col("direction")
        source_window = Window.partitionBy("source")
        weighted_mean = F.try_divide(
            F.sum(uncapped * direction).over(source_window),
            F.sum(uncapped).over(source_window),
        )
        products = (
            skew_aware_join(cells, state.select("stratum", "direction"), ["stratum"])
            .withColumn("product", F.zeroifnull(uncapped * (direction - weighted_mean)))
            .groupBy("stratum")
            .agg(F.sum("product").alias("product"))
        )
        joined = state.join(products, "stratum")
        return joined.withColumn("product", F.expr("product + ridge * direction"))
