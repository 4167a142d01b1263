"""Single-pass PCA for any number of rows, using tall-and-skinny QR (TSQR).

Each block of points is reduced to a triangular R factor with the same Gram matrix, and the factors
are tree-reduced (Demmel et al., 2012). A leading column of ones lets the same factorisation centre
the points. No covariance matrix is formed, so small components stay accurate even when other
components or the mean are large.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from steadyk.functions.batches import to_matrix, to_vectors
from steadyk.operators.partitioning import map_batches, build_schema
from steadyk.operators.passes import PointBlocks
from steadyk.sources.tables import write_table

_MIN_VARIANCE = 1e-9
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PrincipalComponents:
    """A PCA model: the ``mean`` and orthonormal ``directions`` rows, by descending population variance."""

    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, points: DataFrame, dim: int, n_components: int
    ) -> "PrincipalComponents":
        """Fit up to ``n_components`` components with non-zero variance; none for fewer than two points.

        Each component's sign is chosen so that its first entry of largest magnitude is positive.
        """
        r_factor = PointBlocks(points.select("features"), dim).reduce(
            lambda block: _qr_r_factor(np.insert(block.points, 0, 1, axis=1)),
            _qr_r_factor,
        )
        if r_factor is None:
            r_factor = np.eye(1, dim + 1)
        sqrt_n = r_factor[0, 0]
        _, stddevs, directions = np.linalg.svd(
            r_factor[1:, 1:] / sqrt_n, full_matrices=False
        )
        variances = stddevs**2
        top_indices = np.flatnonzero(variances > _MIN_VARIANCE)[:n_components]
        magnitudes = np.abs(directions[top_indices])
        max_abs_indices = (
            magnitudes >= magnitudes.max(axis=1, keepdims=True) - _TIE_TOLERANCE
        ).argmax(axis=1)
        components = (
            directions[top_indices]
            * np.sign(directions[top_indices, max_abs_indices])[:, None]
        )
        return cls(
            r_factor[0, 1:] / sqrt_n,
            components,
            variances[top_indices],
            float(variances.sum()),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PrincipalComponents":
        """Load a model written by ``save``."""
        mean, total_variance = spark.read.parquet(f"{path}/mean").first()
        rows = sorted(spark.read.parquet(f"{path}/components").collect())
        directions = np.reshape([row.direction for row in rows], (-1, len(mean)))
        return cls(
            np.array(mean),
            directions,
            np.array([r.variance for r in rows]),
            total_variance,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ``mean`` and ``components`` tables under ``path``."""
        tables = {
            "mean": {
                "mean": to_vectors(self.mean[None]),
                "total_variance": [self.total_variance],
            },
            "components": {
                "component": np.arange(len(self.variances), dtype=np.int32),
                "direction": to_vectors(self.directions),
                "variance": self.variances,
            },
        }
        for name, columns in tables.items():
            write_table(
                spark.createDataFrame(pa.table(columns)).coalesce(1), f"{path}/{name}"
            )

    def project(
        self, points: DataFrame, keep_cols: Sequence[str] = ("point_id",)
    ) -> DataFrame:
        """Replace ``features`` with component scores; the result is empty if there are no components."""

        def project_batch(batch: pa.RecordBatch) -> Iterator[list]:
            if len(self.directions):
                centred = to_matrix(batch["features"], len(self.mean)) - self.mean
                yield [
                    *batch.select(keep_cols).columns,
                    to_vectors(centred @ self.directions.T),
                ]

        schema = build_schema(points, keep_cols, "features array<double>")
        return map_batches(points.select(*keep_cols, "features"), project_batch, schema)


def _qr_r_factor(*parts: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.vstack(parts), mode="r")
