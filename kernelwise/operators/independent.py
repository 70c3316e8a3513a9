"""Independent components of vector rows by fixed-point iteration.

Rows are whitened with the covariance of all of them.  Each step of the
symmetric iteration needs only sums over rows, which tasks add up (Hyvarinen, "Fast and robust fixed-point
algorithms for independent component analysis", 1999).  A bounded sample brings the directions close, so few
passes over all rows remain.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kernelwise.functions.vectors import arrow_matrix
from kernelwise.operators.moments import group_covariances
from kernelwise.operators.scaling import apply_linear
from kernelwise.session import ship_package

#: Rows of the sample that the first steps use, about; the driver holds them.
SAMPLE_ROWS = 20_000


@dataclass(frozen=True)
class IndependentComponents:
    """Sources are (x - mean) @ unmixing, with mean 0 and variance 1 on the fitted rows."""

    mean: np.ndarray
    unmixing: np.ndarray

    def transform(self, rows: DataFrame, out: str = "components") -> DataFrame:
        return apply_linear(rows, self.unmixing, offset=self.mean, out=out)


def whitening(covariance: np.ndarray, most: int) -> np.ndarray:
    """Map (dim x components) to uncorrelated columns of variance 1; constant and dependent features add none."""
    spread = np.sqrt(np.diag(covariance))
    scale = np.divide(1.0, spread, out=np.zeros_like(spread), where=spread > 0)
    values, vectors = np.linalg.eigh(covariance * scale[:, None] * scale)
    kept = np.argsort(-values)[:most]
    kept = kept[values[kept] > 1e-9]
    return scale[:, None] * vectors[:, kept] / np.sqrt(values[kept])


def orthonormal(directions: np.ndarray) -> np.ndarray:
    """The nearest matrix with orthonormal rows."""
    left, _, right = np.linalg.svd(directions, full_matrices=False)
    return left @ right


def step_sums(white: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Sums over rows that one step needs: tanh(source) times row, and the slope of tanh in the last column."""
    bent = np.tanh(white @ directions.T)
    return np.column_stack([bent.T @ white, (1 - bent * bent).sum(0)])


def next_directions(sums: np.ndarray, count: int, directions: np.ndarray) -> tuple[np.ndarray, float]:
    """Directions after a step, and how far the one that turned most is from where it was."""
    turned = orthonormal((sums[:, :-1] - sums[:, -1:] * directions) / count)
    return turned, float(np.abs(np.abs((turned * directions).sum(1)) - 1).max())


def fit_independent(
    rows: DataFrame, dim: int, most: int = 50, passes: int = 10, tolerance: float = 1e-4, seed: int = 42,
    features: str = "features",
) -> IndependentComponents:
    """Fit at most ``most`` components on (row_id, features) rows; without rows there are none.

    Up to 500 steps run on the sample, then up to ``passes`` on all rows, each until no direction turns by more than ``tolerance``.
    Normally distributed features have no direction of their own, so theirs may go on turning.
    """
    ship_package(rows.sparkSession)
    moments = group_covariances(rows, dim, None, features).get(None)
    if moments is None or not moments[0]:
        return IndependentComponents(np.zeros(dim), np.zeros((dim, 0)))
    count, mean, covariance = moments
    white = whitening(covariance, most)
    size = white.shape[1]
    share = int(min(1.0, SAMPLE_ROWS / count) * (1 << 30))
    sample = rows.where(F.pmod(F.xxhash64("row_id", F.lit(seed)), F.lit(1 << 30)) < share).select(features).toArrow()
    near = (arrow_matrix(sample.column(0), dim) - mean) @ white
    directions = orthonormal(np.random.default_rng(seed).normal(size=(size, size)))
    for _ in range(500 if size and len(near) > size else 0):
        directions, turn = next_directions(step_sums(near, directions), len(near), directions)
        if turn < tolerance:
            break

    for _ in range(passes if size else 0):

        def add_up(batches, directions=directions):
            total = np.zeros((size, size + 1))
            for batch in batches:
                total += step_sums((arrow_matrix(batch.column(0), dim) - mean) @ white, directions)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "s"])

        parts = rows.select(features).mapInArrow(add_up, "at long, s double").groupBy("at").agg(F.sum("s").alias("s")).toArrow()
        sums = np.zeros(size * (size + 1))
        sums[parts["at"].to_numpy()] = parts["s"].to_numpy()
        directions, turn = next_directions(sums.reshape(size, size + 1), count, directions)
        if turn < tolerance:
            break
    unmixing = white @ directions.T
    if size:  # the largest weight of each component is positive
        unmixing = unmixing * np.where(unmixing[np.abs(unmixing).argmax(0), np.arange(size)] < 0, -1.0, 1.0)
    return IndependentComponents(mean, unmixing)
