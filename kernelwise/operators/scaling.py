"""Feature transforms fitted on training rows and applied to any rows.

Every fit is a grouped aggregate whose result is a small summary (d means,
d deviations, d x d matrices or per-feature quantile knots).  The summary
is brought to the driver and applied as generated column expressions, or,
for knot interpolation, inside Arrow batches with NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kernelwise.functions.normal import inverse_normal_cdf_np
from kernelwise.functions.vectors import linear_map
from kernelwise.operators.moments import group_covariances
from kernelwise.session import ship_package


def _per_feature(rows: DataFrame, dim: int, fn, features: str = "features") -> list:
    r = rows.agg(*[fn(F.col(features).getItem(i)).alias(f"s{i}") for i in range(dim)]).collect()[0]
    return [r[f"s{i}"] for i in range(dim)]


@dataclass
class ZScore:
    mean: list
    std: list

    @classmethod
    def fit(cls, rows: DataFrame, dim: int, features: str = "features") -> "ZScore":
        aggs = [F.avg(F.col(features).getItem(i)).alias(f"m{i}") for i in range(dim)] + [
            F.stddev_pop(F.col(features).getItem(i)).alias(f"s{i}") for i in range(dim)]
        r = rows.agg(*aggs).collect()[0]
        mean = [float(r[f"m{i}"]) for i in range(dim)]
        std = [float(r[f"s{i}"]) for i in range(dim)]
        return cls(mean, [s if s > 0 else 1.0 for s in std])

    def column(self, features: str = "features"):
        v = F.col(features)
        return F.array(*[(v.getItem(i) - F.lit(m)) / F.lit(s) for i, (m, s) in enumerate(zip(self.mean, self.std))])

    def transform(self, df: DataFrame, features: str = "features", out: str = "features") -> DataFrame:
        return df.withColumn(out, self.column(features))


@dataclass
class MinMax:
    lo: list
    hi: list

    @classmethod
    def fit(cls, rows: DataFrame, dim: int, features: str = "features") -> "MinMax":
        aggs = [F.min(F.col(features).getItem(i)).alias(f"a{i}") for i in range(dim)] + [
            F.max(F.col(features).getItem(i)).alias(f"b{i}") for i in range(dim)]
        r = rows.agg(*aggs).collect()[0]
        return cls([float(r[f"a{i}"]) for i in range(dim)], [float(r[f"b{i}"]) for i in range(dim)])

    def column(self, features: str = "features", clip: bool = False):
        v = F.col(features)
        outs = []
        for i, (a, b) in enumerate(zip(self.lo, self.hi)):
            e = (v.getItem(i) - F.lit(a)) / F.lit(b - a + 1e-12)
            if clip:
                e = F.least(F.greatest(e, F.lit(0.0)), F.lit(1.0))
            outs.append(e)
        return F.array(*outs)


@dataclass
class QuantileGaussianizer:
    """Per-feature training CDF (knots at evenly spaced levels) followed by
    the inverse normal CDF.  Tied knots are averaged by interpolating
    forwards and backwards, so tied values take their mid-rank."""

    knots: np.ndarray  # dim x n_knots
    levels: np.ndarray
    clip: float = 1e-7

    @classmethod
    def fit(cls, rows: DataFrame, dim: int, n_knots: int = 1000, accuracy: int = 100000,
            features: str = "features") -> "QuantileGaussianizer":
        levels = np.linspace(0.0, 1.0, n_knots)
        long = rows.select(F.posexplode(features).alias("f", "v"))
        q = long.groupBy("f").agg(F.percentile_approx("v", [float(x) for x in levels], accuracy).alias("q")).collect()
        knots = np.zeros((dim, n_knots))
        for r in q:
            knots[r["f"]] = np.array(r["q"], dtype=float)
        return cls(knots, levels)

    def transform(self, df: DataFrame, features: str = "features", out: str = "features") -> DataFrame:
        ship_package(df.sparkSession)
        knots, levels, clip = self.knots, self.levels, self.clip
        dim = knots.shape[0]
        fields = [f for f in df.schema.fields if f.name != out]
        schema = T.StructType(fields + [T.StructField(out, T.ArrayType(T.DoubleType()))])
        src = features

        def fn(batches):
            for b in batches:
                col = b.column(src)
                x = col.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dim) if len(col) else np.zeros((0, dim))
                y = np.empty_like(x)
                for j in range(dim):
                    k = knots[j]
                    fwd = np.interp(x[:, j], k, levels)
                    bwd = -np.interp(-x[:, j], -k[::-1], -levels[::-1])
                    y[:, j] = inverse_normal_cdf_np(np.clip(0.5 * (fwd + bwd), clip, 1 - clip))
                offsets = pa.array(np.arange(0, y.size + 1, dim, dtype=np.int32))
                arr = pa.ListArray.from_arrays(offsets, pa.array(y.reshape(-1)))
                cols = [b.column(f.name) for f in fields] + [arr]
                yield pa.RecordBatch.from_arrays(cols, names=[f.name for f in fields] + [out])

        return df.mapInArrow(fn, schema)


@dataclass
class PCA:
    mean: np.ndarray
    components: np.ndarray  # d x q, columns are directions
    eigenvalues: np.ndarray

    @classmethod
    def fit(cls, rows: DataFrame, dim: int, variance: float | None = 0.95, n_components: int | None = None,
            features: str = "features") -> "PCA":
        n, mean, cov = group_covariances(rows, dim, None, features)[None]
        return cls.from_moments(mean, cov, variance, n_components)

    @classmethod
    def from_moments(cls, mean, cov, variance=0.95, n_components=None) -> "PCA":
        w, v = np.linalg.eigh(cov)
        order = np.argsort(w)[::-1]
        w, v = np.clip(w[order], 0.0, None), v[:, order]
        if n_components is None:
            total = w.sum()
            q = int(np.searchsorted(np.cumsum(w), variance * total - 1e-12 * total) + 1) if total > 0 else 1
        else:
            q = n_components
        q = max(1, min(q, len(w)))
        v = v[:, :q]
        signs = np.sign(v[np.abs(v).argmax(axis=0), np.arange(q)])
        signs[signs == 0] = 1.0
        return cls(np.asarray(mean, float), v * signs, w[:q])

    def column(self, features: str = "features"):
        return linear_map(F.col(features), self.components.tolist(), offset=self.mean.tolist())


def random_matrix(dim: int, components: int, seed: int) -> np.ndarray:
    """Gaussian random projection matrix with entries N(0, 1/components)."""
    rng = np.random.default_rng(seed)
    return rng.normal(0.0, 1.0 / np.sqrt(components), size=(dim, components))


def _sym_power(m: np.ndarray, p: float, floor: float = 1e-12) -> np.ndarray:
    w, v = np.linalg.eigh(m)
    w = np.maximum(w, floor)
    return (v * w ** p) @ v.T


def coral_map(train: DataFrame, test: DataFrame, dim: int, reg: float = 1e-3, features: str = "features"):
    """(mean, A): aligned x = (x - mean) A + mean, A = S_tr^-1/2 S_te^1/2 with sample covariances + reg I."""
    _, m_tr, s_tr = group_covariances(train, dim, None, features, ddof=1)[None]
    _, _m_te, s_te = group_covariances(test, dim, None, features, ddof=1)[None]
    eye = np.eye(dim) * reg
    a = _sym_power(s_tr + eye, -0.5) @ _sym_power(s_te + eye, 0.5)
    return m_tr, a


def apply_linear(df: DataFrame, matrix, offset=None, out_offset=None, features: str = "features",
                 out: str = "features") -> DataFrame:
    """Rows mapped to (x - offset) @ matrix + out_offset in Arrow batches.

    A d x q product written as column expressions is d*q generated terms,
    past the size whole-stage codegen compiles; one NumPy product per batch
    keeps the work vectorised at any width.
    """
    ship_package(df.sparkSession)
    m = np.asarray(matrix, dtype=float)
    d = m.shape[0]
    shift = np.zeros(d) if offset is None else np.asarray(offset, dtype=float)
    lift = np.zeros(m.shape[1]) if out_offset is None else np.asarray(out_offset, dtype=float)
    fields = [f for f in df.schema.fields if f.name != out]
    schema = T.StructType(fields + [T.StructField(out, T.ArrayType(T.DoubleType()))])
    src = features

    def fn(batches):
        for b in batches:
            col = b.column(src)
            x = col.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, d) if len(col) else np.zeros((0, d))
            y = (x - shift) @ m + lift
            offsets = pa.array(np.arange(len(y) + 1, dtype=np.int32) * m.shape[1])
            arr = pa.ListArray.from_arrays(offsets, pa.array(y.reshape(-1)))
            cols = [b.column(f.name) for f in fields] + [arr]
            yield pa.RecordBatch.from_arrays(cols, names=[f.name for f in fields] + [out])

    return df.mapInArrow(fn, schema)
