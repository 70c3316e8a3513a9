"""Column expressions over ``array<double>`` feature vectors.

Sums run left to right over the elements so that every engine that adds in
the same order (Spark, NumPy loops in this package, DuckDB list reductions)
gets bit-identical results.  Fixed-width element access keeps the work in
whole-stage code generation instead of interpreted lambdas.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_vector(features, dim: int) -> Column:
    """True when the vector has exactly ``dim`` elements, none null or NaN."""
    v = _col(features)
    return (
        v.isNotNull()
        & (F.size(v) == F.lit(dim))
        & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x))
    )


def invalid_vector_reason(features, dim: int) -> Column:
    """Why a vector is rejected, or null when it is valid."""
    v = _col(features)
    return (
        F.when(v.isNull(), F.lit("null_vector"))
        .when(F.size(v) != F.lit(dim), F.lit("width"))
        .when(F.exists(v, lambda x: x.isNull()), F.lit("null_element"))
        .when(F.exists(v, lambda x: F.isnan(x)), F.lit("nan_element"))
    )


def elements(features, dim: int) -> list[Column]:
    v = _col(features)
    return [v.getItem(i) for i in range(dim)]


def left_sum(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms)


def squared_distance(a, b, dim: int) -> Column:
    """sum_i (a_i - b_i)^2, added left to right."""
    va, vb = _col(a), _col(b)
    return left_sum([(va.getItem(i) - vb.getItem(i)) * (va.getItem(i) - vb.getItem(i)) for i in range(dim)])


def euclidean_distance(a, b, dim: int) -> Column:
    return F.sqrt(squared_distance(a, b, dim))


def dot(a, b, dim: int) -> Column:
    va, vb = _col(a), _col(b)
    return left_sum([va.getItem(i) * vb.getItem(i) for i in range(dim)])


def squared_norm(a, dim: int) -> Column:
    va = _col(a)
    return left_sum([va.getItem(i) * va.getItem(i) for i in range(dim)])


def vector_add(a, b, dim: int) -> Column:
    va, vb = _col(a), _col(b)
    return F.array(*[va.getItem(i) + vb.getItem(i) for i in range(dim)])


def vector_scale(a, s, dim: int) -> Column:
    va, sc = _col(a), s if isinstance(s, Column) else F.lit(s)
    return F.array(*[va.getItem(i) * sc for i in range(dim)])


def affine(a, shift: list[float], scale: list[float]) -> Column:
    """(a_i - shift_i) / scale_i for each element."""
    va = _col(a)
    return F.array(
        *[(va.getItem(i) - F.lit(float(m))) / F.lit(float(s)) for i, (m, s) in enumerate(zip(shift, scale))]
    )


def linear_map(a, matrix, offset=None, out_offset=None) -> Column:
    """Row vector times matrix: out_j = sum_i (a_i - offset_i) * M[i][j] + out_offset_j.

    ``matrix`` is a d x q nested list held on the driver (a fitted summary of
    bounded size); each output element is one generated expression.
    """
    va = _col(a)
    d = len(matrix)
    q = len(matrix[0]) if d else 0
    xs = [va.getItem(i) - F.lit(float(offset[i])) if offset is not None else va.getItem(i) for i in range(d)]
    outs = []
    for j in range(q):
        terms = [xs[i] * F.lit(float(matrix[i][j])) for i in range(d)]
        e = left_sum(terms)
        if out_offset is not None:
            e = e + F.lit(float(out_offset[j]))
        outs.append(e)
    return F.array(*outs)


def arrow_matrix(col: pa.ChunkedArray | pa.Array, dim: int) -> np.ndarray:
    """The vectors of an Arrow column as rows of a matrix."""
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    if len(col) == 0:
        return np.zeros((0, dim))
    return col.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False).reshape(-1, dim)
