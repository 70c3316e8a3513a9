"""Column expressions over probability vectors (``array<double>``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def argmax(p) -> Column:
    """0-based position of the largest entry; the earliest position wins ties."""
    v = _col(p)
    return (F.array_position(v, F.array_max(v)) - F.lit(1)).cast("int")


def top(p) -> Column:
    return F.array_max(_col(p))


def second(p) -> Column:
    """Second-largest entry (equal to the largest when two entries tie)."""
    v = _col(p)
    return F.element_at(F.sort_array(v, asc=False), 2)


def row_sum(p) -> Column:
    return F.aggregate(_col(p), F.lit(0.0), lambda acc, x: acc + x)


def normalise(p, eps: float = 0.0) -> Column:
    v = _col(p)
    s = row_sum(v) + F.lit(eps) if eps else row_sum(v)
    return F.transform(v, lambda x: x / s)


def clip(p, lo: float, hi: float) -> Column:
    return F.transform(_col(p), lambda x: F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def clip_normalise(p, lo: float, hi: float) -> Column:
    return normalise(clip(p, lo, hi))


def entropy(p) -> Column:
    """-sum p ln p, natural log; zero entries contribute zero."""
    return -F.aggregate(
        _col(p), F.lit(0.0), lambda acc, x: acc + F.when(x > 0, x * F.log(x)).otherwise(F.lit(0.0))
    )


def softmax(scores) -> Column:
    v = _col(scores)
    m = F.array_max(v)
    e = F.transform(v, lambda x: F.exp(x - m))
    s = F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(e, lambda x: x / s)


def mean_vectors(col_name: str, width: int) -> list[Column]:
    """Aggregate expressions for the elementwise mean of a vector column."""
    return [F.avg(F.col(col_name).getItem(i)) for i in range(width)]


def weighted_sum_vectors(col_name: str, weight, width: int) -> list[Column]:
    w = _col(weight)
    return [F.sum(F.col(col_name).getItem(i) * w) for i in range(width)]
