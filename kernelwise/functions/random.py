"""Keyed random draws.

``rand(seed)`` depends on how rows are partitioned, so a rerun after a lost
executor or a repartition would draw different values.  Every draw here is a
pure function of ``(seed, purpose, key, index)``: the first 13 hex digits of
the MD5 of that text, plus one half, divided by 2^52, give a uniform number
strictly inside (0, 1).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2**52)


def uniform(seed: int, purpose: str, *keys) -> Column:
    parts = [F.lit(str(seed)), F.lit(purpose)] + [
        k.cast("string") if isinstance(k, Column) else F.lit(str(k)) for k in keys
    ]
    h = F.md5(F.concat_ws("|", *parts))
    return (F.conv(F.substring(h, 1, 13), 16, 10).cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def normal(seed: int, purpose: str, *keys) -> Column:
    """Standard normal by Box-Muller from two keyed uniforms."""
    u1 = uniform(seed, purpose + ":u1", *keys)
    u2 = uniform(seed, purpose + ":u2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def normal_vector(seed: int, purpose: str, key, dim: int, sd: float = 1.0) -> Column:
    return F.array(*[normal(seed, purpose, key, i) * F.lit(float(sd)) for i in range(dim)])


def beta(seed: int, purpose: str, a: float, b: float, *keys, attempts: int = 24) -> Column:
    """Beta(a, b) draw by Johnk's method with numbered attempts.

    Attempt j draws u, v and accepts when u^(1/a) + v^(1/b) <= 1; the first
    accepted attempt wins.  With a, b below one the acceptance rate is above
    0.8 for the shapes used here, so 24 attempts fail with probability below 1e-16; the rare
    leftover falls back to the mean a / (a + b).
    """
    cands = []
    for j in range(attempts):
        x = F.pow(uniform(seed, purpose + ":x", *keys, j), F.lit(1.0 / a))
        y = F.pow(uniform(seed, purpose + ":y", *keys, j), F.lit(1.0 / b))
        s = x + y
        cands.append(F.when(s <= F.lit(1.0), x / s))
    return F.coalesce(*cands, F.lit(a / (a + b)))
