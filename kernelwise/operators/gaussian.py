"""Per-class two-dimensional Gaussian fits and their densities.

Fitting is one grouped aggregate (count, means, population covariances);
the fitted table has one row per class, so it is collected and applied to
data rows as literal column expressions, with no join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_2d(rows: DataFrame, label: str, a: str, b: str) -> DataFrame:
    """label, n, mean1, mean2, c11, c12, c22, det, peak (maximum-likelihood, divided by n)."""
    g = rows.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(a).alias("mean1"), F.avg(b).alias("mean2"),
        F.var_pop(a).alias("c11"), F.covar_pop(a, b).alias("c12"), F.var_pop(b).alias("c22"),
    )
    det = F.col("c11") * F.col("c22") - F.col("c12") * F.col("c12")
    return g.withColumn("det", det).withColumn(
        "peak", F.try_divide(F.lit(1.0), F.lit(2.0 * math.pi) * F.sqrt(F.col("det")))
    )


def density_expr(fit, a, b):
    """exp(-m/2) / (2 pi sqrt(det)), m the squared Mahalanobis distance under one class fit."""
    da = a - F.lit(float(fit["mean1"]))
    db = b - F.lit(float(fit["mean2"]))
    det = float(fit["det"])
    m = (F.lit(float(fit["c22"])) * da * da - F.lit(2.0 * float(fit["c12"])) * da * db
         + F.lit(float(fit["c11"])) * db * db) / F.lit(det)
    return F.exp(F.lit(-0.5) * m) / F.lit(2.0 * math.pi * math.sqrt(det))


def class_densities(points: DataFrame, fits: list, a: str, b: str, label_type: str = "double") -> DataFrame:
    """Adds (label, density) rows: every point under every fitted class.

    ``fits`` are the collected fit rows (one per class).
    """
    per_class = F.array(*[
        F.struct(F.lit(f["label"]).cast(label_type).alias("label"), density_expr(f, F.col(a), F.col(b)).alias("density"))
        for f in fits
    ])
    return points.withColumn("_d", F.explode(per_class)).select("*", "_d.label", "_d.density").drop("_d")
