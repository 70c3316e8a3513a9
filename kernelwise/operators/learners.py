"""Classifiers on MLlib, behind one small interface.

A learner is fitted on rows (row_id, features array<double>, label_idx int,
optional weight) and scores rows into (row_id, probability array<double>)
with one entry per class code 0..C-1.  MLlib does the distributed fitting
(tree aggregation, L-BFGS over partitions); this module only turns arrays
into vectors and back and fixes each model's settings.

Re-aimed models, because MLlib has no direct equivalent:

* boosted trees and networks: MLlib boosting is binary only, and its perceptron has
  neither rectified units nor early stopping, so ``task_models`` fits them, each in one task;
* the Gaussian-kernel support-vector machine: MLlib has only linear SVMs,
  so rows are lifted by random Fourier features (Rahimi and Recht, 2007),
  whose inner products approximate the Gaussian kernel, and one
  ``LinearSVC`` per class (one against the rest) is fitted on the lift;
  class probabilities come from a logistic model of the margins, fitted on rows that the machines did not see.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np

from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelwise.operators.task_models import FITTERS, bounded_sample, fit_models


def _per_class(fit_one, n_classes: int) -> list:
    """Fit one-against-the-rest models side by side: each is a chain of small
    iterative jobs, and submitting them together lets the scheduler overlap them."""
    with ThreadPoolExecutor(max_workers=max(1, n_classes)) as pool:
        return list(pool.map(fit_one, range(n_classes)))


def _vectors(rows: DataFrame, features: str = "features") -> DataFrame:
    return rows.withColumn("_v", array_to_vector(F.col(features)))


def _probabilities(model, rows: DataFrame, n_classes: int) -> DataFrame:
    out = model.transform(_vectors(rows).select("row_id", "_v"))
    prob = vector_to_array("probability")
    arr = F.transform(F.sequence(F.lit(0), F.lit(n_classes - 1)),
                      lambda i: F.when(i < F.size(prob), prob[i]).otherwise(F.lit(0.0)))
    return out.select("row_id", arr.alias("probability"))


@dataclass
class Learner:
    """name plus MLlib settings; ``fit`` returns a fitted model with ``score``."""

    name: str
    params: dict = field(default_factory=dict)

    def fit(self, rows: DataFrame, n_classes: int, weight: str | None = None, seed: int = 42) -> "Fitted":
        data = _vectors(rows).withColumn("_y", F.col("label_idx").cast("double"))
        kind = self.name
        p = dict(self.params)
        if kind == "logistic":
            n = data.count()
            c = p.pop("C", 1.0)
            est = LogisticRegression(featuresCol="_v", labelCol="_y", family="multinomial" if n_classes > 2 else "auto",
                                     regParam=1.0 / (c * max(n, 1)), elasticNetParam=0.0, standardization=False,
                                     maxIter=p.pop("maxIter", 100), tol=p.pop("tol", 1e-6), **p)
            if weight:
                est.setWeightCol(weight)
            return Fitted(self, [est.fit(data)], n_classes)
        if kind == "forest":
            est = RandomForestClassifier(featuresCol="_v", labelCol="_y", numTrees=p.pop("numTrees", 300),
                                         featureSubsetStrategy="sqrt", maxDepth=p.pop("maxDepth", 30),
                                         maxBins=p.pop("maxBins", 64), seed=seed, bootstrap=True,
                                         maxMemoryInMB=p.pop("maxMemoryInMB", 1024), **p)
            if weight:
                est.setWeightCol(weight)
            return Fitted(self, [est.fit(data)], n_classes)
        if kind in FITTERS:
            [model] = fit_models(rows.sparkSession, kind, bounded_sample(rows, weight), n_classes, [{"seed": seed, **p}])
            return model
        if kind == "svm":
            dim = len(rows.select("features").first()[0])
            lift = random_fourier(dim, p.pop("components", 100), p.pop("gamma", 1.0 / dim), seed)
            data = _vectors(lift(rows)).withColumn("_y", F.col("label_idx").cast("double"))
            n = data.count()
            c_inv = 1.0 / (p.pop("C", 10.0) * max(n, 1))
            # a fifth of the rows is kept from the margins' fit and calibrates them
            apart = F.pmod(F.xxhash64("row_id", F.lit("calibration")), F.lit(5)) == 0
            every = data.persist(StorageLevel.MEMORY_AND_DISK)
            data = every.where(~apart)

            def one(c):
                est = LinearSVC(featuresCol="_v", labelCol="_yc", regParam=c_inv, maxIter=p.get("maxIter", 100),
                                standardization=False)
                if weight:
                    est.setWeightCol(weight)
                return est.fit(data.withColumn("_yc", (F.col("label_idx") == c).cast("double")))

            fitted = Fitted(self, _per_class(one, n_classes), n_classes)
            held = fitted.margins(every.where(apart)).withColumnRenamed("features", "_m").join(
                every.where(apart).select("row_id", "label_idx"), "row_id").withColumnRenamed("_m", "features")
            fitted.calibration = Learner("logistic").fit(held, n_classes)
            fitted.prepare = lift
            every.unpersist()
            return fitted
        raise ValueError(f"unknown learner {kind}")


def random_fourier(dim: int, components: int, gamma: float, seed: int) -> Callable[[DataFrame], DataFrame]:
    """Rows -> rows whose features are sqrt(2/D) cos(x W + b), W ~ N(0, 2 gamma), b ~ U(0, 2 pi)."""
    from kernelwise.operators.scaling import apply_linear

    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(dim, components))
    b = rng.uniform(0.0, 2.0 * math.pi, size=components)
    scale = math.sqrt(2.0 / components)

    def lift(rows: DataFrame) -> DataFrame:
        lifted = apply_linear(rows, w, out_offset=b)
        return lifted.withColumn("features", F.transform("features", lambda x: F.lit(scale) * F.cos(x)))

    return lift


@dataclass
class Fitted:
    learner: Learner
    models: list
    n_classes: int
    prepare: Callable[[DataFrame], DataFrame] | None = None
    calibration: "Fitted | None" = None

    def margins(self, rows: DataFrame) -> DataFrame:
        """row_id and, as features, the margin of each class's machine."""
        scored = _vectors(rows).select("row_id", "_v")
        margins = []
        for c, m in enumerate(self.models):
            scored = m.setRawPredictionCol(f"_r{c}").setPredictionCol(f"_y{c}").transform(scored).drop(f"_y{c}")
            margins.append(vector_to_array(f"_r{c}")[1])
        return scored.select("row_id", F.array(*margins).alias("features"))

    def score(self, rows: DataFrame) -> DataFrame:
        """row_id, probability (entries sum to one)."""
        if self.prepare is not None:
            rows = self.prepare(rows)
        if self.calibration is not None:
            return self.calibration.score(self.margins(rows))
        return _probabilities(self.models[0], rows, self.n_classes)

    def save(self, path: str, spark: SparkSession) -> None:
        for i, m in enumerate(self.models):
            m.write().overwrite().save(f"{path.rstrip('/')}/model-{i}")
