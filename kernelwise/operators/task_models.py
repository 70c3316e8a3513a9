"""Models fitted in one task each, many side by side, and applied to whole tables.

Boosted trees and networks take many small steps, each of which would be a Spark job if
the rows were spread out.  So a model is fitted on a sample of at most FIT_ROWS rows, which
fits one task; folds, bags and trials run as tasks of one job.  Scoring covers every row, in Arrow batches.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kernelwise.operators.boosting import fit_boosted_trees
from kernelwise.operators.network import fit_network
from kernelwise.session import ship_package

#: Rows that a model is fitted on, at most; of more rows, a share is drawn by a hash of row_id.
FIT_ROWS = 200_000

FITTERS: dict[str, Callable] = {"boosted": fit_boosted_trees, "mlp": fit_network}


@dataclass
class Sample:
    """Labelled rows as arrays, in the order of row_id."""

    ids: np.ndarray
    features: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    folds: np.ndarray

    def where(self, mask: np.ndarray) -> "Sample":
        return Sample(*(v[mask] for v in (self.ids, self.features, self.labels, self.weights, self.folds)))


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as the rows of an array."""
    flat = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1) if len(flat) else np.zeros((0, 0))


def bounded_sample(rows: DataFrame, weight: str | None = None, fold: str | None = None, most: int = FIT_ROWS) -> Sample:
    """At most about ``most`` rows (row_id, features, label_idx and optional weight and fold)."""
    n = rows.count()
    if n > most:
        rows = rows.where(F.pmod(F.xxhash64("row_id", F.lit("sample")), F.lit(1 << 30)) < F.lit(int(most / n * (1 << 30))))
    drawn = rows.select(
        "row_id", "features", F.col("label_idx").cast("long").alias("label"),
        (F.col(weight) if weight else F.lit(1.0)).cast("double").alias("weight"),
        (F.col(fold) if fold else F.lit(0)).cast("long").alias("fold"),
    ).toArrow().sort_by([("row_id", "ascending"), ("label", "ascending")])
    ids, labels, weights, folds = (drawn[c].to_numpy() for c in ("row_id", "label", "weight", "fold"))
    return Sample(ids, as_matrix(drawn["features"]), labels, weights, folds)


def run_side_by_side(spark: SparkSession, work: Callable[[Sample, dict], object], sample: Sample, jobs: list[dict]) -> Iterator[object]:
    """``work(sample, job)`` of every job, each in a task of its own, in order; results are small next to the sample."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, job in zip(batch["number"].to_pylist(), batch["job"].to_pylist()):
                done = pickle.dumps(work(shared.value, pickle.loads(job)))
                yield pa.RecordBatch.from_pydict({"number": [number], "done": [done]})

    tasks = spark.createDataFrame([(i, pickle.dumps(job)) for i, job in enumerate(jobs)], "number long, job binary")
    each = tasks.repartitionByRange(len(jobs), "number")
    found = sorted(each.mapInArrow(run, "number long, done binary").collect())
    return (pickle.loads(r.done) for r in found)


def fit_models(spark: SparkSession, kind: str, sample: Sample, n_classes: int, jobs: list[dict]) -> list["TaskModel"]:
    """One model for each job: its settings, and optionally ``without``, a fold that the model must not see."""
    fitter = FITTERS[kind]

    def fit(rows: Sample, job: dict) -> "TaskModel":
        settings = dict(job)
        without = settings.pop("without", None)
        rows = rows if without is None else rows.where(rows.folds != without)
        # Scaling does trees no harm, and networks need it.
        mean, spread = rows.features.mean(0), rows.features.std(0)
        spread[spread == 0] = 1
        model = fitter((rows.features - mean) / spread, rows.labels, rows.weights, n_classes, **settings)
        return TaskModel(kind, n_classes, mean, spread, model)

    return list(run_side_by_side(spark, fit, sample, jobs))


@dataclass
class TaskModel:
    """A fitted model with the scaling of its inputs."""

    kind: str
    n_classes: int
    mean: np.ndarray
    spread: np.ndarray
    model: object

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return self.model.probabilities((x - self.mean) / self.spread)

    def score(self, rows: DataFrame) -> DataFrame:
        """row_id, probability (entries sum to one)."""
        return mean_scores([self], rows)

    def save(self, path: str, spark: SparkSession) -> None:
        save_model(self, path, spark)


def save_model(model: object, path: str, spark: SparkSession) -> None:
    spark.createDataFrame([(type(model).__name__, pickle.dumps(model))], "kind string, model binary").coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> object:
    """A model that ``save_model`` wrote; only read folders that you trust, as it is unpickled."""
    return pickle.loads(spark.read.parquet(path).first().model)


def map_vectors(rows: DataFrame, change: Callable[[np.ndarray], np.ndarray], out: str = "features", features: str = "features") -> DataFrame:
    """``rows`` with ``out``, the result of ``change`` on all feature vectors of a batch as an array."""
    ship_package(rows.sparkSession)
    kept = [f for f in rows.schema.fields if f.name != out]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = change(as_matrix(batch.column(features)))
                offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
                lists = pa.ListArray.from_arrays(offsets, np.ascontiguousarray(found, np.float64).ravel())
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), lists], names=[*(f.name for f in kept), out])

    return rows.mapInArrow(apply, T.StructType([*kept, T.StructField(out, T.ArrayType(T.DoubleType()))]))


def mean_scores(models: list[TaskModel], rows: DataFrame) -> DataFrame:
    """row_id and the mean probability of the models for every row."""
    mean = lambda x: sum(m.probabilities(x) for m in models) / len(models)
    return map_vectors(rows.select("row_id", "features"), mean, out="probability").select("row_id", "probability")
