"""Model jobs: fitted classifiers scoring the unlabelled rows, out-of-fold
scores, cross-validation, and train-versus-test drift measures.

Folds come from the keyed stratified assignment, so a rerun (or a restarted
executor) sees the same folds.  Fold scores are saved by view, seed and learner
in the shared folder, and a later session reuses the folds already written.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelwise.functions.probability import argmax, mean_vectors
from kernelwise.operators import labels as L
from kernelwise.operators import scores as S
from kernelwise.operators.learners import Learner
from kernelwise.operators.scaling import ZScore
from kernelwise.operators.task_models import FITTERS, bounded_sample, fit_models
from kernelwise.plans.sampling import assign_folds
from kernelwise.session import output_dir, saved, shared_dir
from kernelwise.sources.tables import FEATURE_DIM, test_rows, training_rows
from kernelwise.sources.writers import append_run_record

# Standardise inputs for these learners; trees are scale-free, and networks scale their own.
STANDARDISED = {"logistic", "svm"}


def clean_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, list]:
    """Training rows with label_idx, test rows, and the labels in ascending order."""
    train = training_rows(spark, root).select("row_id", "label", "features")
    labels = L.label_list(train)
    return L.encode_labels(train, labels), test_rows(spark, root).select("row_id", "features"), labels


def fit_scaled(learner: str, train: DataFrame, n_classes: int, params: dict | None = None, weight: str | None = None,
               seed: int = 42) -> Callable[[DataFrame], DataFrame]:
    """A function that scores rows, by a learner fitted on ``train`` and, where it needs scaled inputs, a scaler fitted on the same rows."""
    scaler = ZScore.fit(train, len(train.first()["features"])) if learner in STANDARDISED else None
    scaled = lambda rows: scaler.transform(rows) if scaler else rows
    fitted = Learner(learner, params or {}).fit(scaled(train), n_classes, weight=weight, seed=seed)
    return lambda rows: fitted.score(scaled(rows))


def with_label(scored: DataFrame, labels: list) -> DataFrame:
    return scored.withColumn("label", L.decode_labels(argmax("probability"), labels).cast("int")).withColumn(
        "confidence", F.array_max("probability"))


def fit_and_score(spark: SparkSession, root: str, learner: str, params: dict | None = None,
                  save_as: str | None = None) -> DataFrame:
    """row_id, probability, label, confidence of every clean test row under one learner."""
    train, test, labels = clean_rows(spark, root)
    if learner in STANDARDISED:
        scaler = ZScore.fit(train, FEATURE_DIM)
        train, test = scaler.transform(train), scaler.transform(test)
    fitted = Learner(learner, params or {}).fit(train, len(labels))
    if save_as:
        fitted.save(output_dir(spark, save_as), spark)
    return with_label(fitted.score(test), labels).select("row_id", "probability", "label", "confidence")


def logistic_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Ridge multinomial logistic regression (inverse penalty 1) on z-scored features."""
    return fit_and_score(spark, root, "logistic")


def forest_classifier(spark: SparkSession, root: str, trees: int = 300) -> DataFrame:
    """Random forest of fully grown trees, sqrt(d) features per split; the model is saved."""
    return fit_and_score(spark, root, "forest", {"numTrees": trees}, save_as="forest_classifier")


def boosted_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted trees on the softmax loss, stopped early on a stratified 10% holdout; the model is saved."""
    return fit_and_score(spark, root, "boosted", save_as="boosted_classifier")


def mlp_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Network of 512 and 256 rectified units, stopped early on 10% of the rows."""
    return fit_and_score(spark, root, "mlp")


def table_digest(*tables: DataFrame) -> str:
    """Names the content of some tables, whatever the order of their rows."""
    parts = []
    for table in tables:
        parts += table.agg(F.count("*"), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def fold_scores(train: DataFrame, test: DataFrame, n_classes: int, learner: str, folder: str, params: dict | None = None,
                k: int = 5, seed: int = 42, extra: DataFrame | None = None) -> DataFrame:
    """row_id, split, fold, probability of each fold's model on its held-out rows ('oof') and on all test rows ('test').

    ``train`` has row_id, features, label_idx and fold.  ``extra`` rows (row_id, features, label_idx, weight) join every fitting side.
    Each fold's scores are saved under ``folder`` and reused when they are there.
    """
    spark, models = train.sparkSession, []

    def model(f: int) -> Callable[[DataFrame], DataFrame]:
        rows = train.select("row_id", "features", "label_idx", "fold", F.lit(1.0).alias("weight"))
        if extra is not None:
            rows = rows.unionByName(extra.withColumn("fold", F.lit(-1)))
        if learner not in FITTERS:
            return fit_scaled(learner, rows.where(F.col("fold") != f), n_classes, params, "weight", seed)
        if not models:  # all folds side by side
            sample = bounded_sample(rows, "weight", "fold")
            models.extend(fit_models(spark, learner, sample, n_classes, [{"without": i, "seed": seed, **(params or {})} for i in range(k)]))
        return models[f].score

    def scores(f: int) -> DataFrame:
        score = model(f)
        held = score(train.where(F.col("fold") == f)).withColumn("split", F.lit("oof"))
        return held.unionByName(score(test).withColumn("split", F.lit("test")))

    # Fitting is a chain of small jobs; those of different folds overlap.
    with ThreadPoolExecutor(1 if learner in FITTERS else k) as pool:
        parts = list(pool.map(lambda f: saved(spark, f"{folder}/fold-{f}", lambda: scores(f)).withColumn("fold", F.lit(f)), range(k)))
    return reduce(DataFrame.unionByName, parts).select("row_id", "split", "fold", "probability")


def fold_means(scores: DataFrame, n_classes: int) -> DataFrame:
    """The scores with one row for each test row, the mean over the folds."""
    mean = F.array(*mean_vectors("probability", n_classes)).alias("probability")
    tested = scores.where("split = 'test'").groupBy("row_id").agg(mean)
    return scores.where("split = 'oof'").unionByName(
        tested.select("row_id", F.lit("test").alias("split"), F.lit(None).cast("int").alias("fold"), "probability")
    )


def out_of_fold(spark: SparkSession, root: str, learner: str = "logistic", params: dict | None = None,
                k: int = 5, seed: int = 42, view: str = "raw") -> DataFrame:
    """row_id, split, fold, probability, label: held-out scores of every training row and
    the mean of the k fold models on every test row.

    Scores are saved by view, seed, learner, settings and the rows' content; a later session reuses them.
    """
    train, test, labels = clean_rows(spark, root)
    train = train.join(assign_folds(train, k, seed), "row_id")
    settings = hashlib.sha256(repr((sorted((params or {}).items()), k)).encode()).hexdigest()[:8]
    folder = f"{shared_dir(spark)}/fold_scores/{table_digest(train, test)}/{view}/{seed}/{learner}/{settings}"
    scores = fold_means(fold_scores(train, test, len(labels), learner, folder, params, k, seed), len(labels))
    return scores.withColumn("label", L.decode_labels(argmax("probability"), labels).cast("int"))


def out_of_fold_scores(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold out-of-fold logistic scores for training rows and fold-averaged test scores."""
    return out_of_fold(spark, root, "logistic")


def cross_validate(spark: SparkSession, root: str, learner: str = "logistic", k: int = 5, seed: int = 42,
                   run_log: str | None = None) -> DataFrame:
    """Per-fold, mean-of-folds and pooled accuracy and F-scores of a learner; appends a run record."""
    t0 = time.time()
    oof = out_of_fold(spark, root, learner, k=k, seed=seed).where(F.col("split") == "oof")
    truth = training_rows(spark, root).select("row_id", F.col("label").alias("truth"))
    scored = oof.join(truth, "row_id").withColumnRenamed("label", "pred")
    labels = L.label_list(truth.withColumnRenamed("truth", "label"))
    per_fold = S.classification_metrics(scored, labels, ["fold"], truth="truth", pred="pred").withColumn(
        "kind", F.lit("fold"))
    pooled = S.classification_metrics(scored, labels, [], truth="truth", pred="pred").select(
        F.lit(None).cast("int").alias("fold"), F.lit("pooled").alias("kind"), "rows", "accuracy", "f1_macro", "f1_weighted")
    mean = per_fold.agg(
        F.sum("rows").alias("rows"), F.avg("accuracy").alias("accuracy"), F.avg("f1_macro").alias("f1_macro"),
        F.avg("f1_weighted").alias("f1_weighted")).select(
        F.lit(None).cast("int").alias("fold"), F.lit("mean").alias("kind"), F.col("rows").cast("long"),
        "accuracy", "f1_macro", "f1_weighted")
    out = per_fold.select(F.col("fold").cast("int"), "kind", "rows", "accuracy", "f1_macro", "f1_weighted").unionByName(
        mean).unionByName(pooled)
    rows = out.collect()
    result = spark.createDataFrame(rows, out.schema)
    pooled_row = [r for r in rows if r["kind"] == "pooled"]
    log_path = run_log or spark.conf.get("kernelwise.runlog.path", None) or f"{shared_dir(spark)}/run_log"
    append_run_record(
        spark, log_path, f"cross_validate_{learner}", "kernelwise.plans.models.cross_validate",
        train_path=root, cv_folds=k, seed=seed, model={"learner": learner},
        metrics=pooled_row[0].asDict() if pooled_row else {}, runtime_seconds=time.time() - t0)
    return result


def _origin_rows(spark: SparkSession, root: str) -> DataFrame:
    tr = training_rows(spark, root).select("row_id", "features", F.lit(0).alias("label_idx"))
    te = test_rows(spark, root).select("row_id", "features", F.lit(1).alias("label_idx"))
    return tr.unionByName(te)


def adversarial_validation(spark: SparkSession, root: str, k: int = 5, seed: int = 42, trees: int = 50,
                           threshold: float = 0.7) -> DataFrame:
    """Out-of-fold AUC of a forest telling training rows (0) from test rows (1); drift when above 0.7."""
    rows = _origin_rows(spark, root)
    folds = assign_folds(rows.withColumnRenamed("label_idx", "origin"), k, seed, label="origin")
    rows = rows.join(folds, "row_id")
    learner = Learner("forest", {"numTrees": trees, "maxDepth": 12})
    parts = []
    for f in range(k):
        fitted = learner.fit(rows.where(F.col("fold") != f), 2, seed=seed)
        parts.append(fitted.score(rows.where(F.col("fold") == f)))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    scored = scored.join(rows.select("row_id", "label_idx"), "row_id").select(
        F.lit(1).alias("g"), F.col("probability")[1].alias("score"), (F.col("label_idx") == 1).alias("positive"))
    auc = S.roc_auc(scored, ["g"])
    return auc.select("auc", (F.col("auc") > F.lit(threshold)).alias("drift"),
                      F.col("negatives").cast("long").alias("train_rows"), F.col("positives").alias("test_rows"))


def _origin_logistic(spark: SparkSession, root: str, c: float = 1.0):
    rows = _origin_rows(spark, root)
    z = ZScore.fit(rows, FEATURE_DIM)
    data = z.transform(rows).withColumn("_v", array_to_vector("features")).withColumn(
        "_y", F.col("label_idx").cast("double"))
    n = data.count()
    model = LogisticRegression(featuresCol="_v", labelCol="_y", family="binomial", regParam=1.0 / (c * max(n, 1)),
                               elasticNetParam=0.0, standardization=False, maxIter=100, tol=1e-6).fit(data)
    return model, data


def drift_features(spark: SparkSession, root: str, top: int = 25) -> DataFrame:
    """Features ranked by the absolute coefficient of a ridge logistic model predicting test origin."""
    model, _ = _origin_logistic(spark, root)
    coefs = [abs(float(v)) for v in model.coefficients.toArray()]
    ranked = sorted(range(len(coefs)), key=lambda i: (-coefs[i], i))[:top]
    return spark.createDataFrame([(r + 1, i, coefs[i]) for r, i in enumerate(ranked)],
                                 "rank int, feature_index int, score double")


def adversarial_weights(spark: SparkSession, root: str, power: float = 1.0) -> DataFrame:
    """Training-row weights p/(1-p) of looking like a test row, clipped to [0.1, 10], mean one."""
    model, data = _origin_logistic(spark, root)
    p = vector_to_array("probability")[1]
    scored = model.transform(data.where(F.col("label_idx") == 0)).select("row_id", p.alias("p"))
    pc = F.least(F.greatest(F.col("p"), F.lit(1e-6)), F.lit(1 - 1e-6))
    w = F.least(F.greatest(F.pow(pc / (F.lit(1.0) - pc), F.lit(power)), F.lit(0.1)), F.lit(10.0))
    weighted = scored.select("row_id", w.alias("w"))
    mean = weighted.agg(F.avg("w")).collect()[0][0]
    return weighted.select("row_id", (F.col("w") / F.lit(mean)).alias("weight"))
