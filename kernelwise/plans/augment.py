"""Training-row augmentation, test-time augmentation and feature importance.

All random choices are keyed draws (``kernelwise.functions.random``): a
function of (seed, purpose, row id, index), so a re-executed task after a
lost executor draws the same noise, partners and blend weights.

* ``noise_augment``: every clean training row plus one Gaussian-noised copy.
* ``mixup``: blends of random row pairs, partners found by a dense keyed
  random index, so picking pairs is two equi-joins, never a cross join.
* ``neighbor_mixup``: each row blended with one of its 4 nearest other rows
  from the exact k-NN join, with soft class targets.
* ``tta_gaussian``: a classifier's probabilities averaged over each test
  row and noisy copies of it.
* ``permutation_importance``: holdout accuracy lost when one feature column
  is shuffled among holdout rows; every (feature, repeat) permutation is
  built at once by one join of rows to their donors.
* ``importance_filter``: features kept by a scout random forest's
  impurity importances.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelwise.functions.probability import argmax
from kernelwise.functions.random import beta, normal, uniform
from kernelwise.operators import labels as L
from kernelwise.operators import neighbors as N
from kernelwise.operators.learners import Learner
from kernelwise.operators.ranking import bucketed_rank
from kernelwise.operators.scaling import ZScore
from kernelwise.plans.sampling import split_rows
from kernelwise.session import output_dir
from kernelwise.sources.tables import FEATURE_DIM, test_rows, training_rows


def add_noise(features, sd: float, seed: int, purpose: str, *keys) -> F.Column:
    """features plus independent N(0, sd^2) noise per element, keyed by (keys, element index)."""
    v = F.col(features) if isinstance(features, str) else features
    if sd == 0:
        return v
    return F.transform(v, lambda x, i: x + normal(seed, purpose, *keys, i) * F.lit(float(sd)))


def noise_augment(spark: SparkSession, root: str, sd: float = 0.05, seed: int = 42) -> DataFrame:
    """Each clean training row as is (copy 0) and with Gaussian noise on every feature (copy 1)."""
    rows = training_rows(spark, root).select("row_id", "label", "features")
    noisy = rows.select("row_id", F.lit(1).alias("copy"), "label",
                        add_noise("features", sd, seed, "noise-augment", F.col("row_id")).alias("features"))
    return rows.select("row_id", F.lit(0).alias("copy"), "label", "features").unionByName(noisy)


def _blend(a, b, lam, dim: int) -> F.Column:
    return F.zip_with(F.col(a), F.col(b), lambda x, y: lam * x + (F.lit(1.0) - lam) * y)


def mixup(spark: SparkSession, root: str, alpha: float = 0.2, ratio: float = 0.5, seed: int = 42) -> DataFrame:
    """All clean training rows plus floor(N * ratio) blends of two distinct random rows.

    Synthetic row s draws a uniformly from the N rows and b uniformly from
    the other N - 1 (by offset from a); lam ~ Beta(alpha, alpha); the label
    is a's when lam > 0.5, else b's.
    """
    rows = training_rows(spark, root).select("row_id", "label", "features")
    ranked = bucketed_rank(rows, [], uniform(seed, "mixup-order", F.col("row_id")), "row_id")
    ranked = ranked.select("pos", "row_id", "label", "features")
    n = ranked.count()
    originals = rows.select(F.lit(None).cast("long").alias("a_id"), F.lit(None).cast("long").alias("b_id"),
                            F.lit(None).cast("double").alias("lam"), "label", "features")
    m = int(n * ratio)
    if n < 2 or m == 0:
        return originals
    s = F.col("id")
    picks = spark.range(m).select(
        s.alias("s"),
        F.floor(uniform(seed, "mixup-a", s) * F.lit(n)).cast("long").alias("a_pos"),
        F.floor(uniform(seed, "mixup-b", s) * F.lit(n - 1)).cast("long").alias("b_off"),
        beta(seed, "mixup-lam", alpha, alpha, s).alias("lam"),
    ).withColumn("b_pos", F.pmod(F.col("a_pos") + F.lit(1) + F.col("b_off"), F.lit(n)))
    a = ranked.select(F.col("pos").alias("a_pos"), F.col("row_id").alias("a_id"), F.col("label").alias("a_label"),
                      F.col("features").alias("xa"))
    b = ranked.select(F.col("pos").alias("b_pos"), F.col("row_id").alias("b_id"), F.col("label").alias("b_label"),
                      F.col("features").alias("xb"))
    lam = F.col("lam")
    synth = picks.join(a, "a_pos").join(b, "b_pos").select(
        "a_id", "b_id", "lam",
        F.when(lam > F.lit(0.5), F.col("a_label")).otherwise(F.col("b_label")).alias("label"),
        _blend("xa", "xb", lam, FEATURE_DIM).alias("features"))
    return originals.unionByName(synth)


def neighbor_mixup(spark: SparkSession, root: str, k: int = 4, alpha: float = 0.4, seed: int = 42) -> DataFrame:
    """Each clean training row blended with one of its k nearest other rows; soft targets."""
    rows = training_rows(spark, root).select("row_id", "label", "features")
    labels = L.label_list(rows)
    nb = N.knn_join(rows, rows, k, FEATURE_DIM, exclude_self=True)
    have = nb.groupBy("query_id").agg(F.max("rank").alias("have"))
    pick = have.select(
        F.col("query_id").alias("row_id"),
        (F.floor(uniform(seed, "neighbor-mixup-pick", F.col("query_id")) * F.col("have")) + 1).cast("int").alias("rank"))
    chosen = pick.join(nb.select(F.col("query_id").alias("row_id"), "rank", F.col("neighbor_id").alias("partner_id")),
                       ["row_id", "rank"])
    b0 = beta(seed, "neighbor-mixup-lam", alpha, alpha, F.col("row_id"))
    coded = L.encode_labels(rows, labels)
    a = coded.select("row_id", F.col("label_idx").alias("ia"), F.col("features").alias("xa"))
    b = coded.select(F.col("row_id").alias("partner_id"), F.col("label_idx").alias("ib"), F.col("features").alias("xb"))
    joined = chosen.join(a, "row_id").join(b, "partner_id").withColumn("b0", b0).withColumn(
        "lam", F.greatest(F.col("b0"), F.lit(1.0) - F.col("b0")))
    lam = F.col("lam")
    target = F.array(*[
        F.when(F.col("ia") == F.lit(i), lam).otherwise(F.lit(0.0))
        + F.when(F.col("ib") == F.lit(i), F.lit(1.0) - lam).otherwise(F.lit(0.0))
        for i in range(len(labels))])
    return joined.select("row_id", "partner_id", "lam", _blend("xa", "xb", lam, FEATURE_DIM).alias("features"),
                         target.alias("target"))


def _fitted_logistic(spark: SparkSession, root: str):
    train = training_rows(spark, root).select("row_id", "label", "features")
    labels = L.label_list(train)
    z = ZScore.fit(train, FEATURE_DIM)
    fitted = Learner("logistic").fit(L.encode_labels(z.transform(train), labels), len(labels))
    return fitted, z, labels


def tta_gaussian(spark: SparkSession, root: str, copies: int = 5, sd: float = 0.02, seed: int = 42) -> DataFrame:
    """Mean logistic probability over each test row and ``copies`` noisy copies of it.

    The noise has deviation ``sd`` in each feature's own unit; it is added
    before the features are standardised for the model.
    """
    fitted, z, labels = _fitted_logistic(spark, root)
    test = test_rows(spark, root).select("row_id", "features")
    copy = F.explode(F.sequence(F.lit(0), F.lit(copies))).alias("copy")
    expanded = test.select("row_id", "features", copy).withColumn(
        "features", F.when(F.col("copy") == 0, F.col("features")).otherwise(
            add_noise("features", sd, seed, "tta", F.col("row_id"), F.col("copy"))))
    # scored rows are keyed by (row_id, copy); the mean is over each row's copies
    scored = fitted.score(z.transform(expanded.select(F.struct("row_id", "copy").alias("row_id"), "features")))
    width = len(labels)
    g = scored.groupBy(F.col("row_id.row_id").alias("row_id")).agg(
        *[F.avg(F.col("probability")[i]).alias(f"p{i}") for i in range(width)])
    prob = F.array(*[F.col(f"p{i}") for i in range(width)])
    return g.select("row_id", prob.alias("probability")).withColumn(
        "label", L.decode_labels(argmax("probability"), labels).cast("int"))


def permutation_importance(spark: SparkSession, root: str, repeats: int = 10, seed: int = 42,
                           out: str | None = None) -> DataFrame:
    """Mean and spread of the holdout accuracy drop when each feature is shuffled; writes a drop list.

    A ridge logistic model is fitted on the stratified 80% share of clean
    training rows and scored on the other 20%.  For feature f and repeat r,
    holdout row at position p takes feature f from the row at position
    perm_{f,r}(p), a keyed random permutation; all 32 x repeats shuffled
    copies are scored in one pass.  The drop list (``out``, default a fresh
    output folder) marks features with mean drop <= 0 with a cross, the rest
    with a tick, one line per feature.
    """
    train = training_rows(spark, root).select("row_id", "label", "features")
    labels = L.label_list(train)
    parts = split_rows(train, 0.2, seed)
    rows = train.join(parts, "row_id")
    fit_rows = rows.where(F.col("part") == "fit")
    z = ZScore.fit(fit_rows, FEATURE_DIM)
    fitted = Learner("logistic").fit(L.encode_labels(z.transform(fit_rows), labels), len(labels))
    hold = L.encode_labels(rows.where(F.col("part") == "holdout"), labels).select("row_id", "label_idx", "features")
    hold = bucketed_rank(hold, [], uniform(seed, "perm-pos", F.col("row_id")), "row_id").select(
        "pos", "row_id", "label_idx", "features")
    base = fitted.score(z.transform(hold)).join(hold.select("row_id", "label_idx"), "row_id")
    base_acc = base.agg(F.avg((argmax("probability") == F.col("label_idx")).cast("double"))).first()[0]

    swapped = shuffled_copies(hold, FEATURE_DIM, repeats, seed)
    key = F.struct("row_id", "fr", "label_idx").alias("row_id")
    scored = fitted.score(z.transform(swapped.select(key, "features")))
    fr_col = F.col("row_id.fr")
    acc = scored.select(
        (fr_col / F.lit(repeats)).cast("int").alias("feature"), F.pmod(fr_col, F.lit(repeats)).alias("rep"),
        "probability", F.col("row_id.label_idx").alias("label_idx")).groupBy("feature", "rep").agg(
        F.avg((argmax("probability") == F.col("label_idx")).cast("double")).alias("acc"))
    drop = acc.withColumn("drop", F.lit(float(base_acc)) - F.col("acc")).groupBy("feature").agg(
        F.avg("drop").alias("mean_drop"), F.stddev_pop("drop").alias("std_drop"))
    result = drop.select(F.col("feature").cast("int").alias("feature_index"), "mean_drop", "std_drop",
                         (F.col("mean_drop") <= F.lit(0.0)).alias("dropped")).orderBy("feature_index")
    result = spark.createDataFrame(result.collect(), result.schema)
    write_drop_list(result, out or output_dir(spark, "permutation_importance"))
    return result


def shuffled_values(hold: DataFrame, dim: int, repeats: int, seed: int) -> DataFrame:
    """fr, pos, donor: for each feature and repeat (fr = feature * repeats + repeat) its values in a keyed random order."""
    fr = F.explode(F.sequence(F.lit(0), F.lit(dim * repeats - 1))).alias("fr")
    values = hold.select("row_id", "features", fr).select(
        "fr", "row_id", F.col("features")[(F.col("fr") / F.lit(repeats)).cast("int")].alias("donor"))
    order = bucketed_rank(values, ["fr"], uniform(seed, "perm", F.col("fr"), F.col("row_id")), "row_id", out="dpos")
    return order.select("fr", F.col("dpos").alias("pos"), "donor")


def shuffled_copies(hold: DataFrame, dim: int, repeats: int, seed: int) -> DataFrame:
    """The rows (pos, row_id, label_idx, features) once for each fr, with that feature's values shuffled among them.

    Only single values are shuffled for each copy; a row's vector travels once.
    """
    feature = (F.col("fr") / F.lit(repeats)).cast("int")
    return hold.join(shuffled_values(hold, dim, repeats, seed), "pos").withColumn(
        "features", F.transform("features", lambda x, i: F.when(i == feature, F.col("donor")).otherwise(x)))


def write_drop_list(importance: DataFrame, path: str) -> None:
    """One text line per feature: a cross for dropped features, a tick for kept ones, then the score."""
    mark = F.when(F.col("dropped"), F.lit("❌")).otherwise(F.lit("✅"))
    line = F.concat(mark, F.lit(" Feature_"), F.col("feature_index").cast("string"), F.lit(": "),
                    F.format_string("%.6f", F.col("mean_drop")))
    importance.orderBy("feature_index").select(line.alias("value")).coalesce(1).write.mode("overwrite").text(path)


def importance_filter(spark: SparkSession, root: str, trees: int = 100, quantile: float = 0.2, min_keep: int = 5,
                      seed: int = 42) -> DataFrame:
    """Features whose scout-forest importance is strictly above the 20th percentile of importances."""
    train = training_rows(spark, root).select("row_id", "label", "features")
    labels = L.label_list(train)
    data = L.encode_labels(train, labels).select(array_to_vector("features").alias("_v"),
                                                 F.col("label_idx").cast("double").alias("_y"))
    model = RandomForestClassifier(featuresCol="_v", labelCol="_y", numTrees=trees, maxDepth=10,
                                   featureSubsetStrategy="sqrt", seed=seed).fit(data)
    imp = model.featureImportances.toArray()
    imp = np.concatenate([imp, np.zeros(max(0, FEATURE_DIM - len(imp)))])[:FEATURE_DIM]
    threshold = float(np.percentile(imp, quantile * 100, method="linear"))
    kept = imp > threshold
    if kept.sum() < min_keep:
        top = sorted(range(FEATURE_DIM), key=lambda i: (-imp[i], i))[:min_keep]
        kept = np.isin(np.arange(FEATURE_DIM), top)
    return spark.createDataFrame([(i, float(imp[i]), threshold, bool(kept[i])) for i in range(FEATURE_DIM)],
                                 "feature_index int, importance double, threshold double, kept boolean")
