"""Operators over tables of class-probability vectors.

A scored table has one ``probability`` array per (row, run), where a run is
identified by key columns such as (view, seed, model).  Positions follow a
known label list.  Everything here is a grouped aggregate or a column
expression; nothing collects rows on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kernelwise.functions import probability as P
from kernelwise.functions.random import uniform
from kernelwise.operators.labels import decode_labels


def with_prediction(df: DataFrame, labels: list, prob: str = "probability") -> DataFrame:
    """Adds label (decoded argmax, earlier position on ties) and confidence."""
    return df.withColumn("label", decode_labels(P.argmax(prob), labels).cast("int")).withColumn(
        "confidence", P.top(prob)
    )


def soft_vote(df: DataFrame, width: int, key: str = "row_id", prob: str = "probability",
              weight: str | None = None) -> DataFrame:
    """key, runs, probability: elementwise (weighted) mean of the vectors per key."""
    if weight:
        w = F.col(weight)
        aggs = [F.sum(F.col(prob).getItem(i) * w).alias(f"p{i}") for i in range(width)] + [
            F.sum(w).alias("_w"), F.count(F.lit(1)).cast("int").alias("runs")]
        out = df.groupBy(key).agg(*aggs)
        vec = F.array(*[F.col(f"p{i}") / F.col("_w") for i in range(width)])
    else:
        aggs = [F.avg(F.col(prob).getItem(i)).alias(f"p{i}") for i in range(width)] + [
            F.count(F.lit(1)).cast("int").alias("runs")]
        out = df.groupBy(key).agg(*aggs)
        vec = F.array(*[F.col(f"p{i}") for i in range(width)])
    return out.select(key, "runs", vec.alias(prob))


def vote_counts(df: DataFrame, labels: list, keys: list[str], prob: str = "probability") -> DataFrame:
    """keys..., counts: how many runs voted each label (vote = argmax of the run's vector)."""
    idx = P.argmax(prob)
    aggs = [F.count(F.when(idx == i, 1)).alias(f"v{i}") for i in range(len(labels))]
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, F.array(*[F.col(f"v{i}") for i in range(len(labels))]).alias("counts"))


def majority_vote(df: DataFrame, labels: list, key: str = "row_id", prob: str = "probability") -> DataFrame:
    """key, label, agreement, votes; the smallest label wins equal counts.

    ``labels`` must be in ascending order so the earliest maximal position is
    the smallest label.
    """
    counts = vote_counts(df, labels, [key], prob)
    votes = P.row_sum(F.col("counts").cast("array<double>"))
    return counts.select(
        key,
        decode_labels(P.argmax("counts"), labels).cast("int").alias("label"),
        (F.array_max("counts") / votes).alias("agreement"),
        votes.cast("int").alias("votes"),
    )


def view_agreement(df: DataFrame, labels: list, key: str = "row_id", view: str = "view",
                   prob: str = "probability") -> DataFrame:
    """key, label, views, view_agreement: share of views whose own majority is the overall one."""
    per_view = vote_counts(df, labels, [key, view], prob).withColumn("vlabel", P.argmax("counts"))
    width = len(labels)
    agg = per_view.groupBy(key).agg(
        *[F.sum(F.col("counts").getItem(i)).alias(f"t{i}") for i in range(width)],
        F.collect_list("vlabel").alias("vlabels"),
    )
    overall = P.argmax(F.array(*[F.col(f"t{i}") for i in range(width)]))
    return agg.select(
        key,
        overall.alias("_o"),
        F.size("vlabels").cast("int").alias("views"),
        "vlabels",
    ).select(
        key,
        decode_labels(F.col("_o"), labels).cast("int").alias("label"),
        "views",
        (F.size(F.filter("vlabels", lambda v: v == F.col("_o"))) / F.col("views")).alias("view_agreement"),
    )


def classification_metrics(df: DataFrame, labels: list, keys: list[str], truth: str = "truth",
                           pred: str = "pred") -> DataFrame:
    """keys..., rows, accuracy, f1_macro, f1_weighted from one grouped pass.

    F-scores are averaged over the labels present in truth or prediction;
    an undefined F-score counts as 0.
    """
    aggs = [F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col(truth) == F.col(pred), 1)).alias("hits")]
    for i, lab in enumerate(labels):
        aggs += [
            F.count(F.when(F.col(truth) == F.lit(lab), 1)).alias(f"t{i}"),
            F.count(F.when(F.col(pred) == F.lit(lab), 1)).alias(f"p{i}"),
            F.count(F.when((F.col(truth) == F.lit(lab)) & (F.col(pred) == F.lit(lab)), 1)).alias(f"b{i}"),
        ]
    g = df.groupBy(*keys).agg(*aggs)
    f1s, present, wsum = [], [], []
    for i in range(len(labels)):
        t, p, b = F.col(f"t{i}"), F.col(f"p{i}"), F.col(f"b{i}")
        f1 = F.when(t + p > 0, F.lit(2.0) * b / (t + p)).otherwise(F.lit(0.0))
        f1s.append(f1)
        present.append(F.when(t + p > 0, F.lit(1)).otherwise(F.lit(0)))
        wsum.append(f1 * t)
    n_present = sum(present[1:], present[0])
    return g.select(
        *keys,
        F.col("rows").cast("long").alias("rows"),
        (F.col("hits") / F.col("rows")).alias("accuracy"),
        (sum(f1s[1:], f1s[0]) / n_present).alias("f1_macro"),
        (sum(wsum[1:], wsum[0]) / F.col("rows")).alias("f1_weighted"),
    )


def true_class_probability(prob: str, code: str, lo: float = 1e-15, hi: float = 1 - 1e-15):
    """Entry of the true class after clipping to [lo, hi] and renormalising."""
    clipped = P.clip(prob, lo, hi)
    return F.element_at(clipped, F.col(code) + 1) / P.row_sum(clipped)


def log_loss(df: DataFrame, keys: list[str], prob: str = "probability", code: str = "code") -> DataFrame:
    return df.groupBy(*keys).agg(F.avg(-F.log(true_class_probability(prob, code))).alias("log_loss"))


def roc_auc(df: DataFrame, keys: list[str], score: str = "score", positive: str = "positive",
            buckets: int = 1024) -> DataFrame:
    """keys..., positives, auc: Mann-Whitney area, equal scores counting one half.

    Rows are first collapsed to distinct scores; the running count of
    negatives below each score is the sum of whole buckets below it (a small
    table of keys x buckets) plus the distinct scores below it inside its
    own bucket, so no window spans a whole group of data rows.
    Scores must lie in [0, 1] for the bucketing; other values still give the
    right answer but land in the end buckets.
    """
    by_score = df.groupBy(*keys, score).agg(
        F.count(F.when(F.col(positive), 1)).alias("pos"),
        F.count(F.when(~F.col(positive), 1)).alias("neg"),
    )
    return auc_of_counts(by_score, keys, score, buckets)


def auc_of_counts(by_score: DataFrame, keys: list[str], score: str = "score", buckets: int = 1024) -> DataFrame:
    """``roc_auc`` of distinct scores with their numbers of positives (pos) and negatives (neg)."""
    by_score = by_score.withColumn(
        "bucket", F.least(F.greatest(F.floor(F.col(score) * buckets), F.lit(0)), F.lit(buckets - 1)))
    per_bucket = by_score.groupBy(*keys, "bucket").agg(F.sum("neg").alias("bneg"))
    wb = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("neg_before", F.coalesce(F.sum("bneg").over(wb), F.lit(0))).drop("bneg")
    ws = Window.partitionBy(*keys, "bucket").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    within = by_score.withColumn("neg_within", F.coalesce(F.sum("neg").over(ws), F.lit(0)))
    joined = within.join(offsets, [*keys, "bucket"])
    # In doubles: products of two counts outgrow whole numbers in large groups.
    contrib = F.col("pos").cast("double") * (F.col("neg_before") + F.col("neg_within") + F.col("neg") / F.lit(2.0))
    return joined.groupBy(*keys).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum(contrib).alias("u")
    ).select(
        *keys, F.col("positives").cast("long").alias("positives"),
        F.try_divide("u", F.col("positives").cast("double") * F.col("negatives")).alias("auc"),
        F.col("negatives"),
    )


def keyed_subset(df: DataFrame, n: int, seed: int, key: str = "row_id", purpose: str = "subset") -> DataFrame:
    """Exactly min(n, count) rows, uniformly chosen by a keyed random order."""
    return df.withColumn("_u", uniform(seed, purpose, F.col(key))).orderBy("_u", key).limit(n).drop("_u")


def align_runs(df: DataFrame, runs: list[tuple], run_cols: list[str], key: str = "row_id",
               prob: str = "probability", complete: bool = True) -> DataFrame:
    """key, probs: the runs' vectors side by side in the given run order.

    ``complete`` keeps only keys scored by every run.
    """
    expr = F.lit(None).cast("int")
    for i, r in reversed(list(enumerate(runs))):
        cond = None
        for c, v in zip(run_cols, r):
            e = F.col(c) == F.lit(v)
            cond = e if cond is None else cond & e
        expr = F.when(cond, F.lit(i)).otherwise(expr)
    tagged = df.withColumn("_run", expr).where(F.col("_run").isNotNull())
    g = tagged.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("_run", prob))).alias("_v"))
    if complete:
        g = g.where(F.size("_v") == F.lit(len(runs)))
    return g.select(key, F.transform("_v", lambda s: s[prob]).alias("probs"))
