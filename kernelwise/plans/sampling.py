"""Row assignment jobs: stratified cross-validation folds, the stratified
fit/holdout split and exact-size random samples of the clean training rows.

Every assignment is a pure function of (seed, row_id, label): a keyed
uniform draw orders each class, and positions in that order decide folds,
parts and samples.  Feature values never enter, so every feature view of
the same rows gets the same assignment, and reruns after a lost executor
reproduce it exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kernelwise.functions.random import uniform
from kernelwise.operators.ranking import bucketed_rank
from kernelwise.sources.tables import training_rows


def assign_folds(rows: DataFrame, k: int = 5, seed: int = 42, label: str = "label", row_id: str = "row_id") -> DataFrame:
    """row_id, fold: class-stratified folds.

    Within a class, rows dealt round-robin in keyed random order give fold
    counts that differ by at most one.  Each class starts dealing where the
    previous classes stopped, so whole folds also differ by at most one.
    """
    ranked = bucketed_rank(rows.select(row_id, label), [label], uniform(seed, "fold", F.col(row_id)), row_id)
    sizes = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    start = sizes.select(label, (F.sum("_n").over(Window.orderBy(label)) - F.col("_n")).alias("_start"))
    return ranked.join(F.broadcast(start), label).select(
        F.col(row_id).alias("row_id"), F.pmod(F.col("_start") + F.col("pos"), F.lit(k)).cast("int").alias("fold"))


def split_rows(rows: DataFrame, holdout: float = 0.2, seed: int = 42, label: str = "label",
               row_id: str = "row_id") -> DataFrame:
    """row_id, part: per class the first round(holdout * n) rows in keyed random order are 'holdout'."""
    ranked = bucketed_rank(rows.select(row_id, label), [label], uniform(seed, "split", F.col(row_id)), row_id)
    cut = F.round(F.col("group_n") * F.lit(float(holdout)))
    return ranked.select(
        F.col(row_id).alias("row_id"),
        F.when(F.col("pos") < cut, F.lit("holdout")).otherwise(F.lit("fit")).alias("part"))


def sample_rows(rows: DataFrame, n: int, replace: bool = False, seed: int = 42, row_id: str = "row_id") -> DataFrame:
    """draw, row_id: n distinct rows (or all), or n independent uniform draws with replacement."""
    spark = rows.sparkSession
    ranked = bucketed_rank(rows.select(row_id), [], uniform(seed, "sample", F.col(row_id)), row_id)
    if not replace:
        return ranked.where(F.col("pos") < F.lit(n)).select(
            (F.col("pos") + 1).alias("draw"), F.col(row_id).alias("row_id"))
    total = rows.count()
    if total == 0:
        return spark.createDataFrame([], "draw long, row_id long")
    draws = spark.range(1, n + 1).select(
        F.col("id").alias("draw"),
        F.floor(uniform(seed, "sample-replace", F.col("id")) * F.lit(total)).cast("long").alias("pos"))
    return draws.join(ranked.select("pos", F.col(row_id).alias("row_id")), "pos").select("draw", "row_id")


def stratified_folds(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Fold 0..k-1 of every clean training row, each class spread evenly over the folds."""
    return assign_folds(training_rows(spark, root), k, seed)


def stratified_split(spark: SparkSession, root: str, holdout: float = 0.2, seed: int = 42) -> DataFrame:
    """'fit' or 'holdout' for every clean training row, keeping class shares."""
    return split_rows(training_rows(spark, root), holdout, seed)


def training_sample(spark: SparkSession, root: str, n: int = 1000, replace: bool = False, seed: int = 42) -> DataFrame:
    """Exact-size random sample of clean training rows."""
    return sample_rows(training_rows(spark, root), n, replace, seed)
