"""Jobs describing the clean training classes: counts, per-feature profiles,
covariance fits, class weights, coded targets and the variance filter."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kernelwise.operators import labels as L
from kernelwise.operators.moments import feature_profile, group_covariances, log_determinant
from kernelwise.plans.oracle_sql import TRAINING_ROWS_CTE
from kernelwise.sources.tables import FEATURE_DIM, training_rows


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per class label over the clean training rows, with 0-based codes and shares."""
    return L.class_counts(training_rows(spark, root))


CLASS_COUNTS_SQL = "WITH " + TRAINING_ROWS_CTE + """
SELECT label::INT AS label,
       (row_number() OVER (ORDER BY label) - 1)::INT AS label_idx,
       count(*)::BIGINT AS n,
       count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM train GROUP BY label"""


def class_feature_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, population variance and range per class and feature, plus all classes together."""
    return feature_profile(training_rows(spark, root), FEATURE_DIM)


CLASS_FEATURE_PROFILE_SQL = "WITH " + TRAINING_ROWS_CTE + """,
long AS (
  SELECT label, (u.i - 1)::INT AS feature, features[u.i] AS value
  FROM train, (SELECT unnest(range(1, 33)) AS i) u
)
SELECT label::INT AS label, feature, count(value)::BIGINT AS n, avg(value) AS mean,
       var_pop(value) AS var, min(value) AS min, max(value) AS max
FROM long GROUP BY GROUPING SETS ((label, feature), (feature))"""


_COV_SCHEMA = T.StructType([
    T.StructField("label", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("mean", T.ArrayType(T.DoubleType())),
    T.StructField("cov", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("logdet", T.DoubleType()),
])


def class_covariance(spark: SparkSession, root: str) -> DataFrame:
    """Maximum-likelihood mean, covariance (divided by n) and log-determinant per class."""
    fits = group_covariances(training_rows(spark, root), FEATURE_DIM, group="label")
    rows = [
        (int(g), int(n), [float(v) for v in mean], [[float(v) for v in r] for r in cov], log_determinant(cov))
        for g, (n, mean, cov) in sorted(fits.items())
    ]
    return spark.createDataFrame(rows, _COV_SCHEMA)


def class_balanced_weights(spark: SparkSession, root: str, beta: float = 0.999) -> DataFrame:
    """Effective-number class weights, mean one over the labels present."""
    counts = L.class_counts(training_rows(spark, root)).select("label", "n")
    return L.class_balanced_weights(counts, beta)


CLASS_BALANCED_WEIGHTS_SQL = "WITH " + TRAINING_ROWS_CTE + """,
c AS (SELECT label, count(*)::BIGINT AS n FROM train GROUP BY label),
r AS (SELECT label, n, (1 - 0.999::DOUBLE) / (1 - pow(0.999::DOUBLE, n) + 1e-12) AS raw FROM c)
SELECT label::INT AS label, n, raw / avg(raw) OVER () AS weight FROM r"""


def label_targets(spark: SparkSession, root: str, smoothing: float = 0.1) -> DataFrame:
    """Labels coded 0..C-1 in ascending order with smoothed one-hot targets."""
    rows = training_rows(spark, root).select("row_id", "label")
    codes = L.label_dictionary(rows)
    coded = rows.join(F.broadcast(codes), "label").withColumnRenamed("label_idx", "code")
    c = codes.count()
    s = max(float(smoothing), 0.0)
    target = F.transform(
        F.sequence(F.lit(0), F.lit(c - 1)),
        lambda i: F.when(i == F.col("code"), F.lit(1.0)).otherwise(F.lit(0.0)) * F.lit(1.0 - s) + F.lit(s / c),
    )
    return coded.select("row_id", F.col("label").cast("int").alias("label"), F.col("code").cast("int"), target.alias("target"))


LABEL_TARGETS_SQL = "WITH " + TRAINING_ROWS_CTE + """,
codes AS (SELECT label, (row_number() OVER (ORDER BY label) - 1)::INT AS code,
                 count(*) OVER () AS c FROM (SELECT DISTINCT label FROM train))
SELECT t.row_id, t.label::INT AS label, codes.code,
       list_transform(range(0, codes.c),
         lambda i: (CASE WHEN i = codes.code THEN 1.0 ELSE 0.0 END)::DOUBLE * 0.9 + 0.1 / codes.c) AS target
FROM train t JOIN codes USING (label)"""


def variance_filter(spark: SparkSession, root: str, quantile: float = 0.2) -> DataFrame:
    """Features whose training variance lies strictly above the 20th percentile of variances."""
    rows = training_rows(spark, root)
    var = rows.select(F.posexplode("features").alias("feature_index", "value")).groupBy("feature_index").agg(
        F.var_pop("value").alias("variance")
    )
    w = Window.partitionBy()
    return var.select(
        F.col("feature_index").cast("int").alias("feature_index"),
        "variance",
        F.percentile("variance", F.lit(quantile)).over(w).alias("threshold"),
    ).withColumn("kept", F.col("variance") > F.col("threshold"))


VARIANCE_FILTER_SQL = "WITH " + TRAINING_ROWS_CTE + """,
v AS (
  SELECT (u.i - 1)::INT AS feature_index, var_pop(features[u.i]) AS variance
  FROM train, (SELECT unnest(range(1, 33)) AS i) u GROUP BY u.i
),
t AS (SELECT quantile_cont(variance, 0.2) AS threshold FROM v)
SELECT feature_index, variance, threshold, variance > threshold AS kept FROM v, t"""


def covariance_matrix_rows(cov: np.ndarray) -> list[list[float]]:
    return [[float(v) for v in r] for r in cov]
