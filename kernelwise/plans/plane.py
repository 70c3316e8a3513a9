"""Nearest-neighbour vote on the standardised 2-D plane: choosing k by test
accuracy and the predicted class over a grid (decision regions).

One k-NN join at the largest k serves every k: running class counts over
each query's neighbours in rank order give the vote at every k = 1..K in
one window pass, so no join is repeated per k.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kernelwise.operators import labels as L
from kernelwise.operators import neighbors as N
from kernelwise.operators.scaling import ZScore
from kernelwise.sources.tables import read_table

K_MAX = 30


def plane_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, ZScore]:
    """Train and test points with both coordinates, standardised by the train points."""
    pts = read_table(spark, root, "plane_points").where(F.col("x1").isNotNull() & F.col("x2").isNotNull())
    pts = pts.select("point_id", "split", "label", F.array(F.col("x1").cast("double"), F.col("x2").cast("double")).alias("x"))
    train = pts.where(F.col("split") == "train")
    z = ZScore.fit(train, 2, "x")
    pts = pts.withColumn("z", z.column("x"))
    return pts.where(F.col("split") == "train"), pts.where(F.col("split") == "test"), z


def running_votes(nb: DataFrame, train: DataFrame, labels: list) -> DataFrame:
    """query_id, k, predicted label of the vote of its k nearest, for every k it has."""
    coded = L.encode_labels(train.select(F.col("point_id").alias("neighbor_id"), "label"), labels)
    w = Window.partitionBy("query_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = nb.join(coded.select("neighbor_id", "label_idx"), "neighbor_id")
    counts = joined.select("query_id", "rank", *[
        F.sum(F.when(F.col("label_idx") == i, 1).otherwise(0)).over(w).alias(f"c{i}") for i in range(len(labels))])
    votes = F.array(*[F.col(f"c{i}") for i in range(len(labels))])
    best = (F.array_position(votes, F.array_max(votes)) - 1).cast("int")
    return counts.select("query_id", F.col("rank").alias("k"), L.decode_labels(best, labels).alias("predicted"))


def knn_k_selection(spark: SparkSession, root: str, k_max: int = K_MAX) -> DataFrame:
    """Test accuracy of the k-NN vote for k = 1..k_max; best marks the smallest k with top accuracy."""
    train, test, _ = plane_rows(spark, root)
    labels = L.label_list(train)
    nb = N.knn_join(test, train, k_max, 2, query_id="point_id", index_id="point_id", features="z")
    votes = running_votes(nb, train, labels)
    truth = test.select(F.col("point_id").alias("query_id"), F.col("label").alias("truth"))
    acc = votes.join(truth, "query_id").groupBy("k").agg(
        F.avg((F.col("predicted") == F.col("truth")).cast("double")).alias("accuracy"))
    w = Window.orderBy(F.col("accuracy").desc(), F.col("k"))
    return acc.withColumn("best", F.row_number().over(w) == 1).select(
        F.col("k").cast("int").alias("k"), "accuracy", "best")


def best_k(spark: SparkSession, root: str) -> int:
    row = knn_k_selection(spark, root).where("best").select("k").collect()
    return int(row[0]["k"]) if row else 1


def knn_decision_regions(spark: SparkSession, root: str, step: float = 0.05, margin: float = 0.5) -> DataFrame:
    """Predicted class of the k-NN vote (k from knn_k_selection) at every grid point of the standardised plane."""
    train, test, _ = plane_rows(spark, root)
    labels = L.label_list(train)
    k = best_k(spark, root)
    both = train.unionByName(test)
    r = both.agg(F.min(F.col("z")[0]).alias("a1"), F.max(F.col("z")[0]).alias("b1"),
                 F.min(F.col("z")[1]).alias("a2"), F.max(F.col("z")[1]).alias("b2")).collect()[0]
    if r["a1"] is None:
        return spark.createDataFrame([], "ix int, iy int, z1 double, z2 double, label double")

    def axis_len(lo, hi):
        n = int(math.ceil((hi + margin - (lo - margin)) / step)) + 2
        while n > 0 and lo - margin + step * (n - 1) >= hi + margin:
            n -= 1
        return n

    nx, ny = axis_len(r["a1"], r["b1"]), axis_len(r["a2"], r["b2"])
    lo1, lo2 = r["a1"] - margin, r["a2"] - margin
    grid = spark.range(nx * ny).select(
        F.col("id").alias("gid"),
        (F.col("id") / F.lit(ny)).cast("int").alias("ix"),
        F.pmod(F.col("id"), F.lit(ny)).cast("int").alias("iy"),
    ).select("gid", "ix", "iy",
             (F.lit(lo1) + F.lit(step) * F.col("ix")).alias("z1"),
             (F.lit(lo2) + F.lit(step) * F.col("iy")).alias("z2"))
    grid = grid.withColumn("z", F.array("z1", "z2"))
    nb = N.knn_join(grid, train, k, 2, query_id="gid", index_id="point_id", features="z")
    votes = running_votes(nb, train, labels).where(F.col("k") == k)
    return grid.join(votes.withColumnRenamed("query_id", "gid"), "gid").select(
        "ix", "iy", "z1", "z2", F.col("predicted").cast("double").alias("label"))


_STD_CTE = """
pts AS (SELECT * FROM plane_points WHERE x1 IS NOT NULL AND x2 IS NOT NULL),
st AS (SELECT avg(x1) AS m1, stddev_pop(x1) AS s1, avg(x2) AS m2, stddev_pop(x2) AS s2 FROM pts WHERE split = 'train'),
z AS (
  SELECT point_id, split, label,
         (x1 - m1) / CASE WHEN s1 > 0 THEN s1 ELSE 1.0 END AS z1,
         (x2 - m2) / CASE WHEN s2 > 0 THEN s2 ELSE 1.0 END AS z2
  FROM pts, st
)"""

KNN_K_SELECTION_SQL = "WITH " + _STD_CTE + """,
pairs AS (
  SELECT q.point_id AS qid, q.label AS truth, t.label, t.point_id AS nid,
         sqrt((q.z1 - t.z1) * (q.z1 - t.z1) + (q.z2 - t.z2) * (q.z2 - t.z2)) AS d
  FROM z q, z t WHERE q.split = 'test' AND t.split = 'train'
),
nb AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY d, nid) AS rank FROM pairs) WHERE rank <= 30
),
ks AS (SELECT unnest(range(1, 31)) AS k),
votes AS (
  SELECT ks.k, nb.qid, any_value(nb.truth) AS truth, nb.label, count(*) AS c
  FROM ks JOIN nb ON nb.rank <= ks.k GROUP BY ks.k, nb.qid, nb.label
),
pred AS (
  SELECT k, qid, truth, label FROM (
    SELECT *, row_number() OVER (PARTITION BY k, qid ORDER BY c DESC, label) AS r FROM votes
  ) WHERE r = 1
),
acc AS (SELECT k, avg(CASE WHEN label = truth THEN 1.0 ELSE 0.0 END) AS accuracy FROM pred GROUP BY k)
SELECT k::INT AS k, accuracy, row_number() OVER (ORDER BY accuracy DESC, k) = 1 AS best FROM acc"""
