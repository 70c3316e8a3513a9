"""Nearest-neighbour jobs between the clean training rows and the unlabelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelwise.operators import labels as L
from kernelwise.operators import neighbors as N
from kernelwise.plans.oracle_sql import TEST_ROWS_CTE, TRAINING_ROWS_CTE
from kernelwise.sources.tables import FEATURE_DIM, test_rows, training_rows

K = 20


def knn_join(spark: SparkSession, root: str, k: int = K) -> DataFrame:
    """The k nearest training rows of every unlabelled row, nearest first (Euclidean)."""
    return N.knn_join(test_rows(spark, root), training_rows(spark, root), k, FEATURE_DIM)


_SQ_DIST = "list_reduce(list_transform(range(1, 33), lambda i: (q.features[i] - t.features[i]) * (q.features[i] - t.features[i])), lambda a, b: a + b)"

KNN_JOIN_SQL = "WITH " + TRAINING_ROWS_CTE + "," + TEST_ROWS_CTE + """,
pairs AS (
  SELECT q.row_id AS query_id, t.row_id AS neighbor_id, sqrt(""" + _SQ_DIST + """) AS distance
  FROM test q, train t
)
SELECT query_id, neighbor_id, rank::INT AS rank, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id) AS rank FROM pairs
) WHERE rank <= 20"""


def knn_join_cosine(spark: SparkSession, root: str, k: int = K) -> DataFrame:
    """The k nearest training rows of every unlabelled row under cosine distance."""
    return N.knn_join(test_rows(spark, root), training_rows(spark, root), k, FEATURE_DIM, metric="cosine")


_DOT = "list_reduce(list_transform(range(1, 33), lambda i: {a}.features[i] * {b}.features[i]), lambda a, b: a + b)"

KNN_JOIN_COSINE_SQL = "WITH " + TRAINING_ROWS_CTE + "," + TEST_ROWS_CTE + """,
pairs AS (
  SELECT q.row_id AS query_id, t.row_id AS neighbor_id,
         """ + _DOT.format(a="q", b="q") + """ AS qq,
         """ + _DOT.format(a="t", b="t") + """ AS tt,
         """ + _DOT.format(a="q", b="t") + """ AS qt
  FROM test q, train t
),
d AS (
  SELECT query_id, neighbor_id,
         CASE WHEN qq = 0 OR tt = 0 THEN 1.0 ELSE 1.0 - qt / (sqrt(qq) * sqrt(tt)) END AS distance
  FROM pairs
)
SELECT query_id, neighbor_id, rank::INT AS rank, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id) AS rank FROM d
) WHERE rank <= 20"""


def training_neighbours(spark: SparkSession, root: str, k: int = K) -> DataFrame:
    rows = training_rows(spark, root)
    return N.knn_join(rows, rows, k, FEATURE_DIM, exclude_self=True)


def knn_graph(spark: SparkSession, root: str, k: int = K) -> DataFrame:
    """Undirected k-NN graph over the training rows; mutual when each lists the other."""
    return N.knn_graph(training_rows(spark, root), k, FEATURE_DIM)


KNN_GRAPH_SQL = "WITH " + TRAINING_ROWS_CTE + """,
pairs AS (
  SELECT q.row_id AS a, t.row_id AS b, sqrt(""" + _SQ_DIST + """) AS distance
  FROM train q, train t WHERE q.row_id <> t.row_id
),
nb AS (
  SELECT a, b FROM (
    SELECT *, row_number() OVER (PARTITION BY a ORDER BY distance, b) AS rank FROM pairs
  ) WHERE rank <= 20
)
SELECT least(a, b) AS src, greatest(a, b) AS dst, count(DISTINCT a < b) = 2 AS mutual
FROM nb GROUP BY 1, 2"""


def vote(neighbours: DataFrame, train: DataFrame, labels: list, k: int) -> DataFrame:
    """row_id, probability, label from an unweighted vote of each query's neighbours.

    probability[c] is the count of class c among the neighbours divided by
    k; the label is the most voted class, lowest class index on ties.
    """
    coded = L.encode_labels(train.select("row_id", "label"), labels)
    joined = neighbours.join(coded.select(F.col("row_id").alias("neighbor_id"), "label_idx"), "neighbor_id")
    counts = joined.groupBy("query_id").agg(
        *[F.count(F.when(F.col("label_idx") == i, 1)).alias(f"c{i}") for i in range(len(labels))]
    )
    prob = F.array(*[F.col(f"c{i}") / F.lit(float(k)) for i in range(len(labels))])
    from kernelwise.functions.probability import argmax

    return counts.select(F.col("query_id").alias("row_id"), prob.alias("probability")).withColumn(
        "label", L.decode_labels(argmax("probability"), labels).cast("int")
    )


def knn_classify(spark: SparkSession, root: str, k: int = K) -> DataFrame:
    """Class shares among the k nearest training rows and the voted label of each unlabelled row."""
    train = training_rows(spark, root)
    labels = L.label_list(train)
    nb = N.knn_join(test_rows(spark, root), train, k, FEATURE_DIM)
    return vote(nb, train, labels, k)


KNN_CLASSIFY_SQL = "WITH " + TRAINING_ROWS_CTE + "," + TEST_ROWS_CTE + """,
pairs AS (
  SELECT q.row_id AS query_id, t.row_id AS neighbor_id, t.label, sqrt(""" + _SQ_DIST + """) AS distance
  FROM test q, train t
),
nb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id) AS rank FROM pairs
  ) WHERE rank <= 20
),
codes AS (SELECT label, row_number() OVER (ORDER BY label) AS pos FROM (SELECT DISTINCT label FROM train)),
counts AS (
  SELECT query_id, list(c ORDER BY pos) AS probability FROM (
    SELECT q.query_id, codes.pos, count(nb.label)::DOUBLE / 20 AS c
    FROM (SELECT DISTINCT query_id FROM nb) q CROSS JOIN codes
    LEFT JOIN nb ON nb.query_id = q.query_id AND nb.label = codes.label
    GROUP BY q.query_id, codes.pos
  ) GROUP BY query_id
)
SELECT query_id AS row_id, probability,
       (SELECT label FROM codes WHERE pos = list_position(probability, list_max(probability)))::INT AS label
FROM counts"""
