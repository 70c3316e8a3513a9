"""Streaming jobs over the feature-row tables of one folder.

Each call streams the table into a fresh output folder (see
``kernelwise.session.output_dir``) and returns the final table after the
whole stream.  To resume a stopped stream, call the functions of
``kernelwise.streaming.ingest`` with the same output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kernelwise.operators import labels as L
from kernelwise.plans.oracle_sql import TRAINING_ROWS_CTE
from kernelwise.session import output_dir
from kernelwise.sources.tables import training_rows
from kernelwise.streaming import ingest as S


def _table(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def training_rows_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean training table built by streaming feature_rows in arrival order."""
    return S.ingest_training_rows(spark, _table(root, "feature_rows"), output_dir(spark, "training_rows_ingest"))


TRAINING_ROWS_INGEST_SQL = "WITH " + TRAINING_ROWS_CTE + """
SELECT row_id, site, captured_at, ingested_at, label, features FROM train"""


def late_arrival_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, late rows and labelled rows per site and capture day of the feature-row stream."""
    return S.stream_arrival_counts(spark, _table(root, "feature_rows"), output_dir(spark, "late_arrival_counts"))


LATE_ARRIVAL_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT ON (row_id) * FROM feature_rows)
SELECT site, CAST(captured_at AS DATE) AS day, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(captured_at) > 432000000000)::BIGINT AS late,
       count(label)::BIGINT AS labelled
FROM d GROUP BY site, CAST(captured_at AS DATE)"""


def stream_knn_scoring(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Unlabelled rows scored as they stream in, by the k-NN vote over the clean training rows."""
    train = training_rows(spark, root)
    labels = L.label_list(train)
    return S.stream_knn_scores(spark, _table(root, "score_rows"), train, output_dir(spark, "stream_knn_scoring"),
                               labels, k=k)
