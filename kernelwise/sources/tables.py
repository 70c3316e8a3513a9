"""Readers for the raw tables and the cleaned views every job starts from.

Raw feature rows arrive dirty: re-delivered copies of a row, null labels and
vectors that are null, ragged or hold null/NaN elements.  ``training_rows``
and ``test_rows`` are the single definition of a clean row used by all jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelwise.functions.vectors import invalid_vector_reason, is_valid_vector

FEATURE_DIM = 32

# Class order of the saved probability vectors in model_scores.
SCORE_LABELS = [1, 2, 3, 4, 5, 10]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def clean_training(raw: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """Valid labelled rows, one per row_id.

    Copies share a row_id and are identical, so any survivor is the row.  The
    filter runs before the de-duplication shuffle, and the shuffle is keyed
    on row_id, which a copy repeats at most a handful of times, so no task
    gets a hot key.
    """
    return (
        raw.where(F.col("label").isNotNull() & is_valid_vector("features", dim))
        .dropDuplicates(["row_id"])
    )


def clean_test(raw: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    return raw.where(is_valid_vector("features", dim)).dropDuplicates(["row_id"])


def training_rows(spark: SparkSession, root: str, dim: int = FEATURE_DIM) -> DataFrame:
    """row_id, site, captured_at, ingested_at, label, features."""
    return clean_training(read_table(spark, root, "feature_rows"), dim)


def test_rows(spark: SparkSession, root: str, dim: int = FEATURE_DIM) -> DataFrame:
    """row_id, site, captured_at, features of valid unlabelled rows."""
    return clean_test(read_table(spark, root, "score_rows"), dim)


def rejected_rows(raw: DataFrame, dim: int = FEATURE_DIM, labelled: bool = True) -> DataFrame:
    """Rows that fail validation, with the reason."""
    reason = invalid_vector_reason("features", dim)
    if labelled:
        reason = F.when(F.col("label").isNull(), F.lit("null_label")).otherwise(reason)
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())


def model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Saved probability vectors, one per (row_id, view, seed, model)."""
    return read_table(spark, root, "model_scores")


def oof_truth(spark: SparkSession, root: str) -> DataFrame:
    """Label of each labelled training row_id (copies agree), for scoring saved runs."""
    return (
        read_table(spark, root, "feature_rows")
        .where(F.col("label").isNotNull())
        .select("row_id", "label")
        .dropDuplicates(["row_id"])
    )
