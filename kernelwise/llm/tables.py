"""Tables on the way: written ones, small sides of joins, and rows that share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelwise.session import output_dir, ship_package

#: A join's side of up to this many bytes is broadcast; a larger one is joined by a shuffle.
BROADCAST_BYTES = 64 << 20

#: Texts go to Python workers in batches of so many bytes, unless the session sets another size than Spark's own.
BATCH_BYTES, SPARK_BATCH_BYTES = "4m", "67108864b"


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this library and hold little text at a time."""
    ship_package(spark)
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(size) == SPARK_BATCH_BYTES:
        spark.conf.set(size, BATCH_BYTES)


def written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in a new folder beside the checkpoints, which executors share.

    Lost executors then cost no earlier work.
    """
    path = output_dir(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def broadcast_if_small(df: DataFrame, row_bytes: int = 32) -> DataFrame:
    """``df``, marked for a broadcast if its counted rows are small enough."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def one_row_a_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` with distinct keys: of rows that share one, the smallest stays (by its columns from left to right).

    Only those rows are shuffled.
    """
    repeated = written(df.groupBy(F.col(key).alias("repeated_key")).count().where("count > 1").select("repeated_key"))
    if repeated.isEmpty():
        return df
    same = F.col(key).eqNullSafe(F.col("repeated_key"))
    least = df.join(repeated, same, "left_semi").groupBy(F.col(key).alias("repeated_key")).agg(F.min(F.struct("*")).alias("row"))
    return df.join(repeated, same, "left_anti").union(least.select("row.*"))
