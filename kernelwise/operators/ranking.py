"""Exact ranks inside groups that may be very large.

A window ``row_number() over (partition by label order by u)`` sends a whole
group to one task, and one class can hold a third of all rows.  Here the
order key is a keyed uniform draw in (0, 1), so cutting its range into
equal buckets keeps the order: a row's rank is the number of rows of its
group in lower buckets plus its rank inside its own bucket.  Bucket counts
are a small (group x bucket) table; each window only sees one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def default_buckets(df: DataFrame) -> int:
    """Four buckets per shuffle partition: many small windows at any scale."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(8, 4 * parts)


def bucketed_rank(df: DataFrame, groups: list[str], u: Column | str, tiebreak: str,
                  buckets: int | None = None, out: str = "pos") -> DataFrame:
    """df plus ``out``: 0-based rank of each row inside its group by (u, tiebreak).

    ``u`` must lie in [0, 1); ``groups`` may be empty (one group of all rows).
    Also adds ``group_n``, the size of the row's group.
    """
    b = buckets or default_buckets(df)
    ucol = F.col(u) if isinstance(u, str) else u
    keyed = df.withColumn("_u", ucol).withColumn(
        "_b", F.least(F.floor(F.col("_u") * F.lit(b)), F.lit(b - 1)).cast("int"))
    counts = keyed.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_n"))
    gw = Window.partitionBy(*groups).orderBy("_b") if groups else Window.orderBy("_b")
    whole = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    offsets = counts.select(
        *groups, "_b",
        (F.sum("_n").over(gw.rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
        F.sum("_n").over(whole).alias("group_n"),
    ).fillna(0, subset=["_off"])
    local = Window.partitionBy(*groups, "_b").orderBy("_u", tiebreak)
    ranked = keyed.withColumn("_r", F.row_number().over(local) - 1)
    return ranked.join(offsets, [*groups, "_b"]).withColumn(
        out, (F.col("_off") + F.col("_r")).cast("long")
    ).drop("_u", "_b", "_r", "_off")
