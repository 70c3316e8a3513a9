"""Label dictionaries, class counts, smoothed targets and class weights.

Labels are coded 0..C-1 in ascending numeric order (10 after 5).  The
dictionary is computed from a grouped count, so the only single-task step
runs over C rows, never over data rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def class_counts(rows: DataFrame, label: str = "label") -> DataFrame:
    """label, label_idx, n, share: one row per distinct label."""
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(label)
    total = Window.partitionBy()
    return counts.select(
        F.col(label).alias("label"),
        (F.row_number().over(w) - 1).cast("int").alias("label_idx"),
        F.col("n"),
        (F.col("n") / F.sum("n").over(total)).alias("share"),
    )


def label_dictionary(rows: DataFrame, label: str = "label") -> DataFrame:
    """label, label_idx for the distinct labels (a C-row table)."""
    return class_counts(rows, label).select("label", "label_idx")


def label_list(rows: DataFrame, label: str = "label") -> list:
    """The sorted distinct labels, on the driver (C values)."""
    return [r[0] for r in rows.select(label).distinct().orderBy(label).collect()]


def encode_labels(rows: DataFrame, labels: list, label: str = "label", out: str = "label_idx") -> DataFrame:
    """Adds the 0-based code of each row's label from a known label list."""
    expr = F.lit(None).cast("int")
    for i, v in reversed(list(enumerate(labels))):
        expr = F.when(F.col(label) == F.lit(v), F.lit(i)).otherwise(expr)
    return rows.withColumn(out, expr)


def decode_labels(code, labels: list):
    """Column mapping a 0-based code back to its label value."""
    return F.element_at(F.array(*[F.lit(v) for v in labels]), code + F.lit(1))


def smoothed_targets(rows: DataFrame, labels: list, smoothing: float = 0.1, code: str = "label_idx") -> DataFrame:
    """target = onehot * (1 - s) + s / C; the plain one-hot vector for s <= 0."""
    c = len(labels)
    s = max(float(smoothing), 0.0)
    tgt = F.transform(
        F.sequence(F.lit(0), F.lit(c - 1)),
        lambda i: F.when(i == F.col(code), F.lit(1.0)).otherwise(F.lit(0.0)) * F.lit(1.0 - s) + F.lit(s / c),
    )
    return rows.withColumn("target", tgt)


def class_balanced_weights(counts: DataFrame, beta: float = 0.999) -> DataFrame:
    """Effective-number weights (1-beta)/(1-beta^n+1e-12), normalised to mean 1.

    ``counts`` is a label, n table (C rows).
    """
    raw = (F.lit(1.0 - beta)) / (F.lit(1.0) - F.pow(F.lit(beta), F.col("n")) + F.lit(1e-12))
    total = Window.partitionBy()
    return counts.select("label", "n", raw.alias("raw")).select(
        "label", "n", (F.col("raw") / F.avg("raw").over(total)).alias("weight")
    )
