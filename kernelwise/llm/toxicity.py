"""Toxicity of whole texts: a linear model on character n-grams.

Each n-gram's presence is scaled by its naive Bayes log-count ratio between
toxic and other texts, counted over every labelled text.  N-grams whose counts
chance could explain are left out; a weak but certain difference counts, so that words
of a language with few toxic texts are learnt too.  A logistic
regression on these features, fitted on a bounded sample of labelled rows, sets the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kernelwise.llm.tables import broadcast_if_small, prepare_workers, written
from kernelwise.llm.tokens import text_chunks

#: Lengths of the character n-grams, and bits of their hashes: the model has 2**BITS weights.
SIZES = (4, 5, 6)
BITS = 20
#: Characters of the labelled texts of each class that the regression is fitted on, about; whole texts are drawn by a hash of the key.
FIT_CHARS = 10_000_000
#: Documents that the prior adds to an n-gram's count.
PRIOR = 10.0
#: Least log-likelihood statistic of an n-gram that is used; chance alone exceeds it once in 10,000 n-grams.
LEAST_EVIDENCE = 15.137
#: N-grams of sampled texts that a step of the regression handles at a time, which bounds its memory.
STEP_FEATURES = 1_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each hashed n-gram, and the intercept."""

    weights: np.ndarray
    bias: float


def present_features(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's position and the distinct hashes of its n-grams."""
    last = np.zeros(1 << BITS, np.int32)
    for first, run in text_chunks(texts, 250_000):
        low = [f" {t.lower()} " for t in run]
        codes = np.frombuffer("".join(low).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.concatenate([codes, np.zeros(max(SIZES), np.uint32)])
        rolled, hashes = np.zeros(len(codes), np.uint32), []
        for n in range(max(SIZES)):
            rolled = rolled * np.uint32(0x01000193) + np.roll(codes, -n)
            if n + 1 in SIZES:
                mixed = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * n)
                hashes.append((mixed >> np.uint32(32 - BITS)).astype(np.int32))
        at = 0
        for i, text in enumerate(low):
            own = np.concatenate([h[at : at + max(0, len(text) - n + 1)] for n, h in zip(SIZES, hashes)])
            order = np.arange(len(own), dtype=np.int32)
            last[own] = order  # the last place of each hash is the one that counts
            yield first + i, own[last[own] == order]
            at += len(text)


def _labelled(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> DataFrame:
    known = (
        labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key"))
        .agg(F.max(F.col(label).cast("int")).alias("toxic"))
    )
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(broadcast_if_small(known), "key")


def evidence(toxic: Column, clean: Column, toxic_texts: int, clean_texts: int) -> Column:
    """Log-likelihood statistic (G squared) against an n-gram being as frequent in toxic as in clean texts."""
    x_log_x = lambda x: x * F.log(F.greatest(x, F.lit(1.0)))
    total = lambda *counts: sum((x_log_x(F.lit(c).cast("double") if isinstance(c, int) else c.cast("double")) for c in counts), F.lit(0.0))
    texts, found = toxic_texts + clean_texts, toxic + clean
    cells = total(toxic, clean, toxic_texts - toxic, clean_texts - clean)
    return 2 * (cells + total(texts) - total(found, texts - found) - total(toxic_texts, clean_texts))


def log_count_ratios(labelled: DataFrame) -> np.ndarray:
    """log P(n-gram in a toxic text) / P(n-gram in another) of every hash; 0 where no difference is certain."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 << BITS), np.int64)
        texts = np.zeros(2, np.int64)
        for batch in batches:
            toxic = batch.column("toxic").to_pylist()
            for i, own in present_features(batch.column("text").to_pylist()):
                seen[toxic[i], own] += 1
                texts[toxic[i]] += 1
        found = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_pydict(
            {
                "feature": np.append(found, -1).astype(np.int32),
                "clean": np.append(seen[0, found], texts[0]),
                "toxic": np.append(seen[1, found], texts[1]),
            }
        )

    counts = written(
        labelled.select("text", "toxic")
        .mapInArrow(count, "feature int, clean long, toxic long")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    ratios = np.zeros(1 << BITS, np.float32)
    texts = counts.where("feature = -1").first()
    if texts is None or not texts.clean or not texts.toxic:
        return ratios
    # The prior adds some documents with the n-gram, dealt out as the classes are.
    prior = PRIOR / (texts.clean + texts.toxic)
    ratio = F.log((F.col("toxic") / texts.toxic + prior) / (F.col("clean") / texts.clean + prior))
    certain = evidence(F.col("toxic"), F.col("clean"), texts.toxic, texts.clean) >= LEAST_EVIDENCE
    found = counts.where("feature >= 0").where(certain).select("feature", ratio.alias("ratio")).toArrow()  # at most 2**BITS rows
    ratios[found["feature"].to_numpy()] = found["ratio"].to_numpy()
    return ratios


def fit_logistic(rows: list[np.ndarray], ratios: np.ndarray, toxic: np.ndarray, passes: int = 200) -> ToxicityModel:
    """Ridge logistic regression by AdaGrad on whole passes over the sample."""
    present = np.zeros(len(ratios), bool)
    for row in rows:
        present[row] = True
    used = np.flatnonzero(present)
    column = np.zeros(len(ratios) + 1, np.int32)
    column[used], column[-1] = np.arange(len(used)), len(used)
    # The last column is the intercept, which every text has.
    every = np.array([len(ratios)], np.int32)
    sizes = np.array([len(r) + 1 for r in rows])
    step = np.cumsum(sizes) // STEP_FEATURES
    cuts = [0, *(np.flatnonzero(np.diff(step)) + 1), len(rows)]
    parts = [
        (slice(a, b), column[np.concatenate([x for r in rows[a:b] for x in (r, every)])], np.cumsum(sizes[a:b]) - sizes[a:b])
        for a, b in zip(cuts, cuts[1:])
    ]
    value = ratios[used].astype(np.float64)
    weights, bias = np.full(len(used), 0.05), 0.0
    speed, bias_speed = np.full(len(used), 1e-8), 1e-8
    for _ in range(passes):
        effect, slope = np.append(value * weights, bias), np.zeros(len(used) + 1)
        for own, columns, starts in parts:
            score = np.add.reduceat(effect[columns], starts)
            miss = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic[own]
            slope += np.bincount(columns, np.repeat(miss, sizes[own]), len(slope))
        slope /= len(rows)
        bias_slope, slope = slope[-1], value * slope[:-1] + 1e-5 * weights
        speed += slope**2
        bias_speed += bias_slope**2
        weights = np.maximum(weights - 0.05 * slope / np.sqrt(speed), 0)  # never against the ratio's sign
        bias -= 0.5 * bias_slope / np.sqrt(bias_speed)
    full = np.zeros(len(ratios), np.float32)
    full[used] = weights * value
    return ToxicityModel(full, float(bias))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic"
) -> ToxicityModel:
    """Learn from the texts that ``labels`` marks 0 or 1; other labels and null keys are ignored.

    Log-count ratios cover every labelled text; the regression takes about FIT_CHARS characters of each class.
    Without texts of both classes the model scores everything by the classes' share alone.
    """
    prepare_workers(docs.sparkSession)
    labelled = _labelled(docs, labels, key, text, label)
    ratios = log_count_ratios(labelled)
    sizes = {r.toxic: r.chars for r in labelled.groupBy("toxic").agg(F.sum(F.length("text")).alias("chars")).collect()}
    share = F.when(F.col("toxic") == 1, FIT_CHARS / max(sizes.get(1) or 0, 1)).otherwise(FIT_CHARS / max(sizes.get(0) or 0, 1))
    sample = labelled.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < share * (1 << 30))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [own[ratios[own] != 0] for _, own in present_features(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([r.astype("<i4").tobytes() for r in rows], pa.binary())],
                names=["toxic", "features"],
            )

    rows = (
        sample.select("toxic", "text")
        .mapInArrow(features, "toxic int, features binary")
        .toArrow()  # bounded by FIT_CHARS
    )
    toxic = rows["toxic"].to_numpy().astype(np.float64)
    if not len(rows) or toxic.min() == toxic.max():
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 3.0 if len(rows) and toxic[0] else -3.0)
    return fit_logistic([np.frombuffer(f.as_buffer(), "<i4") for f in rows["features"]], ratios, toxic)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability (0 to 1) that a text is toxic; null counts as empty."""

    def score(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in series:
            sums = np.zeros(len(texts))
            for i, own in present_features(texts.tolist()):
                sums[i] = model.weights[own].sum()
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums + model.bias, -30, 30))))

    return F.pandas_udf(score, "double")(text)
