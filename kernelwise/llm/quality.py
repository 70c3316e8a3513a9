"""Quality of whole texts: a factorisation machine over words, structure and metadata.

Every pair of features interacts through low-rank factors, so that for instance long words count
differently in a text full of signs.  The sum over all pairs is half of (the squared sum less the sum of squares) per factor, which takes
time linear in the number of features.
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

#: Bits of the hashes of words, and factors of each feature.
BITS, FACTORS = 16, 8
#: Structure statistics and metadata columns fall into so many bins each; columns beyond the last group share it.
BINS, GROUPS = 32, 16
SIZE = (1 << BITS) + BINS * GROUPS
#: Characters of the labelled texts of each class that the machine is fitted on, about; whole texts are drawn by a hash of the key.
FIT_CHARS = 20_000_000
PASSES, RATE, RIDGE = 80, 0.05, 1e-4

LETTER, CAPITAL, DIGIT, SIGN, BLANK, LINE = range(6)
_KINDS = np.full(256, SIGN, np.uint8)
_KINDS[[*range(0x80, 0x100), *range(ord("a"), ord("z") + 1)]] = LETTER
_KINDS[ord("A") : ord("Z") + 1] = CAPITAL
_KINDS[ord("0") : ord("9") + 1] = DIGIT
_KINDS[[0x20, 0x09]] = BLANK
_KINDS[0x0A : 0x0E] = LINE


def _levels(share: np.ndarray) -> np.ndarray:
    """Bins that halve in width towards zero."""
    return np.clip(np.log2(share * 4096 + 1) * 2, 0, BINS - 1).astype(np.int64)


@dataclass(frozen=True)
class Features:
    """Features of some texts one after another, their values, and where each text starts (with the end)."""

    columns: np.ndarray
    values: np.ndarray
    starts: np.ndarray


def text_features(texts: list[str], metadata: np.ndarray) -> Features:
    """Distinct words, structure statistics and binned metadata (rows by columns, nan for null) of each text."""
    parts = [t.encode("utf-8", "replace") + b"\n" for t in texts]
    data, n = np.frombuffer(b"".join(parts), np.uint8), len(texts)
    sizes = np.array([len(p) for p in parts])
    text = np.repeat(np.arange(n), sizes)
    kinds = _KINDS[data]
    counts = np.bincount(text * 8 + kinds, minlength=8 * n).reshape(n, 8)

    edges = np.flatnonzero(np.diff(kinds < BLANK, prepend=False, append=False))
    starts, lengths = edges[::2], np.diff(edges)[::2]
    # A word's hash is the sum of its bytes times powers of an odd number, modulo 2**32.
    powers = np.cumprod(np.full(int(lengths.max(initial=0)) + 1, 0x01000193, np.uint32), dtype=np.uint32)
    inside = np.repeat(starts, lengths) + np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    place = inside - np.repeat(starts, lengths)
    hashes = np.zeros(0, np.uint32)
    if len(starts):
        hashes = np.add.reduceat((data[inside].astype(np.uint32) + 1) * powers[place], np.cumsum(lengths) - lengths, dtype=np.uint32)
    hashes = (hashes ^ hashes >> np.uint32(15)) * np.uint32(0x85EBCA6B) >> np.uint32(32 - BITS)
    again = np.bincount(text[starts][1:], (hashes[1:] == hashes[:-1]) & (text[starts][1:] == text[starts][:-1]), n)
    words = np.unique(text[starts] << BITS | hashes)
    owner, bucket = words >> BITS, words & (1 << BITS) - 1
    distinct, total = np.bincount(owner, minlength=n), np.bincount(text[starts], minlength=n)

    size = sizes.astype(float)
    structure = [_levels(counts[:, kind] / size) for kind in (CAPITAL, DIGIT, SIGN, BLANK, LINE)]
    structure += [
        _levels(distinct / np.maximum(total, 1)),
        _levels(again / np.maximum(total, 1)),  # words that repeat the one before
        np.clip(2 * counts[:, :BLANK].sum(1) / np.maximum(total, 1), 0, BINS - 1).astype(np.int64),  # letters a word
        np.clip(np.log2(size), 0, BINS - 1).astype(np.int64),
    ]
    for column in metadata.T:
        structure.append(np.where(np.isnan(column), BINS - 1, np.clip(np.log2(np.maximum(column, 0) + 1), 0, BINS - 2)).astype(np.int64))
    groups = np.minimum(np.arange(len(structure)), GROUPS - 1)
    binned = (1 << BITS) + np.stack(structure, 1) + BINS * groups
    owner = np.concatenate([owner, np.repeat(np.arange(n), len(structure))])
    columns = np.concatenate([bucket, binned.ravel()])
    values = np.concatenate([1 / np.sqrt(distinct[words >> BITS]), np.full(binned.size, 1 / np.sqrt(len(structure)))])
    order = np.argsort(owner, kind="stable")
    return Features(columns[order].astype(np.int32), values[order].astype(np.float32), np.append(0, np.cumsum(distinct + len(structure))))


@dataclass(frozen=True)
class FactorisationMachine:
    """Bias, and for each feature its weight and its factors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, features: Features) -> np.ndarray:
        """Log-odds of each text."""
        return self._terms(features)[0]

    def _terms(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        own = self.factors[features.columns] * features.values[:, None]
        sums = np.add.reduceat(own, features.starts[:-1], axis=0)
        squares = np.add.reduceat((own**2).sum(1), features.starts[:-1])
        linear = np.add.reduceat(self.weights[features.columns] * features.values, features.starts[:-1])
        return self.bias + linear + ((sums**2).sum(1) - squares) / 2, sums


def fit_machine(features: Features, labels: np.ndarray, seed: int = 1) -> FactorisationMachine:
    """Ridge logistic loss with both classes at equal weight, by Adam on whole passes."""
    used, columns = np.unique(features.columns, return_inverse=True)
    features = Features(columns.astype(np.int32), features.values, features.starts)
    factors = np.random.default_rng(seed).normal(0, 0.1, (len(used), FACTORS)).astype(np.float32)
    machine = FactorisationMachine(0.0, np.zeros(len(used), np.float32), factors)
    weight = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    state = np.concatenate([np.zeros((len(used), 1), np.float32), factors], 1)
    state = np.vstack([state, np.zeros((1, FACTORS + 1), np.float32)])  # the last row holds the bias
    mean, spread = np.zeros_like(state), np.zeros_like(state)
    sizes = np.diff(features.starts)
    for step in range(1, PASSES + 1):
        margins, sums = machine._terms(features)
        miss = weight * (1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels)
        slope = np.repeat(miss, sizes) * features.values
        slopes = np.zeros_like(state)
        slopes[:-1, 0] = np.bincount(columns, slope, len(used))
        squared = np.bincount(columns, slope * features.values, len(used))
        for f in range(FACTORS):
            slopes[:-1, f + 1] = np.bincount(columns, slope * np.repeat(sums[:, f], sizes), len(used)) - squared * state[:-1, f + 1]
        slopes[-1, 0] = miss.sum()
        slopes[:-1] += RIDGE * state[:-1]
        mean += 0.1 * (slopes - mean)
        spread += 0.01 * (slopes**2 - spread)
        state -= RATE * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        machine = FactorisationMachine(float(state[-1, 0]), state[:-1, 0], state[:-1, 1:])
    weights, factors = np.zeros(SIZE, np.float32), np.zeros((SIZE, FACTORS), np.float32)
    weights[used], factors[used] = machine.weights, machine.factors
    return FactorisationMachine(machine.bias, weights, factors)


def _as_matrix(columns: list, rows: int) -> np.ndarray:
    return np.array([[np.nan if x is None else x for x in c] for c in columns], float).reshape(len(columns), rows).T


def train_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", metadata: tuple[str, ...] = ()
) -> FactorisationMachine:
    """Learn from the texts that ``labels`` marks 0 or 1; other labels and null keys are ignored, and a key marked both ways counts as 1.

    ``metadata`` names numeric columns of ``docs``.  Without texts of both classes the machine scores everything by the classes' share alone.
    """
    prepare_workers(docs.sparkSession)
    known = (
        labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key")).agg(F.max(F.col(label).cast("int")).alias("label"))
    )
    given = docs.select(
        F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"),
        F.array(*[F.col(m).cast("double") for m in metadata]).cast("array<double>").alias("metadata"),
    )
    known = broadcast_if_small(written(known))
    sizes = given.select("key", F.length("text").alias("chars")).join(known, "key").groupBy("label")
    totals = {r.label: r for r in sizes.agg(F.count("*").alias("n"), F.sum("chars").alias("chars")).collect()}
    if len(totals) < 2:
        return FactorisationMachine(3.0 if 1 in totals else -3.0, np.zeros(SIZE, np.float32), np.zeros((SIZE, FACTORS), np.float32))
    # A text counts as 100 characters at least, as its structure has a size too.
    share = {c: min(1.0, FIT_CHARS / (r.chars + 100 * r.n)) for c, r in totals.items()}
    drawn = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < F.when(F.col("label") == 1, share[1]).otherwise(share[0]) * (1 << 30)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata, marked = batch.column("metadata").to_pylist(), batch.column("label")
            for first, run in text_chunks(batch.column("text").to_pylist()):
                own = text_features(run, _as_matrix(list(zip(*metadata[first : first + len(run)])), len(run)))
                cut = lambda x: [x[a:b].tobytes() for a, b in zip(own.starts, own.starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [marked.slice(first, len(run)), pa.array(cut(own.columns)), pa.array(cut(own.values))],
                    names=["label", "columns", "values"],
                )

    rows = (
        given.join(known, "key").where(drawn).select("label", "text", "metadata")
        .mapInArrow(features, "label int, columns binary, values binary").toArrow()  # bounded by FIT_CHARS
    )
    marked = rows["label"].to_numpy().astype(float)
    if not len(marked) or marked.min() == marked.max():
        return FactorisationMachine(np.log((totals[1].n + 1) / (totals[0].n + 1)), np.zeros(SIZE, np.float32), np.zeros((SIZE, FACTORS), np.float32))
    columns = rows["columns"].to_pylist()
    starts = np.append(0, np.cumsum([len(c) // 4 for c in columns]))
    sample = Features(np.frombuffer(b"".join(columns), np.int32), np.frombuffer(b"".join(rows["values"].to_pylist()), np.float32), starts)
    machine = fit_machine(sample, marked)
    # Both classes had equal weight; the bias gives them back their shares.
    return FactorisationMachine(machine.bias + float(np.log(totals[1].n / totals[0].n)), machine.weights, machine.factors)


def quality_score(machine: FactorisationMachine, text: Column, *metadata: Column) -> Column:
    """Probability (0 to 1) that a text is good; null counts as empty.  ``metadata`` are the columns that the machine was trained with."""

    width = len(metadata)

    def score(series: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, given in series:
            margins, given = np.zeros(len(texts)), np.array(given.tolist(), float).reshape(len(texts), width)
            for first, run in text_chunks(texts.tolist()):
                margins[first : first + len(run)] = machine.margins(text_features(run, given[first : first + len(run)]))
            yield pd.Series(1 / (1 + np.exp(-np.clip(margins, -30, 30))))

    return F.pandas_udf(score, "double")(text, F.array(*[m.cast("double") for m in metadata]).cast("array<double>"))
