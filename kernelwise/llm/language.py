"""Language identification with Kneser-Ney character language models.

One interpolated model per language over four letters at a time.  Every letter has a code of 16 bits, so
an n-gram is one 64-bit hash; the n-grams of each length lie in a sorted array, with their probabilities in all
languages.  The language with the lowest cross-entropy per letter
wins; a text is rejected when even that lies above what the language's own texts reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kernelwise.llm.tables import prepare_workers, written
from kernelwise.llm.tokens import text_chunks

ORDER = 4
CLASS_BITS = 16
CLASSES = 1 << CLASS_BITS
#: Share of a language's own texts that calibration accepts, and the slack beyond them in nats a letter.
ACCEPTED_SHARE, SLACK = 0.999, 0.3
#: The share is met to within one text in so many.
SHARE_ACCURACY = 100_000
#: Answer for texts without a letter.
UNKNOWN = "und"


def _letter_classes() -> np.ndarray:
    """0 for what is no letter; letters are numbered in order, and only the last of all (rare Chinese ones) share a number."""
    table = np.zeros(0x110000, np.uint16)
    letters = [c for c in range(0x110000) if chr(c).isalpha()]
    table[letters] = np.minimum(np.arange(1, len(letters) + 1), CLASSES - 1)
    return table


_CLASS_TABLE: list[np.ndarray] = []


def letter_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the n-gram that ends at each letter or word end, and where each text starts (with the end).

    Runs of other characters count as one blank, and each text starts after blanks.
    """
    if not _CLASS_TABLE:
        _CLASS_TABLE.append(_letter_classes())
    low = ["   " + t.lower() + " " for t in texts]
    codes = _CLASS_TABLE[0][np.frombuffer("".join(low).encode("utf-32-le", "surrogatepass"), np.uint32)]
    starts = np.concatenate([[0], np.cumsum([len(t) for t in low])])
    keep = codes > 0
    keep[1:] |= codes[:-1] > 0  # the first blank after a word
    keep[np.add.outer(starts[:-1], np.arange(3)).ravel()] = True
    at = np.concatenate([[0], np.cumsum(keep)])[starts]
    codes = codes[keep].astype(np.uint64)
    grams = codes.copy()
    for n in range(1, ORDER):
        grams[n:] |= codes[:-n] << np.uint64(CLASS_BITS * n)
    scored = np.ones(len(codes), bool)
    scored[np.add.outer(at[:-1], np.arange(3)).ravel()] = False
    return grams[scored], at - 3 * np.arange(len(at))


def last_letters(grams: np.ndarray, n: int) -> np.ndarray:
    """The n-grams' last n letters."""
    return grams & np.uint64((1 << CLASS_BITS * n) - 1)


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted key in the sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass(frozen=True)
class Level:
    """N-grams of one length: sorted hashes and their log-probabilities; contexts and the log-weight of what follows them unseen."""

    grams: np.ndarray
    scores: np.ndarray
    contexts: np.ndarray
    rests: np.ndarray


def level_scores(levels: list[Level], grams: np.ndarray) -> np.ndarray:
    """Log-probability of each n-gram's last letter after the others, in every language (columns)."""
    if not levels:
        return np.full((len(grams), 1), -np.log(CLASSES), np.float32)
    top, n = levels[-1], len(levels)
    at, known = find(top.grams, grams)
    scores = np.zeros((len(grams), top.scores.shape[1]), np.float32)
    scores[known] = top.scores[at[known]]
    others = grams[~known]
    if len(others):
        at, met = find(top.contexts, others >> np.uint64(CLASS_BITS))
        scores[~known] = level_scores(levels[:-1], last_letters(others, n - 1))
        scores[np.flatnonzero(~known)[met]] += top.rests[at[met]]
    return scores


@dataclass(frozen=True)
class LanguageModel:
    """Probabilities of n-grams in each language, and the highest cross-entropy that is accepted."""

    languages: list[str]
    levels: list[Level]
    limits: np.ndarray

    def cross_entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Nats a letter of each text in every language, and its number of letters (with word ends)."""
        entropy, letters = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for first, run in text_chunks(texts, 1_000_000):
            grams, at = letter_grams(run)
            counts = np.diff(at)
            some = np.flatnonzero(counts)
            sums = np.zeros((len(run), len(self.languages)))
            if len(some) and self.languages:
                distinct, back = np.unique(grams, return_inverse=True)
                sums[some] = np.add.reduceat(level_scores(self.levels, distinct)[back], at[some], axis=0, dtype=np.float64)
            letters[first : first + len(run)] = counts
            entropy[first : first + len(run)] = -sums / np.maximum(counts, 1)[:, None]
        return entropy, letters


def kneser_ney(grams: np.ndarray, counts: np.ndarray) -> list[Level]:
    """One language's interpolated model from its sorted n-grams of the longest kind."""

    def discount(c: np.ndarray) -> float:
        once, twice = (c == 1).sum(), (c == 2).sum()
        return float(np.clip(once / (once + 2 * twice), 0.1, 0.9)) if once else 0.5

    levels, longer = [], {ORDER: grams}
    for n in range(ORDER, 1, -1):
        longer[n - 1] = np.unique(last_letters(longer[n], n - 1))
    for n in range(1, ORDER + 1):
        keys, c = grams, counts
        if n < ORDER:  # in how many different contexts an n-gram continues
            keys, c = np.unique(last_letters(longer[n + 1], n), return_counts=True)
        contexts, first, kinds = np.unique(keys >> np.uint64(CLASS_BITS), return_index=True, return_counts=True)
        d, total = discount(c), np.add.reduceat(c, first)
        rest = d * kinds / total
        own = np.maximum(c - d, 0) / np.repeat(total, kinds)
        lower = np.exp(level_scores(levels, last_letters(keys, n - 1)))[:, 0]
        full = own + np.repeat(rest, kinds) * lower
        levels.append(Level(keys, np.log(full)[:, None].astype(np.float32), contexts, np.log(rest)[:, None].astype(np.float32)))
    return levels


def side_by_side(models: list[list[Level]]) -> list[Level]:
    """One model with a column for each language."""
    levels = []
    for n in range(ORDER):
        grams = np.unique(np.concatenate([m[n].grams for m in models]))
        contexts = np.unique(np.concatenate([m[n].contexts for m in models]))
        rests = np.zeros((len(contexts), len(models)), np.float32)
        for i, m in enumerate(models):
            rests[np.searchsorted(contexts, m[n].contexts), i] = m[n].rests[:, 0]
        scores = np.concatenate([level_scores(m[: n + 1], grams) for m in models], 1)
        levels.append(Level(grams, scores, contexts, rests))
    return levels


def train_languages(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """One model per language from all texts with a language; rows without text or language are ignored.

    Counts and the calibration of rejection cover every text.  Without a letter to learn from, the model knows no language.
    """
    prepare_workers(docs.sparkSession)
    known = docs.select(F.col(text).alias("text"), F.col(language).alias("language")).where(
        F.col("text").isNotNull() & F.col("language").isNotNull()
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = np.array(batch.column("language").to_pylist(), object)
            texts = batch.column("text").to_pylist()
            for name in sorted(set(languages)):
                for _, run in text_chunks([texts[i] for i in np.flatnonzero(languages == name)]):
                    grams, counts = np.unique(letter_grams(run)[0], return_counts=True)
                    yield pa.RecordBatch.from_pydict(
                        {"language": [name] * len(grams), "gram": grams.view(np.int64), "n": counts}
                    )

    counts = written(
        known.select("language", "text")
        .mapInArrow(count, "language string, gram long, n long")
        .groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
    )
    # Every n-gram once a language: they repeat from text to text, so the table grows with the languages' spelling.
    table = counts.toArrow().to_pandas()
    table["gram"] = table["gram"].to_numpy(np.int64).view(np.uint64)
    own = {name: rows.sort_values("gram") for name, rows in table.groupby("language")}
    languages = sorted(own)
    models = [kneser_ney(own[name]["gram"].to_numpy(), own[name]["n"].to_numpy()) for name in languages]
    model = LanguageModel(languages, side_by_side(models) if models else [], np.full(len(languages), np.inf))
    return _calibrated(known, model) if languages else model


def _calibrated(known: DataFrame, model: LanguageModel) -> LanguageModel:
    """With each language's highest accepted cross-entropy."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entropy, letters = model.cross_entropy(batch.column("text").to_pylist())
            own = np.array([model.languages.index(x) if x in model.languages else -1 for x in batch.column("language").to_pylist()])
            use = np.flatnonzero((own >= 0) & (letters > 0))
            yield pa.RecordBatch.from_pydict({"own": own[use], "entropy": excess_free(entropy[use, own[use]], letters[use])})

    highest = (
        known.select("language", "text")
        .mapInArrow(measure, "own long, entropy double")
        .groupBy("own")
        .agg(F.percentile_approx("entropy", ACCEPTED_SHARE, SHARE_ACCURACY).alias("entropy"))
        .toArrow()  # one row a language
        .to_pandas()
    )
    limits = highest.set_index("own")["entropy"] + SLACK
    return LanguageModel(model.languages, model.levels, limits.reindex(range(len(model.languages)), fill_value=np.inf).to_numpy())


def excess_free(entropy: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Cross-entropy less what chance may add in a short text (two deviations of about one nat a letter)."""
    return entropy - 2 / np.sqrt(np.maximum(letters, 1))


def identify_language(model: LanguageModel, text: Column) -> Column:
    """Struct of language, score (0 to 1) and accepted for each text.

    Null texts, texts without a letter and all texts under a model without languages give ``und``, 0 and false.  The score is the share of the best language among all
    by likelihood a letter over eight letters, ties go to the first language by name.
    """
    names = np.array([*model.languages, UNKNOWN], object)

    def identify(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in series:
            if not model.languages:
                yield pd.DataFrame({"language": [UNKNOWN] * len(texts), "score": 0.0, "accepted": False})
                continue
            entropy, letters = model.cross_entropy(texts.tolist())
            best = entropy.argmin(1)
            lowest = entropy[np.arange(len(best)), best]
            share = 1 / np.exp(-8 * (entropy - lowest[:, None])).sum(1)
            known = letters > 0
            yield pd.DataFrame(
                {
                    "language": names[np.where(known, best, len(names) - 1)],
                    "score": np.where(known, share, 0.0),
                    "accepted": known & (excess_free(lowest, letters) <= model.limits[best]),
                }
            )

    return F.pandas_udf(identify, "language string, score double, accepted boolean")(text)
