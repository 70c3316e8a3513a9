"""Phrases: word pairs and triples that occur together more often than their words explain.

Each task counts phrases in a trie over word ids whose leaves are containers.  A container collects
counts and bursts into smaller ones when it grows; if memory runs short, whole subtrees leave as sorted runs, which Spark
deals out and merges.  Phrases are counted by length: a longer one is
only counted where all shorter ones in it may be frequent, as a filter of bounded size tells without false denials.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kernelwise.llm.tables import broadcast_if_small, prepare_workers, written
from kernelwise.llm.tokens import text_chunks

LONGEST = 3
#: Bits of a word's id in a task; three ids fit a long.
ID_BITS = 21
#: Words get ids that spread over the whole range, so that the trie's branches are alike in size.
SPREAD = 0x9E375
#: Counts in a container before it bursts, and in a task before subtrees leave.
BURST, FULL = 1 << 16, 1 << 22
#: Bytes of text that are split into words at a time.
WINDOW = 2_000_000
#: Bits of the filter for each frequent phrase, and in all: beyond that it lets more rare phrases pass, which only costs time.
FILTER_BITS, MOST_FILTER_BITS = 32, 1 << 28
#: Parts of a language whose phrases are ranked apart first.
RANK_PARTS = 128

WORD, BLANK, END = 0, 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[[0x20, 0x09]] = BLANK
_KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = END
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def split_words(text: bytes) -> Iterator[tuple[pa.StringArray, np.ndarray, np.ndarray]]:
    """Distinct words of a stretch of text, the place among them of each occurrence, and the piece it is in."""
    data, at = np.frombuffer(text, np.uint8), 0
    while at < len(data):
        size = WINDOW
        while True:  # up to the end of a piece, however long that is
            kinds = _KINDS[data[at : at + size]]
            ends = np.flatnonzero(kinds == END)
            if at + size >= len(data) or len(ends):
                break
            size *= 2
        if at + size < len(data):
            kinds = kinds[: ends[-1] + 1]
        inside = kinds == WORD
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, lengths = edges[::2], np.diff(edges)[::2]
        letters = _LOWER[data[at : at + len(kinds)][inside]]
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
        yield words.dictionary, words.indices.to_numpy(), np.cumsum(kinds == END)[starts]
        at += len(kinds)


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted run of distinct codes with the sums of their counts."""
    codes, counts = (np.concatenate(x) for x in zip(*runs))
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    return codes[first], np.add.reduceat(counts[order], first)


class PhraseTrie:
    """Counts of codes (word ids one after another), in containers that share leading bits."""

    def __init__(self):
        # Containers in order: lowest code, leading bits that its codes share, runs, size of the first (merged) run.
        self.lows, self.depths, self.runs, self.merged = [0], [0], [[]], [0]
        self.size = 0

    def add(self, codes: np.ndarray, counts: np.ndarray) -> None:
        """Take in a sorted run of distinct codes."""
        cuts = [*np.searchsorted(codes, self.lows), len(codes)]
        for i in reversed(range(len(self.lows))):  # from the end, as bursting moves the later ones
            if cuts[i] < cuts[i + 1]:
                self.runs[i].append((codes[cuts[i] : cuts[i + 1]], counts[cuts[i] : cuts[i + 1]]))
                self.size += cuts[i + 1] - cuts[i]
                if sum(len(run[0]) for run in self.runs[i]) > max(2 * self.merged[i], BURST // 4):
                    self._merge(i)

    def _merge(self, i: int) -> None:
        before = sum(len(run[0]) for run in self.runs[i])
        codes, counts = merge_runs(self.runs[i])
        self.size += len(codes) - before
        self.runs[i], self.merged[i] = [(codes, counts)], len(codes)
        depth = self.depths[i] + 3
        if len(codes) > BURST and depth <= LONGEST * ID_BITS:
            lows = [self.lows[i] + (branch << (LONGEST * ID_BITS - depth)) for branch in range(8)]
            cuts = [*np.searchsorted(codes, lows), len(codes)]
            own = [[(codes[a:b].copy(), counts[a:b].copy())] for a, b in zip(cuts, cuts[1:])]
            self.lows[i : i + 1], self.depths[i : i + 1], self.runs[i : i + 1] = lows, [depth] * 8, own
            self.merged[i : i + 1] = [len(run[0][0]) for run in own]

    def spill(self, keep: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Give away the largest containers as sorted runs, until at most ``keep`` counts are left."""
        sizes = [sum(len(run[0]) for run in runs) for runs in self.runs]
        for i in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
            if self.size <= keep:
                return
            if sizes[i]:
                yield merge_runs(self.runs[i])
            self.runs[i], self.merged[i] = [], 0
            self.size -= sizes[i]


class PhraseCounter:
    """Phrases of ``words`` words in one task, by language."""

    def __init__(self, words: int, likely: np.ndarray | None):
        self.words, self.likely = words, likely
        self.totals: dict[str, int] = {}
        self._clear()

    def _clear(self) -> None:
        self.tries: dict[str, PhraseTrie] = {}
        self.ids: dict[str, int] = {}
        self.hashes = np.zeros(1 << ID_BITS, np.uint64)

    def _passes(self, hashes: np.ndarray) -> np.ndarray:
        bits = hashes & np.uint64(64 * len(self.likely) - 1)
        return (self.likely[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)).astype(bool)

    def add(self, language: str, text: str) -> Iterator[pa.RecordBatch]:
        for distinct, places, pieces in split_words(text.encode()):
            if len(self.ids) + len(distinct) > 1 << ID_BITS:
                yield from self.spill()
                self._clear()
            known, ids = len(self.ids), self.ids
            own = np.array([ids.setdefault(w, len(ids)) for w in distinct.to_pylist()], np.int64)
            if self.likely is not None:
                fresh = own[own >= known]
                names = distinct.take(pa.array(np.flatnonzero(own >= known))).to_pylist()
                self.hashes[fresh] = [xxhash.xxh64_intdigest(w, 42) for w in names]
            at = np.arange(len(places) - self.words + 1)
            if self.words > 1:
                at = at[pieces[: len(at)] == pieces[self.words - 1 :]]
            if self.words == 2:
                frequent = self._passes(self.hashes[own])[places]
                at = at[frequent[at] & frequent[at + 1]]
            elif self.words == 3:
                hashes = self.hashes[own][places]
                frequent = self._passes(pair_hash(hashes[:-1], hashes[1:]))
                at = at[frequent[at] & frequent[at + 1]]
            spread = own * SPREAD & (1 << ID_BITS) - 1
            codes = np.zeros(len(at), np.int64)
            for n in range(self.words):
                codes |= spread[places[at + n]] << ID_BITS * (LONGEST - 1 - n)
            self.totals[language] = self.totals.get(language, 0) + len(places)
            self.tries.setdefault(language, PhraseTrie()).add(*np.unique(codes, return_counts=True))
            if sum(trie.size for trie in self.tries.values()) > FULL:
                yield from self.spill(FULL // 2 // len(self.tries))

    def spill(self, keep: int = 0) -> Iterator[pa.RecordBatch]:
        names, back = pa.array(self.ids, pa.string()), pow(SPREAD, -1, 1 << ID_BITS)
        for language, trie in self.tries.items():
            for codes, counts in trie.spill(keep):
                fields = [codes >> ID_BITS * (LONGEST - 1 - n) & (1 << ID_BITS) - 1 for n in range(self.words)]
                parts = [names.take(pa.array(f * back & (1 << ID_BITS) - 1)) for f in fields]
                phrases = pc.binary_join_element_wise(*parts, " ") if self.words > 1 else parts[0]
                yield self._rows(language, phrases, pa.array(counts))

    def finish(self) -> Iterator[pa.RecordBatch]:
        yield from self.spill()
        for language, total in self.totals.items():
            yield self._rows(language, pa.array([None], pa.string()), pa.array([total]))

    @staticmethod
    def _rows(language: str, phrases: pa.Array, counts: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([language] * len(counts)), phrases, counts], names=["lang", "phrase", "n"])


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of two words in a row, from theirs."""
    return (first << np.uint64(21) | first >> np.uint64(43)) ^ second


def likely_phrases(counts: DataFrame) -> np.ndarray:
    """Bit filter that lets all phrases of one or two words in ``counts`` pass; of others, about one in 30."""
    bits = min(MOST_FILTER_BITS, max(1 << 12, 1 << (FILTER_BITS * counts.count()).bit_length()))
    word = lambda i: F.xxhash64(F.get(F.split("phrase", " "), i))
    pair = F.shiftleft(word(0), 21).bitwiseOR(F.shiftrightunsigned(word(0), 43)).bitwiseXOR(word(1))
    place = F.when(F.get(F.split("phrase", " "), 1).isNull(), word(0)).otherwise(pair).bitwiseAND(bits - 1)
    cells = (
        counts.select(place.alias("place"))
        .groupBy(F.shiftright("place", 6).cast("int").alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(place & 63))")).alias("bits"))
        .toArrow()  # at most MOST_FILTER_BITS / 64 rows
    )
    likely = np.zeros(bits // 64, np.uint64)
    likely[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return likely


def count_phrases(docs: DataFrame, words: int, least: int, likely: np.ndarray | None = None) -> DataFrame:
    """lang, phrase and n of all phrases of ``words`` words with at least ``least`` occurrences; the row without a phrase counts all words."""
    shared = docs.sparkSession.sparkContext.broadcast(likely)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(words, shared.value)
        for batch in batches:
            languages = np.array(batch.column("lang").to_pylist(), object)
            for language in sorted(set(languages)):
                texts = batch.column("text").filter(pa.array(languages == language)).to_pylist()
                for _, run in text_chunks(texts):
                    yield from counter.add(language, "\n".join(run))
        yield from counter.finish()

    counts = docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return written(counts.where((F.col("n") >= least) | F.col("phrase").isNull()))


def _whole(column: str) -> Column:
    return F.col(column).cast("decimal(18,0)")


def mine_phrases(
    docs: DataFrame, text: str = "text", language: str = "lang", least: int = 10, covered_percent: int = 50, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of two or three words of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase occurs ``a`` >= ``least`` times.  It is cut where a**2 / (l * r) is lowest, l and r being the occurrences of its two parts;
    ``score`` is that ratio in millionths, rounded down.  A phrase inside a longer one that has at least ``covered_percent`` of its occurrences is left out.
    Null texts are empty, a null language is ``und``, and n counts all words of the language.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select(F.coalesce(language, F.lit("und")).alias("lang"), F.col(text).alias("text")).where("text <> ''")
    words = count_phrases(docs, 1, least)
    single = words.where("phrase is not null")
    pairs = count_phrases(docs, 2, least, likely_phrases(single)).where("phrase is not null")
    triples = count_phrases(docs, 3, least, likely_phrases(pairs)).where("phrase is not null")

    found = pairs.union(triples).select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    stretch = lambda first, size: F.array_join(F.slice("words", first, size), " ")
    cuts = found.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", stretch(1, F.col("k")).alias("left"), stretch(F.col("k") + 1, F.size("words") - F.col("k")).alias("right")
    )
    parts = single.union(pairs)
    score = F.expr("cast(1000000 * wide_a * wide_a div (wide_l * wide_r) as long)")
    scored = (
        cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .select("*", _whole("a").alias("wide_a"), _whole("l").alias("wide_l"), _whole("r").alias("wide_r"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    longer = (
        found.where(F.size("words") == 3)
        .select("lang", "a", F.explode(F.array(stretch(1, F.lit(2)), stretch(2, F.lit(2)))).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        f"longer is null or cast(100 as decimal(20,0)) * longer < cast({covered_percent} as decimal(20,0)) * a"
    )
    order = F.desc("cut.score"), F.desc("a"), F.col("phrase")
    best = Window.partitionBy("lang").orderBy(*order)
    # Each part of a language gives its best phrases, so no task ranks a whole language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    ranked = kept.withColumn("part_rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)))
    kept = written(ranked.where(F.col("part_rank") <= top))
    # If every part has a phrase at its share of the top ranks, whatever comes after the last of these isn't in the top.
    place = F.struct(-F.col("cut.score"), -F.col("a"), F.col("phrase"))
    last = kept.where(F.col("part_rank") == -(-top // RANK_PARTS)).groupBy("lang").agg(F.count("*").alias("full"), F.max(place).alias("last"))
    last = last.where(F.col("full") == RANK_PARTS).select("lang", "last")
    kept = kept.join(broadcast_if_small(last, 256), "lang", "left").where(F.col("last").isNull() | (place <= F.col("last")))
    totals = words.where("phrase is null").select("lang", F.col("n"))
    return (
        kept.withColumn("rank", F.row_number().over(best).cast("long"))
        .where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
