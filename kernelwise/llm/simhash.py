"""Near-duplicates by SimHash: linked fingerprints and their components.

Fingerprints that differ in at most three of 64 bits share at least five of
their eight bytes.  The inverted index files each fingerprint under 14 sets of four
byte positions, chosen so that whichever three bytes differ, one set is untouched.
Candidates in a posting list are kept when they share enough positional bytes, then verified bit by bit.
A crowded list is indexed again by half-bytes of its other four bytes, after which at most 2**16 fingerprints can share a list.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kernelwise.llm.components import connected_components
from kernelwise.llm.tables import prepare_workers
from kernelwise.session import cut_lineage

#: Four of eight positions each; any three positions lie outside of at least one of them.
POSITION_SETS = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]
#: Fingerprints in a posting list from which it is indexed again.
CROWDED = 512
SEED = 42


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of the word shingles of a text; 0 without words."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()  # both touch ASCII only
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends[min(words, len(tokens)) - 1 :].tolist()
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, ends)]), np.uint8)
    ones = np.zeros(64, np.int64)
    for a in range(0, len(hashes), 1 << 19):  # bounded memory for very long texts
        ones += np.unpackbits(hashes[a : a + (1 << 19)].reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big", signed=True)


def simhash(text: Column, words: int = 3) -> Column:
    """64-bit fingerprint (as a long) of each text's shingles of ``words`` words; null counts as empty."""

    def prints(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in series:
            yield pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return F.pandas_udf(prints, "long")(text)


def _postings(digit_bits: int, digits_from: Column, kept: Column) -> Column:
    """One key for each position set, over eight digits of ``digits_from``."""
    keys = []
    for n, places in enumerate(POSITION_SETS):
        mask = sum(((1 << digit_bits) - 1) << (digit_bits * p) for p in places)
        mask -= (1 << 64) if mask >= 1 << 63 else 0
        keys.append(F.struct(F.lit(n).alias("set"), digits_from.bitwiseAND(F.lit(mask)).alias("bytes"), kept.alias("outer")))
    return F.explode(F.array(*keys))


def _rest_of(key: str) -> Column:
    """The four bytes outside of a key's positions, moved together into the low 32 bits."""
    rest = None
    for n, places in enumerate(POSITION_SETS):
        moved = F.lit(0).cast("long")
        for i, p in enumerate(p for p in range(8) if p not in places):
            byte = F.shiftrightunsigned("print", 8 * p).bitwiseAND(F.lit(255))
            moved = moved.bitwiseOR(F.shiftleft(byte.cast("long"), 8 * i))
        rest = F.when(F.col(f"{key}.set") == n, moved) if rest is None else rest.when(F.col(f"{key}.set") == n, moved)
    return rest


def links_in_lists(lists: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is linked within each posting list; ``lists`` is sorted.

    Returns positions (later, root).  Work is kept to neighbours at growing distance, and links found are
    reduced to one a fingerprint, so a list of near copies does not give all its pairs.
    """
    root = np.arange(len(prints))
    later, earlier = [], []
    active = np.arange(len(prints))
    step = 1
    while True:
        active = active[active + step < len(prints)]
        active = active[lists[active] == lists[active + step]]
        if not len(active):
            break
        differ = prints[active] ^ prints[active + step]
        same_bytes = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
        near = active[same_bytes >= 8 - max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_bits]
        later.append(near + step)
        earlier.append(near)
        step += 1
        if sum(map(len, later)) > 1 << 20:
            root = _join(root, np.concatenate(later), np.concatenate(earlier))
            later, earlier = [], []
    if later:
        root = _join(root, np.concatenate(later), np.concatenate(earlier))
    moved = np.flatnonzero(root != np.arange(len(root)))
    return moved, root[moved]


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position reachable over links a-b, given the roots so far."""
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            return root


def similar_prints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) between nodes whose fingerprints differ in at most ``max_bits`` (3 at most) bits.

    ``prints`` is (node long, print long), distinct in print.  The links connect all that is linked; a link that others imply may be left out.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    prepare_workers(prints.sparkSession)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            lists = held.column("list").to_numpy()
            whole = int(np.searchsorted(lists == lists[-1], True))  # the last list may go on in the next batch
            if whole:
                yield found(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None and len(held):
            yield found(held)

    def found(table: pa.Table) -> pa.RecordBatch:
        nodes, values = table.column("node").to_numpy(), table.column("print").to_numpy()
        later, root = links_in_lists(table.column("list").to_numpy(), values.view(np.uint64), max_bits)
        return pa.RecordBatch.from_pydict({"a": nodes[later], "b": nodes[root]})

    def linked(posted: DataFrame) -> DataFrame:
        # Lists that share a 64-bit hash are compared in vain, never missed.
        rows = posted.select(F.xxhash64("key").alias("list"), "node", "print")
        return rows.repartition("list").sortWithinPartitions("list", "print").mapInArrow(link, "a long, b long")

    posted = prints.select("node", "print", _postings(8, F.col("print"), F.lit(None).cast("struct<set:int,bytes:bigint>")).alias("key"))
    crowded = cut_lineage(posted.groupBy("key").count().where(F.col("count") > CROWDED).select("key"))
    again = posted.join(crowded, "key", "left_semi").select(
        "node", "print", _postings(4, _rest_of("key"), F.struct("key.set", "key.bytes")).alias("key")
    )
    few = posted.join(crowded, "key", "left_anti")
    return linked(few).union(linked(again)).distinct()


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Each document's fingerprint (long) and component_id, the smallest key reachable over links.

    Documents link when their fingerprints differ in at most ``max_bits`` bits.  Null and empty texts have fingerprint 0 and
    link like any other.  Rows without a key are left out; rows with a repeated key each give a row.
    """
    prepare_workers(docs.sparkSession)
    known = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    marked = cut_lineage(known.select("key", simhash(F.col("text"), words).alias("print")))
    distinct = cut_lineage(marked.groupBy("print").agg(F.min("key").alias("node")))
    links = similar_prints(distinct, max_bits)
    groups = connected_components(links)
    named = distinct.join(groups, "node", "left").select(
        "print", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(named, "print").select(F.col("key").alias(key), F.col("print").alias("fingerprint"), "component_id")
