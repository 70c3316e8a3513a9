"""Removal of passages that already occur earlier in a corpus, exact to the byte.

A window is ``width`` bytes of one document.  Every window is filed under
its smallest-hashed gram of 16 bytes, so equal windows meet wherever they stand, and
neighbouring windows with the same gram travel as one block.  Blocks whose gram occurs once are
dropped at once; blocks that only repeat an equal block need no comparison.  The text of the others goes to shards, whose suffix
arrays (induced sorting) and permuted common prefixes show which windows have an earlier copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kernelwise.llm.suffix_array import common_prefixes, suffix_array
from kernelwise.llm.tables import one_row_a_key, prepare_workers, written
from kernelwise.llm.tokens import text_chunks

GRAM = 16
#: Bytes of text that one suffix array covers, about; a gram's blocks stay together.
SHARD_BYTES = 1_500_000
#: Different blocks of 100-byte windows under one gram beyond which its windows are filed one by one.
CROWDED = 10_000
#: A byte that valid UTF-8 never holds stands between the blocks of a shard.
BETWEEN = b"\xff"

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_SLICE_BITS = 18


def window_blocks(text: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gram hash, first and last window start of each block; ``ends`` are the documents' ends in ``text``."""
    starts = np.concatenate([[0], ends[:-1]])
    crossing = np.zeros(len(text) + 1, np.int32)
    np.add.at(crossing, np.maximum(ends - (width - 1), starts), 1)
    np.add.at(crossing, ends, -1)
    inside = np.cumsum(crossing[:-1], dtype=np.int32) == 0
    padded = np.concatenate([text, np.zeros(width + GRAM, np.uint8)])
    place = np.uint64((1 << (_SLICE_BITS + 1)) - 1)
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for a in range(0, len(text), 1 << _SLICE_BITS):
        windows = min(1 << _SLICE_BITS, len(text) - a)
        grams = windows + width - GRAM
        eight = np.ndarray((grams + 8,), "<u8", padded.data, a, (1,)) * _A
        eight ^= eight >> np.uint64(29)
        hashes = eight[:grams] * _B + eight[8:]
        hashes ^= hashes >> np.uint64(32)
        hashes *= _A
        least = (hashes & ~place) | np.arange(grams, dtype=np.uint64)  # leftmost of equal hashes
        reach = 1
        while reach * 2 <= width - GRAM + 1:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if rest := width - GRAM + 1 - reach:
            least = np.minimum(least[:-rest], least[rest:])
        gram, ok = (least & place).astype(np.int64), inside[a : a + windows]
        turn = gram[1:] != gram[:-1]
        first, last = ok.copy(), ok.copy()
        first[1:] &= turn | ~ok[:-1]
        last[:-1] &= turn | ~ok[1:]
        begin = np.flatnonzero(first)
        found.append((hashes[gram[begin]], begin + a, np.flatnonzero(last) + a))
    return tuple(np.concatenate(x) for x in zip(*found))


def covered_spans(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping or touching spans of the same owner joined; sorted by owner and start."""
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    if not len(owner):
        return owner, start, end
    block = np.cumsum(np.append(True, owner[1:] != owner[:-1]))
    reach = np.maximum.accumulate(end + block * (int(end.max()) + 1)) - block * (int(end.max()) + 1)
    new = np.append(True, (owner[1:] != owner[:-1]) | (start[1:] > reach[:-1]))
    first = np.flatnonzero(new)
    return owner[first], start[first], reach[np.append(first[1:], len(owner)) - 1]


def _as_signed(x: np.ndarray) -> np.ndarray:
    return x.astype(np.uint64).view(np.int64)


def _blocks(docs: DataFrame, width: int, common: np.ndarray) -> DataFrame:
    """Blocks (gram, content, key, start, windows), one for each different content in a batch; -1 windows: a covered span.

    Repeats within a batch come out as spans at once.  Blocks under a common gram come out window by window, filed under the window's own hash,
    so that no gram gathers a large part of all documents.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            order = np.argsort(keys, kind="stable")
            texts = batch.column("text").take(pa.array(order)).to_pylist()
            for at, run in text_chunks(texts, 3_000_000):
                yield blocks_of(keys[order[at : at + len(run)]], [t.encode("utf-8", "surrogatepass") for t in run])

    def blocks_of(keys: np.ndarray, texts: list[bytes]) -> pa.RecordBatch:
        joined = b"".join(texts)
        ends = np.cumsum([len(t) for t in texts])
        gram, first, last = window_blocks(np.frombuffer(joined, np.uint8), ends, width)
        if len(common):
            single = np.isin(gram, common)
            count = (last - first + 1)[single]
            each = np.repeat(first[single] - np.cumsum(count) + count, count) + np.arange(count.sum())
            first, last = np.append(first[~single], each), np.append(last[~single], each)
            gram = np.append(gram[~single], np.zeros(len(each), np.uint64))
        view, digest = memoryview(joined), xxhash.xxh3_64_intdigest
        content = np.fromiter(
            (digest(view[a:b]) for a, b in zip(first.tolist(), (last + width).tolist())), np.uint64, len(first)
        )
        gram = np.where(gram == 0, content, gram)
        by_place = np.argsort(first, kind="stable")
        gram, content, first, last = gram[by_place], content[by_place], first[by_place], last[by_place]
        _, earliest = np.unique(gram ^ (content * _B), return_index=True)
        again = np.ones(len(first), bool)
        again[earliest] = False
        owner, start, end = covered_spans(np.searchsorted(ends, first[again], "right"), first[again], last[again] + width)
        doc = np.append(np.searchsorted(ends, first[earliest], "right"), owner)
        begins = ends - [len(t) for t in texts]
        none = np.zeros(len(owner), np.uint64)
        return pa.RecordBatch.from_pydict(
            {
                # Spans are dealt out by their place; their content is never compared.
                "gram": _as_signed(np.append(gram[earliest], none + start.astype(np.uint64) * _A)),
                "content": _as_signed(np.append(content[earliest], none)),
                "key": keys[doc] if len(doc) else np.zeros(0, np.int64),
                "start": np.append(first[earliest], start) - begins[doc],
                "size": np.append((last - first)[earliest] + width, start - end),
            }
        )

    return docs.mapInArrow(cut, "gram long, content long, key long, start long, size long")


def _common_grams(docs: DataFrame, width: int) -> np.ndarray:
    """Hashes of grams that stand in very many different blocks, estimated from a sample of documents.

    They only steer how blocks are dealt out; results do not depend on them.
    """
    most = max(100, CROWDED * 100 // width)
    rate = min(max(1, docs.count() // 4_000), max(1, most // 25))
    sample = docs.where(F.pmod(F.xxhash64("key"), F.lit(rate)) == 0)
    seen = _blocks(sample, width, np.zeros(0, np.uint64)).where("size > 0")
    # At most one gram in so many blocks can pass, so the list stays small.
    crowded = seen.groupBy("gram").agg(F.countDistinct("content").alias("n")).where(F.col("n") * rate > most)
    return np.sort(crowded.toPandas()["gram"].to_numpy(np.int64).view(np.uint64))


def _compare(blocks: DataFrame, width: int) -> DataFrame:
    """Covered spans (key, start, end) of blocks with text that share grams."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held.append(table)
            size += table.nbytes
            if size < SHARD_BYTES:
                continue
            table = pa.concat_tables(held).combine_chunks()
            grams = table.column("gram").to_numpy()
            whole = int(np.argmax(grams == grams[-1]))  # the last gram may go on in the next batch
            if whole:
                yield from in_shards(table.slice(0, whole))
            held, size = [table.slice(whole)], 0
        if held:
            yield from in_shards(pa.concat_tables(held).combine_chunks())

    def in_shards(table: pa.Table) -> Iterator[pa.RecordBatch]:
        grams, size = table.column("gram").to_numpy(), table.column("size").to_numpy()
        new = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        shard = (np.cumsum(size) - size)[new] // SHARD_BYTES
        cuts = [0, *new[1:][shard[1:] != shard[:-1]].tolist(), len(grams)]
        for a, b in zip(cuts, cuts[1:]):
            yield compare(table.slice(a, b - a))

    def compare(table: pa.Table) -> pa.RecordBatch:
        key, start = table.column("key").to_numpy(), table.column("start").to_numpy()
        text = np.frombuffer(BETWEEN.join(table.column("text").to_pylist()) + BETWEEN, np.uint8)
        size = table.column("size").to_numpy()
        begins = np.cumsum(size + 1) - size - 1
        order = suffix_array(text)
        shared = common_prefixes(text, order)[order]
        group = np.cumsum(shared < width)
        block = np.repeat(np.arange(len(size)), size + 1)[order]
        offset = order - begins[block]
        window = offset + width <= size[block]
        group, block, offset = group[window], block[window], offset[window]
        age = np.empty(len(key), np.int64)
        age[np.lexsort((start, key))] = np.arange(len(key))
        place = age[block] << 32 | offset
        new = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, np.int64)
        oldest = np.repeat(np.minimum.reduceat(place, new), np.diff(new, append=len(group))) if len(new) else place
        later = place > oldest
        owner, begin, end = covered_spans(block[later], offset[later], offset[later] + width)
        return pa.RecordBatch.from_pydict(
            {"key": key[owner], "start": start[owner] + begin, "end": start[owner] + end}
        )

    ordered = blocks.repartition("gram").sortWithinPartitions("gram")
    return ordered.mapInArrow(shards, "key long, start long, end long")


def _whole_characters(text: memoryview, start: int, end: int) -> tuple[int, int]:
    """The part of a span that holds whole UTF-8 characters."""
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 100, as_text: bool = False) -> DataFrame:
    """Each document without the bytes that a repeated window covers.

    A window of ``width`` bytes is repeated when the same bytes start earlier, in a smaller key or further ahead in
    the same document.  Returns ``key``, n_bytes, spans (array of start and end, maximal and in order) and kept
    (binary; with ``as_text`` a string, in which characters covered in part stay whole).  Null texts count as empty, rows with a null key are left out, and of rows that
    share a key the smallest text counts.  ``width`` is 32 to 65,536.
    """
    if not 32 <= width <= 1 << 16:
        raise ValueError("width must be from 32 to 65536")
    prepare_workers(docs.sparkSession)
    known = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    known = one_row_a_key(known.where(F.col("key").isNotNull()), "key")
    blocks = _blocks(known, width, _common_grams(known, width))
    same_gram = Window.partitionBy("gram")
    same_content = Window.partitionBy("gram", "content").orderBy("key", "start")
    ranked = blocks.select(
        "*",
        F.row_number().over(same_content).alias("nth"),
        (F.min("content").over(same_gram) != F.max("content").over(same_gram)).alias("differ"),
    ).where("size < 0 OR nth > 1 OR differ")
    ranked = written(ranked.select("gram", "key", "start", "size", (F.col("nth") == 1).alias("compare")))
    is_span = (F.col("size") < 0) | ~F.col("compare")
    spans = ranked.where(is_span).select("key", "start", (F.col("start") + F.abs("size")).alias("end"))
    wanted = (
        ranked.where(~is_span).groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "size", "gram"))).alias("wanted"))
    )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            lists = batch.column("wanted")
            counts = np.diff(lists.offsets.to_numpy())
            parts = lists.flatten()
            start, size, gram = (parts.field(n).to_numpy() for n in range(3))
            at, texts = 0, []
            for text, n in zip(batch.column("text"), counts):
                own = memoryview(text.as_buffer())
                texts += [bytes(own[a : a + b]) for a, b in zip(start[at : at + n].tolist(), size[at : at + n].tolist())]
                at += n
            yield pa.RecordBatch.from_pydict(
                {"gram": gram, "key": np.repeat(keys, counts), "start": start, "size": size, "text": pa.array(texts, pa.binary())}
            )

    with_text = known.join(wanted, "key").select("key", "text", "wanted").mapInArrow(
        fetch, "gram long, key long, start long, size long, text binary"
    )
    every = spans.union(_compare(with_text, width)).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    kind = pa.string() if as_text else pa.binary()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("spans")
            counts = np.diff(lists.offsets.to_numpy())
            owner, start, end = covered_spans(
                np.repeat(np.arange(len(batch)), counts), *(lists.flatten().field(n).to_numpy() for n in range(2))
            )
            bounds = np.searchsorted(owner, np.arange(len(batch) + 1))
            kept = []
            for i, text in enumerate(batch.column("text")):
                own, at, parts = memoryview(text.as_buffer()), 0, []
                for a, b in zip(start[bounds[i] : bounds[i + 1]].tolist(), end[bounds[i] : bounds[i + 1]].tolist()):
                    if as_text:
                        a, b = _whole_characters(own, a, b)
                    parts.append(own[at:a])
                    at = b
                kept.append(b"".join([*parts, own[at:]]))
            spans = pa.ListArray.from_arrays(
                pa.array(bounds, pa.int32()), pa.StructArray.from_arrays([pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["start", "end"])
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([len(t.as_buffer()) for t in batch.column("text")], pa.int64()), spans, pa.array(kept, pa.binary()).cast(kind)],
                names=["key", "n_bytes", "spans", "kept"],
            )

    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return (
        known.join(every, "key", "left")
        .select("key", "text", F.coalesce("spans", none).alias("spans"))
        .mapInArrow(cut, f"key long, n_bytes long, spans array<struct<start:bigint,end:bigint>>, kept {kind}")
        .withColumnRenamed("key", key)
    )
