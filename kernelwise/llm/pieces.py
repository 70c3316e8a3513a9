"""Sampled segmentations of texts into SentencePiece vocabulary pieces.

Forward filtering sums the probability of every way to cut a word up to each
character; backward sampling then draws pieces from the end of the word to its start.  Draws are hashes of the
row's key and the place in the text, so a row gets the same segmentation wherever and however often it is computed.
Characters without a piece fall back to bytes, which keeps decoding lossless.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kernelwise.llm.tables import prepare_workers
from kernelwise.llm.tokens import text_chunks

SPACE = "\u2581"
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Stands for a literal SPACE character in a text, which no piece may match.
_NO_PIECE = 0x110001
_FILTER_BITS = 20
#: Characters segmented at a time, which bounds a worker's memory.
RUN_CHARS = 150_000


@dataclass(frozen=True)
class Pieces:
    """A vocabulary for sampling: pieces by ascending hash, and the bytes that each id stands for."""

    hashes: np.ndarray
    ids: np.ndarray
    log_probability: np.ndarray
    longest: int
    byte_ids: np.ndarray
    byte_log_probability: float
    content: list[bytes]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _next_hash(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (hashes + codes + np.uint64(1)) * _STEP


def piece_vocabulary(path: str | None = None, sharpness: float = 1.5) -> Pieces:
    """Read a SentencePiece model with byte fallback, by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.

    Merge-based models score pieces by rank alone, so a piece's probability falls with the
    ``sharpness``-th power of its rank, as word frequencies do.
    """
    import sentencepiece

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    every = range(model.get_piece_size())
    usual = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    usual = [i for i in usual if SPACE not in model.id_to_piece(i)[1:]]  # pieces lie within words
    usual.sort(key=lambda i: (-model.get_score(i), i))
    names = [model.id_to_piece(i) for i in usual]
    hashes = np.zeros(len(names), np.uint64)
    for n in range(longest := max(map(len, names))):
        has = np.array([len(p) > n for p in names])
        hashes[has] = _next_hash(hashes[has], np.array([ord(p[n]) for p in names if len(p) > n], np.uint64))
    log_probability = -sharpness * np.log(np.arange(len(names)) + 2.0)
    order = np.argsort(hashes)
    byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in every if model.is_byte(i)}
    if len(byte_ids) < 256:
        raise ValueError(f"{path} has no piece for every byte")
    content = [model.id_to_piece(i).replace(SPACE, " ").encode() for i in every]
    for value, i in byte_ids.items():
        content[i] = bytes([value])
    return Pieces(
        hashes[order], np.array(usual)[order], log_probability[order], longest,
        np.array([byte_ids[b] for b in range(256)]), float(log_probability[-1]), content,
    )


def _lattice(pieces: Pieces, words: list[str]):
    """Pieces that fit into distinct words, by the node at their end: start node, piece (or -1), and the odds to draw them."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.repeat(np.cumsum(sizes), sizes)
    depth = np.arange(len(codes)) - ends + np.repeat(sizes, sizes)
    codes[(codes == ord(SPACE)) & (depth > 0)] = _NO_PIECE
    maybe = np.zeros(1 << _FILTER_BITS, bool)
    maybe[pieces.hashes >> np.uint64(64 - _FILTER_BITS)] = True
    starts, stops, found = [], [], []
    at, hashes = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
    covered = np.zeros(len(codes), bool)
    for n in range(pieces.longest):
        inside = at + n < ends[at]
        at, hashes = at[inside], hashes[inside]
        hashes = _next_hash(hashes, codes[at + n])
        likely = np.flatnonzero(maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
        place = np.minimum(np.searchsorted(pieces.hashes, hashes[likely]), len(pieces.hashes) - 1)
        real = pieces.hashes[place] == hashes[likely]
        starts.append(at[likely[real]])
        stops.append(starts[-1] + n)
        found.append(place[real])
        if not n:
            covered[starts[0]] = True
    bare = np.flatnonzero(~covered)
    start, stop = np.concatenate([*starts, bare]), np.concatenate([*stops, bare])
    piece = np.concatenate([*found, np.full(len(bare), -1)])
    weight = np.where(piece >= 0, pieces.log_probability[piece], 2 * pieces.byte_log_probability)
    order = np.lexsort((start, stop, depth[stop]))
    start, stop, piece, weight = start[order], stop[order], piece[order], weight[order]
    # total[i + 1]: log of the summed probability of all ways to cut a word up to character i.
    total = np.zeros(len(codes) + 1)
    level = np.flatnonzero(np.append(True, np.diff(depth[stop]) > 0)).tolist() if len(stop) else []
    for a, b in zip(level, [*level[1:], len(stop)]):
        so_far = np.where(depth[start[a:b]] > 0, total[start[a:b]], 0.0) + weight[a:b]
        node = np.flatnonzero(np.append(True, np.diff(stop[a:b]) != 0))
        top = np.maximum.reduceat(so_far, node)
        count = np.diff(np.append(node, b - a))
        total[stop[a:b][node] + 1] = top + np.log(np.add.reduceat(np.exp(so_far - np.repeat(top, count)), node))
        weight[a:b] = so_far
    odds = np.exp(weight - total[stop + 1])
    order = np.argsort(stop, kind="stable")
    start, stop, piece = start[order], stop[order], piece[order]
    upto = np.cumsum(odds[order])
    first = np.flatnonzero(np.append(True, np.diff(stop) != 0)) if len(stop) else np.zeros(0, np.int64)
    before = np.append(0, upto)[first]
    node = np.cumsum(np.append(0, np.diff(stop) != 0)) if len(stop) else stop
    upto = np.minimum(upto - before[node], 1) + stop
    upto[np.append(first[1:], len(stop)) - 1] = stop[np.append(first[1:], len(stop)) - 1] + 1.0
    return start, piece, upto, depth, np.cumsum(sizes) - 1, codes


def segment(pieces: Pieces, texts: list[str], seeds: np.ndarray) -> list[np.ndarray]:
    """A sampled segmentation (piece ids) of each text; empty texts have no pieces."""
    codes_of: dict[str, int] = {}
    words, counts = [], []
    for text in texts:
        own = text.split(" ") if text else []
        words += own
        counts.append(len(own))
    for word in words:
        codes_of.setdefault(word, len(codes_of))
    start, piece, upto, depth, last, codes = _lattice(pieces, [SPACE + w for w in codes_of])
    which = np.fromiter(map(codes_of.__getitem__, words), np.int64, len(words))
    text_of = np.repeat(np.arange(len(texts)), counts)
    length = depth[last[which]] + 1
    begins = np.cumsum(length) - length
    text_begins = np.append(begins, length.sum())[np.cumsum(counts) - counts]
    seed = _mixed(np.asarray(seeds).astype(np.int64).view(np.uint64))
    live, node = np.arange(len(words)), last[which]
    places, edges = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(live):
        place = begins[live] + depth[node]
        text = text_of[live]
        draw = _mixed(seed[text] + (place - text_begins[text]).astype(np.uint64) * _STEP)
        edge = np.searchsorted(upto, node + (draw >> np.uint64(24)) * 2.0**-40, "right")
        places.append(begins[live] + depth[start[edge]])
        edges.append(edge)
        on = depth[start[edge]] > 0
        live, node = live[on], start[edge][on] - 1
    place, edge = np.concatenate(places), np.concatenate(edges)
    order = np.argsort(place)
    place, edge = place[order], edge[order]
    ids = np.where(piece[edge] >= 0, pieces.ids[piece[edge]], -1)
    bare = np.flatnonzero(ids < 0)
    if len(bare):
        as_bytes = [
            (SPACE if c == _NO_PIECE else chr(c)).encode() for c in codes[start[edge[bare]]].tolist()
        ]
        repeat = np.ones(len(ids), np.int64)
        repeat[bare] = [len(b) for b in as_bytes]
        ids, place = np.repeat(ids, repeat), np.repeat(place, repeat)
        ids[ids < 0] = pieces.byte_ids[np.frombuffer(b"".join(as_bytes), np.uint8)]
    return np.split(ids.astype(np.int32), np.searchsorted(place, text_begins[1:]))


def sample_pieces(pieces: Pieces, text: Column, key: Column) -> Column:
    """Array of piece ids of each text, drawn by the row's ``key``; null counts as empty."""

    def sample(series: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, seeds in series:
            ids = []
            for first, run in text_chunks(texts.tolist(), RUN_CHARS):
                ids += segment(pieces, run, seeds.to_numpy()[first : first + len(run)])
            yield pd.Series(ids, dtype=object)

    return F.pandas_udf(sample, "array<int>")(text, F.xxhash64(key))


def _joined(content: np.ndarray, ids: np.ndarray) -> str:
    return b"".join(content[ids].tolist()).decode("utf-8", "replace")[1:]


def segment_rows(df: DataFrame, pieces: Pieces, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ids (a sampled segmentation drawn by the key) and lossless (whether the ids give back the text).

    Null texts count as empty and have no pieces.  Repeated rows are segmented alike; other columns are left out.
    One worker does both steps and hands on a short run of texts at a time, whatever the batches' size.
    """
    prepare_workers(df.sparkSession)
    source = df.select(F.col(key).alias("key"), F.xxhash64(key).alias("seed"), F.col(text).alias("text"))

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content = np.array(pieces.content, object)
        for batch in batches:
            seeds = batch.column("seed").to_numpy()
            for first, texts in text_chunks(batch.column("text").to_pylist(), RUN_CHARS):
                ids = segment(pieces, texts, seeds[first : first + len(texts)])
                starts = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lossless = [_joined(content, own) == t for own, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("key").slice(first, len(texts)),
                        pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate(ids))),
                        pa.array(lossless, pa.bool_()),
                    ],
                    names=["key", "ids", "lossless"],
                )

    key_type = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(both, f"key {key_type}, ids array<int>, lossless boolean").withColumnRenamed("key", key)


def text_of_pieces(pieces: Pieces, ids: Column) -> Column:
    """The text that piece ids stand for; null for null."""
    content = np.array(pieces.content, object)

    def decode(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in series:
            yield pd.Series(
                [None if r is None else _joined(content, r) for r in rows],
                dtype=object,
            )

    return F.pandas_udf(decode, "string")(ids)
