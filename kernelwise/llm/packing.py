"""Packing tokenised examples into training sequences under several limits.

Vector bin packing: an example takes tokens, one segment and loss-bearing
tokens of a sequence.  Of the examples that fit, the one whose demand has
the largest dot product with the room left goes in next, so that scarce room
is kept for those that need it.  When nothing fits, one example is cut to fill the room.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kernelwise.llm.tables import prepare_workers
from kernelwise.llm.tokens import encoder, text_chunks


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


#: Examples that wait for a place at a time; more fill tighter and take longer.
POOL = 512


class Packer:
    """Places examples one pool at a time; a piece is (example, start, length, sequence, offset)."""

    def __init__(self, limits: Limits, first_sequence: int = 0):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.float64)
        self.sequence = first_sequence
        # Of each waiting example: its number, next token, tokens left, and where its loss starts.
        self.waiting = np.zeros((0, 4), np.int64)
        self.pieces: list[tuple[int, int, int, int, int]] = []

    def add(self, examples: np.ndarray) -> None:
        self.waiting = np.concatenate([self.waiting, examples])

    @staticmethod
    def _demand(rows: np.ndarray) -> np.ndarray:
        loss = np.clip(rows[:, 1] + rows[:, 2] - np.maximum(rows[:, 1], rows[:, 3]), 0, None)
        return np.stack([rows[:, 2], np.ones(len(rows), np.int64), loss], 1).astype(np.float64)

    def _cut(self, row: np.ndarray, room: np.ndarray) -> int:
        """The most tokens of an example, from its next one on, that the room takes."""
        free = max(0, int(row[3] - row[1]))
        return int(min(row[2], room[0], free + room[2]))

    def fill(self, keep: int = 0) -> None:
        """Fill sequences until at most ``keep`` examples wait; more wait if they would leave room in a sequence."""
        rows = self.waiting
        demand = self._demand(rows)
        weighted = demand / self.limits**2
        alive = np.ones(len(rows), bool)
        left = len(rows)
        while left > keep and (not keep or demand[alive, 0].sum() >= self.limits[0]):
            room, offset = self.limits.copy(), 0
            while left and room[0] > 0 and room[1] > 0:
                fits = alive & (demand <= room).all(1)
                if room[1] == 1:  # the last segment should use up the tokens
                    fits &= demand[:, 0] == room[0]
                if fits.any():
                    i = int(np.where(fits, weighted @ room, -1.0).argmax())
                    take = int(rows[i, 2])
                else:
                    i = int(np.where(alive, demand[:, 0], -1.0).argmax())
                    take = self._cut(rows[i], room)
                    if not take:
                        break
                self.pieces.append((int(rows[i, 0]), int(rows[i, 1]), take, self.sequence, offset))
                offset += take
                start, loss_start = int(rows[i, 1]), int(rows[i, 3])
                room -= take, 1, max(0, start + take - max(start, loss_start))
                rows[i, 1] += take
                rows[i, 2] -= take
                if rest := int(rows[i, 2]):
                    start += take
                    demand[i] = rest, 1, max(0, start + rest - max(start, loss_start))
                    weighted[i] = demand[i] / self.limits**2
                else:
                    alive[i] = False
                    left -= 1
            self.sequence += 1
        self.waiting = rows[alive]


def pack_texts(
    docs: DataFrame,
    vocabulary: str,
    key: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
    end_id: int = 0,
    limits: Limits = Limits(),
) -> DataFrame:
    """Pieces of every tokenised example, each with its place in a sequence.

    Columns: ``key``, start and length (in the example's ids), ids (their bytes
    as little-endian unsigned 32-bit numbers), example_tokens, sequence_id and
    offset.  An example is ``prompt`` (if given; it bears no loss), then ``text``,
    then ``end_id``.  Null texts count as empty and give the end id alone;
    repeated rows are examples of their own; other columns are left out.  Sequences never span
    input partitions, so nothing is shuffled and a lost task is redone alone.
    """
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("every limit must be at least 1")
    prepare_workers(docs.sparkSession)
    source = docs.select(
        F.col(key).alias("key"),
        (F.col(prompt) if prompt else F.lit("")).alias("prompt"),
        F.col(text).alias("text"),
    )
    key_type = source.schema["key"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        packer = Packer(limits, TaskContext.get().partitionId() << 33)
        held: dict[int, tuple[object, np.ndarray]] = {}
        count = 0

        def out() -> pa.RecordBatch:
            waits = set(packer.waiting[:, 0].tolist())
            pieces, packer.pieces = packer.pieces, []
            own = [held[p[0]] for p in pieces]
            columns = list(zip(*pieces)) or [()] * 5
            batch = pa.RecordBatch.from_arrays(
                [
                    pa.array([k for k, _ in own], key_field.type),
                    pa.array(columns[1], pa.int64()),
                    pa.array(columns[2], pa.int64()),
                    pa.array([ids[p[1] : p[1] + p[2]].tobytes() for p, (_, ids) in zip(pieces, own)], pa.binary()),
                    pa.array([len(ids) for _, ids in own], pa.int64()),
                    pa.array(columns[3], pa.int64()),
                    pa.array(columns[4], pa.int64()),
                ],
                names=["key", "start", "length", "ids", "example_tokens", "sequence_id", "offset"],
            )
            for i in [i for i in held if i not in waits]:
                del held[i]
            return batch

        for batch in batches:
            key_field = batch.schema.field("key")
            keys = batch.column("key").to_pylist()
            prompts = batch.column("prompt").to_pylist() if prompt else None
            for first, texts in text_chunks(batch.column("text").to_pylist()):
                ids, at = encode(texts)
                lead = np.zeros(len(texts), np.int64)
                if prompts:
                    lead_ids, lead_at = encode([p or "" for p in prompts[first : first + len(texts)]])
                    lead = np.diff(lead_at)
                rows = []
                for i in range(len(texts)):
                    parts = [lead_ids[lead_at[i] : lead_at[i + 1]]] if prompts else []
                    own = np.concatenate([*parts, ids[at[i] : at[i + 1]], [end_id]]).astype("<u4")
                    held[count] = keys[first + i], own
                    rows.append((count, 0, len(own), lead[i]))
                    count += 1
                for a in range(0, len(rows), POOL):
                    packer.add(np.array(rows[a : a + POOL], np.int64))
                    packer.fill(keep=POOL // 2)
                yield out()
        if held:
            packer.fill()
            yield out()

    packed = source.mapInArrow(
        pack,
        f"key {key_type}, start long, length long, ids binary, example_tokens long, sequence_id long, offset long",
    )
    return packed.withColumnRenamed("key", key)
