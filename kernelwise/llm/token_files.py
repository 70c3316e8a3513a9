"""Token ids in Arrow stream files of equal-length sequences.

A file holds batches of fixed-size lists: the ids of a sequence, and a mask with one bit
for each of them, set for tokens and clear for padding.  All batches but the last have the
same number of sequences, so a memory-mapped file gives any sequence without copying.
A second stream beside it names the documents in order, with their sizes.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kernelwise.llm.tables import prepare_workers, written
from kernelwise.llm.tokens import encoder, text_chunks
from kernelwise.session import output_dir

SEQUENCE = 1024
#: Sequences in a batch.
BATCH = 256


def _open(url: str) -> tuple[pa.fs.FileSystem, str]:
    """File system and path of a folder or file, local or remote."""
    if re.match(r"file:/(?!/)", url):
        url = "file://" + url[5:]
    return pa.fs.FileSystem.from_uri(url)


class SequenceFile:
    """Random access to the sequences of one file; local files are memory-mapped and never copied."""

    def __init__(self, url: str):
        files, path = _open(url)
        source = pa.memory_map(path) if isinstance(files, pa.fs.LocalFileSystem) else files.open_input_file(path)
        self.batches = list(pa.ipc.open_stream(source))
        self.per_batch = len(self.batches[0]) if self.batches else 1

    def __len__(self) -> int:
        return sum(map(len, self.batches))

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Ids and mask (true for tokens, false for padding) of a sequence; both are views into the file."""
        batch, row = self.batches[i // self.per_batch], i % self.per_batch
        size = batch.schema.field(0).type.list_size
        ids, mask = (batch.column(n).values.slice(row * size, size) for n in (0, 1))
        return ids.to_numpy(), mask


class _Writer:
    """Cuts a run of ids into sequences and batches."""

    def __init__(self, sink, kind: pa.DataType, length: int):
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.stream = pa.ipc.new_stream(sink, self.schema)
        self.length, self.rest = length, np.zeros(0, kind.to_pandas_dtype())

    def add(self, ids: np.ndarray) -> None:
        ids = np.concatenate([self.rest, ids.astype(self.rest.dtype)])
        step = self.length * BATCH
        whole = len(ids) // step * step
        for a in range(0, whole, step):
            self._write(ids[a : a + step])
        self.rest = ids[whole:]

    def close(self) -> None:
        """Write what is left, with padding."""
        if len(self.rest):
            self._write(self.rest)
        self.stream.close()

    def _write(self, ids: np.ndarray) -> None:
        padding = -len(ids) % self.length
        columns = [np.pad(ids, (0, padding)), np.repeat([True, False], [len(ids), padding])]
        arrays = [pa.FixedSizeListArray.from_arrays(pa.array(values), self.length) for values in columns]
        self.stream.write_batch(pa.record_batch(arrays, self.schema))


def write_token_files(
    docs: DataFrame, vocabulary: str, folder: str, key: str = "doc_id", text: str = "text", end_id: int = 0, length: int = SEQUENCE
) -> DataFrame:
    """Write all documents' ids in ascending order of ``key``; returns part, file, documents, tokens, first_token.

    Null texts count as empty and give the end id alone; rows with a null key come first, rows that share a key
    follow each other by text.  ``folder`` must be new and shared by all executors.  A task writes under a name of
    its own and renames the finished file, so a repeated task does no harm.
    """
    prepare_workers(docs.sparkSession)
    largest = max(end_id, encoder(vocabulary).tokenizer.get_vocab_size() - 1)
    kind = pa.uint16() if largest < 1 << 16 else pa.uint32()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, attempt = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
        files, root = _open(folder)
        files.create_dir(root)
        encode = encoder(vocabulary).encode
        names = [f"{root}/part-{part:06d}{end}.arrow" for end in ("", "-documents")]
        own = [f"{name}.{attempt}" for name in names]
        documents = tokens = 0
        writer = index = None
        for batch in batches:
            if writer is None:
                sinks = [files.open_output_stream(name) for name in own]
                writer = _Writer(sinks[0], kind, length)
                index = pa.ipc.new_stream(sinks[1], pa.schema([("key", batch.schema.field("key").type), ("tokens", pa.int64())]))
            for first, texts in text_chunks(batch.column("text").to_pylist()):
                ids, at = encode(texts)
                writer.add(np.insert(ids, at[1:], end_id))
                sizes = np.diff(at) + 1
                index.write_batch(
                    pa.record_batch([batch.column("key").slice(first, len(texts)), pa.array(sizes)], names=["key", "tokens"])
                )
                documents, tokens = documents + len(texts), tokens + int(sizes.sum())
        if writer is not None:
            writer.close()
            index.close()
            for sink, name, final in zip(sinks, own, names):
                sink.close()
                files.move(name, final)
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "file": [f"{folder}/{names[0].rpartition('/')[2]}"], "documents": [documents], "tokens": [tokens]}
            )

    ordered = (
        docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        .repartitionByRange("key")
        .sortWithinPartitions("key", "text")
    )
    files = written(ordered.mapInArrow(write, "part long, file string, documents long, tokens long"))
    # One row a file: the running sum needs no more than one task.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first_token", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, key: str = "doc_id", key_type: str = "bigint") -> DataFrame:
    """Documents of the written files: ``key``, start (ids of all documents before), ids (bytes as little-endian unsigned 32-bit numbers)."""
    prepare_workers(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for url, start in zip(batch.column("file").to_pylist(), batch.column("first_token").to_pylist()):
                yield from documents(url, start)

    def documents(url: str, start: int) -> Iterator[pa.RecordBatch]:
        system, path = _open(re.sub(r"\.arrow$", "-documents.arrow", url))
        with system.open_input_stream(path) as source:
            index = pa.ipc.open_stream(source).read_all()
        keys, ends = index.column("key"), np.cumsum(index.column("tokens").to_numpy())
        # Ids from token ``first`` of the file on; documents before number ``done`` are out.
        ids, first, done = np.zeros(0, "<u4"), 0, 0
        for part in SequenceFile(url).batches:
            flat, mask = (part.column(n).flatten().to_numpy(zero_copy_only=False) for n in (0, 1))
            ids = np.append(ids, flat[mask].astype("<u4"))
            until = int(np.searchsorted(ends, first + len(ids), side="right"))
            if until == done:
                continue
            cuts = np.append(first, ends[done:until]) - first
            yield pa.RecordBatch.from_arrays(
                [
                    keys.slice(done, until - done).combine_chunks(),
                    pa.array(start + first + cuts[:-1]),
                    pa.array([ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                ],
                names=["key", "start", "ids"],
            )
            ids, first, done = ids[cuts[-1] :], first + int(cuts[-1]), until
        if len(ids) or done < len(ends):
            raise ValueError(f"{url}: it does not hold the documents that its index names")

    # A given number of partitions keeps adaptive execution from reading many files in one task.
    each = files.select("file", "first_token").repartition(max(1, files.count()))
    return each.mapInArrow(read, f"key {key_type}, start long, ids binary").withColumnRenamed("key", key)


def token_file_round_trip(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write documents to files in a new folder beside the checkpoints and read them back from there."""
    files = write_token_files(docs, vocabulary, output_dir(docs.sparkSession, "tokens"), key, text)
    return read_token_files(files, key, docs.schema[key].dataType.simpleString())
