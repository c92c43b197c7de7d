"""Token ids in Arrow stream files of equal-length sequences.

Every record batch holds ``ids``, a fixed-size list per sequence, with two bit
masks of the same shape: ``used`` is false on padding and ``last`` marks the
final token of a document. Buffers are plain arrays at fixed strides, so a
memory-mapped file gives any sequence without copying (:func:`open_sequences`).
``documents`` names the documents that end in a sequence, in order.

Each task writes one file for a range of document ids under a name of its own
and reports it; only reported files belong to the data set, so a task that is
run again leaves at most an unused file. The last sequence of a file is padded.

Defined cases: a null text counts as empty; an empty text has only its end id;
a null document id sorts first; repeated ids keep all their rows; an empty
table gives no files and no rows; a text may span any number of sequences.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrum.llm.encoding import encoder, id_type
from centrum.session import write_table

FILES = "part int, file string, n_sequences bigint, n_tokens bigint, n_documents bigint"
DOCUMENTS = "part int, doc_id bigint, at bigint, n_tokens bigint, ids_crc32 bigint"


def schema_of(length: int, dtype: str) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(np.dtype(dtype)), length)),
                      ("used", pa.list_(pa.bool_(), length)), ("last", pa.list_(pa.bool_(), length)),
                      ("documents", pa.list_(pa.int64()))])


class SequenceWriter:
    """Cuts a stream of documents into sequences and writes them batch by batch."""

    def __init__(self, sink, length: int, dtype: str, batch_rows: int):
        self.length, self.dtype, self.room = length, dtype, length * batch_rows
        self.schema = schema_of(length, dtype)
        self.stream = pa.ipc.new_stream(sink, self.schema)
        self.held: list[np.ndarray] = []
        self.ends: list[tuple[int, int | None]] = []
        self.size = self.sequences = self.tokens = self.documents = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.held.append(ids.astype(self.dtype))
        self.size += len(ids)
        self.tokens += len(ids)
        self.documents += 1
        self.ends.append((self.size - 1, doc_id))
        if self.size >= self.room:
            self._write(self.size // self.length * self.length)

    def _write(self, size: int) -> None:
        """Write the first ``size`` held tokens, padded to whole sequences."""
        flat = np.concatenate(self.held)
        rows = -(-size // self.length)
        ids, used, last = (np.zeros(rows * self.length, dtype=t) for t in (self.dtype, bool, bool))
        ids[:size], used[:size] = flat[:size], True
        ended = [e for e in self.ends if e[0] < size]
        at = np.asarray([e[0] for e in ended], dtype=np.int64)
        last[at] = True
        offsets = np.searchsorted(at, np.arange(rows + 1) * self.length).astype(np.int32)
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, used, last)]
        columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array([e[1] for e in ended], pa.int64())))
        self.stream.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))
        self.sequences += rows
        self.held, self.ends = [flat[size:]], [(p - size, d) for p, d in self.ends[len(ended):]]
        self.size -= min(size, self.size)

    def close(self) -> None:
        if self.size:
            self._write(self.size)
        self.stream.close()


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int, length: int = 2048,
                      batch_rows: int = 256) -> DataFrame:
    """Encode ``docs`` (doc_id, text) in ascending ``doc_id`` order; return the table of files."""
    from pyspark import TaskContext

    dtype = id_type(vocabulary)
    end = np.asarray([end_id], dtype="<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        encode, writer, part = encoder(vocabulary).encode, None, TaskContext.get().partitionId()
        for batch in batches:
            if writer is None and batch.num_rows:
                name = f"sequences-{part:06d}-{uuid.uuid4().hex}.arrows"
                store, folder = fs.FileSystem.from_uri(path)
                store.create_dir(folder, recursive=True)
                sink = store.open_output_stream(f"{folder}/{name}")
                writer = SequenceWriter(sink, length, dtype, batch_rows)
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                writer.add(doc_id, np.frombuffer(encode(text.as_py()) + end, dtype="<u4"))
        if writer:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [name],
                                              "n_sequences": [writer.sequences], "n_tokens": [writer.tokens],
                                              "n_documents": [writer.documents]})

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    files = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, FILES)
    return write_table(files, f"{path}/files")


def open_sequences(path: str) -> pa.Table:
    """A local token file as a memory-mapped table; ``table["ids"]`` holds views, not copies."""
    return pa.ipc.open_stream(pa.memory_map(path)).read_all()


def documents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(document id, tokens of the file before it, its ids) for every document of one token file."""
    pieces: list[np.ndarray] = []
    begin = 0
    for batch in batches:
        ids, used, last = (batch[c].flatten().to_numpy(zero_copy_only=False) for c in ("ids", "used", "last"))
        names = iter(batch["documents"].flatten().to_pylist())
        done = 0
        for end in np.flatnonzero(last) + 1:
            whole = np.concatenate([*pieces, ids[done:end]]).astype("<u4")
            yield next(names), begin, whole
            begin, done, pieces = begin + len(whole), end, []
        pieces.append(ids[done:][used[done:]])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document, read back from the files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the tokens of all documents before it: those earlier in its
    file, and the totals of earlier files from the table of files.
    """
    files = spark.read.schema(FILES).parquet(f"{path}/files")
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    starts = files.select("part", before.alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            for part, name in zip(batch["part"].to_pylist(), batch["file"].to_pylist()):
                with store.open_input_stream(f"{folder}/{name}") as source:
                    rows = [(part, doc_id, at, len(ids), zlib.crc32(ids.tobytes()))
                            for doc_id, at, ids in documents_of(iter(pa.ipc.open_stream(source)))]
                kinds = (pa.int32(), *[pa.int64()] * 4)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                                 names=["part", "doc_id", "at", "n_tokens", "ids_crc32"])

    count = max(1, files.count())
    found = files.select("part", "file").repartitionByRange(count, "part").mapInArrow(read, DOCUMENTS)
    return (found.join(starts, "part")
            .select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"))
