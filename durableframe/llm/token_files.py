"""Token ids in Arrow files of equal-length sequences.

A data file holds batches with two fixed-size-list columns: ``ids`` and ``mask``, whose last sequence is padded and
masked out.  Lists of one size lie in one flat buffer, so a memory-mapped reader takes any sequence, or any document,
without copying or decoding.  An index file beside it has the documents: id, position of the first token, and length.

Documents are written in ascending id order over all files.  A manifest with one row per file gives their order and
sizes; files left over by failed tasks are in no manifest.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from ..session import materialize, ship_package
from .encoding import encoder, values
from .storage import create, open_random

#: Sequences per record batch.
BATCH_ROWS = 512
INDEX = pa.schema([("doc_id", pa.int64()), ("position", pa.int64()), ("length", pa.int64())])


class SequenceWriter:
    """Cuts a stream of ids into sequences and writes them in batches."""

    def __init__(self, uri: str, kind: np.dtype, length: int):
        self.kind, self.length, self.written, self.held, self.n_held = kind, length, 0, [], 0
        self.file = create(uri)
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.writer = pa.ipc.new_file(self.file, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids.astype(self.kind))
        self.n_held += len(ids)
        self.written += len(ids)
        if self.n_held >= BATCH_ROWS * self.length:
            flat = np.concatenate(self.held)
            whole = len(flat) - len(flat) % (BATCH_ROWS * self.length)
            for start in range(0, whole, BATCH_ROWS * self.length):
                self._write(flat[start:start + BATCH_ROWS * self.length], BATCH_ROWS * self.length)
            self.held, self.n_held = [flat[whole:]], len(flat) - whole

    def _write(self, ids: np.ndarray, real: int) -> None:
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, np.arange(len(ids)) < real)]
        self.writer.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if self.n_held:
            flat = np.concatenate(self.held)
            self._write(np.pad(flat, (0, -len(flat) % self.length)), len(flat))
        self.writer.close()
        self.file.close()


class SequenceReader:
    """Random access to the ids of one data file."""

    def __init__(self, uri: str):
        self.reader = pa.ipc.open_file(open_random(uri))
        self.length = self.reader.schema.field("ids").type.list_size
        self.at, self.flat = -1, np.empty(0)

    def take(self, position: int, count: int) -> np.ndarray:
        """``count`` ids from ``position``; a view of the file unless they cross a batch."""
        parts, size = [], BATCH_ROWS * self.length
        while count > 0:
            if position // size != self.at:
                self.at = position // size
                self.flat = self.reader.get_batch(self.at).column("ids").values.to_numpy()
            part = self.flat[position % size:position % size + count]
            parts.append(part)
            position, count = position + len(part), count - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [self.flat[:0]])


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = 1, length: int = 2048) -> DataFrame:
    """Write the token ids of all documents and return the manifest: (part, data, index, n_tokens, start).

    Every document ends with ``end_id``, so null and empty texts have one token.  Ids take two bytes when the
    vocabulary allows.  Rows with equal ids are ordered by text; null ids come first.
    """
    ship_package(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(tokenizer)
        kind = np.dtype("<u2" if max(model.tokenizer.get_vocab_size(), end_id + 1) <= 65536 else "<u4")
        part, end = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        name = f"{folder}/{part:06d}-{uuid.uuid4().hex[:8]}"
        data, rows = None, []
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), values(batch.column(1))):
                data = data or SequenceWriter(f"{name}.arrow", kind, length)
                ids = np.frombuffer(model.encode(text) + end, "<u4")
                rows.append((doc, data.written, len(ids)))
                data.add(ids)
        if data:
            data.close()
            with create(f"{name}.index.arrow") as file, pa.ipc.new_file(file, INDEX) as index:
                index.write_table(pa.table([pa.array(c, pa.int64()) for c in zip(*rows)], schema=INDEX), 65536)
            yield pa.record_batch([[part], [f"{name}.arrow"], [f"{name}.index.arrow"], [data.written]],
                                  names=["part", "data", "index", "n_tokens"])

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .repartitionByRange("id").sortWithinPartitions("id", "text")
    files = materialize(ordered.mapInArrow(write, "part long, data string, index string, n_tokens long"), "token-manifest")
    # One row per file, so this window stays small however large the texts are.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return materialize(files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0).cast("long"))),
                       "token-manifest")


def read_documents(manifest: DataFrame) -> DataFrame:
    """Read the files back: (doc_id, start, n_tokens, ids_crc32) of every document.

    ``start`` counts the tokens of all earlier documents; the checksum covers the ids as little-endian unsigned 32-bit
    integers.
    """
    ship_package(manifest.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, index = SequenceReader(row["data"]), pa.ipc.open_file(open_random(row["index"]))
                for i in range(index.num_record_batches):
                    docs = index.get_batch(i)
                    sums = [zlib.crc32(ids.take(at, n).astype("<u4"))
                            for at, n in zip(docs["position"].to_pylist(), docs["length"].to_pylist())]
                    start = pa.array(docs["position"].to_numpy() + row["start"])
                    yield pa.record_batch([docs["doc_id"], start, docs["length"], pa.array(sums, pa.int64())],
                                          names=["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = manifest.repartition(max(manifest.count(), 1), "part")
    return tasks.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
