"""Token ids as Arrow stream files of equal-length sequences.

A file is an Arrow IPC stream without compression, so a reader can map it into
memory and reach any sequence without copying.  Its columns:

- ``tokens``: fixed-size list of ids, two bytes each where the vocabulary allows;
- ``mask``: fixed-size list of as many bits, set where ``tokens`` holds an id and not padding;
- ``documents``: the documents that start in this sequence, with the offset of their first id.

Documents follow each other without gaps, in ascending doc_id order within a
file and from file to file.  Only a file's last sequence is padded.

``manifest.json`` is written last.  It lists the files in the order of their
documents; other files in the folder come from tasks that were repeated.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.common import materialize
from orderflow.llm.tokenizing import encoder
from orderflow.session import new_work_dir

SEQUENCES_PER_BATCH = 256
MANIFEST = "manifest.json"
FILES = "part int, file string, n_documents long, n_tokens long, start long"


def file_schema(length: int, dtype: str) -> pa.Schema:
    """Schema of the token files for sequences of ``length`` ids."""
    ids = pa.from_numpy_dtype(np.dtype(dtype))
    starts = pa.list_(pa.struct([("doc_id", pa.int64()), ("offset", pa.int32())]))
    return pa.schema([("tokens", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length)), ("documents", starts)])


class _FileWriter:
    """Packs documents into sequences and writes them a batch at a time."""

    def __init__(self, sink, length: int, dtype: str):
        self.length, self.dtype, self.schema = length, dtype, file_schema(length, dtype)
        self.out = pa.ipc.new_stream(sink, self.schema)
        self.ids, self.starts, self.held = [], [], 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.starts.append((doc_id, self.held))
        self.ids.append(np.frombuffer(ids, self.dtype))
        self.held += len(self.ids[-1])
        if self.held >= self.length * SEQUENCES_PER_BATCH:
            self.flush(self.held // self.length)

    def flush(self, sequences: int) -> None:
        ids, size = np.concatenate([*self.ids, np.zeros(0, self.dtype)]), sequences * self.length
        now, rest = ids[:size], ids[size:]
        mask = np.arange(size) < len(now)
        now = np.concatenate([now, np.zeros(size - len(now), self.dtype)])
        documents = [[] for _ in range(sequences)]
        for doc_id, at in self.starts:
            if at < size:
                documents[at // self.length].append({"doc_id": doc_id, "offset": at % self.length})
        for at in range(0, sequences, SEQUENCES_PER_BATCH):
            part = slice(at * self.length, min(sequences, at + SEQUENCES_PER_BATCH) * self.length)
            self.out.write_batch(pa.RecordBatch.from_arrays([
                pa.FixedSizeListArray.from_arrays(pa.array(now[part]), self.length), pa.FixedSizeListArray.from_arrays(pa.array(mask[part]), self.length),
                pa.array(documents[at:at + SEQUENCES_PER_BATCH], self.schema.field("documents").type)], schema=self.schema))
        self.starts = [(doc_id, at - size) for doc_id, at in self.starts if at >= size]
        self.ids, self.held = [rest], len(rest)

    def close(self) -> None:
        if self.held:
            self.flush(-(-self.held // self.length))
        self.out.close()


def _write(folder: str, tokenizer: str, end_id: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, first, count, tokens = encoder(tokenizer), None, 0, 0
        end = np.array([end_id], encode.dtype).tobytes()
        store, root = pa.fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name = f"{uuid.uuid4().hex}.arrows"  # a repeated task writes a file of its own; only the one reported counts
        with store.open_output_stream(f"{root}/{name}") as sink:
            writer = _FileWriter(sink, length, encode.dtype)
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    ids = encode.encode(text.as_py()) + end
                    writer.add(doc_id, ids)
                    count, tokens = count + 1, tokens + len(ids) // len(end)
            writer.close()
        if count:
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "file": [name], "n_documents": [count], "n_tokens": [tokens]},
                                             schema=pa.schema([("part", pa.int32()), ("file", pa.string()), ("n_documents", pa.int64()), ("n_tokens", pa.int64())]))
    return run


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str, length: int = 2048) -> DataFrame:
    """Encode every whole text, append ``end_id`` to each document and write the ids below ``folder``.

    ``docs`` needs doc_id (an integer) and text; a null text counts as empty,
    a null doc_id comes first, and rows that repeat a doc_id follow each other
    in the order of their texts.  ``folder`` must be reachable by all
    executors, and is complete once it holds the manifest.  Returns the list of
    files in the order of their documents: part, file, n_documents, n_tokens and
    start (ids in all files before).
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = materialize(ordered.mapInArrow(_write(folder, tokenizer, end_id, length), "part int, file string, n_documents long, n_tokens long"), "token-files")
    # One small row per file: the running total needs no distributed window.
    listed = files.orderBy("part").collect()
    starts = accumulate((row["n_tokens"] for row in listed), initial=0)
    rows = [{**row.asDict(), "start": start} for row, start in zip(listed, starts)]
    store, root = pa.fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    with store.open_output_stream(f"{root}/{MANIFEST}") as out:
        out.write(json.dumps({"tokenizer": tokenizer.rsplit("/", 1)[-1], "end_id": end_id, "length": length, "files": rows}, indent=1).encode())
    return files.sparkSession.createDataFrame(rows, FILES)


def open_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the token files of a finished folder, as :func:`write_token_files` returned them."""
    return spark.createDataFrame(read_manifest(folder)["files"], FILES)


def read_manifest(folder: str) -> dict:
    """The tokenizer's name, the end id, the sequence length and the files of a finished folder, in order."""
    store, root = pa.fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{root}/{MANIFEST}") as source:
        return json.loads(source.read())


def read_folder(folder: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """All documents of a finished folder, in order, as (doc_id, ids)."""
    store, root = pa.fs.FileSystem.from_uri(folder)
    for file in read_manifest(folder)["files"]:
        with store.open_input_stream(f"{root}/{file['file']}") as source:
            yield from read_documents(source)


def read_documents(source) -> Iterator[tuple[int | None, np.ndarray]]:
    """Documents of one token file, in order, as (doc_id, ids); reads a batch at a time."""
    open_id, parts, started = None, [], False
    for batch in pa.ipc.open_stream(source):
        length = batch.schema.field("tokens").type.list_size
        ids = batch["tokens"].flatten().to_numpy()[:int(batch["mask"].flatten().true_count)]
        at = 0
        for sequence, documents in enumerate(batch["documents"].to_pylist()):
            for document in documents:
                start = sequence * length + document["offset"]
                if started:
                    yield open_id, np.concatenate([*parts, ids[at:start]])
                open_id, parts, at, started = document["doc_id"], [], start, True
        parts.append(ids[at:].copy())
    if started:
        yield open_id, np.concatenate(parts)


def _digest(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pa.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                rows = []
                with store.open_input_stream(f"{root}/{file}") as source:
                    for doc_id, ids in read_documents(source):
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                path = pa.array([f"{folder}/{file}"] * len(rows), pa.string())
                yield pa.RecordBatch.from_arrays([*(pa.array(column, pa.int64()) for column in zip(*rows)), path], ["doc_id", "start", "n_tokens", "ids_crc32", "file"])
    return run


def describe_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read token files back: each document's doc_id, start, n_tokens, the CRC-32 of its ids as 32-bit integers, and its file."""
    spread = files.repartition(max(1, files.count()))
    return spread.mapInArrow(_digest(folder), "doc_id long, start long, n_tokens long, ids_crc32 long, file string")


def encode_corpus(docs: DataFrame, tokenizer: str, end_id: int = 2, length: int = 2048, folder: str | None = None) -> DataFrame:
    """Write ``docs`` as token files (see :func:`write_token_files`) and describe them from the files themselves."""
    folder = folder or new_work_dir(docs.sparkSession, "tokens")
    return describe_token_files(write_token_files(docs, tokenizer, end_id, folder, length), folder)
