"""Token ids in Arrow files of equal-length sequences.

All documents' ids, each with an end id, follow one another in ascending order
of doc_id. Every file holds one range of documents as record batches with

* ``ids``: fixed-size list, one training sequence;
* ``mask``: fixed-size list of the same length, false where the file's last
  sequence is filled up;
* ``doc_ids`` and ``ends``: the documents that end in the sequence, and where.

A reader maps a file into memory and reaches any sequence without copying it.
Files are written through the file system that their address names.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystream.llm.tables import prepared, stored, texts
from paystream.llm.tokens import text_tokens, tokenizer_path
from paystream.session import run_dir

SEQUENCE_TOKENS, END_ID = 2048, 2
#: Sequences of one record batch.
BATCH_SEQUENCES = 256


def _opened(address: str) -> tuple[fs.FileSystem, str]:
    files, path = fs.FileSystem.from_uri(address)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(files, fs.LocalFileSystem) else files), path


def _batch(ids: np.ndarray, length: int, docs: list[tuple[int, int]], schema: pa.Schema) -> pa.RecordBatch:
    """Whole sequences of ids; docs: each document's id and its end among these ids."""
    n = -(-len(ids) // length)
    mask = np.arange(n * length) < len(ids)
    ids = np.concatenate([ids, np.zeros(n * length - len(ids), ids.dtype)])
    number = np.array([d for d, _ in docs], np.int64)
    end = np.array([e for _, e in docs], np.int64)
    in_row = (end - 1) // length
    cuts = pa.array(np.searchsorted(in_row, np.arange(n + 1)), pa.int32())
    return pa.RecordBatch.from_arrays([
        pa.FixedSizeListArray.from_arrays(pa.array(ids), length), pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
        pa.ListArray.from_arrays(cuts, pa.array(number)), pa.ListArray.from_arrays(cuts, pa.array((end - in_row * length).astype(np.int32)))], schema=schema)


def _written(folder: str, tokenizer: str, length: int, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, close = text_tokens(tokenizer), end_id.to_bytes(4, "little")
        width = np.uint16 if tokens.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(width), length)), ("mask", pa.list_(pa.bool_(), length)),
                            ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int32()))])
        part, total = TaskContext.get().partitionId(), 0
        name = f"part-{part:06d}-{uuid.uuid4().hex[:8]}.arrow"  # a repeated task writes a file of its own
        files, path = _opened(folder)
        files.create_dir(path, recursive=True)
        held, held_n, docs, step = [], 0, [], length * BATCH_SEQUENCES
        with files.open_output_stream(f"{path}/{name}") as out, pa.ipc.new_file(out, schema) as sink:
            for batch in batches:
                for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                    ids = np.frombuffer(tokens.encode(text) + close, "<u4").astype(width)
                    held.append(ids)
                    held_n += len(ids)
                    total += len(ids)
                    docs.append((doc, held_n))
                    if held_n >= step:
                        ids = np.concatenate(held)
                        whole = held_n // length * length
                        sink.write_batch(_batch(ids[:whole], length, [d for d in docs if d[1] <= whole], schema))
                        docs, held, held_n = [(d, e - whole) for d, e in docs if e > whole], [ids[whole:]], held_n - whole
            if held_n:
                sink.write_batch(_batch(np.concatenate(held), length, docs, schema))
        if total:
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([name]), pa.array([total], pa.int64())], ["part", "name", "tokens"])
    return write


def write_token_files(docs: DataFrame, folder: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID, tokenizer: str | None = None) -> DataFrame:
    """Write the files and return their list: ``part, name, tokens, start``.

    The list names only files of finished tasks; start counts the ids of all
    files before. Null texts count as empty and have their end id alone. Rows
    without a doc_id are left out, and repeated rows are written each.
    """
    prepared(docs.sparkSession)
    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    listed = stored(ordered.mapInArrow(_written(folder, tokenizer or tokenizer_path(), length, end_id), "part long, name string, tokens long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return listed.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _opened(folder)
        for listed in batches:
            for name, start in zip(listed.column("name").to_pylist(), listed.column("start").to_pylist()):
                with files.open_input_file(f"{path}/{name}") as source:
                    reader, rest = pa.ipc.open_file(source), []
                    for k in range(reader.num_record_batches):
                        batch, rows = reader.get_batch(k), []
                        ids, n = batch.column("ids").flatten().to_numpy(), int(np.count_nonzero(batch.column("mask").flatten().to_numpy(zero_copy_only=False)))
                        length, at = batch.schema.field("ids").type.list_size, 0
                        row = np.repeat(np.arange(len(batch)), batch.column("ends").value_lengths().to_numpy())
                        ends = batch.column("ends").flatten().to_numpy() + row * length
                        for doc, end in zip(batch.column("doc_ids").flatten().to_pylist(), ends.tolist()):
                            own = np.concatenate([*rest, ids[at:end]]).astype("<u4")
                            rows.append((doc, start, len(own), zlib.crc32(own.tobytes())))
                            start, at, rest = start + len(own), end, []
                        rest.append(ids[at:n].copy())
                        columns = list(zip(*rows)) or [[]] * 4
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])
    return read


def read_token_files(listed: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the files."""
    return listed.repartition(1 + listed.count(), "part").mapInArrow(_read(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(docs: DataFrame) -> DataFrame:
    """Write the token files below the cluster's shared folder and list what they hold."""
    folder = f"{run_dir(docs.sparkSession, 'tokens')}/files"
    return read_token_files(write_token_files(docs, folder), folder)
