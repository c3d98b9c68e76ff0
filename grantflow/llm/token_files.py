"""Binary files of token ids in document order, Simple-8b coded.

A file holds, all little-endian: the magic bytes, five unsigned 64-bit counts (documents, ids, blocks, words,
escaped values), then as arrays: document ids (int64), whether each is known (uint8), the position after each
document's last id (uint64), each block's first word (uint64), the words and the escaped values (uint64).
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantflow.llm import encoding, simple8b
from grantflow.storage import saved, shared_path

MAGIC = b"IDS8B\x00\x00\x01"
#: A file is closed once it has this many ids; a document is never split over files.
FILE_IDS = 1 << 21


def pack(doc_ids: list[int | None], ids: list[bytes]) -> bytes:
    """The content of a file with these documents' little-endian 32-bit ids."""
    words, blocks, escaped = simple8b.encode(np.frombuffer(b"".join(ids), "<u4"))
    ends = np.cumsum([len(x) // 4 for x in ids])
    counts = [len(ids), ends[-1] if len(ids) else 0, len(blocks), len(words), len(escaped)]
    arrays = [np.array(counts, "<u8"), np.array([x or 0 for x in doc_ids], "<i8"), np.array([x is not None for x in doc_ids], "u1"),
              ends.astype("<u8"), blocks.astype("<u8"), words.astype("<u8"), escaped.astype("<u8")]
    return MAGIC + b"".join(x.tobytes() for x in arrays)


def unpack(content: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """(document ids, the position after each document's last id, all ids) of a file."""
    if content[:8] != MAGIC:
        raise ValueError("not a token file")
    docs, _, blocks, words, escaped = np.frombuffer(content, "<u8", 5, 8).tolist()
    at, out = 48, []
    for kind, n in (("<i8", docs), ("u1", docs), ("<u8", docs), ("<u8", blocks), ("<u8", words), ("<u8", escaped)):
        out.append(np.frombuffer(content, kind, n, at))
        at += out[-1].nbytes
    known = out[1].astype(bool).tolist()
    return [x if k else None for x, k in zip(out[0].tolist(), known)], out[2].astype(np.int64), simple8b.decode(out[4], out[5]).astype("<u4")


def write(docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = 2, file_ids: int = FILE_IDS) -> DataFrame:
    """Writes the ids of documents (``doc_id``, ``text``), each followed by ``end_id``, in ascending doc_id order.

    Returns one row per file in that order: file, start (ids before it), n_docs, n_ids. Tasks name their files
    anew on every attempt, so a repeated task leaves at most files that no row names. Null texts count as empty;
    null ids come first; rows with the same id are ordered by text; other columns are ignored.
    """
    words = vocabulary or encoding.vocabulary()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        encoder, end = encoding.encoder(words), np.array([end_id], "<u4").tobytes()
        doc_ids, ids, size, part = [], [], 0, 0

        def close() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.ids"
            store.create_dir(folder)
            with store.open_output_stream(f"{folder}/{name}") as f:
                f.write(pack(doc_ids, ids))
            return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [name], "n_docs": [len(ids)], "n_ids": [size // 4]})

        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for run in encoding.batches(texts):
                for i, raw in zip(run, encoder.encode([texts[j] or "" for j in run])):
                    doc_ids.append(keys[i])
                    ids.append(raw + end)
                    size += len(ids[-1])
                    if size >= 4 * file_ids:
                        yield close()
                        doc_ids, ids, size, part = [], [], 0, part + 1
        if ids:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("tie", F.xxhash64("text"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    files = ordered.mapInArrow(task, "part int, file string, n_docs long, n_ids long").withColumn("task", F.spark_partition_id())
    files = saved(files, "token-files")  # one row per file
    before = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_docs", "n_ids")


def read(files: DataFrame, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document of ``files``, as ``write`` lists them: doc_id, start, n_tokens, ids_crc32 and, if asked for, ids."""
    schema = T.StructType().add("doc_id", "long").add("start", "long").add("n_tokens", "long").add("ids_crc32", "long")
    if with_ids:
        schema.add("ids", T.ArrayType(T.LongType()))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                with store.open_input_file(f"{folder}/{name}") as f:
                    doc_ids, ends, ids = unpack(f.read())
                firsts = np.concatenate([[0], ends[:-1]])
                out = [pa.array(doc_ids, pa.int64()), pa.array(firsts + start), pa.array(ends - firsts),
                       pa.array([zlib.crc32(ids[a:b]) for a, b in zip(firsts.tolist(), ends.tolist())], pa.int64())]
                if with_ids:
                    out.append(pa.ListArray.from_arrays(pa.array(np.append(firsts, len(ids)).astype("i4")), pa.array(ids.astype("i8"))))
                yield pa.RecordBatch.from_arrays(out, schema.fieldNames())

    return files.repartition(max(1, files.count()), "file").mapInArrow(task, schema)


def round_trip(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Writes all documents to token files in the shared folder and returns what the files then say of each."""
    path = shared_path(docs.sparkSession, "ids")
    return read(write(docs, path, vocabulary), path)
