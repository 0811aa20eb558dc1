"""Token ids of a corpus as compressed binary files in key order, and the way back."""

from __future__ import annotations

import os
import posixpath
from collections.abc import Callable, Iterator
from threading import Timer

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.id_coder import BLOCK_IDS, decode_block, encode_block
from gridcast.llm.tables import commit_file, file_system, output_folder, stored, temporary_name
from gridcast.llm.text import TokenEncoder, text_slices

MAGIC = b"TOKIDS02"
VOCABULARY = "byte_bpe_50k.json"
IDLE_SECONDS = 3.0
_encoders: dict[str, TokenEncoder] = {}
_cleanups: list[Timer] = []


def encoder(path: str) -> TokenEncoder:
    """The encoder of a vocabulary file, kept by a Python worker from task to task."""
    if path not in _encoders:
        _encoders[path] = TokenEncoder(path)
    return _encoders[path]


def _free_memory() -> None:
    for known in _encoders.values():
        known.forget()
    pa.default_memory_pool().release_unused()


def _stop_cleanup() -> None:
    while _cleanups:
        timer = _cleanups.pop()
        timer.cancel()
        timer.join()


def _clean_up_later() -> None:
    """Known words serve the next task too, but a worker lives on after the last one, and other jobs need its memory."""
    _stop_cleanup()
    timer = Timer(IDLE_SECONDS, _free_memory)
    timer.daemon = True
    timer.start()
    _cleanups.append(timer)


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoded_batches(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[tuple[list, list[bytes]]]:
    """(keys, token ids) of runs of documents from batches of (key, text)."""
    _stop_cleanup()
    try:
        for batch in batches:
            for first, end, _, _ in text_slices(batch.column(1)):      # only a slice at a time becomes Python strings
                part = batch.slice(first, end - first)
                yield part.column(0).to_pylist(), encoder(vocabulary).encode(part.column(1).to_pylist())
    finally:
        _clean_up_later()


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, text: str = "text",
                      key: str = "doc_id") -> DataFrame:
    """Writes each text's ids and `end_id` to files in ascending key order; returns their manifest.

    A file holds blocks of up to 2**20 ids (see id_coder) that can be read apart; documents may cross
    blocks. Files get their names when complete, and only files in the manifest count, so lost or
    repeated tasks leave no half-written data behind. Null texts are empty documents; rows with null
    or repeated keys are kept, nulls first.

    Manifest: part, file, docs, ids, and doc_ids and lengths in file order (binary, 64 bits each).
    """
    folder = output_folder(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        system, path = file_system(folder)
        system.create_dir(path, recursive=True)
        name = f"ids-{part:06d}.bin"
        temporary = temporary_name(path, name)
        keys: list[int | None] = []
        lengths: list[int] = []
        end = np.array([end_id], dtype="<u4").tobytes()
        waiting, size = [], 0
        with system.open_output_stream(temporary) as out:
            out.write(MAGIC)
            for ids_of, coded in encoded_batches(batches, vocabulary):
                keys += ids_of
                for ids in coded:
                    lengths.append(len(ids) // 4 + 1)
                    waiting += (ids, end)
                    size += lengths[-1]
                if size >= BLOCK_IDS:
                    ids = np.frombuffer(b"".join(waiting), dtype="<u4")
                    whole = size // BLOCK_IDS * BLOCK_IDS
                    for i in range(0, whole, BLOCK_IDS):
                        out.write(encode_block(ids[i:i + BLOCK_IDS]))
                    waiting, size = [ids[whole:].tobytes()], size - whole
            if size:
                out.write(encode_block(np.frombuffer(b"".join(waiting), dtype="<u4")))
        if not keys:
            system.delete_file(temporary)
            return
        commit_file(system, temporary, posixpath.join(path, name))
        yield pa.RecordBatch.from_pydict({
            "part": [part], "file": [f"{folder}/{name}"], "docs": [len(keys)], "ids": [sum(lengths)],
            "doc_ids": pa.array([pa.array(keys, pa.int64())], pa.list_(pa.int64())),
            "lengths": pa.array([lengths], pa.list_(pa.int64()))})

    ordered = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return stored(ordered.mapInArrow(
        write, "part long, file string, docs long, ids long, doc_ids array<long>, lengths array<long>"), "token-manifest")


def read_token_files(manifest: DataFrame, digest: Callable[[bytes], int]) -> DataFrame:
    """Reads the files of a manifest back: doc_id, start, n_tokens and a digest of each document's ids.

    `start` counts the ids of all documents before it, in file order.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file: small enough for one task.
    starts = manifest.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first"))
    files = manifest.join(starts, "part").select("file", "first", "doc_ids", "lengths")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = file_system(row["file"])
                with system.open_input_stream(path) as source:
                    data = memoryview(source.read())
                if data[:len(MAGIC)] != MAGIC:
                    raise ValueError(f"{row['file']} is not a file of token ids")
                at, held, crcs, lengths = len(MAGIC), b"", [], row["lengths"]
                while at < len(data):
                    ids, size = decode_block(data[at:])
                    at += size
                    held = held + ids.tobytes() if held else ids.tobytes()
                    used = 0
                    while len(crcs) < len(lengths) and used + 4 * lengths[len(crcs)] <= len(held):
                        stop = used + 4 * lengths[len(crcs)]
                        crcs.append(digest(held[used:stop]))
                        used = stop
                    held = held[used:]
                if held or len(crcs) != len(lengths):
                    raise ValueError(f"{row['file']} does not hold the ids that its manifest lists")
                counts = np.array(lengths, dtype=np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": row["first"] + np.cumsum(counts) - counts,
                    "n_tokens": counts, "ids_crc32": pa.array(crcs, pa.int64())})

    count = manifest.count()
    return files.repartition(max(1, count), "file").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as files of token ids, reads the files back and reports each document's place."""
    from zlib import crc32
    manifest = write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary_path(), end_id=2)
    return read_token_files(manifest, crc32)
