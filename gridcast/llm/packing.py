"""Training sequences of a fixed length with balanced attention cost."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.token_files import encoded_batches, vocabulary_path

SEQUENCE_TOKENS = 1024
# Cost of a piece of n tokens: n for the layers that see one token at a time, n * n / 2048 for attention.
QUADRATIC = 1 / 2048
WINDOW_TOKENS = 1 << 22
SENT_PIECES = 1 << 10          # that leave a task in one batch


def piece_cost(tokens: int) -> float:
    return tokens + QUADRATIC * tokens * tokens


def pack_lengths(lengths: list[int], room: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Packs documents of the given lengths: (document, start, length, sequence, offset) per piece.

    Full sequences are cut off long documents first. The rest goes, longest first, to the sequence of
    the lowest cost that still has room. What fits nowhere is cut to fill the gaps, so all sequences but
    the last are full; the last tokens form sequences whose lengths are powers of two, without padding.
    """
    pieces, rest, sequences = [], [], 0
    for doc, n in enumerate(lengths):
        whole = n // room
        for i in range(whole):
            pieces.append((doc, i * room, room, sequences, 0))
            sequences += 1
        if n % room:
            rest.append((n % room, doc, whole * room))
    rest.sort(key=lambda x: (-x[0], x[1]))
    bins = sum(n for n, _, _ in rest) // room
    filled = [0] * bins
    # by_room[r]: heap of (cost, sequence) of the sequences with room r; cheapest[r]: its lowest cost.
    by_room: list[list[tuple[float, int]]] = [[] for _ in range(room + 1)]
    by_room[room] = [(0.0, b) for b in range(bins)]
    cheapest = np.full(room + 1, np.inf)
    if bins:
        cheapest[room] = 0.0
    left = []
    for n, doc, start in rest:
        at = n + int(cheapest[n:].argmin())
        if not by_room[at]:
            left.append((n, doc, start))
            continue
        cost, b = heapq.heappop(by_room[at])
        cheapest[at] = by_room[at][0][0] if by_room[at] else np.inf
        pieces.append((doc, start, n, sequences + b, filled[b]))
        filled[b] += n
        heapq.heappush(by_room[at - n], (cost + piece_cost(n), b))
        cheapest[at - n] = by_room[at - n][0][0]
    gaps = [(room - f, b) for b, f in enumerate(filled) if f < room]
    gaps.sort(reverse=True)
    total = sum(n for n, _, _ in left) - sum(g for g, _ in gaps)
    sizes = [1 << i for i in range(room.bit_length()) if total >> i & 1][::-1]
    gaps += [(size, bins + i) for i, size in enumerate(sizes)]
    filled += [0] * len(sizes)
    at = 0
    for n, doc, start in left:
        while n:
            gap, b = gaps[at]
            size = min(gap, n)
            pieces.append((doc, start, size, sequences + b, filled[b]))
            filled[b] += size
            start, n = start + size, n - size
            gaps[at] = (gap - size, b)
            at += gap == size
    return pieces


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, text: str = "text",
                   key: str = "doc_id") -> DataFrame:
    """Cuts and packs the ids of every document, each followed by `end_id`, into sequences of 1024 tokens.

    Every task packs the documents it reads, about four million tokens at a time, so nothing is
    shuffled and memory is bounded by one document. Sequences never span tasks.

    Returns one row per piece: doc_id, start, length, doc_tokens, sequence_id, offset and ids (binary,
    little-endian unsigned 32-bit). A null or empty text gives the end id alone; rows with null or
    repeated keys are packed as documents of their own.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        end = np.array([end_id], dtype="<u4").tobytes()
        keys: list[int | None] = []
        coded: list[bytes] = []
        size = 0

        def packed() -> Iterator[pa.RecordBatch]:
            lengths = np.array([len(x) // 4 for x in coded], dtype=np.int64)
            pieces = pack_lengths(lengths.tolist())
            for i in range(0, len(pieces), SENT_PIECES):
                part = pieces[i:i + SENT_PIECES]
                doc, start, length, sequence, offset = (np.array(x, dtype=np.int64) for x in zip(*part, strict=True))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([keys[d] for d in doc.tolist()], pa.int64()), "start": start, "length": length,
                    "doc_tokens": lengths[doc], "sequence_id": first + sequence, "offset": offset,
                    "ids": pa.array([coded[d][4 * a:4 * (a + n)] for d, a, n, _, _ in part], pa.binary())})

        for ids_of, texts in encoded_batches(batches, vocabulary):
            keys += ids_of
            coded += [x + end for x in texts]
            size += sum(map(len, texts)) // 4
            if size >= WINDOW_TOKENS:
                pieces = 0
                for out in packed():
                    pieces += out.num_rows
                    yield out
                first += pieces
                keys, coded, size = [], [], 0
        if keys:
            yield from packed()

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences, with a checksum of each piece's ids."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary_path(), end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
