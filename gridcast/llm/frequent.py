"""Which hashes are frequent in a corpus, as a table of bits small enough for every task.

Tasks send the hashes of their texts, counted and packed, to hash partitions. Each partition adds them up in a
bounded summary and marks the frequent ones in its part of the table. The table has a fixed greatest size. It never
misses a frequent hash, but takes others for frequent, the more the fuller it is; so what it finds must be checked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

HASH_BITS = 40                     # of each 64-bit hash that are sent
MAX_TABLE_BITS = 1 << 29
SENT_HASHES = 1 << 20              # that a task counts before it sends them, a row for each partition


def pack(values: np.ndarray) -> bytes:
    """Compresses integers, all lowest bytes first."""
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * count, "zstd", asbytes=True), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def added_up(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in rising order with the sums of their counts."""
    order = np.argsort(values)
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, dtype=int)
    return values[first], np.add.reduceat(counts, first) if len(first) else counts


def gathered(arrays: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Joins arrays until they hold `size` values; the last may hold fewer, none is empty."""
    waiting, values = [], 0
    for array in arrays:
        waiting.append(array)
        values += len(array)
        if values >= size:
            yield np.concatenate(waiting)
            waiting, values = [], 0
    if values:
        yield np.concatenate(waiting)


class Summary:
    """A Misra-Gries summary: counters of the most frequent values of a stream.

    When there are more than `capacity` values, all counters fall by the same number, and those at zero go.
    Each such step takes its number from over `capacity` counters, so the counters fall by less than the
    stream's length / capacity in total. That total never reaches `threshold`, even if the stream is longer than
    expected: the summary keeps more counters then. So a value that occurs `threshold` times is never lost.
    Without a capacity the counts are exact.
    """

    def __init__(self, threshold: int, capacity: int | None = None) -> None:
        self.threshold, self.capacity, self.fallen = threshold, capacity, 0
        self.values, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting_values = 0

    def add(self, values: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((values, counts))
        self.waiting_values += len(values)
        if self.waiting_values >= max(1 << 16, len(self.values)):
            self._merge()

    def _merge(self) -> None:
        parts = [(self.values, self.counts), *self.waiting]
        self.waiting, self.waiting_values = [], 0
        values, counts = added_up(np.concatenate([v for v, _ in parts]), np.concatenate([c for _, c in parts]))
        if self.capacity and len(values) > self.capacity:
            place = len(values) - self.capacity - 1
            fall = min(int(np.partition(counts, place)[place]), self.threshold - 1 - self.fallen)
            self.fallen += fall
            values, counts = values[counts > fall], counts[counts > fall] - fall
        self.values, self.counts = values, counts

    def frequent(self) -> np.ndarray:
        """All values that may occur `threshold` times, in rising order."""
        self._merge()
        return self.values[self.counts + self.fallen >= self.threshold]


class HashTable:
    """The table: bit i tells whether a frequent hash begins with the bits of i."""

    def __init__(self, bits: np.ndarray) -> None:
        self.bits, self.shift = bits, np.uint64(64 - (8 * len(bits) - 1).bit_length())

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """True for every frequent hash, and for some others."""
        cell = hashes >> self.shift
        return self.bits[cell >> np.uint64(3)] & (np.uint8(128) >> (cell & np.uint64(7)).astype(np.uint8)) > 0


def frequent_hashes(docs: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], threshold: int,
                    partitions: int, table_bits: int, capacity: int | None = None) -> HashTable:
    """The hashes that `hashes` yields at least `threshold` times over all batches of `docs`.

    `partitions` and `table_bits` are powers of two; the table gets `MAX_TABLE_BITS` at most. `capacity` bounds the
    counters of a partition and must exceed the number of its hashes divided by the threshold.
    """
    table_bits = max(min(table_bits, MAX_TABLE_BITS), 8 * partitions)
    cells = table_bits // partitions
    bucket_shift, cell_shift = (HASH_BITS - (n - 1).bit_length() for n in (partitions, table_bits))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in gathered((h for batch in batches for h in hashes(batch)), SENT_HASHES):
            values = np.sort(found >> np.uint64(64 - HASH_BITS)).astype(np.int64)
            first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
            counts, values = np.diff(np.r_[first, len(values)]), values[first]
            cuts = np.flatnonzero(np.diff(values >> bucket_shift, prepend=-1))
            spans = list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(values)], strict=True))
            yield pa.record_batch({
                "bucket": values[cuts] >> bucket_shift,
                "hashes": [b - a for a, b in spans],
                "steps": [pack(np.diff(values[a:b], prepend=0)) for a, b in spans],
                "counts": [pack(counts[a:b]) for a, b in spans]})

    def summarized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, Summary] = {}
        for batch in batches:
            for row in zip(*(batch[c] for c in ("bucket", "hashes", "steps", "counts")), strict=True):
                bucket, size, steps, counts = (v.as_py() for v in row)
                summary = kept.setdefault(bucket, Summary(threshold, capacity))
                summary.add(np.cumsum(unpack(steps, size)), unpack(counts, size))
        for bucket, summary in kept.items():
            bits = np.zeros(cells, dtype=np.uint8)
            bits[(summary.frequent() >> cell_shift) - bucket * cells] = 1
            yield pa.record_batch({"bucket": [bucket], "bits": [np.packbits(bits).tobytes()]})

    parts = (docs.mapInArrow(counted, "bucket long, hashes long, steps binary, counts binary")
             .repartition(partitions, "bucket").mapInArrow(summarized, "bucket long, bits binary"))
    table = np.zeros((partitions, cells // 8), dtype=np.uint8)
    for row in parts.collect():        # all partitions at once; a local iterator would run them one by one
        table[row.bucket] = np.frombuffer(row.bits, np.uint8)
    return HashTable(table.ravel())
