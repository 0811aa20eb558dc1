"""Similarity join of documents by the Jaccard similarity of their word shingles.

Equal shingle sets are joined first, so copies cost one row each. The sets left are compared in tiles:
sets of one size band that share a key of min-hashes. Within a tile, hashed bitmaps give an upper
bound of the overlap of two sets, and only pairs that pass it have their sorted shingles intersected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.components import connected_components
from gridcast.llm.id_filter import may_be_among
from gridcast.llm.tables import stored
from gridcast.llm.text import mix64, shingle_sets, text_slices

# Two sets of similarity 0.8 share none of 40 keys of 4 min-hashes with a chance below 1e-9.
KEYS, HASHES = 40, 4
BITMAP_BITS = 512
TILE_ROWS = 1024
PAIRS_AT_ONCE = 64
PERCENT = 80

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 2**31, KEYS * HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _rng.integers(0, 2**32, KEYS * HASHES, dtype=np.uint32)


def tile_keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The keys (rows: sets) of concatenated non-empty sets that begin at `starts`."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((len(starts), KEYS), dtype=np.uint64)
    for i, (factor, term) in enumerate(zip(_FACTORS, _TERMS, strict=True)):
        least = np.minimum.reduceat(short * factor + term, starts).astype(np.uint64)
        keys[:, i // HASHES] = mix64(keys[:, i // HASHES] + least + np.uint64(i))
    return keys.view(np.int64)


def bitmap(hashes: np.ndarray) -> bytes:
    """Bit i tells whether an odd number of shingles hash to i."""
    odd = np.bincount((hashes % np.uint64(BITMAP_BITS)).astype(np.intp), minlength=BITMAP_BITS) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def similar(sizes_a: np.ndarray, sizes_b: np.ndarray, overlap: np.ndarray) -> np.ndarray:
    return 100 * overlap >= PERCENT * (sizes_a + sizes_b - overlap)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_slices(batch.column(1)):
            sets = shingle_sets(data, offsets)
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            full = np.flatnonzero(sizes)
            prints = np.zeros((2, len(sets)), dtype=np.uint64)
            keys = np.zeros((len(sets), KEYS), dtype=np.int64)
            if len(full):
                hashes = np.concatenate(sets)
                starts = (np.cumsum(sizes) - sizes)[full]
                prints[0, full] = np.add.reduceat(mix64(hashes), starts)
                prints[1, full] = np.add.reduceat(mix64(hashes ^ np.uint64(0x5851F42D4C957F2D)), starts)
                keys[full] = tile_keys(hashes, starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first), pa.array(sizes), *(pa.array(p.view(np.int64)) for p in prints),
                 pa.ListArray.from_arrays(np.arange(0, keys.size + 1, KEYS, dtype=np.int32), keys.reshape(-1))],
                ["doc_id", "n", "print_a", "print_b", "keys"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_slices(batch.column(1)):
            sets = shingle_sets(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([bitmap(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["id", "n", "bits", "hashes"])


def _similar_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b, their bitmaps, their sets) that are similar: first by their bitmaps, then by exact intersection.

    Only the sets of a few pairs at a time are copied out of a batch.
    """
    for batch in batches:
        keep = []
        for first in range(0, batch.num_rows, PAIRS_AT_ONCE):
            part = batch.slice(first, PAIRS_AT_ONCE)
            for bits_a, bits_b, a, b in zip(*(part.column(i).to_pylist() for i in range(2, 6)), strict=True):
                n, m = len(a) // 8, len(b) // 8
                differ = (int.from_bytes(bits_a) ^ int.from_bytes(bits_b)).bit_count()
                if not similar(n, m, (n + m - differ) // 2):
                    keep.append(False)
                    continue
                both = np.sort(np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)]))
                keep.append(bool(similar(n, m, int((both[1:] == both[:-1]).sum()))))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verified(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar."""
    a, b = (shingles.select(F.col("id").alias(x), F.col("bits").alias(f"bits_{x}"), F.col("hashes").alias(f"hashes_{x}"))
            for x in "ab")
    return stored(pairs.join(a, "a").join(b, "b").select("a", "b", "bits_a", "bits_b", "hashes_a", "hashes_b")
                  .mapInArrow(_similar_pairs, "a long, b long"), "similar-pairs")


def _tile_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs within the tiles of a partition, which come in order: other components, near sizes, bitmaps that agree."""
    tile = ["key", "band", "u", "v"]

    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        # Rows are ordered by tile and component: row i meets the rows from the end of its component on.
        at = np.arange(len(rows))
        new_tile = (rows[tile].to_numpy()[1:] != rows[tile].to_numpy()[:-1]).any(axis=1)
        new_part = new_tile | (rows["component"].to_numpy()[1:] != rows["component"].to_numpy()[:-1])
        ends = [np.r_[np.flatnonzero(new) + 1, len(rows)] for new in (new_part, new_tile)]
        part_end, tile_end = (e[np.searchsorted(e, at, "right")] for e in ends)
        ids, n, guest, salt = (rows[c].to_numpy() for c in ("id", "n", "guest", "salt"))
        u, v = rows["u"].to_numpy(), rows["v"].to_numpy()
        bits = np.frombuffer(b"".join(rows["bits"]), dtype=np.uint64).reshape(len(rows), -1)
        count = tile_end - part_end
        cuts = np.searchsorted(np.cumsum(count), np.arange(0, count.sum() + 1, 1 << 20)[1:]) + 1
        out = []
        for part in np.split(at, cuts):
            i = np.repeat(part, count[part])
            shift = np.cumsum(count[part]) - count[part]
            j = np.arange(len(i)) - np.repeat(shift, count[part]) + np.repeat(part_end[part], count[part])
            keep = (guest[i] + guest[j] < 2) & ((salt[i] != salt[j]) | (u[i] == v[i])) & \
                (100 * np.minimum(n[i], n[j]) >= PERCENT * np.maximum(n[i], n[j]))
            i, j = i[keep], j[keep]
            differ = np.bitwise_count(bits[i] ^ bits[j]).sum(axis=1, dtype=np.int64)
            keep = similar(n[i], n[j], (n[i] + n[j] - differ) // 2)
            a, b = ids[i[keep]], ids[j[keep]]
            out.append(pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates())
        return pd.concat(out)

    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if not len(rows):
            continue
        last = (rows[tile] == rows[tile].iloc[-1]).all(axis=1).to_numpy()
        whole, held = rows[~last].reset_index(drop=True), rows[last].reset_index(drop=True)
        if len(whole):
            yield pairs(whole)
    if held is not None and len(held):
        yield pairs(held)


def similar_documents(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Joins documents whose sets of five-word shingles have a Jaccard similarity of at least 0.8.

    Returns doc_id, n_shingles (size of the set) and component_id: the smallest id that links lead to.
    Texts without words have an empty set and are linked with nothing. Rows without an id have no
    component; rows that share an id may end up in one component.

    Large tiles first link each set to the smallest one it shares a tile with. That joins most groups
    of near copies with one comparison per set. Only pairs of sets that are still in different
    components are compared after that, in blocks of bounded size.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets = stored(rows.mapInArrow(_signatures, "doc_id long, n long, print_a long, print_b long, keys array<long>"),
                  "shingle-sets")
    same = ["n", "print_a", "print_b"]
    distinct = stored(sets.where("n > 0 and doc_id is not null").groupBy(*same).agg(
        F.min("doc_id").alias("id"), F.min_by("keys", "doc_id").alias("keys")), "distinct-sets")

    entries = distinct.select("id", "n", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("sets")) \
        .where("sets > 1").drop("sets")
    entries = stored(entries.join(shared, "key"), "tile-entries")
    known = stored(entries.groupBy("id").agg(F.min("first").alias("first")), "tiled-sets")
    tiled = known.select(F.col("id").alias("doc_id"))
    # Only the texts that may be needed are shuffled.
    shingles = stored(rows.where(may_be_among(tiled, "doc_id")).join(tiled, "doc_id", "left_semi")
                      .mapInArrow(_shingles, "id long, n long, bits binary, hashes binary"), "shingles")

    nearest = known.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    links = _verified(nearest, shingles)
    parts = connected_components(links)

    entries = entries.drop("first").join(parts.withColumnRenamed("node", "id"), "id", "left") \
        .withColumn("component", F.coalesce("component", "id"))
    mixed = entries.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")) \
        .where("least < most").select("key")
    band = F.floor(F.log("n") / -F.log(F.lit(PERCENT / 100)) + 1e-9)
    # A set meets those of its own band and, as a guest, those of the band below.
    placed = stored(entries.join(mixed, "key").withColumn("guest", F.explode(F.array(F.lit(0), F.lit(1))))
                    .withColumn("band", band - F.col("guest")), "tile-members")
    tile = ["key", "band"]
    blocks = placed.groupBy(*tile).agg(
        F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("blocks"), F.min("component").alias("least"),
        F.max("component").alias("most"), F.min("guest").alias("guests")) \
        .where("least < most and guests = 0").select(*tile, "blocks")
    salted = placed.join(blocks, tile).withColumn("salt", F.pmod(F.xxhash64("id"), "blocks")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    block = [*tile, "u", "v"]
    members = salted.join(shingles.select("id", "bits"), "id").select(
        *tile, F.least("salt", "other").alias("u"), F.greatest("salt", "other").alias("v"), "salt", "guest", "component",
        "id", "n", "bits")
    candidates = members.repartition(*block).sortWithinPartitions(*block, "component", "id") \
        .mapInPandas(_tile_pairs, "a long, b long").distinct()
    more = _verified(stored(candidates, "tile-pairs"), shingles)
    parts = connected_components(links.union(more))

    named = distinct.drop("keys").join(parts, F.col("id") == F.col("node"), "left") \
        .select(*same, F.coalesce("component", "id").alias("component"))
    return sets.drop("keys").join(named, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents among all documents."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
