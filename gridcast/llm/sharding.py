"""Shards of a corpus that are balanced in bytes, tokens and rows at once."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.tables import stored

ROW_OVERHEAD = 16
GROUPS_PER_CELL = 50_000
ROWS_PER_SLOT_RANGE = 100_000
# A group of copies stays whole up to this part of a shard; a heavier one is cut into pieces of the second part.
LARGEST_GROUP, PIECE = 1 / 2, 1 / 16
# Bytes count most in the dot product: they decide how long a shard takes to read.
WEIGHTS = np.array([4.0, 1.0, 1.0])
SPACES = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """White space plus one: a cheap stand-in for the number of tokens, in proportion to it."""
    return F.length(text) - F.length(F.translate(text, SPACES, "")) + 1


def pack_vectors(load: np.ndarray, shards: int) -> np.ndarray:
    """Bin of each load vector: largest first, each where its dot product with the residual capacity is highest.

    Dimensions are bytes, tokens and rows; capacity is an equal share of each total. A vector goes to a bin that has room
    for it in all dimensions if there is one.
    """
    share = load / np.maximum(load.sum(axis=0), 1e-300) * shards
    residual = np.ones((shards, load.shape[1]))
    chosen = np.zeros(len(load), dtype=np.int32)
    for i in np.lexsort((np.arange(len(load)), -share.max(axis=1))).tolist():
        v = share[i]
        fit = residual @ (v * WEIGHTS)
        room = (residual >= v).all(axis=1)
        if room.any():
            fit[~room] = -np.inf
        best = int(fit.argmax())
        chosen[i] = best
        residual[best] -= v
    return chosen


def shard_documents(docs: DataFrame, shards: int, tokens: Column | None = None, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """Puts every document into one of `shards` shards of near equal bytes, tokens and rows.

    Equal texts form a group and stay together, unless the group is heavier than half a shard:
    such a group is cut into pieces first. Groups are dealt into cells by hash; each cell packs its own
    groups into all shards, so the cells' balances add up and no task sees all groups.

    Returns key, size (UTF-8 bytes plus 16), text_crc32, shard and slot (gapless from 0 in a shard).
    A null text counts as empty and has 0 bytes; null and repeated keys are kept as rows of their own.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = stored(docs.select(
        F.col(key).alias("doc_id"), (F.octet_length(body) + ROW_OVERHEAD).cast("long").alias("size"),
        F.coalesce(tokens if tokens is not None else word_count(body), F.lit(0)).cast("long").alias("tokens"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.xxhash64(body).alias("text_hash")), "shard-rows")

    group = ["text_hash", "text_crc32", "size"]
    total = rows.agg(F.sum("size"), F.sum("tokens"), F.count(F.lit(1))).first()
    total_size, total_tokens, total_rows = (x or 0 for x in total)
    groups = rows.groupBy(*group).agg(F.sum("tokens").alias("group_tokens"), F.count(F.lit(1)).alias("n"))
    weight = F.greatest(F.col("n") * F.col("size") / max(total_size, 1),
                        F.col("group_tokens") / max(total_tokens, 1), F.col("n") / max(total_rows, 1))
    # At most 6 * shards groups are that heavy, whatever the size of the corpus.
    heavy = groups.where((weight * shards > LARGEST_GROUP) & (F.col("n") > 1)) \
        .select(*group, F.ceil(weight * shards / PIECE).alias("pieces"))
    rows = rows.join(F.broadcast(heavy), group, "left").withColumn(
        "piece", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("pieces")), F.lit(0))).drop("pieces")

    unit = [*group, "piece"]
    loads = rows.groupBy(*unit).agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("n"))
    cells = max(1, math.ceil(total_rows / GROUPS_PER_CELL))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        units = pd.concat(parts).sort_values(unit, ignore_index=True)
        for _, cell in units.groupby(units.pop("cell")):
            vectors = np.column_stack([cell["size"] * cell["n"], cell["tokens"], cell["n"]]).astype(float)
            yield cell[unit].assign(shard=pack_vectors(vectors, shards))

    placed = loads.withColumn("cell", F.pmod(F.xxhash64(*unit), F.lit(cells)).cast("int")) \
        .repartition(cells, "cell").mapInPandas(
            pack, "text_hash long, text_crc32 long, size long, piece long, shard int")
    rows = stored(rows.drop("tokens").join(placed, unit).select(*unit, "doc_id", "shard"), "shard-places")
    return _with_slots(rows, max(1, math.ceil(total_rows / shards / ROWS_PER_SLOT_RANGE))) \
        .select("doc_id", "size", "text_crc32", "shard", "slot")


def _with_slots(rows: DataFrame, ranges: int) -> DataFrame:
    """Numbers the rows of each shard from 0, in ranges that are numbered apart and then shifted."""
    rows = rows.withColumn("range", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(ranges)))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = rows.groupBy("shard", "range").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    place = F.row_number().over(Window.partitionBy("shard", "range").orderBy("doc_id", "text_hash", "text_crc32"))
    return rows.withColumn("place", place).join(shifts, ["shard", "range"]) \
        .withColumn("slot", F.col("shift") + F.col("place") - 1)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty training shards of all documents, balanced in bytes, tokens and rows."""
    placed = shard_documents(spark.read.parquet(f"{folder}/documents.parquet"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
