"""A Bloom filter of ids: most rows of a large table can be told apart from a set of ids without a shuffle."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_ID = 16
MAX_BITS = 1 << 28      # 32 MB, however many ids there are


def may_be_among(ids: DataFrame, key: str) -> Column:
    """Whether the column `key` of another table may hold one of the ids in the single column of `ids`.

    True for every id of the table and for about one in seventy others; for more others once there are over
    16 million ids, as the filter stops growing there. So an exact join of the rows found has to follow.
    Null counts as an id like any other.
    """
    bits = min(MAX_BITS, max(64, 1 << (BITS_PER_ID * ids.count() - 1).bit_length()))
    words = ids.select(F.xxhash64(ids.columns[0]).alias("h")) \
        .select(F.explode(F.array(F.expr(f"h & {bits - 1}L"), F.expr(f"shiftrightunsigned(h, 32) & {bits - 1}L"))).alias("at")) \
        .groupBy(F.shiftright("at", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("bits")) \
        .toArrow()
    table = np.zeros(bits // 64, dtype=np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = ids.sparkSession.sparkContext.broadcast(table.view(np.uint8))

    @F.pandas_udf("boolean")
    def hit(hashes: pd.Series) -> pd.Series:
        found = np.ones(len(hashes), dtype=bool)
        h = hashes.to_numpy().view(np.uint64)
        for at in (h, h >> np.uint64(32)):
            at = at & np.uint64(bits - 1)
            found &= (shared.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return pd.Series(found)

    return hit(F.xxhash64(key))
