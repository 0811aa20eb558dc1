"""Keep one row per key: the first or the latest fetch.

Both are plain aggregates over a struct of the ordering columns followed by the rest of the
row. Structs compare field by field with nulls first, which is exactly the tie rule of the
feeds ("least by the remaining columns in table order, nulls first"). Being aggregates, they
combine map-side before the shuffle, so a key fetched many times costs one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], agg) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c not in order]
    row = F.struct(*[F.col(c) for c in (*order, *rest)])
    picked = df.groupBy(*keys).agg(agg(row).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}") for c in df.columns])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("fetched_at",)) -> DataFrame:
    """The least row per key by `order`, ties broken by the remaining columns in table order."""
    return _pick(df, keys, order, F.min)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("fetched_at",)) -> DataFrame:
    """The greatest row per key by `order`, ties broken by the remaining columns in table order."""
    return _pick(df, keys, order, F.max)
