"""Table maintenance as pure merges: each returns the next version of a stored table.

Parquet files are immutable, so a table changes by writing its next version from the stored
one and a batch. These merges express the usual maintenance steps on DataFrames; writing the
result to a new folder (never over the folder being read) is left to the caller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridcast.operators.dedupe import first_per_key


def insert_if_absent(stored: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                     order: Sequence[str] = ("fetched_at",)) -> DataFrame:
    """First write wins: the batch's first row of each new key is added; stored keys never
    change. Loading batches in fetch order, or the same batch twice, gives one table."""
    fresh = first_per_key(batch, list(keys), order)
    if stored is None:
        return fresh
    return stored.unionByName(fresh.join(stored.select(*keys), list(keys), "left_anti"))


def upsert(stored: DataFrame | None, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows replace the stored rows of their keys; other keys stay."""
    if stored is None:
        return rows
    return stored.join(rows.select(*keys), list(keys), "left_anti").unionByName(rows)


def replace_groups(stored: DataFrame | None, rows: DataFrame, scope: DataFrame) -> DataFrame:
    """All stored rows of each group in `scope` are replaced by `rows`, even when `rows` holds
    none for a group (so a slate with no feasible lineup loses its old one)."""
    if stored is None:
        return rows
    return stored.join(scope.distinct(), scope.columns, "left_anti").unionByName(rows)
