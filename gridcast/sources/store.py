"""Tables that last between runs and sessions.

The rows of a table are dealt to hash buckets by its first column. A table is a folder of numbered Parquet parts, each
with a folder per bucket. `all` parts hold the whole table; `some` parts hold the new content of a few buckets, whose
older versions no longer count. So a change rewrites only the buckets it touches, and a merge reads only those.

A part counts once its layout file is there, which is written last. Readers never see a part whose write broke off,
and the next write simply takes the next number. Parts are never changed or removed here: a reader keeps the version
it opened. Old parts can be deleted once no job reads them.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.session import child_names, lasting_root, read_text, run_folder, write_text
from gridcast.sources.sinks import replace_groups, upsert

MAX_PARTS = 32
_LAYOUT = "_layout.json"
_BUCKET = "store_bucket"


class TableStore:
    """The lasting tables of one feed folder, below the session's stable root.

    `spark.gridcast.tables.buckets` sets the number of buckets of tables written from then on (by default the number
    of shuffle partitions). A table keeps its number until it is written as a whole again.
    """

    def __init__(self, spark: SparkSession, feed_folder: str):
        self.spark = spark
        key = hashlib.sha1(feed_folder.rstrip("/").encode()).hexdigest()[:12]
        self.folder = f"{lasting_root(spark)}/league-tables/{key}"

    # ---- layout
    def _parts(self, name: str) -> list[tuple[str, dict, set[str]]]:
        """The finished parts that make up the table now, oldest first: (path, layout, names within it)."""
        parts = []
        for part in sorted(child_names(self.spark, f"{self.folder}/{name}"), reverse=True):
            path = f"{self.folder}/{name}/{part}"
            inside = set(child_names(self.spark, path))
            if {_LAYOUT, "_SUCCESS"} <= inside:
                parts.append((path, json.loads(read_text(self.spark, f"{path}/{_LAYOUT}")), inside))
                if part.endswith("-all"):
                    break
        return parts[::-1]

    def _read(self, parts: list[tuple[str, dict, set[str]]], buckets: Collection[int] | None = None) -> DataFrame:
        """The newest version of the given buckets, or of all."""
        folders: dict[int, str | None] = {}
        for path, layout, inside in parts:
            for b in layout["holds"]:
                folders[b] = f"{path}/{_BUCKET}={b}" if f"{_BUCKET}={b}" in inside else None
        schema = StructType.fromJson(parts[-1][1]["schema"])
        paths = [p for b, p in folders.items() if p and (buckets is None or b in buckets)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _write(self, name: str, rows: DataFrame, buckets: int, holds: Collection[int] | None = None) -> DataFrame:
        taken = [int(p.split("-")[0]) for p in child_names(self.spark, f"{self.folder}/{name}")]
        path = f"{self.folder}/{name}/{max(taken, default=0) + 1:08d}-{'all' if holds is None else 'some'}"
        (rows.withColumn(_BUCKET, _bucket(rows, buckets)).repartition(buckets, _BUCKET)
         .write.mode("errorifexists").partitionBy(_BUCKET).parquet(path))
        write_text(self.spark, f"{path}/{_LAYOUT}", json.dumps({
            "buckets": buckets, "holds": sorted(range(buckets) if holds is None else holds),
            "schema": rows.schema.jsonValue()}))
        return self.read(name)

    def _staged(self, rows: DataFrame) -> DataFrame:
        """Rows written once, as a merge reads them several times."""
        path = run_folder(self.spark, "incoming")
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _change(self, name: str, parts: list, touched: Collection[int], merged: DataFrame) -> DataFrame:
        """Gives the touched buckets the merged content; after many small parts the whole table is written again."""
        buckets = parts[0][1]["buckets"]
        if len(parts) < MAX_PARTS:
            return self._write(name, merged, buckets, touched)
        return self._write(name, merged.unionByName(self._read(parts, set(range(buckets)) - set(touched))), buckets)

    # ---- use
    def read(self, name: str) -> DataFrame | None:
        """The table as it stands, or None before its first write."""
        parts = self._parts(name)
        return self._read(parts) if parts else None

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Writes the table in full."""
        wanted = self.spark.conf.get("spark.gridcast.tables.buckets", None)
        return self._write(name, rows, int(wanted or self.spark.conf.get("spark.sql.shuffle.partitions")))

    def sync(self, name: str, rows: DataFrame) -> DataFrame:
        """Makes the table equal to `rows`, and writes only the buckets in which it differs."""
        parts = self._parts(name)
        if not parts:
            return self.replace(name, rows)
        buckets, old, rows = parts[0][1]["buckets"], self._read(parts), self._staged(rows)
        if old.schema != rows.schema and old.dtypes != rows.dtypes:
            return self.replace(name, rows)
        touched = _buckets_of(rows.exceptAll(old).unionByName(old.exceptAll(rows)), buckets)
        return self._change(name, parts, touched, rows.where(_bucket(rows, buckets).isin(touched))) if touched else old

    def insert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Adds the rows whose key is not stored yet; stored rows never change.

        All rows of a key must come in one call, so that a rerun finds the key whole or not at all.
        """
        parts = self._parts(name)
        if not parts:
            return self.replace(name, rows)
        old = self._read(parts)
        fresh = self._staged(rows.join(old.select(*keys), list(keys), "left_anti").select(*old.columns))
        touched = _buckets_of(fresh, parts[0][1]["buckets"])
        return self._change(name, parts, touched, self._read(parts, touched).unionByName(fresh)) if touched else old

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Rows replace the stored rows of their keys, which include the table's first column."""
        parts = self._parts(name)
        if not parts:
            return self.replace(name, rows)
        buckets, rows = parts[0][1]["buckets"], self._staged(rows.select(*self._read(parts).columns))
        changed = rows.subtract(self._read(parts, _buckets_of(rows, buckets)))
        touched = _buckets_of(changed, buckets)
        if not touched:
            return self._read(parts)
        rows = rows.where(_bucket(rows, buckets).isin(touched))
        return self._change(name, parts, touched, upsert(self._read(parts, touched), rows, keys))

    def replace_groups(self, name: str, rows: DataFrame, scope: DataFrame) -> DataFrame:
        """Replaces every group in `scope`, also those for which `rows` holds nothing.

        The groups are named by the table's first column, and by more columns if `scope` has them.
        """
        parts = self._parts(name)
        if not parts:
            return self.replace(name, rows)
        scope = self._staged(scope.distinct())
        touched = _buckets_of(scope, parts[0][1]["buckets"])
        return self._change(name, parts, touched, replace_groups(self._read(parts, touched), rows, scope)) \
            if touched else self._read(parts)


def _bucket(rows: DataFrame, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(rows.columns[0]).cast("string")), F.lit(buckets)).cast("int")


def _buckets_of(rows: DataFrame, buckets: int) -> list[int]:
    return sorted(r[0] for r in rows.select(_bucket(rows, buckets)).distinct().collect())
