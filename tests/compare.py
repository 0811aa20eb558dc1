"""Compare a Spark result with a SQL statement run by DuckDB over the same feed files."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

FEEDS = ("leagues", "team_feed", "player_feed", "game_feed", "boxscore_feed", "salary_sheet")


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


class Approx(float):
    """A float that compares equal within a relative 1e-9 (and hashes to one bucket)."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-12)

    def __hash__(self):
        return 0


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return Approx(v)
    if isinstance(v, Decimal):
        return float(f"{float(v):.12g}") if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (int, bool, str, dt.date)) or v is None:
        return v
    return str(v)


class Rows:
    """A multiset of normalized rows; floating columns compare with a tolerance."""

    def __init__(self, rows):
        self.rows = sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)

    def __eq__(self, other):
        return len(self.rows) == len(other.rows) and all(a == b for a, b in zip(self.rows, other.rows))

    def values(self):
        return [1] * len(self.rows)

    def __sub__(self, other):
        return Counter(self.rows) - Counter(other.rows)


def _sort_key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v)))
                 for v in row)


def rows_of_spark(df) -> Rows:
    return Rows(df.collect())


def rows_of_sql(con, sql: str) -> Rows:
    return Rows(con.execute(sql).fetchall())


def diff(spark_rows: Counter, sql_rows: Counter, limit: int = 5) -> str:
    extra = list((spark_rows - sql_rows).items())[:limit]
    missing = list((sql_rows - spark_rows).items())[:limit]
    return (f"spark rows {sum(spark_rows.values())}, sql rows {sum(sql_rows.values())}; "
            f"only in spark: {extra}; only in sql: {missing}")
