"""Declared schemas of the raw feeds and a reader that applies them.

Feeds are read with their schema declared up front, never inferred, so a drifting file
cannot change column types and Spark can prune nested columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridcast.rules import STAT_CATEGORIES
from gridcast.session import path_exists

_L, _I, _S, _B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
_TS, _D = T.TimestampType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LEAGUES = _struct(("league_id", _L), ("league_code", _S), ("league_name", _S), ("level", _S),
                  ("first_season", _I), ("utc_offset", _S))

TEAM_FEED = _struct(("fetched_at", _TS), ("league_id", _L), ("team_id", _L), ("abbreviation", _S),
                    ("location", _S), ("nickname", _S), ("full_name", _S), ("venue_id", _L),
                    ("venue_name", _S))

PLAYER_FEED = _struct(
    ("fetched_at", _TS), ("player_id", _L), ("stats_ref_id", _L), ("first_name", _S),
    ("middle_name", _S), ("last_name", _S), ("birth_date", _S),
    ("position", _struct(("position_id", _I), ("abbreviation", _S))),
    ("team", _struct(("is_set", _B), ("team_id", _L))))

GAME_FEED = _struct(
    ("fetched_at", _TS), ("league_id", _L), ("game_id", _L), ("date_start", _S), ("week", _I),
    ("season", _I), ("event_type", _struct(("event_type_id", _I), ("name", _S))),
    ("event_status", _struct(("name", _S))),
    ("weather", _struct(("temperature", _I), ("field_conditions", _S))),
    ("team_1", _struct(("team_id", _L), ("is_at_home", _B))),
    ("team_2", _struct(("team_id", _L), ("is_at_home", _B))))


def _line_type(measures: tuple[str, ...]) -> T.StructType:
    return _struct(("player", _struct(("player_id", _L))), *[(m, _I) for m in measures])


_SIDE = _struct(("team_id", _L), ("players", _struct(
    *[(array, T.ArrayType(_line_type(measures), True)) for array, _, measures in STAT_CATEGORIES])))
_ROSTER = _struct(("team_id", _L), ("roster", T.ArrayType(
    _struct(("player_id", _L), ("is_starter", _B), ("is_inactive", _B)), True)))

BOXSCORE_FEED = _struct(
    ("fetched_at", _TS), ("league_id", _L), ("game_id", _L),
    ("boxscore", _struct(("teams", _struct(("team_1", _SIDE), ("team_2", _SIDE))))),
    ("rosters", _struct(("teams", _struct(("team_1", _ROSTER), ("team_2", _ROSTER))))))

SALARY_SHEET = _struct(("sheet_id", _L), ("uploaded_at", _TS), ("league_code", _S), ("name", _S),
                       ("team", _S), ("position", _S), ("salary", _I), ("game_date", _D))

FEED_SCHEMAS: dict[str, T.StructType] = {
    "leagues": LEAGUES,
    "team_feed": TEAM_FEED,
    "player_feed": PLAYER_FEED,
    "game_feed": GAME_FEED,
    "boxscore_feed": BOXSCORE_FEED,
    "salary_sheet": SALARY_SHEET,
}


def feed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one feed stored as `<folder>/<name>.parquet` with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(folder, name))


class FeedSet:
    """The raw feeds of one league service snapshot, read lazily from a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in FEED_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_feed(self.spark, self.folder, name)
        return self._cache[name]

    def holds(self, name: str) -> bool:
        """Whether the feed is at hand: given as a frame, or stored in the folder."""
        return name in self._cache or bool(self.folder) and path_exists(self.spark, feed_path(self.folder, name))

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "FeedSet":
        """A feed set over frames already in hand (tests, streams, other storage)."""
        feeds = cls(spark, "")
        feeds._cache.update(frames)
        return feeds
