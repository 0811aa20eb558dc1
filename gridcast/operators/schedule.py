"""Schedules: each team's game list with its lookback start, the next slate and upcoming games."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.ingest import FINAL, PRE_GAME
from gridcast.rules import LOOKBACK_GAMES


def next_slate(games: DataFrame) -> DataFrame:
    """Per league, the earliest (season, week) among its Pre-Game games."""
    first = (games.filter(F.col("event_status") == PRE_GAME)
             .groupBy("league_id").agg(F.min(F.struct("season", "week")).alias("_s")))
    return first.select("league_id", "_s.season", "_s.week")


def upcoming_games(games: DataFrame, slate: DataFrame | None = None) -> DataFrame:
    """Pre-Game games of each league's next slate, with the local game day."""
    slate = next_slate(games) if slate is None else slate
    return (games.filter(F.col("event_status") == PRE_GAME)
            .join(slate, ["league_id", "season", "week"], "left_semi")
            .select("game_id", "league_id", "season", "week", "home_team", "away_team",
                    F.to_date("date_start").alias("game_day")))


def _two_sides(games: DataFrame) -> DataFrame:
    sides = F.array(
        F.struct(F.col("home_team").alias("team_id"), F.lit(1).alias("home_or_away"),
                 F.col("away_team").alias("opp_team_id")),
        F.struct(F.col("away_team").alias("team_id"), F.lit(0).alias("home_or_away"),
                 F.col("home_team").alias("opp_team_id")))
    return games.select("game_id", "league_id", F.inline(sides))


def team_games(games: DataFrame, upcoming: DataFrame, n: int = LOOKBACK_GAMES) -> DataFrame:
    """Two rows per Final or upcoming game, with the start of the team's lookback window.

    `prev_game_id` is the smallest of the team's previous `n` game ids (or of all, if fewer);
    null for the team's first game. The window is partitioned by team, so each task holds one
    team's schedule, which stays small however much data there is.
    """
    finals = games.filter(F.col("event_status") == FINAL).select(
        "game_id", "league_id", "home_team", "away_team")
    rows = _two_sides(finals.unionByName(upcoming.select("game_id", "league_id", "home_team", "away_team")))
    back = Window.partitionBy("team_id").orderBy("game_id").rowsBetween(-n, -1)
    return rows.select("game_id", "team_id", "league_id", "home_or_away", "opp_team_id",
                       F.min("game_id").over(back).alias("prev_game_id"))


def latest_game_per_team(status: DataFrame) -> DataFrame:
    """Each team's largest game id with recorded player statuses."""
    return status.groupBy("team_id").agg(F.max("game_id").alias("game_id"))
