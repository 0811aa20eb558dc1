"""Player statuses: observed from rosters, completed from recent play, projected forward."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators.lookback import lookback_slots
from gridcast.rules import LOOKBACK_GAMES

STATUS_COLUMNS = ("game_id", "team_id", "player_id", "is_starter", "is_inactive")


def recently_active(team_games: DataFrame, rows: DataFrame, targets: DataFrame, n: int = LOOKBACK_GAMES) -> DataFrame:
    """(game_id, team_id, player_id) for every team game of `targets` (game_id, team_id) whose lookback window holds
    a row of `rows` for that team and player; once for each such row."""
    slots = lookback_slots(team_games, rows, n).join(
        targets.select(F.col("game_id").alias("target_game_id"), "team_id"), ["target_game_id", "team_id"], "left_semi")
    return (rows.select("team_id", "game_id", "player_id")
            .join(slots, ["team_id", "game_id"])
            .select(F.col("target_game_id").alias("game_id"), "team_id", "player_id"))


def _as_inactive(keys: DataFrame) -> DataFrame:
    return keys.select("game_id", "team_id", "player_id", F.lit(False).alias("is_starter"),
                       F.lit(True).alias("is_inactive"))


def game_player_status(rosters: DataFrame, loaded_games: DataFrame, offense: DataFrame,
                       team_games: DataFrame, n: int = LOOKBACK_GAMES) -> DataFrame:
    """Roster statuses of loaded games, plus recently active players missing from the roster.

    A player with offensive stats for the team in the game's lookback window and no roster
    entry is added once as an inactive non-starter. Everything is a function of the loaded
    tables, so load order and reruns never change the result.
    """
    loaded_team_games = team_games.join(loaded_games.select("game_id"), "game_id", "left_semi")
    active = recently_active(team_games, offense, loaded_team_games, n)
    # Rosters lie by game already. One aggregate over both then takes the place of a join of single players.
    both = rosters.select(*STATUS_COLUMNS, F.lit(True).alias("_listed")).unionByName(
        active.repartition("game_id"), allowMissingColumns=True)
    found = both.groupBy("game_id", "team_id", "player_id").agg(
        *[F.max(c).alias(c) for c in ("is_starter", "is_inactive", "_listed")])
    return found.select("game_id", "team_id", "player_id",
                        F.when(F.col("_listed"), F.col("is_starter")).otherwise(False).alias("is_starter"),
                        F.when(F.col("_listed"), F.col("is_inactive")).otherwise(True).alias("is_inactive"))


def project_player_statuses(status: DataFrame, latest: DataFrame, upcoming_team_games: DataFrame,
                            team_games: DataFrame, players: DataFrame,
                            n: int = LOOKBACK_GAMES) -> DataFrame:
    """Statuses for upcoming games: the team's latest statuses, plus recent players as inactive."""
    targets = upcoming_team_games.select(F.col("game_id").alias("target_game_id"), "team_id")
    copied = (targets.join(latest.withColumnRenamed("game_id", "latest_game_id"), "team_id")
              .join(status.withColumnRenamed("game_id", "latest_game_id"), ["latest_game_id", "team_id"])
              .select(F.col("target_game_id").alias("game_id"), "team_id", "player_id",
                      "is_starter", "is_inactive"))
    recent = (recently_active(team_games, status, upcoming_team_games, n).distinct()
              .join(players.select("player_id"), "player_id", "left_semi"))
    added = recent.join(copied, ["game_id", "team_id", "player_id"], "left_anti")
    return copied.unionByName(_as_inactive(added))
