"""Lookback windows as an equi-join instead of a range join.

A team game u looks back at the team's games g with prev_game_id(u) <= g < u. Written as a
join on team with a range condition, that compares every game of a team with every other and
grows with the square of its history. Here each (team, g) is numbered among the team's games
instead: if j team games are at or before g, exactly the team games at positions j .. j+n-1
(counting from 0) look back at g. Each activity row is then expanded to at most n rows and
joined on (team, position). Numbering needs one window per team over one row per team game,
which stays small however many stat lines a team has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.rules import LOOKBACK_GAMES

RECEIVERS = ("WR", "SB")


def lookback_slots(team_games: DataFrame, activity: DataFrame, n: int = LOOKBACK_GAMES) -> DataFrame:
    """Maps each distinct (team_id, game_id) of `activity` to the team games looking back at it.

    Returns (team_id, game_id, target_game_id): game `game_id` of the team lies in the
    lookback window [prev_game_id, target_game_id) of the team_games row (target_game_id,
    team_id). `team_games` must be the full table the windows were computed on.
    """
    schedule = team_games.select("team_id", "game_id", F.lit(1).alias("_sched"))
    seen = activity.select("team_id", "game_id").distinct().select(
        "team_id", "game_id", F.lit(0).alias("_sched"))
    # Schedule rows sort first on equal ids, so a game counts itself among those at or before it.
    order = Window.partitionBy("team_id").orderBy("game_id", F.desc("_sched")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    numbered = schedule.unionByName(seen).withColumn("_at_or_before", F.sum("_sched").over(order))
    positions = numbered.filter(F.col("_sched") == 1).select(
        "team_id", F.col("game_id").alias("target_game_id"),
        (F.col("_at_or_before") - 1).alias("_pos"))
    windows = (numbered.filter((F.col("_sched") == 0) & (F.col("_at_or_before") > 0))
               .select("team_id", "game_id",
                       F.explode(F.sequence(F.col("_at_or_before"),
                                            F.col("_at_or_before") + (n - 1))).alias("_pos")))
    return windows.join(positions, ["team_id", "_pos"]).select("team_id", "game_id", "target_game_id")


def total_yards() -> Column:
    """The receiving yards of a group of stat lines; a missing number counts as 0."""
    return F.sum(F.coalesce(F.col("receive_yards"), F.lit(0))).cast("bigint").alias("yards")


def ranked_receivers(yards: DataFrame, players: DataFrame) -> DataFrame:
    """The receivers among the rows (game_id, team_id, player_id, yards) with their rank in the game and team.

    `depth` is 1 for most yards; ties go to the smaller player id.
    """
    receivers = players.filter(F.col("position_abbreviation").isin(*RECEIVERS)).select("player_id")
    order = Window.partitionBy("game_id", "team_id").orderBy(F.desc("yards"), "player_id")
    return yards.join(receivers, "player_id", "left_semi").select(
        "game_id", "team_id", "player_id", "yards", F.row_number().over(order).alias("depth"))


def receiver_depth(team_games: DataFrame, targets: DataFrame, receiving: DataFrame, players: DataFrame,
                   n: int = LOOKBACK_GAMES) -> DataFrame:
    """Ranks the receivers of each team game in `targets` by their receiving yards in its lookback window.

    Returns game_id, team_id, player_id, yards and depth (see `ranked_receivers`).
    """
    slots = lookback_slots(team_games, receiving, n).join(
        targets.select(F.col("game_id").alias("target_game_id"), "team_id"), ["target_game_id", "team_id"], "left_semi")
    yards = (receiving.select("game_id", "team_id", "player_id", "receive_yards").join(slots, ["team_id", "game_id"])
             .groupBy(F.col("target_game_id").alias("game_id"), "team_id", "player_id").agg(total_yards()))
    return ranked_receivers(yards, players)
