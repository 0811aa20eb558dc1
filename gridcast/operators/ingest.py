"""Base tables from the raw feeds: teams, players and games.

Each loader keeps the first fetched row per key ("first write wins"), so loading the feed in
batches, or twice, gives the same table. `finalize_games` applies results that arrive later,
and `upsert_games_latest` is the alternative where the newest fetch wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.columns import birth_date, local_start
from gridcast.operators.dedupe import first_per_key, latest_per_key
from gridcast.rules import NO_TEAM, OFFENSIVE_POSITION_IDS

TEAM_COLUMNS = ("team_id", "league_id", "abbreviation", "location", "nickname", "full_name",
                "venue_id", "venue_name")
PLAYER_COLUMNS = ("player_id", "stats_ref_id", "first_name", "middle_name", "last_name",
                  "birth_date", "position_id", "position_abbreviation", "current_team_id")
GAME_COLUMNS = ("game_id", "league_id", "season", "week", "date_start", "home_team", "away_team",
                "temperature", "field_conditions", "event_status")
FINAL = "Final"
PRE_GAME = "Pre-Game"


def load_teams(team_feed: DataFrame) -> DataFrame:
    """One row per team: its earliest fetch, values copied exactly."""
    return first_per_key(team_feed, ["team_id"]).select(*TEAM_COLUMNS)


def current_team(team: str = "team") -> F.Column:
    """The team a player fetch names: its id when `is_set`, else the no-team marker."""
    return F.when(F.col(f"{team}.is_set"), F.col(f"{team}.team_id")).otherwise(F.lit(NO_TEAM).cast("long"))


def load_players(player_feed: DataFrame) -> DataFrame:
    """Offensive players, first fetch per player, with default birth date and team."""
    offensive = player_feed.filter(F.col("position.position_id").isin(*OFFENSIVE_POSITION_IDS))
    first = first_per_key(offensive, ["player_id"])
    return first.select(
        "player_id", "stats_ref_id", "first_name", "middle_name", "last_name",
        birth_date("birth_date").alias("birth_date"),
        F.col("position.position_id").alias("position_id"),
        F.col("position.abbreviation").alias("position_abbreviation"),
        current_team().alias("current_team_id"))


def not_preseason(game_feed: DataFrame) -> DataFrame:
    """Drops preseason rows (event type 0); a null type is kept."""
    return game_feed.filter(~F.col("event_type.event_type_id").eqNullSafe(0))


def game_columns(rows: DataFrame) -> DataFrame:
    """Maps feed rows to the games table: team 1 is home when it says so, else team 2."""
    team_1_home = F.coalesce(F.col("team_1.is_at_home"), F.lit(False))
    return rows.select(
        "game_id", "league_id", "season", "week",
        local_start("date_start").alias("date_start"),
        F.when(team_1_home, F.col("team_1.team_id")).otherwise(F.col("team_2.team_id")).alias("home_team"),
        F.when(team_1_home, F.col("team_2.team_id")).otherwise(F.col("team_1.team_id")).alias("away_team"),
        F.col("weather.temperature").alias("temperature"),
        F.col("weather.field_conditions").alias("field_conditions"),
        F.col("event_status.name").alias("event_status"))


def load_games(game_feed: DataFrame) -> DataFrame:
    """Games as first fetched, without preseason games."""
    return game_columns(first_per_key(not_preseason(game_feed), ["game_id"]))


def finalize_games(games: DataFrame, game_feed: DataFrame) -> DataFrame:
    """Marks stored games Final once the feed reports a result, taking that result's weather.

    The weather comes from the earliest Final fetch. A game already stored as Final keeps its
    values, and games the table does not hold are never inserted.
    """
    finals = not_preseason(game_feed).filter(F.col("event_status.name") == FINAL)
    first_final = (first_per_key(finals, ["game_id"])
                   .select("game_id",
                           F.col("weather.temperature").alias("_temperature"),
                           F.col("weather.field_conditions").alias("_field_conditions")))
    joined = games.join(first_final.withColumn("_has_final", F.lit(True)), "game_id", "left")
    update = (~F.col("event_status").eqNullSafe(FINAL)) & F.col("_has_final").eqNullSafe(True)
    return joined.select(
        "game_id", "league_id", "season", "week", "date_start", "home_team", "away_team",
        F.when(update, F.col("_temperature")).otherwise(F.col("temperature")).alias("temperature"),
        F.when(update, F.col("_field_conditions")).otherwise(F.col("field_conditions")).alias("field_conditions"),
        F.when(update, F.lit(FINAL)).otherwise(F.col("event_status")).alias("event_status"))


def stored_games(game_feed: DataFrame) -> DataFrame:
    """The games table after loading and applying results: what other jobs read."""
    return finalize_games(load_games(game_feed), game_feed)


def upsert_games_latest(stored_rows: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merges a batch of feed rows where the latest fetch of a game replaces the stored one.

    `stored_rows` holds the feed rows kept so far (one per game), so replaying a batch, or
    batches out of order, converges to the same table. Map with `game_columns` to read it.
    """
    rows = not_preseason(batch)
    if stored_rows is not None:
        rows = stored_rows.unionByName(rows)
    return latest_per_key(rows, ["game_id"])
