"""Box score flattening: which response counts as loaded, and its stat lines and rosters.

A finished game's loaded box score is its earliest non-empty response. Choosing it needs only
(game_id, fetched_at), so the choice is a small aggregate. Each stat table reads just its own
arrays (Spark prunes the other nested columns at the scan) and shuffles them once, by game,
while they are still packed. Choosing responses, flattening them and resolving repeated lines
(`min_by` on the line's position) then all happen where a game lies. So do later steps that union
tables and group them by keys with the game among them: they need no shuffle of the many single lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators.ingest import FINAL
from gridcast.rules import CATEGORY_BY_TABLE

SIDES = ("team_1", "team_2")
KEY = ("game_id", "team_id", "player_id")
# Orders lines: side first (team 1 before team 2), then position in the array.
_SIDE_STRIDE = 1 << 32


def final_game_ids(games: DataFrame) -> DataFrame:
    return games.filter(F.col("event_status") == FINAL).select("game_id")


def loaded_responses(boxscore_feed: DataFrame, games: DataFrame) -> DataFrame:
    """(game_id, fetched_at) of the earliest non-empty response of every stored Final game."""
    return (boxscore_feed.filter(F.col("boxscore").isNotNull())
            .select("game_id", "fetched_at")
            .join(final_game_ids(games), "game_id", "left_semi")
            .groupBy("game_id").agg(F.min("fetched_at").alias("fetched_at")))


def not_yet_loaded(chosen: DataFrame, loaded: DataFrame | None) -> DataFrame:
    """The chosen responses (game_id, fetched_at) of games that are not loaded, or from a later response."""
    if loaded is None:
        return chosen
    before = loaded.select("game_id", F.col("fetched_at").alias("_loaded_at"))
    return (chosen.join(before, "game_id", "left").filter("_loaded_at is null or fetched_at < _loaded_at")
            .select("game_id", "fetched_at"))


def pending_boxscores(games: DataFrame, boxscore_feed: DataFrame) -> DataFrame:
    """Final games with no non-empty response yet: the work list of the next load."""
    loaded = boxscore_feed.filter(F.col("boxscore").isNotNull()).select("game_id")
    return (games.filter(F.col("event_status") == FINAL)
            .join(loaded, "game_id", "left_anti")
            .select("game_id", "league_id", "season"))


def _entries(feed: DataFrame, chosen: DataFrame, root: str, array_path: str, player_path: str,
             fields: Sequence[str]) -> DataFrame:
    """Array entries of both sides of the chosen responses as rows, with team, player and an ordering number.

    The two sides become two rows first (`inline`), then one `posexplode` flattens their
    arrays, so each category costs one scan that reads only its own nested columns.
    """
    sides = F.array(*[F.struct(F.lit(n).alias("_side"),
                               F.col(f"{root}.teams.{side}.team_id").alias("team_id"),
                               F.col(f"{root}.teams.{side}.{array_path}").alias("_arr"))
                      for n, side in enumerate(SIDES)])
    packed = feed.select("game_id", "fetched_at", sides.alias("_sides")).repartition("game_id")
    # An equality of times would become a key of the join, and the rows would no longer lie by game alone.
    taken = (packed.join(chosen.select("game_id", F.col("fetched_at").alias("_chosen_at")), "game_id")
             .filter(F.col("fetched_at").between(F.col("_chosen_at"), F.col("_chosen_at"))))
    per_side = taken.select("game_id", F.inline("_sides"))
    exploded = per_side.select("game_id", "team_id", "_side", F.posexplode("_arr").alias("_pos", "_e"))
    return exploded.select(
        "game_id", "team_id",
        F.col(f"_e.{player_path}").alias("player_id"),
        (F.col("_side").cast("long") * F.lit(_SIDE_STRIDE) + F.col("_pos")).alias("_ord"),
        *[F.col(f"_e.{f}").alias(f) for f in fields])


def _first_line_per_key(entries: DataFrame, fields: Sequence[str]) -> DataFrame:
    return entries.groupBy(*KEY).agg(*[F.min_by(f, "_ord").alias(f) for f in fields])


def stat_lines(boxscore_feed: DataFrame, chosen: DataFrame, table: str) -> DataFrame:
    """One stored stat table: a row per game, team and player of one line category.

    Lines with a null player or side team are dropped; a repeated key keeps its first line,
    team 1 before team 2.
    """
    array, measures = CATEGORY_BY_TABLE[table]
    entries = _entries(boxscore_feed, chosen, "boxscore", f"players.{array}", "player.player_id", measures)
    entries = entries.filter(F.col("team_id").isNotNull() & F.col("player_id").isNotNull())
    return _first_line_per_key(entries, measures)


def roster_statuses(boxscore_feed: DataFrame, chosen: DataFrame) -> DataFrame:
    """Roster entries of both sides of the loaded responses: starter and inactive flags."""
    fields = ("is_starter", "is_inactive")
    entries = _entries(boxscore_feed, chosen, "rosters", "roster", "player_id", fields)
    return _first_line_per_key(entries.filter(F.col("player_id").isNotNull()), fields)
