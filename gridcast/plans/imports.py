"""Loads from files other than the feeds: saved JSON responses and uploaded CSV salary sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators.salaries import read_salary_sheets
from gridcast.plans import upkeep
from gridcast.plans.league import League
from gridcast.rules import STAT_CATEGORIES
from gridcast.sources.responses import feeds_of_responses
from gridcast.sources.store import TableStore


def load_saved_responses(responses: DataFrame, store: TableStore) -> DataFrame:
    """Loads a league from saved responses (feed, text) and returns its players' games with names and points.

    Fills the tables of teams, players, games, the stat categories and the wide statistics. Unreadable responses go
    to the table `unreadable_responses` and stop nothing. Names and codes are null where a player or team is not stored.
    """
    feeds, unreadable = feeds_of_responses(responses)
    store.replace("unreadable_responses", unreadable)
    league = League(feeds)
    teams, players = upkeep.load_teams(league, store), upkeep.load_players(league, store)
    games = upkeep.finalize_games(league, store)
    for _, table, _ in STAT_CATEGORIES:
        upkeep.load_stat_table(league, store, table)
    stats = upkeep.save_offensive_stats(league, store)
    return (stats.select("game_id", "team_id", "player_id", "fantasy_points")
            .join(games.select("game_id", "season", "week"), "game_id", "left")
            .join(players.select("player_id", "first_name", "last_name"), "player_id", "left")
            .join(teams.select("team_id", "abbreviation"), "team_id", "left")
            .select("game_id", "team_id", "player_id", "season", "week", "first_name", "last_name", "abbreviation",
                    "fantasy_points"))


def load_salary_csv(rows: DataFrame, rejected: DataFrame, store: TableStore) -> DataFrame:
    """Adds the rows of CSV sheets to the salaries table and returns that table.

    Rows that came before keep their first upload time, so loading a file twice, or files in another order, changes
    nothing. Rejected lines go to the table `rejected_salary_lines`, each once.
    """
    before = store.read("rejected_salary_lines")
    store.replace("rejected_salary_lines", (rejected if before is None else before.unionByName(rejected)).distinct())
    stored = store.read("salaries")
    if stored is not None:
        rows = stored.select(*rows.columns).unionByName(rows)
    return store.replace("salaries", read_salary_sheets(rows)).select(
        "sheet_id", "league_code", "name", "team", "position", "salary", "game_date", "uploaded_at")
