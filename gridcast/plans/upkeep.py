"""Steps that bring a league's lasting tables up to date.

Each takes the league, whose feeds say what is new, and the store that holds the tables. Running a
step again, or after a run that broke off, gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridcast.operators import boxscores, ingest, models, projections, quality
from gridcast.operators.stats import KEY
from gridcast.plans import modeling
from gridcast.plans.league import League
from gridcast.sources.store import TableStore


def load_teams(lg: League, store: TableStore) -> DataFrame:
    return store.insert("teams", lg.teams, ["team_id"])


def load_players(lg: League, store: TableStore) -> DataFrame:
    return store.insert("players", lg.players, ["player_id"])


def load_games(lg: League, store: TableStore) -> DataFrame:
    """Games as first fetched. Results go into the table `games`, so these rows never change."""
    return store.insert("fetched_games", lg.games_as_loaded, ["game_id"])


def finalize_games(lg: League, store: TableStore) -> DataFrame:
    """Stored games with their results; only games whose result is new change."""
    return store.sync("games", ingest.finalize_games(load_games(lg, store), lg.feeds.game_feed))


def load_stat_table(lg: League, store: TableStore, table: str) -> DataFrame:
    """Flattens one category of the box scores that are not loaded yet.

    `<table>_responses` says which response each game's rows come from. A game loaded from a later response than
    the feed now has is loaded again, so the table does not depend on the order in which responses arrive.
    """
    pending = boxscores.not_yet_loaded(lg.loaded_boxscores, store.read(f"{table}_responses"))
    rows = store.replace_groups(table, boxscores.stat_lines(lg.feeds.boxscore_feed, pending, table),
                                pending.select("game_id"))
    # Written last: a run that breaks off before this loads the same games again.
    store.upsert(f"{table}_responses", pending, ["game_id"])
    return rows


def save_offensive_stats(lg: League, store: TableStore) -> DataFrame:
    """Brings the wide offensive table with actual fantasy points up to date."""
    return store.sync("offensive_player_stats", lg.offensive_player_stats)


def load_statuses(lg: League, store: TableStore) -> DataFrame:
    """Replaces the statuses of all loaded games; only then do the games count as loaded."""
    statuses = store.replace_groups("game_player_status", lg.game_player_status, lg.loaded_boxscores.select("game_id"))
    store.upsert("loaded_games", lg.loaded_boxscores, ["game_id"])
    return statuses


def merge_latest_games(lg: League, store: TableStore) -> DataFrame:
    """Merges the feed into the latest fetch kept of every game."""
    rows = ingest.upsert_games_latest(store.read("latest_game_fetches"), lg.feeds.game_feed)
    return ingest.game_columns(store.replace("latest_game_fetches", rows))


def save_quarantine(lg: League, store: TableStore) -> DataFrame:
    """Writes the counts of rejected rows and, apart from the loaded tables, the rows themselves."""
    f = lg.feeds
    for feed, rows in quality.rejected_rows(f.player_feed, f.game_feed, f.salary_sheet, f.boxscore_feed).items():
        store.replace(f"rejected_{feed}", rows)
    return store.replace("rejected_counts", quality.quarantine_counts(f.boxscore_feed, f.player_feed, f.game_feed,
                                                                      f.salary_sheet))


def save_salary_dates(lg: League, store: TableStore) -> DataFrame:
    """Writes the salaries with their dates, and the rows that stay undated to a table of their own."""
    dated = lg.dated_salaries
    store.replace("salaries", dated.where("not rejected").select(*lg.salaries.columns))
    store.replace("undated_salaries", dated.where("rejected").select(*lg.salaries.columns))
    return dated


def model_player_projections(lg: League, store: TableStore) -> DataFrame:
    """Player projections of models fitted with the settings of the last search, if there was one."""
    settings = models.chosen_settings(store.read("player_model_settings"))
    return modeling.project_players(lg, tuned=settings)


def save_player_projections(lg: League, store: TableStore, rows: DataFrame, table: str) -> DataFrame:
    """Upserts player projections together with their points."""
    store.upsert(table, projections.score_player_projections(rows, lg.games), KEY)
    return rows


def save_defense_projections(store: TableStore, rows: DataFrame, table: str) -> DataFrame:
    """Upserts defense projections together with their points."""
    store.upsert(table, projections.score_defense_projections(rows), ["game_id", "team_id"])
    return rows


def save_lineups(lg: League, store: TableStore) -> DataFrame:
    """Replaces the lineup of every sheet; a sheet with no feasible lineup loses its old one."""
    store.replace_groups("lineups", lg.best_lineups, lg.salaries.select("sheet_id"))
    return lg.best_lineups
