"""End-to-end jobs: the weekly refresh, the daily lineup update and the historical backtest."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.columns import full_name, player_name_key, team_code_key
from gridcast.functions.scoring import projected_points
from gridcast.operators import boxscores, lineups, projections, quality
from gridcast.operators.ingest import FINAL
from gridcast.operators.stats import KEY
from gridcast.plans import modeling, upkeep
from gridcast.plans.league import League
from gridcast.rules import DEFENSE_TARGETS, DST_POSITION, PLAYER_TARGETS, STAT_CATEGORIES
from gridcast.sources.feeds import FeedSet
from gridcast.sources.store import TableStore


def _row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def weekly_refresh(lg: League) -> DataFrame:
    """Feeds to base tables, stat tables, wide statistics with points, team games and projected
    statuses, written in dependency order; rejected feed rows are written apart.

    With `League(previous=...)` only responses of games not loaded by the earlier run are
    flattened, and statuses are recomputed only for games they can affect. Each run writes a
    new folder (`lg.folder`), so a stopped run leaves the previous tables intact.

    Returns the row count of every table written.
    """
    tables = {"teams": lg._stored("teams", lg.teams), "players": lg._stored("players", lg.players),
              "games": lg.games}
    for _, table, _ in STAT_CATEGORIES:
        tables[table] = lg.stat_table(table) if lg.previous else lg._stored(table, lg.stat_table(table))
    tables["offensive_player_stats"] = lg.offensive_player_stats
    tables["defensive_team_stats"] = lg._stored("defensive_team_stats", lg.defensive_team_stats)
    tables["team_games"] = lg.team_games
    tables["rosters"] = lg.rosters if lg.previous else lg._stored("rosters", lg.rosters)
    tables["game_player_status"] = lg.game_player_status
    tables["salaries"] = lg._stored("salaries", lg.salaries)
    tables["projected_statuses"] = lg.projected_statuses
    f = lg.feeds
    for name, rows in quality.rejected_rows(f.player_feed, f.game_feed, f.salary_sheet, f.boxscore_feed).items():
        tables[f"rejected_{name}"] = lg._stored(f"rejected_{name}", rows)
    # Written last: only now do the games count as loaded for a run that starts from these tables.
    tables["loaded_responses"] = lg._stored("loaded_responses", lg.loaded_boxscores)
    return _row_counts(tables)


REFRESHED_KEYS = {
    "teams": ["team_id"], "players": ["player_id"], "games": ["game_id"], **{t: KEY for _, t, _ in STAT_CATEGORIES},
    "game_player_status": KEY, "offensive_player_stats": KEY, "defensive_team_stats": ["game_id", "team_id"],
    "team_games": ["game_id", "team_id"], "projected_player_status": KEY}


def refresh_stored_tables(feeds: FeedSet, store: TableStore) -> DataFrame:
    """The weekly refresh on top of the stored tables; reports what changed in each.

    Only box scores that are not loaded yet are flattened, and only the statuses they can affect are worked out
    again. The tables end up as one load of all feeds would leave them, and a run without news writes nothing.
    A run that broke off is simply repeated: games count as loaded once everything else is written.

    Returns (table_name, rows_before, rows_after, added, changed, removed); rows are told apart by the table's key.
    """
    before = {name: store.read(name) for name in REFRESHED_KEYS}
    first_run = store.read("loaded_responses") is None
    lg = League(feeds, previous=None if first_run else store)
    upkeep.load_teams(lg, store)
    players, games = upkeep.load_players(lg, store), upkeep.finalize_games(lg, store)
    lg.__dict__.update(players=players, games=games)
    loaded = lg.new_responses.select("game_id")
    for _, table, _ in STAT_CATEGORIES:
        lines = boxscores.stat_lines(feeds.boxscore_feed, lg.new_responses, table)
        lg.use_stat_table(table, store.replace_groups(table, lines, loaded))
    lg.__dict__["rosters"] = store.replace_groups(
        "rosters", boxscores.roster_statuses(feeds.boxscore_feed, lg.new_responses), loaded)
    lg.__dict__["offensive_player_stats"] = store.replace_groups("offensive_player_stats", lg.new_offense, loaded)
    # Statuses compare the schedule with the stored one, so they come before it.
    if first_run:
        statuses = store.replace("game_player_status", lg.game_player_status)
    else:
        statuses = store.replace_groups("game_player_status", *lg.changed_statuses)
    lg.__dict__["game_player_status"] = statuses
    store.sync("defensive_team_stats", lg.defensive_team_stats)
    store.sync("team_games", lg.team_games)
    store.sync("projected_player_status", lg.projected_statuses)
    store.upsert("loaded_responses", lg.new_responses, ["game_id"])
    report = [table_changes(name, before[name], store.read(name), keys) for name, keys in REFRESHED_KEYS.items()]
    return reduce(DataFrame.unionByName, report)


def table_changes(name: str, before: DataFrame | None, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row that compares two versions of a table by its key; null values equal each other."""
    values = [c for c in after.columns if c not in keys]
    old = after.limit(0) if before is None else before
    both = (old.select(*keys, F.struct(*values).alias("_old"))
            .join(after.select(*keys, F.struct(*values).alias("_new")), list(keys), "full"))
    return both.agg(
        F.count("_old").alias("rows_before"), F.count("_new").alias("rows_after"),
        F.count_if(F.col("_old").isNull()).alias("added"),
        F.count_if(F.col("_old").isNotNull() & F.col("_new").isNotNull() & (F.col("_old") != F.col("_new"))).alias("changed"),
        F.count_if(F.col("_new").isNull()).alias("removed")).select(F.lit(name).alias("table_name"), "*")


def use_model_projections(lg: League, store: TableStore) -> League:
    """Switches the league's player and defense projections to the fitted models."""
    lg.__dict__["player_projections"] = lg._stored("player_projections", upkeep.model_player_projections(lg, store))
    lg.__dict__["defense_projections"] = lg._stored("defense_projections", modeling.project_defenses(lg))
    return lg


def daily_update(lg: League, store: TableStore) -> DataFrame:
    """Projects players and defenses with the models, scores them, dates salaries and stores
    the best lineup of every open sheet. Returns the lineups slot by slot."""
    use_model_projections(lg, store)
    upkeep.save_player_projections(lg, store, lg.player_projections, "player_projections")
    upkeep.save_defense_projections(store, lg.defense_projections, "defense_projections")
    upkeep.save_salary_dates(lg, store)
    upkeep.save_lineups(lg, store)
    return lg.lineup_report


def daily_update_lineups(lg: League, store: TableStore) -> DataFrame:
    """The daily update, returning each lineup's picks with the salary and projected points they were chosen for."""
    daily_update(lg, store)
    return lineups.lineup_entries(lg.best_lineups, lg.candidate_pools)


def _past_projections(lg: League) -> tuple[DataFrame, DataFrame]:
    """Projections of every past team game from its lookback window, as of that game."""
    targets = lg.offensive_player_stats.select(*KEY, *PLAYER_TARGETS)
    player_means = projections.lookback_means(lg.team_games, targets, PLAYER_TARGETS, n=lg.lookback)
    finals = lg.games.filter(F.col("event_status") == FINAL).select("game_id")
    players = (player_means.join(finals, "game_id", "left_semi")
               .select(*KEY, projected_points(with_bonus=True, null_as_zero=True).alias("proj_points")))
    values = projections.defense_game_values(lg.defensive_team_stats, lg.stat_table("defensive_player_stats"))
    defense_means = projections.lookback_means(lg.team_games, values, DEFENSE_TARGETS, by_player=False,
                                               n=lg.lookback)
    defenses = projections.score_defense_projections(defense_means.join(finals, "game_id", "left_semi"))
    return players, defenses


def historical_lineup_backtest(lg: League) -> DataFrame:
    """Per past salary sheet: the lineup chosen from projections made as of its games, scored
    with the points actually scored.

    Candidates are salary rows dated to a finished game of the player's (or defense's) team on
    that day; a QB's defense may not be his opponent in that game. A player projected but not
    playing scores 0.
    """
    players, defenses = _past_projections(lg)
    players = lg._stored("past_player_projections", players)
    defenses = lg._stored("past_defense_projections", defenses)
    sal = lg.salaries.filter(F.col("game_date").isNotNull())
    games = lg.games.filter(F.col("event_status") == FINAL).select("game_id", F.to_date("date_start").alias("_day"))
    codes = lg.teams.join(lg.leagues.select("league_id", "league_code"), "league_id").select(
        "team_id", F.col("abbreviation").alias("_team"), "nickname", "league_code")
    names = lg.players.select("player_id", player_name_key(full_name("first_name", "last_name")).alias("_name"))
    context = lg.team_games.select("game_id", "team_id", "opp_team_id").join(games, "game_id")
    player_side = (players.join(names, "player_id").join(context, ["game_id", "team_id"])
                   .join(codes.select("team_id", "_team", "league_code"), "team_id"))
    player_rows = (sal.filter(F.col("position") != DST_POSITION)
                   .select("sheet_id", "league_code", "position", "salary", F.col("game_date").alias("_day"),
                           player_name_key("name").alias("_name"), team_code_key("team").alias("_team"))
                   .join(player_side, ["_name", "_team", "league_code", "_day"])
                   .filter(F.col("proj_points") != 0))
    player_rows = lg._stored("past_player_candidates", player_rows)
    defense_side = (defenses.join(context, ["game_id", "team_id"])
                    .join(codes.select("team_id", F.col("nickname").alias("_name"), "league_code"), "team_id"))
    defense_rows = (sal.select("sheet_id", "league_code", "salary", F.col("game_date").alias("_day"),
                               F.trim("name").alias("_name"))
                    .join(defense_side, ["_name", "league_code", "_day"])
                    .filter(F.col("proj_points").isNotNull() & (F.col("proj_points") != 0)))
    defense_rows = lg._stored("past_defense_candidates", defense_rows)
    pools = lg._stored("past_candidate_pools", lineups.candidate_pools(player_rows, defense_rows))
    qb_games = player_rows.filter(F.col("position") == "QB").select(
        "sheet_id", F.col("player_id").alias("qb"), F.col("opp_team_id").alias("dst"))
    chosen = lg._stored("past_best_lineups",
                        lineups.best_lineups_with(pools, qb_games, qb_games.select("sheet_id", "qb")))
    return _score_lineups(lg, chosen, player_rows, defense_rows)


def _score_lineups(lg: League, chosen: DataFrame, player_rows: DataFrame, defense_rows: DataFrame) -> DataFrame:
    slots = ["qb", "rb", "wr1", "wr2", "flex1", "flex2"]
    picks = chosen.select("sheet_id", "total_salary", F.col("total_points").alias("projected_points"),
                          F.explode(F.array(*slots)).alias("player_id"))
    played = player_rows.select("sheet_id", "player_id", "game_id", "team_id").distinct()
    actual = lg.offensive_player_stats.select(*KEY, "fantasy_points")
    player_points = (picks.join(played, ["sheet_id", "player_id"], "left").join(actual, KEY, "left")
                     .groupBy("sheet_id").agg(F.sum(F.coalesce("fantasy_points", F.lit(0))).alias("_p")))
    dst_games = defense_rows.select("sheet_id", F.col("team_id").alias("dst"), "game_id").distinct()
    dst_points = (chosen.select("sheet_id", "dst").join(dst_games, ["sheet_id", "dst"], "left")
                  .join(lg.actual_defense_points.select("game_id", F.col("team_id").alias("dst"), "points"),
                        ["game_id", "dst"], "left")
                  .groupBy("sheet_id").agg(F.sum(F.coalesce("points", F.lit(0))).alias("_d")))
    return (chosen.join(player_points, "sheet_id", "left").join(dst_points, "sheet_id", "left")
            .select("sheet_id", "qb", "rb", "wr1", "wr2", "flex1", "flex2", "dst", "total_salary",
                    F.col("total_points").alias("projected_points"),
                    (F.coalesce("_p", F.lit(0)) + F.coalesce("_d", F.lit(0))).cast("decimal(18,2)")
                    .alias("actual_points")))
