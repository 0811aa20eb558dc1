"""Named queries over a folder of raw feeds: each takes (spark, folder) and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each one opens the feeds in
`folder` (`<folder>/<feed>.parquet`), builds the derived tables it needs through `League`,
and returns the result lazily with the documented columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import ingest, projections, quality, reports
from gridcast.operators import salaries as salaries_ops
from gridcast.operators.lookback import receiver_depth
from gridcast.operators.stats import KEY
from gridcast.plans import jobs, upkeep
from gridcast.plans.league import League
from gridcast.sources.feeds import feed_path
from gridcast.sources.store import TableStore
from gridcast.streaming import jobs as stream_jobs
from gridcast.rules import FULL_GRID, OFFENSIVE_MEASURES, STAT_CATEGORIES, ModelGrid

GAME_COLUMNS = list(ingest.GAME_COLUMNS)


def _league(spark: SparkSession, folder: str) -> League:
    return League.open(spark, folder)


def _with_store(spark: SparkSession, folder: str) -> tuple[League, TableStore]:
    return League.open(spark, folder), TableStore(spark, folder)


# ---- loading
def load_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Teams table: the first fetch of every team."""
    return upkeep.load_teams(*_with_store(spark, folder))


def load_players(spark: SparkSession, folder: str) -> DataFrame:
    """Players table: offensive players as first fetched, with default birth date and team."""
    return upkeep.load_players(*_with_store(spark, folder))


def load_games(spark: SparkSession, folder: str) -> DataFrame:
    """Games table as first fetched, preseason dropped, home and away resolved."""
    return upkeep.load_games(*_with_store(spark, folder))


def finalize_games(spark: SparkSession, folder: str) -> DataFrame:
    """Stored games after applying finished results."""
    return upkeep.finalize_games(*_with_store(spark, folder))


def pending_boxscores(spark: SparkSession, folder: str) -> DataFrame:
    """Final games whose box score is not loaded yet."""
    return _league(spark, folder).pending_boxscores


def _stat_table(table: str):
    def query(spark: SparkSession, folder: str) -> DataFrame:
        return upkeep.load_stat_table(*_with_store(spark, folder), table)
    query.__name__ = f"load_{table}"
    query.__doc__ = f"The {table} table flattened from loaded box scores."
    return query


load_passing_stats = _stat_table("passing_stats")
load_rushing_stats = _stat_table("rushing_stats")
load_receiving_stats = _stat_table("receiving_stats")
load_punt_return_stats = _stat_table("punt_return_stats")
load_kick_return_stats = _stat_table("kick_return_stats")
load_defensive_player_stats = _stat_table("defensive_player_stats")


def load_game_player_status(spark: SparkSession, folder: str) -> DataFrame:
    """Observed statuses of loaded games, with departed recent players as inactive."""
    return upkeep.load_statuses(*_with_store(spark, folder))


# ---- wide statistics
def offense_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every game, team and player with at least one offensive stat line."""
    return _league(spark, folder).offense_keys


def offensive_player_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The wide offensive table: all 28 measures per game, team and player."""
    return upkeep.save_offensive_stats(*_with_store(spark, folder)).select(*KEY, *OFFENSIVE_MEASURES)


def actual_fantasy_points(spark: SparkSession, folder: str) -> DataFrame:
    """Actual fantasy points per game, team and player, in exact decimals."""
    return upkeep.save_offensive_stats(*_with_store(spark, folder)).select(*KEY, "fantasy_points")


def defense_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Both defending teams of every stored Final game."""
    return _league(spark, folder).defense_keys.select("game_id", "team_id")


def defensive_team_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per game and defending team, the 28 measures its opponent's offense produced."""
    lg, store = _with_store(spark, folder)
    return store.replace("defensive_team_stats", lg.defensive_team_stats)


def actual_defense_points(spark: SparkSession, folder: str) -> DataFrame:
    """Actual defense points per game: sacks, interceptions and the points-allowed tier."""
    return _league(spark, folder).actual_defense_points


# ---- schedule and statuses
def team_games(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's Final and next-slate games with home flag, opponent and lookback start."""
    lg, store = _with_store(spark, folder)
    return store.sync("team_games", lg.team_games)


def next_slate(spark: SparkSession, folder: str) -> DataFrame:
    """Each league's earliest (season, week) among its Pre-Game games."""
    return _league(spark, folder).next_slate


def upcoming_games(spark: SparkSession, folder: str) -> DataFrame:
    """Games of each league's next slate with their local game day."""
    return _league(spark, folder).upcoming_games


def latest_game_per_team(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's latest game with recorded player statuses."""
    return _league(spark, folder).latest_game_per_team.select("team_id", "game_id")


def project_player_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Projected starters and inactive players for upcoming games."""
    lg, store = _with_store(spark, folder)
    return store.sync("projected_player_status", lg.projected_statuses)


# ---- feed quality
def quarantine_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows and nested entries per feed and reason."""
    return upkeep.save_quarantine(*_with_store(spark, folder))


def feed_repeat_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated and conflicting rows of every raw feed by its natural key."""
    f = _league(spark, folder).feeds
    parts = [quality.repeat_audit(f.team_feed, "team_feed", ["team_id"], "fetched_at"),
             quality.repeat_audit(f.player_feed, "player_feed", ["player_id"], "fetched_at"),
             quality.repeat_audit(f.game_feed, "game_feed", ["game_id"], "fetched_at"),
             quality.repeat_audit(f.boxscore_feed, "boxscore_feed", ["game_id"], "fetched_at"),
             quality.repeat_audit(f.salary_sheet, "salary_sheet", ["sheet_id", "name", "team", "position"],
                                  "uploaded_at")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_final_results(spark: SparkSession, folder: str) -> DataFrame:
    """Games whose first Final result arrived more than a week after kickoff."""
    return quality.late_final_results(_league(spark, folder).feeds.game_feed)


def player_team_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's team assignments as intervals, one per change."""
    return quality.player_team_history(_league(spark, folder).feeds.player_feed)


def upsert_games_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Games where the latest fetch of each game wins, merged into those stored before."""
    return upkeep.merge_latest_games(*_with_store(spark, folder))


def unloaded_final_games(spark: SparkSession, folder: str) -> DataFrame:
    """Per league, Final games still waiting for a box score and how long."""
    lg = _league(spark, folder)
    return reports.unloaded_final_games(lg.pending_boxscores, lg.games, lg.feeds.boxscore_feed)


# ---- reports
def team_season_offense(spark: SparkSession, folder: str) -> DataFrame:
    """Offensive totals and fantasy points per team and season."""
    lg = _league(spark, folder)
    return reports.team_season_offense(lg.offensive_player_stats, lg.games)


def player_season_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Production and fantasy points per player, team and season."""
    lg = _league(spark, folder)
    return reports.player_season_totals(lg.offensive_player_stats, lg.games)


def defense_allowed_averages(spark: SparkSession, folder: str) -> DataFrame:
    """What each defense allowed per game in a season, by category."""
    lg = _league(spark, folder)
    return reports.defense_allowed_averages(lg.defensive_team_stats, lg.games)


def league_allowed_averages(spark: SparkSession, folder: str) -> DataFrame:
    """What defenses allowed per team game in each league and season."""
    lg = _league(spark, folder)
    return reports.league_allowed_averages(lg.defensive_team_stats, lg.games)


def opponent_adjusted_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's game statistics, adjusted for the strength of the defense faced."""
    lg = _league(spark, folder)
    allowed = lg.defensive_team_stats
    return reports.opponent_adjusted_stats(lg.offensive_player_stats, lg.games,
                                           reports.defense_allowed_averages(allowed, lg.games),
                                           reports.league_allowed_averages(allowed, lg.games))


def stat_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Players whose fantasy points changed through a box score that came after the loaded one."""
    lg = _league(spark, folder)
    return reports.stat_corrections(lg.offensive_player_stats, lg.corrected_points, lg.later_responses)


def defense_vs_position(spark: SparkSession, folder: str) -> DataFrame:
    """Fantasy points each defense allowed per game to each position and season."""
    lg = _league(spark, folder)
    return reports.defense_vs_position(lg.offensive_player_stats, lg.games, lg.players)


def starter_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each player was listed, started and inactive per team and season."""
    lg = _league(spark, folder)
    return reports.starter_rates(lg.game_player_status, lg.games)


def receiver_depth_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's receivers for its upcoming game, ranked by lookback receiving yards."""
    lg = _league(spark, folder)
    return receiver_depth(lg.team_games, lg.upcoming_team_games, lg.stat_table("receiving_stats"), lg.players, lg.lookback)


def player_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of each player's fantasy points per season (3 games or more)."""
    lg = _league(spark, folder)
    return reports.player_consistency(lg.offensive_player_stats, lg.games)


def top_weekly_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """The five best actual scores of every league week."""
    lg = _league(spark, folder)
    return reports.top_weekly_scorers(lg.offensive_player_stats, lg.games)


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct players with a stat line per league and season."""
    lg = _league(spark, folder)
    tables = [lg.stat_table(t) for _, t, _ in STAT_CATEGORIES]
    return reports.approx_distinct_players(tables, lg.games)


def approx_point_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated 50th, 90th and 99th percentiles of actual points per position."""
    lg = _league(spark, folder)
    return reports.approx_point_percentiles(lg.offensive_player_stats, lg.players)


def player_game_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every player-game with its game context, status and fantasy points."""
    lg = _league(spark, folder)
    return reports.player_game_log(lg.offensive_player_stats, lg.games, lg.game_player_status)


# ---- stand-in projections, scoring and backtest
def naive_player_projections(spark: SparkSession, folder: str) -> DataFrame:
    """Lookback means of the 12 scoring targets for players of upcoming games."""
    return _league(spark, folder).naive_player_projections


def naive_defense_projections(spark: SparkSession, folder: str) -> DataFrame:
    """Lookback means of the defense targets for teams of upcoming games."""
    return _league(spark, folder).naive_defense_projections


def score_player_projections(spark: SparkSession, folder: str) -> DataFrame:
    """Projected fantasy points of player projections (bonuses for open games)."""
    lg, store = _with_store(spark, folder)
    store.upsert("lookback_player_projections", lg.scored_player_projections, KEY)
    return lg.scored_player_projections.select(*KEY, "proj_points")


def score_defense_projections(spark: SparkSession, folder: str) -> DataFrame:
    """Projected defense points of defense projections."""
    lg, store = _with_store(spark, folder)
    store.upsert("lookback_defense_projections", lg.scored_defense_projections, ["game_id", "team_id"])
    return lg.scored_defense_projections.select("game_id", "team_id", "proj_points")


def backtest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Bias and mean absolute error of lookback-mean projections per league."""
    lg = _league(spark, folder)
    return projections.backtest_lookback_means(lg.team_games, lg.offensive_player_stats, lg.games, lg.lookback)


# ---- salaries and lineups
def read_salary_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Usable salary rows with re-sent copies collapsed."""
    lg, store = _with_store(spark, folder)
    return store.replace("salaries", lg.salaries).select(
        "sheet_id", "league_code", "name", "team", "position", "salary", "game_date", "uploaded_at")


def player_proj_points(spark: SparkSession, folder: str) -> DataFrame:
    """Projected players with a matchable name and current team code."""
    return _league(spark, folder).player_proj_points


def match_player_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """Salary rows paired with projected players by name, team code and league."""
    return _league(spark, folder).player_salary_pairs.drop("league_code")


def match_defense_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """Salary rows paired with team defenses by trimmed nickname and league."""
    return _league(spark, folder).defense_salary_pairs.drop("league_code")


def reconcile_salary_names(spark: SparkSession, folder: str) -> DataFrame:
    """The player behind every name on the salary sheets, also where its spelling differs."""
    lg = _league(spark, folder)
    return salaries_ops.reconcile_names(lg.salaries, lg.players, lg.teams, lg.leagues)


def date_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """Salary rows with dates filled from matched upcoming games, and a rejected flag."""
    return upkeep.save_salary_dates(*_with_store(spark, folder)).select(
        "sheet_id", "name", "team", "position", "salary", "game_date", "rejected")


def candidate_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Best-value candidates per sheet, pool and salary band."""
    return _league(spark, folder).candidate_pools


def best_lineups(spark: SparkSession, folder: str) -> DataFrame:
    """The highest-projected lineup under the cap for every sheet with a feasible one."""
    return upkeep.save_lineups(*_with_store(spark, folder))


def lineup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each chosen lineup slot by slot with readable names."""
    return _league(spark, folder).lineup_report


def salary_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Past salaries against actual points, as points per 1,000 salary."""
    lg = _league(spark, folder)
    return salaries_ops.salary_value_report(lg.salaries, lg.offensive_player_stats, lg.players, lg.teams, lg.games)


def slate_match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sheet: rows, matched player and defense rows, and dated rows."""
    lg = _league(spark, folder)
    return salaries_ops.slate_match_summary(lg.dated_salaries, lg.player_salary_pairs, lg.defense_salary_pairs)


def project_players(spark: SparkSession, folder: str) -> DataFrame:
    """Model projections of the 12 targets for active players of upcoming games."""
    lg, store = _with_store(spark, folder)
    rows = lg._stored("player_projections", upkeep.model_player_projections(lg, store))
    return upkeep.save_player_projections(lg, store, rows, "player_projections")


# ---- streams
def stream_game_status(spark: SparkSession, folder: str) -> DataFrame:
    """Stored games kept current from the game feed read as a stream."""
    return TableStore(spark, folder).sync("games", stream_jobs.stream_games(spark, feed_path(folder, "game_feed")))


def stream_salary_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """The salaries table after streaming every upload, each sheet once."""
    rows = stream_jobs.stream_salary_uploads(spark, feed_path(folder, "salary_sheet"))
    return TableStore(spark, folder).replace("salaries", rows)


def stream_boxscore_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Streams games and box scores, stores the six stat tables and statuses, returns the wide table."""
    lg = stream_jobs.stream_boxscore_ingest(spark, feed_path(folder, "game_feed"), feed_path(folder, "boxscore_feed"))
    store = TableStore(spark, folder)
    for _, table, _ in STAT_CATEGORIES:
        upkeep.load_stat_table(lg, store, table)
    upkeep.load_statuses(lg, store)
    return lg.offensive_player_stats.select(*KEY, *OFFENSIVE_MEASURES)


def stream_live_fantasy_points(spark: SparkSession, folder: str) -> DataFrame:
    """Live fantasy points from each game's latest box score response."""
    return stream_jobs.stream_live_fantasy_points(spark, feed_path(folder, "boxscore_feed"))


def stream_final_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Finished games per league and UTC day from the game feed stream."""
    return stream_jobs.stream_final_counts(spark, feed_path(folder, "game_feed"))


# ---- jobs
def weekly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the weekly refresh and returns the row count of every table it wrote."""
    return jobs.weekly_refresh(_league(spark, folder))


def daily_update(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the daily model projections and lineup search; returns the stored lineups by slot."""
    return jobs.daily_update(*_with_store(spark, folder))


def daily_update_lineups(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the daily job and returns the salary and projected points of every pick."""
    return jobs.daily_update_lineups(*_with_store(spark, folder))


def historical_lineup_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Lineups chosen for past sheets from as-of projections, with the points they scored."""
    return jobs.historical_lineup_backtest(_league(spark, folder))
