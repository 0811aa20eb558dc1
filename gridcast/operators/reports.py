"""Season and league reports over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.scoring import POINTS
from gridcast.operators.ingest import FINAL

ALLOWED_AVERAGED = ("pass_net_yards", "rush_net_yards", "receive_yards", "pass_touchdowns",
                    "rush_touchdowns", "receive_touchdowns")


def _seasons(games: DataFrame) -> DataFrame:
    return games.select("game_id", "league_id", "season", "week")


def team_season_offense(points: DataFrame, games: DataFrame) -> DataFrame:
    """Per team and season: games played and offensive totals with fantasy points."""
    summed = ("pass_net_yards", "rush_net_yards", "receive_yards", "pass_touchdowns", "rush_touchdowns",
              "receive_touchdowns")
    return (points.join(_seasons(games), "game_id")
            .groupBy("team_id", "season")
            .agg(F.count_distinct("game_id").alias("games"),
                 *[F.sum(m).alias(m) for m in summed],
                 F.sum("fantasy_points").cast(POINTS).alias("fantasy_points")))


def player_season_totals(points: DataFrame, games: DataFrame) -> DataFrame:
    """Per player, team and season: rows, production sums and fantasy points."""
    summed = ("pass_net_yards", "pass_touchdowns", "rush_net_yards", "rush_touchdowns", "receive_caught",
              "receive_yards", "receive_touchdowns")
    return (points.join(_seasons(games), "game_id")
            .groupBy("player_id", "team_id", "season")
            .agg(F.count(F.lit(1)).alias("games"),
                 *[F.sum(m).alias(m) for m in summed],
                 F.sum("fantasy_points").cast(POINTS).alias("fantasy_points")))


def defense_allowed_averages(allowed: DataFrame, games: DataFrame) -> DataFrame:
    """Per defending team and season: the mean allowed per game, by category."""
    return (allowed.join(_seasons(games), "game_id")
            .groupBy("team_id", "season")
            .agg(F.count(F.lit(1)).alias("games"),
                 *[F.avg(m).alias(f"avg_{m}") for m in ALLOWED_AVERAGED]))


def league_allowed_averages(allowed: DataFrame, games: DataFrame) -> DataFrame:
    """Per league and season: the mean allowed per team game."""
    finals = games.filter(F.col("event_status") == FINAL)
    return (allowed.join(_seasons(finals), "game_id")
            .groupBy("league_id", "season")
            .agg(F.count(F.lit(1)).alias("team_games"),
                 *[F.avg(m).alias(f"avg_{m}") for m in ALLOWED_AVERAGED]))


def _opponent(games: DataFrame) -> DataFrame:
    """(game_id, team_id) -> opponent and home flag, for both teams of each game."""
    sides = F.array(
        F.struct(F.col("home_team").alias("team_id"), F.col("away_team").alias("opp_team_id"),
                 F.lit(1).alias("home_or_away")),
        F.struct(F.col("away_team").alias("team_id"), F.col("home_team").alias("opp_team_id"),
                 F.lit(0).alias("home_or_away")))
    return games.select("game_id", "season", F.inline(sides))


def position_of(players: DataFrame) -> DataFrame:
    return players.select("player_id", F.col("position_abbreviation").alias("_pos"), F.lit(True).alias("_known"))


def _with_position(rows: DataFrame, players: DataFrame) -> DataFrame:
    return (rows.join(position_of(players), "player_id", "left")
            .withColumn("position", F.when(F.col("_known"), F.col("_pos")).otherwise(F.lit("NA"))))


def defense_vs_position(points: DataFrame, games: DataFrame, players: DataFrame) -> DataFrame:
    """Fantasy points each defense allowed per game to each offensive position in a season."""
    faced = points.join(_opponent(games), ["game_id", "team_id"])
    rows = _with_position(faced, players)
    agg = (rows.groupBy(F.col("opp_team_id").alias("defense_team_id"), "season", "position")
           .agg(F.count_distinct("game_id").alias("games"),
                F.sum("fantasy_points").cast(POINTS).alias("points_allowed")))
    return agg.withColumn("avg_points_per_game",
                          F.col("points_allowed").cast("double") / F.col("games"))


def starter_rates(status: DataFrame, games: DataFrame) -> DataFrame:
    """How often each player was listed, started and sat out per team and season."""
    return (status.join(_seasons(games), "game_id")
            .groupBy("player_id", "team_id", "season")
            .agg(F.count(F.lit(1)).alias("games_listed"),
                 F.count(F.when(F.col("is_starter"), 1)).alias("games_started"),
                 F.count(F.when(F.col("is_inactive"), 1)).alias("games_inactive"))
            .withColumn("start_rate", F.col("games_started") / F.col("games_listed")))


def player_consistency(points: DataFrame, games: DataFrame, min_games: int = 3) -> DataFrame:
    """Spread of each player's fantasy points per season, for players with enough games."""
    return (points.join(_seasons(games), "game_id")
            .groupBy("player_id", "season")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.avg(F.col("fantasy_points").cast("double")).alias("mean_points"),
                 F.stddev_samp(F.col("fantasy_points").cast("double")).alias("stddev_points"),
                 F.min("fantasy_points").alias("min_points"),
                 F.max("fantasy_points").alias("max_points"))
            .filter(F.col("games") >= min_games))


def top_weekly_scorers(points: DataFrame, games: DataFrame, k: int = 5) -> DataFrame:
    """The k best actual scores of every league week (a top-k report)."""
    finals = games.filter(F.col("event_status") == FINAL)
    rows = points.join(_seasons(finals), "game_id")
    order = Window.partitionBy("league_id", "season", "week").orderBy(
        F.desc("fantasy_points"), "player_id", "game_id")
    return (rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("league_id", "season", "week", "rank", "game_id", "team_id", "player_id",
                    "fantasy_points"))


def approx_distinct_players(stat_tables: list[DataFrame], games: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players with a stat line per league and season (HyperLogLog++)."""
    lines = None
    for df in stat_tables:
        part = df.select("game_id", "player_id")
        lines = part if lines is None else lines.unionByName(part)
    finals = games.filter(F.col("event_status") == FINAL)
    return (lines.join(_seasons(finals), "game_id")
            .groupBy("league_id", "season")
            .agg(F.approx_count_distinct("player_id", rsd).cast("bigint").alias("players_estimate"),
                 F.count_distinct("game_id").alias("games")))


def approx_point_percentiles(points: DataFrame, players: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated 50th, 90th and 99th percentiles of actual points per position."""
    rows = _with_position(points, players)
    q = F.percentile_approx(F.col("fantasy_points").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("position").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("position", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def player_game_log(points: DataFrame, games: DataFrame, status: DataFrame) -> DataFrame:
    """Every player-game row with its game context, status and fantasy points."""
    g = games.select("game_id", "season", "week", F.to_date("date_start").alias("game_day"),
                     "home_team", "away_team")
    home = F.col("team_id") == F.col("home_team")
    away = F.col("team_id") == F.col("away_team")
    return (points.select("game_id", "team_id", "player_id", "fantasy_points")
            .join(g, "game_id", "left")
            .join(status, ["game_id", "team_id", "player_id"], "left")
            .select("game_id", "team_id", "player_id", "season", "week", "game_day",
                    F.when(home, F.col("away_team")).when(away, F.col("home_team")).alias("opp_team_id"),
                    F.when(home, 1).when(away, 0).alias("home_or_away"),
                    "is_starter", "is_inactive", "fantasy_points"))


def unloaded_final_games(pending: DataFrame, games: DataFrame, boxscore_feed: DataFrame) -> DataFrame:
    """Per league: Final games still without a box score, the oldest start and empty responses."""
    empty = (boxscore_feed.filter(F.col("boxscore").isNull()).groupBy("game_id")
             .agg(F.count(F.lit(1)).alias("_empty")))
    rows = (pending.select("game_id").join(games.select("game_id", "league_id", "date_start"), "game_id")
            .join(empty, "game_id", "left"))
    return rows.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("pending"), F.min("date_start").alias("oldest_start"),
        F.coalesce(F.sum("_empty"), F.lit(0)).cast("bigint").alias("empty_responses"))


def stat_corrections(loaded: DataFrame, corrected: DataFrame, latest: DataFrame) -> DataFrame:
    """Fantasy points that a later box score changed, added or took away.

    `loaded` and `corrected` are points per game, team and player. `latest` (game_id, fetched_at) names
    the games that have a later box score, and when it came.
    """
    keys = ["game_id", "team_id", "player_id"]
    before = loaded.join(latest, "game_id", "left_semi").select(*keys, F.col("fantasy_points").alias("loaded_points"))
    after = corrected.select(*keys, F.col("fantasy_points").alias("corrected_points"))
    change = F.coalesce("corrected_points", F.lit(0)) - F.coalesce("loaded_points", F.lit(0))
    return (before.join(after, keys, "full")
            .filter(~F.col("loaded_points").eqNullSafe(F.col("corrected_points")))
            .join(latest, "game_id")
            .select(*keys, "loaded_points", "corrected_points", change.cast(POINTS).alias("change"),
                    F.col("fetched_at").alias("corrected_at")))


def opponent_adjusted_stats(offense: DataFrame, games: DataFrame, defenses: DataFrame, leagues: DataFrame) -> DataFrame:
    """Each player's game statistics divided by how generous the defense faced is within its league and season.

    `defenses` and `leagues` hold the season averages allowed. A measure stays as it is when either
    average is missing or not above 0.
    """
    averages = [f"avg_{m}" for m in ALLOWED_AVERAGED]
    faced = defenses.select(F.col("team_id").alias("opp_team_id"), "season", *averages)
    usual = leagues.select("league_id", "season", *[F.col(a).alias(f"league_{a}") for a in averages])
    rows = (offense.join(_opponent(games).drop("season"), ["game_id", "team_id"])
            .join(_seasons(games), "game_id")
            .join(faced, ["opp_team_id", "season"], "left")
            .join(usual, ["league_id", "season"], "left"))

    def adjusted(m: str) -> F.Column:
        own, league = F.col(f"avg_{m}"), F.col(f"league_avg_{m}")
        return (F.when((own > 0) & (league > 0), F.col(m) / (own / league))
                .otherwise(F.col(m).cast("double")).alias(f"adj_{m}"))

    return rows.select("game_id", "team_id", "player_id", "season", "opp_team_id", *[adjusted(m) for m in ALLOWED_AVERAGED])
