"""Lookback-mean projections, their fantasy scoring and their backtest against actual points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.scoring import allowed_tier, points_allowed, projected_points, rounded_target
from gridcast.operators.ingest import FINAL
from gridcast.operators.lookback import lookback_slots
from gridcast.operators.stats import team_sacks
from gridcast.rules import DEFENSE_TARGETS, LOOKBACK_GAMES, PLAYER_TARGETS, POINTS_ALLOWED_TOUCHDOWNS


def lookback_means(team_games: DataFrame, rows: DataFrame, targets: tuple[str, ...],
                   by_player: bool = True, n: int = LOOKBACK_GAMES, more: Sequence[Column] = ()) -> DataFrame:
    """Means of `targets` over each team game's lookback window of `n` games, and `more` aggregates of its rows.

    `rows` has (game_id, team_id[, player_id], targets...). The result has one row per target
    team game (and player) with at least one row in its window.
    """
    keys = ["team_id", "player_id"] if by_player else ["team_id"]
    slots = lookback_slots(team_games, rows, n)
    return (rows.join(slots, ["team_id", "game_id"])
            .groupBy(F.col("target_game_id").alias("game_id"), *keys)
            .agg(*[F.avg(t).alias(t) for t in targets], *more))


def naive_player_projections(team_games: DataFrame, upcoming_team_games: DataFrame, offense: DataFrame,
                             projected_status: DataFrame, n: int = LOOKBACK_GAMES) -> DataFrame:
    """Per upcoming team game and recent player: lookback means of the 12 scoring targets.

    Players projected inactive are left out; players without a projected status stay.
    """
    means = lookback_means(team_games, offense.select("game_id", "team_id", "player_id", *PLAYER_TARGETS),
                           PLAYER_TARGETS, n=n)
    inactive = projected_status.filter(F.col("is_inactive")).select("game_id", "team_id", "player_id")
    return (means.join(upcoming_team_games.select("game_id", "team_id"), ["game_id", "team_id"], "left_semi")
            .join(inactive, ["game_id", "team_id", "player_id"], "left_anti")
            .select("game_id", "team_id", "player_id", *PLAYER_TARGETS))


def defense_game_values(allowed: DataFrame, defenders: DataFrame) -> DataFrame:
    """Per game and defending team: its sacks (0 when none) and the touchdowns allowed."""
    return (allowed.join(team_sacks(defenders), ["game_id", "team_id"], "left")
            .select("game_id", "team_id", F.coalesce(F.col("sacks"), F.lit(0)).alias("sacks"),
                    *[t for t in DEFENSE_TARGETS if t != "sacks"]))


def naive_defense_projections(team_games: DataFrame, upcoming_team_games: DataFrame, allowed: DataFrame,
                              defenders: DataFrame, n: int = LOOKBACK_GAMES) -> DataFrame:
    """Per upcoming team game: lookback means of sacks, interceptions and touchdowns allowed."""
    means = lookback_means(team_games, defense_game_values(allowed, defenders), DEFENSE_TARGETS,
                           by_player=False, n=n)
    return (means.join(upcoming_team_games.select("game_id", "team_id"), ["game_id", "team_id"], "left_semi")
            .select("game_id", "team_id", *DEFENSE_TARGETS))


def score_player_projections(projections: DataFrame, games: DataFrame) -> DataFrame:
    """Projections with their fantasy points; yardage bonuses only for games not yet Final.

    A target with no value counts as 0.
    """
    finals = games.filter(F.col("event_status") == FINAL).select("game_id", F.lit(True).alias("_final"))
    rows = projections.join(finals, "game_id", "left")
    open_game = F.col("_final").isNull()
    return rows.select(*projections.columns,
                       projected_points(with_bonus=open_game, null_as_zero=True).alias("proj_points"))


def score_defense_projections(projections: DataFrame) -> DataFrame:
    """Projections with their points: sacks + 2 x interceptions + the points-allowed tier."""
    values = {t: rounded_target(t) for t in DEFENSE_TARGETS}
    base = values["sacks"] + 2 * values["pass_interceptions"]
    tier = allowed_tier(points_allowed({t: values[t] for t in POINTS_ALLOWED_TOUCHDOWNS}))
    return projections.select("*", (base + tier).cast("decimal(18,6)").alias("proj_points"))


def backtest_lookback_means(team_games: DataFrame, offense: DataFrame, games: DataFrame,
                            n: int = LOOKBACK_GAMES) -> DataFrame:
    """Bias and mean absolute error of lookback-mean projections of past games, per league.

    Every past player-game with history in its window is projected from that window only;
    nulls count as 0 and bonuses apply above (not at) the thresholds.
    """
    targets = offense.select("game_id", "team_id", "player_id", *PLAYER_TARGETS)
    means = lookback_means(team_games, targets, PLAYER_TARGETS, n=n)
    projected = means.select("game_id", "team_id", "player_id",
                             projected_points(with_bonus=True, inclusive=False, null_as_zero=True, stored=False)
                             .alias("projected"))
    actual = offense.select("game_id", "team_id", "player_id", "fantasy_points")
    finals = games.filter(F.col("event_status") == FINAL).select("game_id", "league_id")
    err = F.col("fantasy_points") - F.col("projected")
    return (projected.join(actual, ["game_id", "team_id", "player_id"]).join(finals, "game_id")
            .groupBy("league_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(err).cast("double").alias("mean_error"),
                 F.avg(F.abs(err)).cast("double").alias("mae")))
