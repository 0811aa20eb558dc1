"""Worked case of statuses: departed recent players, window bounds, and projection forward."""

import re

from pyspark.sql import functions as F

from gridcast.operators.boxscores import roster_statuses
from gridcast.operators.schedule import latest_game_per_team
from gridcast.operators.status import game_player_status, project_player_statuses
from gridcast.plans.league import League
from gridcast.sources.feeds import BOXSCORE_FEED

TEAM = 1


def test_departed_and_projected_statuses(spark):
    # Team 1 plays games 10, 12, 15, 19 and the upcoming 22; lookback of 3 games.
    team_games = spark.createDataFrame(
        [(10, TEAM, None), (12, TEAM, 10), (15, TEAM, 10), (19, TEAM, 10), (22, TEAM, 12)],
        "game_id long, team_id long, prev_game_id long")
    loaded = spark.createDataFrame([(g,) for g in (10, 12, 15, 19)], "game_id long")
    rosters = spark.createDataFrame(
        [(10, TEAM, 5, False, False), (12, TEAM, 6, False, False), (15, TEAM, 4, False, False),
         (19, TEAM, 9, True, False)],
        "game_id long, team_id long, player_id long, is_starter boolean, is_inactive boolean")
    offense = spark.createDataFrame([(15, TEAM, 9), (19, TEAM, 9), (12, TEAM, 8), (15, TEAM, 8), (10, TEAM, 7)],
                                    "game_id long, team_id long, player_id long")
    status = game_player_status(rosters, loaded, offense, team_games)
    game_19 = {(r.player_id, r.is_starter, r.is_inactive) for r in status.filter(F.col("game_id") == 19).collect()}
    assert game_19 == {(9, True, False), (8, False, True), (7, False, True)}

    players = spark.createDataFrame([(p,) for p in (5, 6, 7, 8, 9)], "player_id long")
    upcoming = team_games.filter(F.col("game_id") == 22)
    projected = project_player_statuses(status, latest_game_per_team(status), upcoming, team_games, players)
    assert {(r.game_id, r.player_id, r.is_starter, r.is_inactive) for r in projected.collect()} == {
        (22, 9, True, False), (22, 8, False, True), (22, 7, False, True), (22, 6, False, True)}


def test_projections_read_only_the_recent_games_of_each_team(spark, sf_small):
    lg = League.open(spark, sf_small)
    whole = project_player_statuses(lg.game_player_status, lg.latest_game_per_team, lg.upcoming_team_games,
                                    lg.team_games, lg.players, lg.lookback)
    assert sorted(lg.projected_statuses.collect()) == sorted(whole.select(*lg.projected_statuses.columns).collect())
    per_team = lg.recent_team_games.groupBy("team_id").count().agg({"count": "max"}).first()[0]
    assert 1 <= per_team <= lg.lookback + 1


def test_lines_are_resolved_where_their_response_lies(spark):
    feed = spark.createDataFrame([(None, 1, 2, None, None)], BOXSCORE_FEED)
    chosen = feed.groupBy("game_id").agg(F.min("fetched_at").alias("fetched_at"))
    plan = roster_statuses(feed, chosen)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(game_id" in plan and not re.search(r"hashpartitioning\([^)]*player_id", plan)
