"""The lookback window: the start of each team's window and the equi-join rewrite."""

import random

from pyspark.sql import functions as F

from gridcast.operators.lookback import lookback_slots
from gridcast.operators.schedule import team_games


def _games(spark, rows):
    return spark.createDataFrame(
        rows, "game_id long, league_id long, season int, week int, date_start timestamp_ntz, home_team long, "
              "away_team long, temperature int, field_conditions string, event_status string")


def test_prev_game_id_on_short_history(spark):
    rows = [(g, 1, 2026, 1, None, 1, 100 + g, None, None, "Final") for g in (10, 12, 15, 19)]
    games = _games(spark, rows)
    upcoming = spark.createDataFrame([(22, 1, 2026, 2, 1, 200)],
                                     "game_id long, league_id long, season int, week int, home_team long, away_team long")
    tg = team_games(games, upcoming).filter(F.col("team_id") == 1).orderBy("game_id")
    assert [r.prev_game_id for r in tg.collect()] == [None, 10, 10, 10, 12]


def test_slots_equal_range_join(spark):
    rng = random.Random(3)
    schedule = []
    for team in range(1, 5):
        for g in sorted(rng.sample(range(1, 60), 12)):
            schedule.append((g, team))
    tg = spark.createDataFrame(schedule, "game_id long, team_id long")
    from pyspark.sql import Window
    w = Window.partitionBy("team_id").orderBy("game_id").rowsBetween(-3, -1)
    tg = tg.withColumn("prev_game_id", F.min("game_id").over(w))
    # made-up activity, some of it on games a team did not play
    activity = spark.createDataFrame([(rng.randint(1, 62), rng.randint(1, 4)) for _ in range(80)],
                                     "game_id long, team_id long")
    got = {tuple(r) for r in lookback_slots(tg, activity).collect()}
    a, t = activity.alias("a"), tg.alias("t")
    brute = (a.join(t, (F.col("a.team_id") == F.col("t.team_id")) & (F.col("a.game_id") >= F.col("t.prev_game_id"))
                    & (F.col("a.game_id") < F.col("t.game_id")))
             .select("a.team_id", "a.game_id", F.col("t.game_id").alias("target")).distinct())
    assert got == {tuple(r) for r in brute.collect()}
