"""Reports on small worked cases and on the odd rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from gridcast.operators import reports
from gridcast.plans import queries as Q


def test_corrections_list_changed_added_and_removed_points(spark):
    schema = "game_id long, team_id long, player_id long, fantasy_points decimal(18,2)"
    loaded = spark.createDataFrame([(1, 1, p, Decimal(v)) for p, v in [(1, 5), (2, 3), (3, 4)]] + [(2, 1, 1, Decimal(9))], schema)
    corrected = spark.createDataFrame([(1, 1, p, Decimal(v)) for p, v in [(1, 5), (2, 7), (4, 2)]], schema)
    latest = spark.createDataFrame([(1, "later")], "game_id long, fetched_at string")
    rows = {r.player_id: tuple(r)[3:] for r in reports.stat_corrections(loaded, corrected, latest).collect()}
    assert rows == {2: (3, 7, 4, "later"), 3: (4, None, -4, "later"), 4: (None, 2, 2, "later")}


def test_output_against_a_generous_defense_counts_less(spark):
    offense = spark.createDataFrame([(1, 10, 7, *[240] * 6), (1, 20, 8, *[None] * 6)],
                                    "game_id long, team_id long, player_id long, "
                                    + ", ".join(f"{m} long" for m in reports.ALLOWED_AVERAGED))
    games = spark.createDataFrame([(1, 5, 2026, 1, 10, 20)],
                                  "game_id long, league_id long, season int, week int, home_team long, away_team long")
    averages = ", ".join(f"avg_{m} double" for m in reports.ALLOWED_AVERAGED)
    defenses = spark.createDataFrame([(20, 2026, *[300.0] * 5, 0.0)], f"team_id long, season int, {averages}")
    leagues = spark.createDataFrame([(5, 2026, *[250.0] * 6)], f"league_id long, season int, {averages}")
    rows = {r.player_id: tuple(r) for r in reports.opponent_adjusted_stats(offense, games, defenses, leagues).collect()}
    assert [round(x, 9) for x in rows[7][5:]] == [200.0] * 5 + [240.0]
    assert rows[8] == (1, 20, 8, 2026, 10, *[None] * 6)


def test_reports_have_one_row_per_key(spark, odd):
    for report in (Q.stat_corrections(spark, odd), Q.opponent_adjusted_stats(spark, odd)):
        counts = report.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("game_id", "team_id", "player_id").alias("keys")).first()
        assert counts.n == counts["keys"] > 0
