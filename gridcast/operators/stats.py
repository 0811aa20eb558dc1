"""Wide statistics: offensive lines per player, totals allowed per defense, and actual points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.scoring import actual_points, allowed_tier, points_allowed
from gridcast.operators.ingest import FINAL
from gridcast.rules import OFFENSIVE_MEASURES, POINTS_ALLOWED_TOUCHDOWNS

KEY = ["game_id", "team_id", "player_id"]


def offense_keys(stat_tables: dict[str, DataFrame]) -> DataFrame:
    """Every game, team and player with a line in any of the five offensive tables."""
    keys = None
    for df in stat_tables.values():
        k = df.select(*KEY)
        keys = k if keys is None else keys.unionByName(k)
    return keys.distinct()


def offensive_player_stats(stat_tables: dict[str, DataFrame]) -> DataFrame:
    """One row per offensive key with all 28 measures; absent categories stay null.

    Keys are unique within each table, so one union and one aggregate replace five outer
    joins: each measure has at most one contributing row.
    """
    union = None
    for df in stat_tables.values():
        union = df if union is None else union.unionByName(df, allowMissingColumns=True)
    return (union.groupBy(*KEY)
            .agg(*[F.max(m).alias(m) for m in OFFENSIVE_MEASURES])
            .select(*KEY, *OFFENSIVE_MEASURES))


def with_actual_points(wide: DataFrame) -> DataFrame:
    return wide.withColumn("fantasy_points", actual_points())


def defense_keys(games: DataFrame) -> DataFrame:
    """Both defending teams of every Final game, with the offense they faced."""
    sides = F.array(
        F.struct(F.col("home_team").alias("team_id"), F.col("away_team").alias("opp_team_id")),
        F.struct(F.col("away_team").alias("team_id"), F.col("home_team").alias("opp_team_id")))
    return (games.filter(F.col("event_status") == FINAL)
            .select("game_id", "league_id", "season", F.inline(sides)))


def _allowed_agg(measure: str):
    return (F.max(measure) if "long" in measure else F.sum(measure)).alias(measure)


def defensive_team_stats(keys: DataFrame, wide: DataFrame) -> DataFrame:
    """Per game and defending team, the opposing offense's totals (maxima for 'long' measures)."""
    offense = wide.groupBy("game_id", "team_id").agg(*[_allowed_agg(m) for m in OFFENSIVE_MEASURES])
    offense = offense.withColumnRenamed("team_id", "opp_team_id")
    return (keys.join(offense, ["game_id", "opp_team_id"], "left")
            .select("game_id", "team_id", *OFFENSIVE_MEASURES))


def team_sacks(defenders: DataFrame) -> DataFrame:
    """Sacks per game and team from the defensive player lines."""
    return defenders.groupBy("game_id", "team_id").agg(F.sum("sacks_qb_made").alias("sacks"))


def actual_defense_points(allowed: DataFrame, defenders: DataFrame) -> DataFrame:
    """Defense points: sacks + 2 x interceptions + the tier of points allowed; nulls as 0."""
    joined = allowed.join(team_sacks(defenders), ["game_id", "team_id"], "left")
    zero = {t: F.coalesce(F.col(t), F.lit(0)) for t in POINTS_ALLOWED_TOUCHDOWNS}
    sacks = F.coalesce(F.col("sacks"), F.lit(0)).cast("bigint")
    pa = points_allowed(zero).cast("int")
    base = sacks + 2 * F.coalesce(F.col("pass_interceptions"), F.lit(0))
    return joined.select("game_id", "team_id", sacks.alias("sacks"), pa.alias("points_allowed"),
                         (base + allowed_tier(pa)).cast("int").alias("points"))
