"""Worked cases of the scoring rules."""

from decimal import Decimal

from pyspark.sql import functions as F

from gridcast.functions.scoring import actual_points, allowed_tier, projected_points
from gridcast.rules import OFFENSIVE_MEASURES, PLAYER_TARGETS

SCHEMA = ", ".join(f"{m} int" for m in OFFENSIVE_MEASURES)


def _row(**values):
    return tuple(values.get(m) for m in OFFENSIVE_MEASURES)


def test_actual_points_cases(spark):
    rows = [
        _row(pass_net_yards=300, pass_touchdowns=2, pass_interceptions=1, rush_net_yards=15),
        _row(pass_net_yards=299, pass_touchdowns=2, pass_interceptions=1, rush_net_yards=15),
        _row(rush_net_yards=100, rush_touchdowns=1, receive_caught=5, receive_yards=101, receive_touchdowns=1),
        _row(punt_returns_yards=45, punt_returns_touchdowns=1, kick_returns_yards=110),
        _row(rush_net_yards=-4),
        _row(),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = [r[0] for r in df.select(actual_points()).collect()]
    assert got == [Decimal("23.50"), Decimal("20.46"), Decimal("43.10"), Decimal("13.75"),
                   Decimal("-0.40"), Decimal("0.00")]


def test_projected_points_bonus_rules(spark):
    schema = ", ".join(f"{t} double" for t in PLAYER_TARGETS)
    base = {t: 0.0 for t in PLAYER_TARGETS}
    rows = [tuple({**base, "rush_net_yards": 100.0, "rush_touchdowns": 1.0, "receive_caught": 5.0,
                   "receive_yards": 101.0, "receive_touchdowns": 1.0}[t] for t in PLAYER_TARGETS),
            tuple({**base, "pass_net_yards": None}[t] for t in PLAYER_TARGETS)]
    df = spark.createDataFrame(rows, schema)
    inclusive = [r[0] for r in df.select(projected_points(True, inclusive=True)).collect()]
    exclusive = [r[0] for r in df.select(projected_points(True, inclusive=False)).collect()]
    none = [r[0] for r in df.select(projected_points(False)).collect()]
    filled = [r[0] for r in df.select(projected_points(True, null_as_zero=True)).collect()]
    assert filled == [Decimal("43.1"), Decimal("0")]
    assert inclusive == [Decimal("43.1"), None]
    assert exclusive == [Decimal("40.1"), None]
    assert none == [Decimal("37.1"), None]


def test_defense_tiers(spark):
    # base 4 (2 sacks, 1 interception) plus the tier of 7 points per touchdown allowed
    tds = [0.0, 0.5, 1.0, 2.0, 3.0, 4.0, 4.9, 5.0]
    df = spark.createDataFrame([(t,) for t in tds], "td double")
    allowed = (F.lit(7) * F.col("td").cast("decimal(24,6)"))
    got = [r[0] for r in df.select((F.lit(4) + allowed_tier(allowed)).alias("p")).collect()]
    assert got == [14, 11, 8, 5, 4, 3, None, 0]
