"""Fixed football and contest rules: stat categories, scoring weights, pools and caps.

Every value here defines an answer, so it is written once, in plain text, and the
operators read it from here.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

# Box score line categories, in feed order: (array name in the feed, stored table, measures).
STAT_CATEGORIES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("passing", "passing_stats",
     ("pass_attempts", "pass_completions", "pass_net_yards", "pass_long", "pass_touchdowns",
      "pass_interceptions")),
    ("rushing", "rushing_stats",
     ("rush_attempts", "rush_net_yards", "rush_long", "rush_touchdowns", "rush_long_touchdowns")),
    ("receiving", "receiving_stats",
     ("receive_attempts", "receive_caught", "receive_yards", "receive_long", "receive_touchdowns",
      "receive_long_touchdowns", "receive_yards_after_catch")),
    ("punt_returns", "punt_return_stats",
     ("punt_returns", "punt_returns_yards", "punt_returns_touchdowns", "punt_returns_long",
      "punt_returns_touchdowns_long")),
    ("kick_returns", "kick_return_stats",
     ("kick_returns", "kick_returns_yards", "kick_returns_touchdowns", "kick_returns_long",
      "kick_returns_touchdowns_long")),
    ("defence", "defensive_player_stats",
     ("tackles_total", "tackles_defensive", "tackles_special_teams", "sacks_qb_made", "interceptions",
      "fumbles_forced", "fumbles_recovered", "passes_knocked_down")),
)

CATEGORY_BY_TABLE = {table: (array, measures) for array, table, measures in STAT_CATEGORIES}
OFFENSIVE_TABLES = ("passing_stats", "rushing_stats", "receiving_stats", "punt_return_stats",
                    "kick_return_stats")
# The 28 offensive measures of the wide table, in category order.
OFFENSIVE_MEASURES: tuple[str, ...] = tuple(
    m for _, table, measures in STAT_CATEGORIES if table in OFFENSIVE_TABLES for m in measures)

# Offensive position ids kept in the players table: QB, RB, FB, SB, WR, KR.
OFFENSIVE_POSITION_IDS = (1, 2, 3, 4, 8, 9)
DEFAULT_BIRTH_DATE = "1990-01-01"
NO_TEAM = -1

# Fantasy scoring: points per unit of each of the 12 projected targets.
POINT_WEIGHTS: dict[str, Decimal] = {
    "pass_net_yards": Decimal("0.04"),
    "pass_touchdowns": Decimal("4"),
    "pass_interceptions": Decimal("-1"),
    "rush_net_yards": Decimal("0.1"),
    "rush_touchdowns": Decimal("6"),
    "receive_caught": Decimal("1"),
    "receive_yards": Decimal("0.1"),
    "receive_touchdowns": Decimal("6"),
    "punt_returns_yards": Decimal("0.05"),
    "punt_returns_touchdowns": Decimal("6"),
    "kick_returns_yards": Decimal("0.05"),
    "kick_returns_touchdowns": Decimal("6"),
}
PLAYER_TARGETS: tuple[str, ...] = tuple(POINT_WEIGHTS)

# Yardage bonuses: +3 points for reaching each threshold.
YARDAGE_BONUSES: tuple[tuple[str, int], ...] = (
    ("pass_net_yards", 300),
    ("rush_net_yards", 100),
    ("receive_yards", 100),
)
BONUS_POINTS = 3

# Defense targets, in the order projections store them.
DEFENSE_TARGETS: tuple[str, ...] = (
    "sacks", "pass_interceptions", "pass_touchdowns", "rush_touchdowns", "receive_touchdowns",
    "punt_returns_touchdowns", "kick_returns_touchdowns")
# Touchdowns allowed that count towards points allowed (receiving touchdowns do not).
POINTS_ALLOWED_TOUCHDOWNS = ("pass_touchdowns", "rush_touchdowns", "punt_returns_touchdowns",
                             "kick_returns_touchdowns")
POINTS_PER_TOUCHDOWN = 7
# Points-allowed tiers, first match wins: (operator, bound, score). Between 34 and 35 matches none.
DEFENSE_TIERS: tuple[tuple[str, int, int], ...] = (
    ("==", 0, 10),
    ("<=", 6, 7),
    ("<=", 13, 4),
    ("<=", 20, 1),
    ("<=", 27, 0),
    ("<=", 34, -1),
    (">=", 35, -4),
)

# Number of previous team games in a lookback window.
LOOKBACK_GAMES = 3


@dataclass(frozen=True)
class Band:
    """A salary band of a pool: salaries in [low, high) keep the `keep` best values."""

    name: str
    low: int | None
    high: int | None
    keep: int


@dataclass(frozen=True)
class Pool:
    name: str
    positions: tuple[str, ...]
    bands: tuple[Band, ...]


# Candidate pools by salary-sheet position and salary band.
POOLS: tuple[Pool, ...] = (
    Pool("QB", ("QB",), (Band("all", None, None, 5),)),
    Pool("RB", ("RB",), (Band("high", 7000, None, 5), Band("low", None, 7000, 5))),
    Pool("WR", ("WR",), (Band("high", 7000, None, 8), Band("mid", 5000, 7000, 8),
                         Band("low", None, 5000, 8))),
    Pool("FLEX", ("RB", "WR"), (Band("high", 8000, None, 10), Band("mid", 6000, 8000, 10),
                                Band("low", None, 6000, 10))),
    Pool("DST", ("DST",), (Band("all", None, None, 4),)),
)
SALARY_CAP = 50000
DST_POSITION = "DST"
# Lineup slots as reported: (slot name, entity type).
LINEUP_SLOTS: tuple[tuple[str, str], ...] = (
    ("QB", "player"), ("RB", "player"), ("WR1", "player"), ("WR2", "player"),
    ("Flex1", "player"), ("Flex2", "player"), ("DST", "team"))


@dataclass(frozen=True)
class ModelGrid:
    """Search space of the tree models and the Lasso penalties."""

    max_iter: tuple[int, ...] = (10, 50, 150)
    max_depth: tuple[int, ...] = (6, 15, 30)
    step_size: tuple[float, ...] = (0.01, 0.05, 0.1)
    lasso_alphas: tuple[float, ...] = (1.0, 0.1, 0.001, 0.0005)
    folds: int = 4
    extra: dict = field(default_factory=dict)


FULL_GRID = ModelGrid()
