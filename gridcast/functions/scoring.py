"""Fantasy scoring as column expressions, in exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.rules import (BONUS_POINTS, DEFENSE_TIERS, POINT_WEIGHTS, POINTS_ALLOWED_TOUCHDOWNS,
                            POINTS_PER_TOUCHDOWN, YARDAGE_BONUSES)

POINTS = "decimal(18,2)"
PROJECTED = "decimal(18,6)"


def _sum(terms: list[Column]) -> Column:
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def yardage_bonus(inclusive: bool = True, values: dict[str, Column] | None = None) -> Column:
    """+3 for each yardage threshold reached (`>=`) or passed (`>`); a null earns nothing."""
    terms = []
    for measure, threshold in YARDAGE_BONUSES:
        v = values[measure] if values else F.col(measure)
        hit = v >= threshold if inclusive else v > threshold
        terms.append(F.when(hit, F.lit(BONUS_POINTS)).otherwise(F.lit(0)))
    return _sum(terms)


def actual_points() -> Column:
    """Points scored in a game from the wide offensive row: nulls count as 0, bonuses at >=."""
    base = _sum([F.coalesce(F.col(m), F.lit(0)).cast("decimal(12,0)") * F.lit(w)
                 for m, w in POINT_WEIGHTS.items()])
    return (base + yardage_bonus(inclusive=True)).cast(POINTS)


def rounded_target(col: Column | str) -> Column:
    """A projected value rounded half up to 6 decimals."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("decimal(18,6)")


def projected_points(with_bonus: Column | bool = True, inclusive: bool = True,
                     null_as_zero: bool = False, stored: bool = True) -> Column:
    """Points from projected targets; a null target makes the result null unless `null_as_zero`.

    `with_bonus` says per row whether yardage bonuses apply (a boolean column or a constant).
    With `stored` the exact sum is rounded to the 6-decimal type projections are stored in.
    """
    values = {m: rounded_target(m) for m in POINT_WEIGHTS}
    if null_as_zero:
        values = {m: F.coalesce(v, F.lit(0).cast("decimal(18,6)")) for m, v in values.items()}
    base = _sum([values[m] * F.lit(w) for m, w in POINT_WEIGHTS.items()])
    bonus = yardage_bonus(inclusive, values)
    if isinstance(with_bonus, bool):
        total = base + bonus if with_bonus else base
    else:
        total = base + F.when(with_bonus, bonus).otherwise(F.lit(0))
    return total.cast(PROJECTED) if stored else total


def points_allowed(values: dict[str, Column]) -> Column:
    """7 points per touchdown allowed by passing, rushing, punt and kick returns."""
    return F.lit(POINTS_PER_TOUCHDOWN) * _sum([values[t] for t in POINTS_ALLOWED_TOUCHDOWNS])


def allowed_tier(allowed: Column) -> Column:
    """Tier score for points allowed, first match wins; between 34 and 35 matches none (null)."""
    expr = None
    for op, bound, score in DEFENSE_TIERS:
        cond = {"==": allowed == bound, "<=": allowed <= bound, ">=": allowed >= bound}[op]
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr
