"""Lineup search: worked cases, and equality with brute force over random pools."""

import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridcast.operators.lineups import best_lineups, best_lineups_with, lineup_entries, upcoming_opponents

POOL_SCHEMA = "sheet_id long, pool string, band string, rank int, entity_id long, salary int, proj_points decimal(18,6)"


def _pools(spark, sheets):
    rows = []
    for sheet, pools in sheets.items():
        for pool, entries in pools.items():
            for rank, (eid, sal, pts) in enumerate(entries, 1):
                rows.append((sheet, pool, "all", rank, eid, sal, Decimal(str(pts))))
    return spark.createDataFrame(rows, POOL_SCHEMA)


WORKED = {
    "QB": [(101, 10000, 24.0), (102, 8000, 18.0), (103, 5000, 30.0)],
    "RB": [(201, 8000, 19.0), (202, 5000, 11.5)],
    "WR": [(301, 9000, 21.0), (302, 7000, 16.2), (303, 6000, 13.1), (304, 4500, 9.4), (305, 3000, 5.3)],
    "DST": [(2, 4000, 9.0), (4, 4500, 6.0)],
}
WORKED["FLEX"] = WORKED["RB"] + WORKED["WR"]


@pytest.fixture(scope="module")
def quarterbacks(spark):
    # QB 101 plays team 2, QB 102 plays team 4, QB 103's team has no upcoming game.
    players = spark.createDataFrame([(101, 10), (102, 11), (103, 12)], "player_id long, current_team_id long")
    upcoming = spark.createDataFrame([(1, 10, 2), (1, 2, 10), (2, 11, 4), (2, 4, 11)],
                                     "game_id long, team_id long, opp_team_id long")
    return players, upcoming


@pytest.mark.parametrize("cap, expected", [
    (50000, (101, 201, 301, 302, 202, 303, 4, 49500, "110.8")),
    (38500, (102, 201, 303, 304, 202, 305, 2, 38500, "85.3")),
    (38499, (102, 202, 302, 303, 304, 305, 2, 37500, "82.5")),
    (37499, None),
])
def test_worked_lineups(spark, quarterbacks, cap, expected):
    players, upcoming = quarterbacks
    got = best_lineups(_pools(spark, {1: WORKED}), players, upcoming, cap=cap).collect()
    if expected is None:
        assert got == []
    else:
        r = got[0]
        assert (r.qb, r.rb, r.wr1, r.wr2, r.flex1, r.flex2, r.dst, r.total_salary) == expected[:8]
        assert r.total_points == Decimal(expected[8])


def test_entries_of_a_lineup_add_up_to_its_totals(spark, quarterbacks):
    cheaper = spark.createDataFrame([(1, "RB", "low", 1, 201, 7000, Decimal("19"))], POOL_SCHEMA)
    pools = _pools(spark, {1: WORKED, 2: {**WORKED, "DST": []}}).union(cheaper)
    found = lineup_entries(best_lineups(pools, *quarterbacks), pools).collect()
    assert {(r.sheet_id, r.slot, r.entity_id, r.salary, float(r.proj_points)) for r in found} == {
        (1, "QB", 101, 10000, 24.0), (1, "RB", 201, 7000, 19.0), (1, "WR1", 301, 9000, 21.0), (1, "WR2", 302, 7000, 16.2),
        (1, "Flex1", 202, 5000, 11.5), (1, "Flex2", 303, 6000, 13.1), (1, "DST", 4, 4500, 6.0)}
    assert len(found) == 7


def _brute(pools, opponents, has_game, cap):
    best = None
    for qb, rb, (w1, w2), (f1, f2), dst in itertools.product(
            pools["QB"], pools["RB"], itertools.combinations(sorted(pools["WR"]), 2),
            itertools.combinations(sorted(pools["FLEX"]), 2), pools["DST"]):
        if w1[0] >= w2[0] or f1[0] >= f2[0]:
            continue
        ids = [rb[0], w1[0], w2[0], f1[0], f2[0]]
        if len(set(ids)) < 5 or qb[0] not in has_game or dst[0] in opponents.get(qb[0], ()):
            continue
        entries = [qb, rb, w1, w2, f1, f2, dst]
        salary = sum(e[1] for e in entries)
        if salary > cap:
            continue
        points = sum(Decimal(str(e[2])) for e in entries)
        key = (-points, salary, *[e[0] for e in entries])
        if best is None or key < best:
            best = key
    return best


@pytest.mark.parametrize("quick_size", [1, 12])
def test_staged_search_equals_brute_force(spark, quick_size):
    rng = random.Random(11)
    sheets, expected = {}, {}
    team_of = {}
    opponents = {}
    for sheet in range(1, 13):
        ids = rng.sample(range(500, 530), 9)
        rbs = [(i, rng.randrange(3000, 9000, 500), rng.choice([4.0, 5.5, 7.0, 9.5, 12.0])) for i in ids[:3]]
        wrs = [(i, rng.randrange(3000, 9000, 500), rng.choice([3.0, 6.5, 8.0, 10.0, 11.5])) for i in ids[3:]]
        qbs = [(q, rng.randrange(4000, 9000, 500), rng.choice([15.0, 18.5, 21.0])) for q in (101, 102, 103)]
        dsts = [(d, rng.randrange(2500, 5000, 500), rng.choice([3.0, 6.0, 9.0])) for d in (2, 4, 6)]
        pools = {"QB": qbs, "RB": rbs, "WR": wrs, "FLEX": rbs + wrs, "DST": dsts}
        sheets[sheet] = pools
    team_of = {101: 10, 102: 11, 103: 12}
    opponents = {101: {2}, 102: {4}}
    cap = 40000
    for sheet, pools in sheets.items():
        expected[sheet] = _brute(pools, opponents, {101, 102}, cap)
    players = spark.createDataFrame(list(team_of.items()), "player_id long, current_team_id long")
    upcoming = spark.createDataFrame([(1, 10, 2), (1, 2, 10), (2, 11, 4), (2, 4, 11)],
                                     "game_id long, team_id long, opp_team_id long")
    barred, with_game = upcoming_opponents(players, upcoming)
    chosen = best_lineups_with(_pools(spark, sheets), barred, with_game, cap=cap, quick_size=quick_size)
    got = {r.sheet_id: (-r.total_points, r.total_salary, r.qb, r.rb, r.wr1, r.wr2, r.flex1, r.flex2, r.dst)
           for r in chosen.collect()}
    assert got == {s: e for s, e in expected.items() if e is not None}


def test_no_cartesian_product_in_plan(spark, quarterbacks):
    players, upcoming = quarterbacks
    plan = best_lineups(_pools(spark, {1: WORKED}), players, upcoming)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
