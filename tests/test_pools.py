"""Candidate pools against a plain ranking of made-up candidates."""

import random
from decimal import Decimal

from gridcast.operators.lineups import candidate_pools
from gridcast.rules import POOLS


def _expected(players, defenses):
    rows = {}
    for sheet, position, salary, pid, pts in players:
        for pool in POOLS:
            if pool.name == "DST" or position not in pool.positions:
                continue
            for band in pool.bands:
                if (band.low is None or salary >= band.low) and (band.high is None or salary < band.high):
                    key = (sheet, pool.name, band.name, pid)
                    cand = (Decimal(salary) / pts, salary, pts)
                    rows[key] = min(rows.get(key, cand), cand)
    for sheet, salary, tid, pts in defenses:
        key = (sheet, "DST", "all", tid)
        cand = (Decimal(salary) / pts, salary, pts)
        rows[key] = min(rows.get(key, cand), cand)
    keep = {(p.name, b.name): b.keep for p in POOLS for b in p.bands}
    out = set()
    groups = {}
    for (sheet, pool, band, eid), (value, salary, pts) in rows.items():
        groups.setdefault((sheet, pool, band), []).append((value, eid, salary, pts))
    for (sheet, pool, band), entries in groups.items():
        for rank, (value, eid, salary, pts) in enumerate(sorted(entries)[:keep[(pool, band)]], 1):
            out.add((sheet, pool, band, rank, eid, salary, pts))
    return out


def test_pools_equal_plain_ranking(spark):
    rng = random.Random(5)
    players, defenses = [], []
    for sheet in (1, 2):
        for pid in range(100, 160):
            position = rng.choice(["QB", "RB", "WR", "WR"])
            for _ in range(rng.choice([1, 1, 2])):  # some players listed twice in a sheet
                pts = Decimal(rng.choice(["-2.5", "3.25", "7.5", "10", "12.125", "15", "20"]))
                players.append((sheet, position, rng.randrange(2500, 10600, 100), pid, pts))
        for tid in range(1, 8):
            defenses.append((sheet, rng.randrange(2500, 5000, 100), tid, Decimal(rng.choice(["2", "4.5", "6"]))))
    p = spark.createDataFrame(players, "sheet_id long, position string, salary int, player_id long, "
                                       "proj_points decimal(18,6)")
    d = spark.createDataFrame(defenses, "sheet_id long, salary int, team_id long, proj_points decimal(18,6)")
    got = {tuple(r) for r in candidate_pools(p, d).collect()}
    assert got == _expected(players, defenses)
