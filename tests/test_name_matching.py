"""Names of salary sheets against players, in made-up cases and against a plain comparison of all pairs."""

import unicodedata

from gridcast.operators.salaries import reconcile_names
from gridcast.plans.league import League

SALARY = "sheet_id long, league_code string, name string, team string, position string, salary int"
PLAYER = "player_id long, first_name string, last_name string, current_team_id long"


def find(spark, names, players, team="abc"):
    sheets = spark.createDataFrame([(i % 2, "PRM", n, team, "QB", 5000 + i) for i, n in enumerate(names)], SALARY)
    rows = reconcile_names(sheets, spark.createDataFrame([(i, *p, 7) for i, p in enumerate(players)], PLAYER),
                           spark.createDataFrame([(7, 1, "ABC"), (8, 1, "DEF")], "team_id long, league_id long, abbreviation string"),
                           spark.createDataFrame([(1, "PRM")], "league_id long, league_code string"))
    return {r.name: (r.sheets, r.match_level, r.candidates, r.player_id) for r in rows.collect()}


def test_levels_in_turn(spark):
    players = [("A.J.", "Núñez-Ortiz"), ("Bo", "O'Neil Jr."), ("Bob", "Oneil Jr"), ("Cy", "Young"), ("cy", "Young"),
               (None, "Alone"), ("Dan", None), ("Émile", "Zola"), ("-", "Solo")]
    got = find(spark, ["aj núñez-ortiz", "AJ  NUNEZORTIZ ", "A Nuñez-Ortiz", "b. oneil jr", "Bo Oneil, Jr", "CY YOUNG", "CY YOUNG",
                       "Alone", "Dan", "e zola", "EMILE ZOLA", "...", "nobody", "solo"], players)
    assert got == {
        "aj núñez-ortiz": (1, "exact", 1, 0), "AJ  NUNEZORTIZ ": (1, "relaxed", 1, 0), "A Nuñez-Ortiz": (1, "initial", 1, 0),
        "b. oneil jr": (1, "initial", 2, None), "Bo Oneil, Jr": (1, "relaxed", 1, 1), "CY YOUNG": (2, "exact", 2, None),
        "Alone": (1, "none", 0, None), "Dan": (1, "none", 0, None), "e zola": (1, "initial", 1, 7),
        "EMILE ZOLA": (1, "relaxed", 1, 7), "...": (1, "none", 0, None), "nobody": (1, "none", 0, None),
        "solo": (1, "relaxed", 1, 8)}
    assert find(spark, ["Cy Young"], players, team="def")["Cy Young"] == (1, "none", 0, None)


def plain(name):
    letters = unicodedata.normalize("NFD", name).lower()
    return " ".join("".join(c for c in letters if c.isalpha() or c.isdecimal() or c.isspace()).split())


def test_names_equal_a_comparison_of_all_pairs(spark, odd):
    lg = League.open(spark, odd)
    codes = {r.league_id: r.league_code for r in lg.leagues.collect()}
    teams = {r.team_id: (codes.get(r.league_id), r.abbreviation) for r in lg.teams.collect()}
    players = {}
    for p in lg.players.collect():
        if p.first_name is not None and p.last_name is not None and p.current_team_id in teams:
            full = f"{p.first_name} {p.last_name}"
            short = f"{plain(p.first_name)[:1]} {plain(p.last_name)}".strip()
            players.setdefault(teams[p.current_team_id], []).append(
                (p.player_id, (full.lower().replace(".", ""), plain(full), short)))
    levels = set()
    for r in reconcile_names(lg.salaries, lg.players, lg.teams, lg.leagues).collect():
        keys = (r.name.lower().replace(".", ""), plain(r.name), plain(r.name))
        want = ("none", 0, None)
        for n, level in enumerate(("exact", "relaxed", "initial")):
            ids = [i for i, k in players.get((r.league_code, r.team.upper()), []) if k[n] == keys[n] != ""]
            if ids:
                want = (level, len(ids), ids[0] if len(ids) == 1 else None)
                break
        assert (r.match_level, r.candidates, r.player_id) == want, r
        levels.add(r.match_level)
    assert {"exact", "none"} < levels
