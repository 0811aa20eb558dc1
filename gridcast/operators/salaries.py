"""Salary sheets: reading, matching to projected players and defenses, and dating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.columns import defense_name_key, full_name, plain_name, player_name_key, team_code_key
from gridcast.operators.ingest import FINAL

SALARY_ROW = ["sheet_id", "league_code", "name", "team", "position", "salary", "game_date"]
PAIR_COLUMNS = ["sheet_id", "name", "team", "position", "salary", "game_date"]


def read_salary_sheets(salary_sheet: DataFrame) -> DataFrame:
    """Usable salary rows: a null salary is rejected and re-sent copies collapse into one row."""
    return (salary_sheet.filter(F.col("salary").isNotNull())
            .groupBy(*SALARY_ROW).agg(F.min("uploaded_at").alias("uploaded_at")))


def player_proj_points(scored: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Projected players with a matchable lower-case name and their current team's code."""
    named = players.select("player_id", F.lower(full_name("first_name", "last_name")).alias("name"),
                           "current_team_id")
    codes = teams.select(F.col("team_id").alias("current_team_id"), "abbreviation", "league_id")
    return (scored.join(named, "player_id").join(codes, "current_team_id", "left")
            .select("player_id", "game_id", "proj_points", "name", "abbreviation", "league_id"))


def match_player_salaries(salaries: DataFrame, projected: DataFrame, leagues: DataFrame) -> DataFrame:
    """Salary rows paired with projected players by name key, team code and league.

    Keeps `league_code` so each pair still names its exact salary row.
    """
    side = salaries.select(*SALARY_ROW, player_name_key("name").alias("_name"),
                           team_code_key("team").alias("_team"))
    players = (projected.join(leagues.select("league_id", "league_code"), "league_id")
               .select(F.replace(F.col("name"), F.lit("."), F.lit("")).alias("_name"),
                       F.col("abbreviation").alias("_team"), "league_code", "player_id", "game_id",
                       "proj_points"))
    return (side.join(players, ["_name", "_team", "league_code"])
            .select(*SALARY_ROW, "player_id", "game_id", "proj_points"))


MATCH_LEVELS = ("exact", "relaxed", "initial")


def reconcile_names(salaries: DataFrame, players: DataFrame, teams: DataFrame, leagues: DataFrame,
                    dst_position: str = "DST") -> DataFrame:
    """Finds the player behind every listed name among the current players of the team and league.

    Three comparisons are tried in turn, and the first that finds anyone counts: `exact` by the name key of
    `match_player_salaries`; `relaxed` by plain names, without accents and punctuation; `initial` like that, with only
    the first letter of the player's first name. `candidates` says how many players were found; `player_id` is set
    if it is exactly one. A name that no comparison finds is listed as `none`.

    All comparisons are one join: every name and player brings a key for each level.
    """
    def keyed(rows: DataFrame, *keys: F.Column) -> DataFrame:
        levels = F.array(*[F.struct(F.lit(n).alias("level"), key.alias("key")) for n, key in enumerate(keys)])
        return rows.select(*rows.columns, F.inline(levels)).where("key != ''")

    names = (salaries.where(F.col("position") != dst_position).groupBy("league_code", "team", "name")
             .agg(F.count_distinct("sheet_id").alias("sheets")))
    plain = plain_name("name")
    listed = keyed(names.withColumn("code", team_code_key("team")), player_name_key("name"), plain, plain)
    found = (players.where("first_name is not null and last_name is not null")
             .join(teams.select(F.col("team_id").alias("current_team_id"), "league_id", F.col("abbreviation").alias("code")),
                   "current_team_id").join(leagues.select("league_id", "league_code"), "league_id")
             .select("league_code", "code", "player_id", "first_name", "last_name"))
    full = full_name("first_name", "last_name")
    initial = F.trim(F.concat(F.substring(plain_name("first_name"), 1, 1), F.lit(" "), plain_name("last_name")))
    candidates = keyed(found, player_name_key(full), plain_name(full), initial).drop("first_name", "last_name")
    best = (listed.join(candidates, ["league_code", "code", "level", "key"])
            .groupBy("league_code", "team", "name", "level")
            .agg(F.count_distinct("player_id").alias("candidates"), F.min("player_id").alias("player_id"))
            .groupBy("league_code", "team", "name")
            .agg(F.min(F.struct("level", "candidates", "player_id")).alias("best")))
    level = F.get(F.array(*map(F.lit, MATCH_LEVELS)), F.col("best.level"))
    return (names.join(best, ["league_code", "team", "name"], "left")
            .select("league_code", "team", "name", "sheets", F.coalesce(level, F.lit("none")).alias("match_level"),
                    F.coalesce("best.candidates", F.lit(0)).cast("long").alias("candidates"),
                    F.when(F.col("best.candidates") == 1, F.col("best.player_id")).alias("player_id")))


def match_defense_salaries(salaries: DataFrame, teams: DataFrame, leagues: DataFrame,
                           scored_defenses: DataFrame) -> DataFrame:
    """Salary rows paired with team defenses by trimmed nickname and league; every projection."""
    nick = (teams.join(leagues.select("league_id", "league_code"), "league_id")
            .select(F.col("nickname").alias("_name"), "league_code", "team_id"))
    side = salaries.select(*SALARY_ROW, defense_name_key("name").alias("_name"))
    return (side.join(nick, ["_name", "league_code"])
            .join(scored_defenses.select("team_id", "game_id", "proj_points"), "team_id")
            .select(*SALARY_ROW, "team_id", "game_id", "proj_points"))


def _earliest_day(pairs: DataFrame, upcoming: DataFrame, alias: str) -> DataFrame:
    undated = pairs.filter(F.col("game_date").isNull())
    keys = [c for c in SALARY_ROW if c != "game_date"]
    return (undated.join(upcoming.select("game_id", "game_day"), "game_id")
            .groupBy(*keys).agg(F.min("game_day").alias(alias)))


def date_salaries(salaries: DataFrame, player_pairs: DataFrame, defense_pairs: DataFrame,
                  upcoming: DataFrame) -> DataFrame:
    """Every salary row with its date filled from matched upcoming games, and a rejected flag.

    Player matches date a row first; defense matches only when no player match is upcoming.
    With several candidate days the earliest wins.
    """
    keys = [c for c in SALARY_ROW if c != "game_date"]
    filled = (salaries.join(_earliest_day(player_pairs, upcoming, "_p"), keys, "left")
              .join(_earliest_day(defense_pairs, upcoming, "_d"), keys, "left"))
    date = F.coalesce(F.col("game_date"), F.col("_p"), F.col("_d"))
    return filled.select(*[c for c in SALARY_ROW if c != "game_date"], date.alias("game_date"),
                         F.col("game_date").alias("listed_date"), "uploaded_at",
                         date.isNull().alias("rejected"))


def slate_pairs(pairs: DataFrame, dated: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Candidates: pairs of accepted salary rows whose upcoming game falls on the row's date,
    with non-null, non-zero projected points."""
    keys = [c for c in SALARY_ROW if c != "game_date"]
    rows = dated.filter(~F.col("rejected")).select(
        *keys, F.col("listed_date").alias("_listed"), F.col("game_date").alias("slate_date")).alias("r")
    p = pairs.alias("p")
    same_row = [F.col(f"p.{k}") == F.col(f"r.{k}") for k in keys]
    same_row.append(F.col("p.game_date").eqNullSafe(F.col("r._listed")))
    joined = p.join(rows, same_row).select("p.*", "r.slate_date")
    return (joined.join(upcoming.select("game_id", "game_day"), "game_id")
            .filter((F.col("game_day") == F.col("slate_date")) & F.col("proj_points").isNotNull()
                    & (F.col("proj_points") != 0))
            .drop("game_day"))


def _flag_matched(rows: DataFrame, pairs: DataFrame, flag: str) -> DataFrame:
    """Adds `flag`: whether a salary row (by its listed columns) has at least one pair."""
    keys = [c for c in SALARY_ROW if c != "game_date"]
    matched = pairs.select(*SALARY_ROW).distinct().withColumn(flag, F.lit(True)).alias("m")
    r = rows.alias("r")
    cond = [F.col(f"r.{k}") == F.col(f"m.{k}") for k in keys]
    cond.append(F.col("r.listed_date").eqNullSafe(F.col("m.game_date")))
    return r.join(matched, cond, "left").select("r.*", F.coalesce(F.col(f"m.{flag}"), F.lit(False)).alias(flag))


def slate_match_summary(dated: DataFrame, player_pairs: DataFrame, defense_pairs: DataFrame,
                        dst_position: str = "DST") -> DataFrame:
    """Per salary sheet: rows, player rows, rows matched to players or defenses, dated rows."""
    flagged = _flag_matched(_flag_matched(dated, player_pairs, "_player"), defense_pairs, "_defense")
    is_dst = F.col("position") == dst_position
    return flagged.groupBy("sheet_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~is_dst, 1)).alias("player_rows"),
        F.count(F.when(~is_dst & F.col("_player"), 1)).alias("matched_player_rows"),
        F.count(F.when(is_dst & F.col("_defense"), 1)).alias("matched_dst_rows"),
        F.count(F.when(~F.col("rejected"), 1)).alias("dated_rows"))


def salary_value_report(salaries: DataFrame, points: DataFrame, players: DataFrame, teams: DataFrame,
                        games: DataFrame, dst_position: str = "DST") -> DataFrame:
    """Past salaries against the actual points scored on that day, as points per 1,000 salary."""
    listed = (salaries.filter(F.col("game_date").isNotNull() & (F.col("position") != dst_position))
              .select("sheet_id", "salary", player_name_key("name").alias("_name"),
                      team_code_key("team").alias("_team"), F.col("game_date").alias("_day")))
    names = players.select("player_id", player_name_key(full_name("first_name", "last_name")).alias("_name"))
    codes = teams.select("team_id", F.col("abbreviation").alias("_team"))
    days = (games.filter(F.col("event_status") == FINAL)
            .select("game_id", F.to_date("date_start").alias("_day")))
    scored = (points.select("game_id", "team_id", "player_id", "fantasy_points")
              .join(names, "player_id").join(codes, "team_id").join(days, "game_id"))
    return (listed.join(scored, ["_name", "_team", "_day"])
            .select("sheet_id", "player_id", "game_id", "salary", "fantasy_points",
                    (F.col("fantasy_points").cast("double") * 1000 / F.col("salary")).alias("points_per_1000")))
