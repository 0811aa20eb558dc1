"""Candidate pools and the best lineup of every salary sheet.

The lineup search is exact within the pools. Only the salary cap links the quarterback and
defense to the other five players, so the search runs in stages: the best five-player set
(RB, two WRs, two FLEX) for every sheet and total salary, then every valid quarterback and
defense pair against those sets under the cap. The five-player product (at most
10 x 276 x 435 rows per sheet) folds into one row per sheet and salary in each task, before
any shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.rules import LINEUP_SLOTS, POOLS, SALARY_CAP

POINTS = "decimal(18,6)"
SEARCH_SLICES = 16
SLOT_COLUMNS = {"QB": "qb", "RB": "rb", "WR1": "wr1", "WR2": "wr2", "Flex1": "flex1", "Flex2": "flex2", "DST": "dst"}


def _band_of(salary: F.Column, pool) -> F.Column:
    expr = None
    for band in pool.bands:
        cond = F.lit(True)
        if band.low is not None:
            cond = cond & (salary >= band.low)
        if band.high is not None:
            cond = cond & (salary < band.high)
        expr = F.when(cond, F.lit(band.name)) if expr is None else expr.when(cond, F.lit(band.name))
    return expr


def _memberships(candidates: DataFrame, kind: str) -> DataFrame:
    """One row per candidate and pool it belongs to, with its salary band."""
    options = []
    for pool in POOLS:
        is_dst = pool.name == "DST"
        if (kind == "team") != is_dst:
            continue
        member = F.lit(True) if is_dst else F.col("position").isin(*pool.positions)
        options.append(F.when(member, F.struct(F.lit(pool.name).alias("pool"),
                                               _band_of(F.col("salary"), pool).alias("band"))))
    return (candidates.select("*", F.explode(F.filter(F.array(*options), lambda x: x.isNotNull())).alias("_m"))
            .select("*", "_m.pool", "_m.band").drop("_m"))


def candidate_pools(player_candidates: DataFrame, defense_candidates: DataFrame) -> DataFrame:
    """Per sheet, pool and band: the best values (salary per projected point), ranked from 1.

    An entity appears once per pool and band with its lowest value; ties go to the smaller id.
    A negative projection gives a negative value and so ranks first.
    """
    players = _memberships(player_candidates.withColumn("entity_id", F.col("player_id")), "player")
    teams = _memberships(defense_candidates.withColumn("entity_id", F.col("team_id")), "team")
    cols = ["sheet_id", "pool", "band", "entity_id", "salary", "proj_points"]
    rows = players.select(*cols).unionByName(teams.select(*cols))
    value = F.col("salary").cast("decimal(10,0)") / F.col("proj_points")
    best = (rows.groupBy("sheet_id", "pool", "band", "entity_id")
            .agg(F.min(F.struct(value.alias("value"), F.col("salary"), F.col("proj_points"))).alias("_b"))
            .select("sheet_id", "pool", "band", "entity_id", "_b.value", "_b.salary", "_b.proj_points"))
    keep = F.lit(None)
    for pool in POOLS:
        for band in pool.bands:
            keep = F.when((F.col("pool") == pool.name) & (F.col("band") == band.name), band.keep).otherwise(keep)
    order = Window.partitionBy("sheet_id", "pool", "band").orderBy("value", "entity_id")
    most = max(b.keep for p in POOLS for b in p.bands)
    ranked = best.withColumn("rank", F.row_number().over(order))
    return (ranked.filter((F.col("rank") <= most) & (F.col("rank") <= keep))
            .select("sheet_id", "pool", "band", "rank", "entity_id", "salary",
                    F.col("proj_points").cast(POINTS).alias("proj_points")))


def _pool(pools: DataFrame, name: str, prefix: str) -> DataFrame:
    return pools.filter(F.col("pool") == name).select(
        "sheet_id", F.col("entity_id").alias(prefix), F.col("salary").alias(f"{prefix}_salary"),
        F.col("proj_points").alias(f"{prefix}_points"))


def _pairs(pools: DataFrame, name: str, first: str, second: str) -> DataFrame:
    a, b = _pool(pools, name, first), _pool(pools, name, second)
    return (a.join(b, "sheet_id").filter(F.col(first) < F.col(second))
            .select("sheet_id", first, second,
                    (F.col(f"{first}_salary") + F.col(f"{second}_salary")).alias(f"{first}_{second}_salary"),
                    (F.col(f"{first}_points") + F.col(f"{second}_points")).alias(f"{first}_{second}_points")))


def upcoming_opponents(players: DataFrame, upcoming_team_games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(qb, dst) pairs barred because the defense plays the QB's current team in an upcoming
    game, and the QBs whose team has an upcoming game at all."""
    teams = players.select(F.col("player_id").alias("qb"), F.col("current_team_id").alias("team_id"))
    playing = upcoming_team_games.select("team_id", "opp_team_id")
    barred = teams.join(playing, "team_id").select("qb", F.col("opp_team_id").alias("dst"))
    with_game = teams.join(playing.select("team_id").distinct(), "team_id", "left_semi").select("qb")
    return barred, with_game


def quarterback_defense_pairs(pools: DataFrame, barred: DataFrame, with_game: DataFrame) -> DataFrame:
    """Valid (QB, DST) pairs of each sheet.

    `barred` (qb, dst) and `with_game` (qb) may also carry `sheet_id` to apply per sheet.
    """
    qb = _pool(pools, "QB", "qb")
    dst = _pool(pools, "DST", "dst")
    game_keys = [c for c in ("sheet_id", "qb") if c in with_game.columns]
    barred_keys = [c for c in ("sheet_id", "qb", "dst") if c in barred.columns]
    return (qb.join(with_game.select(*game_keys).distinct(), game_keys, "left_semi").join(dst, "sheet_id")
            .join(barred.select(*barred_keys), barred_keys, "left_anti")
            .select("sheet_id", "qb", "dst", (F.col("qb_salary") + F.col("dst_salary")).alias("qd_salary"),
                    (F.col("qb_points") + F.col("dst_points")).alias("qd_points")))


def best_lineups(pools: DataFrame, players: DataFrame, upcoming_team_games: DataFrame,
                 cap: int = SALARY_CAP) -> DataFrame:
    """The highest-projected feasible lineup of every open sheet; sheets with none give no row.

    A QB's team is his current team; the defense may not be its upcoming opponent.
    """
    barred, with_game = upcoming_opponents(players, upcoming_team_games)
    return best_lineups_with(pools, barred, with_game, cap)


def _search(trio: DataFrame, flex: DataFrame, qd: DataFrame, cap: int) -> DataFrame:
    """The best lineup per sheet over the given trios, FLEX pairs and QB/DST pairs.

    The pools are small but their product is not, so each sheet's trios are dealt over `SEARCH_SLICES`
    slices. The number of partitions is stated, as Spark would else join such small inputs in one task.
    """
    used = F.array("rb", "wr1", "wr2")
    tasks = int(trio.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    trio = (trio.withColumn("_slice", F.pmod(F.xxhash64("rb", "wr1", "wr2"), F.lit(SEARCH_SLICES)).cast("int"))
            .repartition(tasks, "sheet_id", "_slice"))
    flex = (flex.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(SEARCH_SLICES - 1))))
            .repartition(tasks, "sheet_id", "_slice"))
    five = (trio.join(flex, ["sheet_id", "_slice"])
            .filter(~F.array_contains(used, F.col("flex1")) & ~F.array_contains(used, F.col("flex2")))
            .select("sheet_id", "rb", "wr1", "wr2", "flex1", "flex2", "_budget",
                    (F.col("_s3") + F.col("flex1_flex2_salary")).alias("five_salary"),
                    (F.col("_p3") + F.col("flex1_flex2_points")).alias("five_points"))
            .filter(F.col("five_salary") <= F.col("_budget")))
    best_five = (five.groupBy("sheet_id", "five_salary")
                 .agg(F.min(F.struct((-F.col("five_points")).alias("neg"), "rb", "wr1", "wr2", "flex1", "flex2"))
                      .alias("_f"))
                 .select("sheet_id", "five_salary", (-F.col("_f.neg")).alias("five_points"),
                         "_f.rb", "_f.wr1", "_f.wr2", "_f.flex1", "_f.flex2"))
    lineups = (qd.join(best_five, "sheet_id")
               .withColumn("total_salary", F.col("qd_salary") + F.col("five_salary"))
               .filter(F.col("total_salary") <= cap)
               .withColumn("total_points", F.col("qd_points") + F.col("five_points")))
    ranked = F.struct((-F.col("total_points")).alias("neg"), "total_salary", "qb", "rb", "wr1", "wr2",
                      "flex1", "flex2", "dst")
    return lineups.groupBy("sheet_id").agg(F.min(ranked).alias("_b"))


def _best_few(df: DataFrame, points: str, k: int) -> DataFrame:
    order = Window.partitionBy("sheet_id").orderBy(F.desc(points))
    return df.withColumn("_k", F.row_number().over(order)).filter(F.col("_k") <= k).drop("_k")


def best_lineups_with(pools: DataFrame, barred: DataFrame, with_game: DataFrame,
                      cap: int = SALARY_CAP, quick_size: int = 12) -> DataFrame:
    """The best feasible lineup per sheet under given QB/DST rules.

    Ties go to the lower total salary, then to smaller ids in slot order. Before the full
    search, a quick search over the best few trios and FLEX pairs finds a feasible lineup;
    trios whose best possible total (with the sheet's best FLEX pair and best QB/DST pair)
    is below its points cannot reach or tie the optimum and are dropped. The result is exact.
    """
    qd = quarterback_defense_pairs(pools, barred, with_game)
    bounds = qd.groupBy("sheet_id").agg((F.lit(cap) - F.min("qd_salary")).alias("_budget"),
                                        F.max("qd_points").alias("_qd_best"))
    rb = _pool(pools, "RB", "rb").join(bounds, "sheet_id")
    trio = (rb.join(_pairs(pools, "WR", "wr1", "wr2"), "sheet_id")
            .filter((F.col("rb") != F.col("wr1")) & (F.col("rb") != F.col("wr2")))
            .select("sheet_id", "rb", "wr1", "wr2", "_budget", "_qd_best",
                    (F.col("rb_salary") + F.col("wr1_wr2_salary")).alias("_s3"),
                    (F.col("rb_points") + F.col("wr1_wr2_points")).alias("_p3")))
    flex = _pairs(pools, "FLEX", "flex1", "flex2")
    quick = (_search(_best_few(trio, "_p3", quick_size), _best_few(flex, "flex1_flex2_points", 2 * quick_size),
                     qd, cap)
             .select("sheet_id", (-F.col("_b.neg")).alias("_floor")))
    flex_best = flex.groupBy("sheet_id").agg(F.max("flex1_flex2_points").alias("_flex_best"))
    reachable = F.col("_p3") + F.col("_flex_best") + F.col("_qd_best") >= F.col("_floor")
    kept = (trio.join(flex_best, "sheet_id").join(quick, "sheet_id", "left")
            .filter(F.col("_floor").isNull() | reachable)
            .drop("_flex_best", "_floor"))
    best = _search(kept, flex, qd, cap)
    return best.select("sheet_id", "_b.qb", "_b.rb", "_b.wr1", "_b.wr2", "_b.flex1", "_b.flex2", "_b.dst",
                       F.col("_b.total_salary").cast("int").alias("total_salary"),
                       (-F.col("_b.neg")).cast(POINTS).alias("total_points"))


def lineup_entries(lineups: DataFrame, pools: DataFrame) -> DataFrame:
    """Each lineup slot by slot, with the salary and points of the pool entry chosen.

    A candidate that a sheet lists at several salaries can have an entry in more than one band. The entries
    that add up to the lineup's totals are the chosen ones.
    """
    picked, slots = lineups, []
    for slot, column in SLOT_COLUMNS.items():
        salary, points = f"_{column}_salary", f"_{column}_points"
        entries = pools.filter(F.col("pool") == slot.rstrip("12").upper()).select(
            "sheet_id", F.col("entity_id").alias(column), F.col("salary").alias(salary), F.col("proj_points").alias(points))
        picked = picked.join(entries.distinct(), ["sheet_id", column])
        slots.append((F.lit(slot).alias("slot"), F.col(column).alias("entity_id"), F.col(salary).cast("int").alias("salary"),
                      F.col(points).cast(POINTS).alias("proj_points")))
    salary, points = (reduce(add, (F.col(f"_{c}_{kind}") for c in SLOT_COLUMNS.values())) for kind in ("salary", "points"))
    return (picked.filter((salary == F.col("total_salary")) & (points == F.col("total_points")))
            .groupBy("sheet_id").agg(F.min(F.array(*(F.struct(*s) for s in slots))).alias("_slots"))
            .select("sheet_id", F.inline("_slots")))


def lineup_report(lineups: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Each lineup slot by slot, with the player's name or the defense's nickname."""
    slots = F.array(*[F.struct(F.lit(slot).alias("slot"), F.lit(kind).alias("entity_type"),
                               F.col(SLOT_COLUMNS[slot]).alias("entity_id")) for slot, kind in LINEUP_SLOTS])
    rows = lineups.select("sheet_id", F.inline(slots))
    names = (players.select(F.lit("player").alias("entity_type"), F.col("player_id").alias("entity_id"),
                            F.concat("first_name", F.lit(" "), "last_name").alias("display_name"))
             .unionByName(teams.select(F.lit("team").alias("entity_type"), F.col("team_id").alias("entity_id"),
                                       F.col("nickname").alias("display_name"))))
    return rows.join(names, ["entity_type", "entity_id"], "left").select(
        "sheet_id", "slot", "entity_type", "entity_id", "display_name")
