"""Feed quality: rejected rows, repeated and conflicting fetches, late results, team history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import utc_start, valid_birth_date_text
from gridcast.operators.dedupe import first_per_key
from gridcast.operators.ingest import FINAL, current_team, not_preseason
from gridcast.operators.boxscores import SIDES
from gridcast.rules import STAT_CATEGORIES

SECONDS_PER_WEEK = 7 * 24 * 3600


def _null_players_in(arr: str, player_id) -> F.Column:
    """Entries of an array whose player id is null; a null array has none."""
    return F.coalesce(F.size(F.filter(F.col(arr), lambda x: player_id(x).isNull())), F.lit(0))


def _one(cond: F.Column) -> F.Column:
    return F.when(cond, 1).otherwise(0)


def _counts(df: DataFrame, table: str, reasons: dict[str, F.Column]) -> DataFrame:
    sums = df.agg(*[F.sum(c).cast("bigint").alias(r) for r, c in reasons.items()])
    return sums.unpivot([], list(reasons), "reason", "rows").select(
        F.lit(table).alias("source_table"), "reason", "rows")


def quarantine_counts(box: DataFrame, players: DataFrame, games: DataFrame, salaries: DataFrame) -> DataFrame:
    """Rows and nested entries each feed rejects, by table and reason; zero counts are left out."""
    line_nulls = sum(_null_players_in(f"boxscore.teams.{s}.players.{a}", lambda x: x["player"]["player_id"])
                     for s in SIDES for a, _, _ in STAT_CATEGORIES)
    roster_nulls = sum(_null_players_in(f"rosters.teams.{s}.roster", lambda x: x["player_id"]) for s in SIDES)
    parts = [
        _counts(box, "boxscore_feed", {"empty_response": _one(F.col("boxscore").isNull()),
                                       "null_line_player": line_nulls,
                                       "null_roster_player": roster_nulls}),
        _counts(players, "player_feed", {"bad_birth_date": _one(~valid_birth_date_text("birth_date")),
                                         "null_position": _one(F.col("position.position_id").isNull())}),
        _counts(games, "game_feed", {"null_event_type": _one(F.col("event_type.event_type_id").isNull())}),
        _counts(salaries, "salary_sheet", {"null_salary": _one(F.col("salary").isNull())}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("rows") > 0)


def rejected_rows(players: DataFrame, games: DataFrame, salaries: DataFrame, box: DataFrame) -> dict[str, DataFrame]:
    """Whole rows that a load leaves out, kept apart so they can be inspected and replayed."""
    return {
        "boxscore_feed": box.filter(F.col("boxscore").isNull()),
        "player_feed": players.filter(~valid_birth_date_text("birth_date") | F.col("position.position_id").isNull()),
        "game_feed": games.filter(F.col("event_type.event_type_id").isNull()),
        "salary_sheet": salaries.filter(F.col("salary").isNull()),
    }


def _row_digest(cols: list[str]) -> F.Column:
    """A digest of whole rows in a text form that keeps nulls, nesting and the place of every value."""
    return F.unhex(F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), 256))


def repeat_audit(df: DataFrame, table: str, keys: Sequence[str], fetched: str) -> DataFrame:
    """One row: rows, distinct keys, exact copies and keys with conflicting content.

    Rows are compared through SHA-256 digests, so only (key, digest) pairs are shuffled, never
    whole rows.
    """
    everything = [c for c in df.columns]
    content = [c for c in df.columns if c != fetched]
    digests = df.select(*keys, _row_digest(everything).alias("_row"), _row_digest(content).alias("_content"))
    per_row = (digests.groupBy(*keys, "_row", "_content").agg(F.count(F.lit(1)).alias("_n")))
    per_key = per_row.groupBy(*keys).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
                                         F.count_distinct("_content").alias("_variants"))
    out = per_key.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
                      F.count(F.lit(1)).alias("keys"),
                      F.coalesce(F.sum(F.col("_rows") - F.col("_distinct")), F.lit(0)).cast("bigint").alias("exact_copies"),
                      F.count(F.when(F.col("_variants") >= 2, 1)).alias("conflicting_keys"))
    return out.select(F.lit(table).alias("table_name"), "rows", "keys", "exact_copies", "conflicting_keys")


def late_final_results(game_feed: DataFrame, min_delay_seconds: int = SECONDS_PER_WEEK) -> DataFrame:
    """Games whose first Final fetch came more than a week after kickoff (UTC)."""
    rows = not_preseason(game_feed)
    first_final = (rows.filter(F.col("event_status.name") == FINAL)
                   .groupBy("game_id").agg(F.min("fetched_at").alias("first_final_at")))
    first = first_per_key(rows, ["game_id"]).select("game_id", "league_id",
                                                    utc_start("date_start").alias("start_utc"))
    delay = F.unix_micros("first_final_at") - F.unix_micros("start_utc")
    return (first.join(first_final, "game_id")
            .filter(delay > F.lit(min_delay_seconds * 1_000_000).cast("bigint"))
            .select("game_id", "league_id", "start_utc", "first_final_at",
                    (delay / 3.6e9).alias("delay_hours")))


def player_team_history(player_feed: DataFrame) -> DataFrame:
    """One interval per change of a player's team across successive fetches."""
    rows = player_feed.select("player_id", "fetched_at", current_team().alias("team_id"))
    order = Window.partitionBy("player_id").orderBy("fetched_at", F.asc_nulls_first("team_id"))
    starts = (rows.withColumn("_n", F.row_number().over(order))
              .withColumn("_prev", F.lag("team_id").over(order))
              .filter((F.col("_n") == 1) | ~F.col("team_id").eqNullSafe(F.col("_prev"))))
    nxt = F.lead("fetched_at").over(order)
    return starts.select("player_id", "team_id", F.col("fetched_at").alias("valid_from"),
                         nxt.alias("valid_to")).withColumn("is_current", F.col("valid_to").isNull())
