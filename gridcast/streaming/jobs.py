"""Streaming loads of the feeds, each converging to the batch result of the same feed.

Every micro-batch is compacted to the feed rows the batch operators actually use: the first
and first Final fetch of each game, the earliest (or latest) non-empty response of each box
score, the earliest upload of each salary row. Those rows are appended to a log, and the
stored tables are the ordinary batch operators run over the log, so a stream gives exactly
the table a batch load of the whole feed gives, whatever the batch boundaries, repeats,
late rows, restarts or replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.operators import boxscores, ingest, stats
from gridcast.operators.dedupe import first_per_key
from gridcast.operators.salaries import read_salary_sheets
from gridcast.plans.league import League
from gridcast.rules import OFFENSIVE_TABLES
from gridcast.sources.feeds import BOXSCORE_FEED, GAME_FEED, SALARY_SHEET, FeedSet
from gridcast.streaming.runner import append_batch, read_log, read_stream, run_to_end, stream_folder


def compact_games(batch: DataFrame) -> DataFrame:
    """The rows of a game-feed batch that decide stored games: first and first Final fetch."""
    rows = ingest.not_preseason(batch)
    finals = rows.filter(F.col("event_status.name") == ingest.FINAL)
    return first_per_key(rows, ["game_id"]).unionByName(first_per_key(finals, ["game_id"]))


def compact_earliest_responses(batch: DataFrame) -> DataFrame:
    """The earliest non-empty response of each game in a box-score batch."""
    responses = batch.filter(F.col("boxscore").isNotNull())
    earliest = responses.groupBy("game_id").agg(F.min("fetched_at").alias("fetched_at"))
    return responses.join(earliest, ["game_id", "fetched_at"], "left_semi")


def compact_latest_responses(batch: DataFrame) -> DataFrame:
    """The latest non-empty response of each game in a box-score batch."""
    responses = batch.filter(F.col("boxscore").isNotNull())
    latest = responses.groupBy("game_id").agg(F.max("fetched_at").alias("fetched_at"))
    return responses.join(latest, ["game_id", "fetched_at"], "left_semi")


def compact_salaries(batch: DataFrame) -> DataFrame:
    """Each usable salary row of an upload batch once, with its earliest upload time."""
    return read_salary_sheets(batch).select(*SALARY_SHEET.names)


def _stream_into_log(spark: SparkSession, path: str, schema, folder: str, table: str, compact) -> DataFrame:
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(compact(batch), folder, table, batch_id)

    run_to_end(read_stream(spark, path, schema), folder, table, on_batch)
    return read_log(spark, folder, table, schema)


def stream_games(spark: SparkSession, game_feed_path: str) -> DataFrame:
    """The stored games after streaming the whole game feed (results applied)."""
    folder = stream_folder(spark, "games", game_feed_path)
    log = _stream_into_log(spark, game_feed_path, GAME_FEED, folder, "game_feed", compact_games)
    return League(FeedSet.from_frames(spark, game_feed=log)).games


def stream_salary_uploads(spark: SparkSession, salary_path: str) -> DataFrame:
    """The salaries table after streaming every upload; re-sent sheets count once."""
    folder = stream_folder(spark, "salaries", salary_path)
    log = _stream_into_log(spark, salary_path, SALARY_SHEET, folder, "salary_sheet", compact_salaries)
    return read_salary_sheets(log).select(
        "sheet_id", "league_code", "name", "team", "position", "salary", "game_date", "uploaded_at")


def stream_boxscore_ingest(spark: SparkSession, game_feed_path: str, boxscore_path: str) -> League:
    """Streams both feeds; box scores wait in the log until their game is stored as Final.

    Returns the league over the logs, whose stat and status tables equal a batch load.
    """
    folder = stream_folder(spark, "boxscore_ingest", game_feed_path, boxscore_path)
    games = _stream_into_log(spark, game_feed_path, GAME_FEED, folder, "game_feed", compact_games)
    box = _stream_into_log(spark, boxscore_path, BOXSCORE_FEED, folder, "boxscore_feed", compact_earliest_responses)
    return League(FeedSet.from_frames(spark, game_feed=games, boxscore_feed=box))


def stream_live_fantasy_points(spark: SparkSession, boxscore_path: str) -> DataFrame:
    """Live points per player and game from each game's latest response, final or not."""
    folder = stream_folder(spark, "live_points", boxscore_path)
    log = _stream_into_log(spark, boxscore_path, BOXSCORE_FEED, folder, "boxscore_feed", compact_latest_responses)
    chosen = log.groupBy("game_id").agg(F.max("fetched_at").alias("fetched_at"))
    tables = {t: boxscores.stat_lines(log, chosen, t) for t in OFFENSIVE_TABLES}
    points = stats.with_actual_points(stats.offensive_player_stats(tables))
    return (points.join(chosen, "game_id")
            .select("game_id", "team_id", "player_id", "fantasy_points", F.col("fetched_at").alias("as_of")))


FINAL_COUNT_LOG = T.StructType([T.StructField("league_id", T.LongType()),
                                T.StructField("window_start", T.TimestampType()),
                                T.StructField("game_id", T.LongType())])


def stream_final_counts(spark: SparkSession, game_feed_path: str) -> DataFrame:
    """Finished games per league and UTC day, in one-day event-time windows.

    A row counts in its own window however late it comes: batches only add distinct games to a log.
    """
    folder = stream_folder(spark, "final_counts", game_feed_path)
    rows = (ingest.not_preseason(read_stream(spark, game_feed_path, GAME_FEED))
            .filter(F.col("event_status.name") == ingest.FINAL)
            .select("league_id", F.window("fetched_at", "1 day").start.alias("window_start"), "game_id"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.distinct(), folder, "final_games", batch_id)

    run_to_end(rows, folder, "final_games", on_batch)
    log = read_log(spark, folder, "final_games", FINAL_COUNT_LOG)
    return (log.select("league_id", "window_start", "game_id").distinct()
            .groupBy("league_id", "window_start").agg(F.count(F.lit(1)).alias("games")))
