"""Streams converge to the batch result whatever the batch boundaries and restarts."""

import os
import shutil

from gridcast.plans import queries as Q
from gridcast.sources.feeds import read_feed
from gridcast.streaming import jobs
from tests.compare import rows_of_spark


def _split_feed(spark, src_folder, name, parts, out_dir):
    """Writes a feed as several files, in shuffled order."""
    df = read_feed(spark, src_folder, name).repartition(parts)
    staging = os.path.join(out_dir, f"_{name}_parts")
    df.write.parquet(staging)
    return sorted(os.path.join(staging, f) for f in os.listdir(staging) if f.endswith(".parquet"))


def _feed_in_two_steps(spark, odd, name, tmp_path, run):
    files = _split_feed(spark, odd, name, 4, str(tmp_path))
    source = tmp_path / f"{name}_stream"
    source.mkdir()
    for f in files[:2]:
        shutil.copy(f, source)
    run(str(source))
    for f in files[2:]:
        shutil.copy(f, source)
    return run(str(source))


def test_stream_games_equal_batch(spark, odd, tmp_path):
    got = _feed_in_two_steps(spark, odd, "game_feed", tmp_path, lambda p: jobs.stream_games(spark, p))
    assert rows_of_spark(got) == rows_of_spark(Q.finalize_games(spark, odd))


def test_stream_salaries_equal_batch(spark, odd, tmp_path):
    got = _feed_in_two_steps(spark, odd, "salary_sheet", tmp_path, lambda p: jobs.stream_salary_uploads(spark, p))
    assert rows_of_spark(got) == rows_of_spark(Q.read_salary_sheets(spark, odd))


def test_stream_boxscores_wait_for_final_games(spark, odd, tmp_path):
    box_files = _split_feed(spark, odd, "boxscore_feed", 3, str(tmp_path))
    game_files = _split_feed(spark, odd, "game_feed", 3, str(tmp_path))
    box_src, game_src = tmp_path / "box", tmp_path / "games"
    box_src.mkdir()
    game_src.mkdir()
    # Box scores arrive first; their games turn Final only in the second run.
    for f in box_files:
        shutil.copy(f, box_src)
    shutil.copy(game_files[0], game_src)
    jobs.stream_boxscore_ingest(spark, str(game_src), str(box_src))
    for f in game_files[1:]:
        shutil.copy(f, game_src)
    lg = jobs.stream_boxscore_ingest(spark, str(game_src), str(box_src))
    assert rows_of_spark(lg.offensive_player_stats.drop("fantasy_points")) == rows_of_spark(
        Q.offensive_player_stats(spark, odd))
    assert rows_of_spark(lg.game_player_status) == rows_of_spark(Q.load_game_player_status(spark, odd))


def test_stream_final_counts_equal_distinct_count(spark, odd, tmp_path):
    from pyspark.sql import functions as F
    # The files hold the rows in no order, so many come months after later ones.
    got = _feed_in_two_steps(spark, odd, "game_feed", tmp_path, lambda p: jobs.stream_final_counts(spark, p))
    feed = read_feed(spark, odd, "game_feed")
    want = (feed.filter(~F.col("event_type.event_type_id").eqNullSafe(0) & (F.col("event_status.name") == "Final"))
            .groupBy("league_id", F.window("fetched_at", "1 day").start.alias("window_start"))
            .agg(F.count_distinct("game_id").alias("games")))
    assert rows_of_spark(got) == rows_of_spark(want)
