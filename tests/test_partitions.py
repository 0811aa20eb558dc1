"""How rows are dealt out: few shuffles, small partitions, and fits that leave room in memory."""

import re

from gridcast import session
from gridcast.operators import boxscores, stats
from gridcast.rules import OFFENSIVE_TABLES
from gridcast.session import FIRST_PARTITIONS, PARTITION_SIZE, file_bytes, use_small_partitions
from gridcast.sources.feeds import BOXSCORE_FEED


def test_wide_statistics_shuffle_no_single_lines(spark):
    feed = spark.createDataFrame([], BOXSCORE_FEED)
    chosen = feed.select("game_id", "fetched_at")
    wide = stats.offensive_player_stats({t: boxscores.stat_lines(feed, chosen, t) for t in OFFENSIVE_TABLES})
    plan = wide._jdf.queryExecution().sparkPlan().toString() + wide._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\(game_id#\d+L?, team_id", plan)


def test_partitions_are_small_unless_the_session_names_a_size(spark):
    name, size = PARTITION_SIZE
    before = spark.conf.get(name, None)
    try:
        spark.conf.unset(name)
        use_small_partitions(spark)
        assert spark.conf.get(name) == size
        spark.conf.set(name, "32m")
        use_small_partitions(spark)
        assert spark.conf.get(name) == "32m"
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def test_shuffles_start_with_more_partitions_for_larger_feeds(spark, monkeypatch, tmp_path):
    spark.range(10_000).write.parquet(f"{tmp_path}/a feed")
    feed = spark.read.parquet(f"{tmp_path}/a feed")
    size = sum(f.stat().st_size for f in (tmp_path / "a feed").glob("*.parquet"))
    assert file_bytes(feed) == size
    before = spark.conf.get(FIRST_PARTITIONS, None)
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        for part, number in ((size, least), (size // 500, size // (size // 500))):
            monkeypatch.setattr(session, "FEED_BYTES", part)
            use_small_partitions(spark, feed)
            assert spark.conf.get(FIRST_PARTITIONS) == str(number)
            assert feed.groupBy("id").count()._jdf.queryExecution().executedPlan().toString().count(f", {number})") >= 1
    finally:
        spark.conf.unset(FIRST_PARTITIONS) if before is None else spark.conf.set(FIRST_PARTITIONS, before)
