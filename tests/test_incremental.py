"""A refresh that starts from an earlier run's tables equals one load of everything."""

from pyspark.sql import functions as F

from gridcast.plans.jobs import weekly_refresh
from gridcast.plans.league import League
from gridcast.rules import STAT_CATEGORIES
from gridcast.sources.feeds import FEED_SCHEMAS, FeedSet, read_feed
from tests.compare import rows_of_spark


def test_two_runs_equal_one(spark, odd):
    feeds = {name: read_feed(spark, odd, name) for name in FEED_SCHEMAS}
    cut = feeds["game_feed"].agg(F.percentile_approx("fetched_at", 0.6)).first()[0]
    early = dict(feeds)
    early["game_feed"] = feeds["game_feed"].filter(F.col("fetched_at") <= cut)
    early["boxscore_feed"] = feeds["boxscore_feed"].filter(F.col("fetched_at") <= cut)
    first = League(FeedSet.from_frames(spark, **early))
    weekly_refresh(first).collect()
    second = League(FeedSet.from_frames(spark, **feeds), previous=first.folder)
    weekly_refresh(second).collect()
    full = League(FeedSet.from_frames(spark, **feeds))
    assert second.new_responses.count() > 0
    for _, table, _ in STAT_CATEGORIES:
        assert rows_of_spark(second.stat_table(table)) == rows_of_spark(full.stat_table(table)), table
    assert rows_of_spark(second.game_player_status) == rows_of_spark(full.game_player_status)
