"""Table maintenance: loads in batches or twice give one table; replacements cover empty groups."""

from pyspark.sql import functions as F

from gridcast.operators import ingest
from gridcast.sources.feeds import read_feed
from gridcast.sources.sinks import insert_if_absent, replace_groups, upsert
from tests.compare import rows_of_spark


def test_team_loads_in_fetch_order_batches_equal_one_load(spark, odd):
    feed = read_feed(spark, odd, "team_feed")
    cut = feed.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    first, second = feed.filter(F.col("fetched_at") <= cut), feed.filter(F.col("fetched_at") > cut)
    table = insert_if_absent(None, first, ["team_id"])
    table = insert_if_absent(table, second, ["team_id"])
    table = insert_if_absent(table, feed, ["team_id"])
    assert rows_of_spark(table.select(*ingest.TEAM_COLUMNS)) == rows_of_spark(ingest.load_teams(feed))


def test_upsert_replaces_keys_and_keeps_others(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    rows = spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string")
    assert sorted(upsert(stored, rows, ["k"]).collect()) == [(1, "a"), (2, "c"), (3, "d")]
    assert sorted(upsert(upsert(stored, rows, ["k"]), rows, ["k"]).collect()) == [(1, "a"), (2, "c"), (3, "d")]


def test_replace_groups_clears_a_group_with_no_new_rows(spark):
    stored = spark.createDataFrame([(1, "QB", 10), (1, "RB", 11), (2, "QB", 20)], "sheet int, slot string, id int")
    rows = spark.createDataFrame([], "sheet int, slot string, id int")
    scope = spark.createDataFrame([(1,)], "sheet int")
    assert replace_groups(stored, rows, scope).collect() == [(2, "QB", 20)]
