"""Lasting tables: reruns add nothing, broken writes are passed over, and a new session finds them."""

import os
import subprocess
import sys

import pytest

from pyspark.sql import functions as F

from gridcast.plans import queries as Q
from gridcast.plans import upkeep
from gridcast.plans.league import League
from gridcast.sources.feeds import FeedSet
from gridcast.sources.store import TableStore
from tests.compare import rows_of_spark


@pytest.fixture
def store(spark, tmp_path):
    spark.conf.set("spark.gridcast.tables.dir", str(tmp_path))
    yield TableStore(spark, "/feeds/made-up")
    spark.conf.unset("spark.gridcast.tables.dir")


def test_insert_keeps_stored_rows_and_adds_new_keys(spark, store):
    assert store.read("t") is None
    store.insert("t", spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), ["k"])
    for _ in range(2):
        table = store.insert("t", spark.createDataFrame([(2, "x"), (3, "c")], "k int, v string"), ["k"])
    assert sorted(table.collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_a_write_that_broke_off_is_not_read(spark, store):
    store.replace("t", spark.range(3))
    store.replace("t", spark.range(9))
    os.remove(f"{store.folder}/t/00000002-all/_SUCCESS")
    assert store.read("t").count() == 3
    assert store.replace("t", spark.range(5)).count() == 5


def test_a_sheet_with_no_lineup_loses_its_old_one(spark, store):
    store.replace("lineups", spark.createDataFrame([(1, 10), (2, 20)], "sheet_id int, qb int"))
    none = spark.createDataFrame([], "sheet_id int, qb int")
    left = store.replace_groups("lineups", none, spark.createDataFrame([(1,)], "sheet_id int"))
    assert left.collect() == [(2, 20)]


def test_stat_lines_are_loaded_once(spark, store, odd):
    league = League.open(spark, odd)
    first = rows_of_spark(upkeep.load_stat_table(league, store, "passing_stats"))
    assert rows_of_spark(upkeep.load_stat_table(league, store, "passing_stats")) == first
    assert first == rows_of_spark(league.stat_table("passing_stats"))


def test_a_small_change_leaves_other_buckets_alone(spark, store):
    table = store.replace("t", spark.range(200).selectExpr("id as k", "id * 2 as v"))
    before = set(table.inputFiles())
    for rows in ([(7, 0)], [(7, 0)], [(7, 14), (8, 16)]):
        table = store.upsert("t", spark.createDataFrame(rows, "k long, v long"), ["k"])
        assert {r.k: r.v for r in table.collect()} == {k: 2 * k for k in range(200)} | dict(rows)
        assert len(before - set(table.inputFiles())) == 1
    files = set(table.inputFiles())
    table = store.replace_groups("t", table.limit(0), spark.createDataFrame([(9,)], "k long"))
    assert table.count() == 199 and len(files - set(table.inputFiles())) == 1
    files = table.inputFiles()
    assert store.sync("t", table).inputFiles() == files
    assert sorted(store.sync("t", spark.createDataFrame([(None, 1), (1, None)], "k long, v long")).collect(), key=str) == [
        (1, None), (None, 1)]


def test_many_small_changes_and_an_empty_table(spark, store, monkeypatch):
    monkeypatch.setattr("gridcast.sources.store.MAX_PARTS", 3)
    table = store.replace("t", spark.createDataFrame([], "k int, v string"))
    assert table.count() == 0 and table.columns == ["k", "v"]
    for k in range(8):
        table = store.insert("t", spark.createDataFrame([(k, "a"), (0, "b")], "k int, v string").dropDuplicates(["k"]), ["k"])
    assert sorted(r.k for r in table.collect()) == list(range(8))


def test_the_earliest_response_wins_whatever_comes_first(spark, store, odd):
    full = League.open(spark, odd)
    feeds = {name: getattr(full.feeds, name) for name in ("team_feed", "player_feed", "game_feed", "boxscore_feed")}
    chosen = full.loaded_boxscores.withColumn("first", F.lit(True))
    feeds["boxscore_feed"] = feeds["boxscore_feed"].join(chosen, ["game_id", "fetched_at"], "left").where("first is null").drop("first")
    late = League(FeedSet.from_frames(spark, **feeds))
    for league in (late, full, late):
        passing = upkeep.load_stat_table(league, store, "passing_stats")
    assert late.loaded_boxscores.count() > 0
    assert rows_of_spark(passing) == rows_of_spark(full.stat_table("passing_stats"))


def test_replayed_game_batches_give_one_table(spark, store, odd):
    feed = League.open(spark, odd).feeds.game_feed
    halves = feed.randomSplit([0.5, 0.5], seed=3)
    for batch in (halves[1], halves[0], halves[1]):
        table = upkeep.merge_latest_games(League(FeedSet.from_frames(spark, game_feed=batch)), store)
    assert rows_of_spark(table) == rows_of_spark(Q.upsert_games_latest(spark, odd))


def test_a_new_session_finds_the_tables(spark, store):
    store.replace("t", spark.range(4))
    script = ("import sys; from gridcast.session import build_session; from gridcast.sources.store import TableStore; "
              "spark = build_session('local[1]', **{'spark.gridcast.tables.dir': sys.argv[1]}); "
              "print('rows', TableStore(spark, '/feeds/made-up').read('t').count())")
    root = spark.conf.get("spark.gridcast.tables.dir")
    done = subprocess.run([sys.executable, "-c", script, root], capture_output=True, text=True, timeout=120, check=True)
    assert "rows 4" in done.stdout
