"""The refresh of stored tables: two runs leave what one full load leaves, and a run without news writes nothing."""

import pytest

from gridcast.plans import jobs
from gridcast.sources.store import TableStore


@pytest.fixture
def store(spark, tmp_path):
    spark.conf.set("spark.gridcast.tables.dir", str(tmp_path))
    yield TableStore(spark, "/feeds/refreshed")
    spark.conf.unset("spark.gridcast.tables.dir")


def test_table_changes_tell_rows_apart_by_key(spark):
    before = spark.createDataFrame([(1, "a", None), (2, "b", 1), (3, "c", 1)], "k int, v string, w int")
    after = spark.createDataFrame([(1, "a", None), (2, "b", None), (4, "c", 1), (5, None, None)], "k int, v string, w int")
    assert jobs.table_changes("t", before, after, ["k"]).collect() == [("t", 3, 4, 2, 1, 1)]
    assert jobs.table_changes("t", None, after, ["k"]).collect() == [("t", 0, 4, 4, 0, 0)]
