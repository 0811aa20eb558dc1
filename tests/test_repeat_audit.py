"""Rows that hold the same values in other places are different rows."""

from gridcast.operators.quality import repeat_audit


def test_value_moved_between_nullable_columns(spark):
    rows = spark.createDataFrame([(1, 5, None, "t"), (1, None, 5, "t"), (2, 5, None, "t"), (2, 5, None, "t")],
                                 "k long, a long, b long, at string")
    assert repeat_audit(rows, "x", ["k"], "at").first()[1:] == (4, 2, 1, 1)


def test_line_moved_between_arrays(spark):
    rows = spark.createDataFrame([(1, [1, 2], [3], "t"), (1, [1], [2, 3], "t")], "k long, a array<long>, b array<long>, at string")
    assert repeat_audit(rows, "x", ["k"], "at").first()[1:] == (2, 1, 0, 1)
