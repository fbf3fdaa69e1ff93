"""Row operators on a few made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.operators.rows import fill_unknown, filter_status, head, row_count, sort_rows, stamp_defaults, tail


def test_row_operators(spark):
    df = spark.createDataFrame(
        [(1, "Completed", None), (2, "Pending", "x"), (3, "Completed", "y"), (4, None, None)], "id int, s string, t string")
    assert [r.id for r in filter_status(df, "Completed", "s").orderBy("id").collect()] == [1, 3]
    assert row_count(df).collect()[0][0] == 4 and row_count(df, F.col("t").isNull()).collect()[0][0] == 2
    assert [r.id for r in head(df, [F.col("id").desc()], 2).collect()] == [4, 3]
    assert [r.id for r in tail(df, ["id"], 2).collect()] == [3, 4]
    assert [r.s for r in sort_rows(df, ["s", "id"]).collect()] == ["Completed", "Completed", "Pending", None]
    filled = fill_unknown(df, {"s": "Unknown", "t": "-"}).orderBy("id").collect()
    assert [r.s for r in filled] == ["Completed", "Pending", "Completed", "Unknown"] and filled[0].t == "-"
    stamped = stamp_defaults(df, {"is_active": True}, dt.datetime(2026, 1, 1), ["created_date"]).first()
    assert stamped.is_active is True and stamped.created_date == dt.datetime(2026, 1, 1)
