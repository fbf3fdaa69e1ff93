"""Files with differing headers, made up for the test: matched by name, stopped or reported."""

import os

from pyspark.sql import types as T

from ledgerloom.sources.headers import load_files_by_header
from ledgerloom.sources.snapshots import read_version

FILES = {
    "plain.csv": 'OrderId,Amount,City\n1, 5 ,"a ""b"", c"\n2,,""\n2,,""\n',
    "reversed.csv": "CITY,coupon,a_mount,Order id\nx,free,7,3\n",
    "line_break.csv": '"Order\nId",Amount,City\n4,8,"two\nlines"\n',
    "marked.csv": "﻿OrderId,Amount\n5,9\n",
    "lacks_amount.csv": "OrderId,City\n6,x\n",
    "twice.csv": "OrderId,order_id,Amount\n7,8,9\n",
    "no_rows.csv": "OrderId,Amount\n",
    "empty.csv": "",
}


def test_columns_are_matched_by_each_files_own_header(spark, scratch):
    os.makedirs(f"{scratch}/in/more")
    for i, (name, text) in enumerate(FILES.items()):
        with open(f"{scratch}/in/{'more/' if i % 2 else ''}{name}", "w", encoding="utf-8", newline="") as out:
            out.write(text)
    schema = T.StructType([T.StructField("OrderId", T.LongType()), T.StructField("Amount", T.StringType()), T.StructField("City", T.StringType())])
    loaded, report = load_files_by_header(spark, f"{scratch}/in", schema, ["OrderId", "Amount"], f"{scratch}/out", "lines")
    rows = [(1, " 5 ", 'a "b", c'), (2, None, ""), (2, None, ""), (3, "7", "x"), (4, "8", "two\nlines"), (5, "9", None)]
    assert sorted(map(tuple, loaded.collect()), key=repr) == sorted(rows, key=repr)
    assert read_version(spark, f"{scratch}/out", "lines").count() == len(rows)
    files = {os.path.basename(r.file): (r.loaded, r.missing, r.repeated, r.unexpected) for r in report.collect()}
    assert files == {
        "plain.csv": (True, [], [], []), "reversed.csv": (True, [], [], ["coupon"]), "line_break.csv": (True, [], [], []),
        "marked.csv": (True, ["City"], [], []), "lacks_amount.csv": (False, ["Amount"], [], []),
        "twice.csv": (False, ["City"], ["OrderId"], []), "no_rows.csv": (True, ["City"], [], []),
    }
