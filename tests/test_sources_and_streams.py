"""Workbook and object-listing sources, and streaming loads that survive restarts and replays."""

import dataclasses
import datetime as dt
import os
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.sources.files import prefix_listing, read_workbooks
from ledgerloom.sources.tables import SCHEMAS
from ledgerloom.plans.quarantine import classify_orders
from ledgerloom.plans.reports import monthly_sales_summary
from ledgerloom.plans.star import build_star
from ledgerloom.streaming.refresh import refresh_summary
from tests import rows
from tests.xlsx import workbook


def test_workbooks_read_one_sheet_from_every_file(spark, scratch):
    header = ["OrderId", "CustomerId", "OrderDate", "Amount", "City", "PaymentMode", "Channel", "line_no"]
    # Made-up workbooks: the wanted sheet, a sheet to ignore, and a workbook without the sheet.
    with open(f"{scratch}/a.xlsx", "wb") as f:
        f.write(workbook({"Notes": [["x"]], "Sales": [header, ["1", "10", "2025-01-01", " 5.00", "Øst", None, "Store", "1"],
                                                   ["2", None, "", "abc", 'a "b", c', "Card", None, "2"]]}))
    os.makedirs(f"{scratch}/nested")
    with open(f"{scratch}/nested/b.xlsx", "wb") as f:
        f.write(workbook({"Sales": [header[::-1], ["3", "Phone", "UPI", "Rome", "7.00", "2025-01-02", "11", "3"]]}))
    with open(f"{scratch}/c.xlsx", "wb") as f:
        f.write(workbook({"Other": [header, ["9"] * 8]}))
    got = sorted(tuple(r) for r in read_workbooks(spark, scratch, "Sales", SCHEMAS["sales_feed"]).collect())
    assert got == [
        (1, 10, "2025-01-01", " 5.00", "Øst", None, "Store", 1),
        (2, None, "", "abc", 'a "b", c', "Card", None, 2),
        (3, 11, "2025-01-02", "7.00", "Rome", "UPI", "Phone", 3),
    ]


def test_workbook_cells_styled_as_dates_read_as_dates(spark, scratch):
    # Made-up cells; styles: 0 plain, 1 built-in date, 2 own date and time, 3 own amount with letters in its text, 4 time.
    styles = (
        '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/><numFmt numFmtId="165" formatCode="[Red]0.00&quot; days&quot;"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="20"/></cellXfs>'
    )
    cells = [("45688", 0), ("45688", 1), ("45688.75", 2), ("45688", 3), ("0.5", 4), ("59", 1), ("61", 1)]
    expected = ["45688", "2025-01-31", "2025-01-31 18:00:00", "45688", "12:00:00", "1900-02-28", "1900-03-01"]
    names = [f"c{i}" for i in range(len(cells))]
    with open(f"{scratch}/a.xlsx", "wb") as f:
        f.write(workbook({"Sales": [names, cells]}, styles))
    text = T.StructType([T.StructField(n, T.StringType()) for n in names])
    assert [tuple(r) for r in read_workbooks(spark, f"{scratch}/a.xlsx", "Sales", text).collect()] == [tuple(expected)]
    with open(f"{scratch}/b.xlsx", "wb") as f:
        f.write(workbook({"Sales": [["day", "at"], [("1", 1), ("44226.25", 2)]]}, styles, '<workbookPr date1904="1"/>'))
    typed = T.StructType([T.StructField("day", T.DateType()), T.StructField("at", T.TimestampNTZType())])
    assert read_workbooks(spark, f"{scratch}/b.xlsx", "Sales", typed).collect() == [(dt.date(1904, 1, 2), dt.datetime(2025, 1, 31, 6))]


def test_prefix_listing_skips_folder_markers_and_other_prefixes(spark):
    t = dt.datetime(2025, 1, 1)
    objs = spark.createDataFrame([
        ("b", "raw/sales/", 0, t, None), ("b", "raw/sales/2025/a.csv", 10, t, "e1"), ("b", "raw/sales/2025/", 0, t, None),
        ("b", "raw/sales/empty.csv", 0, t, "e2"), ("b", "raw/Sales Backup/x.csv", 5, t, "e3"), ("c", "raw/sales/z.csv", 1, t, "e4"),
    ], SCHEMAS["bucket_objects"])
    got = sorted((r["relative_path"], r["file_count"]) for r in prefix_listing(objs, "b", "raw/sales/").collect())
    assert got == [("2025/a.csv", 2), ("empty.csv", 2)]


def _deliver(spark, raw, days):
    orders = rows.sources(spark).orders
    for d in days:
        orders.where(F.col("batch_date") == F.lit(d)).coalesce(1).write.parquet(os.path.join(raw, f"delivery={d}"))


def _days(spark):
    return sorted({r[0] for r in rows.sources(spark).orders.select("batch_date").collect()})


def test_a_month_that_loses_its_last_sale_leaves_the_summary(spark, scratch):
    src, lines = rows.sources(spark), rows.order_lines(spark)
    star = build_star(src)
    # Made-up deliveries: the only sale of March comes first, then its cancellation.
    sale = src.orders.where("order_id = 1000")
    later = F.lit(dt.datetime(2024, 5, 1)).cast("timestamp_ntz")
    cancelled = sale.withColumns({"order_status": F.lit("Cancelled"), "updated_at": later})
    orders, raw = [sale, src.orders.where("order_id = 1012"), cancelled], f"{scratch}/raw"
    seen = []
    for i, delivery in enumerate(orders):
        delivery.coalesce(1).write.parquet(f"{raw}/delivery={i}")
        summary = refresh_summary(spark, raw, lines, src.customers, src.products, src.stores,
                                  (star.dim_customer, star.dim_product, star.dim_store), f"{scratch}/work", f"{scratch}/ck")
        seen.append(sorted(str(r.sales_month) for r in summary.collect()))
    assert seen == [["2024-03-01"], ["2024-02-01", "2024-03-01"], ["2024-02-01"]]
    whole = build_star(dataclasses.replace(src, orders=orders[1].unionByName(sale).unionByName(cancelled)))
    expected = monthly_sales_summary(whole.fact, whole.dim_customer, lines)
    assert [tuple(r) for r in summary.collect()] == [tuple(r) for r in expected.collect()]


def test_refreshing_the_summary_checks_each_delivered_row_once(spark, scratch, monkeypatch):
    src, lines, checked = rows.sources(spark), rows.order_lines(spark), []
    star, days = build_star(src), _days(spark)[:3]

    def classify(staged, *lookups, **options):
        checked.append(staged.count())
        return classify_orders(staged, *lookups, **options)

    monkeypatch.setattr("ledgerloom.streaming.refresh.classify_orders", classify)
    _deliver(spark, f"{scratch}/raw", days)
    summary = refresh_summary(spark, f"{scratch}/raw", lines, src.customers, src.products, src.stores,
                              (star.dim_customer, star.dim_product, star.dim_store), f"{scratch}/work", f"{scratch}/ck")
    delivered = src.orders.where(F.col("batch_date").isin(days))
    assert len(checked) == 3 and sum(checked) == delivered.count()
    whole = build_star(dataclasses.replace(src, orders=delivered))
    expected = monthly_sales_summary(whole.fact, whole.dim_customer, lines)
    assert sorted(map(str, summary.collect())) == sorted(map(str, expected.collect()))
