"""Strict parsing of dirty text values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.functions import (
    capitalize_first, matched_date_format, parse_amount, parse_date, parse_whole_number, title_words, trim_ws,
)
from ledgerloom.plans.feed import snake_case


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_dates_accept_three_formats_and_reject_impossible_dates(spark):
    values = ["2025-03-04", "04/03/2025", "2025/03/04", " 2025-03-04", "31/02/2025", "2025-13-01", "2031",
              "2031-03-04 junk", "", None, "tomorrow", "2024-02-29", "2023-02-29", "4/3/2025"]
    got = _one_col(spark, values, parse_date)
    d = dt.date(2025, 3, 4)
    assert got == [d, d, d, d, None, None, None, None, None, None, None, dt.date(2024, 2, 29), None, None]
    fmts = _one_col(spark, values[:5], matched_date_format)
    assert fmts == ["yyyy-MM-dd", "dd/MM/yyyy", "yyyy/MM/dd", "yyyy-MM-dd", None]


def test_amounts_are_plain_decimals_only(spark):
    values = ["12.50", "-3", " 7.25 ", "1,234.50", "N/A", "abc", "", None, "0.00", "5.", ".5", "1e3"]
    got = _one_col(spark, values, parse_amount)
    assert got == [Decimal("12.50"), Decimal("-3.00"), Decimal("7.25"), None, None, None, None, None,
                   Decimal("0.00"), None, None, None]


def test_quantities_are_whole_numbers(spark):
    values = ["3", " 2", "2.0", "2.7", "-1", "0", "two", None, "007"]
    assert _one_col(spark, values, parse_whole_number) == [3, 2, 2, None, None, 0, None, None, 7]


def test_text_cleanup(spark):
    assert _one_col(spark, ["  Ann\t", "\nBo b \r\n", ""], trim_ws) == ["Ann", "Bo b", ""]
    assert _one_col(spark, ["  COMPLETED ", "pending", "", "   ", None], capitalize_first) == [
        "Completed", "Pending", None, None, None]
    assert _one_col(spark, ["home & kitchen ", "ELECTRONICS", " "], title_words) == ["Home & Kitchen", "Electronics", None]


def test_snake_case_names():
    assert [snake_case(n) for n in ["OrderId", "Order Id", "order_id", "line_no", "PaymentMode", "order-date"]] == [
        "order_id", "order_id", "order_id", "line_no", "payment_mode", "order_date"]
